"""Reconciliation checks for receipts, shifts and cash drawers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import balances, continuity
from tillhouse.sources.warehouse import open_tables


def print_group_check(spark: SparkSession, data: str) -> DataFrame:
    """Reconcile each receipt's declared total per print group with its item and tax lines."""
    tables = open_tables(spark, data)
    return balances.reconcile_print_groups(
        tables.tx_document, tables.tx_item, tables.tx_other
    )


def receipt_balance_check(spark: SparkSession, data: str) -> DataFrame:
    """Find sales whose total does not match their lines, their payments or the fiscal printer total."""
    tables = open_tables(spark, data)
    return balances.find_unbalanced_sales(
        tables.tx_item, tables.tx_document, tables.tx_payment, tables.tx_other
    )


def distribution_check(spark: SparkSession, data: str) -> DataFrame:
    """Find discounts and payments whose allocations across lines or print groups do not sum to the total."""
    tables = open_tables(spark, data)
    return balances.find_unbalanced_distributions(tables.tx_payment, tables.tx_other)


def shift_check(spark: SparkSession, data: str) -> DataFrame:
    """Reconcile each shift's software totals with the fiscal device's closing report, and include cash movements."""
    return balances.reconcile_shift_totals(open_tables(spark, data).tx_other)


def cash_drawer_check(spark: SparkSession, data: str) -> DataFrame:
    """Reconcile each drawer's balance change between two interim reports with the cash movements in that interval."""
    tables = open_tables(spark, data)
    return balances.reconcile_drawer_movements(tables.tx_other, tables.tx_payment)


def unsent_fiscal_documents(spark: SparkSession, data: str) -> DataFrame:
    """Return the periods in which a register's fiscal device had unsent documents, and whether the backlog cleared."""
    return continuity.find_unsent_periods(open_tables(spark, data).tx_other)
