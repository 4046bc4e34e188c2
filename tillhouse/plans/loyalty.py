"""Reports on loyalty cards, gift cards and bonus counters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.frames import save_table
from tillhouse.jobs.manual import LOCAL_SOURCE
from tillhouse.operators import bonus_lots, continuity, loyalty, sketches
from tillhouse.scratch import new_scratch_path
from tillhouse.sources.warehouse import open_tables


def receipt_cards(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate visits and spending per loyalty card or phone sign-in."""
    return loyalty.aggregate_card_activity(open_tables(spark, data).tx_document)


def bonus_movements(spark: SparkSession, data: str) -> DataFrame:
    """Build a statement for each bonus counter, with its running balance across all shops."""
    return loyalty.build_bonus_statements(open_tables(spark, data).tx_other)


def bonus_liability(
    spark: SparkSession, data: str, today: date = date(2025, 3, 3)
) -> DataFrame:
    """Compute the redeemed, expired and outstanding bonus amounts for each counter."""
    return bonus_lots.compute_bonus_balances(open_tables(spark, data).tx_other, today)


def counter_continuity_check(spark: SparkSession, data: str) -> DataFrame:
    """Find bonus and gift card balances inconsistent with the previous balance, excluding manually loaded days."""
    return continuity.find_balance_discontinuities(
        open_tables(spark, data).tx_other.where(col("source_folder") != LOCAL_SOURCE)
    )


def card_state(spark: SparkSession, data: str) -> DataFrame:
    """Return the current status, validity and gift balance of each discount or gift card."""
    return loyalty.get_card_states(open_tables(spark, data).tx_other)


def linked_cards(spark: SparkSession, data: str) -> DataFrame:
    """Group cards and phone sign-ins that are used together into customers."""
    return loyalty.group_linked_cards(open_tables(spark, data).tx_document)


def approx_distinct_cards(
    spark: SparkSession, data: str, out: str | None = None
) -> DataFrame:
    """Write a mergeable sketch per shop and week, and estimate distinct card counts at every aggregation level."""
    weekly_sketches_df = sketches.build_weekly_card_sketches(
        open_tables(spark, data).tx_document
    )
    return sketches.estimate_distinct_cards(
        save_table(weekly_sketches_df, out or new_scratch_path(spark, "card-sketches"))
    )
