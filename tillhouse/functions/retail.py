"""Retail domain expressions for stored records: documents, sales, timestamps, loyalty cards and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    lit,
    split,
    transform,
    trim,
    when,
)

from tillhouse import record_types as rt

#: Composite key of a document (a receipt or service document) across all tables. All parts must be non-null.
DOCUMENT_KEY = ["source_folder", "cash_register_code", "document_number"]

AMOUNT_TYPE = "decimal(18,6)"
TOTAL_TYPE = "decimal(28,6)"


def has_type(*codes: int) -> Column:
    """Return whether the row has one of the given record types."""
    return col("transaction_type").isin(*codes)


def in_document() -> Column:
    """Return whether the row belongs to a document."""
    return col("cash_register_code").isNotNull() & col("document_number").isNotNull()


def is_sales_operation() -> Column:
    """Return whether the row is part of a sale, as opposed to a return, cash movement or service document."""
    return col("operation_type") == 0


def is_sale_close() -> Column:
    """Return whether the row closes a sales receipt."""
    return has_type(rt.CLOSING) & is_sales_operation()


def amount_or_zero(column: str) -> Column:
    """Coalesce a null amount to 0, since decoding stores zeros as null."""
    return coalesce(column, lit(0).cast(AMOUNT_TYPE))


def document_total() -> Column:
    """Return the total on a document record. This field is unnamed in the till format."""
    return amount_or_zero("reserved_12")


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows in a group that match ``condition``, returning 0 if none do."""
    return coalesce(F.sum(when(condition, amount)), lit(0)).cast(TOTAL_TYPE)


def line_sign() -> Column:
    """Return 1 for a registration and -1 for a void, so that sums are net of voids."""
    return when(has_type(*rt.REGISTRATIONS), 1).when(has_type(*rt.VOIDS), -1)


def transaction_timestamp() -> Column:
    """Combine the row's date and time into a timestamp in the till's local time, or null if either is null."""
    timestamp_str = concat(
        col("transaction_date").cast("string"), lit(" "), "transaction_time"
    )
    return timestamp_str.try_cast("timestamp_ntz")


def distinct_card_numbers() -> Column:
    """Return the distinct loyalty card numbers and phone sign-ins listed on a document record."""
    card_numbers = transform(
        split("customer_card_numbers", r"\|"), lambda card_number: trim(card_number)
    )
    return array_distinct(array_remove(card_numbers, ""))
