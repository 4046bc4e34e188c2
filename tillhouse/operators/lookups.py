"""Item registration queries for dashboards and filter dropdowns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    grouping,
    row_number,
    when,
)

from tillhouse import record_types as rt
from tillhouse.functions.partitions import filter_by_date_range, filter_by_days
from tillhouse.functions.retail import has_type
from tillhouse.layouts import ID
from tillhouse.operators.exports import filter_by_exports
from tillhouse.operators.ordered import SortKey, nulls_last, with_row_number
from tillhouse.scratch import materialize

_DETAIL_COLUMNS = [
    "transaction_time",
    "document_number",
    "item_identifier",
    "quantity",
    "position_total_amount",
]


def registrations(items: DataFrame) -> DataFrame:
    """Return item registration records, including those that were later voided or returned."""
    return items.where(has_type(*rt.REGISTRATIONS))


def _time_order() -> SortKey:
    return [
        *nulls_last("transaction_time"),
        *nulls_last("document_number"),
        "source_folder",
        ID,
    ]


def get_registrations_by_register(
    items: DataFrame, register_code: int, day: date
) -> DataFrame:
    """Return the registrations for one register code and day across all sources, numbered in time order."""
    filtered_df = filter_by_days(registrations(items), [day]).where(
        col("cash_register_code") == register_code
    )
    numbered_df = with_row_number(
        materialize(filtered_df.select("source_folder", ID, *_DETAIL_COLUMNS)),
        [],
        _time_order(),
    )
    return numbered_df.select("source_folder", ID, "position", *_DETAIL_COLUMNS)


def get_registrations_by_selectors(
    items: DataFrame, requested_exports: DataFrame
) -> DataFrame:
    """Return the registrations for each requested selector and date, numbered in time order."""
    partition_keys = ["source_selector", "transaction_date"]
    filtered_df = materialize(
        filter_by_exports(requested_exports)(registrations(items)).select(
            *partition_keys, "source_folder", ID, *_DETAIL_COLUMNS
        )
    )
    return with_row_number(filtered_df, partition_keys, _time_order()).select(
        *partition_keys, "position", "source_folder", ID, *_DETAIL_COLUMNS
    )


def get_registrations_since(items: DataFrame, start_date: date) -> DataFrame:
    """Return all registrations on or after ``start_date``."""
    filtered_df = filter_by_date_range(registrations(items), start_date)
    return filtered_df.select("source_folder", ID, "transaction_date", *_DETAIL_COLUMNS)


def get_filter_options(items: DataFrame) -> DataFrame:
    """Return the distinct sources and distinct register codes that have registrations, each numbered in sort order."""
    source = col("source_folder")
    register = col("cash_register_code")
    kind = when(grouping(source) == 0, "source").otherwise("register")
    options = materialize(
        registrations(items)
        .groupingSets([[source], [register]], source, register)
        .agg(kind.alias("kind"))
    )
    kind_counts = options.groupBy("kind").agg(count("*").alias("kind_count"))
    numbered_df = with_row_number(
        options, ["kind"], ["source_folder", *nulls_last("cash_register_code")]
    )
    # There are only two kinds, so the counts have at most two rows and are safe to broadcast.
    return numbered_df.join(broadcast(kind_counts), "kind").select(
        "kind", "position", source, register, "kind_count"
    )


def get_latest_activity(items: DataFrame, limit: int) -> DataFrame:
    """Count registrations per second, type and source, and return the ``limit`` most recent groups."""
    group_keys = [
        "transaction_date",
        "transaction_time",
        "transaction_type",
        "source_folder",
    ]
    order_by = [
        desc_nulls_last("transaction_date"),
        desc_nulls_last("transaction_time"),
        *group_keys[2:],
    ]
    record_counts = (
        registrations(items).groupBy(group_keys).agg(count("*").alias("records"))
    )
    position = row_number().over(Window.orderBy(*order_by)).cast("long")
    return (
        record_counts.orderBy(*order_by)
        .limit(limit)
        .select(position.alias("position"), *group_keys, "records")
    )
