"""Skew-resistant window functions: row numbers, running totals, lag and lead for groups of any size.

A plain window processes each group in one task, which fails when a third of all rows belong to one shop or one
card. This module first range-partitions the rows into *slices* of roughly equal size, using sampled quantiles.
Windows then run per group and slice, and a group that spans a boundary is offset by the total of its preceding
slices. The boundaries are literals in the query plan, so a retried task assigns every row to the same slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    collect_list,
    count,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tillhouse.scratch import stash

ROWS_PER_SLICE = 1_000_000
#: Caps the sample size and the number of boundaries. Past this limit slices get larger, which does not affect results.
MAX_SLICES = 100_000
_SAMPLES_PER_SLICE = 32

SortKey = Sequence[str | Column]


def nulls_last(column: str) -> list[Column]:
    """Return sort expressions that order a column with nulls last."""
    return [col(column).isNull(), col(column)]


def _packed(parts: SortKey) -> Column:
    columns = [col(part) if isinstance(part, str) else part for part in parts]
    return struct(
        *[column.alias(f"part_{index}") for index, column in enumerate(columns)]
    )


def with_slice(
    df: DataFrame, order_by: SortKey, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Add ``slice``, a range partition index that is non-decreasing in ``order_by`` (ascending, nulls first).

    The slice count targets about ``rows_per_slice`` rows each and is high enough to use all cores. As in
    Spark's own range partitioning, every task holds one boundary per slice.
    """
    sort_keys = df.select(_packed(order_by).alias("place"))
    row_count = sort_keys.count()
    num_slices = min(
        max(
            row_count // rows_per_slice + 1,
            2 * df.sparkSession.sparkContext.defaultParallelism,
        ),
        MAX_SLICES,
    )
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / max(row_count, 1))
    stride = max(1, round(row_count * fraction / num_slices))
    ranked_sample = sort_keys.sample(fraction, seed=0).withColumn(
        "rank", row_number().over(Window.orderBy("place"))
    )
    quantiles = ranked_sample.where(col("rank") % stride == 0)
    boundary_summary = quantiles.agg(count("*"), to_json(collect_list("place"))).first()
    boundaries = sort_array(
        from_json(
            lit(boundary_summary[1]), ArrayType(sort_keys.schema["place"].dataType)
        )
    )

    # Binary search for the number of boundaries <= the row's sort key, using one projection per step.
    df = df.withColumns({"_place": _packed(order_by), "slice": lit(0)})
    for bit in reversed(range(boundary_summary[0].bit_length())):
        candidate_slice = col("slice") + (1 << bit)
        boundary_reached = get(boundaries, candidate_slice - 1) <= col("_place")
        df = df.withColumn(
            "slice", when(boundary_reached, candidate_slice).otherwise(col("slice"))
        )
    return df.drop("_place")


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortKey,
    output_col: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``output_col``, an aggregate of ``value`` over the preceding rows of each group. Null keys also form groups.

    ``aggregate`` must give the same result when reapplied to its own partial aggregates. ``combine`` merges the
    result for the preceding slices with the result within the current slice; either may be null.
    """
    sliced = with_slice(df, [*keys, *order_by])
    join_key = _packed(["slice", *keys])

    def preceding_window(partition_by: Sequence[str], sort_key: SortKey) -> Window:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_key)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    # At most one group spans each boundary, so this has fewer rows than there are slices and is safe to broadcast.
    carry_over = (
        sliced.groupBy("slice", *keys)
        .agg(aggregate(value).alias("total"))
        .select(
            join_key.alias("_piece"),
            aggregate(col("total"))
            .over(preceding_window(keys, ["slice"]))
            .alias("_carried"),
        )
        .where(col("_carried").isNotNull())
    )
    return (
        sliced.withColumn(
            output_col,
            aggregate(value).over(preceding_window(["slice", *keys], order_by)),
        )
        .join(broadcast(carry_over), join_key == col("_piece"), "left")
        .select(
            *df.columns, combine(col("_carried"), col(output_col)).alias(output_col)
        )
    )


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortKey,
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add ``output_col``, the running sum of ``value`` per group, including the current row. ``value`` must not be null."""

    def combine(carry_over: Column, slice_sum: Column) -> Column:
        return zeroifnull(carry_over) + zeroifnull(slice_sum) + value

    return with_preceding_aggregate(
        df, keys, order_by, output_col, value, F.sum, combine
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortKey, output_col: str = "position"
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group. With no keys, all rows form one group."""
    return with_running_sum(df, keys, order_by, output_col, lit(1).cast("long"))


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortKey,
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add ``output_col``, the maximum non-null ``value`` over the group's preceding rows, or null if there is none.

    If ``value`` increases with the sort order, this is equivalent to ``lag``.
    """
    return with_preceding_aggregate(
        df, keys, order_by, output_col, value, F.max, greatest
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    output_col: str,
    value: Column,
    largest_group: int,
) -> DataFrame:
    """Add ``output_col``, the ``value`` of the group's previous row by ``order_col``, a number unique within the group.

    If the largest group fits in one slice, a plain window is used to avoid the extra passes that slicing requires.
    """
    if largest_group <= ROWS_PER_SLICE:
        return df.withColumn(
            output_col, lag(value).over(Window.partitionBy(*keys).orderBy(order_col))
        )
    return _with_sliced_lag(df, keys, col(order_col), output_col, value)


def with_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    output_col: str,
    value: Column,
    largest_group: int,
) -> DataFrame:
    """Like :func:`with_lag`, but take ``value`` from the next row by ``order_col``, which must not be null."""
    if largest_group <= ROWS_PER_SLICE:
        return df.withColumn(
            output_col, lead(value).over(Window.partitionBy(*keys).orderBy(order_col))
        )
    return _with_sliced_lag(df, keys, bitwise_not(order_col), output_col, value)


def _with_sliced_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_col: Column,
    output_col: str,
    value: Column,
) -> DataFrame:
    keyed_value = struct(order_col.alias("step"), value.alias("value"))
    return with_preceding_max(
        stash(df), keys, [order_col], output_col, keyed_value
    ).withColumn(output_col, col(output_col)["value"])
