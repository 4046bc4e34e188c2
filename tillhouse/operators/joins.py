"""Join helpers for large inputs and skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

BROADCAST_BYTES_LIMIT = 64 * 1024 * 1024
_BYTES_PER_VALUE = 8
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the total size of ``rows`` in bytes."""
    variable_width_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    size_exprs = [
        f"zeroifnull(octet_length(string(`{name}`)))" for name in variable_width_columns
    ]
    return expr(
        f"zeroifnull(sum({' + '.join([f'{_BYTES_PER_VALUE * (len(rows.columns) + 1)}L', *size_exprs])}))"
    )


def broadcast_within(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``rows`` if ``size_bytes``, a known upper bound on its size, is within the limit."""
    return broadcast(rows) if size_bytes <= BROADCAST_BYTES_LIMIT else rows


def make_broadcast_hint(
    rows: DataFrame, limit: int = BROADCAST_BYTES_LIMIT
) -> Callable[[DataFrame], DataFrame]:
    """Measure ``rows`` once and return a reusable transform that adds a broadcast hint if they fit in ``limit`` bytes."""
    return (
        broadcast if rows.agg(total_bytes(rows)).first()[0] <= limit else lambda df: df
    )


def broadcast_if_small(
    rows: DataFrame, limit: int = BROADCAST_BYTES_LIMIT
) -> DataFrame:
    """Measure ``rows`` and add a broadcast hint if they fit in ``limit`` bytes; otherwise the join shuffles.

    Measuring costs an extra pass over ``rows``. This is worthwhile when the other side holds whole files or records,
    because adaptive query execution would only switch to a broadcast join after shuffling them.
    """
    return make_broadcast_hint(rows, limit)(rows)


def null_safe_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Perform a semi or anti join on all columns of ``keys`` using null-safe equality."""
    join_condition = " AND ".join(
        f"{column} <=> other_{column}" for column in keys.columns
    )
    return rows.join(
        keys.toDF(*[f"other_{column}" for column in keys.columns]),
        expr(join_condition),
        how,
    )


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` appears in ``keys_df``, avoiding a shuffle if the keys are small enough to broadcast."""
    return join_skewed_lookup(
        rows, broadcast_if_small(keys_df.select(key)), [key], "left_semi"
    )


def join_skewed_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to an aggregated lookup table with one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. An aggregate
    on the join keys would keep its partitioning and prevent the split. Also joining on a hash of the keys forces
    another shuffle, which is cheap for the small side and lets a hot key be spread across many tasks.
    """
    key_hash = F.hash(*keys)
    joined = rows.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")
