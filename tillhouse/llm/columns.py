"""Helpers for adding result columns to documents while preserving their input columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def document_key() -> Column:
    """Return the key that identifies and sorts documents: the id (nulls last), then a hash of the text.

    Rows with the same id but different texts are distinct documents; rows that match on both are the same document.
    """
    fields = {
        "lacks_id": col("doc_id").isNull(),
        "doc_id": col("doc_id"),
        "text_hash": xxhash64("text"),
    }
    return F.struct(*[field.alias(name) for name, field in fields.items()])


def uniform_draw(seed: int, *keys: str | Column) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) that depends only on ``seed`` and ``keys``."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def with_struct_fields(df: DataFrame, struct: Column, schema: str) -> DataFrame:
    """Add the ``struct`` fields listed in ``schema`` as columns. A UDF that produces the struct still runs only once."""
    return df.withColumns(
        {name: struct[name] for name in StructType.fromDDL(schema).names}
    )


def with_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``key`` to the first column of ``lookup_df``, adding the other columns as the struct ``output_col``.

    The join is null-safe, and unmatched rows get null. If ``lookup_df`` is read from storage, AQE can split skewed keys.
    """
    join_key = temp_column_name("key")
    struct_df = lookup_df.select(
        col(lookup_df.columns[0]).alias(join_key),
        F.struct(*lookup_df.columns[1:]).alias(output_col),
    )
    return df.join(struct_df, key.eqNullSafe(col(join_key)), "left").drop(join_key)


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (must be at least 1), replacing that column with a zero-based copy index."""
    start_col = temp_column_name("first")
    chunk_size = 10_000
    # Explode in two stages to avoid building large arrays.
    chunks_df = df.withColumn(
        start_col, explode(sequence(lit(0), col(count_col) - 1, lit(chunk_size)))
    )
    return chunks_df.withColumn(
        count_col,
        explode(sequence(start_col, least(col(start_col) + chunk_size, count_col) - 1)),
    ).drop(start_col)


def with_copy_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Number duplicate rows from 0 in ``output_col``. Duplicates are aggregated first, so they shuffle as one row."""
    counts_df = df.select(F.struct("*").alias("row")).groupBy("row").count()
    return replicate_rows(
        counts_df.select("row.*", col("count").alias(output_col)), output_col
    )
