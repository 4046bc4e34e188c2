"""Distribute work that is quadratic in an array's length across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    element_at,
    explode,
    greatest,
    lit,
    sequence,
    size,
)

_HEADS_PER_CHUNK = 32


def explode_head_tail(df: DataFrame, array_column: str, head_column: str) -> DataFrame:
    """Emit one row per array element except the last, with it in ``head_column`` and its tail in ``array_column``.

    The heads of a long array are assigned round-robin to chunks, which are spread across all tasks. Chunks are small
    but compute-intensive, so the partition count is fixed rather than left to adaptive query execution.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    num_heads = size(array_column) - 1
    chunk_id = col("_share")
    num_chunks = ceil(num_heads / _HEADS_PER_CHUNK).cast("int")
    return (
        df.where(num_heads > 0)
        .withColumn("_share", explode(sequence(lit(1), greatest(num_chunks, lit(1)))))
        .repartition(num_partitions, *df.columns, chunk_id)
        .withColumn("_place", explode(sequence(chunk_id, num_heads, num_chunks)))
        .withColumns(
            {
                head_column: element_at(array_column, col("_place")),
                array_column: F.slice(array_column, col("_place") + 1, num_heads),
            }
        )
        .drop("_share", "_place")
    )
