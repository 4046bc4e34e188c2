"""Helpers for saving DataFrames as Parquet and creating them from literal rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return a DataFrame that reads it. Fails if ``path`` exists."""
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as a job's arguments. Omitted columns are null.

    Converting through Arrow produces a local relation, which needs no Python worker and has a known size.
    """
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), schema=to_arrow_schema(spark_schema)),
        spark_schema,
    )
