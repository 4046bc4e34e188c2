"""Incremental restatement of daily revenue from the changes in a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from tillhouse import record_types as rt
from tillhouse.file_format import TILL_FORMAT, FileFormat
from tillhouse.functions.expressions import first_matching_label
from tillhouse.functions.retail import TOTAL_TYPE
from tillhouse.layouts import DOCUMENT, ID, get_table_name
from tillhouse.operators.changes import is_write
from tillhouse.operators.decoding import decode
from tillhouse.operators.documents import get_sales
from tillhouse.operators.sales import SOURCE_DAY_KEY

SALES_TABLE = get_table_name(rt.CLOSING)

_SALE_FIELDS = list(
    map(
        DOCUMENT.field,
        ["transaction_date", "transaction_type", "reserved_12", "operation_type"],
    )
)


def filter_sale_changes(changes: DataFrame) -> DataFrame:
    """Return the changes to receipt closing records, the only ones that can affect revenue."""
    return changes.where(col("table_name") == SALES_TABLE)


def compute_revenue_deltas(
    documents: DataFrame, changes: DataFrame, file_format: FileFormat = TILL_FORMAT
) -> DataFrame:
    """Compute the ``sale_count`` and ``revenue`` deltas from ``changes`` per source and day, omitting unchanged days.

    For each changed sale, the stored version is retracted under its stored date and the new version is added.
    """
    changes = filter_sale_changes(changes)
    added = get_sales(
        decode(changes.where(is_write()), _SALE_FIELDS, ["source_folder"], file_format)
    )
    retracted = get_sales(documents).join(changes, ["source_folder", ID], "left_semi")
    return (
        added.select(*SOURCE_DAY_KEY, lit(1).alias("sign"), "total")
        .union(retracted.select(*SOURCE_DAY_KEY, lit(-1), -col("total")))
        .groupBy(SOURCE_DAY_KEY)
        .agg(F.sum("sign").alias("sale_count"), F.sum("total").alias("revenue"))
        .where((col("sale_count") != 0) | (col("revenue") != 0))
    )


def restate_daily_revenue(revenue: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return before and after metrics for each changed source and day, labelled as added, withdrawn or restated."""
    is_baseline = ~col("moves")
    combined = revenue.withColumn("moves", lit(False)).unionByName(
        deltas.withColumn("moves", lit(True))
    )
    change_type = first_matching_label(
        {"added": col("sales_before") == 0, "withdrawn": col("sales_after") == 0},
        otherwise="restated",
    )
    metrics = {
        "sales_before": F.sum(when(is_baseline, col("sale_count")).otherwise(0)),
        "sales_after": F.sum("sale_count"),
        "revenue_before": F.sum(when(is_baseline, col("revenue")).otherwise(0)).cast(
            TOTAL_TYPE
        ),
        "revenue_after": F.sum("revenue").cast(TOTAL_TYPE),
        "revenue_change": F.sum(when(~is_baseline, col("revenue"))).cast(TOTAL_TYPE),
    }
    return (
        combined.groupBy(SOURCE_DAY_KEY)
        .agg(
            bool_or("moves").alias("moves"),
            *[expr.alias(name) for name, expr in metrics.items()],
        )
        .where("moves")
        .select(*SOURCE_DAY_KEY, change_type.alias("kind"), *metrics)
    )
