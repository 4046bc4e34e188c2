"""Backfill of a lost column in stored records from a list of ids and values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, max_by

from tillhouse.functions.fields import malformed_sql, parse_sql, normalize_zero_sql
from tillhouse.layouts import ID, Field
from tillhouse.operators.joins import join_skewed_lookup


def get_latest_repairs(probes: DataFrame) -> DataFrame:
    """Return the latest non-null value reported for each id, as ``new_value``."""
    valid_probes = probes.dropna(subset=[ID, "new_document_info"])
    return valid_probes.groupBy(ID).agg(
        max_by("new_document_info", "probe_seq").alias("new_value")
    )


def apply_repairs(df: DataFrame, field: Field, repairs: DataFrame) -> DataFrame:
    """Return the rows that match a repair, with the field updated and its previous value in ``old_value``.

    A value that is malformed for the field's type fails the job rather than erasing the stored value.
    """
    error_sql = f"raise_error(concat('not a value for {field.name}: ', new_value))"
    value_sql = f"IF({malformed_sql('new_value', field.kind)}, {error_sql}, {parse_sql('new_value', field.kind)})"
    return (
        join_skewed_lookup(df, repairs, [ID])
        .withColumns({"old_value": col(field.name), field.name: expr(value_sql)})
        .withColumn(field.name, expr(normalize_zero_sql(field)))
        .drop("new_value")
    )


def build_repair_report(
    repaired: DataFrame, field: Field, repairs: DataFrame
) -> DataFrame:
    """Return one row per repaired record and one per id with no matching record."""
    updated = repaired.select(
        ID,
        "source_folder",
        lit("updated").alias("result"),
        "old_value",
        col(field.name).alias("new_value"),
    )
    not_found = repairs.join(repaired.select(ID).distinct(), ID, "left_anti")
    return updated.unionByName(
        not_found.select(ID, lit("not_found").alias("result")), allowMissingColumns=True
    )
