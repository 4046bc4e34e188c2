"""Data quality checks for the completeness and consistency of the store."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bitwise_not,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    getbit,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_subtract,
    when,
    xxhash64,
)

from tillhouse.frames import create_literal_df
from tillhouse.functions.expressions import zero_if_null
from tillhouse.functions.keys import matches_selector
from tillhouse.functions.retail import DOCUMENT_KEY, has_type
from tillhouse.layouts import RECORD_KEY_ID_FIRST, ID, LAYOUT_BY_TABLE, Kind
from tillhouse.operators.joins import (
    broadcast_if_small,
    join_skewed_lookup,
    filter_by_keys,
)
from tillhouse.operators.lists import explode_head_tail
from tillhouse.operators.ordered import with_preceding_max
from tillhouse.scratch import materialize
from tillhouse.store import PhysicalTable, FactStore

TOTAL = "total"
#: Above this many ids, nearly every Bloom filter would return a false positive for at least one of them.
MAX_PUSHDOWN_IDS = 2000

_BLOCK_BITS = 6


def filter_by_ids(records: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the records whose id is in ``ids``.

    A short list is pushed down to the scan, where Parquet Bloom filters skip whole row groups. A long list is joined.
    """
    id_literals = [
        f"{id_}L" for (id_,) in ids.select(ID).dropna().take(MAX_PUSHDOWN_IDS + 1)
    ]
    if len(id_literals) > MAX_PUSHDOWN_IDS:
        return filter_by_keys(records, ids, ID)
    return records.where(f"{ID} IN ({', '.join(id_literals) or 'NULL'})")


def locate_ids(
    stored_keys: DataFrame, ids: DataFrame, expected_table: str, found_label: str
) -> DataFrame:
    """Look up where each id is stored, across all sources.

    An id found in ``expected_table`` yields all its records there, with ``result`` set to ``found_label``. Any other id
    yields the first source's record from each table that contains it ("elsewhere"), or one row of nulls ("missing").
    """
    detail_cols = [
        "source_folder",
        "transaction_date",
        "transaction_time",
        "transaction_type",
    ]
    lookup_ids = ids.select(ID).dropna().distinct()
    matches = materialize(
        filter_by_ids(stored_keys.select(ID, "table_name", *detail_cols), lookup_ids)
    )
    is_expected = col("table_name") == expected_table
    id_status = lookup_ids.join(
        matches.groupBy(ID).agg(bool_or(is_expected).alias("is_expected")), ID, "left"
    )
    first_per_table = matches.groupBy(ID, "table_name").agg(
        F.min(struct(*detail_cols)).alias("first")
    )
    unmatched = (
        id_status.where(~col("is_expected").eqNullSafe(True))
        .join(first_per_table, ID, "left")
        .select(
            ID,
            when(col("first").isNull(), "missing").otherwise("elsewhere"),
            "table_name",
            "first.*",
        )
    )
    return (
        matches.where(is_expected)
        .select(ID, lit(found_label).alias("result"), "table_name", *detail_cols)
        .union(unmatched)
    )


def compute_id_ranges(df: DataFrame, record_type: int) -> DataFrame:
    """Compute the record count and id range per day and source for one record type."""
    return (
        df.where(has_type(record_type))
        .groupBy("transaction_date", "source_folder")
        .agg(
            count("*").alias("records"),
            F.min(ID).alias("min_id"),
            F.max(ID).alias("max_id"),
        )
    )


def find_incident_rows(
    df: DataFrame, ids: DataFrame, day: date, record_type: int, selector: str
) -> DataFrame:
    """Count the rows affected by an incident per source, matching either by id or by day, record type and shop."""
    incident_ids = broadcast_if_small(
        ids.select(ID, lit(True).alias("probed")).dropna().distinct()
    )
    matches_criteria = (
        (col("transaction_date") == day)
        & has_type(record_type)
        & matches_selector(selector)
    )
    affected = join_skewed_lookup(df, incident_ids, [ID], "left").where(
        col("probed") | matches_criteria
    )
    return affected.groupBy("source_folder").agg(count("*").alias("records"))


def field_completeness(store: FactStore) -> DataFrame:
    """Count the stored records with and without a value, per record type and field position.

    All columns of a physical table are counted in a single pass; only the aggregated counts are unpivoted.
    """
    per_table = [
        _compute_table_completeness(store.rows_of(table), table)
        for table in store.stacks
    ]
    return reduce(DataFrame.union, per_table).withColumn(
        "without_value", col("records") - col("with_value")
    )


def _compute_table_completeness(df: DataFrame, table: PhysicalTable) -> DataFrame:
    count_exprs = [
        (
            f"count_if({name} <> '') AS with_{name}"
            if kind is Kind.TEXT
            else f"count({name}) AS with_{name}"
        )
        for name, kind in table.kinds.items()
    ]
    case_branches = " ".join(
        f"WHEN transaction_type IN ({', '.join(map(str, layout.types))}) THEN "
        f"array({', '.join(f'with_{table.column(f)}' if table.keeps(layout, f) else '0L' for f in layout.fields)})"
        for layout in table.layouts
    )
    return (
        df.groupBy("transaction_type")
        .agg(count("*").alias("records"), *map(expr, count_exprs))
        .selectExpr(
            "transaction_type",
            "records",
            f"posexplode(CASE {case_branches} END) AS (index, with_value)",
        )
        .select(
            "transaction_type",
            (col("index") + 1).cast("long").alias("position"),
            "records",
            "with_value",
        )
    )


def summarize_tables(stored_keys: DataFrame) -> DataFrame:
    """Return the record count, source count and date range of each fact table (even if empty) and of the whole store."""
    table_rows = [{"table_name": name} for name in [*LAYOUT_BY_TABLE, TOTAL]]
    per_source = stored_keys.groupBy("table_name", "source_folder").agg(
        count("*").alias("records"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    return (
        per_source.withColumn("table_name", explode(array("table_name", lit(TOTAL))))
        .unionByName(
            create_literal_df(
                stored_keys.sparkSession, "table_name STRING", table_rows
            ),
            allowMissingColumns=True,
        )
        .groupBy("table_name")
        .agg(
            F.sum("records").alias("records"),
            count_distinct("source_folder").alias("sources"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .withColumns(zero_if_null("records"))
    )


def count_key_violations(keys: DataFrame) -> DataFrame:
    """Count null and duplicate record keys per table, since Parquet does not enforce primary key constraints."""
    key_count = col("count")
    has_id = col(ID).isNotNull()
    return (
        keys.groupBy(RECORD_KEY_ID_FIRST)
        .count()
        .groupBy("table_name")
        .agg(
            F.sum(key_count).alias("records"),
            F.sum(when(has_id, 0).otherwise(key_count)).alias("null_keys"),
            count_if(has_id & (key_count > 1)).alias("repeated_keys"),
            F.sum(when(has_id, key_count - 1).otherwise(0)).alias("surplus_records"),
        )
    )


def find_id_gaps(stored_keys: DataFrame) -> DataFrame:
    """Find the ranges of missing ids between each source's minimum and maximum id.

    Ids are packed into 64-bit bitmaps before the first shuffle, then reduced to contiguous runs. Only the runs are sorted.
    """

    def bitmap_to_ids(bits: Column) -> Column:
        offsets = F.filter(
            sequence(lit(0), lit((1 << _BLOCK_BITS) - 1)),
            lambda bit: getbit(bits, bit) == 1,
        )
        return transform(
            offsets, lambda offset: shiftleft("block", _BLOCK_BITS) + offset
        )

    bitmap = col("present")
    run_starts = bitmap_to_ids(bitmap.bitwiseAND(bitwise_not(shiftleft(bitmap, 1))))
    run_ends = bitmap_to_ids(
        bitmap.bitwiseAND(bitwise_not(shiftrightunsigned(bitmap, 1)))
    )
    runs = materialize(
        stored_keys.groupBy("source_folder", shiftright(ID, _BLOCK_BITS).alias("block"))
        .agg(
            expr(f"bit_or(shiftleft(1L, int({ID} & {(1 << _BLOCK_BITS) - 1})))").alias(
                "present"
            )
        )
        .select(
            "source_folder",
            inline(arrays_zip(run_starts, run_ends)).alias("first_id", "last_id"),
        )
    )
    gap_first = col("previous_id") + 1
    gap_last = col("first_id") - 1
    return (
        with_preceding_max(
            runs, ["source_folder"], ["first_id"], "previous_id", col("last_id")
        )
        .where(gap_first < col("first_id"))
        .select(
            "source_folder",
            gap_first.alias("gap_first"),
            gap_last.alias("gap_last"),
            try_subtract(col("first_id"), gap_first).alias("missing_ids"),
        )
    )


def find_duplicate_days(stored_keys: DataFrame) -> DataFrame:
    """Count the records duplicated across each pair of sources per day, e.g. after a manual load.

    This avoids a self-join. A count by hash finds the few records stored more than once. Each is reduced to the set of
    sources that contain it, identical sets are counted, and only those sets are exploded into pairs.
    """
    match_key = [
        ID,
        "transaction_type",
        "transaction_date",
        "transaction_time",
        *DOCUMENT_KEY[1:],
    ]
    id_range = [F.min("min_id").alias("min_id"), F.max("max_id").alias("max_id")]
    records = stored_keys.dropna(subset=match_key).withColumn(
        "record_hash", xxhash64(*match_key)
    )
    duplicate_hashes = materialize(
        records.groupBy("record_hash").count().where(col("count") > 1)
    )
    source_sets = (
        filter_by_keys(records, duplicate_hashes, "record_hash")
        .groupBy(match_key)
        .agg(sort_array(collect_set("source_folder")).alias("sources"))
        .where(size("sources") > 1)
        .groupBy("sources", "transaction_date")
        .agg(
            count("*").alias("twins"),
            F.min(ID).alias("min_id"),
            F.max(ID).alias("max_id"),
        )
    )
    return (
        explode_head_tail(source_sets, "sources", "source_a")
        .withColumn("source_b", explode("sources"))
        .groupBy("source_a", "source_b", "transaction_date")
        .agg(F.sum("twins").alias("twins"), *id_range)
    )
