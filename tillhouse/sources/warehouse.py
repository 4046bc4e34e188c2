"""The warehouse: the 50 typed fact tables and the loader's control tables, committed atomically.

Facts are partitioned by period and shop bucket, sorted by fact table, and unique by record key. A load rewrites only
the partitions that gain or lose a record. Replaced and deleted rows move to ``replaced_facts``. Every row carries the
``version`` that wrote it, so the two tables together provide the changes since any version.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import asdict, replace
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_set, count, lit, struct, when

from tillhouse.concurrency import run_concurrently
from tillhouse.errors import InvalidRequestError
from tillhouse.file_format import TILL_FORMAT, FileFormat
from tillhouse.functions.partitions import BUCKET, PERIOD, Partitioning, id_block
from tillhouse.functions.records import date_sql, leading_fields_sql
from tillhouse.layouts import RECORD_KEY_ID_FIRST, ID, LAYOUT_BY_TABLE
from tillhouse.operators.changes import CHANGE_COLUMNS, is_write, build_key_prefilter
from tillhouse.operators.decoding import decode_records
from tillhouse.operators.joins import (
    BROADCAST_BYTES_LIMIT,
    broadcast_within,
    total_bytes,
)
from tillhouse.scratch import materialize, persist_with_metrics, stash, stash_lines
from tillhouse.sources.commits import Attempt, Commit, Partition, exclude_rows
from tillhouse.sources.fact_tables import LINEAGE_COLUMNS
from tillhouse.sources.operation_log import OperationLog
from tillhouse.sources.schemas import (
    LEDGER,
    LIFECYCLE_EVENTS,
    LOAD_LEDGER,
    OPERATION_EVENTS,
    STAGES,
    Table,
)
from tillhouse.sources.tables import TableFolder, Tables
from tillhouse.store import ALL_RECORDS, PhysicalTable, FactStore

#: Whether a record was loaded manually, bypassing the ledger.
MANUAL_LOAD_COLUMN = "by_hand"

FACTS = Table(
    ALL_RECORDS.name,
    f"""{ALL_RECORDS.schema}, delivery_seq BIGINT, line_no BIGINT, {MANUAL_LOAD_COLUMN} BOOLEAN, version BIGINT, {PERIOD} INT,
    {BUCKET} INT""",
    partition_by=(PERIOD, BUCKET),
    sort_by=("table_name", "transaction_date", "source_folder", ID),
    options=(
        ("compression", "zstd"),
        # IDs repeat across sources, so min/max statistics cannot skip files in an ID lookup. A Bloom filter can.
        (f"parquet.bloom.filter.enabled#{ID}", "true"),
        (f"parquet.bloom.filter.fpp#{ID}", "0.001"),
        (f"parquet.bloom.filter.candidates.number#{ID}", "9"),
        ("parquet.bloom.filter.adaptive.enabled", "true"),
    ),
)
#: An index from source and ID block to the periods that have held matching records. The record key has no date, so
#: without this index, finding the records that a load replaces would require scanning the keys of every period.
ID_BLOCKS = Table(
    "id_blocks",
    f"source_folder STRING, id_block BIGINT, {PERIOD} INT, {BUCKET} INT",
    partition_by=(BUCKET,),
)

_BOOTSTRAP_TABLES = {LOAD_LEDGER: LEDGER, LIFECYCLE_EVENTS: STAGES}
_PARTITIONING_KEY = "partitioning"
# Every task repeats code generation for the decoder, which takes as long as decoding thousands of records.
_MIN_RECORDS_PER_TASK = 25_000
# Files below this size are compacted with their partition's new records, so that small files do not accumulate.
_BYTES_WORTH_A_FILE = 1024 * 1024
# The changed keys are broadcast to several joins, each of which builds a hash table of a few times their size.
_KEY_EXPANSION_FACTOR = 8


class WarehouseSnapshot(Tables):
    """A point-in-time view of the warehouse, isolated from later commits.

    Tables that the warehouse does not manage, such as the roster, are read from ``<root>/<name>.parquet``.
    """

    def __init__(self, warehouse: Warehouse, commit: Commit) -> None:
        self.commit = commit
        self.version = commit.version
        self._warehouse = warehouse

    @cached_property
    def partitioning(self) -> Partitioning:
        """The partitioning scheme of the facts, which cannot change after the first commit."""
        requested = self._warehouse.partitioning
        saved = self.commit.notes.get(_PARTITIONING_KEY)
        if requested and saved and requested != Partitioning(**saved):
            raise InvalidRequestError(
                f"{self.commit.root} is already partitioned by {saved}"
            )
        return Partitioning(**saved) if saved else requested or Partitioning()

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a managed table or some of its partitions. Until its first write, return all of its bootstrap rows."""
        read_bootstrap = (
            None
            if self.commit.has(table)
            else self._warehouse.opening_tables.get(table)
        )
        return (
            read_bootstrap(self.partitioning)
            if read_bootstrap
            else self.commit.read(table, partitions)
        )

    def written_since(self, table: Table, version: int) -> DataFrame:
        """Return the rows of a table that were written after ``version``. Bootstrap rows have version 0."""
        return self.read(table, self.commit.partitions(table, after=version)).where(
            col("version") > version
        )

    def replaced_since(self, table: Table, version: int) -> DataFrame:
        """Return the fact or ledger rows that existed at ``version`` and have since been replaced or deleted."""
        newer_partitions = self.commit.partitions(table.history, after=version)
        return (
            self.read(table.history, newer_partitions)
            .where(col("version") <= version)
            .drop("replaced_in")
        )

    def control_table(self, table: Table) -> DataFrame:
        if table == OPERATION_EVENTS:
            return self._warehouse.operations.events()
        if table in _BOOTSTRAP_TABLES:
            return self.read(_BOOTSTRAP_TABLES[table]).drop("version")
        return TableFolder(self._warehouse.spark, self._warehouse.root).control_table(
            table
        )

    def stacked(self, physical_table: PhysicalTable) -> DataFrame:
        return replace(self.store, extra_columns=(PERIOD, BUCKET)).restacked(
            physical_table
        )

    @cached_property
    def store(self) -> FactStore:
        """The fact tables, with lineage columns identifying each row's source file and line."""
        return FactStore(
            [ALL_RECORDS],
            cache(lambda _: self.partitioning.labelled(self.read(FACTS))),
            LINEAGE_COLUMNS,
        )


class WarehouseUpdate:
    """A pending warehouse transaction that stages the changes for one commit."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.before = warehouse.view()
        self.attempt = Attempt(self.before.commit)
        self.attempt.notes[_PARTITIONING_KEY] = asdict(self.before.partitioning)
        self.warehouse = warehouse

    @property
    def after(self) -> WarehouseSnapshot:
        """A snapshot that includes the changes staged so far."""
        return WarehouseSnapshot(self.warehouse, self.attempt.preview())

    def apply(
        self,
        changes_df: DataFrame,
        file_format: FileFormat = TILL_FORMAT,
        by_hand: bool = False,
    ) -> DataFrame:
        """Decode changes, one per record key, and apply them to the fact tables. Returns the persisted changes."""
        split_df = self.warehouse.kept(changes_df).selectExpr(
            *CHANGE_COLUMNS, f"{leading_fields_sql('raw_line')} AS fields"
        )
        dated_df = split_df.selectExpr(
            *CHANGE_COLUMNS, f"{date_sql('fields')} AS transaction_date"
        )

        def decode_upserts(upserts_df: DataFrame, change_count: int) -> DataFrame:
            upserts_df = upserts_df.coalesce(
                change_count // _MIN_RECORDS_PER_TASK + 1
            ).withColumn(MANUAL_LOAD_COLUMN, lit(by_hand))
            return decode_records(
                upserts_df,
                [*LINEAGE_COLUMNS, MANUAL_LOAD_COLUMN, "version", PERIOD, BUCKET],
                file_format,
            )

        return self._change_facts(
            dated_df.withColumn("is_write", is_write()), decode_upserts
        ).select(CHANGE_COLUMNS)

    def put(self, facts_df: DataFrame, deleted: DataFrame | None = None) -> None:
        """Delete the records whose keys are in ``deleted``, and upsert ``facts_df`` by record key."""
        changes_df = facts_df.withColumn("is_write", lit(True))
        if deleted is not None:
            changes_df = changes_df.unionByName(
                deleted.select(RECORD_KEY_ID_FIRST), allowMissingColumns=True
            )
        self._change_facts(
            changes_df, lambda upserts_df, _: upserts_df.selectExpr(*FACTS.columns)
        )

    def merge(
        self, table: Table, df: DataFrame, replaced_df: DataFrame | None = None
    ) -> None:
        """Run :meth:`Attempt.merge` with ``version`` set. A table's first write copies its bootstrap rows."""
        df = df.withColumn("version", self._version).selectExpr(*table.columns)
        if table in self.warehouse.opening_tables and not self.attempt.preview().has(
            table
        ):
            df = df.unionByName(exclude_rows(self.before.read(table), replaced_df))
        self.attempt.merge(table, df, replaced_df)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key."""
        df = materialize(df)
        self.merge(table, df, df.select(*table.key))

    def keep_replaced(self, table: Table, df: DataFrame) -> None:
        """Append the rows that this update removes from a table to its history table."""
        pending_commit = self.attempt.preview()
        history_partitions = {(self.attempt.version,)}
        df = df.withColumn("replaced_in", self._version)
        if history_partitions <= pending_commit.partitions(table.history):
            df = df.unionByName(pending_commit.read(table.history, history_partitions))
        self.attempt.overwrite(table.history, df, history_partitions)

    def commit(self) -> WarehouseSnapshot:
        """Commit all staged changes atomically."""
        unwritten_tables = [
            table
            for table in self.warehouse.opening_tables
            if not self.attempt.preview().has(table)
        ]
        copy_jobs = [
            partial(self.attempt.overwrite, table, self.before.read(table))
            for table in unwritten_tables
        ]
        run_concurrently(self.warehouse.spark, copy_jobs)
        return WarehouseSnapshot(self.warehouse, self.attempt.commit())

    @property
    def _version(self) -> Column:
        return lit(self.attempt.version).cast("long")

    def _change_facts(
        self, changes_df: DataFrame, to_facts: Callable[[DataFrame, int], DataFrame]
    ) -> DataFrame:
        """Delete the records whose keys are in ``changes_df``, and insert its ``is_write`` rows via ``to_facts``."""
        changes_df, metrics = persist_with_metrics(
            stash_lines,
            changes_df.withColumns(self.before.partitioning.columns()),
            count=count("*"),
            key_bytes=total_bytes(changes_df.select(RECORD_KEY_ID_FIRST)),
            buckets=collect_set(BUCKET),
            filled=collect_set(when(col("is_write"), struct(PERIOD, BUCKET))),
        )
        if not metrics.count:
            return changes_df
        keys_df = changes_df.select(RECORD_KEY_ID_FIRST)
        can_broadcast = (
            metrics.key_bytes * _KEY_EXPANSION_FACTOR <= BROADCAST_BYTES_LIMIT
        )
        prefilter = (
            (lambda df, how: df.join(broadcast(keys_df), RECORD_KEY_ID_FIRST, how))
            if can_broadcast
            else build_key_prefilter(keys_df)
        )

        def filter_changed(df: DataFrame) -> DataFrame:
            df = prefilter(df, "left_semi")
            return (
                df
                if can_broadcast
                else df.join(keys_df, RECORD_KEY_ID_FIRST, "left_semi")
            )

        snapshot = self.after
        upsert_partitions = set(map(tuple, metrics.filled))
        buckets = {(bucket,) for bucket in metrics.buckets}
        candidate_partitions = {
            partition
            for partition in snapshot.commit.partitions(FACTS) - upsert_partitions
            if partition[1:] in buckets
        }
        if candidate_partitions:
            blocks_df = (
                _select_id_blocks(changes_df)
                .select("source_folder", "id_block")
                .distinct()
            )
            matched_blocks_df = snapshot.read(ID_BLOCKS, buckets).join(
                broadcast_within(blocks_df, metrics.key_bytes), blocks_df.columns
            )
            candidate_partitions &= _collect_partitions(matched_blocks_df)
        partitions = upsert_partitions | (
            _collect_partitions(
                filter_changed(snapshot.read(FACTS, candidate_partitions))
            )
            if candidate_partitions
            else set()
        )
        existing_df = snapshot.read(FACTS, partitions)
        upserts_df = changes_df.where("is_write").withColumn("version", self._version)
        replaced_df, false_positives_df = (
            (filter_changed(existing_df), None)
            if can_broadcast
            else _split_by_keys(prefilter(existing_df, "left_semi"), keys_df)
        )

        def write_facts() -> None:
            to_compact_df, carryover_df = existing_df, None
            if snapshot.commit.has_file_of(_BYTES_WORTH_A_FILE, FACTS, partitions):
                is_large_file = (
                    existing_df.metadataColumn("_metadata")["file_size"]
                    >= _BYTES_WORTH_A_FILE
                )
                to_compact_df = existing_df.where(~is_large_file)
                carryover_df = prefilter(existing_df.where(is_large_file), "left_anti")
            merged_df = prefilter(to_compact_df, "left_anti").unionByName(
                to_facts(upserts_df, metrics.count)
            )
            self.attempt.overwrite(
                FACTS,
                (
                    merged_df
                    if false_positives_df is None
                    else merged_df.unionByName(false_positives_df)
                ),
                partitions,
                carryover_df,
            )

        def write_id_blocks() -> None:
            all_blocks_df = snapshot.read(ID_BLOCKS, buckets).union(
                _select_id_blocks(upserts_df)
            )
            self.attempt.overwrite(ID_BLOCKS, all_blocks_df.distinct(), buckets)

        jobs = [
            write_facts,
            write_id_blocks,
            lambda: self.keep_replaced(FACTS, replaced_df),
        ]
        run_concurrently(self.warehouse.spark, jobs)
        return changes_df


class Warehouse:
    """A warehouse under ``root``, which need not exist yet.

    Args:
        opening: Historical facts, ledger and lifecycle events to bootstrap from, such as a database dump. They are
            read in place until the first commit copies them in, after which they are no longer needed.
        fact_tables: The fact tables to store, for a data mart that needs only a subset. Records of the other tables
            are still validated and listed in the ledger.
        partitioning: Overrides the default partitioning scheme of a new warehouse's facts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        opening: Tables | None = None,
        fact_tables: Collection[str] | None = None,
        partitioning: Partitioning | None = None,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.fact_tables = frozenset(fact_tables or LAYOUT_BY_TABLE)
        self.partitioning = partitioning
        self.operations = OperationLog(spark, self.root)
        if unknown_tables := sorted(self.fact_tables - LAYOUT_BY_TABLE.keys()):
            raise ValueError(f"unknown fact tables {unknown_tables}")
        #: Maps each bootstrap table to the function that reads it.
        self.opening_tables = self._tables_of(opening) if opening else {}

    def kept(self, df: DataFrame) -> DataFrame:
        """Filter to the rows that belong to this warehouse's fact tables."""
        stores_all_tables = len(self.fact_tables) == len(LAYOUT_BY_TABLE)
        return (
            df
            if stores_all_tables
            else df.where(col("table_name").isin(*self.fact_tables))
        )

    def view(self) -> WarehouseSnapshot:
        """Return a snapshot of the latest commit."""
        return WarehouseSnapshot(self, Commit.last(self.spark, self.root))

    def begin(self) -> WarehouseUpdate:
        """Begin a new transaction."""
        return WarehouseUpdate(self)

    def _tables_of(
        self, opening: Tables
    ) -> dict[Table, Callable[[Partitioning], DataFrame]]:
        store = opening.store
        store = replace(
            store,
            stacks=[
                physical_table
                for physical_table in store.stacks
                if self.fact_tables & set(physical_table.tables)
            ],
        )
        bootstrap_cols = {"version": lit(0).cast("long")}

        def read_control_table(table: Table, _: Partitioning) -> DataFrame:
            return opening.control_table(table).withColumns(bootstrap_cols)

        def read_facts(partitioning: Partitioning) -> DataFrame:
            metadata_cols = {
                **dict.fromkeys(LINEAGE_COLUMNS, lit(None).cast("long")),
                MANUAL_LOAD_COLUMN: lit(False),
                **bootstrap_cols,
            }
            return self.kept(store.restacked(ALL_RECORDS)).withColumns(
                metadata_cols | partitioning.columns()
            )

        def read_id_blocks(partitioning: Partitioning) -> DataFrame:
            return _select_id_blocks(
                self.kept(store.keys()).withColumns(partitioning.columns())
            ).distinct()

        control_readers = {
            target_table: partial(read_control_table, source_table)
            for source_table, target_table in _BOOTSTRAP_TABLES.items()
        }
        return {**control_readers, FACTS: read_facts, ID_BLOCKS: read_id_blocks}


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open ``folder`` as the latest warehouse snapshot, or as plain Parquet tables if it has no commits."""
    snapshot = Warehouse(spark, folder).view()
    return snapshot if snapshot.version > 0 else TableFolder(spark, folder)


def as_store(facts_df: DataFrame) -> FactStore:
    """Wrap rows of the facts table or its history table in a :class:`FactStore`."""
    return FactStore(
        [ALL_RECORDS], lambda _: facts_df, (*LINEAGE_COLUMNS, MANUAL_LOAD_COLUMN)
    )


def _split_by_keys(
    records_df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split records into ``(matched, unmatched)`` by record key, using a single join."""
    records_df = stash(
        records_df.join(
            keys_df.distinct().withColumn("has_key", lit(True)),
            RECORD_KEY_ID_FIRST,
            "left",
        )
    )
    return records_df.where("has_key").drop("has_key"), records_df.where(
        "has_key IS NULL"
    ).drop("has_key")


def _select_id_blocks(records_df: DataFrame) -> DataFrame:
    return records_df.select("source_folder", id_block(), PERIOD, BUCKET)


def _collect_partitions(df: DataFrame) -> set[Partition]:
    return set(map(tuple, df.select(PERIOD, BUCKET).distinct().collect()))
