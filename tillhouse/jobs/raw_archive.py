"""Byte-for-byte archive of raw till files, so the landing folder only needs to retain runs in progress.

The archive is two Parquet tables that are committed together: ``raw_files`` lists every file, and ``raw_chunks``
stores file contents, deduplicated by hash. This module never deletes landed files. Archiving reports which runs are
safely stored, and the owner of the landing folder can then delete those.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    sequence,
    sha2,
    split,
    when,
    zeroifnull,
)

from tillhouse.functions.expressions import first_matching_label
from tillhouse.operators.inventory import is_hidden
from tillhouse.operators.joins import join_skewed_lookup, filter_by_keys
from tillhouse.scratch import materialize, persist_with_metrics
from tillhouse.sources import file_tasks
from tillhouse.sources.commits import Attempt, Commit
from tillhouse.sources.hadoop import HadoopFolder
from tillhouse.sources.landing import Run, open_landing
from tillhouse.sources.loose_files import repartition_by_size
from tillhouse.sources.schemas import LISTING_DDL, Table

#: ``stored_in`` is the commit version that first stored a file's content, and identifies the partition of its chunks.
RAW_FILES = Table(
    "raw_files",
    f"{LISTING_DDL}, path STRING, size_bytes BIGINT, content_hash STRING, stored_in BIGINT",
    partition_by=("run_id",),
)
#: One row per chunk: ``start`` is its byte offset and ``size_bytes`` the file size. An empty file has one empty chunk.
RAW_CHUNKS = Table(
    "raw_chunks",
    "content_hash STRING, size_bytes BIGINT, start BIGINT, content BINARY, stored_in BIGINT",
    partition_by=("stored_in",),
    options=(("compression", "zstd"),),
)
CHUNK_BYTES = 1024 * 1024

_CONTENT_KEY = ["content_hash", "stored_in"]


def archive_runs(
    spark: SparkSession, landing: str, archive: str, runs: Sequence[Run]
) -> DataFrame:
    """Copy the files of completed runs into the archive and return a report per run and source.

    Empty, skipped and unparsable files are archived; hidden files are ignored. A file counts in ``files_archived``
    only after its bytes are read back from the archive and match its hash. Unexpected files (which have a null source)
    and unreadable or modified files count in ``files_left``, with a sample in ``first_issue``, and do not block other
    files. The job is atomic and idempotent: a failure leaves no visible changes, and a rerun adds only missing files.
    """
    deliveries = open_landing(spark, landing, runs)
    root = HadoopFolder(spark, landing).uri
    listing = repartition_by_size(
        deliveries.located.where(~is_hidden()), deliveries.size, "path"
    )
    schema = f"{listing.schema.toDDL()}, content_hash STRING, issue STRING"
    files = materialize(
        listing.mapInArrow(partial(file_tasks.try_hashing, root=root), schema)
    )

    commit = Commit.last(spark, archive)
    partitions = [(run.run_id,) for run in runs]
    new_files = files.dropna(subset="content_hash").join(
        commit.read(RAW_FILES, partitions), "path", "left_anti"
    )
    if not new_files.isEmpty():
        transaction = Attempt(commit)
        transaction.merge(
            RAW_FILES,
            new_files.join(
                _store_contents(transaction, new_files, root), "content_hash"
            ),
        )
        commit = transaction.commit()
    return _build_archive_report(
        files, commit.read(RAW_FILES, partitions), deliveries.strays
    )


def restore_runs(
    spark: SparkSession, landing: str, archive: str, runs: Sequence[Run]
) -> int:
    """Restore the archived files of ``runs`` to their original landing paths and return the number restored.

    Existing files are never overwritten. If any file to restore is corrupt, nothing is restored, because a load would
    treat the corrupt content as a correction.
    """
    commit = Commit.last(spark, archive)
    root = HadoopFolder(spark, landing).made().uri
    deliveries = open_landing(spark, landing, runs)
    missing = commit.read(RAW_FILES, [(run.run_id,) for run in runs])
    for existing_files in filter(None, [deliveries.located, deliveries.strays]):
        missing = missing.join(existing_files, "path", "left_anti")
    missing, metrics = persist_with_metrics(
        materialize, missing, size=F.sum("size_bytes"), folders=collect_set("stored_in")
    )
    if not metrics.folders:
        return 0
    chunks = filter_by_keys(
        commit.read(RAW_CHUNKS, [(version,) for version in metrics.folders]),
        missing,
        "content_hash",
    )
    if corrupt_file := missing.join(
        _find_intact_contents(chunks), _CONTENT_KEY, "left_anti"
    ).first():
        raise OSError(f"the archived bytes of {corrupt_file.path} are damaged")
    file_chunks = chunks.join(
        missing.select("path", *_CONTENT_KEY), _CONTENT_KEY
    ).select("path", "start", "content")
    sorted_chunks = repartition_by_size(
        file_chunks, metrics.size, "path"
    ).sortWithinPartitions("path", "start")
    with file_tasks.work_folder(root) as work_dir:
        return sorted_chunks.mapInArrow(
            partial(file_tasks.write_chunks, root=root, work=work_dir), "path STRING"
        ).count()


def audit_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Return every archived file with ``copies`` (files sharing its content) and ``is_intact`` (a fresh hash check)."""
    commit = Commit.last(spark, archive)
    files = commit.read(RAW_FILES)
    intact = _find_intact_contents(commit.read(RAW_CHUNKS)).withColumn(
        "is_intact", lit(True)
    )
    contents = (
        files.groupBy(_CONTENT_KEY)
        .agg(count("*").alias("copies"))
        .join(intact, _CONTENT_KEY, "left")
    )
    return (
        join_skewed_lookup(files, contents, _CONTENT_KEY)
        .select(*files.columns, "copies", "is_intact")
        .fillna(False, "is_intact")
    )


def _store_contents(attempt: Attempt, files: DataFrame, root: str) -> DataFrame:
    """Write the contents of ``files`` not yet archived, and return the keys of existing and newly verified contents."""
    contents = files.groupBy("content_hash").agg(
        F.min("path").alias("path"), F.max("size_bytes").alias("size_bytes")
    )
    existing_keys = (
        filter_by_keys(attempt.preview().read(RAW_FILES), contents, "content_hash")
        .select(_CONTENT_KEY)
        .distinct()
    )
    is_new = col("stored_in").isNull()
    new_bytes = zeroifnull(F.sum(when(is_new, col("size_bytes"))))
    contents, metrics = persist_with_metrics(
        materialize,
        contents.join(existing_keys, "content_hash", "left"),
        size=new_bytes,
    )

    offsets = sequence(
        lit(0), greatest(col("size_bytes") - 1, lit(0)), lit(CHUNK_BYTES)
    )
    ranges = (
        contents.where(is_new)
        .fillna(attempt.version, "stored_in")
        .withColumn("start", explode(offsets))
    )
    reader = partial(file_tasks.read_chunks, root=root, chunk_bytes=CHUNK_BYTES)
    chunks = repartition_by_size(ranges, metrics.size, "path", "start").mapInArrow(
        reader, f"{ranges.schema.toDDL()}, content BINARY"
    )
    attempt.overwrite(RAW_CHUNKS, chunks)
    verified_keys = _find_intact_contents(
        attempt.preview().read(RAW_CHUNKS, [(attempt.version,)])
    )
    return materialize(
        contents.where(~is_new).select(_CONTENT_KEY).union(verified_keys)
    )


def _find_intact_contents(chunks: DataFrame) -> DataFrame:
    """Return the keys of contents whose chunks match their hash. Only multi-chunk contents are shuffled."""
    is_single_chunk = length("content") == col("size_bytes")
    single_chunk_keys = chunks.where(
        is_single_chunk & (sha2("content", 256) == col("content_hash"))
    ).select(_CONTENT_KEY)
    multi_chunk_df = (
        chunks.where(~is_single_chunk)
        .repartition(*_CONTENT_KEY)
        .sortWithinPartitions(*_CONTENT_KEY, "start")
    )
    hashed = multi_chunk_df.mapInArrow(
        partial(file_tasks.hash_chunks, key=_CONTENT_KEY),
        f"{single_chunk_keys.schema.toDDL()}, found STRING",
    )
    return single_chunk_keys.union(
        hashed.where(col("found") == col("content_hash")).select(_CONTENT_KEY)
    )


def _build_archive_report(
    files: DataFrame, archived: DataFrame, strays: DataFrame | None
) -> DataFrame:
    archived_hash = col("archived_hash")
    issue = col("issue")
    mismatch = first_matching_label(
        {
            "changed while it was copied": archived_hash.isNull(),
            "changed since it was archived": archived_hash != col("content_hash"),
        }
    )
    file_results = files.join(
        archived.select("path", col("content_hash").alias("archived_hash")),
        "path",
        "left",
    )
    file_results = file_results.withColumn("issue", coalesce(issue, mismatch))
    if strays is not None:
        run_id = split("path", "/")[1].cast("long").alias("run_id")
        unexpected_files = strays.select(run_id, "path", col("reason").alias("issue"))
        file_results = file_results.unionByName(
            unexpected_files, allowMissingColumns=True
        )
    return file_results.groupBy("run_id", "source_folder").agg(
        count_if(issue.isNull()).alias("files_archived"),
        zeroifnull(F.sum(when(issue.isNull(), col("size_bytes")))).alias(
            "bytes_archived"
        ),
        count(issue).alias("files_left"),
        F.min(concat("path", lit(": "), issue)).alias("first_issue"),
    )
