"""Helpers that persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.frames import save_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, use a temporary one in local mode and raise otherwise."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tillhouse/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint so that they can be reused without recomputation."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def stash(rows: DataFrame, *partition_by: str, **options: str) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table, partitioned by ``partition_by``.

    Prefer this to :func:`materialize` for wide rows, where later reads benefit from column pruning, and in loops: a
    checkpoint retains its plan's size estimate, and estimates that multiply each iteration soon take minutes to compute.
    """
    scoped_dir = _scoped_scratch_dir.get()
    path = (
        f"{scoped_dir}/{uuid.uuid4().hex}"
        if scoped_dir
        else new_scratch_path(rows.sparkSession, "stash")
    )
    return save_table(rows, path, partition_by, **options)


def stash_lines(rows: DataFrame) -> DataFrame:
    """Call :func:`stash` with Zstandard, which compresses text records much better than Spark's default codec."""
    return stash(rows, compression="zstd")


def persist_with_metrics(
    keep: Callable[[DataFrame], DataFrame], rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, SimpleNamespace]:
    """Persist ``rows`` with ``keep`` (e.g. :func:`stash`) and collect observed ``aggregates`` without an extra job."""
    observation = Observation()
    persisted_df = keep(
        rows.observe(
            observation, *[column.alias(name) for name, column in aggregates.items()]
        )
    )
    return persisted_df, SimpleNamespace(**observation.get)


@contextmanager
def releasing_stashes(spark: SparkSession) -> Iterator[None]:
    """Redirect :func:`stash` output to a temporary directory that is deleted on exit, even after an exception.

    Results needed after the ``with`` block must be saved or checkpointed with :func:`materialize` inside it.
    """
    scratch_dir = new_scratch_path(spark, "stashes")
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    fs.mkdirs(path)
    token = _scoped_scratch_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        fs.delete(path, True)
