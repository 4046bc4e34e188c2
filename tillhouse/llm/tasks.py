"""Helpers for running vectorized text functions in Spark tasks on size-bounded slices of each batch."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import sizes_to_offsets, iter_batch_ranges
from tillhouse.scratch import new_scratch_path
from tillhouse.session import unless_set
from tillhouse.sources.hadoop import HadoopFolder

MIB = 1 << 20
MAX_SLICE_ROWS = 8192

Batches = Iterator[pa.RecordBatch]
Fields = Mapping[str, np.ndarray | pa.Array | list]

_contexts_with_package = weakref.WeakSet()


def text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of at most ``slice_bytes``. A longer text gets its own slice and is never split.

    ``texts`` may also hold lists of token ids, in which case each id counts as one byte.
    """
    is_list = pa.types.is_list(texts.type) or pa.types.is_large_list(texts.type)
    offsets = sizes_to_offsets(
        (pc.list_value_length if is_list else pc.binary_length)(texts)
        .fill_null(0)
        .to_numpy()
    )
    return (
        slice(start, stop)
        for start, stop in iter_batch_ranges(offsets, slice_bytes, MAX_SLICE_ROWS)
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., Fields],
    schema: str,
    slice_bytes: int = MIB,
    streamed: bool = False,
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct with the fields of ``schema``.

    ``func`` takes one Arrow array per UDF argument, starting with the texts, and returns one array per field.
    With ``streamed``, an iterator UDF emits each slice's result immediately, which suits output that is larger than
    the input. Spark cannot run an iterator UDF in the same worker as other UDFs.
    """
    _ship_package(spark)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_slices(columns: tuple[pa.Array, ...]) -> Iterator[pa.Array]:
        for row_slice in text_slices(columns[0], slice_bytes):
            values = func(*[column[row_slice] for column in columns])
            arrays = [pa.array(values[field.name], field.type) for field in fields]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array([], pa.struct(fields)), *process_slices(columns)]
        )

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from process_slices(batch if isinstance(batch, tuple) else (batch,))
        # Python workers are reused across tasks and would otherwise hold their largest batch's memory in later stages.
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches if streamed else process_batch, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, after making this package available on the executors."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which actions delete their shuffle files on completion, for steps that materialize results."""
    return unless_set(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per SparkContext, so they do not need it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("tillhouse"), "tillhouse"
        ):
            archive.writestr(name, source)
    folder = HadoopFolder(spark, new_scratch_path(spark, "code"))
    folder.publish("tillhouse-tasks.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/tillhouse-tasks.zip")
    _contexts_with_package.add(spark.sparkContext)


def _iter_source_files(package: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
