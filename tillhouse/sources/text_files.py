"""Distributed reads and writes of arbitrarily large files in the till text format."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    url_decode,
    url_encode,
    when,
    zeroifnull,
)

from tillhouse.file_format import EXPORT_HEADER
from tillhouse.operators.joins import make_broadcast_hint
from tillhouse.scratch import materialize, persist_with_metrics, stash_lines
from tillhouse.sources import file_tasks
from tillhouse.sources.hadoop import HadoopFolder
from tillhouse.sources.loose_files import (
    PART_BYTES,
    repartition_by_size,
    list_files,
    repartition_by_path,
)

_SOURCE_FOLDER_PREFIX = "source-"
_HIDDEN_PATH_PATTERN = r"(^|/)[._]"
_BYTE_ORDER_MARK = "\ufeff"


def encode_folder_name(text: Column) -> Column:
    """Reversibly encode text as a single path segment: ``K1/MAIN`` becomes ``source-K1%2FMAIN``."""
    return concat(
        lit(_SOURCE_FOLDER_PREFIX), replace(url_encode(text), lit("+"), lit("%20"))
    )


def decode_folder_name(name: Column) -> Column:
    """Decode a folder name produced by :func:`encode_folder_name`."""
    return url_decode(substr(name, lit(len(_SOURCE_FOLDER_PREFIX) + 1)))


def sort_record_lines(
    records_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each record's ``keys`` and ``line``, globally sorted into balanced partitions regardless of key skew.

    ``slice`` is the partition ID, and ``row`` is consecutive within each partition.
    """
    position_cols = [
        spark_partition_id().cast("long").alias("slice"),
        monotonically_increasing_id().alias("row"),
    ]
    return records_df.orderBy(*keys, *order_by).select(
        *keys, col("record_line").alias("line"), *position_cols
    )


def write_export_files(lines_df: DataFrame, path: Column, root: str) -> DataFrame:
    """Write each group from :func:`sort_record_lines` as a UTF-8 file under ``root``, at a ``path`` based on its keys.

    Returns one row per file: its ``path``, its number of ``records``, and its per-partition chunks in ``pieces``.

    A large file is written in parallel by many tasks. The only step that runs in a single task per file is
    concatenating the header and the chunks' bytes.
    """
    root = HadoopFolder(lines_df.sparkSession, root).uri
    with file_tasks.work_folder(root) as work_dir:
        terminated_df = lines_df.select(
            "slice", "row", path.alias("path"), concat("line", lit("\n")).alias("line")
        )
        chunks_df = terminated_df.mapInArrow(
            partial(file_tasks.write_slice, root=root, work=work_dir),
            file_tasks.OUTPUT_CHUNKS_DDL,
        )
        sorted_chunks = sort_array(
            collect_list(struct("slice", "start", "size", "first_row", "lines"))
        )
        files_df = (
            repartition_by_path(chunks_df)
            .groupBy("path")
            .agg(F.sum("lines").alias("records"), sorted_chunks.alias("pieces"))
        )
        concat_chunks = partial(
            file_tasks.join_pieces, root=root, work=work_dir, header=EXPORT_HEADER
        )
        return materialize(files_df.mapInArrow(concat_chunks, files_df.schema))


def with_record_number(
    lines_df: DataFrame, files_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each line's 1-based ``position`` in its written file, without re-sorting. ``files_df`` must have ``keys``."""
    cumulative_lines = F.sum("lines").over(Window.partitionBy(*keys).orderBy("slice"))
    offset = cumulative_lines - col("lines") - col("first_row") + 1
    offsets_df = files_df.select(*keys, inline("pieces")).select(
        *keys, "slice", offset.alias("shift")
    )
    joined_df = lines_df.join(
        make_broadcast_hint(files_df)(offsets_df), [*keys, "slice"]
    )
    return joined_df.withColumn("position", col("row") + col("shift"))


def read_numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read every ``line`` of the UTF-8 ``.txt`` files under ``root``, with its file's ``uri`` and its ``line_number``.

    Files are listed and read on the executors, so the driver never holds their names. Large files are split at line
    boundaries, so no task needs a whole file. Files and folders whose names start with a dot or underscore are ignored.
    """
    root = HadoopFolder(spark, root).uri
    path = col("path")
    files_df = list_files(spark, root, [""]).where(
        path.endswith(".txt") & ~path.rlike(_HIDDEN_PATH_PATTERN)
    )
    files_df, metrics = persist_with_metrics(
        materialize,
        files_df.select(path, "size_bytes"),
        size=zeroifnull(F.sum("size_bytes")),
    )
    parts_df = files_df.mapInArrow(
        partial(file_tasks.cut_at_lines, root=root, part_bytes=PART_BYTES),
        file_tasks.PARTS_DDL,
    )
    parts_df = repartition_by_size(parts_df, metrics.size, "path", "start")
    contents_df = parts_df.mapInArrow(
        partial(file_tasks.read_parts, root=root),
        f"{file_tasks.PARTS_DDL}, content BINARY",
    )

    text = col("content").cast("string")
    line = col("line")
    split_df = contents_df.withColumns(
        {"uri": concat(lit(f"{root}/"), path), "lines": split(text, "\n")}
    )
    line_array = F.slice("lines", 1, size("lines") - text.endswith("\n").cast("int"))
    lines_df = split_df.select(
        "uri", "lines_before", posexplode(line_array).alias("index", "line")
    )
    line_number = col("lines_before") + col("index") + 1
    line_without_bom = when(
        (line_number == 1) & line.startswith(_BYTE_ORDER_MARK), substr(line, lit(2))
    ).otherwise(line)
    return stash_lines(
        lines_df.select(
            "uri", line_number.alias("line_number"), line_without_bom.alias("line")
        )
    )
