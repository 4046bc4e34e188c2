"""Executor-side functions for listing, reading and writing individual files.

Spark's built-in data sources are not suitable here: they skip names that start with a dot or an underscore, return no
row for an empty file, and generate their own output file names. Each task function consumes the Arrow batches of one
partition and yields Arrow batches. Paths are relative to a root directory, and all writes are idempotent.
"""

from __future__ import annotations

import hashlib
import itertools
import posixpath
import re
import shutil
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

from tillhouse.file_format import HEADER_LINES, MAX_LINE_BYTES

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

LISTED_FILES_DDL = "origin INT, path STRING, is_folder BOOLEAN, size_bytes BIGINT, modified_at TIMESTAMP_NTZ"
_LISTED_FILES_ARROW_SCHEMA = pa.schema(
    {
        "origin": pa.int32(),
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)
#: A file part consists of the file's first ``header_size`` bytes plus ``size`` bytes of whole lines at offset ``start``.
_PART_FIELDS = ["header_size", "start", "size", "lines_before"]
HASH_RESULT_DDL = f"content_hash STRING, size_bytes BIGINT, parts ARRAY<STRUCT<{', '.join(f'{name} BIGINT' for name in _PART_FIELDS)}>>"
_HASH_RESULT_ARROW_TYPES = {
    "content_hash": pa.string(),
    "size_bytes": pa.int64(),
    "parts": pa.list_(pa.struct(dict.fromkeys(_PART_FIELDS, pa.int64()))),
}
PARTS_DDL = f"path STRING, {', '.join(f'{name} BIGINT' for name in _PART_FIELDS)}"
_PARTS_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), **dict.fromkeys(_PART_FIELDS, pa.int64())}
)
OUTPUT_CHUNKS_DDL = "path STRING, slice BIGINT, start BIGINT, first_row BIGINT, size BIGINT, lines BIGINT"
_BYTES_PER_BATCH = 16 * 1024 * 1024
_BYTES_PER_READ = 1024 * 1024
_ROWS_PER_BATCH = 10_000
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_filesystem(root: str) -> fs.FileSystem:
    """Return an Arrow file system rooted at a fully qualified Hadoop path."""
    scheme, _, location = root.partition(":")
    if scheme == "file":
        return fs.SubTreeFileSystem("/" + location.lstrip("/"), fs.LocalFileSystem())
    filesystem, path = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{location}"
    )
    return fs.SubTreeFileSystem(path, filesystem)


@contextmanager
def work_folder(root: str) -> Iterator[str]:
    """Create a staging directory under ``root`` for one job's temporary files, and delete it on exit."""
    filesystem = open_filesystem(root)
    staging_dir = f"_work-{uuid.uuid4().hex}"
    filesystem.create_dir(staging_dir)
    try:
        yield staging_dir
    finally:
        filesystem.delete_dir(staging_dir)


@contextmanager
def _atomic_output_stream(
    files: fs.FileSystem, path: str, work: str
) -> Iterator[pa.NativeFile]:
    """Open a stream to a temporary file that is moved to ``path`` only after the write completes."""
    temp_path = f"{work}/{uuid.uuid4().hex}"
    with files.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    if parent_dir := posixpath.dirname(path):
        files.create_dir(parent_dir)
    files.move(temp_path, path)


def _to_record_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    while chunk := list(itertools.islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(zip(*chunk), schema.types)
            ],
            schema,
        )


def list_folders(batches: Batches, root: str, recursive: bool) -> Batches:
    """List the entries under each ``path``, or the path itself if it is a file. Missing paths yield no rows."""
    filesystem = open_filesystem(root)

    def list_entries(path: str) -> list[fs.FileInfo]:
        if (file_info := filesystem.get_file_info(path)).is_file:
            return [file_info]
        return filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True, recursive=recursive)
        )

    rows = (
        (origin, entry.path, not entry.is_file, entry.size, entry.mtime)
        for batch in batches
        for origin, path in zip(batch["origin"].to_pylist(), batch["path"].to_pylist())
        for entry in list_entries(path)
    )
    return _to_record_batches(rows, _LISTED_FILES_ARROW_SCHEMA)


def hash_files(batches: Batches, root: str, part_bytes: int) -> Batches:
    """Append the hash, size and parts of the file at each row's ``path``, reading ``part_bytes`` at a time."""
    filesystem = open_filesystem(root)
    for batch in batches:
        results = []
        for path in batch["path"].to_pylist():
            with filesystem.open_input_stream(path, compression=None) as stream:
                results.append(_hash_and_split(stream, part_bytes))
        for index, (name, arrow_type) in enumerate(_HASH_RESULT_ARROW_TYPES.items()):
            batch = batch.append_column(
                name, pa.array([result[index] for result in results], arrow_type)
            )
        yield batch


def _hash_and_split(
    stream: pa.NativeFile, part_bytes: int
) -> tuple[str, int, list[tuple]]:
    """Hash a file sequentially, recording split points in the same pass so that later steps can run in parallel."""
    digest, split_points = hashlib.sha256(), {0: 0}
    size = line_count = line_end = header_size = 0
    while chunk := stream.read(part_bytes):
        if line_count >= HEADER_LINES:
            split_points[line_end] = line_count - HEADER_LINES
        for newline_match in itertools.islice(
            re.finditer(b"\n", chunk), max(HEADER_LINES - line_count, 0)
        ):
            header_size = size + newline_match.end()
        if b"\n" in chunk:
            line_end = size + chunk.rindex(b"\n") + 1
        digest.update(chunk)
        size, line_count = size + len(chunk), line_count + chunk.count(b"\n")
    # Any longer part starts with an oversized line, and this many bytes are enough to flag the file as unreadable.
    max_part_bytes = part_bytes + (HEADER_LINES + 1) * MAX_LINE_BYTES
    parts = [
        (
            min(header_size, start, max_part_bytes),
            start,
            min(stop - start, max_part_bytes),
            split_points[start],
        )
        for start, stop in itertools.pairwise([*split_points, size])
    ]
    return digest.hexdigest(), size, parts


def cut_at_lines(batches: Batches, root: str, part_bytes: int) -> Batches:
    """Split each ``path`` into headerless, line-aligned parts. Files up to ``part_bytes`` form one part, unopened."""
    filesystem = open_filesystem(root)

    def split_file(path: str, size_bytes: int) -> Iterator[tuple]:
        start = line_count = 0
        if size_bytes > part_bytes:
            with filesystem.open_input_file(path) as file:
                while chunk := file.read(part_bytes):
                    if b"\n" in chunk:
                        stop = file.tell() - len(chunk) + chunk.rindex(b"\n") + 1
                        yield path, 0, start, stop - start, line_count
                        start, line_count = stop, line_count + chunk.count(b"\n")
        if start < size_bytes:
            yield path, 0, start, size_bytes - start, line_count

    return _to_record_batches(
        (
            part
            for batch in batches
            for row in batch.to_pylist()
            for part in split_file(**row)
        ),
        _PARTS_ARROW_SCHEMA,
    )


def read_parts(batches: Batches, root: str) -> Batches:
    """Append the ``content`` of each row's file part, yielding batches of a few megabytes."""
    filesystem = open_filesystem(root)

    def read_part(part: dict) -> bytes:
        with filesystem.open_input_file(part["path"]) as file:
            return file.read_at(part["header_size"], 0) + file.read_at(
                part["size"], part["start"]
            )

    return _with_content(batches, ["path", *_PART_FIELDS], read_part)


def try_hashing(batches: Batches, root: str) -> Batches:
    """Append the ``content_hash`` of each row's ``path`` or, if that cannot be read, the ``issue``."""
    filesystem = open_filesystem(root)

    def try_hash_file(path: str) -> tuple[str | None, str | None]:
        digest = hashlib.sha256()
        try:
            with filesystem.open_input_stream(path, compression=None) as stream:
                while chunk := stream.read(_BYTES_PER_READ):
                    digest.update(chunk)
        except OSError as error:
            return None, f"cannot be read: {error}"
        return digest.hexdigest(), None

    for batch in batches:
        results = [try_hash_file(path) for path in batch["path"].to_pylist()]
        for index, name in enumerate(["content_hash", "issue"]):
            batch = batch.append_column(
                name, pa.array([result[index] for result in results], pa.string())
            )
        yield batch


def read_chunks(batches: Batches, root: str, chunk_bytes: int) -> Batches:
    """Append the ``content`` of each row's ``path`` from ``start`` on. It is empty if the file cannot be read."""
    filesystem = open_filesystem(root)

    def read_chunk(chunk: dict) -> bytes:
        try:
            with filesystem.open_input_file(chunk["path"]) as file:
                return file.read_at(
                    min(chunk_bytes, chunk["size_bytes"] - chunk["start"]),
                    chunk["start"],
                )
        except OSError:
            return b""

    return _with_content(batches, ["path", "start", "size_bytes"], read_chunk)


def hash_chunks(batches: Batches, key: Sequence[str]) -> Batches:
    """Group consecutive rows by ``key`` and yield each key with the hash of the group's ``content`` as ``found``."""
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(batch.select(key).to_pylist(), batch["content"])
    )
    for key_values, group in itertools.groupby(chunks, key=lambda chunk: chunk[0]):
        digest = hashlib.sha256()
        for _, content in group:
            digest.update(content.as_py())
        yield pa.RecordBatch.from_pylist([{**key_values, "found": digest.hexdigest()}])


def write_chunks(batches: Batches, root: str, work: str) -> Batches:
    """Group consecutive rows by ``path``, write each group's ``content`` to that file, and yield the paths."""
    filesystem = open_filesystem(root)
    for path, groups in itertools.groupby(
        _group_consecutive_paths(batches), key=lambda group: group[0]
    ):
        with _atomic_output_stream(filesystem, path, work) as stream:
            for _, rows in groups:
                stream.writelines(rows["content"].to_pylist())
        yield pa.record_batch({"path": [path]})


def _with_content(
    batches: Batches, columns: Sequence[str], read_content: Callable[[dict], bytes]
) -> Batches:
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, row in enumerate(batch.select(columns).to_pylist(), start=1):
            contents.append(read_content(row))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def write_files(batches: Batches, root: str, work: str) -> Batches:
    """Write each row's ``content`` to its ``path``, and yield the paths."""
    filesystem = open_filesystem(root)
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with _atomic_output_stream(filesystem, path, work) as stream:
                stream.write(content.as_buffer())
        yield batch.select(["path"])


def _group_consecutive_paths(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        encoded_paths = pc.run_end_encode(batch["path"])
        run_ends = encoded_paths.run_ends.to_pylist()
        for path, start, end in zip(
            encoded_paths.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield path, batch[start:end]


def _get_data_buffer(lines: pa.Array) -> pa.Buffer:
    """All lines in a row, as Arrow already holds them."""
    lines = lines.cast(pa.large_binary())
    _, offsets, data = lines.buffers()
    offsets = pa.Array.from_buffers(
        pa.int64(), len(lines) + 1, [None, offsets], offset=lines.offset
    )
    return data[offsets[0].as_py() : offsets[-1].as_py()]


def write_slice(batches: Batches, root: str, work: str) -> Batches:
    """Write a partition of sorted, newline-terminated lines to a staging file, and yield each ``path``'s byte range."""
    if (first_batch := next(batches, None)) is None:
        return
    slice_id = first_batch["slice"][0].as_py()
    chunks_by_path = {}
    with _atomic_output_stream(
        open_filesystem(root), f"{work}/slice-{slice_id}", work
    ) as stream:
        for path, rows in _group_consecutive_paths(
            itertools.chain([first_batch], batches)
        ):
            chunk_start = {
                "path": path,
                "slice": slice_id,
                "start": stream.tell(),
                "first_row": rows["row"][0].as_py(),
            }
            chunk = chunks_by_path.setdefault(
                path, {**chunk_start, "size": 0, "lines": 0}
            )
            chunk["size"] += stream.write(_get_data_buffer(rows["line"]))
            chunk["lines"] += len(rows)
    yield pa.RecordBatch.from_pylist(list(chunks_by_path.values()))


def join_pieces(
    batches: Batches, root: str, work: str, header: Sequence[str]
) -> Batches:
    """Write each ``path`` by concatenating the header, the ``records`` count and the byte ranges in ``pieces``."""
    filesystem = open_filesystem(root)
    for batch in batches:
        for row in batch.to_pylist():
            with _atomic_output_stream(filesystem, row["path"], work) as stream:
                stream.write("\n".join([*header, str(row["records"]), ""]).encode())
                for chunk in row["pieces"]:
                    with filesystem.open_input_file(
                        f"{work}/slice-{chunk['slice']}"
                    ) as slice_file:
                        chunk_stream = slice_file.get_stream(
                            chunk["start"], chunk["size"]
                        )
                        shutil.copyfileobj(
                            chunk_stream, stream, min(chunk["size"], _BYTES_PER_BATCH)
                        )
        yield batch
