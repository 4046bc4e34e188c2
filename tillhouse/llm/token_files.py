"""Read and write token ids as memory-mappable training files: Arrow IPC streams of fixed-length sequences.

Each document's token ids are followed by an end-of-document (EOD) token, then concatenated and packed into
*sequences*. Each sequence is one row with these columns:

- ``input_ids``: a fixed-size list of uint16 if every id fits, otherwise uint32;
- ``attention_mask``: a fixed-size list that is false for padding, which only occurs in a file's last sequence;
- ``ends_document``: a fixed-size list that is true at each EOD token, since the same id may also occur within a text;
- ``doc_ids``: the ids of the documents that end in this sequence.

Fixed-size lists have no offsets and the files are uncompressed, so a sequence maps directly to a byte range.
``index.json`` is written last and lists the files in order, which excludes partial output from failed tasks. IPC
streams have no footer, so truncation between batches goes undetected unless readers validate against the index.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import accumulate, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from tokenizers import Tokenizer

from tillhouse.frames import create_literal_df
from tillhouse.llm.arrays import from_utf8_buffer, list_array
from tillhouse.llm.tasks import MIB, Batches, map_batches, shuffle_cleanup, text_slices
from tillhouse.llm.token_ids import id_encoder
from tillhouse.sources.file_tasks import open_filesystem
from tillhouse.sources.hadoop import HadoopFolder

INDEX_FILE = "index.json"

_FILE_SCHEMA = "name STRING, n_documents BIGINT, n_tokens BIGINT, n_sequences BIGINT"
_SLICE_BYTES = 16 * MIB
_MAX_MAPPED_FILES = 4096


@dataclass(frozen=True)
class SequenceFormat:
    length: int
    id_type: str
    end_id: int
    pad_id: int


class TokenSequence(NamedTuple):
    """A single packed sequence. Every field is a read-only view of the underlying file."""

    input_ids: np.ndarray
    attention_mask: pa.BooleanArray
    ends_document: pa.BooleanArray
    doc_ids: pa.Int64Array


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    output_dir: str,
    end_id: int,
    sequence_length: int = 2048,
    pad_id: int = 0,
    n_files: int | None = None,
) -> None:
    """Tokenize each full text, without adding special tokens, and write the ids to ``output_dir`` in ``doc_id`` order.

    Texts are range-partitioned in a single shuffle into ``n_files`` partitions (Spark chooses the number by default),
    and each task streams its partition to one file. Partition boundaries, and therefore padding, may vary between runs.

    Null ``doc_id`` values sort last, and ties are broken by a hash of the text. Rows are not deduplicated. A null or
    empty text produces only the EOD token, and a long text spans multiple sequences. Other columns are ignored. Empty
    input produces an index with no files. Raises ``FileExistsError`` if ``output_dir`` already contains an index.
    """
    if sequence_length < 1 or min(end_id, pad_id) < 0:
        raise ValueError("sequence_length must be positive, and no id negative")
    folder = HadoopFolder(docs.sparkSession, output_dir)
    definition = Path(tokenizer_file).read_bytes()
    if folder.has(INDEX_FILE):
        raise FileExistsError(f"{output_dir} already holds token files")
    max_token_id = max(
        end_id, pad_id, *Tokenizer.from_buffer(definition).get_vocab().values()
    )
    seq_format = SequenceFormat(
        sequence_length, "<u2" if max_token_id < 1 << 16 else "<u4", end_id, pad_id
    )
    root = folder.made().uri

    def write_partition(batches: Batches) -> Batches:
        return _write_file(
            _packed(_encoded(batches, definition, seq_format), seq_format), root
        )

    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    texts_df = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
    )
    partitioned_df = (
        texts_df.repartitionByRange(n_files, *sort_keys)
        if n_files
        else texts_df.repartitionByRange(*sort_keys)
    )
    with shuffle_cleanup(docs.sparkSession):
        files = map_batches(
            partitioned_df.sortWithinPartitions(*sort_keys),
            write_partition,
            _FILE_SCHEMA,
        ).collect()
    index = {
        "format": asdict(seq_format),
        "files": [file.asDict() for file in sorted(files)],
    }
    folder.publish(INDEX_FILE, json.dumps(index, indent=1))


def read_token_documents(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``token_ids``.

    EOD tokens are included and padding is not. With ``as_bytes``, ``token_ids`` is a binary column of little-endian
    uint32 values, which is much cheaper for Spark than an array. A file with missing sequences fails the job.
    """
    input_dir = HadoopFolder(spark, folder)
    root = input_dir.uri
    files = json.loads(input_dir.read(INDEX_FILE))["files"]
    token_offsets = accumulate((file["n_tokens"] for file in files), initial=0)
    file_entries = [
        {**file, "start": start} for file, start in zip(files, token_offsets)
    ]

    def read_files(batches: Batches) -> Batches:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_filesystem(root).open_input_stream(file["name"]) as stream:
                yield from _split_into_documents(
                    _read_sequence_batches(stream, file), file["start"], as_bytes
                )

    files_df = create_literal_df(
        spark, f"{_FILE_SCHEMA}, start BIGINT", file_entries
    ).repartitionByRange(max(len(files), 1), "start")
    schema = f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids {'BINARY' if as_bytes else 'ARRAY<BIGINT>'}"
    return map_batches(files_df, read_files, schema)


class TokenSequences:
    """Zero-copy random access to the sequences in a locally mounted folder of token files. Does not require Spark.

    Instances can be pickled and sent to data loader workers, each of which memory-maps the files independently.
    """

    def __init__(self, folder: str | Path) -> None:
        index = json.loads(Path(folder, INDEX_FILE).read_text())
        self.format = SequenceFormat(**index["format"])
        self._folder = Path(folder).absolute()
        self._files = index["files"]
        self._firsts = list(
            accumulate((file["n_sequences"] for file in self._files), initial=0)
        )
        self._mapped = lru_cache(_MAX_MAPPED_FILES)(self._map)

    def __reduce__(self) -> tuple:
        return type(self), (self._folder,)

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, index: int) -> TokenSequence:
        index = range(len(self))[index]
        file_index = bisect_right(self._firsts, index) - 1
        table = self._mapped(file_index)
        row_index = index - self._firsts[file_index]
        ids, *other_fields = [
            table[name][row_index].values for name in TokenSequence._fields
        ]
        return TokenSequence(ids.to_numpy(zero_copy_only=True), *other_fields)

    def _map(self, file_index: int) -> pa.Table:
        file = self._files[file_index]
        return pa.Table.from_batches(
            _read_sequence_batches(
                pa.memory_map(str(self._folder / file["name"])), file
            )
        )


class _TokenSpan(NamedTuple):
    """Consecutive token ids, with the positions of their EOD tokens and the corresponding document ids."""

    ids: np.ndarray
    ends: np.ndarray
    doc_ids: pa.Array

    def followed_by(self, other: _TokenSpan) -> _TokenSpan:
        ids = np.append(self.ids, other.ids)
        ends = np.append(self.ends, len(self.ids) + other.ends)
        return _TokenSpan(ids, ends, pa.concat_arrays([self.doc_ids, other.doc_ids]))

    def cut(self, offset: int) -> tuple[_TokenSpan, _TokenSpan]:
        n_head_docs = int(np.searchsorted(self.ends, offset))
        head = _TokenSpan(
            self.ids[:offset], self.ends[:n_head_docs], self.doc_ids[:n_head_docs]
        )
        return head, _TokenSpan(
            self.ids[offset:],
            self.ends[n_head_docs:] - offset,
            self.doc_ids[n_head_docs:],
        )


def _encoded(
    batches: Batches, definition: bytes, seq_format: SequenceFormat
) -> Iterator[_TokenSpan]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], _SLICE_BYTES):
            token_counts, ids = id_encoder(definition, seq_format.id_type).encode(
                batch["text"][row_slice]
            )
            ids_with_eod = np.insert(ids, np.cumsum(token_counts), seq_format.end_id)
            yield _TokenSpan(
                ids_with_eod,
                np.cumsum(token_counts + 1) - 1,
                batch["doc_id"][row_slice],
            )


def _packed(spans: Iterator[_TokenSpan], seq_format: SequenceFormat) -> Batches:
    """Pack spans into batches of full sequences. Leftover tokens carry over, and the final remainder is padded."""
    remainder = _TokenSpan(
        np.empty(0, seq_format.id_type), np.empty(0, np.int64), pa.array([], pa.int64())
    )
    for span in spans:
        combined = remainder.followed_by(span)
        full_sequences, remainder = combined.cut(
            len(combined.ids) - len(combined.ids) % seq_format.length
        )
        if len(full_sequences.ids):
            yield _to_sequence_batch(full_sequences, seq_format)
    if len(remainder.ids):
        yield _to_sequence_batch(remainder, seq_format)


def _to_sequence_batch(span: _TokenSpan, seq_format: SequenceFormat) -> pa.RecordBatch:
    ids = np.pad(
        span.ids,
        (0, -len(span.ids) % seq_format.length),
        constant_values=seq_format.pad_id,
    )
    is_token, is_eod = np.zeros((2, len(ids)), bool)
    is_token[: len(span.ids)], is_eod[span.ends] = True, True
    fixed_size_lists = [
        pa.FixedSizeListArray.from_arrays(pa.array(values), seq_format.length)
        for values in (ids, is_token, is_eod)
    ]
    eod_counts = np.bincount(
        span.ends // seq_format.length, minlength=len(ids) // seq_format.length
    )
    return pa.record_batch(
        [*fixed_size_lists, list_array(eod_counts, span.doc_ids)],
        names=TokenSequence._fields,
    )


def _write_file(batches: Batches, root: str) -> Batches:
    """Write a partition's sequences, if any, to a file unique to this task attempt, and yield its index entry."""
    if (first_batch := next(batches, None)) is None:
        return
    name = f"tokens-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:8]}.arrows"
    file_entry = {"name": name, "n_documents": 0, "n_tokens": 0, "n_sequences": 0}
    with open_filesystem(root).open_output_stream(name) as stream, pa.ipc.new_stream(
        stream, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            file_entry["n_documents"] += batch["ends_document"].values.true_count
            file_entry["n_tokens"] += batch["attention_mask"].values.true_count
            file_entry["n_sequences"] += len(batch)
    yield pa.RecordBatch.from_pylist([file_entry])


def _read_sequence_batches(stream: pa.NativeFile, file_entry: dict) -> Batches:
    """Yield a file's record batches, then raise ``OSError`` if the sequence count does not match its index entry."""
    n_read = 0
    for batch in pa.ipc.open_stream(stream):
        n_read += len(batch)
        yield batch
    if n_read != file_entry["n_sequences"]:
        raise OSError(
            f"{file_entry['name']} holds {n_read} sequences instead of {file_entry['n_sequences']}"
        )


def _split_into_documents(batches: Batches, start: int, as_bytes: bool) -> Batches:
    """Unpack one file's sequences into documents. ``start`` is the total token count of all preceding files."""
    pending_ids = []
    for batch in batches:
        ids = batch["input_ids"].values.to_numpy()
        doc_ends = (
            pc.indices_nonzero(batch["ends_document"].values)
            .to_numpy()
            .astype(np.int64)
            + 1
        )
        if not len(doc_ends):
            pending_ids.append(ids)
            continue
        doc_tokens = np.concatenate(
            [*pending_ids, ids[: doc_ends[-1]]], dtype="<u4" if as_bytes else np.int64
        )
        offsets = np.append(0, doc_ends + len(doc_tokens) - doc_ends[-1])
        token_counts = np.diff(offsets)
        token_ids = (
            from_utf8_buffer(doc_tokens.view(np.uint8), offsets * doc_tokens.itemsize)
            if as_bytes
            else list_array(token_counts, doc_tokens)
        )
        columns = {
            "doc_id": batch["doc_ids"].flatten(),
            "start": start + offsets[:-1],
            "n_tokens": token_counts,
        }
        yield pa.record_batch(
            {
                **columns,
                "token_ids": token_ids.cast(pa.binary()) if as_bytes else token_ids,
            }
        )
        pending_ids = [ids[doc_ends[-1] :]]
        start = start + len(doc_tokens)
