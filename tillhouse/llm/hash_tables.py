"""Count tables keyed by 64-bit hashes: aggregated by Spark, stored as sorted arrays, and memory-mapped by workers.

A table is sharded by hash range, so shards stay balanced even when the counts are skewed. Each shard is one Arrow file.
Lookups are faster with few shards, while aggregation needs few keys in memory at a time, so a large shard is aggregated
in several key ranges called *parts*.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    factorize,
    list_array,
    sizes_to_offsets,
    is_run_start,
    mix64,
)
from tillhouse.llm.tasks import Batches, map_batches
from tillhouse.sources.file_tasks import open_filesystem
from tillhouse.sources.hadoop import HadoopFolder

#: Sorted keys and one row of counts per key.
Counts = tuple[np.ndarray, np.ndarray]

#: A task holds one encoded shard, which takes about 1/20 of the memory needed to aggregate it all at once.
MAX_PARTS_PER_SHARD = 32

_KEYS_PER_DIRECTORY_ENTRY = 4
# A lookup copies a shard's full codebook only with at least this many hits per row, so cost scales with the key count.
_HITS_PER_ROW = 4
_MAPPED_SHARDS = 16_384
_LOCAL_SCHEME = "file:"


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each of ``keys`` in that array.

    Sorting values is much faster than an argsort, so each index is packed into the low bits of its key. This leaves
    very few keys out of order, which a stable sort then fixes in linear time.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        stable_order = np.argsort(sorted_keys, kind="stable")
        order = order[stable_order]
        sorted_keys = sorted_keys[stable_order]
    is_first = is_run_start(sorted_keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_keys[is_first], inverse


def sum_columns_by_key(
    inverse: np.ndarray, columns: Sequence[np.ndarray], n_keys: int
) -> np.ndarray:
    """Sum each column grouped by the key indices in ``inverse``, returning one row for each of ``n_keys`` keys."""
    sums = np.empty((n_keys, len(columns)), order="F")
    for index, column in enumerate(columns):
        sums[:, index] = np.bincount(inverse, column, n_keys)
    return sums


class _CompressedBlock(NamedTuple):
    """Compressed partial counts for one part. ``keys`` and ``counts`` are null in a placeholder block."""

    part: int
    keys: bytes | None
    counts: bytes | None


class _Codebook:
    """Dictionary encoder that assigns codes to distinct rows of counts in order of first appearance."""

    def __init__(self) -> None:
        self.rows: list[np.ndarray] = []
        self._hashes = np.empty(0, np.uint64)

    def codes_of(self, values: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(values), np.uint64)
        n_existing = len(self._hashes)
        for column in values.T:
            hashes = mix64(hashes + column.astype(np.uint64) + GOLDEN_GAMMA)
        codes = factorize(np.append(self._hashes, hashes))[n_existing:]
        row_by_code = np.empty(codes.max(initial=-1) + 1, np.int64)
        row_by_code[codes] = np.arange(len(values))
        self._hashes = np.append(self._hashes, hashes[row_by_code[n_existing:]])
        self.rows.append(values[row_by_code[n_existing:]].ravel())
        return _downcast(codes)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


class _Shard(NamedTuple):
    """Sorted keys and their counts. A key's bucket implies its leading bits, so only the remainder is stored."""

    #: Single-element array holding the number of bits in a key's remainder.
    shift: np.ndarray
    #: Start offset of each bucket, indexed by the leading bits. A bucket holds only a few keys.
    directory: np.ndarray
    #: Remainders packed into the fewest whole bytes that fit, followed by eight bytes of padding.
    remainders: np.ndarray
    #: Each key's row index in ``codebook``, a flattened array of the few distinct rows of counts.
    codes: np.ndarray
    codebook: np.ndarray

    @classmethod
    def of(cls, parts: Iterable[Counts], n_parts: int, key_range: int) -> _Shard:
        """Build a shard from one or more of ``n_parts`` equal key ranges, given in order.

        Hashes are uniformly distributed, so the directory is sized from the first part.
        """
        remainders = bytearray()
        codes = []
        codebook = _Codebook()
        for keys, values in parts:
            if not codes:
                shift = min(
                    (
                        key_range
                        * _KEYS_PER_DIRECTORY_ENTRY
                        // max(len(keys) * n_parts, 1)
                    ).bit_length()
                    - 1,
                    63,
                )
                bucket_sizes = np.zeros((key_range >> shift) + 1, np.int32)
            np.add.at(
                bucket_sizes, (keys >> np.uint64(shift)).view(np.int64), np.int32(1)
            )
            remainders += (
                keys.astype("<u8")
                .view(np.uint8)
                .reshape(-1, 8)[:, : -(-shift // 8)]
                .ravel()
                .data
            )
            codes.append(codebook.codes_of(values))
        remainders += bytes(8)
        return cls(
            shift=np.array([shift], np.uint64),
            directory=_downcast(sizes_to_offsets(bucket_sizes)),
            remainders=np.frombuffer(remainders, np.uint8),
            codes=np.concatenate(codes),
            codebook=np.concatenate(codebook.rows),
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``keys`` present in this shard, and their codes."""
        shift = int(self.shift[0])
        remainders = np.ndarray(
            len(self.codes) + 1, "<u8", self.remainders, strides=-(-shift // 8)
        )
        buckets = (keys >> np.uint64(shift)).view(np.int64)
        mask = np.uint64((1 << shift) - 1)
        pos, end = (
            self.directory[offset:].take(buckets).astype(np.int64) for offset in (0, 1)
        )
        current = remainders[pos] & mask
        target = keys & mask
        active = np.flatnonzero((current < target) & (pos < end))
        while len(active):
            pos[active] = next_pos = pos[active] + 1
            current[active] = probed = remainders[next_pos] & mask
            active = active[(probed < target[active]) & (next_pos < end[active])]
        hits = np.flatnonzero((current == target) & (pos < end))
        return hits, self.codes.take(pos[hits])


@dataclass(frozen=True)
class HashTable:
    """A handle to a stored table, small enough to serialize with any task."""

    uri: str
    n_shards: int
    width: int

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up sorted ``keys``. Return rows of counts and each key's row index; missing keys get all-zero row 0."""
        codebooks = [np.zeros((1, self.width))]
        codes = np.zeros(len(keys), np.int64)
        n_rows = 1
        for shard_id, key_slice in self._by_part(keys, parts_per_shard=1):
            shard = _mapped(f"{self._mounted_at()}/{shard_id}.arrow")
            hits, shard_codes = shard.find(
                keys[key_slice] - np.uint64(shard_id * self._keys_per_shard)
            )
            rows = shard.codebook.reshape(-1, self.width)
            if len(rows) > len(hits) // _HITS_PER_ROW:
                used_codes, shard_codes = np.unique(shard_codes, return_inverse=True)
                rows = rows[used_codes]
            codes[key_slice][hits] = shard_codes.astype(np.int64) + n_rows
            codebooks.append(rows)
            n_rows += len(rows)
        return np.concatenate(codebooks), codes

    def supply(self, spark: SparkSession) -> None:
        """Distribute the shards to each worker for memory-mapping. A mounted folder is read in place instead."""
        if not self.uri.startswith(_LOCAL_SCHEME):
            spark.sparkContext.addFile(self.uri, recursive=True)

    @property
    def name(self) -> str:
        """The table's folder name, which must be unique across tables."""
        return os.path.basename(self.uri)

    @property
    def _keys_per_shard(self) -> int:
        return -(-(1 << 64) // self.n_shards)

    def _by_part(
        self, keys: np.ndarray, parts_per_shard: int
    ) -> Iterator[tuple[int, slice]]:
        """Partition sorted ``keys``, yielding the table-wide ID and key slice of each non-empty part."""
        shard, part = np.divmod(
            np.arange(self.n_shards * parts_per_shard, dtype=np.uint64),
            np.uint64(parts_per_shard),
        )
        starts = shard * np.uint64(self._keys_per_shard) + part * np.uint64(
            self._keys_per_shard // parts_per_shard
        )
        bounds = np.append(np.searchsorted(keys, starts), len(keys))
        return (
            (int(part_id), slice(*bounds[part_id : part_id + 2]))
            for part_id in np.flatnonzero(np.diff(bounds))
        )

    def _mounted_at(self) -> str:
        if self.uri.startswith(_LOCAL_SCHEME):
            return self.uri.removeprefix(_LOCAL_SCHEME)
        return SparkFiles.get(self.name)

    def _packed(
        self, keys: np.ndarray, values: np.ndarray, parts_per_shard: int
    ) -> pa.RecordBatch:
        """Serialize partial counts as one :class:`_CompressedBlock` per part.

        Keys are delta-encoded and split into byte planes. Counts are stored column-major, as float32 when they are
        small enough for it to represent integers exactly.
        """
        columns = values.T.astype(
            np.float32 if values.max(initial=0) < 1 << 24 else np.float64, order="C"
        )
        blocks = {name: [] for name in _CompressedBlock._fields}
        compress = zstandard.ZstdCompressor(level=1).compress
        for part, key_slice in self._by_part(keys, parts_per_shard):
            deltas = keys[key_slice].copy()
            deltas[1:] -= keys[key_slice][:-1]
            blocks["part"].append(part)
            blocks["keys"].append(
                compress(deltas.view(np.uint8).reshape(-1, 8).T.ravel())
            )
            blocks["counts"].append(compress(columns[:, key_slice].ravel()))
        return pa.record_batch(
            blocks,
            pa.schema({"part": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}),
        )

    def _summed(self, blocks: Iterable[_CompressedBlock], base_key: int) -> Counts:
        """Aggregate a part's blocks into distinct keys, relative to ``base_key``, and their summed, rounded counts."""
        keys = [np.empty(0, np.uint64)]
        columns = [np.empty((self.width, 0), np.float32)]
        decompress = zstandard.ZstdDecompressor().decompress
        for block in (block for block in blocks if block.keys):
            planes = np.frombuffer(decompress(block.keys), np.uint8).reshape(8, -1)
            counts = decompress(block.counts)
            keys.append(
                np.cumsum(planes.T.copy().view(np.uint64)) - np.uint64(base_key)
            )
            itemsize = len(counts) // (self.width * planes.shape[1])
            columns.append(
                np.frombuffer(counts, f"f{itemsize}").reshape(self.width, -1)
            )
        keys, inverse = factorize_keys(np.concatenate(keys))
        sums = sum_columns_by_key(inverse, np.hstack(columns), len(keys))
        return keys, np.rint(sums, out=sums)

    def _write_shard(
        self, shard_id: int, blocks: Iterable[_CompressedBlock], n_parts: int
    ) -> _Shard:
        """Aggregate and write blocks that are sorted by part. The file is committed by rename, so retries are safe."""
        blocks_by_part = groupby(blocks, lambda block: block.part)
        parts = (
            self._summed(part_blocks, shard_id * self._keys_per_shard)
            for _, part_blocks in blocks_by_part
        )
        shard = _Shard.of(parts, n_parts, self._keys_per_shard)
        batch = pa.record_batch(
            {
                name: list_array([len(array)], array)
                for name, array in shard._asdict().items()
            }
        )
        fs = open_filesystem(self.uri)
        temp_path = f"_{shard_id}-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        fs.move(temp_path, f"{shard_id}.arrow")
        return shard


@lru_cache(_MAPPED_SHARDS)
def _mapped(path: str) -> _Shard:
    with pa.memory_map(path) as file:
        return _Shard(
            *[
                column.values.to_numpy()
                for column in pa.ipc.open_file(file).get_batch(0).columns
            ]
        )


def build_table(
    df: DataFrame,
    count_fn: Callable[[Batches], Iterator[Counts]],
    summary_fn: Callable[[np.ndarray], np.ndarray],
    folder: str,
    n_parts: int,
    target_shards: int,
    width: int,
) -> tuple[HashTable, np.ndarray]:
    """Sum and round the partial counts that ``count_fn`` yields for ``df``, and write them to the new ``folder``.

    Uses at most ``target_shards`` shards, unless that would put more than ``MAX_PARTS_PER_SHARD`` of the ``n_parts``
    parts in a shard. Returns the table and the sum of ``summary_fn`` over all keys, where ``summary_fn`` maps rows of
    counts to rows of statistics.
    """
    spark = df.sparkSession
    parts_per_shard = min(-(-n_parts // target_shards), MAX_PARTS_PER_SHARD)
    table = HashTable(
        HadoopFolder(spark, folder).made().uri,
        max(-(-n_parts // parts_per_shard), 2),
        width,
    )

    def pack_counts(batches: Batches) -> Batches:
        return (
            table._packed(keys, values, parts_per_shard)
            for keys, values in count_fn(batches)
        )

    def write_shards(batches: Batches) -> Batches:
        blocks = (
            _CompressedBlock(**row) for batch in batches for row in batch.to_pylist()
        )
        for shard_id, shard_blocks in groupby(
            blocks, lambda block: block.part // parts_per_shard
        ):
            shard = table._write_shard(shard_id, shard_blocks, parts_per_shard)
            totals = np.bincount(shard.codes) @ summary_fn(
                shard.codebook.reshape(-1, width)
            ).astype(np.float64)
            yield pa.record_batch({"index": np.arange(len(totals)), "total": totals})

    first_part = (col("id") * parts_per_shard).cast("int")
    shard_placeholders = spark.range(table.n_shards).select(
        first_part, lit(None), lit(None)
    )
    blocks = map_batches(df, pack_counts, "part INT, keys BINARY, counts BINARY").union(
        shard_placeholders
    )
    blocks_by_shard = blocks.repartitionById(
        table.n_shards, (col("part") / parts_per_shard).cast("int")
    )
    summaries = map_batches(
        blocks_by_shard.sortWithinPartitions("part"),
        write_shards,
        "index BIGINT, total DOUBLE",
    )
    totals = sorted(summaries.groupBy("index").sum("total").collect())
    table.supply(spark)
    return table, np.array([total for _, total in totals])
