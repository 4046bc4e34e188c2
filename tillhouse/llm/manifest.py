"""Merkle manifests: a root digest for the dataset, a digest per source, and an inclusion proof per document.

Each source has a Merkle tree over its document digests (*leaves*). The root of that tree is the source's *subroot*, and
the tree over all subroots gives the dataset *root*. Trees are partitioned into *blocks* of consecutive nodes. The block
roots of one tier are the nodes of the next, so no step needs more than one block at a time, regardless of source size.
Proofs are then propagated down the tiers and stored with the leaf blocks. Hash states are not serializable, so a task
recomputes a block's midstates when it loads the block and reuses them for every proof it evaluates in that block.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
)

from tillhouse.frames import save_table
from tillhouse.functions.expressions import first_matching_label
from tillhouse.llm.arrays import as_bytes
from tillhouse.llm.columns import replicate_rows, with_lookup
from tillhouse.llm.midstates import PROOF_TYPE, MidstateTree
from tillhouse.llm.tasks import Batches, map_batches
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.ordered import nulls_last, with_row_number
from tillhouse.scratch import new_scratch_path, releasing_stashes, stash
from tillhouse.sources.hadoop import HadoopFolder

SUMMARY_FILE = "manifest.json"

_BLOCK_KEY = ["source", "block"]
_NODE_SCHEMA = f"source STRING, position BIGINT, proof {PROOF_TYPE}"
_FOLDED_SCHEMA = f"doc_id BIGINT, source STRING, leaf STRING, subroot STRING, proof {PROOF_TYPE}, folded_root STRING, copies BIGINT"


@dataclass(frozen=True)
class TreeShape:
    #: Maximum number of children per parent node.
    arity: int = 3
    #: Number of parent levels per block. Does not affect any digest.
    block_height: int = 6

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_height < 1:
            raise ValueError(
                "a parent needs two children or more, and a block one level or more"
            )

    @property
    def block_size(self) -> int:
        return self.arity**self.block_height


@dataclass(frozen=True)
class Manifest:
    """A persisted Merkle manifest.

    Attributes:
        root: Root digest of the dataset, or None if the dataset is empty.
        columns: Columns hashed into each leaf.
        blocks: Leaf blocks: ``source``, ``block``, ``doc_ids``, ``digests``, ``subroot`` and the block's proof, ``above``.
    """

    root: str | None
    columns: Sequence[str]
    shape: TreeShape
    blocks: DataFrame

    def sources(self) -> DataFrame:
        """Return ``subroot`` and ``n_documents`` per ``source``. Sources with equal values are unchanged between versions."""
        return self.blocks.groupBy("source", "subroot").agg(
            F.sum(size("doc_ids")).alias("n_documents")
        )


def leaf_digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of the concatenated values, each encoded as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    values = [col(column).cast("string") for column in columns]
    encoded = [
        coalesce(concat(octet_length(value).cast("string"), lit(":"), value), lit("-"))
        for value in values
    ]
    return sha2(concat(*encoded), 256)


def build_manifest(
    docs: DataFrame,
    columns: Sequence[str],
    shape: TreeShape = TreeShape(),
    out: str | None = None,
) -> Manifest:
    """Build a manifest over ``columns`` of ``docs`` and write it to ``out`` (default: a new shared scratch folder).

    A parent digest is the SHA-256 of its children's hex digests, and the root of a single-node tree is that node.
    Within a ``source``, leaves are sorted by ``doc_id`` (nulls last), then by digest. Sources are sorted bytewise, null
    first. Every row is a leaf, including duplicates. Values are hashed in full, null is distinct from the empty string,
    and unlisted columns are ignored. Document text is never shuffled. An empty input has no root.

    Raises:
        FileExistsError: If the output folder already contains a manifest.
    """
    spark = docs.sparkSession
    folder = HadoopFolder(spark, out or new_scratch_path(spark, "manifest"))
    table_name = f"blocks-{uuid.uuid4().hex[:8]}"
    if folder.has(SUMMARY_FILE):
        raise FileExistsError(f"{out} already holds a manifest")
    with releasing_stashes(spark):
        leaves = stash(
            docs.select(col("source").cast("string"), *_id_and_digest(columns))
        )
        tiers = _build_tiers(
            with_row_number(leaves, ["source"], [*nulls_last("doc_id"), "digest"]),
            shape,
        )

        # Build the top-level tree over the subroots, using the empty string as its source name.
        subroots = stash(with_row_number(stash(_tops(tiers)), [], ["source"]))
        top_tiers = _build_tiers(
            subroots.select(lit("").alias("source"), "position", "digest"), shape
        )
        root = _tops(top_tiers).agg(F.max("digest")).first()[0]
        proofs = _node_proofs(_propagate_proofs(top_tiers, shape), shape).select(
            "position", "proof"
        )
        source_proofs = stash(
            subroots.join(proofs, "position").select("source", "digest", "proof")
        )

        blocks = with_lookup(
            _propagate_proofs(tiers, shape), col("source"), source_proofs, "top"
        )
        block_proof = concat("above", "top.proof").alias("above")
        blocks = blocks.select(
            *_BLOCK_KEY,
            "doc_ids",
            "digests",
            col("top.digest").alias("subroot"),
            block_proof,
        )
        blocks = save_table(blocks, f"{folder.uri}/{table_name}")
    summary = {
        "root": root,
        "columns": list(columns),
        "shape": asdict(shape),
        "blocks": table_name,
    }
    folder.publish(SUMMARY_FILE, json.dumps(summary, indent=1))
    return Manifest(root, list(columns), shape, blocks)


def load_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load a manifest written by :func:`build_manifest`."""
    summary = json.loads(HadoopFolder(spark, folder).read(SUMMARY_FILE))
    blocks = spark.read.parquet(f"{folder}/{summary['blocks']}")
    return Manifest(
        summary["root"], summary["columns"], TreeShape(**summary["shape"]), blocks
    )


def verify_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify each row of ``docs``, which may be a subset or a later version of the dataset, against the manifest.

    Returns one row per input row with its ``doc_id``; the ``source``, ``leaf``, ``subroot``, ``proof`` and ``root`` from
    the manifest; ``folded_root``, the root recomputed with the row's current digest in place of that leaf; and
    ``verified``, whether the two roots are equal. If several leaves share an id, a row matches the first one with the
    same digest, falling back to the first one overall. Id matching is null-safe. Ids missing from the manifest get
    nulls and fail verification.
    """
    doc_digests = stash(
        docs.groupBy(*_id_and_digest(manifest.columns)).agg(count("*").alias("copies"))
    )
    entries = posexplode(arrays_zip("doc_ids", "digests")).alias("position", "entry")
    leaves = manifest.blocks.select(*_BLOCK_KEY, entries).select(
        "entry.*", struct(*_BLOCK_KEY, "position").alias("place")
    )
    for match_col, doc_key, leaf_key in (
        ("same_digest", "digest", "digests"),
        ("same_id", "doc_id", "doc_ids"),
    ):
        first_leaves = stash(
            leaves.groupBy(leaf_key).agg(F.min("place").alias("place"))
        )
        doc_digests = with_lookup(doc_digests, col(doc_key), first_leaves, match_col)
    located = doc_digests.withColumn(
        "place", coalesce("same_digest.place", "same_id.place")
    )
    located = stash(located.select("place.*", "doc_id", "digest", "copies"))

    # Block rows have a null position, so each sorts immediately before the document rows verified against it.
    combined = located.where(col("position").isNotNull()).unionByName(
        manifest.blocks, allowMissingColumns=True
    )
    partitioned = (
        combined.drop("doc_ids")
        .repartition(*_BLOCK_KEY)
        .sortWithinPartitions(*_BLOCK_KEY, "position")
    )
    shape = manifest.shape
    recomputed = map_batches(
        partitioned,
        lambda batches: _fold_claimed_digests(batches, shape),
        _FOLDED_SCHEMA,
    )
    unmatched = located.where(col("position").isNull()).select("doc_id", "copies")
    root = lit(manifest.root).cast("string")
    results = replicate_rows(
        recomputed.unionByName(unmatched, allowMissingColumns=True), "copies"
    ).drop("copies")
    return results.withColumns(
        {"root": root, "verified": (col("folded_root") == root).eqNullSafe(True)}
    )


def diff_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Return the documents that differ between two versions of a dataset, using only their manifests.

    Unlike :func:`verify_documents`, this also detects missing documents. Returns one row per changed ``source`` and
    ``doc_id``, including null keys. ``n_removed`` counts leaves found only in the old version and ``n_added`` those
    found only in the new one, including duplicates. ``change`` is ``removed``, ``added``, or ``edited`` if both apply.
    A document that moved between sources is reported as removed from one and added to the other. Only sources whose
    subroots differ are exploded into leaves.
    """
    if list(old.columns) != list(new.columns):
        raise ValueError(
            f"leaves of {old.columns} cannot be compared with leaves of {new.columns}"
        )

    def get_signed_leaves(manifest: Manifest, other: Manifest, sign: int) -> DataFrame:
        # The leaf digest may not include the source column, so the join key needs both source and subroot.
        other_subroots = other.blocks.where(col("block") == 0).select(
            "source", "subroot"
        )
        changed_blocks = null_safe_join(manifest.blocks, other_subroots, "left_anti")
        entries = inline(arrays_zip("doc_ids", "digests")).alias("doc_id", "digest")
        return changed_blocks.select("source", entries, lit(sign).alias("gain"))

    delta = col("gain")
    n_removed = col("n_removed")
    n_added = col("n_added")
    return (
        get_signed_leaves(old, new, -1)
        .union(get_signed_leaves(new, old, 1))
        .groupBy("source", "doc_id", "digest")
        .agg(F.sum(delta).alias("gain"))
        .where(delta != 0)
        .groupBy("source", "doc_id")
        .agg(
            F.sum(greatest(-delta, lit(0))).alias("n_removed"),
            F.sum(greatest(delta, lit(0))).alias("n_added"),
        )
        .withColumn(
            "change",
            first_matching_label(
                {"added": n_removed == 0, "removed": n_added == 0}, otherwise="edited"
            ),
        )
    )


def _id_and_digest(columns: Sequence[str]) -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        leaf_digest(columns).alias("digest"),
    ]


def _build_tiers(nodes: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Build one tree per ``source`` from ``nodes`` (1-based ``position``) and return each tier's blocks, bottom-up.

    ``digest`` is the block's root. ``is_last`` marks the only block of a tree's final tier, whose root is the tree root.
    """

    def add_block_roots(batches: Batches) -> Batches:
        for batch in batches:
            roots = [
                _build_block_tree(batch, row, shape).top for row in range(len(batch))
            ]
            yield batch.append_column("digest", pa.array(roots, pa.string()))

    tiers = []
    block_index = expr(f"(position - 1) div {shape.block_size}").alias("block")
    while not tiers or not nodes.isEmpty():
        value_cols = [name for name in ("doc_id", "digest") if name in nodes.columns]
        sorted_nodes = sort_array(collect_list(struct("position", *value_cols))).alias(
            "nodes"
        )
        blocks = nodes.groupBy("source", block_index).agg(sorted_nodes)
        blocks = blocks.select(
            *_BLOCK_KEY, *[col("nodes")[name].alias(f"{name}s") for name in value_cols]
        )
        is_last = (col("block") == 0) & (size("digests") < shape.block_size)
        hashed_blocks = map_batches(
            blocks,
            add_block_roots,
            ", ".join([*map(" ".join, blocks.dtypes), "digest STRING"]),
        )
        tiers.append(stash(hashed_blocks.withColumn("is_last", is_last)))
        nodes = (
            tiers[-1]
            .where(~col("is_last"))
            .select("source", (col("block") + 1).alias("position"), "digest")
        )
    return tiers


def _tops(tiers: list[DataFrame]) -> DataFrame:
    """Return the root ``digest`` of each source's tree."""
    bottom_tier, *upper_tiers = tiers
    roots = bottom_tier.where("is_last").select("source", "digest")
    return roots.union(_tops(upper_tiers)) if upper_tiers else roots


def _propagate_proofs(tiers: list[DataFrame], shape: TreeShape) -> DataFrame:
    """Return the bottom tier's blocks with ``above``, the proof from each block's root to the root of its tree."""
    bottom_tier, *upper_tiers = tiers
    empty_proof = array().cast(PROOF_TYPE)
    if not upper_tiers:
        return bottom_tier.withColumn("above", empty_proof)
    proofs = _node_proofs(_propagate_proofs(upper_tiers, shape), shape)
    block_proofs = proofs.select(
        struct("source", (col("position") - 1).alias("block")).alias("key"), "proof"
    )
    # Force a sort-merge join: Spark's size estimate ignores the many nodes per block, so it might broadcast the proofs.
    joined = with_lookup(
        bottom_tier, struct(*_BLOCK_KEY), block_proofs.hint("merge"), "node"
    )
    return joined.withColumn("above", coalesce("node.proof", empty_proof)).drop("node")


def _node_proofs(blocks: DataFrame, shape: TreeShape) -> DataFrame:
    """Return one row per node in ``blocks``, with its ``source``, ``position`` and ``proof``."""

    def generate_proofs(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                indices = np.arange(len(batch["digests"][row]))
                offset = batch["block"][row].as_py() * shape.block_size
                source = pa.repeat(batch["source"][row], len(indices))
                tree = _build_block_tree(batch, row, shape)
                yield pa.record_batch(
                    {
                        "source": source,
                        "position": offset + indices + 1,
                        "proof": tree.proofs(indices),
                    }
                )

    return map_batches(
        blocks.select(*_BLOCK_KEY, "digests", "above"), generate_proofs, _NODE_SCHEMA
    )


def _build_block_tree(
    blocks: pa.RecordBatch, row: int, shape: TreeShape
) -> MidstateTree:
    """Build one block's tree. Block 0 needs no minimum height, as it is either full or the only block in its tier."""
    min_height = shape.block_height if blocks["block"][row].as_py() else 0
    block_proof = blocks["above"][row].as_py() if "above" in blocks.column_names else ()
    return MidstateTree(
        as_bytes(blocks["digests"][row].values), shape.arity, min_height, block_proof
    )


def _fold_claimed_digests(batches: Batches, shape: TreeShape) -> Batches:
    """Recompute the root for each document row from the preceding block row. A block's documents may span batches."""
    tree = subroot = None
    for batch in batches:
        block_rows = np.flatnonzero(
            batch["position"].is_null().to_numpy(zero_copy_only=False)
        ).tolist()
        for row, stop in zip([-1, *block_rows], [*block_rows, len(batch)]):
            if row >= 0:
                tree = _build_block_tree(batch, row, shape)
                digests = batch["digests"][row]
                subroot = batch["subroot"][row]
            if len(doc_rows := batch[row + 1 : stop]):
                positions = doc_rows["position"].to_numpy()
                proof_cols = {
                    "leaf": digests.values.take(positions),
                    "subroot": pa.repeat(subroot, len(doc_rows)),
                    "proof": tree.proofs(positions),
                    "folded_root": pa.array(
                        tree.folded(positions, as_bytes(doc_rows["digest"])),
                        pa.string(),
                    ),
                }
                key_cols = {name: doc_rows[name] for name in ("doc_id", "source")}
                yield pa.record_batch(
                    {**key_cols, **proof_cols, "copies": doc_rows["copies"]}
                )
