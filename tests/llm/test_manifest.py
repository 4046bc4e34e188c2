from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support.compare import assert_same_rows
from tillhouse.frames import create_literal_df
from tillhouse.llm.manifest import (
    TreeShape,
    build_manifest,
    diff_manifests,
    load_manifest,
    verify_documents,
)
from tillhouse.llm.midstates import MidstateTree, Slot, fold_proof
from tillhouse.llm.queries import MANIFEST_COLUMNS, audit_copy

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, digest INT, position INT, block INT"


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(doc: dict) -> str:
    values = [doc.get(column) for column in MANIFEST_COLUMNS]
    return sha256_hex(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        ]
    )


def compute_merkle_root_and_proof(
    nodes: list[str], index: int = 0, arity: int = 3
) -> tuple[str, list[str]]:
    """Hash the full Merkle tree and return its root and the sibling hashes on the path from leaf ``index``."""
    siblings = []
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        siblings += [
            node
            for slot, node in enumerate(groups[index // arity])
            if slot != index % arity
        ]
        nodes, index = [sha256_hex(*group) for group in groups], index // arity
    return nodes[0], siblings


def compute_expected_audit(
    docs: list[dict], copied_docs: list[dict], arity: int = 3
) -> list[tuple]:
    """Return the expected audit rows, rebuilding the source and top-level trees with each copy substituted in turn."""
    by_source, rows = defaultdict(list), []
    for doc, copied_doc in zip(docs, copied_docs, strict=True):
        by_source[doc["source"]].append(
            (
                doc["doc_id"] is None,
                doc["doc_id"],
                compute_leaf_hash(doc),
                compute_leaf_hash(copied_doc),
            )
        )
    trees = [
        sorted(by_source[name])
        for name in sorted(by_source, key=lambda name: [] if name is None else [name])
    ]
    subroots = [
        compute_merkle_root_and_proof([entry[2] for entry in tree], arity=arity)[0]
        for tree in trees
    ]
    for rank, tree in enumerate(trees):
        leaves, (root, subroot_siblings) = [
            entry[2] for entry in tree
        ], compute_merkle_root_and_proof(subroots, rank, arity)
        for index, (_, doc_id, leaf, copied_leaf) in enumerate(tree):
            subroot, siblings = compute_merkle_root_and_proof(
                [*leaves[:index], copied_leaf, *leaves[index + 1 :]], index, arity
            )
            recomputed_root = compute_merkle_root_and_proof(
                [*subroots[:rank], subroot, *subroots[rank + 1 :]], arity=arity
            )[0]
            rows.append(
                (
                    doc_id,
                    leaf,
                    subroots[rank],
                    root,
                    sha256_hex(*siblings, *subroot_siblings),
                    recomputed_root,
                    recomputed_root == root,
                )
            )
    return rows


def corpus(source_sizes: dict[str | None, int]) -> list[dict]:
    rng = random.Random(1)
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    ids = rng.sample(range(-5000, 5000), len(sources))
    column_values = {
        "lang": ["en", "", None],
        "n_chars": [-1, 0, None],
        "text": EDGE_CASE_TEXTS,
        "position": [1],
        "block": [2],
    }
    return [
        {
            "doc_id": id_,
            "source": source,
            **{name: rng.choice(values) for name, values in column_values.items()},
        }
        for id_, source in zip(ids, sources)
    ]


def modify_every_third_doc(docs: list[dict]) -> list[dict]:
    return [
        {**doc, "text": f"{doc['text']}!"} if i % 3 == 0 else doc
        for i, doc in enumerate(docs)
    ]


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_folded_proof_matches_root_of_rebuilt_tree(arity):
    for size in (1, 2, 3, 4, 9, 10, 28):
        leaves = [sha256_hex(str(i)) for i in range(size)]
        tree, indices = MidstateTree(
            [leaf.encode() for leaf in leaves], arity
        ), np.arange(size)
        rebuilt = [
            compute_merkle_root_and_proof(
                [*leaves[:index], sha256_hex("new"), *leaves[index + 1 :]], index, arity
            )
            for index in indices
        ]
        assert (
            tree.top.decode() == compute_merkle_root_and_proof(leaves, arity=arity)[0]
        )
        assert tree.folded(indices, [sha256_hex("new").encode()] * size) == [
            root.encode() for root, _ in rebuilt
        ]
        proofs = [
            "".join(step["left"] + step["right"] for step in proof)
            for proof in tree.proofs(indices).to_pylist()
        ]
        assert proofs == ["".join(siblings) for _, siblings in rebuilt]


def test_fold_proof_ignores_left_sibling_and_does_not_mutate_midstate():
    slot = Slot.between("left", "right")._replace(left=None)
    assert [fold_proof(b"own", [slot]).decode() for _ in range(2)] == [
        sha256_hex("left", "own", "right")
    ] * 2


def test_multi_tier_trees_match_reference(spark):
    sizes = {None: 5, "": 1, "é": 4, "￮": 16, "😀": 17, "hot": 70} | {
        f"s{size}": size for size in range(1, 10)
    }
    docs = corpus(sizes)
    manifest = build_manifest(
        create_literal_df(spark, SCHEMA, docs),
        MANIFEST_COLUMNS,
        TreeShape(2, block_height=2),
    )
    verification_rows = verify_documents(
        manifest, create_literal_df(spark, SCHEMA, modify_every_third_doc(docs))
    ).collect()
    rows = [
        (
            row.doc_id,
            row.leaf,
            row.subroot,
            row.root,
            sha256_hex(*map("".join, row.proof)),
            row.folded_root,
            row.verified,
        )
        for row in verification_rows
    ]
    assert_same_rows(
        rows, compute_expected_audit(docs, modify_every_third_doc(docs), arity=2)
    )
    assert {
        row.source: row.n_documents for row in manifest.sources().collect()
    } == sizes
    assert max(len(row.digests) for row in manifest.blocks.collect()) == 4


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 730, None: 2}])
def test_audit_copy_matches_reference(spark, settings, sizes):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    docs = corpus(sizes)
    docs[0]["text"] = prose(random.Random(2), 300_000)
    result_df = audit_copy(
        create_literal_df(spark, SCHEMA, docs),
        create_literal_df(spark, SCHEMA, modify_every_third_doc(docs)),
    )
    assert_same_rows(
        result_df, compute_expected_audit(docs, modify_every_third_doc(docs))
    )


def test_saved_manifest_verifies_duplicate_and_null_ids_and_rejects_unknown_docs(
    spark, tmp_path
):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, None), (2, "")]
    docs = [{"doc_id": id_, "text": text, "source": "web"} for id_, text in rows]
    manifest = build_manifest(
        create_literal_df(spark, SCHEMA, docs), MANIFEST_COLUMNS, out=str(tmp_path)
    )
    assert manifest.root == compute_expected_audit(docs, docs)[0][3]

    unknown_docs = [
        {"doc_id": 2, "source": "web"},
        {**docs[2], "source": "moved"},
        {"doc_id": 9},
    ]
    updated_df = create_literal_df(
        spark, SCHEMA, [*docs, *unknown_docs, *[docs[5]] * 20_001]
    )
    verification_df = verify_documents(load_manifest(spark, str(tmp_path)), updated_df)
    expected = [
        (1, True, 3),
        (None, True, 2),
        (2, True, 20_002),
        (2, False, 1),
        (1, False, 1),
        (9, False, 1),
    ]
    assert_same_rows(verification_df.groupBy("doc_id", "verified").count(), expected)
    with pytest.raises(FileExistsError):
        build_manifest(updated_df, MANIFEST_COLUMNS, out=str(tmp_path))


def test_diff_reports_added_removed_and_edited_docs(spark):
    def count_left_only(left_docs: list[dict], right_docs: list[dict]) -> Counter:
        left, right = (
            Counter(
                (doc["source"], doc["doc_id"], compute_leaf_hash(doc)) for doc in rows
            )
            for rows in (left_docs, right_docs)
        )
        return Counter(leaf[:2] for leaf in (left - right).elements())

    old = [
        *corpus({"same": 9, "gone": 2, None: 6, "hot": 30}),
        {"doc_id": None, "source": "hot"},
    ]
    inserted_docs = [
        {**old[11], "source": "moved"},
        old[20],
        old[20],
        {"doc_id": None, "source": "hot", "text": ""},
    ]
    new = [*old[:9], *modify_every_third_doc(old[12:40]), *inserted_docs]
    before, after = (
        build_manifest(create_literal_df(spark, SCHEMA, docs), MANIFEST_COLUMNS)
        for docs in (old, new)
    )

    removed = count_left_only(old, new)
    added = count_left_only(new, old)
    change_types = {
        (True, False): "removed",
        (False, True): "added",
        (True, True): "edited",
    }
    expected = [
        (*key, removed[key], added[key], change_types[key in removed, key in added])
        for key in removed | added
    ]
    assert {row[-1] for row in expected} == set(change_types.values())
    assert_same_rows(diff_manifests(before, after), expected)
    assert diff_manifests(after, after).isEmpty()
    with pytest.raises(ValueError, match="cannot be compared"):
        diff_manifests(before, replace(after, columns=["text"]))


def test_empty_manifest_has_no_root(spark):
    manifest = build_manifest(create_literal_df(spark, SCHEMA), MANIFEST_COLUMNS)
    verification_df = verify_documents(
        manifest, create_literal_df(spark, SCHEMA, [{"doc_id": 1}])
    )
    assert manifest.root is None and verification_df.select(
        "leaf", "root", "verified"
    ).collect() == [(None, None, False)]
    assert diff_manifests(manifest, manifest).isEmpty()
