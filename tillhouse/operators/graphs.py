"""Graph algorithms implemented as iterative joins. The iteration count is logarithmic in the longest path length."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import join_skewed_lookup
from tillhouse.scratch import materialize, stash


def resolve_roots(links: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Follow each ``node``'s ``parent`` links, within ``partition_keys``, to a node whose parent is null or missing.

    Returns ``root``, ``depth`` and ``dangling`` (the root references a missing parent) per node. All three are null
    for a node that is on a cycle or leads into one.

    Uses pointer jumping over the nodes that have a parent. Each iteration replaces a node's pointer with its target's
    pointer, doubling the distance covered. If an iteration resolves no nodes, the remaining ones can never be resolved.
    """
    links = materialize(links)
    has_parent = col("parent").isNotNull()
    is_resolved = col("dangling").isNotNull()
    parents = links.select(
        *partition_keys, col("node").alias("parent"), has_parent.alias("goes_on")
    )
    is_parent_missing = col("goes_on").isNull()
    initial_state = join_skewed_lookup(
        links.where(has_parent), parents, [*partition_keys, "parent"], "left"
    ).select(
        *partition_keys,
        "node",
        when(is_parent_missing, col("node")).otherwise(col("parent")).alias("root"),
        (~is_parent_missing).cast("long").alias("depth"),
        when(is_parent_missing, True).when(~col("goes_on"), False).alias("dangling"),
    )
    (state, unresolved_count), previous_count = (
        _checkpoint_and_count(initial_state, ~is_resolved),
        0,
    )
    while unresolved_count not in (0, previous_count):
        targets = state.toDF(*partition_keys, "root", "next", "further", "dangling")
        advanced = join_skewed_lookup(
            state.where(~is_resolved).drop("dangling"),
            targets,
            [*partition_keys, "root"],
        ).select(
            *partition_keys, "node", "next", col("depth") + col("further"), "dangling"
        )
        previous_count = unresolved_count
        state, unresolved_count = _checkpoint_and_count(
            state.where(is_resolved).union(advanced), ~is_resolved
        )

    final_state = state.withColumns(
        {column: when(is_resolved, col(column)) for column in ("root", "depth")}
    )
    return final_state.union(
        links.where(~has_parent).select(
            *partition_keys, "node", "node", lit(0), lit(False)
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected graph with edges (``a``, ``b``) with its connected ``component``.

    Each iteration contracts every node into the lowest-ranked of itself and its neighbours, ranking by a hash that is
    salted per iteration. This shrinks both paths and stars by a constant factor. The minimum is computed as an
    aggregate, so the edges of a high-degree node are never collected in a single task.
    """
    mappings = []
    edges, edge_count = _checkpoint_and_count(_simplify_edges(edges), lit(True))
    while edge_count:
        ranked_endpoints = [
            struct(
                xxhash64(endpoint, lit(len(mappings))).alias("rank"),
                col(endpoint).alias("name"),
            )
            for endpoint in "ab"
        ]
        mapping = materialize(
            edges.select(
                explode(array("a", "b")).alias("node"),
                least(*ranked_endpoints).alias("first"),
            )
            .groupBy("node")
            .agg(F.min("first")["name"].alias("component"))
        )
        mappings.append(mapping)
        for endpoint in "ab":
            edges = (
                join_skewed_lookup(edges, mapping.toDF(endpoint, "merged"), [endpoint])
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )
        edges, edge_count = _checkpoint_and_count(_simplify_edges(edges), lit(True))

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = join_skewed_lookup(
            earlier, later.toDF("component", "final"), ["component"], "left"
        )
        return joined.select("node", coalesce("final", "component").alias("component"))

    return (
        reduce(compose_mappings, reversed(mappings))
        if mappings
        else edges.toDF("node", "component")
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate edges regardless of direction."""
    sorted_endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.where(col("a") != col("b")).select(sorted_endpoints).distinct()


def _checkpoint_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Checkpoint an iteration's result and count the rows that match ``condition``."""
    checkpointed_df = stash(df)
    return checkpointed_df, checkpointed_df.where(condition).count()
