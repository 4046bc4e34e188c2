"""Item recommendations for loyalty cards, based on similar cards' purchases and on purchase sequences.

Cards are clustered several times by a MinHash of *all* their purchases, so two cards share a group with probability
equal to the Jaccard similarity of their purchases (Das et al., 2007). The model is a table of rules: how often an item
is bought within each group, directly after each item, and overall. Every purchase contributes to a fixed number of
rules, so training is linear in the number of purchases. No minimum support is applied.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    create_map,
    desc,
    explode,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.functions.retail import DOCUMENT_KEY, transaction_timestamp
from tillhouse.models.baskets import get_basket_items
from tillhouse.operators.joins import join_skewed_lookup
from tillhouse.operators.loyalty import explode_card_uses
from tillhouse.operators.ordered import with_preceding_max, with_row_number
from tillhouse.scratch import materialize, stash

#: Smoothing constant: the number of purchases at which a premise's rules get half weight.
CREDIBLE_PURCHASES = 30
#: Sentinel premise for rules that apply to every card. No item has an empty identifier.
ANY_ITEM = ""
#: Maximum ranks per ranking that a task reads for one card at a time. Does not affect results.
RANKS_PER_BLOCK = 256

_GROUP_RELATIONS = [f"group_{index}" for index in range(6)]
_NEXT, _POPULAR = "next", "popular"
#: Weight of each premise-to-offer relation in the score.
RELATION_WEIGHTS = {
    **dict.fromkeys(_GROUP_RELATIONS, 1 / len(_GROUP_RELATIONS)),
    _NEXT: 1.0,
    _POPULAR: 0.3,
}
_CONTEXT_KEY = ["relation", "premise"]


def get_card_purchases(items: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per card and purchased item, with ``place``: a unique sort key for its first purchase."""
    card_sales = (
        explode_card_uses(documents)
        .groupBy(*DOCUMENT_KEY, "card")
        .agg(F.min(transaction_timestamp()).alias("sold_at"))
    )
    return (
        join_skewed_lookup(get_basket_items(items, documents), card_sales, DOCUMENT_KEY)
        .groupBy("card", "item_identifier")
        .agg(
            F.min(
                struct("sold_at", "source_folder", "first_line", "item_identifier")
            ).alias("place")
        )
    )


def learn_rules(purchases: DataFrame) -> DataFrame:
    """Return each ``offer`` per ``relation`` and ``premise``, with its ``rank`` and weighted probability (``chance``)."""
    offer = col("item_identifier").alias("offer")
    with_context = join_skewed_lookup(
        purchases,
        _build_card_contexts(purchases).where(col("relation") != _NEXT),
        ["card"],
    )
    with_previous = with_preceding_max(
        purchases, ["card"], ["place"], "earlier", col("place")
    )
    pairs = with_context.select(*_CONTEXT_KEY, offer).union(
        with_previous.select(lit(_NEXT), "earlier.item_identifier", offer)
    )
    counts = materialize(pairs.dropna().groupBy(*_CONTEXT_KEY, "offer").count())
    totals = counts.groupBy(_CONTEXT_KEY).agg(F.sum("count").alias("total"))
    weight = create_map(
        *[lit(part) for entry in RELATION_WEIGHTS.items() for part in entry]
    )[col("relation")]
    probability = weight * col("count") / (col("total") + CREDIBLE_PURCHASES)
    ranked = with_row_number(counts, _CONTEXT_KEY, [-col("count"), "offer"], "rank")
    return join_skewed_lookup(ranked, totals, _CONTEXT_KEY).select(
        *_CONTEXT_KEY, "rank", "offer", probability.alias("chance")
    )


def recommend_top_offers(
    purchases: DataFrame, rules: DataFrame, top_k: int
) -> DataFrame:
    """Return the ``top_k`` items each card has not yet bought. ``score`` is summed over all rules that apply to the card.

    Uses the threshold algorithm (Fagin et al., 2003). Each card's rankings are scanned to a given depth, and the items
    found are fully scored. The depth is doubled for cards where an unseen item could still enter the top k, until no
    such cards remain. Ties are broken by item identifier.
    """
    purchased = purchases.select("card", col("item_identifier").alias("offer"))
    pending = stash(
        _build_card_contexts(purchases).withColumn("depth", col("purchases") + top_k)
    )
    resolved = []
    while not resolved or not pending.isEmpty():
        blocks = _explode_rank_blocks(pending)
        candidates = _get_candidate_offers(blocks, rules).join(
            purchased, purchased.columns, "left_anti"
        )
        top_offers = stash(_select_top_candidates(candidates, blocks, rules, top_k))
        unresolved = _find_unresolved_cards(
            pending, rules, top_offers.where(col("position") == top_k)
        )
        pending = stash(
            pending.join(unresolved, "card", "left_semi").withColumn(
                "depth", 2 * col("depth")
            )
        )
        resolved.append(top_offers.join(pending, "card", "left_anti"))
    return reduce(DataFrame.union, resolved).withColumnRenamed(
        "offer", "item_identifier"
    )


def _explode_rank_blocks(contexts: DataFrame) -> DataFrame:
    """Replicate each card's contexts per ``block`` of ranks. This limits skew: a shop's own card scans whole catalogues."""
    with_block_count = contexts.withColumn(
        "blocks", ceil(col("depth") / RANKS_PER_BLOCK)
    )
    return with_block_count.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )


def _get_candidate_offers(blocks: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the distinct offers within each card's scan depth, hash-partitioned across its blocks."""
    # Each block is a small row but expensive to process, so fix the partition count to stop Spark from coalescing them.
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranks = explode(sequence(col("block") + 1, "depth", "blocks"))
    scanned = _join_rules(
        blocks.repartition(num_partitions, "card", "block").withColumn("rank", ranks),
        rules,
        "rank",
    )
    return scanned.select(
        "card", "offer", pmod(xxhash64("offer"), "blocks").alias("block")
    ).distinct()


def _select_top_candidates(
    candidates: DataFrame, blocks: DataFrame, rules: DataFrame, top_k: int
) -> DataFrame:
    """Score ``candidates`` against all matching rules, regardless of rank, and keep the ``top_k`` per card."""
    window = Window.partitionBy("card").orderBy(desc("score"), "offer")
    return (
        _join_rules(
            candidates.join(blocks.hint("shuffle_hash"), ["card", "block"]),
            rules,
            "offer",
        )
        .groupBy("card", "offer")
        .agg(_sum_probabilities().alias("score"))
        .withColumn("position", row_number().over(window))
        .where(col("position") <= top_k)
        .select("card", col("position").cast("long"), "offer", "score")
    )


def _find_unresolved_cards(
    contexts: DataFrame, rules: DataFrame, kth_offers: DataFrame
) -> DataFrame:
    """Return the cards for which an item beyond ``depth`` in all their rankings could still outrank their k-th offer.

    The upper bound on such an item's score is the sum of the probabilities at ``depth``. To reach that bound, it must tie
    with the last scanned item of every ranking that is not exhausted, and therefore sorts after all of those items.
    """
    bounds = (
        _join_rules(contexts.withColumnRenamed("depth", "rank"), rules, "rank")
        .groupBy("card")
        .agg(_sum_probabilities().alias("bound"), F.max("offer").alias("last_read"))
    )
    score, bound = col("score"), col("bound")
    is_resolved = (score > bound) | (
        (score == bound) & (col("offer") <= col("last_read"))
    )
    return (
        bounds.join(kth_offers, "card", "left")
        .where(score.isNull() | ~is_resolved)
        .select("card")
    )


def _join_rules(df: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """Join ``df`` to ``rules`` on the context columns and ``key``, which is either ``rank`` or ``offer``."""
    # Spark's size estimate ignores the rows exploded from a card's depth, so hint a shuffle to keep it from broadcasting them.
    return join_skewed_lookup(df, rules.hint("shuffle_hash"), [*_CONTEXT_KEY, key])


def _sum_probabilities() -> Column:
    # Sum as decimals so that scores, and therefore rankings, are deterministic regardless of row order.
    return F.sum(col("chance").cast("decimal(20,18)")).cast("double")


def _build_card_contexts(purchases: DataFrame) -> DataFrame:
    """Return each card's ``purchases`` count and its ``premise`` per ``relation``. Groups are keyed by their MinHash item."""
    premises = {
        name: min_by("item_identifier", xxhash64(lit(name), "item_identifier"))
        for name in _GROUP_RELATIONS
    }
    premises |= {_NEXT: F.max("place")["item_identifier"], _POPULAR: lit(ANY_ITEM)}
    per_card = purchases.groupBy("card").agg(
        count("*").alias("purchases"),
        *[premise.alias(name) for name, premise in premises.items()],
    )
    return per_card.unpivot(["card", "purchases"], list(premises), *_CONTEXT_KEY)
