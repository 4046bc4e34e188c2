"""Mix sources to target weights by upsampling or downsampling whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.llm.columns import temp_column_name, uniform_draw, with_lookup
from tillhouse.llm.words import word_count
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.ordered import nulls_last, with_row_number
from tillhouse.scratch import stash


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Return the total word count per ``source`` as ``source_size``. Null sources form their own group."""
    return stash(
        docs.groupBy("source").agg(F.sum(word_count("text")).alias("source_size"))
    )


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight`` by assigning ``weights`` round-robin to the sources, sorted by code point with null last."""
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    ranked = with_row_number(sources, [], nulls_last("source"))
    return ranked.withColumn(
        "weight", get(lit([float(weight) for weight in weights]), weight_index)
    ).drop("position")


def compute_repetition_rates(
    sources: DataFrame, volume: float = 1.0, max_rate: float = 4.0
) -> DataFrame:
    """Add the ``target`` word count and sampling ``rate`` to ``sources`` (``source``, ``source_size``, ``weight``).

    A budget of ``volume`` times the total word count is allocated in proportion to weight. Each target is capped at
    ``max_rate`` times its source's size, and the excess is redistributed among the remaining sources in the same way.
    A source with no words or no weight gets a target of zero.
    """
    sources = stash(sources.select("source", "source_size", "weight"))
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    cap = size * float(max_rate)

    # Water-filling: raise the words per unit of weight until no additional source reaches its cap.
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        exprs = [
            is_capped.cast("long"),
            size,
            when(is_capped, cap),
            when(~is_capped, weight),
        ]
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            *[zeroifnull(F.sum(e)) for e in exprs]
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        words_per_weight = (volume * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped

    target = least(cap, weight * words_per_weight)
    rate = least(zeroifnull(try_divide(target, size)), lit(float(max_rate)))
    return sources.withColumns({"target": target, "rate": rate})


def with_copy_counts(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add the sampling columns ``size``, ``source_size``, ``target``, ``rate``, ``copies`` and ``taken`` to each row.

    ``copies`` is the source's rate, stochastically rounded: its integer part, plus one with probability equal to its
    fractional part. The draw is a hash of ``seed``, id and text, so reruns and duplicate rows get the same result.
    Null text has size 0, and sources missing from ``rates`` get zero copies. ``taken`` is ``copies`` times ``size``.
    An empty input returns an empty result.
    """
    lookup_col = temp_column_name("source")
    joined = with_lookup(docs, col("source"), broadcast_if_small(rates), lookup_col)
    rate_cols = {
        name: col(lookup_col)[name] for name in ("source_size", "target", "rate")
    }
    joined = joined.withColumns(
        {
            "size": word_count("text"),
            **rate_cols,
            "copies": _sample_copy_count(rate_cols["rate"], seed),
        }
    )
    return joined.withColumn("taken", col("copies") * col("size")).drop(lookup_col)


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return the mixed corpus, with each row repeated unchanged according to :func:`with_copy_counts`."""
    lookup_col = temp_column_name("source")
    copy_col = temp_column_name("copy")
    joined = with_lookup(
        docs,
        col("source"),
        broadcast_if_small(rates.select("source", "rate")),
        lookup_col,
    )
    copies = _sample_copy_count(col(lookup_col)["rate"], seed).cast("int")
    return joined.withColumn(copy_col, explode(array_repeat(lit(0), copies))).drop(
        lookup_col, copy_col
    )


def _sample_copy_count(rate: Column, seed: int) -> Column:
    base_count = floor(rate)
    return zeroifnull(
        base_count
        + (uniform_draw(seed, "doc_id", "text") < rate - base_count).cast("long")
    )
