"""URL filtering with a curated list of host and path rules, plus association rules mined from labelled URLs.

Uses only native Spark expressions and Spark ML's FP-growth. Classifying pages does not shuffle them, unless the set of
URLs matching a word rule is too large to broadcast.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    exists,
    explode,
    explode_outer,
    flatten,
    greatest,
    isnull,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split_part,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from tillhouse.llm.columns import temp_column_name, with_lookup
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.scratch import stash

ALLOW, BLOCK = "allow", "block"
#: A URL has at most one token per role. See :func:`url_tokens`.
ROLES = (
    "tld",
    "domain",
    "site",
    "subdomain",
    "section",
    "folders",
    "page",
    "extension",
    "parameters",
)

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"
_VERDICT_TOKEN, _WORD_TOKEN = "verdict=", "word="
_DOMAIN_TOKEN_PATTERN = "^(tld|domain)="


class ListedRule(NamedTuple):
    """A curated rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if missing."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def url_tokens(url: Column) -> Column:
    """Tokenize a URL's host, path and parameter names into one ``role=value`` per entry in ``ROLES``, null if empty.

    A fixed set of roles bounds the cost of mining: a URL contributes to at most ``2 ** len(ROLES)`` itemsets, however
    long or frequent it is. Each run of digits in the path is normalized to ``0``.
    """
    host = url_host(url)
    path = regexp_replace(lower(url_path(url)), "[0-9]+", "0")

    def get_host_label(position_from_right: int) -> Column:
        return split_part(host, lit("."), lit(-position_from_right))

    last_segment = substring_index(path, "/", -1)
    parameter_names = regexp_extract_all(_extract_url_part(url, 3), lit("[?&]([^=&]+)"))
    values_by_role = {
        "tld": get_host_label(1),
        "domain": get_host_label(2),
        "site": get_host_label(3),
        "subdomain": left(
            host, length(host) - length(substring_index(host, ".", -3)) - 1
        ),
        "section": regexp_extract(path, "^/([^/]*)/", 1),
        "folders": regexp_extract(path, "(?s)^/[^/]*/(.*)/", 1),
        "page": substring_index(last_segment, ".", 1),
        "extension": regexp_extract(last_segment, r"(?s)\.(.*)", 1),
        "parameters": array_join(sort_array(array_distinct(parameter_names)), "&"),
    }
    return array(
        *[
            concat(lit(f"{role}="), nullif(values_by_role[role], lit("")))
            for role in ROLES
        ]
    )


def url_words(url: Column) -> Column:
    """Return a ``word=value`` token for each distinct run of 3+ letters in the host (excluding the TLD) or path."""
    text = lower(concat(regexp_extract(url_host(url), r"(?s)^.*\.", 0), url_path(url)))
    words = array_distinct(regexp_extract_all(text, lit(r"\p{L}{3,}"), 0))
    return transform(words, lambda word: concat(lit(_WORD_TOKEN), word))


def match_listed_rule(url: Column, rules: Sequence[ListedRule]) -> Column:
    """Return the longest matching rule as a struct of ``rule`` (host and path) and ``verdict``, or null if none match.

    Ties are broken by the longer host, then in favour of blocking.
    """
    dotted_host = concat(lit("."), url_host(url))
    path = url_path(url)
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    match_exprs = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ranked_rules
    ]
    return coalesce(
        *match_exprs, lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
    )


def mine_url_rules(
    labelled_df: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.95,
    min_examples: int = 3,
    min_domains: int = 3,
) -> DataFrame:
    """Mine association rules (``tokens``, ``verdict``, ``confidence``, ``support``) from ``url`` and ``verdict`` rows.

    A rule combines any of a URL's :func:`url_tokens` with at most one of its :func:`url_words`. It must be supported by
    at least ``min_examples`` examples and a ``min_support`` fraction of all examples, so the number of rules does not
    grow with the input. A rule is pruned as redundant if removing one token gives a rule that is at least as confident.

    To keep one site's labels from being applied to all other sites, a rule must either be scoped to a domain (the
    host's last two labels) or be supported by at least ``min_domains`` distinct domains.

    Rows with a null verdict are ignored and rows are not deduplicated. Empty input produces no rules.
    """
    examples_df = stash(
        _with_all_tokens(
            labelled_df.select("url", "verdict").dropna(subset="verdict")
        ).drop("url")
    )
    rules_df = stash(
        _drop_redundant_rules(
            stash(
                _mine_confident_rules(
                    examples_df, min_support, min_confidence, min_examples
                )
            )
        )
    )
    is_domain_scoped = _has_domain_tokens(col("tokens"))
    cross_domain_df = (
        _join_matching_rules(examples_df, rules_df.where(~is_domain_scoped))
        .where(col("rule.verdict") == col("verdict"))
        .groupBy("rule")
        .agg(count_distinct(_domain_tokens(col("tokens"))).alias("domains"))
        .where(col("domains") >= min_domains)
    )
    return stash(
        rules_df.where(is_domain_scoped).union(
            cross_domain_df.select("rule.*").select(rules_df.columns)
        )
    )


def build_rule_index(rules_df: DataFrame) -> DataFrame:
    """Build an inverted index from ``token`` to ``rules``. Each rule is indexed once, under its rarest token."""
    rule = struct(
        "confidence", "support", "verdict", (-size("tokens")).alias("brevity"), "tokens"
    )
    postings_df = rules_df.select(rule.alias("rule"), explode("tokens").alias("token"))
    return (
        postings_df.join(postings_df.groupBy("token").count(), "token")
        .groupBy("rule")
        .agg(F.min(struct("count", "token"))["token"].alias("token"))
        .groupBy("token")
        .agg(collect_list("rule").alias("rules"))
    )


def with_url_verdicts(
    pages_df: DataFrame, listed_rules: Sequence[ListedRule], mined_rules_df: DataFrame
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    A matching listed rule takes precedence. Otherwise, mined rules whose tokens all occur in the URL are ranked by
    confidence, then support, with ties broken in favour of blocking. URLs that match no rule are allowed, including
    null and malformed ones.
    """
    has_word = exists("tokens", lambda token: token.startswith(_WORD_TOKEN))
    index_df = broadcast_if_small(
        stash(build_rule_index(mined_rules_df.where(~has_word)))
    )
    url = col("url")
    tokens_col = temp_column_name("tokens")
    posting_cols = [temp_column_name(role) for role in ROLES]

    # A URL can have any number of words, so match word rules separately and join the result back to the pages.
    word_matches_df = _join_matching_rules(
        _with_all_tokens(pages_df.select("url")), mined_rules_df.where(has_word)
    )
    word_rule_col = temp_column_name("word")
    best_word_rules_df = stash(
        word_matches_df.groupBy("url").agg(F.max("rule").alias("rule"))
    )
    df = with_lookup(
        pages_df, url, broadcast_if_small(best_word_rules_df), word_rule_col
    ).withColumn(tokens_col, url_tokens(url))
    for position, posting_col in enumerate(posting_cols):
        df = with_lookup(df, col(tokens_col)[position], index_df, posting_col)

    candidates = flatten(
        array_compact(
            array(*[col(posting_col)["rules"] for posting_col in posting_cols])
        )
    )
    best_rule = array_max(
        F.filter(
            candidates, lambda rule: size(array_except(rule["tokens"], tokens_col)) == 0
        )
    )
    best_rule = greatest(best_rule, col(word_rule_col)["rule"])
    listed_col = temp_column_name("listed")
    mined_col = temp_column_name("mined")
    df = df.withColumn(listed_col, match_listed_rule(url, listed_rules)).withColumn(
        mined_col, when(isnull(listed_col), best_rule)
    )
    output_columns = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": col(listed_col)["rule"],
        "verdict": coalesce(
            col(listed_col)["verdict"], col(mined_col)["verdict"], lit(ALLOW)
        ),
        "mined_rule": array_join(col(mined_col)["tokens"], " "),
        "confidence": col(mined_col)["confidence"],
    }
    return df.withColumns(output_columns).drop(
        tokens_col, word_rule_col, listed_col, mined_col, *posting_cols
    )


def _with_all_tokens(df: DataFrame) -> DataFrame:
    url = col("url")
    return df.withColumn(
        "tokens", concat(array_compact(url_tokens(url)), url_words(url))
    )


def _domain_tokens(tokens: Column) -> Column:
    return F.filter(tokens, lambda token: token.rlike(_DOMAIN_TOKEN_PATTERN))


def _has_domain_tokens(tokens: Column) -> Column:
    return size(_domain_tokens(tokens)) == 2


def _mine_confident_rules(
    examples_df: DataFrame, min_support: float, min_confidence: float, min_examples: int
) -> DataFrame:
    """Run FP-growth and return the verdict rules that meet the support and confidence thresholds.

    Each example produces one basket per word plus one for an empty placeholder word, each with all of its non-word
    tokens. This keeps baskets small, and an itemset containing a word or the placeholder is counted once per example.
    """
    words = F.filter("tokens", lambda token: token.startswith(_WORD_TOKEN))
    non_word_tokens = array_append(
        array_except("tokens", words), concat(lit(_VERDICT_TOKEN), "verdict")
    )
    baskets_df = examples_df.select(
        non_word_tokens.alias("others"),
        explode(array_append(words, _WORD_TOKEN)).alias("word"),
    )
    n_examples, n_baskets = examples_df.agg(count("*"), F.sum(size(words) + 1)).first()
    n_examples = max(n_examples, 1)
    n_baskets = n_baskets or 1
    min_count = max(math.ceil(min_support * n_examples), min_examples)
    consequent = col("consequent")[0]
    return (
        FPGrowth(
            minSupport=min((min_count - 0.5) / n_baskets, 1.0),
            minConfidence=min_confidence,
        )
        .fit(baskets_df.select(array_append("others", col("word")).alias("items")))
        .associationRules.where(
            consequent.startswith(_VERDICT_TOKEN) & lit(n_examples >= min_count)
        )
        .where(exists("antecedent", lambda token: token.startswith(_WORD_TOKEN)))
        .select(
            sort_array(array_remove("antecedent", _WORD_TOKEN)).alias("tokens"),
            substr(consequent, lit(len(_VERDICT_TOKEN) + 1)).alias("verdict"),
            "confidence",
            (F.round(col("support") * n_baskets) / n_examples).alias("support"),
        )
        .where(size("tokens") > 0)
    )


def _drop_redundant_rules(rules_df: DataFrame) -> DataFrame:
    """Drop rules that are no more confident than the same rule with one token removed.

    A domain-scoped rule is only compared with rules for the same domain, since a broader rule may be dropped later.
    """
    tokens = col("tokens")
    removable_tokens = when(
        _has_domain_tokens(tokens), array_except(tokens, _domain_tokens(tokens))
    ).otherwise(tokens)
    general_rules_df = rules_df.select(
        tokens.alias("shorter"), "verdict", col("confidence").alias("without")
    )
    redundant_df = (
        rules_df.withColumn(
            "shorter",
            explode(
                transform(removable_tokens, lambda token: array_remove(tokens, token))
            ),
        )
        .join(general_rules_df, ["shorter", "verdict"])
        .where(col("without") >= col("confidence"))
    )
    return rules_df.join(
        redundant_df.select("tokens", "verdict"), ["tokens", "verdict"], "left_anti"
    )


def _join_matching_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each row to every ``rule`` whose tokens are a subset of the row's ``tokens``."""
    index_df = broadcast_if_small(stash(build_rule_index(rules_df)))
    candidates_df = df.withColumn("token", explode_outer("tokens")).join(
        index_df, "token"
    )
    return candidates_df.withColumn("rule", explode("rules")).where(
        size(array_except("rule.tokens", "tokens")) == 0
    )
