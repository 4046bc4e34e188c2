from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import array_compact, col, lit

from tests.llm.support import get_executed_plan
from tillhouse.frames import create_literal_df
from tillhouse.llm.queries import LISTED_URL_RULES
from tillhouse.llm.url_filter import (
    mine_url_rules,
    url_tokens,
    url_words,
    with_url_verdicts,
)

LABELLED_URL_SCHEMA = "url STRING, verdict STRING"
# All URLs in this module are synthetic test data.
LISTED_CASES = {
    "http://Shop.COM/A?x=/y": ("shop.com", "/A", "com/", "allow"),
    "https://blog.example.com/en/1#top": (
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "https://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
    "https://a.www.example.com/en/2": (
        "a.www.example.com",
        "/en/2",
        "www.example.com/en/",
        "allow",
    ),
    "https://notexample.com/en/2": ("notexample.com", "/en/2", "com/", "allow"),
    "ftp://x.net/es/a://b.com/": ("x.net", "/es/a://b.com/", "net/es/", "block"),
    "http://x.net/ES/": ("x.net", "/ES/", None, "allow"),
    "http://É.com?q=/en/": ("É.com", "", None, "allow"),
    "http://a.com:80/": ("a.com:80", "/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture(scope="module")
def no_rules(spark):
    return mine_url_rules(create_literal_df(spark, LABELLED_URL_SCHEMA))


def test_longest_matching_listed_rule_takes_precedence(spark, no_rules):
    input_rows = [{"url": url, "token": "t"} for url in LISTED_CASES]
    pages_df = create_literal_df(
        spark, "url STRING, host INT, token STRING", input_rows
    )
    verdicts_df = with_url_verdicts(
        pages_df.union(pages_df), LISTED_URL_RULES, no_rules
    )
    rows = verdicts_df.collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == LISTED_CASES
    assert [row.token for row in rows] == ["t"] * 2 * len(LISTED_CASES)
    assert not re.search(
        "Python|Arrow|hashpartitioning", get_executed_plan(verdicts_df)
    )
    assert with_url_verdicts(pages_df.limit(0), [], no_rules).collect() == []


def test_tokens_cover_all_url_components(spark):
    url = "https://a.b.Site.example.org/News/2024/x/Item77.tar.gz?z=1&a=2&z=3#part"
    assert spark.range(1).select(url_tokens(lit(url))).first()[0] == [
        *["tld=org", "domain=example", "site=site", "subdomain=a.b"],
        *[
            "section=news",
            "folders=0/x",
            "page=item0",
            "extension=tar.gz",
            "parameters=a&z",
        ],
    ]
    words = spark.range(1).select(url_words(lit(url))).first()[0]
    assert words == [
        f"word={word}" for word in ("site", "example", "news", "item", "tar")
    ]


def test_mined_verdicts_match_brute_force_search(spark):
    rng = random.Random(4)

    def make_example() -> dict:
        site = rng.choice("abcd")
        tld = rng.choice(["org", "biz"])
        section = rng.choice(["news", "shop", "win"])
        is_bad = (tld, section) == ("biz", "win") or site == "d"
        verdict = "block" if is_bad != (rng.random() < 0.02) else "allow"
        return {
            "url": f"http://{site}.example.{tld}/{section}/{rng.randrange(99)}",
            "verdict": verdict,
        }

    long_url = {
        "url": "http://e.example.net/" + "/".join("p" * size for size in range(1, 90)),
        "verdict": "block",
    }
    examples = [
        *[make_example() for _ in range(600)],
        *[long_url] * 300,
        {"url": "http://z/"},
    ]
    labelled_df = create_literal_df(spark, LABELLED_URL_SCHEMA, examples)
    verdicts_df = with_url_verdicts(
        labelled_df.toDF("url", "label"),
        [],
        mine_url_rules(labelled_df, 0.02, 0.9, min_domains=2),
    )
    url_col = col("url")
    rows = verdicts_df.withColumns(
        {"tokens": array_compact(url_tokens(url_col)), "words": url_words(url_col)}
    ).collect()
    rows_by_url = {row.url: row for row in rows}
    support_counts = Counter()
    domains = defaultdict(set)

    def generate_itemsets(row):
        token_subsets = [
            subset
            for size in range(len(row.tokens) + 1)
            for subset in combinations(row.tokens, size)
        ]
        return token_subsets[1:] + [
            (*subset, word) for subset in token_subsets for word in row.words
        ]

    for (url, label), count in Counter(
        (row.url, row.label) for row in rows if row.label
    ).items():
        for itemset in generate_itemsets(rows_by_url[url]):
            support_counts[itemset, label] += count
            domains[itemset, label].add(tuple(rows_by_url[url].tokens[:2]))
    confidence = {
        (s, v): n / (support_counts[s, "allow"] + support_counts[s, "block"])
        for (s, v), n in support_counts.items()
        if n >= 0.02 * 900 and (len(domains[s, v]) >= 2 or s[:2] in domains[s, v])
    }
    for row in rows_by_url.values():
        candidates = [
            (confidence.get((s, v), 0), support_counts[s, v], v)
            for s in generate_itemsets(row)
            for v in ("allow", "block")
        ]
        best_confidence, _, verdict = max(candidates)
        assert (row.confidence, row.verdict) == (
            (pytest.approx(best_confidence), verdict)
            if best_confidence >= 0.9
            else (None, "allow")
        )
    assert sum(row.verdict == row.label for row in rows) > 0.96 * len(rows)
    assert rows_by_url[long_url["url"]].mined_rule == "domain=example tld=net"


def test_word_rules_generalize_across_domains_but_single_site_rules_do_not(spark):
    single_site_urls = [f"http://shop.example.com/en/{index}" for index in range(300)]
    spam_urls = [
        f"http://m.{name}-casino{index}.net/"
        for index, name in enumerate(["best", "top", "my", "win"] * 3)
    ]
    allowed_urls = [
        f"http://site{index}.{tld}/" for index in range(40) for tld in ("net", "com")
    ]
    allowed_urls += [
        f"http://m.{name}-books.org/de/1" for name in ("best", "top", "win")
    ] * 3
    urls_by_verdict = {"block": single_site_urls + spam_urls, "allow": allowed_urls}
    examples = [
        {"url": url, "verdict": verdict}
        for verdict, urls in urls_by_verdict.items()
        for url in urls
    ]
    expected = {
        "http://www.example.com/en/new": "block",
        "http://shop.example.org/en/1": "allow",
        "http://another.com/en/1": "allow",
        "http://a.CASINO-win.example.org/": "block",
        "http://new.info/play/online_casino.html": "block",
        "http://occasional.net/": "allow",
    }
    pages_df = create_literal_df(
        spark, "url STRING", [{"url": url} for url in expected]
    )
    verdicts_df = with_url_verdicts(
        pages_df,
        [],
        mine_url_rules(create_literal_df(spark, LABELLED_URL_SCHEMA, examples)),
    )
    assert dict(verdicts_df.select("url", "verdict").collect()) == expected
