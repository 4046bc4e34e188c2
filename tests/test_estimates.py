"""Test approximate aggregations and models against exact results, brute-force references and held-out data."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, xxhash64

from tests.support.compare import assert_same_rows
from tests.support.expected import daily_revenue, group_by
from tests.support.tables import make_record, get_sample_path, write_tables
from tillhouse.frames import create_literal_df
from tillhouse.models import forecast, recommendations, segments
from tillhouse.plans import loyalty, models, sales
from tillhouse.scratch import materialize
from tillhouse.sources.tables import TableFolder

FIRST_DAY = date(2025, 2, 3)


def get_sales(world) -> list[dict]:
    rows = [
        row
        for row in world.tables["tx_document"]
        if row["transaction_type"] == 55 and row["operation_type"] == 0
    ]
    return [
        {
            **row,
            "kassa": row["source_folder"].split("/")[0],
            "total": row["reserved_12"] or 0,
            "cards": {
                card.strip(" ")
                for card in (row["customer_card_numbers"] or "").split("|")
            }
            - {""},
        }
        for row in rows
    ]


def document_of(row: dict) -> tuple:
    return row["source_folder"], row["cash_register_code"], row["document_number"]


def make_receipts(baskets, cards=()) -> list[dict]:
    ids, rows = itertools.count(1), []
    for number, (basket, card) in enumerate(itertools.zip_longest(baskets, cards), 1):
        rows += [
            make_record(11, next(ids), document_number=number, item_identifier=item)
            for item in basket
        ]
        rows.append(
            make_record(
                55, next(ids), document_number=number, customer_card_numbers=card
            )
        )
    return rows


def test_approx_distinct_cards_is_within_five_percent(spark, data, world):
    cards_by_group = defaultdict(list)
    for sale in filter(
        lambda sale: sale["transaction_date"] and sale["cards"], get_sales(world)
    ):
        week_start = sale["transaction_date"] - timedelta(
            days=sale["transaction_date"].weekday()
        )
        for key in itertools.product([sale["kassa"], None], [week_start, None]):
            cards_by_group[key] += sale["cards"]
    estimates = loyalty.approx_distinct_cards(spark, data).collect()
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, len(cards)) for key, cards in cards_by_group.items()],
    )
    for row in estimates:
        assert row.distinct_cards == pytest.approx(
            len(set(cards_by_group[row[:2]])), rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_totals_within_one_percent_rank_error(
    spark, data, world
):
    groups = {
        **group_by(get_sales(world), lambda sale: sale["kassa"]),
        None: get_sales(world),
    }
    rows = sales.approx_receipt_quantiles(spark, data).collect()
    expected_counts = [
        (kassa, percent, len(group))
        for kassa, group in groups.items()
        for percent in (50, 90, 99)
    ]
    assert_same_rows([row[:3] for row in rows], expected_counts)
    for row in rows:
        totals = [sale["total"] for sale in groups[row.kassa_code]]
        assert row.total in totals
        assert 100 * sum(total <= row.total for total in totals) >= (
            row.percent - 1
        ) * len(totals)
        assert 100 * sum(total < row.total for total in totals) <= (
            row.percent + 1
        ) * len(totals)


def test_approx_quantiles_preserve_decimal_precision(spark, tmp_path):
    totals = [
        Decimal("999999999999.999999") - Decimal(step).scaleb(-6)
        for step in reversed(range(30_000))
    ]
    data = write_tables(
        tmp_path,
        records=[
            make_record(55, id_, reserved_12=total) for id_, total in enumerate(totals)
        ],
    )
    for row in sales.approx_receipt_quantiles(spark, data).collect():
        assert totals.index(row.total) / len(totals) == pytest.approx(
            row.percent / 100, abs=0.005
        )


def test_approx_frequent_items_includes_all_frequent_and_no_rare_items(
    spark, data, world
):
    items = [
        row["item_identifier"]
        for row in world.tables["tx_item"]
        if row["transaction_type"] in (1, 11)
    ]
    counts = Counter(item for item in items if item is not None)
    rows = sales.approx_frequent_items(spark, data).collect()
    assert {item for item, n in counts.items() if n >= 0.005 * counts.total()} <= {
        row.item_identifier for row in rows
    }
    for item, lines, total_lines in rows:
        assert total_lines == counts.total() <= counts[item] / 0.004
        assert abs(lines - counts[item]) <= 0.001 * total_lines


def test_frequent_baskets_match_level_wise_search(spark, data, world):
    cancelled = {
        document_of(row)
        for row in world.tables["tx_document"]
        if row["transaction_type"] == 56
    }
    sale_documents = {
        key for key in map(document_of, get_sales(world)) if None not in key
    } - cancelled
    net_lines = Counter()
    for row in world.tables["tx_item"]:
        net_lines[document_of(row), row["item_identifier"]] += {
            1: 1,
            11: 1,
            2: -1,
            12: -1,
        }.get(row["transaction_type"], 0)
    baskets_by_item = defaultdict(set)
    for document, item in +net_lines:
        if document in sale_documents and item is not None:
            baskets_by_item[item].add(document)
    num_baskets = len(set().union(*baskets_by_item.values()))

    def filter_frequent(candidates):
        return {
            items: baskets
            for items, baskets in candidates
            if len(baskets) >= 5 and 500 * len(baskets) >= num_baskets
        }

    itemsets = singletons = filter_frequent(
        ((item,), baskets) for item, baskets in baskets_by_item.items()
    )
    expected = []
    while itemsets := filter_frequent(
        (a + b, itemsets[a] & singletons[b])
        for a in itemsets
        for b in singletons
        if a[-1] < b[0]
    ):
        for items, baskets in itemsets.items():
            independent_support = math.prod(
                len(baskets_by_item[item]) / num_baskets for item in items
            )
            expected.append(
                (
                    items,
                    len(items),
                    len(baskets),
                    len(baskets) / num_baskets / independent_support,
                )
            )
    assert expected
    assert_same_rows(models.frequent_baskets(spark, data), expected)


def test_frequent_baskets_handle_receipt_containing_every_frequent_item(
    spark, tmp_path
):
    items = [f"item {number:04}" for number in range(3000)]
    baskets = [
        items,
        *[items[start : start + 6] for start in range(0, len(items), 6)] * 4,
    ]
    itemsets_df = models.frequent_baskets(
        spark, write_tables(tmp_path, records=make_receipts(baskets))
    )
    expected_counts = [(size, 5, 500 * math.comb(6, size)) for size in range(2, 7)]
    assert_same_rows(
        itemsets_df.groupBy("set_size", "baskets").count(), expected_counts
    )


def test_forecast_includes_actual_and_previous_week_revenue(spark, data, world):
    revenue = defaultdict(
        int,
        {key: metrics[1] for key, metrics in daily_revenue(world.before.store).items()},
    )
    sources = {
        source for source, day in revenue if day and 0 <= (day - FIRST_DAY).days < 21
    }
    forecast_days = [FIRST_DAY + timedelta(days=offset) for offset in range(21, 28)]
    rows = models.revenue_forecast(spark, data).collect()
    expected = [
        (s, day, revenue[s, day], revenue[s, day - timedelta(days=7)])
        for s in sources
        for day in forecast_days
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.forecast < math.inf for row in rows)


def test_forecast_beats_naive_baseline_without_data_leakage(spark, tmp_path):
    forecasts = models.revenue_forecast(
        spark, get_sample_path("sf0.1"), out=str(tmp_path)
    )
    errors = spark.read.parquet(str(tmp_path / "errors")).first()
    assert errors.forecast_rmse < 0.9 * errors.naive_rmse

    train_df = TableFolder(spark, get_sample_path("sf0.1")).tx_document.where(
        "transaction_date < '2025-02-24'"
    )
    series = forecast.build_revenue_series(train_df.repartition(5), FIRST_DAY, 3)
    for model in (
        forecast.fit(series, 3),
        LinearRegressionModel.load(str(tmp_path / "model")),
    ):
        predictions = forecast.predict(model, series, FIRST_DAY, 3)
        assert_same_rows(predictions.drop("actual"), forecasts.drop("actual").collect())


@pytest.mark.parametrize("weekly_growth", [0, 0.05])
def test_forecast_is_robust_to_dominant_source_with_different_seasonality(
    spark, tmp_path, weekly_growth
):
    """The dominant source has no noise, so any error in its forecast is due to the model rather than chance."""
    rng, rows = random.Random(11), []
    for offset, source in itertools.product(range(28), range(60)):
        week, weekday = divmod(offset, 7)
        if source == 0:
            totals = [600] * int((4000 - 300 * weekday) * (1 + weekly_growth * week))
        else:
            totals = [
                int(rng.expovariate(1 / 600))
                for _ in range(rng.randint(weekday, weekday + 6))
            ]
        key_fields = {
            "source_folder": f"K{source}/MAIN",
            "transaction_date": FIRST_DAY + timedelta(days=offset),
        }
        rows += [
            make_record(55, id_, reserved_12=total, **key_fields)
            for id_, total in enumerate(totals, len(rows))
        ]
    forecasts = models.revenue_forecast(spark, write_tables(tmp_path, tx_document=rows))
    for row in forecasts.where("source_folder = 'K0/MAIN'").collect():
        assert row.forecast == pytest.approx(float(row.actual), rel=0.005)
    errors = forecast.errors(forecasts).first()
    assert errors.forecast_rmse < errors.naive_rmse


def test_card_profiles(spark, data, world):
    visits_by_card = defaultdict(list)
    for sale in get_sales(world):
        if "2025-02-03" <= str(sale["transaction_date"]) <= "2025-03-02":
            for card in sale["cards"]:
                visits_by_card[card].append(
                    ((date(2025, 3, 3) - sale["transaction_date"]).days, sale["total"])
                )
    expected = [
        (card, min(visits)[0], len(visits), sum(total for _, total in visits))
        for card, visits in visits_by_card.items()
    ]
    assert_same_rows(models.card_segments(spark, data).drop("segment"), expected)


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_independent_of_row_order(spark, tmp_path, name):
    result = models.card_segments(
        spark, get_sample_path(name), out=str(tmp_path / "model")
    )
    rows = result.collect()
    points = np.log1p(np.maximum(np.array([row[1:4] for row in rows], dtype=float), 0))
    points, labels = (points - points.mean(0)) / points.std(0), np.array(
        [row.segment for row in rows]
    )
    distances = np.stack(
        [
            ((points - points[labels == label].mean(0)) ** 2).sum(1)
            for label in range(4)
        ],
        axis=1,
    )
    assert set(labels) == {0, 1, 2, 3}
    assert (distances.argmin(1) == labels).mean() >= 0.97
    assert distances[np.arange(len(rows)), labels].sum() <= 0.45 * (points**2).sum()

    profiles = (
        result.drop("segment").repartition(7).sortWithinPartitions(desc("revenue"))
    )
    assert_same_rows(
        segments.assign_segments(segments.fit(profiles, 4), profiles), rows
    )
    assert_same_rows(
        segments.assign_segments(PipelineModel.load(str(tmp_path / "model")), profiles),
        rows,
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data, world):
    expected = {}
    rows = world.tables["tx_item"] + world.tables["tx_document"]
    for cashier, cashier_rows in group_by(
        rows, lambda row: (row["source_folder"], row["cashier_code"])
    ).items():
        type_counts = Counter(row["transaction_type"] for row in cashier_rows)
        returns = sum(
            row["transaction_type"] in (1, 11) and row["operation_type"] != 0
            for row in cashier_rows
        )
        lines = type_counts[1] + type_counts[11]
        documents = type_counts[55] + type_counts[56]
        if cashier[1] is not None and lines >= 20 and documents:
            expected[cashier] = (
                lines,
                (type_counts[2] + type_counts[12]) / lines,
                returns / lines,
                type_counts[56] / documents,
            )
    scored = models.cashier_anomaly_scores(spark, data).collect()
    assert_same_rows(
        [row[:6] for row in scored],
        [(*cashier, *rates) for cashier, rates in expected.items()],
    )
    if len(scored) < 5:
        assert all(row.score is None for row in scored)
    else:
        centered = np.array([row[3:6] for row in scored]) - np.mean(
            [row[3:6] for row in scored], axis=0
        )
        distances = (centered @ np.linalg.inv(np.cov(centered.T)) * centered).sum(1)
        assert [row.score for row in scored] == pytest.approx(distances)


@pytest.mark.parametrize("returns_per_void", [0, 2])
def test_anomaly_scores_are_null_for_constant_or_collinear_rates(
    spark, tmp_path, returns_per_void
):
    ids, rows = itertools.count(1), []
    for cashier in range(1, 8):
        returns = returns_per_void * cashier or 3
        record_counts = {
            (11, 0): 30 - returns,
            (11, 1): returns,
            (12, 0): cashier,
            (55, 0): cashier**2,
            (56, 0): 1,
        }
        for code, operation in Counter(record_counts).elements():
            rows.append(
                make_record(
                    code, next(ids), cashier_code=cashier, operation_type=operation
                )
            )
    scores = models.cashier_anomaly_scores(
        spark, write_tables(tmp_path, records=rows)
    ).select("score")
    assert_same_rows(scores, [(None,)] * 7)


def test_recommendations_recall_held_out_purchases(spark, tmp_path):
    rng = random.Random(3)
    categories = [
        [f"{category}{number}" for number in range(10)] for category in "abcdef"
    ]
    preferences = {
        f"card {number}": rng.sample(rng.choice(categories), 7) for number in range(300)
    }
    items_by_card = {card: items[1:] for card, items in preferences.items()} | {
        "shop": sum(categories, [])[2:]
    }
    data = write_tables(
        tmp_path, records=make_receipts(items_by_card.values(), items_by_card)
    )

    recommended = defaultdict(set)
    for offer in models.item_recommendations(spark, data).collect():
        recommended[offer.card].add(offer.item_identifier)
    assert recommended.pop("shop") == {"a0", "a1"}
    assert all(
        len(recommended[card]) == 5
        and recommended[card].isdisjoint(items_by_card[card])
        for card in preferences
    )
    # Recommending five random items would give a hit rate of about 1 in 11.
    assert sum(
        items[0] in recommended[card] for card, items in preferences.items()
    ) >= 0.9 * len(preferences)


def test_every_card_gets_recommendations_when_all_items_are_rare(spark, tmp_path):
    items_by_card = {f"card {number}": [f"item {number}"] for number in range(1000)}
    duplicate_closing = make_record(
        55, 9999, document_number=1, customer_card_numbers="second closing"
    )
    data = write_tables(
        tmp_path,
        records=[
            *make_receipts(items_by_card.values(), items_by_card),
            duplicate_closing,
        ],
    )
    offers = group_by(
        models.item_recommendations(spark, data).collect(), lambda offer: offer.card
    )
    for card, purchased_items in {
        **items_by_card,
        "second closing": ["item 0"],
    }.items():
        assert (
            len(
                {offer.item_identifier for offer in offers[card]} - set(purchased_items)
            )
            == 5
        )


def test_recommendations_match_brute_force_scoring_on_skewed_data(spark):
    rng = random.Random(4)
    items_by_card = {
        f"card {n}": {
            f"item {int(60 ** rng.random())}" for _ in range(rng.randint(1, 6))
        }
        for n in range(300)
    }
    items_by_card["nearly all"] = {f"item {number}" for number in range(3, 60)}
    items_by_card["shop"] = {
        f"item {number}"
        for number in range(9, 9 + sum(map(len, items_by_card.values())) // 2)
    }
    assert len(items_by_card["shop"]) > recommendations.RANKS_PER_BLOCK
    rows = [
        {"card": card, "item_identifier": item}
        for card, items in items_by_card.items()
        for item in items
    ]
    sort_key = struct(
        xxhash64("card", "item_identifier").alias("sold_at"), "item_identifier"
    )
    purchases = create_literal_df(
        spark, "card STRING, item_identifier STRING", rows
    ).withColumn("place", sort_key)
    rules = materialize(recommendations.learn_rules(purchases))

    rules_by_context = group_by(
        rules.collect(), lambda rule: (rule.relation, rule.premise)
    )
    scores = defaultdict(Counter)
    for context in recommendations._build_card_contexts(purchases).collect():
        for rule in rules_by_context.get((context.relation, context.premise), []):
            if rule.offer not in items_by_card[context.card]:
                scores[context.card][rule.offer] += Decimal(repr(rule.chance)).quantize(
                    Decimal("1e-18"), ROUND_HALF_UP
                )
    expected = [
        (card, rank, item, float(item_scores[item]))
        for card, item_scores in scores.items()
        for rank, item in enumerate(
            sorted(item_scores, key=lambda item: (-float(item_scores[item]), item))[:5],
            1,
        )
    ]
    assert sorted(
        map(tuple, recommendations.recommend_top_offers(purchases, rules, 5).collect())
    ) == sorted(expected)


def test_recommendations_beat_popularity_baseline_on_held_out_last_purchase(spark):
    tables = TableFolder(spark, get_sample_path("sf0.1"))
    card_window = Window.partitionBy("card")
    is_last = (col("place") == F.max("place").over(card_window)) & (
        count("*").over(card_window) > 1
    )
    purchases = recommendations.get_card_purchases(tables.tx_item, tables.tx_document)
    purchases = materialize(purchases.withColumn("held_out", is_last))
    train_df = purchases.where("NOT held_out")
    test_df = purchases.where("held_out")
    rules = materialize(recommendations.learn_rules(train_df))

    def count_hits(rules_df) -> int:
        return (
            recommendations.recommend_top_offers(train_df, rules_df, 5)
            .join(test_df, ["card", "item_identifier"])
            .count()
        )

    assert (
        count_hits(rules)
        > 1.5 * count_hits(rules.where(col("premise") == recommendations.ANY_ITEM))
        > 0
    )
