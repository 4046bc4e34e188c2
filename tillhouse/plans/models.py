"""Forecasting, segmentation, anomaly scoring, market basket analysis and recommendations."""

from __future__ import annotations

import logging
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.frames import save_table
from tillhouse.models import anomalies, baskets, forecast, recommendations, segments
from tillhouse.scratch import materialize, new_scratch_path
from tillhouse.sources.warehouse import open_tables

logger = logging.getLogger(__name__)


def revenue_forecast(
    spark: SparkSession,
    data: str,
    first_day: date = date(2025, 2, 3),
    weeks: int = 3,
    out: str | None = None,
) -> DataFrame:
    """Train on ``weeks`` weeks of daily revenue and forecast the next week. Saves the model and its error metrics."""
    series_df = materialize(
        forecast.build_revenue_series(
            open_tables(spark, data).tx_document, first_day, weeks
        )
    )
    if series_df.isEmpty():
        return forecast.predict(None, series_df, first_day, weeks)
    out = out or new_scratch_path(spark, "forecast")
    model = forecast.fit(series_df, weeks)
    model.save(f"{out}/model")
    forecasts_df = forecast.predict(model, series_df, first_day, weeks)
    error_metrics = save_table(forecast.errors(forecasts_df), f"{out}/errors").first()
    logger.info(
        "root mean squared error: %.2f, against %.2f for repeating last week",
        *error_metrics,
    )
    return forecasts_df


def card_segments(
    spark: SparkSession,
    data: str,
    first_day: date = date(2025, 2, 3),
    last_day: date = date(2025, 3, 2),
    count: int = 4,
    out: str | None = None,
) -> DataFrame:
    """Cluster the loyalty cards used in a date range into segments. Saves the feature scaling and cluster centers."""
    profiles_df = materialize(
        segments.build_card_profiles(
            open_tables(spark, data).tx_document, first_day, last_day
        )
    )
    if profiles_df.isEmpty():
        return profiles_df.withColumn("segment", lit(None).cast("long"))
    model = segments.fit(profiles_df, count)
    model.save(out or new_scratch_path(spark, "segments"))
    return segments.assign_segments(model, profiles_df)


def cashier_anomaly_scores(spark: SparkSession, data: str) -> DataFrame:
    """Compute each cashier's void, return and cancellation rates, and a combined anomaly score."""
    tables = open_tables(spark, data)
    return anomalies.with_anomaly_score(
        materialize(anomalies.compute_cashier_rates(tables.tx_item, tables.tx_document))
    )


def frequent_baskets(
    spark: SparkSession,
    data: str,
    min_share: Fraction = Fraction("0.002"),
    min_baskets: int = 5,
) -> DataFrame:
    """Find frequent itemsets of any size in the sales baskets."""
    tables = open_tables(spark, data)
    return baskets.find_frequent_item_sets(
        baskets.get_basket_items(tables.tx_item, tables.tx_document),
        min_share,
        min_baskets,
    )


def item_recommendations(
    spark: SparkSession, data: str, per_card: int = 5, out: str | None = None
) -> DataFrame:
    """Recommend the top items not yet purchased with each loyalty card. Saves the learned association rules."""
    tables = open_tables(spark, data)
    purchases_df = materialize(
        recommendations.get_card_purchases(tables.tx_item, tables.tx_document)
    )
    rules_df = save_table(
        recommendations.learn_rules(purchases_df),
        out or new_scratch_path(spark, "offer-rules"),
    )
    return recommendations.recommend_top_offers(purchases_df, rules_df, per_card)
