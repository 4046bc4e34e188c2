"""Forecast next week's daily revenue per source with a single regression pooled across all sources.

A small source has too few sales to estimate its own weekly seasonality or trend, so it uses the chain-wide weekday factors.
A large source has enough data for both, and the chain-wide factors would fit it poorly. Every feature is therefore weighted
by the source's *credibility*, which rises from 0 to 1 with sales volume, and each end of that range gets its own coefficients.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    nanvl,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tillhouse.functions.expressions import evaluate_once
from tillhouse.functions.retail import TOTAL_TYPE
from tillhouse.operators.sales import compute_daily_revenue

DAYS_PER_WEEK = 7
#: Average daily sale count at which a source's credibility is 0.5.
CREDIBLE_DAILY_SALES = 50


def build_revenue_series(
    documents: DataFrame, first_day: date, weeks: int
) -> DataFrame:
    """Build a daily revenue series for each source with sales in the ``weeks`` starting at ``first_day``.

    The ``history`` array covers those weeks and ``future`` covers the week after. Days without sales are filled with 0.
    """
    days = weeks * DAYS_PER_WEEK
    last_day = date_add(lit(first_day), days + DAYS_PER_WEEK - 1)
    avg_daily_sales = F.sum(when(col("offset") < days, col("sale_count"))) / days

    def to_array(start: int, length: int) -> Column:
        offsets = sequence(lit(start), lit(start + length - 1))
        return transform(
            offsets,
            lambda offset: zeroifnull(try_element_at("by_offset", offset)).cast(
                TOTAL_TYPE
            ),
        )

    return (
        compute_daily_revenue(
            documents.where(col("transaction_date").between(first_day, last_day))
        )
        .withColumn("offset", datediff("transaction_date", lit(first_day)))
        .groupBy("source_folder")
        .agg(
            map_from_entries(collect_list(struct("offset", "revenue"))).alias(
                "by_offset"
            ),
            (avg_daily_sales / (avg_daily_sales + CREDIBLE_DAILY_SALES)).alias(
                "credibility"
            ),
        )
        .where(col("credibility").isNotNull())
        .select(
            "source_folder",
            "credibility",
            to_array(0, days).alias("history"),
            to_array(days, DAYS_PER_WEEK).alias("future"),
        )
    )


def _array_mean(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x) / size(values)


def _with_features(series: DataFrame) -> DataFrame:
    """Return one row per ``target_week`` and ``weekday``, with features computed from the other weeks of the history."""

    def to_day_struct(revenue: Column, index: Column) -> Column:
        calendar_fields = [
            floor(index / DAYS_PER_WEEK).alias("week"),
            (index % DAYS_PER_WEEK).alias("weekday"),
        ]
        return struct(revenue.cast("double").alias("revenue"), *calendar_fields)

    known_days = col("known")
    level = col("level")
    weekday = col("weekday")
    mean_week = col("centre_week")
    covariance = _array_mean(
        transform(known_days, lambda day: (day["week"] - mean_week) * day["revenue"])
    )
    slope = covariance / _array_mean(
        transform(known_days, lambda day: (day["week"] - mean_week) ** 2)
    )
    mean_abs_revenue = _array_mean(
        transform(known_days, lambda day: F.abs(day["revenue"]))
    )
    weekday_mean = _array_mean(
        F.filter(known_days, lambda day: day["weekday"] == weekday)["revenue"]
    )
    # A single outlier receipt inflates a small source's mean but not its median.
    median_minus_mean = (
        sort_array(known_days["revenue"])[(size(known_days) / 2).cast("int")] - level
    )

    seasonality_and_trend = [
        col("same_weekday") - level,
        col("same_weekday") * col("growth"),
    ]
    credibility = col("credibility")
    level_by_weekday = [
        when(weekday == day, level).otherwise(0.0) for day in range(DAYS_PER_WEEK)
    ]
    features = [
        *[
            (1 - credibility) * value
            for value in [*level_by_weekday, median_minus_mean, *seasonality_and_trend]
        ],
        *[credibility * value for value in [level, *seasonality_and_trend]],
    ]
    other_weeks = F.filter(
        transform("history", to_day_struct),
        lambda day: day["week"] != col("target_week"),
    )
    return (
        series.withColumn("known", evaluate_once(other_weeks))
        .withColumns(
            {
                "level": _array_mean(known_days["revenue"]),
                "centre_week": _array_mean(known_days["week"]),
            }
        )
        .withColumn(
            "growth",
            zeroifnull(try_divide(slope, mean_abs_revenue))
            * (col("target_week") - mean_week),
        )
        .withColumn("weekday", explode(sequence(lit(0), lit(DAYS_PER_WEEK - 1))))
        .withColumn("same_weekday", weekday_mean)
        .withColumn("features", array_to_vector(array(*features)))
    )


def fit(series: DataFrame, weeks: int) -> LinearRegressionModel:
    """Fit a regression that predicts each week of the history from the other weeks. ``future`` is never used.

    The variance of daily revenue grows with its level, so days are weighted by the inverse of their source's level.
    """
    if weeks < 3:
        raise ValueError("a forecast needs at least three weeks of history")
    by_week = series.drop("future").withColumn(
        "target_week", explode(sequence(lit(0), lit(weeks - 1)))
    )
    training_df = _with_features(by_week).select(
        "features",
        col("history")[col("target_week") * DAYS_PER_WEEK + col("weekday")]
        .cast("double")
        .alias("label"),
        (1 / (1 + F.abs(_array_mean(col("history").cast("array<double>"))))).alias(
            "weight"
        ),
    )
    return LinearRegression(
        solver="normal", fitIntercept=False, weightCol="weight"
    ).fit(training_df)


def predict(
    model: LinearRegressionModel | None, series: DataFrame, first_day: date, weeks: int
) -> DataFrame:
    """Return the ``forecast``, ``actual`` and ``naive`` revenue for each source and day of the next week.

    ``naive`` is the revenue one week earlier. It is the fallback when there is no model, e.g. for lack of training data.
    """
    weekday = col("weekday")
    naive = col("history")[(weeks - 1) * DAYS_PER_WEEK + weekday]
    features_df = _with_features(series.withColumn("target_week", lit(weeks)))
    predictions = (
        model.transform(features_df)
        if model
        else features_df.withColumn("prediction", naive.cast("double"))
    )
    return predictions.select(
        "source_folder",
        date_add(lit(first_day), weeks * DAYS_PER_WEEK + weekday).alias(
            "forecast_date"
        ),
        col("future")[weekday].alias("actual"),
        naive.alias("naive"),
        F.round(greatest(nanvl("prediction", "level"), lit(0.0)), 2).alias("forecast"),
    )


def errors(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the forecast and of the naive baseline, which repeats the previous week."""
    squared_errors = {
        name: F.pow(col(name).cast("double") - col("actual"), 2)
        for name in ("forecast", "naive")
    }
    return forecasts.agg(
        *[
            sqrt(avg(error)).alias(f"{name}_rmse")
            for name, error in squared_errors.items()
        ]
    )
