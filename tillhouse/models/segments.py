"""Customer segments from the recency, frequency and spending of loyalty cards."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, greatest, lit, log1p

from tillhouse.operators.loyalty import explode_card_uses

_RFM_COLUMNS = ["recency_days", "sale_count", "revenue"]
_CARDS_PER_TASK = 200_000


def build_card_profiles(
    documents: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Per card used in the period: days from its last sale to the day after the period, its sales and its revenue."""
    return (
        explode_card_uses(
            documents.where(col("transaction_date").between(first_day, last_day))
        )
        .groupBy("card")
        .agg(
            (datediff(lit(last_day), F.max("transaction_date")) + 1)
            .cast("long")
            .alias("recency_days"),
            count("*").alias("sale_count"),
            F.sum("total").alias("revenue"),
        )
    )


def _with_log_features(profiles: DataFrame) -> DataFrame:
    """The measures on a logarithmic scale, so that a shop's own card does not dwarf all customers."""
    logs = [
        log1p(greatest(col(measure).cast("double"), lit(0.0)))
        for measure in _RFM_COLUMNS
    ]
    return profiles.withColumn("point", array_to_vector(array(*logs)))


def fit(profiles: DataFrame, segments: int) -> PipelineModel:
    """Standardize the points and cluster them with k-means.

    The first centres are drawn partition by partition. Laying the cards out in a way that depends only on the cards
    themselves gives the same segments on any cluster and for any order of the input.
    """
    tasks = 2 + profiles.count() // _CARDS_PER_TASK
    points = _with_log_features(
        profiles.repartition(tasks, "card").sortWithinPartitions("card")
    )
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    return Pipeline(
        stages=[scaler, KMeans(k=segments, seed=1, maxIter=40, tol=1e-2)]
    ).fit(points)


def assign_segments(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """Add each card's ``segment``: the number of its nearest centre."""
    segment = col("prediction").cast("long").alias("segment")
    return model.transform(_with_log_features(profiles)).select(
        *profiles.columns, segment
    )
