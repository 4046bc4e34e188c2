"""Anomaly scoring for cashiers, based on their void, return and cancellation rates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, covar_samp, lit, try_divide

from tillhouse import record_types as rt
from tillhouse.functions.retail import has_type, is_sales_operation

MIN_REGISTRATIONS = 20
MIN_CASHIERS = 5

RATE_COLUMNS = ["void_rate", "return_rate", "cancel_rate"]
# The rates are treated as collinear if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-12


def compute_cashier_rates(items: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute void, return and cancellation rates for cashiers with enough activity to give meaningful rates."""
    columns = ["source_folder", "cashier_code", "transaction_type", "operation_type"]
    is_registration = has_type(*rt.REGISTRATIONS)
    is_document_end = has_type(rt.CLOSING, rt.CANCELLATION)
    return (
        items.where(has_type(*rt.ITEM_LINES))
        .select(columns)
        .union(documents.where(is_document_end).select(columns))
        .where(col("cashier_code").isNotNull())
        .groupBy("source_folder", "cashier_code")
        .agg(
            count_if(is_registration).alias("registrations"),
            try_divide(count_if(has_type(*rt.VOIDS)), count_if(is_registration)).alias(
                "void_rate"
            ),
            try_divide(
                count_if(is_registration & ~is_sales_operation()),
                count_if(is_registration),
            ).alias("return_rate"),
            try_divide(
                count_if(has_type(rt.CANCELLATION)), count_if(is_document_end)
            ).alias("cancel_rate"),
        )
        .where(
            (col("registrations") >= MIN_REGISTRATIONS) & col("cancel_rate").isNotNull()
        )
    )


def with_anomaly_score(rates: DataFrame) -> DataFrame:
    """Add ``score``: the squared Mahalanobis distance from the mean of all cashiers, or null if it is undefined."""
    return rates.withColumn("score", _fit_mahalanobis(rates))


def _fit_mahalanobis(rates: DataFrame) -> Column:
    count, mean, covariance = rates.agg(
        F.count("*"),
        array(*map(avg, RATE_COLUMNS)),
        array(
            *[
                array(*[covar_samp(row, column) for column in RATE_COLUMNS])
                for row in RATE_COLUMNS
            ]
        ),
    ).first()
    null_score = lit(None).cast("double")
    if count < MIN_CASHIERS or min(np.diag(covariance)) <= 0:
        return null_score
    stddev = np.sqrt(np.diag(covariance))
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.array(covariance) / np.outer(stddev, stddev)
    )
    if eigenvalues.min() < _SINGULARITY_TOLERANCE:
        return null_score
    # After whitening along the principal axes, the distance reduces to a sum of squares.
    whitening = (eigenvectors / np.sqrt(eigenvalues)).T / stddev
    deviations = [col(rate) - rate_mean for rate, rate_mean in zip(RATE_COLUMNS, mean)]
    return sum(
        F.pow(sum(dev * weight for dev, weight in zip(deviations, axis)), 2)
        for axis in whitening.tolist()
    )
