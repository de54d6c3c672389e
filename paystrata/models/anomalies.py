"""Unsupervised detection of payments whose combination of amount and sender balances is unusual for their type."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.operators.joins import skew_safe_join
from paystrata.sources.scratch import new_folder, store

_FIELDS = ("amount", "oldbalanceorg", "newbalanceorig")
_AXES = range(len(_FIELDS))
_PAIRS = list(combinations_with_replacement(_AXES, 2))

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27


def _extract_log_features(payments: DataFrame) -> DataFrame:
    """Keep payments whose three fields are finite and non-negative, and add their log1p values as x0, x1 and x2."""
    for name in _FIELDS:
        payments = payments.where((F.col(name) >= 0) & (F.col(name) < math.inf))
    return payments.withColumns(
        {f"x{axis}": F.log1p(name) for axis, name in enumerate(_FIELDS)}
    )


def type_norms(payments: DataFrame, ridge: float = 0.001) -> DataFrame:
    """Compute the `mean` vector and `covariance` matrix per payment type. `ridge` on the diagonal keeps it invertible."""

    def covariance_entry(row: int, column: int) -> Column:
        return F.covar_pop(f"x{min(row, column)}", f"x{max(row, column)}") + (
            ridge if row == column else 0.0
        )

    return (
        _extract_log_features(payments)
        .groupBy("transaction_type")
        .agg(
            F.array(*(F.avg(f"x{axis}") for axis in _AXES)).alias("mean"),
            F.array(
                *(
                    F.array(*(covariance_entry(row, column) for column in _AXES))
                    for row in _AXES
                )
            ).alias("covariance"),
        )
    )


def compute_anomaly_scores(
    payments: DataFrame, type_stats: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each payment by its squared Mahalanobis distance from the mean of its type.

    Each type's 3 x 3 covariance matrix is inverted once using cofactors, so each score is a sum of just six terms.
    """

    def cofactor(row: int, column: int) -> Column:
        (a, b), (c, d) = (
            [F.col("covariance")[(row + i) % 3][(column + j) % 3] for j in (1, 2)]
            for i in (1, 2)
        )
        return a * d - b * c

    determinant = sum(
        F.col("covariance")[0][axis] * cofactor(0, axis) for axis in _AXES
    )
    inverse_cov_df = type_stats.select(
        F.struct("transaction_type").alias("type_or_null"),
        *(F.col("mean")[axis].alias(f"mean{axis}") for axis in _AXES),
        *(
            (cofactor(i, j) / determinant * (1 if i == j else 2)).alias(f"weight{i}{j}")
            for i, j in _PAIRS
        ),
    )
    features_df = _extract_log_features(payments).withColumn(
        "type_or_null", F.struct("transaction_type")
    )
    deltas = [F.col(f"x{axis}") - F.col(f"mean{axis}") for axis in _AXES]
    squared_distance = sum(
        F.col(f"weight{i}{j}") * deltas[i] * deltas[j] for i, j in _PAIRS
    )
    return (
        skew_safe_join(features_df, inverse_cov_df, "type_or_null")
        .select(
            "transaction_id",
            "transaction_type",
            F.greatest(squared_distance, F.lit(0.0)).alias("anomaly_score"),
        )
        .withColumn("is_anomaly", F.col("anomaly_score") > threshold)
    )


def fit_and_score_anomalies(
    payments: DataFrame, folder: str | None = None
) -> DataFrame:
    """Fit per-type statistics, save them to `folder` or scratch space, and score the same payments."""
    type_stats = store(
        type_norms(payments), folder or new_folder(payments.sparkSession, "type-norms")
    )
    return compute_anomaly_scores(payments, type_stats)
