"""Estimate weights for the risk score's three payment signals from confirmed fraud labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.risk import (
    is_fraud,
    is_full_depletion,
    is_high_value,
    is_labelled,
    is_risky_type,
)
from paystrata.schemas import DOUBLE, LONG, TEXT, make_schema
from paystrata.sources.records import from_records

_WEIGHTS_SCHEMA = make_schema(term=TEXT, weight=DOUBLE, rows_on=LONG, frauds_on=LONG)
_MAX_NEWTON_STEPS = 200


def fit_signal_weights(payments: DataFrame, l2_penalty: float = 0.0005) -> DataFrame:
    """Fit a logistic regression of the fraud label on the signals. Return no rows unless both classes are present.

    The fit minimises the mean log loss plus `l2_penalty` times the sum of squared signal weights. Three binary signals
    have eight combinations, whose counts are sufficient statistics and take one aggregation over all payments.
    """
    signals = {
        "is_high_value": is_high_value(),
        "is_full_depletion": is_full_depletion(),
        "risky_type": is_risky_type(),
    }
    counts_df = (
        payments.where(is_labelled())
        .groupBy(*signals.values())
        .agg(F.count("*"), F.count_if(is_fraud()))
    )
    counts = np.array(
        [(1, *row) for row in counts_df.collect()], dtype=np.int64
    ).reshape(-1, len(signals) + 3)
    design = counts[:, :-2]
    totals = counts[:, -2]
    frauds = counts[:, -1]
    terms = []
    if 0 < frauds.sum() < totals.sum():
        weights = _fit_newton(design, totals, frauds, l2_penalty)
        terms = zip(
            ["intercept", *signals],
            weights.tolist(),
            (totals @ design).tolist(),
            (frauds @ design).tolist(),
        )
    return from_records(
        payments.sparkSession,
        (dict(zip(_WEIGHTS_SCHEMA.names, term)) for term in terms),
        _WEIGHTS_SCHEMA,
    )


def _fit_newton(
    design: np.ndarray, totals: np.ndarray, frauds: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit the weights by Newton's method with a bounded step size. The first column is the unpenalised intercept."""
    ridge = np.diag([0.0] + [2 * l2_penalty] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (totals * probability - frauds) / totals.sum() + ridge @ weights
        )
        hessian = (
            design.T * (totals * probability * (1 - probability))
        ) @ design / totals.sum() + ridge
        step = np.linalg.lstsq(hessian, gradient)[0]
        weights -= step / max(1.0, np.abs(design @ step).max())
        if np.abs(step).max() < 1e-10:
            break
    return weights
