"""Data quality gate that passes or fails a validation run based on its failure rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.rules import STANDARD_RULES, Rules
from paystrata.operators.validation import validation_counts

DEFAULT_THRESHOLD = 0.05
PASS, FAIL = "PASS", "FAIL"


def validate_threshold(threshold: float) -> float:
    """Return the threshold as a float. Raise ValueError if it is outside [0, 1]."""
    if not 0 <= threshold <= 1:
        raise ValueError(f"The failure threshold must lie from 0 to 1, not {threshold}")
    return float(threshold)


def verdict(failure_rate: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return PASS if the failure rate is at or below the threshold, and FAIL if it is higher or null."""
    return F.when(failure_rate <= validate_threshold(threshold), PASS).otherwise(FAIL)


def evaluate_quality_gate(
    metrics: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return a one-row gate result for the latest Silver validation run. With no runs, it passes with null metrics."""
    if "metric_type" in metrics.columns:
        metrics = metrics.where(F.col("metric_type") == "silver")
    other_cols = [name for name in metrics.columns if name != "created_timestamp"]
    latest = F.col("latest")
    return metrics.agg(
        F.max(F.struct("created_timestamp", *other_cols)).alias("latest")
    ).select(
        "latest.run_id",
        "latest.total_records",
        "latest.invalid_records",
        "latest.failure_rate",
        F.lit(validate_threshold(threshold)).alias("threshold"),
        F.when(latest.isNull(), PASS)
        .otherwise(verdict(latest["failure_rate"], threshold))
        .alias("verdict"),
    )


def evaluate_file_loads(
    bronze: DataFrame,
    rules: Rules = STANDARD_RULES,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute validation metrics and a gate result separately for each file load."""
    load_metrics = bronze.groupBy("source_file", "ingestion_timestamp").agg(
        *validation_counts(bronze, rules)
    )
    return load_metrics.withColumn("verdict", verdict(F.col("failure_rate"), threshold))
