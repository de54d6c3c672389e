"""Queries that apply individual operators to the tables in a data folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from paystrata.functions.risk import with_risk_features
from paystrata.operators.dedupe import get_latest_with_load_stats
from paystrata.operators.gate import DEFAULT_THRESHOLD, evaluate_quality_gate
from paystrata.operators.increments import (
    GOLD_INCREMENTAL_READER,
    SILVER_INCREMENTAL_READER,
)
from paystrata.operators.upsert import find_merge_conflicts
from paystrata.operators.validation import find_violations
from paystrata.schemas import VALIDATION_METRICS
from paystrata.sources.datasets import (
    has_dataset,
    read_bronze,
    read_dataset,
    read_silver,
)
from paystrata.sources.records import from_records

logger = logging.getLogger(__name__)


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per Bronze record and violated rule, so each violation can be reported to the payment system."""
    return find_violations(read_bronze(spark, data_dir))


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest Bronze record for each payment, with its load statistics."""
    return get_latest_with_load_stats(read_bronze(spark, data_dir))


def silver_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk features and score for every accepted payment."""
    silver = read_silver(spark, data_dir)
    return with_risk_features(silver).drop(
        *(name for name in silver.columns if name != "transaction_id")
    )


def dq_gate(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Evaluate the quality gate on the latest logged Silver validation run."""
    if not has_dataset(spark, data_dir, "validation_metrics"):
        logger.warning(
            "No metrics table in %s: the gate passes without a check", data_dir
        )
        return evaluate_quality_gate(
            from_records(spark, [], VALIDATION_METRICS), threshold
        )
    return evaluate_quality_gate(
        read_dataset(spark, data_dir, "validation_metrics"), threshold
    )


def watermark_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the Silver and Gold backlogs since each layer's watermark."""
    watermarks = read_dataset(spark, data_dir, "layer_watermarks")
    silver = SILVER_INCREMENTAL_READER.backlog(
        read_bronze(spark, data_dir), SILVER_INCREMENTAL_READER.watermark_in(watermarks)
    )
    gold = GOLD_INCREMENTAL_READER.backlog(
        read_silver(spark, data_dir), GOLD_INCREMENTAL_READER.watermark_in(watermarks)
    )
    return silver.union(gold)


def merge_conflict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids that would make merging the raw corrections into Silver ambiguous."""
    corrections = read_dataset(spark, data_dir, "bronze_resends")
    return find_merge_conflicts(
        read_silver(spark, data_dir), corrections, ["transaction_id"]
    )
