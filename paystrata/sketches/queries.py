"""Approximate queries over the datasets in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystrata.sketches.distributions import (
    approx_amount_percentiles,
    find_frequent_receivers,
)
from paystrata.sketches.uniques import SenderSketches, daily_distinct_counts
from paystrata.sources.datasets import read_bronze, read_silver
from paystrata.sources.scratch import new_folder


def approx_daily_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders, receivers and sender-receiver pairs per day without shuffling account IDs."""
    return daily_distinct_counts(read_silver(spark, data_dir))


def approx_rolling_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly, monthly and all-time active senders from stored daily sketches."""
    sketches = SenderSketches(spark, new_folder(spark, "sender-sketches"))
    sketches.refresh(read_silver(spark, data_dir))
    return sketches.rolling_senders()


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per payment type, for calibrating the high-value threshold."""
    return approx_amount_percentiles(read_silver(spark, data_dir))


def approx_heavy_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receivers with a large share of incoming payments (heavy hitters) in one pass with bounded memory."""
    return find_frequent_receivers(read_bronze(spark, data_dir))
