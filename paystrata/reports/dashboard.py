"""Fraud dashboard datasets. Each panel filters on `days`, given as yyyy-MM-dd labels, and defaults to all days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.functions.money import total
from paystrata.operators.summary import MEASURES
from paystrata.plans.lake import GOLD_TABLE
from paystrata.sources.export import export_csv, read_export

Days = Sequence[str] | None

# The Gold measures that the dashboard plots as time series.
CHART_SERIES = (
    "total_transactions",
    "total_frauds",
    "avg_risk_score",
    "fraud_amount",
    "high_value_txns",
)


def selected_days(spark: SparkSession, days: Days = None) -> DataFrame:
    """Return the Gold rows for the selected days, with a `day_label` column. Unmatched labels are ignored."""
    gold_df = spark.table(GOLD_TABLE).withColumn(
        "day_label", F.col("ingestion_date").cast("string")
    )
    return gold_df if days is None else gold_df.where(F.col("day_label").isin(*days))


def day_options(spark: SparkSession, days: Days = None) -> DataFrame:
    """Return the date picker options, newest first."""
    return (
        selected_days(spark, days)
        .select("ingestion_date", "day_label")
        .orderBy(F.desc("ingestion_date"))
    )


def data_table(spark: SparkSession, days: Days = None) -> DataFrame:
    """Return all measures for the selected days, newest first."""
    table_df = selected_days(spark, days).select(
        "ingestion_date", "day_label", *MEASURES, "gold_processed_timestamp"
    )
    return table_df.orderBy(F.desc("ingestion_date"))


def kpi_cards(spark: SparkSession, days: Days = None) -> DataFrame:
    """Return the five summary KPIs. The fraud percentage is a mean of daily values, not weighted by volume."""
    return selected_days(spark, days).agg(
        F.zeroifnull(F.sum("total_transactions")).alias("total_transactions"),
        F.zeroifnull(F.sum("total_frauds")).alias("total_frauds"),
        total(F.col("fraud_amount")).alias("fraud_amount"),
        F.avg("fraud_ratio_percent").alias("avg_fraud_percent"),
        total(F.col("total_transaction_value")).alias("total_transaction_value"),
    )


def fraud_split(spark: SparkSession, days: Days = None) -> DataFrame:
    """Return fraud and non-fraud counts for the pie chart. Unlabelled payments count as non-fraud."""
    fraud_count = F.col("total_frauds")
    non_fraud_count = F.col("total_transactions") - F.col("total_frauds")
    counts_df = kpi_cards(spark, days).select(
        fraud_count.alias("Fraud"), non_fraud_count.alias("Non Fraud")
    )
    return counts_df.unpivot([], None, "category", "txn_count")


def chart_series(spark: SparkSession, days: Days = None) -> DataFrame:
    """Unpivot the chart measures to one row per selected day and series, keeping null values."""
    series_cols = [F.col(name).cast("double") for name in CHART_SERIES]
    wide_df = selected_days(spark, days).select("ingestion_date", *series_cols)
    return wide_df.unpivot("ingestion_date", None, "series", "series_value")


def export_days(spark: SparkSession, output_dir: str, days: Days = None) -> DataFrame:
    """Export the data table for the selected days as CSV to a new directory, then read it back."""
    export_df = data_table(spark, days).drop("day_label")
    export_csv(export_df, output_dir)
    return read_export(spark, output_dir, export_df.schema)
