"""The five standard analyst reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.functions.money import rounded_mean, rounded_ratio, rounded_total
from paystrata.functions.risk import HIGH_RISK_SCORE, full_risk_score
from paystrata.plans.lake import GOLD_TABLE, SILVER_TABLE


def daily_kpis(spark: SparkSession) -> DataFrame:
    """Return daily volume, value, fraud and risk KPIs, oldest day first."""
    kpis_df = spark.table(GOLD_TABLE).select(
        "ingestion_date",
        "total_transactions",
        "total_transaction_value",
        "fraud_amount",
        "fraud_ratio_percent",
        "avg_risk_score",
        "high_value_txns",
    )
    return kpis_df.orderBy("ingestion_date")


def fraud_trend(spark: SparkSession) -> DataFrame:
    """Return daily fraud count, amount and percentage (rounded from the counts, not from the stored double)."""
    percentage = rounded_ratio(
        F.col("total_frauds") * 100, F.col("total_transactions")
    ).alias("fraud_percentage")
    gold_df = spark.table(GOLD_TABLE)
    return gold_df.select(
        "ingestion_date",
        "total_transactions",
        "total_frauds",
        percentage,
        "fraud_amount",
    ).orderBy("ingestion_date")


def high_risk_payments(
    spark: SparkSession, min_score: int = HIGH_RISK_SCORE
) -> DataFrame:
    """Return payments scoring at least `min_score`, in descending order of risk score and then amount.

    A global sort reads its input twice, first to sample range boundaries. The rebalance makes it reread only the
    filtered rows, not Silver. The id is the final sort key so that ties can be split across range partitions.
    """
    score = F.coalesce("risk_score", full_risk_score()).alias("score")
    return (
        spark.table(SILVER_TABLE)
        .select(
            "transaction_id",
            "sender_id",
            "receiver_id",
            "amount",
            "transaction_type",
            "risk_score",
            score,
        )
        .where(F.col("score") >= min_score)
        .hint("rebalance")
        .orderBy(F.desc("score"), F.desc("amount"), "transaction_id")
        .drop("score")
    )


def top_senders(spark: SparkSession, count: int = 20) -> DataFrame:
    """Return the top `count` senders by total amount sent, breaking ties by ascending id."""
    return (
        spark.table(SILVER_TABLE)
        .groupBy("sender_id")
        .agg(
            F.count("*").alias("txn_count"),
            rounded_total(F.col("amount")).alias("total_amount_sent"),
        )
        .orderBy(F.desc("total_amount_sent"), "sender_id")
        .limit(count)
    )


def type_totals(spark: SparkSession) -> DataFrame:
    """Return the count, total and mean amount per payment type, largest total first."""
    return (
        spark.table(SILVER_TABLE)
        .groupBy("transaction_type")
        .agg(
            F.count("*").alias("total_transactions"),
            rounded_total(F.col("amount")).alias("total_amount"),
            rounded_mean(F.col("amount")).alias("avg_amount"),
        )
        .orderBy(F.desc("total_amount"))
    )
