"""Evaluate existing fraud signals and prioritise senders for review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.money import total
from paystrata.functions.risk import (
    full_risk_score,
    is_fraud,
    is_labelled,
    risk_score,
    label_free_risk_score,
)

SCORE_THRESHOLDS = (0, 2, 4, 6, 8, 10)


def compute_flag_confusion_matrix(payments_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix of the payment system's fraud flag and the missed fraud amount per payment type."""

    def has_outcome(flagged: int, fraud: int) -> Column:
        return (F.col("isflaggedfraud") == flagged) & (F.col("isfraud") == fraud)

    tp, fp, fn, tn = (
        F.count_if(has_outcome(*pair)) for pair in [(1, 1), (1, 0), (0, 1), (0, 0)]
    )
    return payments_df.groupBy("transaction_type").agg(
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        fn.alias("false_negatives"),
        tn.alias("true_negatives"),
        (F.count("*") - tp - fp - fn - tn).alias("unknown_rows"),
        F.try_divide(tp, tp + fp).alias("flag_precision"),
        F.try_divide(tp, tp + fn).alias("flag_recall"),
        total(F.when(has_outcome(0, 1), F.col("amount"))).alias("missed_amount"),
    )


def backtest_thresholds(
    payments_df: DataFrame, thresholds: Sequence[int] = SCORE_THRESHOLDS
) -> DataFrame:
    """Compute alert metrics at each threshold, excluding the fraud label from the score to avoid label leakage."""
    score_totals_df = (
        payments_df.where(is_labelled() & F.col("isflaggedfraud").isin(0, 1))
        .groupBy(label_free_risk_score().alias("score"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_fraud()).alias("frauds"),
            F.sum(F.when(is_fraud(), F.col("amount"))).alias("fraud_amount"),
        )
    )

    def build_threshold_metrics(threshold: int) -> Column:
        alert_count, caught_frauds, caught_amount = (
            F.zeroifnull(F.sum(F.when(F.col("score") >= threshold, F.col(name))))
            for name in ("rows", "frauds", "fraud_amount")
        )
        return F.struct(
            F.lit(threshold).alias("threshold"),
            alert_count.alias("alerts"),
            caught_frauds.alias("caught_frauds"),
            caught_amount.alias("caught_amount"),
            F.try_divide(caught_frauds, alert_count).alias("alert_precision"),
            F.try_divide(caught_frauds, F.sum("frauds")).alias("alert_recall"),
        )

    return score_totals_df.agg(
        F.array(*map(build_threshold_metrics, thresholds)).alias("curve")
    ).select(F.inline("curve"))


def build_review_queue(payments_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's `top_n` senders with their riskiest payment, ranked by highest score, largest amount, then id.

    Spark pushes the rank limit into each task before the shuffle by day, so no task receives all of a day's senders.
    """
    amount = F.col("amount")
    risk_sort_key = F.struct(
        (-full_risk_score()).alias("lower_score"),
        F.when(F.isnan(amount), 0)
        .when(amount.isNotNull(), 1)
        .otherwise(2)
        .alias("amount_class"),
        (-amount).alias("smaller_amount"),
        "transaction_id",
        "receiver_id",
        "amount",
        "risk_score",
    )
    senders_df = (
        payments_df.withColumn("risk_score", risk_score())
        .where(full_risk_score().isNotNull())
        .groupBy("ingestion_date", "sender_id")
        .agg(F.min(risk_sort_key).alias("worst"), F.count("*").alias("sender_rows"))
    )
    daily_window = Window.partitionBy("ingestion_date").orderBy("worst")
    ranked_df = senders_df.withColumn("queue_rank", F.row_number().over(daily_window))
    return ranked_df.where(F.col("queue_rank") <= top_n).select(
        "ingestion_date",
        "queue_rank",
        "worst.transaction_id",
        "sender_id",
        "worst.receiver_id",
        "worst.amount",
        "worst.risk_score",
        "sender_rows",
    )
