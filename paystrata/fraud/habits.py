"""Fraud signals that compare each payment with the prior history of its accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paystrata.functions.clock import hours
from paystrata.functions.money import cents
from paystrata.functions.risk import (
    HIGH_VALUE_LIMIT,
    has_type,
    is_between_accounts,
    is_fraud,
)
from paystrata.operators.joins import skew_safe_join
from paystrata.operators.running import with_prior_aggregates


def _sender_history_window() -> WindowSpec:
    return (
        Window.partitionBy("sender_id")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def find_unusual_amounts(
    payments: DataFrame, factor: int = 5, min_history: int = 5
) -> DataFrame:
    """Return payments that exceed `factor` times the sender's historical mean amount.

    The sender must have at least `min_history` payments in earlier hours. The comparison is exact, in whole cents.
    """
    with_cents = payments.where(F.col("amount") >= 0.01).withColumn(
        "cents", cents(F.col("amount"))
    )
    hourly = with_cents.groupBy("sender_id", "step").agg(
        F.count("cents").alias("rows"),
        F.sum("cents").alias("hour_cents"),
        F.max("cents").alias("cents"),
    )
    histories = hourly.withColumns(
        {
            "history_rows": F.sum("rows").over(_sender_history_window()),
            "history_cents": F.sum("hour_cents").over(_sender_history_window()),
        }
    )
    is_outlier = F.col("cents") * F.col("history_rows") > factor * F.col(
        "history_cents"
    )
    # Only hours whose largest payment is an outlier need to be joined back to the payments.
    outlier_hours = histories.where(
        (F.col("history_rows") >= min_history) & is_outlier
    ).drop("cents")
    mean = F.col("history_cents").cast("double") / F.col("history_rows") / 100
    return (
        skew_safe_join(with_cents, outlier_hours, ["sender_id", "step"])
        .where(is_outlier)
        .withColumns({"history_mean": mean, "ratio": F.col("amount") / mean})
        .select(
            "transaction_id",
            "sender_id",
            "step",
            "amount",
            "history_rows",
            "history_mean",
            "ratio",
        )
    )


def find_first_time_payees(
    payments: DataFrame, limit: float = HIGH_VALUE_LIMIT
) -> DataFrame:
    """Return transfers above `limit` made in the hour of the sender's first payment of any type to that receiver.

    `known_payees` counts the sender's previous receivers, and `idle_hours` is the time since its last active hour.
    """
    first_payment_steps = payments.groupBy("sender_id", "receiver_id").agg(
        F.min("step").alias("step")
    )
    active_hours = (
        payments.select("sender_id", "step", F.lit(0).alias("new_payees"))
        .union(first_payment_steps.select("sender_id", "step", F.lit(1)))
        .groupBy("sender_id", "step")
        .agg(F.sum("new_payees").alias("new_payees"))
    )
    sender_history = active_hours.select(
        "sender_id",
        "step",
        F.zeroifnull(F.sum("new_payees").over(_sender_history_window())).alias(
            "known_payees"
        ),
        (hours() - F.max("step").over(_sender_history_window()))
        .try_cast("int")
        .alias("idle_hours"),
    )
    high_value = payments.where(
        has_type("TRANSFER") & (F.col("amount") > limit) & is_between_accounts()
    )
    to_new_payee = skew_safe_join(
        high_value, first_payment_steps, ["sender_id", "receiver_id", "step"]
    )
    return skew_safe_join(to_new_payee, sender_history, ["sender_id", "step"]).select(
        "transaction_id",
        "sender_id",
        "receiver_id",
        "step",
        "amount",
        "known_payees",
        "idle_hours",
    )


def find_repeated_charges(payments: DataFrame, max_hours: int = 2) -> DataFrame:
    """Return charges that duplicate one from the previous `max_hours` hours, each with its latest prior match.

    Deduplication misses these because their steps, and therefore their transaction ids, differ.
    """
    charge_keys = ["sender_id", "receiver_id", "transaction_type", "amount"]
    charges = payments.where(has_type("PAYMENT", "DEBIT") & F.col("amount").isNotNull())
    hourly = charges.groupBy(*charge_keys, "step").agg(
        F.min("transaction_id").alias("first_id")
    )
    window = Window.partitionBy(*charge_keys).orderBy("step")
    repeats = hourly.withColumns(
        {
            "original_id": F.lag("first_id").over(window),
            "hours_after": hours() - F.lag("step").over(window),
        }
    ).where(F.col("hours_after") <= max_hours)
    return skew_safe_join(charges, repeats, [*charge_keys, "step"]).select(
        "transaction_id",
        "original_id",
        "sender_id",
        "receiver_id",
        "amount",
        F.col("hours_after").cast("int"),
    )


def with_receiver_fraud_history(payments: DataFrame) -> DataFrame:
    """Return each payment with its receiver's fraud history, using strictly earlier loads to avoid label leakage."""
    load_stats = payments.groupBy("receiver_id", "ingestion_timestamp").agg(
        F.count("*").alias("rows"),
        F.count_if(is_fraud()).alias("frauds"),
        F.max(F.when(is_fraud(), F.col("ingestion_timestamp"))).alias("fraud_load"),
    )
    receiver_history = with_prior_aggregates(
        load_stats,
        ["receiver_id"],
        "ingestion_timestamp",
        sums={"known_rows": "rows", "known_frauds": "frauds"},
        maxima={"last_fraud_loaded": "fraud_load"},
    )
    return skew_safe_join(
        payments, receiver_history, ["receiver_id", "ingestion_timestamp"]
    ).select(
        "transaction_id",
        "receiver_id",
        "known_rows",
        "known_frauds",
        F.try_divide("known_frauds", "known_rows").alias("known_fraud_rate"),
        "last_fraud_loaded",
    )
