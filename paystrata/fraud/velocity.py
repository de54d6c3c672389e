"""Sender velocity metrics over rolling time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.clock import hours
from paystrata.functions.money import rounded_sum_of_parts, split_amount_for_sum
from paystrata.functions.risk import HIGH_VALUE_LIMIT, has_type
from paystrata.operators.joins import skew_safe_join


def compute_rolling_activity(payments: DataFrame, span: int = 24) -> DataFrame:
    """Aggregate payments over a trailing window of `span` steps for each sender and active step.

    Distinct receivers are counted without collecting them into a set. A receiver enters the sender's window at the
    first payment of a session and exits `span` steps after the last. The distinct count is the running sum of entries
    minus exits.
    """
    step = F.col("step")
    decimal_sum, double_sum = map(F.sum, split_amount_for_sum(F.col("amount")))
    pair_hours = payments.groupBy(
        "sender_id", "receiver_id", hours().alias("step")
    ).agg(
        F.count("*").alias("rows"),
        decimal_sum.alias("ordinary"),
        double_sum.alias("huge"),
        F.max("amount").alias("largest"),
    )
    pair_window = Window.partitionBy("sender_id", "receiver_id").orderBy("step")
    with_session_flags = pair_hours.withColumns(
        {
            "enters": F.coalesce(
                step - F.lag(step).over(pair_window) >= span, F.lit(True)
            ),
            "leaves": F.coalesce(
                F.lead(step).over(pair_window) - step >= span, F.lit(True)
            ),
        }
    )
    sum_cols = ("rows", "ordinary", "huge", "change")
    events = F.stack(
        F.lit(2),
        *(step, "rows", "ordinary", "huge", F.col("enters").cast("long"), "largest"),
        *(
            step + span,
            F.lit(0).cast("long"),
            F.lit(None),
            F.lit(None),
            -F.col("leaves").cast("long"),
            F.lit(None),
        ),
    )
    hourly = (
        with_session_flags.select(
            "sender_id", events.alias("step", *sum_cols, "largest")
        )
        .where((F.col("rows") > 0) | (F.col("change") != 0))
        .groupBy("sender_id", "step")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.max("largest").alias("largest"),
        )
    )

    sender_window = Window.partitionBy("sender_id").orderBy("step")
    trailing_window = sender_window.rangeBetween(1 - span, 0)
    decimal_sum, double_sum = (
        F.zeroifnull(F.sum(name).over(trailing_window)) for name in ("ordinary", "huge")
    )
    activity = hourly.select(
        "sender_id",
        "step",
        F.col("rows").alias("step_rows"),
        F.sum("rows").over(trailing_window).alias("window_rows"),
        decimal_sum.alias("ordinary"),
        double_sum.alias("huge"),
        F.max("largest").over(trailing_window).alias("largest_amount"),
        F.min(F.when(F.col("rows") > 0, step))
        .over(trailing_window)
        .cast("int")
        .alias("first_step"),
        F.sum("change").over(sender_window).alias("receivers"),
    )
    parts = F.col("ordinary"), F.col("huge")
    amounts = {
        "window_amount": parts[0] + parts[1],
        "rounded_amount": rounded_sum_of_parts(*parts),
    }
    return (
        activity.where(F.col("step_rows") > 0)
        .withColumns({"step": step.try_cast("int"), **amounts})
        .drop(*parts)
    )


def with_payment_velocity(payments: DataFrame) -> DataFrame:
    """Return each payment with its sender's same-hour and rolling 24-hour activity, including the payment itself."""
    payment_keys = payments.select("transaction_id", "sender_id", "step")
    return skew_safe_join(
        payment_keys, compute_rolling_activity(payments, span=24), ["sender_id", "step"]
    ).select(
        *payment_keys.columns,
        F.col("step_rows").alias("txns_1h"),
        F.col("window_rows").alias("txns_24h"),
        F.col("rounded_amount").alias("amount_24h"),
        F.col("largest_amount").alias("max_amount_24h"),
        F.col("receivers").alias("receivers_24h"),
    )


def detect_structuring(
    payments: DataFrame,
    min_amount: float = 180_000,
    min_transfers: int = 3,
    span: int = 24,
) -> DataFrame:
    """Find senders with at least `min_transfers` transfers at or just under the high-value limit within `span` hours.

    Returns one row per sender and step that ends a qualifying window, so overlapping windows are all reported.
    """
    near_limit = payments.where(
        has_type("TRANSFER") & F.col("amount").between(min_amount, HIGH_VALUE_LIMIT)
    )
    alerts = compute_rolling_activity(near_limit, span).where(
        F.col("window_rows") >= min_transfers
    )
    return alerts.select(
        "sender_id",
        F.col("step").alias("last_step"),
        "first_step",
        F.col("window_rows").alias("pieces"),
        F.col("window_amount").alias("total_amount"),
        "receivers",
    )
