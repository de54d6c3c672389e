"""Profiling for issues that row-level rules miss: anomalous values, late-arriving data and amount drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.clock import event_date
from paystrata.schemas import PAYMENT, TEXT

AMOUNT_BIN_LIMITS = (100, 1_000, 10_000, 50_000, 200_000, 1_000_000)
DRIFT_LIMIT = 0.2


def column_profile(bronze: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts and min/max (length for strings) per day and payment column."""
    column_structs = [
        F.struct(
            F.lit(position).alias("position"),
            (F.col(field.name) if field.dataType == TEXT else F.lit(None))
            .cast("string")
            .alias("text"),
            (F.length(field.name) if field.dataType == TEXT else F.col(field.name))
            .cast("double")
            .alias("number"),
        )
        for position, field in enumerate(PAYMENT)
    ]
    unpivoted = bronze.select("ingestion_date", F.inline(F.array(*column_structs)))
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy(
            "ingestion_date",
            F.lit(PAYMENT.names)[F.col("position")].alias("column_name"),
        )
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("number").isNull(), F.col("count")).otherwise(0)).alias(
                "null_count"
            ),
            F.count("number").alias("distinct_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def arrival_delays(bronze: DataFrame) -> DataFrame:
    """Count payments by event date and days until first arrival, with the cumulative share per event date."""
    first_arrivals = (
        bronze.where(F.col("step").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min("step").alias("step"), F.min("ingestion_date").alias("arrived"))
    )
    delays = first_arrivals.groupBy(
        event_date().alias("event_date"),
        F.date_diff("arrived", event_date()).alias("delay_days"),
    ).agg(F.count("*").alias("payments"))
    day_window = Window.partitionBy("event_date")
    cumulative_share = F.sum("payments").over(day_window.orderBy("delay_days")) / F.sum(
        "payments"
    ).over(day_window)
    return delays.withColumn("cumulative_share", cumulative_share)


def amount_stability(
    bronze: DataFrame,
    baseline: DataFrame,
    bin_limits: Sequence[float] = AMOUNT_BIN_LIMITS,
    drift_limit: float = DRIFT_LIMIT,
) -> DataFrame:
    """Compute the population stability index (PSI) of each day's amounts against accepted payments of the same type.

    Bins include their upper bound. Additive smoothing adds 0.5 to each bin count to avoid empty bins.
    """
    amount_bin = sum((F.col("amount") > limit).cast("int") for limit in bin_limits)
    bins = range(len(bin_limits) + 1)

    def compute_bin_shares(
        payments: DataFrame, label: str, *group_cols: str
    ) -> DataFrame:
        binned = payments.where(F.col("amount") > 0).withColumn("bin", amount_bin)
        smoothed = [
            (F.count_if(F.col("bin") == index) + 0.5) / (F.count("*") + len(bins) / 2)
            for index in bins
        ]
        return binned.groupBy(*group_cols).agg(
            F.count("*").alias(f"{label}_rows"), F.array(*smoothed).alias(label)
        )

    daily_shares = compute_bin_shares(
        bronze.withColumnRenamed("type", "transaction_type"),
        "day",
        "ingestion_date",
        "transaction_type",
    )
    psi = sum(
        _psi_term(F.col("day")[index], F.col("baseline")[index]) for index in bins
    )
    return daily_shares.join(
        compute_bin_shares(baseline, "baseline", "transaction_type"), "transaction_type"
    ).select(
        "ingestion_date",
        "transaction_type",
        "day_rows",
        "baseline_rows",
        psi.alias("psi"),
        (psi > drift_limit).alias("drifted"),
    )


def _psi_term(actual: Column, expected: Column) -> Column:
    return (actual - expected) * F.log(actual / expected)
