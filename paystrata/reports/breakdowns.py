"""Silver aggregations that the daily Gold summary does not provide."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.clock import hour_of_day, year_month
from paystrata.functions.money import total
from paystrata.functions.risk import indicator, is_fraud, is_labelled
from paystrata.operators.summary import explode_account_roles

# Indexed by grouping_id() of a cube over month and type.
_GRAINS = ("month_type", "month", "type", "all")
_ROLLUP_MEASURES = (
    "total_transactions",
    "unique_senders",
    "unique_receivers",
    "total_amount",
    "fraud_rows",
    "fraud_amount",
)


def month_type_rollup(df: DataFrame) -> DataFrame:
    """Aggregate volume, fraud and exact distinct account counts by month and type, with subtotals and a grand total.

    Additive measures roll up from one row per month and type. Distinct counts are not additive, so they come from a
    narrow relation of one row per month, type, role and account. Only that relation is expanded to the four grains.
    """
    keys = ["year_month", "transaction_type"]
    account_keys = ["is_sender", "account_id"]
    dated_df = df.withColumn("year_month", year_month())
    grain = F.lit(list(_GRAINS))[
        F.grouping("year_month") * 2 + F.grouping("transaction_type")
    ].alias("grain")

    agg_df = dated_df.groupBy(*keys).agg(
        F.count("*").alias("total_transactions"),
        total(F.col("amount")).alias("total_amount"),
        F.count_if(is_fraud()).alias("fraud_rows"),
        total(F.when(is_fraud(), F.col("amount"))).alias("fraud_amount"),
    )
    totals_df = agg_df.cube(*keys).agg(
        grain, *(F.sum(name).alias(name) for name in agg_df.columns if name not in keys)
    )

    grouping_sets = [
        [*grain_keys, *account_keys]
        for grain_keys in (keys, ["year_month"], ["transaction_type"], [])
    ]
    accounts_df = (
        dated_df.select(*keys, explode_account_roles())
        .distinct()
        .groupingSets(grouping_sets, *keys, *account_keys)
        .agg(grain)
    )
    account_flags_df = accounts_df.withColumns(
        {
            "unique_senders": indicator(F.col("is_sender")),
            "unique_receivers": indicator(~F.col("is_sender")),
        }
    )
    return (
        totals_df.unionByName(account_flags_df, allowMissingColumns=True)
        .groupBy("grain", *keys)
        .agg(*(F.sum(name).alias(name) for name in _ROLLUP_MEASURES))
        .withColumn("fraud_rate", F.col("fraud_rows") / F.col("total_transactions"))
    )


def hourly_fraud_rates(df: DataFrame) -> DataFrame:
    """Compute the fraud rate of labelled payments by hour of day and type, and its lift over the type's base rate."""
    hourly_df = (
        df.where(is_labelled())
        .groupBy(hour_of_day().alias("hour_of_day"), "transaction_type")
        .agg(
            F.count("*").alias("labelled_rows"),
            F.count_if(is_fraud()).alias("fraud_rows"),
        )
    )
    type_window = Window.partitionBy("transaction_type")
    hourly_rate = F.col("fraud_rows") / F.col("labelled_rows")
    type_rate = F.sum("fraud_rows").over(type_window) / F.sum("labelled_rows").over(
        type_window
    )
    return hourly_df.withColumns(
        {"fraud_rate": hourly_rate, "lift": F.try_divide(hourly_rate, type_rate)}
    )


def daily_fraud_spikes(
    df: DataFrame, baseline_days: int = 7, min_days: int = 3, factor: int = 2
) -> DataFrame:
    """Compare each day's fraud rate with the pooled rate of the preceding `baseline_days` calendar days.

    A day is a spike if at least `min_days` baseline days have payments and its rate exceeds `factor` times theirs.
    """
    daily_df = df.groupBy("ingestion_date").agg(
        F.count("*").alias("rows"), F.count_if(is_fraud()).alias("frauds")
    )
    exploded_df = daily_df.withColumn(
        "days_later", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
    )
    is_current_day = F.col("days_later") == 0
    rolling_df = exploded_df.groupBy(
        F.date_add("ingestion_date", "days_later").alias("ingestion_date")
    ).agg(
        F.sum(F.when(is_current_day, F.col("rows"))).alias("total_transactions"),
        F.sum(F.when(is_current_day, F.col("frauds"))).alias("fraud_rows"),
        F.count_if(~is_current_day).cast("int").alias("baseline_days"),
        F.sum(F.when(~is_current_day, F.col("rows"))).alias("baseline_rows"),
        F.sum(F.when(~is_current_day, F.col("frauds"))).alias("baseline_frauds"),
    )
    # Cross-multiply as decimals, since the product of two row counts can overflow 64 bits.
    scaled_rate = F.col("fraud_rows").cast("decimal(18,0)") * F.col("baseline_rows")
    scaled_threshold = (factor * F.col("baseline_frauds")).cast(
        "decimal(18,0)"
    ) * F.col("total_transactions")
    return rolling_df.where(F.col("total_transactions").isNotNull()).select(
        "ingestion_date",
        "total_transactions",
        "fraud_rows",
        (F.col("fraud_rows") / F.col("total_transactions")).alias("fraud_rate"),
        "baseline_days",
        (F.col("baseline_frauds") / F.col("baseline_rows")).alias("baseline_rate"),
        (
            (F.col("baseline_days") >= max(min_days, 1))
            & (scaled_rate > scaled_threshold)
        ).alias("is_spike"),
    )
