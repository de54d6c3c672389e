"""Aggregations for the daily fraud summary in the Gold layer.

Measures are computed in two parts. Totals are additive across batches. Distinct account counts are not, and are
computed from a separate narrow DataFrame to avoid shuffling all the totals by account. The optimizer prunes that
branch from queries that don't select the distinct counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.clock import year_month
from paystrata.functions.risk import has_type, is_fraud
from paystrata.schemas import GOLD

MEASURES = [
    name
    for name in GOLD.names
    if name not in ("ingestion_date", "gold_processed_timestamp", "year_month")
]


def daily_summary(silver: DataFrame, processed_at: Column) -> DataFrame:
    """Aggregate scored payments into one Gold row per ingestion date."""
    return summary_from_parts(
        daily_totals(silver), daily_accounts(silver), processed_at
    )


def daily_totals(silver: DataFrame) -> DataFrame:
    """Compute daily counts, sums and maxima. Sums ignore nulls and are null if every input is null."""
    fraud_value = F.when(is_fraud(), F.col("amount")).otherwise(0.0)
    return silver.groupBy("ingestion_date").agg(
        F.count("*").alias("total_transactions"),
        F.sum("isfraud").alias("total_frauds"),
        F.sum("isflaggedfraud").alias("total_flagged_frauds"),
        F.sum("amount").alias("total_transaction_value"),
        F.sum(fraud_value).alias("fraud_amount"),
        F.count(fraud_value).alias("fraud_value_rows"),
        F.sum("is_high_value").alias("high_value_txns"),
        F.sum("is_full_depletion").alias("full_depletion_events"),
        F.count_if(has_type("CASH_OUT")).alias("cash_out_count"),
        F.count_if(has_type("TRANSFER")).alias("transfer_count"),
        F.sum("risk_score").alias("risk_score_sum"),
        F.count("risk_score").alias("scored_rows"),
        F.max("risk_score").alias("max_risk_score"),
    )


def combine_totals(totals: DataFrame) -> DataFrame:
    """Aggregate the `daily_totals` of multiple batches into one row per day."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in totals.columns
        if name not in ("ingestion_date", "max_risk_score")
    ]
    return totals.groupBy("ingestion_date").agg(
        *sum_exprs, F.max("max_risk_score").alias("max_risk_score")
    )


def explode_account_roles() -> Column:
    """Return a generator expression that unpivots sender and receiver into (`is_sender`, `account_id`) rows."""
    return F.stack(
        F.lit(2), F.lit(True), "sender_id", F.lit(False), "receiver_id"
    ).alias("is_sender", "account_id")


def daily_accounts(silver: DataFrame) -> DataFrame:
    """Return the distinct accounts per day and role."""
    return silver.select("ingestion_date", explode_account_roles()).distinct()


def summary_from_parts(
    totals: DataFrame, accounts: DataFrame, processed_at: Column
) -> DataFrame:
    """Build Gold rows for the days in `totals`. `avg_fraud_amount` averages over all payments, not just frauds."""
    account_id = F.col("account_id")
    distinct_counts = accounts.groupBy("ingestion_date").agg(
        F.count(F.when(F.col("is_sender"), account_id)).alias("unique_senders"),
        F.count(F.when(~F.col("is_sender"), account_id)).alias("unique_receivers"),
    )
    fraud_rate = F.col("total_frauds") / F.col("total_transactions")
    derived_columns = {
        "fraud_rate": fraud_rate,
        "avg_fraud_amount": F.try_divide("fraud_amount", "fraud_value_rows"),
        "avg_risk_score": F.try_divide("risk_score_sum", "scored_rows"),
        "fraud_ratio_percent": fraud_rate * 100,
        "gold_processed_timestamp": processed_at,
        "year_month": year_month(),
    }
    return (
        totals.join(distinct_counts, "ingestion_date", "left")
        .withColumns(derived_columns)
        .select(*GOLD.names)
    )
