"""Account-level analysis of sent and received payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.fraud.balances import to_ledger_entries
from paystrata.functions.clock import day_number, event_date
from paystrata.functions.money import cents, cents_to_long, total
from paystrata.functions.risk import (
    HIGH_VALUE_LIMIT,
    has_type,
    is_between_accounts,
    is_fraud,
)


def build_account_profiles(payments_df: DataFrame) -> DataFrame:
    """Return each account's sent and received totals, counterparty count, step range, active days and fraud count.

    A self-payment counts as both sent and received, but at most once as fraud, and adds no counterparty.
    """
    entries_df = to_ledger_entries(payments_df)
    is_sender = F.col("side") == "sender"
    amount = F.col("amount")
    has_counterparty = F.col("account_id") != F.col("counterparty_id")
    activity_df = entries_df.groupBy("account_id").agg(
        F.count_if(is_sender).alias("sent_rows"),
        F.count_if(~is_sender).alias("received_rows"),
        total(F.when(is_sender, amount)).alias("sent_amount"),
        total(F.when(~is_sender, amount)).alias("received_amount"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.count_distinct(day_number()).alias("active_days"),
        F.count_if(is_fraud() & (is_sender | has_counterparty)).alias("fraud_rows"),
    )
    # A second distinct count in the same aggregation would expand every entry, with all its measures, into three rows.
    counterparties_df = entries_df.groupBy("account_id").agg(
        F.count_distinct(F.when(has_counterparty, F.col("counterparty_id"))).alias(
            "counterparties"
        )
    )
    return activity_df.join(counterparties_df, "account_id").select(
        *activity_df.columns[:5], "counterparties", *activity_df.columns[5:]
    )


def find_pass_through_days(
    payments_df: DataFrame,
    min_inflow: int = HIGH_VALUE_LIMIT,
    tolerance_percent: int = 10,
) -> DataFrame:
    """Find days when an account receives over `min_inflow` in transfers and transfers or cashes out a similar amount.

    `alert_days` is the number of such days for the account; a mule account has several.
    """
    movements_df = payments_df.where(
        has_type("TRANSFER", "CASH_OUT") & (F.col("amount") > 0) & is_between_accounts()
    )
    is_sender = F.col("side") == "sender"
    counterparty_flows_df = (
        to_ledger_entries(movements_df.withColumn("cents", cents(F.col("amount"))))
        .where(is_sender | has_type("TRANSFER"))
        .groupBy(
            "account_id", event_date().alias("event_date"), "side", "counterparty_id"
        )
        .agg(F.sum(F.col("cents")).alias("cents"))
    )
    daily_flows_df = counterparty_flows_df.groupBy("account_id", "event_date").agg(
        F.sum(F.when(~is_sender, F.col("cents"))).alias("inflow_cents"),
        F.sum(F.when(is_sender, F.col("cents"))).alias("outflow_cents"),
        F.count_if(~is_sender).alias("payers"),
        F.count_if(is_sender).alias("payees"),
    )
    inflow = F.col("inflow_cents")
    is_pass_through = (
        F.abs(F.col("outflow_cents") - inflow) * 100 <= inflow * tolerance_percent
    )
    alerts_df = daily_flows_df.where(
        (inflow > min_inflow * 100) & is_pass_through
    ).withColumns(
        {name: cents_to_long(F.col(name)) for name in ("inflow_cents", "outflow_cents")}
    )
    return alerts_df.withColumn(
        "alert_days", F.count("*").over(Window.partitionBy("account_id"))
    )
