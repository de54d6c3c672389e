"""Detect balance inconsistencies within a payment and between consecutive payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.money import cents, cents_to_long
from paystrata.functions.risk import has_type

# Merchant account ids start with this prefix; the payment system reports no balances for them.
MERCHANT_PREFIX = "M"


def to_ledger_entries(payments_df: DataFrame) -> DataFrame:
    """Unpivot each payment into one row per `side`, with its account, counterparty and opening and closing balances."""
    sides = F.stack(
        F.lit(2),
        *(
            F.lit("sender"),
            "sender_id",
            "receiver_id",
            "oldbalanceorg",
            "newbalanceorig",
        ),
        *(
            F.lit("receiver"),
            "receiver_id",
            "sender_id",
            "oldbalancedest",
            "newbalancedest",
        ),
    )
    return payments_df.select(
        "*", sides.alias("side", "account_id", "counterparty_id", "opening", "closing")
    )


def find_balance_mismatches(payments_df: DataFrame) -> DataFrame:
    """Find ledger entries whose balance change does not match the payment amount. CASH_IN credits the sender."""
    is_sender = F.col("side") == "sender"
    entries_df = to_ledger_entries(
        payments_df.where(F.col("transaction_type").isNotNull())
    )
    sign = F.when(is_sender == has_type("CASH_IN"), 1).otherwise(-1)
    return (
        entries_df.where(is_sender | ~F.col("account_id").startswith(MERCHANT_PREFIX))
        .withColumn(
            "expected_cents", cents(F.col("opening")) + sign * cents(F.col("amount"))
        )
        .withColumn("gap_cents", cents(F.col("closing")) - F.col("expected_cents"))
        .where(F.col("gap_cents") != 0)
        .withColumns(
            {
                name: cents_to_long(F.col(name))
                for name in ("expected_cents", "gap_cents")
            }
        )
        .select("transaction_id", "side", "account_id", "expected_cents", "gap_cents")
    )


def find_balance_discontinuities(payments_df: DataFrame) -> DataFrame:
    """Find entries whose opening balance differs from the account's previous closing one, indicating missing payments.

    Order within an hour is unknown, so hours with multiple entries for the account are excluded from comparison.
    """
    is_single_entry = F.count("*") == 1
    hourly_df = (
        to_ledger_entries(payments_df)
        .groupBy("account_id", "step")
        .agg(
            *(
                F.when(is_single_entry, F.max(name)).alias(name)
                for name in ("transaction_id", "opening", "closing")
            )
        )
    )
    account_window = Window.partitionBy("account_id").orderBy("step")
    lagged_df = hourly_df.withColumns(
        {
            f"previous_{name}": F.lag(name).over(account_window)
            for name in ("step", "transaction_id", "closing")
        }
    )
    gap_cents = cents(F.col("opening")) - cents(F.col("previous_closing"))
    output_cols = (
        "account_id",
        "step",
        "transaction_id",
        "previous_step",
        "previous_transaction_id",
    )
    return lagged_df.where(gap_cents != 0).select(
        *output_cols, cents_to_long(gap_cents).alias("gap_cents")
    )
