"""Payment risk features and the rule-based score derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Risk score parameters: thresholds, risky payment types and the points that each signal adds.
HIGH_VALUE_LIMIT = 200_000
HIGH_RISK_SCORE = 7
RISKY_TYPES = ("TRANSFER", "CASH_OUT")
FRAUD_POINTS = 5
FLAGGED_POINTS = 4
HIGH_VALUE_POINTS = 2
DEPLETION_POINTS = 2
RISKY_TYPE_POINTS = 2


def is_fraud() -> Column:
    """Return whether the payment is confirmed fraud. False for any label other than 1, including null."""
    return F.col("isfraud").eqNullSafe(1)


def is_labelled() -> Column:
    """Return whether the fraud label is 0 or 1, and therefore usable for training and evaluation."""
    return F.col("isfraud").isin(0, 1)


def has_type(*types: str) -> Column:
    """Return whether the transaction type exactly matches one of `types`."""
    return F.col("transaction_type").isin(*types)


def is_between_accounts() -> Column:
    """Return whether the sender and receiver differ."""
    return F.col("sender_id") != F.col("receiver_id")


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_high_value() -> Column:
    """Return 1 if the amount exceeds `HIGH_VALUE_LIMIT`. This includes NaN, which Spark orders above every number."""
    return indicator(F.col("amount") > HIGH_VALUE_LIMIT)


def is_full_depletion() -> Column:
    """Return 1 if the sender's new balance is zero, even if the old balance was also zero."""
    return indicator(F.col("newbalanceorig") == 0)


def is_risky_type() -> Column:
    """Return 1 for the transaction types used to move stolen funds out of an account."""
    return indicator(has_type(*RISKY_TYPES))


def label_free_risk_score() -> Column:
    """Return the part of the risk score that does not depend on the confirmed fraud label."""
    return (
        FLAGGED_POINTS * F.col("isflaggedfraud").cast("long")
        + HIGH_VALUE_POINTS * is_high_value()
        + DEPLETION_POINTS * is_full_depletion()
        + RISKY_TYPE_POINTS * is_risky_type()
    )


def full_risk_score() -> Column:
    """Return the risk score as a long: 0 to 15 for binary flags, or null if either flag is null.

    Use this for filtering and sorting, since `risk_score` is null on 32-bit overflow.
    """
    return FRAUD_POINTS * F.col("isfraud").cast("long") + label_free_risk_score()


def risk_score() -> Column:
    """Return the risk score as an int for storage and output. Also null if out-of-range flags overflow 32 bits."""
    return full_risk_score().try_cast("int")


def with_risk_features(payments: DataFrame) -> DataFrame:
    """Add the six risk feature columns to payments that use the Silver column names."""
    return payments.withColumns(
        {
            "sender_balance_diff": F.col("oldbalanceorg") - F.col("newbalanceorig"),
            "receiver_balance_diff": F.col("newbalancedest") - F.col("oldbalancedest"),
            "is_full_depletion": is_full_depletion(),
            "is_high_value": is_high_value(),
            "type_risk": RISKY_TYPE_POINTS * is_risky_type(),
            "risk_score": risk_score(),
        }
    )
