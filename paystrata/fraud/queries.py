"""Entry points that run the fraud detectors on a data directory's Silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystrata.fraud import accounts, alerting, balances, cashouts, habits, velocity
from paystrata.sources.datasets import read_silver


def flag_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the payment system's flag against confirmed fraud per payment type, including the amount missed."""
    return alerting.compute_flag_confusion_matrix(read_silver(spark, data_dir))


def risk_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each risk score alert threshold to show the trade-off between missed fraud and false positives."""
    return alerting.backtest_thresholds(read_silver(spark, data_dir))


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 20 highest-risk senders with their riskiest payment, for manual review."""
    return alerting.build_review_queue(read_silver(spark, data_dir))


def account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each account's volume, counterparties, activity and fraud as sender and receiver, for investigations."""
    return accounts.build_account_profiles(read_silver(spark, data_dir))


def mule_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential money mules: accounts that forward large incoming transfers on the same day."""
    return accounts.find_pass_through_days(read_silver(spark, data_dir))


def balance_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose balance changes don't match the amount, which no validation rule checks."""
    return balances.find_balance_mismatches(read_silver(spark, data_dir))


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balance changes between an account's consecutive payments, which suggest missing records."""
    return balances.find_balance_discontinuities(read_silver(spark, data_dir))


def sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its sender's rolling 24-hour activity, where spikes can indicate account takeover."""
    return velocity.with_payment_velocity(read_silver(spark, data_dir))


def structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders who split large sums into transfers just under the high-value limit to avoid detection."""
    return velocity.detect_structuring(read_silver(spark, data_dir))


def transfer_cashout_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cash-out to the most likely incoming transfer to identify the source of funds."""
    return cashouts.match_cashouts(read_silver(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments far above the sender's own historical mean amount."""
    return habits.find_unusual_amounts(read_silver(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges repeated within two hours, which deduplication misses because their ids differ."""
    return habits.find_repeated_charges(read_silver(spark, data_dir))


def new_payee_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-value transfers to first-time payees, a pattern typical of account takeovers and scams."""
    return habits.find_first_time_payees(read_silver(spark, data_dir))


def receiver_fraud_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its receiver's fraud history as of ingestion time, without label leakage."""
    return habits.with_receiver_fraud_history(read_silver(spark, data_dir))
