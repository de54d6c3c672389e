"""Streaming jobs replayed over the tables in a data directory. Each query returns the job's final stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystrata.models.classifier import train_fraud_model
from paystrata.plans.adoption import create_scratch_lake
from paystrata.sources.datasets import read_bronze, read_silver
from paystrata.sources.scratch import materialize, new_folder
from paystrata.streaming.alerts import (
    CashoutPairing,
    FraudScoring,
    HighRiskAlerts,
    WatchlistScreening,
    fraud_watchlist,
)
from paystrata.streaming.lateness import LateRowRouting
from paystrata.streaming.layers import GoldSummary, SilverUpsert, ValidateAndRoute
from paystrata.streaming.monitors import DailyLimit, SlidingFraudRate
from paystrata.streaming.replay import replay
from paystrata.streaming.sessions import SenderSessions


def stream_validate_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each incoming row, and return row counts and amounts by day and outcome."""
    job = ValidateAndRoute(create_scratch_lake(spark), new_folder(spark, "validate"))
    return replay(job, read_bronze(spark, data_dir))


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed Bronze rows into Silver and return the latest valid record for each payment."""
    job = SilverUpsert(create_scratch_lake(spark), new_folder(spark, "silver"))
    return replay(job, read_bronze(spark, data_dir)).drop("silver_processing_timestamp")


def stream_gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed Silver rows into Gold. Results are exact even when a day spans multiple batches."""
    job = GoldSummary(create_scratch_lake(spark), new_folder(spark, "gold"))
    return replay(job, read_silver(spark, data_dir)).drop("gold_processed_timestamp")


def stream_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per high-risk payment, deduplicating resent payments."""
    job = HighRiskAlerts(spark, new_folder(spark, "high-risk"))
    return replay(job, read_bronze(spark, data_dir)).drop("raised_at")


def stream_watchlist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming payments involving an account that has received fraudulent transfers."""
    watchlist = materialize(fraud_watchlist(read_silver(spark, data_dir)), "watchlist")
    job = WatchlistScreening(spark, new_folder(spark, "screening"), watchlist)
    return replay(job, read_bronze(spark, data_dir))


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fraud probabilities for incoming payments using a saved model trained on Silver."""
    model_dir = new_folder(spark, "model")
    train_fraud_model(read_silver(spark, data_dir)).save(model_dir)
    job = FraudScoring(spark, new_folder(spark, "scoring"), model_dir)
    return replay(job, read_bronze(spark, data_dir))


def stream_transfer_cashout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match transfers to their receiver's cash-outs of the same amount, regardless of arrival order."""
    return replay(
        CashoutPairing(spark, new_folder(spark, "cashout-pairs")),
        read_silver(spark, data_dir),
    )


def stream_sliding_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and fraud by payment type over 24-hour windows that slide every six hours."""
    return replay(
        SlidingFraudRate(spark, new_folder(spark, "fraud-rate")),
        read_silver(spark, data_dir),
    )


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sender's payments by inactivity gap and flag bursts."""
    return replay(
        SenderSessions(spark, new_folder(spark, "sessions")),
        read_silver(spark, data_dir),
    )


def stream_daily_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a sender's outflow exceeded the limit, with the hour of each breach."""
    return replay(
        DailyLimit(spark, new_folder(spark, "daily-limit")),
        read_silver(spark, data_dir),
    )


def stream_late_row_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the on-time rows and the rows routed to the late table for each delivery."""
    return replay(
        LateRowRouting(spark, new_folder(spark, "late-rows")),
        read_bronze(spark, data_dir),
    )
