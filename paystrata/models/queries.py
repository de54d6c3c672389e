"""Queries that fit models on a data folder's Silver table and save them to the shared scratch folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.models.anomalies import fit_and_score_anomalies
from paystrata.models.classifier import (
    compute_auc_metrics,
    train_fraud_model,
    with_fraud_probability,
)
from paystrata.models.segments import segment_senders
from paystrata.models.weights import fit_signal_weights
from paystrata.sources.datasets import read_silver
from paystrata.sources.scratch import new_folder

FIRST_SCORED_DAY = date(2024, 2, 5)


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    first_scored_day: date = FIRST_SCORED_DAY,
    folder: str | None = None,
) -> DataFrame:
    """Train on payments before `first_scored_day` and score the rest. The model and its metrics are saved to `folder`."""
    folder = folder or new_folder(spark, "classifier")
    payments = read_silver(spark, data_dir)
    is_holdout = F.col("ingestion_date") >= first_scored_day
    model = train_fraud_model(payments.where(~is_holdout))
    model.save(f"{folder}/model")
    scored_df = with_fraud_probability(payments.where(is_holdout), model)
    compute_auc_metrics(scored_df).write.parquet(f"{folder}/quality")
    return scored_df.select("transaction_id", "isfraud", "fraud_probability")


def risk_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights for the risk score's payment signals from confirmed fraud labels."""
    return fit_signal_weights(read_silver(spark, data_dir))


def sender_segments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each sender's behaviour features and segment. Centroids and scaling parameters are saved to `folder`."""
    return segment_senders(read_silver(spark, data_dir), folder)


def payment_anomaly_scores(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each payment's anomaly score relative to its type. Means and covariances are saved to `folder`."""
    return fit_and_score_anomalies(read_silver(spark, data_dir), folder)
