from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from paystrata.models import queries
from paystrata.models.anomalies import compute_anomaly_scores, type_norms
from paystrata.models.classifier import train_fraud_model, with_fraud_probability
from paystrata.models.segments import Segmentation, aggregate_sender_behaviour
from paystrata.models.weights import fit_signal_weights
from paystrata.operators.validation import get_valid_rows
from paystrata.sources.datasets import dataset_path, read_bronze, read_silver
from paystrata.sources.scratch import materialize_measured
from paystrata.streaming.queries import stream_fraud_scoring
from tests.builders import make_silver_df, silver_row, values


def roc_area(scores_pdf: pd.DataFrame) -> float:
    labelled_pdf = scores_pdf[scores_pdf.isfraud.isin([0, 1])]
    is_fraud = labelled_pdf.isfraud == 1
    return (
        labelled_pdf.fraud_probability.rank()[is_fraud].mean()
        - (is_fraud.sum() + 1) / 2
    ) / (~is_fraud).sum()


def test_model_scores_in_session_with_observed_write_metrics(spark):
    payments_df, _ = materialize_measured(
        make_silver_df(spark, [silver_row("a")]), "payments", count=F.count("*")
    )
    assert (
        len(
            with_fraud_probability(
                payments_df, train_fraud_model(payments_df)
            ).collect()
        )
        == 1
    )


def test_classifier_meets_holdout_auc_and_saves_model_and_metrics(
    spark, large_dir, tmp_path
):
    scores_pdf = (
        queries.fraud_classifier(spark, large_dir, folder=str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    holdout_df = read_silver(spark, large_dir).where(
        F.col("ingestion_date") >= queries.FIRST_SCORED_DAY
    )
    assert (
        len(scores_pdf) == holdout_df.count()
        and scores_pdf.fraud_probability.between(0, 1).all()
    )
    assert roc_area(scores_pdf) >= 0.85

    [metrics] = spark.read.parquet(str(tmp_path / "quality")).collect()
    assert metrics.roc_area == pytest.approx(roc_area(scores_pdf))
    assert (
        metrics.fraud_rows / metrics.labelled_rows < metrics.precision_recall_area < 1
    )
    rescored_df = with_fraud_probability(
        holdout_df, PipelineModel.load(str(tmp_path / "model"))
    )
    assert values(rescored_df, "fraud_probability") == sorted(
        scores_pdf.fraud_probability
    )


def test_flags_and_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path
):
    split_date = date(2024, 3, 3)
    label = F.when(F.col("ingestion_date") < split_date, F.col("isfraud")).otherwise(1)
    relabelled_df = read_silver(spark, awkward_dir).withColumns(
        {"isfraud": label, "isflaggedfraud": F.lit(1)}
    )
    relabelled_df.repartition(3).write.parquet(
        dataset_path(str(tmp_path), "silver_payments")
    )
    before_df, after_df = (
        queries.fraud_classifier(spark, data_dir, split_date)
        for data_dir in (awkward_dir, str(tmp_path))
    )
    assert values(before_df, "transaction_id", "fraud_probability") == values(
        after_df, "transaction_id", "fraud_probability"
    )


def test_model_trained_on_empty_data_scores_edge_case_rows(spark):
    numeric_columns = ["amount", "oldbalanceorg", "newbalanceorig", "oldbalancedest"]
    edge_cases = [
        dict.fromkeys(numeric_columns, value)
        for value in (None, math.nan, math.inf, -math.inf, 0.0, -1.0)
    ]
    df = make_silver_df(
        spark,
        [
            silver_row("", transaction_type=None, step=None, **overrides)
            for overrides in edge_cases
        ],
    )
    scored_df = with_fraud_probability(df, train_fraud_model(make_silver_df(spark, [])))
    assert values(scored_df, "fraud_probability") == pytest.approx(
        [0.5] * len(edge_cases)
    )


def test_stream_scores_every_valid_row_and_meets_auc_on_unseen_data(spark, large_dir):
    scores_df = stream_fraud_scoring(spark, large_dir)
    columns = ["transaction_id", "ingestion_timestamp", "isfraud"]
    expected_df = get_valid_rows(read_bronze(spark, large_dir)).select(*columns)
    assert (
        scores_df.count() == expected_df.count()
        and expected_df.exceptAll(scores_df.select(*columns)).isEmpty()
    )
    unseen_pdf = (
        scores_df.join(read_silver(spark, large_dir), "transaction_id", "left_anti")
        .toArrow()
        .to_pandas()
    )
    assert (
        unseen_pdf.fraud_probability.between(0, 1).all()
        and roc_area(unseen_pdf) >= 0.78
    )


def loss_gradient(payments_pdf: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    is_risky_type = payments_pdf.transaction_type.isin(["TRANSFER", "CASH_OUT"])
    design_matrix = np.column_stack(
        [
            np.ones(len(payments_pdf)),
            payments_pdf.amount > 200_000,
            payments_pdf.newbalanceorig == 0,
            is_risky_type,
        ]
    )
    errors = (
        1 / (1 + np.exp(-design_matrix @ weights)) - payments_pdf.isfraud.to_numpy()
    )
    return design_matrix.T @ errors / len(payments_pdf) + 0.001 * weights * [0, 1, 1, 1]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_signal_weights_minimize_row_level_loss(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    weights_pdf = (
        queries.risk_weight_fit(spark, data_dir).toArrow().to_pandas().set_index("term")
    )
    payments_pdf = pd.read_parquet(dataset_path(data_dir, "silver_payments")).query(
        "isfraud in (0, 1)"
    )
    assert list(weights_pdf.index) == [
        "intercept",
        "is_high_value",
        "is_full_depletion",
        "risky_type",
    ]
    assert (
        np.abs(loss_gradient(payments_pdf, weights_pdf.weight.to_numpy())).max() < 1e-10
    )
    for term, term_pdf in {
        "intercept": payments_pdf,
        "is_high_value": payments_pdf.query("amount > 200000"),
    }.items():
        assert (weights_pdf.rows_on[term], weights_pdf.frauds_on[term]) == (
            len(term_pdf),
            term_pdf.isfraud.sum(),
        )


def test_signal_weights_require_both_classes_and_converge_under_perfect_separation(
    spark,
):
    rows = [
        silver_row("a"),
        silver_row("b", isfraud=2),
        silver_row("c", isfraud=1, amount=1e6),
    ]
    assert fit_signal_weights(make_silver_df(spark, [])).isEmpty()
    assert fit_signal_weights(make_silver_df(spark, rows[:2])).isEmpty()
    weights = np.array(
        [
            row.weight
            for row in fit_signal_weights(make_silver_df(spark, rows)).collect()
        ]
    )
    assert np.abs(loss_gradient(pd.DataFrame(rows[::2]), weights)).max() < 1e-10


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_segments_are_compact_and_stable_after_model_reload(
    spark, request, tmp_path, folder
):
    segments_df = queries.sender_segments(
        spark, request.getfixturevalue(folder), str(tmp_path / "saved")
    )
    senders_pdf = segments_df.toArrow().to_pandas()
    features = pd.concat(
        [
            np.log1p(senders_pdf[["txn_count", "mean_amount"]]),
            senders_pdf.filter(like="share"),
        ],
        axis=1,
    )
    features = (features - features.mean()) / features.std(ddof=0)
    assigned_sq_dist = (
        (features - features.groupby(senders_pdf.segment).transform("mean")) ** 2
    ).sum(axis=1)
    centroids = features.groupby(senders_pdf.segment).mean().to_numpy()
    nearest_sq_dist = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert set(senders_pdf.segment) <= set(range(6))
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-9).mean() >= 0.97
    assert assigned_sq_dist.sum() <= 0.45 * (features**2).to_numpy().sum()

    reassigned_df = Segmentation.load(spark, str(tmp_path / "saved")).assign(
        segments_df.drop("segment")
    )
    assert values(reassigned_df, "sender_id", "segment") == values(
        segments_df, "sender_id", "segment"
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_identical_senders_share_one_segment(spark, count):
    senders_df = aggregate_sender_behaviour(
        make_silver_df(
            spark, [silver_row("", sender_id=str(n), amount=None) for n in range(count)]
        )
    )
    assert (
        values(
            Segmentation.fit(senders_df).assign(senders_df), "mean_amount", "segment"
        )
        == [(0.0, 0)] * count
    )


def test_anomaly_scores_skip_invalid_amounts_and_are_zero_for_single_row_group(spark):
    rows = [silver_row("alone", transaction_type=None)]
    rows += [
        silver_row(str(amount), amount=amount)
        for amount in (None, math.nan, math.inf, -1.0)
    ]
    payments_df = make_silver_df(spark, rows)
    assert values(
        compute_anomaly_scores(payments_df, type_norms(payments_df)),
        "transaction_id",
        "anomaly_score",
    ) == [("alone", 0.0)]


def test_two_distinct_sender_profiles_produce_two_segments(spark):
    rows = [silver_row("", sender_id=str(i), amount=10.0 + i % 2) for i in range(9)]
    senders_df = aggregate_sender_behaviour(make_silver_df(spark, rows))
    assert set(
        values(
            Segmentation.fit(senders_df).assign(senders_df), "mean_amount", "segment"
        )
    ) == {(10.0, 0), (11.0, 1)}
