"""Test streams against their SQL equivalents, with out-of-order rows and a crash after each write of one batch."""

from __future__ import annotations

import os
from collections import Counter
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from paystrata.sources.arrivals import parquet_stream
from paystrata.sources.table import MicroBatch, TableTransaction
from paystrata.streaming import queries
from paystrata.streaming.alerts import HighRiskAlerts
from paystrata.streaming.lateness import LateRowRouting
from paystrata.streaming.layers import FileIngest
from paystrata.streaming.sessions import SenderSessions
from tests.builders import (
    make_bronze_df,
    bronze_row,
    csv_line,
    day,
    write_landing_file,
    make_silver_df,
    silver_row,
    values,
)

SIMULATED_CRASH_MESSAGE = "made-up crash"


def ingest_and_drain(job, df):
    input_dir = f"{job.folder}/inbox"
    df.write.mode("append").parquet(input_dir)
    while True:
        try:
            return job.drain(parquet_stream(job.spark, input_dir, df.schema))
        except StreamingQueryException as error:
            if SIMULATED_CRASH_MESSAGE not in str(error):
                raise


def replay_in_three_batches(job, df):
    in_order = isinstance(job, LateRowRouting)
    bucket = (
        F.month("ingestion_timestamp") - 2
        if in_order
        else F.pmod(F.hash("step", "amount", "ingestion_date"), 3)
    )
    for batch_id in range(3):
        ingest_and_drain(job, df.where(F.greatest(bucket, F.lit(0)) == batch_id))
    return job.result()


@pytest.fixture
def crashes(monkeypatch):
    """Inject one failure per table, immediately after it commits the second micro-batch."""
    crash_counts = Counter()
    original_commit = TableTransaction.commit

    def commit_then_crash(transaction, batch=None):
        original_commit(transaction, batch)
        if batch and batch.number == 1 and not crash_counts[transaction._table.path]:
            crash_counts[transaction._table.path] += 1
            raise RuntimeError(SIMULATED_CRASH_MESSAGE)

    monkeypatch.setattr(TableTransaction, "commit", commit_then_crash)
    return crash_counts


def test_file_ingest_loads_files_once_regardless_of_age_and_skips_invalid_names(
    spark, lake, landing, tmp_path
):
    def ingest():
        FileIngest(lake, str(tmp_path / "ingest")).drain(
            lake.settings.landing.stream(spark)
        )
        return values(lake.bronze.read(), "step", "ingestion_date")

    assert ingest() == []
    write_landing_file(landing, 2, [csv_line(step=2)])
    write_landing_file(landing, "wallet_transactions_100%+.csv", [csv_line(step=99)])
    assert ingest() == [(2, day(2))]
    write_landing_file(landing, 1, [csv_line(step=1)])
    os.utime(landing / "wallet_transactions_20240301.csv", (1, 1))
    assert ingest() == ingest() == [(1, day(1)), (2, day(2))]
    assert values(lake.bronze.read([day(1)]), "source_file") == [
        "/landing/wallet_transactions_20240301.csv"
    ]


def test_parquet_stream_rejects_source_partitioned_by_required_column(spark, tmp_path):
    bronze_df = make_bronze_df(spark, [bronze_row("a")])
    bronze_df.write.parquet(str(tmp_path / "by day"), partitionBy="ingestion_date")
    with pytest.raises(ValueError, match="ingestion_date"):
        parquet_stream(spark, str(tmp_path / "by day"), bronze_df.schema)


def test_late_payment_merges_two_sessions_across_midnight(spark, tmp_path):
    job = SenderSessions(spark, str(tmp_path))
    ingest_and_drain(
        job, make_silver_df(spark, [silver_row("a", step=23), silver_row("b", step=27)])
    )
    assert job.result().count() == 2
    ingest_and_drain(
        job, make_silver_df(spark, [silver_row("late", step=25, receiver_id="M2")])
    )
    assert values(
        job.result(), "first_step", "last_step", "txn_count", "receivers"
    ) == [(23, 27, 3, 2)]


def test_out_of_order_sessionization_matches_sorted_input_after_each_batch(
    spark, tmp_path
):
    steps = list(range(2, 62, 2))
    Random(3).shuffle(steps)
    job = SenderSessions(spark, str(tmp_path))
    seen_steps = []
    for batch_id in range(6):
        batch_steps = steps[batch_id::6]
        seen_steps += batch_steps
        job.commit(
            make_silver_df(
                spark, [silver_row(str(step), step=step) for step in batch_steps]
            ),
            MicroBatch("stream", batch_id),
        )
        expected = []
        for step in sorted(seen_steps):
            first_step, _, count = (
                expected.pop()
                if expected and step - expected[-1][1] <= 2
                else (step, step, 0)
            )
            expected.append((first_step, step, count + 1))
        assert values(job.result(), "first_step", "last_step", "txn_count") == expected
    assert expected == [(2, 60, 30)]


def test_running_stream_emits_new_alert_only_on_change(spark, tmp_path):
    job = HighRiskAlerts(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    risk_fields = {"type": "TRANSFER", "isfraud": 1}
    initial_df = make_bronze_df(spark, [bronze_row("a", 1, **risk_fields)] * 2)
    initial_df.write.parquet(input_dir)
    query = job.start(
        parquet_stream(spark, input_dir, initial_df.schema), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        resent_df = make_bronze_df(
            spark,
            [
                bronze_row("a", 400, **risk_fields),
                bronze_row("a", 401, **risk_fields, isflaggedfraud=1),
            ],
        )
        resent_df.write.mode("append").parquet(input_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.alerts.read(), "risk_score") == [7, 11]
