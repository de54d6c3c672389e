from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from paystrata.operators.dedupe import LATEST_FILE_DATE
from paystrata.operators.upsert import PreparedMerge
from paystrata.operators.validation import get_latest_valid_rows
from paystrata.plans import silver as silver_stage
from paystrata.plans.gate import run_gate
from paystrata.plans.gold import run_gold
from paystrata.plans.release import release_repaired_rows
from paystrata.plans.runlog import Stopped, read_watermark, stop_after
from paystrata.plans.silver import merge_corrections, run_silver
from paystrata.quality.reconciliation import find_stale_days
from paystrata.schemas import GOLD, SILVER
from paystrata.settings import GoldScope
from paystrata.sources.table import SchemaMismatchError
from paystrata.streaming.launch import open_job, start_stream
from tests.builders import make_bronze_df, bronze_row, day, load_time, values


def load(lake, *rows):
    lake.bronze.append(make_bronze_df(lake.spark, rows))


def fail(*arguments):
    raise OSError("made-up storage failure")


def test_invalid_row_excludes_valid_rows_with_same_id(spark):
    rows = [bronze_row("a", 1, oldbalanceorg=-1.0), bronze_row("a", 2), bronze_row("b")]
    assert values(
        get_latest_valid_rows(make_bronze_df(spark, rows)), "transaction_id"
    ) == ["b"]


def test_deduplication_respects_precedence(spark):
    duplicates = [
        bronze_row("a", 1, ingestion_date=day(9)),
        bronze_row("a", 2, isfraud=None),
        bronze_row("a", 2),
    ]
    bronze_df = make_bronze_df(spark, duplicates)
    assert values(get_latest_valid_rows(bronze_df), "ingestion_date", "isfraud") == [
        (day(2), 0)
    ]
    assert values(
        get_latest_valid_rows(bronze_df, precedence=LATEST_FILE_DATE), "ingestion_date"
    ) == [day(9)]


def test_empty_increment_writes_nothing_in_silver_and_only_audit_event_in_gold(lake):
    assert run_silver(lake).records_in == 0
    assert not any(table.exists() for table in lake.tables())
    run_gold(lake)
    assert [table for table in lake.tables() if table.exists()] == [lake.audit]
    assert values(lake.audit.read(), "layer", "status", "records_processed") == [
        ("gold", "SUCCESS", 0)
    ]


def test_initial_runs_write_tables_watermarks_metrics_and_audit_events(lake):
    invalid_row = bronze_row("bad", 2, amount=0.0)
    load(lake, bronze_row("a", 1), bronze_row("b", 40), invalid_row, invalid_row)
    silver_run = run_silver(lake)
    run_gold(lake)

    assert lake.silver.read().schema == SILVER and lake.gold.read().schema == GOLD
    assert lake.silver.partitions() == [str(day(1)), str(day(40))]
    assert lake.gold.partitions() == ["2024_03", "2024_04"]
    assert values(lake.quarantine.read(), "validation_reason") == ["INVALID_AMOUNT"]
    assert read_watermark(lake.silver_watermark) == load_time(40)
    assert read_watermark(lake.gold_watermark) == silver_run.processed_at
    columns = [
        "metric_type",
        "total_records",
        "valid_records",
        "invalid_records",
        "failure_rate",
        "aggregated_records",
    ]
    assert values(lake.metrics.read(), *columns) == [
        ("gold", 2, None, None, None, 2),
        ("silver", 4, 3, 1, 0.25, None),
    ]
    assert values(lake.audit.read(), "layer", "records_processed") == [
        ("gold", 2),
        ("silver", 3),
    ]
    assert run_gold(lake).records_out == 0


@pytest.mark.parametrize("last_table", ["quarantine", "silver"])
def test_interrupted_silver_run_can_be_retried(open_lake, last_table):
    load(open_lake(), bronze_row("a"), bronze_row("bad", step=None))
    with pytest.raises(Stopped):
        run_silver(open_lake(), stop_after(last_table))
    assert read_watermark(open_lake().silver_watermark) is None
    assert values(open_lake().audit.read(), "status") == ["FAILED"]

    lake = open_lake()
    run_silver(lake)
    assert [
        table.read().count() for table in (lake.silver, lake.quarantine, lake.metrics)
    ] == [1, 1, 1]
    assert values(lake.audit.read(), "status") == ["FAILED", "SUCCESS"]


@pytest.mark.parametrize(
    ("scope", "findings"),
    [
        (GoldScope.TOUCHED_DAYS, []),
        (GoldScope.INCREMENT, [(day(1), "ORPHANED"), (day(2), "DIFFERS")]),
    ],
)
def test_only_full_day_refresh_keeps_gold_consistent_when_payment_changes_date(
    open_lake, scope, findings
):
    lake = open_lake(gold_scope=scope)
    load(
        lake,
        bronze_row("moves", 1),
        bronze_row("stays", 2),
        bronze_row("far", 3),
        bronze_row("last", 4),
    )
    first_silver_run = run_silver(lake)
    run_gold(lake)
    load(lake, bronze_row("moves", 5, ingestion_date=day(2)))
    with pytest.raises(Stopped):
        run_silver(lake, stop_after("silver"))
    run_silver(lake)
    with pytest.raises(Stopped):
        run_gold(lake, progress=stop_after("gold"))
    gold_run = run_gold(lake)

    assert (
        values(
            find_stale_days(lake.gold.read(), lake.silver.read()),
            "ingestion_date",
            "finding",
        )
        == findings
    )
    unchanged_df = lake.silver.read().where(
        F.col("silver_processing_timestamp") == first_silver_run.processed_at
    )
    assert values(unchanged_df, "transaction_id") == ["far", "stays"]
    rewritten_df = lake.gold.read().where(
        F.col("gold_processed_timestamp") == gold_run.processed_at
    )
    assert values(rewritten_df, "ingestion_date") == [day(2), day(4)]
    assert not lake.quarantine.exists()
    run_gold(lake, rebuild=True)
    assert find_stale_days(lake.gold.read(), lake.silver.read()).isEmpty()


def test_corrections_add_columns_to_silver_and_quarantine_only_with_schema_evolution(
    spark, open_lake
):
    lake = open_lake()
    load(lake, bronze_row("a"), bronze_row("old", amount=0.0))
    run_silver(lake)
    bronze_df = make_bronze_df(
        spark, [bronze_row("a", 2, isfraud=1), bronze_row("new", 2, amount=0.0)]
    )
    corrections_df = bronze_df.drop("processing_timestamp").withColumn(
        "channel", F.lit("app")
    )

    with pytest.raises(SchemaMismatchError):
        merge_corrections(open_lake(evolve_silver=False), corrections_df)
    assert values(lake.silver.read(), "isfraud") == [0]
    merge_corrections(lake, corrections_df)
    assert values(
        lake.silver.read().where("processing_timestamp IS NOT NULL"),
        "risk_score",
        "channel",
    ) == [(5, "app")]
    assert values(lake.quarantine.read(), "transaction_id", "channel") == [
        ("new", "app"),
        ("old", None),
    ]
    assert read_watermark(lake.silver_watermark) == load_time(1)


def test_released_rows_are_merged_into_silver_and_not_quarantined_again(lake):
    load(
        lake,
        bronze_row("slip", type=" cash-out"),
        bronze_row("worse", type="debit", amount=0.0),
    )
    run_silver(lake)
    release_repaired_rows(lake)
    assert values(lake.quarantine.read(), "transaction_id") == ["worse"]
    run_silver(lake)
    assert values(lake.silver.read(), "transaction_type") == ["CASH_OUT"]
    assert values(lake.quarantine.read(), "transaction_id") == ["worse"]


def test_metrics_write_failure_does_not_bypass_quality_gate(lake, monkeypatch):
    load(lake, bronze_row("bad", 1, amount=0.0), bronze_row("good", 2))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(silver_stage, "record_validation", fail)
        run_silver(lake)
    run_silver(lake)
    assert run_gate(lake).failure_rate == 0.5


def test_feed_receives_each_payment_exactly_once_despite_merge_commit_failure(
    spark, open_lake, tmp_path, monkeypatch
):
    feed_path = tmp_path / "feed [1]"
    lake = open_lake(payment_feed=str(feed_path))
    start_stream(lake, "sessions").awaitTermination()
    load(lake, bronze_row("a", 1, step=1))
    run_silver(lake)
    load(lake, bronze_row("a", 2, step=1, isfraud=1), bronze_row("b", 2, step=2))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(PreparedMerge, "commit", fail)
        run_silver(lake)
    start_stream(lake, "sessions").awaitTermination()
    load(lake, bronze_row("c", 3, step=3))
    run_silver(lake)
    run_silver(lake)

    assert sorted(pd.read_parquet(feed_path).transaction_id) == ["a", "b", "c"]
    start_stream(lake, "sessions").awaitTermination()
    assert values(
        open_job(lake, "sessions").result(), "first_step", "last_step", "txn_count"
    ) == [(1, 3, 3)]


@pytest.mark.parametrize(
    ("reread", "rows_read", "label"), [(True, 2, 0), (False, 1, 1)]
)
def test_correction_to_last_load_persists_only_when_reread_is_disabled(
    spark, open_lake, reread, rows_read, label
):
    lake = open_lake(reread_last_load=reread)
    load(lake, bronze_row("a", 1))
    run_silver(lake)
    merge_corrections(lake, make_bronze_df(spark, [bronze_row("a", 2, isfraud=1)]))
    load(lake, bronze_row("b", 3))
    assert run_silver(lake).records_in == rows_read
    assert values(lake.silver.read(), "transaction_id", "isfraud") == [
        ("a", label),
        ("b", 0),
    ]
