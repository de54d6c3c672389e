"""Tests for the pipeline on hand-written landing files, including failure handling and recovery."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import PySparkException

from paystrata.cli import main
from paystrata.operators.validators import (
    combine_findings,
    conflicting_copies,
    label_conflicts,
)
from paystrata.plans.bronze import BronzeWriteError, file_outcomes, run_bronze
from paystrata.plans.chain import run_pipeline
from paystrata.plans.recall import roll_back_and_report, roll_back_loads
from paystrata.plans.release import release_repaired_rows
from paystrata.plans.runlog import Stopped, stop_after
from paystrata.plans.silver import merge_corrections, run_silver
from paystrata.session import scoped_settings
from paystrata.settings import load_settings
from paystrata.sources.landing import COMPLETION_MARKER, LandingZone
from paystrata.sources.table import MicroBatch
from paystrata.streaming.layers import FileIngest, SilverUpsert
from tests.builders import (
    make_bronze_df,
    bronze_row,
    csv_line,
    day,
    write_landing_file,
    write_landing_parts,
    file_name,
    values,
)

GOLD_METRIC_COLUMNS = (
    "ingestion_date",
    "total_transactions",
    "total_frauds",
    "total_transaction_value",
    "max_risk_score",
)


def test_published_tables_reflect_daily_loads_and_corrections(
    spark, open_lake, landing
):
    lake = open_lake(namespace="two_days", failure_threshold=0.25)
    analyst_session = spark.newSession()
    lake.publish()
    assert analyst_session.table("two_days.gold_fraud_daily_summary").isEmpty()

    first_day_lines = [
        "1,PAYMENT,10.50,C1,100.00,89.50,M1,0,0,0,0",
        "1,PAYMENT,10.50,C1,100.00,89.50,M1,0,0,0,0",
        "2,TRANSFER,250000.00,C2,250000.00,0.00,C3,0,250000.00,0,0",
        "3,payment,5.00,C1,89.50,84.50,M1,0,0,0,0",
    ]
    write_landing_file(landing, 1, first_day_lines)
    assert [report.records_out for report in run_pipeline(lake)] == [4, 3, None, 1]
    assert values(
        analyst_session.table("two_days.gold_fraud_daily_summary"), *GOLD_METRIC_COLUMNS
    ) == [(day(1), 2, 0, 250_010.5, 6)]

    write_landing_file(
        landing,
        2,
        [
            "2,TRANSFER,250000,C2,250000.00,0.00,C3,0,250000.00,1,0",
            "30,DEBIT,1,C3,5,4,M1,0,0,0,0",
        ],
    )
    run_pipeline(lake)
    lake.publish()
    gold_rows = values(
        analyst_session.table("two_days.gold_fraud_daily_summary"), *GOLD_METRIC_COLUMNS
    )
    assert gold_rows == [(day(1), 1, 0, 10.5, 0), (day(2), 2, 1, 250_001.0, 11)]
    silver_df = analyst_session.table("two_days.silver_transactions")
    assert silver_df.dtypes == lake.silver.read().dtypes and values(
        silver_df, "step"
    ) == [1, 2, 30]
    assert analyst_session.table("two_days.bronze_transactions").count() == 6


def test_failed_gate_still_blocks_gold_on_pipeline_rerun(lake, landing):
    write_landing_file(
        landing,
        1,
        [csv_line(step=1), csv_line(step=2, amount="0"), csv_line(step=3, amount="0")],
    )
    write_landing_file(landing, 2, [csv_line(step=30)])
    for _ in range(2):
        assert [report.status for report in run_pipeline(lake)] == [
            "SUCCESS",
            "SUCCESS",
            "FAILED",
            "SKIPPED",
        ]
    assert not lake.gold.exists()

    write_landing_file(landing, 3, [csv_line(step=60)])
    run_pipeline(lake)
    gate_audit_rows = (
        lake.audit.read().where("layer = 'gate'").orderBy("audit_timestamp").collect()
    )
    assert [row.status for row in gate_audit_rows] == ["FAILED", "FAILED", "SUCCESS"]
    assert all(
        "2 of 4 rows are invalid" in row.error_message for row in gate_audit_rows
    )


def test_bronze_write_failure_is_audited_raised_and_recovered_on_retry(
    open_lake, landing, tmp_path, monkeypatch
):
    for day_number in (1, 2, 3):
        write_landing_file(
            landing, day_number, [csv_line(step=day_number)] * (3 - day_number)
        )
    (tmp_path / "plain file").touch()
    unwritable_path = f"{tmp_path}/plain file/bronze"
    read_calls = []
    original_read = LandingZone.read
    monkeypatch.setattr(
        LandingZone,
        "read",
        lambda *args: read_calls.append(args) or original_read(*args),
    )
    with pytest.raises(BronzeWriteError):
        run_pipeline(open_lake(paths={"bronze": unwritable_path}))
    outcomes = values(
        file_outcomes(open_lake()),
        "file_name",
        "status",
        "audit_status",
        "error_message",
    )
    assert len(read_calls) == 1 and {outcome[1:3] for outcome in outcomes} == {
        ("FAILED", "FAILED")
    }
    assert "plain file" in outcomes[0][3] and outcomes[2][3] == "Empty file"

    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        f'root = "{tmp_path}/other"\nlanding.path = "{landing}"\npaths.bronze = "{unwritable_path}"\n'
    )
    assert main(["--settings", str(settings_path), "run"]) == 1
    run_bronze(open_lake())
    assert values(open_lake().bronze.read(), "step") == [1, 1, 2]


def test_file_names_skipped_by_scan_are_reported_as_invalid(lake, landing):
    names = [
        "_wallet_transactions_20240301.csv",
        ".wallet.csv",
        "wallet_transactions_2024-03-02T10:00.csv",
    ]
    for name in names:
        write_landing_file(landing, name, ["", csv_line()])
    run_bronze(lake)
    expected = sorted(
        ("STARTED", f"Invalid file naming format: {name}") for name in names
    )
    assert values(file_outcomes(lake), "status", "error_message") == expected


def test_tab_only_line_is_ingested_as_invalid_row(lake, landing):
    write_landing_file(landing, 1, [csv_line(), "\t", "  ", csv_line(step=2)])
    write_landing_file(landing, 2, [" \t"])
    run_bronze(lake)
    assert values(lake.bronze.read(), "step") == [None, None, 1, 2]
    assert values(lake.tracker.read(), "row_count") == [1, 3]


def test_ingest_stream_skips_invalid_names_and_waits_for_completion_marker(
    spark, lake, landing, tmp_path
):
    def ingest_and_get_steps():
        FileIngest(lake, str(tmp_path / "ingest")).drain(lake.landing.stream(spark))
        return values(lake.bronze.read(), "step")

    write_landing_file(landing, 1, [csv_line(step=1), "\t"])
    write_landing_file(
        landing, "wallet_transactions_2024-03-02T10:00.csv", [csv_line(step=98)]
    )
    (nested_dir := landing / "old.csv" / "2023").mkdir(parents=True)
    for directory in (nested_dir, nested_dir.parent):
        write_landing_file(directory, 9, [csv_line(step=99)])
    parts_dir = write_landing_parts(landing, 2, [[csv_line(step=2)]], complete=False)
    assert ingest_and_get_steps() == [None, 1]
    (parts_dir / COMPLETION_MARKER).touch()
    assert ingest_and_get_steps() == ingest_and_get_steps() == [None, 1, 2]
    assert values(lake.bronze.read([day(2)]), "source_file") == [
        f"/landing/{file_name(2)}"
    ]


def test_stale_batch_rewrites_no_silver_files_and_quarantines_every_invalid_row(
    spark, lake, tmp_path
):
    job = SilverUpsert(lake, str(tmp_path))
    invalid_row = bronze_row("bad", amount=0.0)
    job.commit(
        make_bronze_df(spark, [bronze_row("a", 2), invalid_row, invalid_row]),
        MicroBatch("stream", 0),
    )
    files_before = lake.silver.read().inputFiles()
    job.commit(
        make_bronze_df(spark, [bronze_row("a", 1), invalid_row]),
        MicroBatch("stream", 1),
    )
    assert (
        lake.silver.read().inputFiles() == files_before
        and lake.quarantine.read().count() == 3
    )


@pytest.mark.parametrize("weeks", [100, 101])
def test_ids_are_hashes_rejects_non_hash_ids_at_any_batch_size(spark, open_lake, weeks):
    lake = open_lake(ids_are_hashes=True)
    with pytest.raises(PySparkException, match="not its payment's hash"):
        merge_corrections(
            lake,
            make_bronze_df(
                spark, [bronze_row(str(week), step=168 * week) for week in range(weeks)]
            ),
        )
    assert not lake.silver.exists()


def test_validators_add_reasons_and_exclude_flagged_ids_from_silver_upsert(
    spark, open_lake
):
    merge_corrections(
        open_lake(),
        make_bronze_df(
            spark, [bronze_row("known"), bronze_row("unlabelled", isfraud=None)]
        ),
    )
    lake = open_lake(
        validators=[
            partial(label_conflicts, accepted=open_lake().silver.read()),
            conflicting_copies,
        ]
    )
    conflicting_rows = [bronze_row("twins", 2), bronze_row("twins", 2, type="payment")]
    relabelled_rows = [
        bronze_row(txn_id, 2, isfraud=1) for txn_id in ("known", "unlabelled")
    ]
    lake.bronze.append(
        make_bronze_df(spark, [*conflicting_rows, *relabelled_rows, *relabelled_rows])
    )
    assert run_silver(lake).records_out == 3
    release_repaired_rows(lake)
    assert values(lake.quarantine.read(), "transaction_id", "validation_reason") == [
        ("known", "LABEL_CONFLICT"),
        ("twins", "CONFLICTING_COPIES"),
        ("twins", "CONFLICTING_COPIES,INVALID_TRANSACTION_TYPE"),
    ]
    assert values(lake.silver.read(), "transaction_id", "isfraud") == [
        ("known", 0),
        ("unlabelled", 1),
    ]


def test_findings_are_unioned_by_name_and_validators_load_from_settings(
    spark, tmp_path
):
    combined_df = combine_findings(
        [spark.sql("SELECT 1 AS a, 'x' AS why"), spark.sql("SELECT 'y' AS why, 2 AS b")]
    )
    assert values(combined_df, "why", "a", "b") == [("x", 1, None), ("y", None, 2)]
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        'root = "/data"\nvalidators = ["paystrata.operators.validators:conflicting_copies"]\n'
    )
    assert load_settings(str(settings_path)).validators == (conflicting_copies,)


def test_rollback_deletes_new_restores_overwritten_and_releases_blocked_payments(
    spark, open_lake, tmp_path
):
    original_rows = [
        bronze_row("overwritten"),
        bronze_row("barred"),
        bronze_row("still bad", amount=0.0),
    ]
    rollback_rows = [
        bronze_row("overwritten", 2, isfraud=1),
        bronze_row("barred", 2, amount=0.0),
        bronze_row("new", 2),
    ]
    lakes = [
        open_lake(root=str(tmp_path / name), failure_threshold=1)
        for name in ("straight", "stopped")
    ]
    for lake in lakes:
        lake.bronze.append(
            make_bronze_df(
                spark, [*original_rows, *rollback_rows, bronze_row("still bad", 2)]
            )
        )
        run_pipeline(lake, first="silver")

    report_df = roll_back_and_report(lakes[0], make_bronze_df(spark, rollback_rows))
    assert values(report_df, *report_df.columns) == [
        (day(1), 0, 1, 0, 1, 1, 2, 0, 200.0),
        (day(2), 4, 0, 1, 0, 0, None, None, None),
    ]
    with pytest.raises(Stopped):
        roll_back_loads(
            lakes[1], make_bronze_df(spark, rollback_rows), stop_after("silver")
        )
    for lake in lakes:
        roll_back_loads(lake, make_bronze_df(spark, rollback_rows))
        assert values(lake.silver.read(), "transaction_id", "isfraud") == [
            ("barred", 0),
            ("overwritten", 0),
        ]
        assert values(lake.gold.read(), *GOLD_METRIC_COLUMNS) == [
            (day(1), 2, 0, 200.0, 0)
        ]
        assert lake.bronze.read().count() == 3 and values(
            lake.quarantine.read(), "transaction_id"
        ) == ["still bad"]


def test_overlapping_scopes_keep_setting_until_last_scope_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    first_scope = scoped_settings(spark, {key: "5"})
    second_scope = scoped_settings(spark, {key: "5"})
    first_scope.__enter__()
    with second_scope:
        first_scope.__exit__(None, None, None)
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None
