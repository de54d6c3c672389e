from __future__ import annotations

import csv
import math
from pathlib import Path

import pytest

from paystrata.cli import main
from paystrata.functions.rules import STANDARD_RULES
from paystrata.operators.gate import evaluate_quality_gate
from paystrata.operators.queries import dq_gate
from paystrata.plans.gate import QualityGateError, enforce_gate, run_gate
from paystrata.plans.lake import Lake
from paystrata.plans.runlog import record_metrics
from paystrata.schemas import VALIDATION_METRICS
from paystrata.settings import GoldScope, Settings, load_settings
from paystrata.sources.records import from_records
from paystrata.streaming.launch import open_job
from tests.builders import (
    make_bronze_df,
    bronze_row,
    csv_line,
    write_landing_file,
    load_time,
    make_silver_df,
    silver_row,
    values,
)


def metrics(spark, *runs):
    records = [
        {
            "run_id": str(i),
            "metric_type": metric_type,
            "failure_rate": failure_rate,
            "created_timestamp": load_time(i),
        }
        for i, (metric_type, failure_rate) in enumerate(runs)
    ]
    return from_records(spark, records, VALIDATION_METRICS)


@pytest.mark.parametrize(
    ("runs", "verdict"),
    [
        ([("silver", 0.9), ("silver", 0.05)], "PASS"),
        ([("silver", 0.0), ("silver", 0.0500001), ("gold", 0.0)], "FAIL"),
        ([("silver", None)], "FAIL"),
        ([("gold", None)], "PASS"),
    ],
)
def test_gate_evaluates_latest_silver_run(spark, runs, verdict):
    assert values(evaluate_quality_gate(metrics(spark, *runs)), "verdict") == [verdict]


def test_gate_considers_all_rows_without_metric_type_column(spark):
    assert values(
        evaluate_quality_gate(metrics(spark, ("gold", 0.5)).drop("metric_type")),
        "verdict",
    ) == ["FAIL"]


@pytest.mark.parametrize("threshold", [-0.01, 1.01, math.nan])
def test_threshold_outside_0_to_1_is_rejected(threshold):
    with pytest.raises(ValueError):
        Settings("/data", failure_threshold=threshold)


def test_gate_passes_with_warning_when_metrics_table_is_missing(lake, caplog):
    assert run_gate(lake).status == "SUCCESS"
    assert "No Silver metrics" in caplog.text


def test_gate_passes_with_warning_when_export_has_no_metrics(spark, tmp_path, caplog):
    assert values(
        dq_gate(spark, str(tmp_path), threshold=0.0), "threshold", "verdict"
    ) == [(0.0, "PASS")]
    assert "No metrics table" in caplog.text


def test_enforce_gate_raises_above_threshold(lake):
    record_metrics(lake, "run", "silver", total_records=10, failure_rate=0.1)
    with pytest.raises(QualityGateError, match="0.1000"):
        enforce_gate(lake)


def test_example_settings_load(spark):
    settings = load_settings(str(Path(__file__).parents[1] / "paystrata.example.toml"))
    assert (
        settings.rules[:-1] == STANDARD_RULES
        and settings.rules[-1].name == "UNKNOWN_LABEL"
    )
    assert settings.gold_scope is GoldScope.TOUCHED_DAYS
    lake = Lake(spark, settings)
    assert (lake.silver.path, lake.audit.path) == (
        "/data/payments/silver",
        "/data/operations/payment_audit",
    )


def test_path_override_for_unknown_table_is_rejected(open_lake):
    with pytest.raises(ValueError, match="sliver"):
        open_lake(paths={"sliver": "/data/silver"})


@pytest.fixture
def cli(lake, landing, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        f'root = "{lake.settings.root}"\nmax_bytes_per_batch = 1\n[landing]\npath = "{landing}"\n'
    )
    return lambda *args: main(["--settings", str(settings_path), *args])


def test_failed_gate_blocks_gold_until_pipeline_is_resumed(
    cli, lake, landing, tmp_path, capsys
):
    write_landing_file(
        landing, 1, [csv_line(isfraud=1), csv_line(step=2), csv_line(amount="0")]
    )
    write_landing_file(landing, 2, [csv_line(step=30)])
    assert cli("run") == 1
    assert "SKIPPED" in capsys.readouterr().out
    assert (
        lake.silver.exists()
        and not lake.gold.exists()
        and not lake.gold_watermark.exists()
    )
    assert cli("gate") == 1

    assert cli("run", "--from", "gate", "--threshold", "0.25") == 0
    assert values(lake.metrics.read(), "metric_type") == ["gold", "silver"]
    cli("dashboard", "cards", "--days", "2024-03-01", "--csv", str(tmp_path / "cards"))
    [export_path] = (tmp_path / "cards").glob("*.csv")
    [cards] = csv.DictReader(export_path.read_text().splitlines())
    assert (cards["total_transactions"], cards["avg_fraud_percent"]) == ("2", "50.0")

    capsys.readouterr()
    cli("sql", "SELECT concat('rows=', count(*)) FROM bronze_transactions")
    assert "rows=4" in capsys.readouterr().out


def test_adopt_imports_export_and_rejects_second_import(cli, lake, awkward_dir):
    assert cli("adopt", awkward_dir) == 0
    assert lake.silver.read().count() == 500
    with pytest.raises(FileExistsError):
        cli("adopt", awkward_dir)


def test_partitioned_export_with_mixed_case_columns_is_queryable_after_adopt(
    spark, cli, tmp_path, capsys
):
    export_df = make_silver_df(spark, [silver_row("a", isfraud=1)]).withColumnsRenamed(
        {"isfraud": "isFraud"}
    )
    export_df.write.parquet(
        str(tmp_path / "export" / "silver_payments.parquet"),
        partitionBy="ingestion_date",
    )
    assert cli("adopt", str(tmp_path / "export")) == cli("rebuild-gold") == 0
    from_clause = (
        "silver_transactions JOIN gold_fraud_daily_summary USING (ingestion_date)"
    )
    cli(
        "sql",
        f"SELECT concat_ws('/', ingestion_date, isFraud, risk_score, total_frauds) FROM {from_clause};",
    )
    assert "2024-03-01/1/5/1" in capsys.readouterr().out


def test_streams_start_by_name(cli, lake, landing):
    write_landing_file(landing, 1, [csv_line(), csv_line(), csv_line(amount="0")])
    assert cli("stream", "silver") == 0
    assert (lake.silver.read().count(), lake.quarantine.read().count()) == (1, 1)
    with pytest.raises(ValueError, match="source"):
        cli("stream", "sessions")


def test_named_query_runs_on_data_directory(spark, awkward_dir, capsys):
    assert main(["query", "dashboard_fraud_split", awkward_dir]) == 0
    assert "Non Fraud" in capsys.readouterr().out


def test_file_backlog_is_streamed_in_batches_of_configured_size(cli, lake, landing):
    write_landing_file(landing, 1, [csv_line(), csv_line(amount="0")])
    write_landing_file(landing, 2, [csv_line()])
    assert cli("stream", "validate") == 0
    assert values(lake.metrics.read(), "total_records", "failure_rate") == [
        (1, 0.0),
        (2, 0.5),
    ]


def test_monitor_backtest_and_analyse_commands_read_configured_lake(
    cli, landing, capsys
):
    write_landing_file(
        landing, 1, [csv_line(payment_type="TRANSFER", amount="612345.00", isfraud=1)]
    )
    assert cli("run", "--to", "silver") == cli("stream", "high-risk") == 0
    for command in (
        ["monitor", "high-risk"],
        ["backtest", "daily-limit", "--instalments", "1"],
        ["analyse", "daily_review_queue", "--first-day", "2024-03-01", "--store"],
    ):
        capsys.readouterr()
        assert cli(*command) == 0
        assert "612345" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", [["--settings", "missing.toml", "gold"], ["gate", "--threshold", "7"]]
)
def test_invalid_settings_exit_code_differs_from_gate_failure(cli, capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli(*arguments)
    assert exc_info.value.code == 2 and "unusable settings" in capsys.readouterr().err


def test_compaction_preserves_rows_and_deletes_no_files(spark, cli, lake):
    clustered_df = make_bronze_df(
        spark, [bronze_row("a", 1), bronze_row("b", 1)]
    ).repartitionByRange(2, "transaction_id")
    lake.bronze.append(clustered_df, clustered=True)
    for txn_id in "cd":
        lake.bronze.append(make_bronze_df(spark, [bronze_row(txn_id, 2)]))
    original_files = list(Path(lake.bronze.path).rglob("*.parquet"))
    assert len(original_files) == 4 and cli("compact") == 0
    compacted_files = sorted(lake.bronze.read().inputFiles())
    assert len(compacted_files) == 2 and values(
        lake.bronze.read(), "transaction_id"
    ) == ["a", "b", "c", "d"]
    assert all(path.is_file() for path in original_files) and not lake.silver.exists()
    assert (
        cli("compact") == 0
        and sorted(lake.bronze.read().inputFiles()) == compacted_files
    )


def test_stream_resumes_after_table_compaction(cli, lake, landing, capsys):
    for day_number in (1, 2):
        write_landing_file(landing, day_number, [csv_line(step=day_number)])
    cli("stream", "validate")
    capsys.readouterr()
    cli("compact", "--stream", "validate")
    assert capsys.readouterr().out == ""
    assert all(
        len(table.read().inputFiles()) == len(table.partitions())
        for table in open_job(lake, "validate").tables
    )
    write_landing_file(landing, 3, [csv_line(step=3)])
    cli("stream", "validate")
    assert values(open_job(lake, "validate").result(), "row_count") == [1, 1, 1]
