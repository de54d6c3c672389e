from __future__ import annotations

import os
from datetime import UTC, date, datetime

import pytest

from paystrata.operators.increments import get_max_timestamp
from paystrata.plans.bronze import file_outcomes, requeue_modified_files, run_bronze
from paystrata.plans.drills import simulate_bronze_restart
from paystrata.plans.runlog import Stopped, stop_after, write_watermark
from paystrata.schemas import PAYMENT, TEXT, make_schema
from paystrata.sources.landing import COMPLETION_MARKER, LandingZone
from paystrata.sources.payment_csv import parse_lines, read_payment_files
from paystrata.sources.records import from_records
from tests.awkward_data import EDGE_CASE_LINES
from tests.builders import (
    csv_line,
    day,
    write_landing_file,
    write_landing_parts,
    file_name,
    values,
)


def test_file_date_parses_only_valid_dates(spark):
    cases = {
        "wallet_transactions_20240229.csv": date(2024, 2, 29),
        "wallet_transactions_20240301.csv.csv": date(2024, 3, 1),
        "20240302.csv": date(2024, 3, 2),
        "wallet_transactions_20230229.csv": None,
        "wallet_transactions_2024031.csv": None,
        "wallet_transactions_2024-03-01.csv": None,
        "wallet_transactions_２０２４０３０１.csv": None,
        "wallet_transactions_00000101.csv": None,
    }
    names_df = from_records(
        spark, [{"file_name": name} for name in cases], make_schema(file_name=TEXT)
    )
    assert (
        dict(
            names_df.select("file_name", LandingZone("/landing").file_date()).collect()
        )
        == cases
    )


def test_file_and_line_parsers_return_same_rows(spark, landing):
    write_landing_file(landing, "odd.csv", EDGE_CASE_LINES)
    file_df = read_payment_files(spark, [str(landing / "odd.csv")], keep_corrupt=True)
    lines_df = from_records(
        spark,
        [{"line": line} for line in EDGE_CASE_LINES if line.strip()],
        make_schema(line=TEXT),
    )
    columns = [*PAYMENT.names, "corrupt_record"]
    assert values(file_df, *columns) == values(parse_lines(lines_df), *columns)
    assert (
        7,
        "TRANSFER",
        1.25e7,
        "C1,till 4",
        None,
        0.5,
        "C2",
        5.0,
        1e-4,
        1,
        0,
        None,
    ) in values(file_df, *columns)


def test_all_payment_files_are_new_without_tracker(spark, lake, landing):
    for name in (1, "export_20240301.csv", "wallet_transactions_20240302.csv.tmp"):
        write_landing_file(landing, name, [])
    (landing / "wallet_folder.csv").mkdir()
    zone = lake.settings.landing
    new_files_df = zone.new_files(zone.list_files(spark))
    assert values(new_files_df, "file_path", "previous_status") == [
        ("/landing/wallet_transactions_20240301.csv", None)
    ]


def test_missing_landing_directory_raises(open_lake, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_bronze(open_lake(landing=LandingZone(str(tmp_path / "nowhere"))))


def test_invalid_files_are_recorded_and_retried_while_valid_files_load_once(
    lake, landing
):
    write_landing_file(landing, 1, [csv_line(), "", csv_line()])
    write_landing_file(landing, 2, ["  "])
    write_landing_file(landing, "wallet + more.csv", [csv_line()])
    (landing / "wallet_transactions_20240303.csv").touch()

    report = run_bronze(lake)
    assert (report.records_in, report.records_out) == (4, 2)
    assert values(
        file_outcomes(lake),
        "file_name",
        "status",
        "audit_status",
        "row_count",
        "error_message",
    ) == [
        (
            "wallet + more.csv",
            "STARTED",
            "FAILED",
            0,
            "Invalid file naming format: wallet + more.csv",
        ),
        ("wallet_transactions_20240301.csv", "SUCCESS", "SUCCESS", 2, None),
        ("wallet_transactions_20240302.csv", "FAILED", "FAILED", 0, "Empty file"),
        ("wallet_transactions_20240303.csv", "FAILED", "FAILED", 0, "Empty file"),
    ]

    write_landing_file(landing, 1, [csv_line(step=8)])
    write_landing_file(landing, 2, [csv_line(step=9)])
    assert run_bronze(lake).records_in == 3
    assert values(lake.bronze.read(), "step", "ingestion_date") == [
        (1, day(1)),
        (1, day(1)),
        (9, day(2)),
    ]
    assert (
        lake.bronze.read()
        .where("ingestion_timestamp <> processing_timestamp")
        .isEmpty()
    )
    assert len(set(values(lake.audit.read(), "run_id"))) == 7


def test_unreadable_file_does_not_block_other_files(lake, landing, monkeypatch):
    for load_day in (1, 2, 3):
        write_landing_file(landing, load_day, [csv_line(step=load_day)])
    original_read = LandingZone.read

    def read_with_second_file_missing(zone, spark, names):
        return original_read(
            zone, spark, [name.replace("0302", "gone") for name in names]
        )

    monkeypatch.setattr(LandingZone, "read", read_with_second_file_missing)
    run_bronze(lake)
    assert values(lake.bronze.read(), "step") == [1, 3]
    [failure] = file_outcomes(lake).where("status = 'FAILED'").collect()
    assert (
        failure.file_name.endswith("0302.csv")
        and "does not exist" in failure.error_message
    )


def test_restart_after_append_is_idempotent(open_lake, landing):
    write_landing_file(landing, 1, [csv_line(), csv_line(step=2)])
    for _ in range(2):
        with pytest.raises(Stopped):
            run_bronze(open_lake(), stop_after("bronze"))
        assert values(open_lake().tracker.read(), "status") == ["STARTED"]

    write_landing_file(landing, 2, [csv_line(step=3)])
    run_bronze(open_lake())
    assert values(open_lake().bronze.read(), "step") == [1, 2, 3]
    assert values(open_lake().tracker.read(), "status", "row_count") == [
        ("SUCCESS", 1),
        ("SUCCESS", 2),
    ]
    assert run_bronze(open_lake()).records_in == 0


def test_ingestion_timestamps_exceed_watermark_despite_clock_skew(lake, landing):
    future_watermark = datetime(2999, 1, 1, tzinfo=UTC)
    write_watermark(lake.silver_watermark, future_watermark)
    write_landing_file(landing, 1, [csv_line(step=1)])
    write_landing_file(landing, 2, [csv_line(step=2)])
    run_bronze(lake)
    first_ts, second_ts = (
        get_max_timestamp(lake.bronze.read([day(load_day)]), "ingestion_timestamp")
        for load_day in (1, 2)
    )
    assert future_watermark < first_ts < second_ts


def test_multipart_directory_loads_as_one_file_once_marked_complete(lake, landing):
    parts_dir = write_landing_parts(
        landing, 1, [[csv_line(step=1)], [], [csv_line(step=2)]], complete=False
    )
    write_landing_parts(landing, "wallet undated.csv", [[csv_line()], [csv_line()]])
    assert run_bronze(lake).records_out == 0
    (parts_dir / COMPLETION_MARKER).touch()
    run_bronze(lake)
    source_file = "/landing/wallet_transactions_20240301.csv"
    assert values(lake.bronze.read(), "step", "source_file") == [
        (1, source_file),
        (2, source_file),
    ]
    assert values(file_outcomes(lake), "status", "row_count") == [
        ("STARTED", 0),
        ("SUCCESS", 2),
    ]


def test_rejects_landing_directory_with_file_suffix():
    with pytest.raises(ValueError, match="named like"):
        LandingZone("/data/drop.csv/")


def test_file_naming_convention_is_configurable(open_lake, landing):
    lake = open_lake(
        landing=LandingZone(str(landing), marker="card", prefix="card-", suffix=".txt")
    )
    write_landing_file(landing, "card-20240305.txt", [csv_line()])
    write_landing_file(landing, 1, [csv_line()])
    run_bronze(lake)
    assert values(lake.bronze.read(), "source_file", "ingestion_date") == [
        (f"{landing}/card-20240305.txt", day(5))
    ]


def test_simulated_restart_loads_each_row_exactly_once(lake, landing):
    write_landing_file(landing, 1, [csv_line(), csv_line(), csv_line(step=2)])
    result_df = simulate_bronze_restart(lake)
    assert values(result_df, *result_df.columns[1:]) == [("SUCCESS", 3, 2, 3, 0)]


def test_modified_file_is_reloaded_only_after_requeue(lake, landing):
    write_landing_file(landing, 1, [csv_line(step=1)])
    write_landing_file(landing, 2, [csv_line(step=2)])
    os.utime(landing / file_name(2), (1, 1))
    run_bronze(lake)
    write_landing_file(landing, 2, [csv_line(step=3)])
    assert run_bronze(lake).records_in == 0
    assert values(requeue_modified_files(lake), "file_name", "status") == [
        (file_name(2), "REPLACED")
    ]
    run_bronze(lake)
    assert values(lake.bronze.read(), "step") == [1, 2, 3]
    assert requeue_modified_files(lake).isEmpty()
