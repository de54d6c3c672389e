"""Tests for running checks and detectors against lake tables rather than an exported data directory."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.errors import PySparkException

from paystrata.analyses import ANALYSES, LakeDateRange, analyse, store_analysis
from paystrata.plans import adoption
from paystrata.plans.bronze import run_bronze
from paystrata.plans.chain import run_pipeline
from paystrata.plans.silver import run_silver
from paystrata.registry import named_queries
from paystrata.schemas import DOUBLE, PAYMENT
from paystrata.sources.datasets import dataset_path
from paystrata.statements import load_statement, statement_files
from tests.builders import (
    make_bronze_df,
    bronze_row,
    csv_line,
    day,
    write_landing_file,
    write_landing_parts,
    values,
)
from tests.comparison import assert_matches_sql

# These analyses need inputs that an export lacks: real landing files and a persisted Gold table.
SEPARATELY_TESTED_ANALYSES = {"landing_file_health", "gold_stale_days"}


def test_analyses_on_imported_tables_match_named_queries(spark, awkward_dir):
    lake = adoption.create_scratch_lake(
        spark, bronze_archive=dataset_path(awkward_dir, "bronze_payments")
    )
    adoption.import_exported_tables(lake, awkward_dir)
    adoption.import_gold_watermark(lake, awkward_dir)

    def assert_matches_query(name):
        result_df = analyse(LakeDateRange(lake), name)
        if name in statement_files():
            assert_matches_sql(result_df, load_statement(name), awkward_dir)
        else:
            expected_df = named_queries()[name](spark, awkward_dir)
            assert (result_df.dtypes, result_df.count()) == (
                expected_df.dtypes,
                expected_df.count(),
            ), name

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(
            pool.map(
                assert_matches_query, sorted(set(ANALYSES) - SEPARATELY_TESTED_ANALYSES)
            )
        )


def test_extreme_values_fail_only_cent_based_analyses_with_clear_error(spark, lake):
    # Synthetic boundary values that pass the row-level validation rules.
    extreme_doubles = [math.nan, math.inf, 1e300, 9e15, 9e15, 9e15, 5e-324, None]
    steps = [-(2**31), 2**31 - 2, 2**31 - 1]
    flags = [0, 1, 1, 2**31 - 1]
    rng = Random(2)
    rows = [
        bronze_row(
            str(i),
            step=rng.choice(steps),
            type=rng.choice(["TRANSFER", "TRANSFER", "CASH_OUT", "PAYMENT"]),
            **{name: rng.choice("abc") for name in ("nameorig", "namedest")},
            **{
                field.name: rng.choice(extreme_doubles)
                for field in PAYMENT
                if field.dataType == DOUBLE
            },
            **{name: rng.choice(flags) for name in ("isfraud", "isflaggedfraud")},
        )
        for i in range(600)
    ]
    lake.bronze.append(make_bronze_df(spark, rows))
    assert [report.records_out for report in run_pipeline(lake, first="silver")] == [
        600,
        None,
        1,
    ]

    def capture_failure(name):
        try:
            analyse(LakeDateRange(lake), name).write.format("noop").mode(
                "overwrite"
            ).save()
        except PySparkException as error:
            return (
                name
                if "Too large to count in cents" in str(error)
                else f"{name}: {error.getCondition()}"
            )

    with ThreadPoolExecutor(max_workers=4) as pool:
        assert set(pool.map(capture_failure, ANALYSES)) - {None} == {
            "amount_outliers",
            "balance_mismatches",
            "gold_restatements",
            "mule_accounts",
            "transfer_cashout_match",
        }


def test_landing_file_health_checks_only_pending_files(lake, landing):
    assert analyse(LakeDateRange(lake), "landing_file_health").isEmpty()
    write_landing_file(landing, 1, [csv_line()])
    run_bronze(lake)
    # The truncated line and the embedded header are intentionally corrupt records.
    write_landing_file(
        landing, 2, [csv_line(), csv_line(), " ", "7,PAYMENT", ",".join(PAYMENT.names)]
    )
    (landing / "wallet_transactions_20240303.csv").touch()
    parts_dir = write_landing_parts(
        landing, 4, [[csv_line()], [csv_line(), csv_line(step=2)]]
    )
    (parts_dir / "part-9.csv").write_text(",".join(reversed(PAYMENT.names)) + "\n")

    health_df = analyse(LakeDateRange(lake), "landing_file_health")
    assert values(health_df, *health_df.columns) == [
        ("/landing/wallet_transactions_20240302.csv", "OK", 5, 1, 2, 1),
        ("/landing/wallet_transactions_20240303.csv", "MISSING", 0, 0, 0, 0),
        ("/landing/wallet_transactions_20240304.csv", "REORDERED", 3, 0, 0, 1),
    ]


def test_gold_is_stale_until_its_stage_has_run(spark, lake):
    lake.bronze.append(make_bronze_df(spark, [bronze_row("a", 1), bronze_row("b", 2)]))
    run_silver(lake)
    stale_df = analyse(LakeDateRange(lake, first_day=day(2)), "gold_stale_days")
    assert values(stale_df, "ingestion_date", "finding") == [(day(2), "MISSING")]
    run_pipeline(lake, first="gate")
    assert analyse(LakeDateRange(lake), "gold_stale_days").isEmpty()


def test_store_analysis_overwrites_previous_result_and_writes_audit_record(spark, lake):
    lake.bronze.append(
        make_bronze_df(spark, [bronze_row(str(i), i, amount=0.0) for i in (1, 2, 3, 4)])
    )
    store_analysis(LakeDateRange(lake), "rule_violations")
    stored_df = store_analysis(LakeDateRange(lake, day(2), day(3)), "rule_violations")
    assert values(stored_df, "transaction_id") == ["2", "3"]
    assert values(lake.audit.read(), "layer", "records_processed") == [
        ("rule_violations", 2),
        ("rule_violations", 4),
    ]


@pytest.mark.parametrize("refreshed_from", [1, 9])
def test_rolling_senders_reuse_sketches_from_previous_runs(spark, lake, refreshed_from):
    senders = [(1, "C1"), (1, "C2"), (7, "C2"), (9, "C3")]
    lake.bronze.append(
        make_bronze_df(
            spark,
            [
                bronze_row(f"{load_day}{name}", load_day, nameorig=name)
                for load_day, name in senders
            ],
        )
    )
    run_silver(lake)
    analyse(LakeDateRange(lake, last_day=day(7)), "approx_rolling_senders")
    rolling_df = analyse(
        LakeDateRange(lake, first_day=day(refreshed_from)), "approx_rolling_senders"
    )
    assert values(rolling_df, "ingestion_date", "senders_7d", "senders_to_date") == [
        (day(1), 2, 2),
        (day(7), 2, 2),
        (day(9), 2, 3),
    ]
