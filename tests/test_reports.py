from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paystrata.functions.risk import with_risk_features
from paystrata.operators.summary import MEASURES, daily_summary
from paystrata.reports import dashboard
from paystrata.reports.catalog import register_tables, run_sql
from tests.builders import day, load_time, make_silver_df, silver_row, values


@pytest.fixture
def three_days(spark):
    rows = [
        silver_row("a", 1, isfraud=1),
        *(silver_row(txn_id, 2) for txn_id in "bcd"),
        silver_row("e", 3, isfraud=None),
    ]
    silver_df = with_risk_features(make_silver_df(spark, rows))
    register_tables(
        silver=silver_df, gold=daily_summary(silver_df, F.lit(load_time(3)))
    )
    return spark


def test_fraud_kpi_weights_days_equally_and_skips_unlabelled_days(three_days):
    assert values(
        dashboard.kpi_cards(three_days), "total_transactions", "avg_fraud_percent"
    ) == [(5, 50.0)]


def test_panels_filter_by_selected_days(three_days):
    days = ["2024-03-02", "2024-03-02", "2024-3-1", "1999-01-01"]
    assert values(dashboard.data_table(three_days, days), "ingestion_date") == [day(2)]
    assert values(dashboard.fraud_split(three_days, days), "category", "txn_count") == [
        ("Fraud", 0),
        ("Non Fraud", 3),
    ]
    assert dashboard.chart_series(three_days, days).count() == 5
    assert values(
        dashboard.kpi_cards(three_days, []), "total_transactions", "avg_fraud_percent"
    ) == [(0, None)]


def test_csv_export_has_header_iso_dates_and_empty_fields_for_nulls(
    three_days, tmp_path
):
    exported_df = dashboard.export_days(
        three_days, str(tmp_path / "export"), ["2024-03-03"]
    )
    [csv_path] = (tmp_path / "export").glob("*.csv")
    header, line = csv_path.read_text().splitlines()
    assert header.split(",") == [
        "ingestion_date",
        *MEASURES,
        "gold_processed_timestamp",
    ]
    assert line.startswith("2024-03-03,1,1,1,,0,,100.0,")
    assert (
        exported_df.collect()
        == dashboard.data_table(three_days, ["2024-03-03"]).drop("day_label").collect()
    )


def test_run_sql_binds_named_parameters(three_days):
    df = run_sql(
        three_days,
        "SELECT transaction_id FROM silver_transactions WHERE risk_score >= :low",
        {"low": 5},
    )
    assert values(df, "transaction_id") == ["a"]
