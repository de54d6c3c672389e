"""Report queries over a data directory. Gold is a view over Silver here, so each report computes only what it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.functions.risk import with_risk_features
from paystrata.operators.summary import daily_summary
from paystrata.reports import analyst, breakdowns, dashboard
from paystrata.reports.catalog import register_tables, run_sql
from paystrata.reports.dashboard import Days
from paystrata.sources.datasets import read_bronze, read_silver
from paystrata.sources.scratch import new_folder

# Daily row counts per layer: the first thing to check when Gold looks incomplete.
LAYER_COVERAGE_SQL = """
SELECT ingestion_date,
       coalesce(bronze_rows, 0) AS bronze_rows,
       coalesce(silver_rows, 0) AS silver_rows,
       coalesce(high_risk_rows, 0) AS high_risk_rows,
       coalesce(total_transactions, 0) AS gold_transactions,
       fraud_ratio_percent
FROM (SELECT ingestion_date, count(*) AS bronze_rows FROM bronze_transactions GROUP BY ingestion_date) AS bronze
FULL JOIN (
    SELECT ingestion_date, count(*) AS silver_rows, count(*) FILTER (WHERE risk_score >= 7) AS high_risk_rows
    FROM silver_transactions
    GROUP BY ingestion_date
) AS silver USING (ingestion_date)
FULL JOIN gold_fraud_daily_summary USING (ingestion_date)
ORDER BY ingestion_date
"""


def _session_with_tables(spark: SparkSession, data_dir: str) -> SparkSession:
    silver_df = with_risk_features(read_silver(spark, data_dir))
    register_tables(
        silver=silver_df, gold=daily_summary(silver_df, F.current_timestamp())
    )
    return spark


def _session_with_silver(spark: SparkSession, data_dir: str) -> SparkSession:
    register_tables(silver=with_risk_features(read_silver(spark, data_dir)))
    return spark


def adhoc_sql(
    spark: SparkSession, data_dir: str, query: str = LAYER_COVERAGE_SQL
) -> DataFrame:
    """Run ad hoc SQL over Bronze, Silver and Gold; defaults to daily row counts per layer."""
    register_tables(bronze=read_bronze(spark, data_dir))
    return run_sql(_session_with_tables(spark, data_dir), query)


def daily_kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, value, fraud and risk KPIs."""
    return analyst.daily_kpis(_session_with_tables(spark, data_dir))


def fraud_trend_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily fraud count, percentage and amount."""
    return analyst.fraud_trend(_session_with_tables(spark, data_dir))


def high_risk_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all high-risk payments, highest risk score first."""
    return analyst.high_risk_payments(_session_with_silver(spark, data_dir))


def top_senders_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 senders by total amount sent."""
    return analyst.top_senders(_session_with_silver(spark, data_dir))


def transaction_type_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, total and mean amount per payment type."""
    return analyst.type_totals(_session_with_silver(spark, data_dir))


def dashboard_table(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """Return the dashboard's data table, with the date picker labels."""
    return dashboard.data_table(_session_with_tables(spark, data_dir), days)


def dashboard_day_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days available in the date picker."""
    return dashboard.day_options(_session_with_tables(spark, data_dir))


def dashboard_kpi_cards(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Return the dashboard's five summary KPIs."""
    return dashboard.kpi_cards(_session_with_tables(spark, data_dir), days)


def dashboard_fraud_split(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Return fraud and non-fraud counts for the pie chart."""
    return dashboard.fraud_split(_session_with_tables(spark, data_dir), days)


def dashboard_chart_series(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Return the five daily chart series in long format."""
    return dashboard.chart_series(_session_with_tables(spark, data_dir), days)


def dashboard_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard data for all weekdays (Monday to Friday) as CSV, then read it back."""
    days_df = dashboard.selected_days(_session_with_tables(spark, data_dir))
    weekdays = [
        label
        for (label,) in days_df.where(F.weekday("ingestion_date") < 5)
        .select("day_label")
        .collect()
    ]
    return dashboard.export_days(spark, new_folder(spark, "export"), weekdays).drop(
        "gold_processed_timestamp"
    )


def monthly_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and fraud by month and payment type, with subtotals."""
    return breakdowns.month_type_rollup(read_silver(spark, data_dir))


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud rates by hour of day and payment type."""
    return breakdowns.hourly_fraud_rates(read_silver(spark, data_dir))


def fraud_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose fraud rate is more than double that of the preceding seven days."""
    return breakdowns.daily_fraud_spikes(read_silver(spark, data_dir))
