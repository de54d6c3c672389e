"""Data quality queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystrata.operators.increments import SILVER_INCREMENTAL_READER
from paystrata.operators.validation import get_latest_valid_rows
from paystrata.plans.adoption import create_scratch_lake
from paystrata.plans.queries import gold_incremental_merge
from paystrata.plans.release import release_repaired_rows
from paystrata.plans.silver import quarantine
from paystrata.quality.history import field_changes, restated_days, version_history
from paystrata.quality.landing import file_health
from paystrata.quality.profiling import amount_stability, arrival_delays, column_profile
from paystrata.quality.quarantine import daily_rule_failures, rule_impact
from paystrata.quality.reconciliation import (
    find_valid_rows_with_rejected_ids,
    find_inconsistent_ids,
    find_load_overlaps,
    summarize_row_outcomes,
    find_stale_days,
    reconcile_tracker,
)
from paystrata.quality.runs import stage_reliability
from paystrata.sources.datasets import read_bronze, read_dataset, read_silver


def collateral_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid rows excluded from Silver only because an invalid row shares their id."""
    return find_valid_rows_with_rejected_ids(read_bronze(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze row counts and amounts by their outcome in a Silver load."""
    return summarize_row_outcomes(read_bronze(spark, data_dir))


def tracker_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the file tracker with Bronze, flagging missing, untracked and reloaded files."""
    return reconcile_tracker(
        read_dataset(spark, data_dir, "file_tracker"), read_bronze(spark, data_dir)
    )


def resent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's previously ingested payments and identify the load that first delivered the most."""
    return find_load_overlaps(read_bronze(spark, data_dir))


def transaction_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Bronze ids that are shared by several payments or don't match their recomputed hash."""
    return find_inconsistent_ids(read_bronze(spark, data_dir))


def gold_stale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days where Gold diverges from Silver when each run aggregates only its own increment."""
    return find_stale_days(
        gold_incremental_merge(spark, data_dir), read_silver(spark, data_dir)
    )


def quarantine_reason_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts and quarantined amounts per day and validation rule."""
    return daily_rule_failures(read_bronze(spark, data_dir))


def candidate_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the additional rows, payments and frauds that each of four stricter rules would exclude from Silver."""
    return rule_impact(read_bronze(spark, data_dir))


def quarantine_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid Bronze rows, release those that pass after type repair, and return each row's outcome."""
    lake = create_scratch_lake(spark)
    quarantine(lake, read_bronze(spark, data_dir))
    return release_repaired_rows(lake).select(
        "transaction_id",
        "source_file",
        "ingestion_timestamp",
        "validation_reason",
        "repaired_type",
        "remaining_reason",
        "released",
        "new_transaction_id",
    )


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that the pending Silver merge would apply to existing payments."""
    return field_changes(
        read_silver(spark, data_dir), _pending_merge_rows(spark, data_dir)
    )


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported days whose payment count, fraud count or value the pending Silver merge would restate."""
    return restated_days(
        read_silver(spark, data_dir), _pending_merge_rows(spark, data_dir)
    )


def transaction_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's balance and label versions with their validity periods, for point-in-time queries."""
    return version_history(read_bronze(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every payment column by day to expose nulls and anomalous values that row validation misses."""
    return column_profile(read_bronze(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment arrival delays in days, to show when a day's metrics can be considered complete."""
    return arrival_delays(read_bronze(spark, data_dir))


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a payment type's amount distribution drifts from the Silver baseline."""
    return amount_stability(read_bronze(spark, data_dir), read_silver(spark, data_dir))


def landing_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landing file's header and lines; swapped columns would otherwise load silently."""
    return file_health(
        read_dataset(spark, data_dir, "landing_files"),
        read_dataset(spark, data_dir, "landing_lines"),
    )


def audit_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput, failures and failure streaks per stage, to identify unreliable stages."""
    return stage_reliability(read_dataset(spark, data_dir, "run_audit"))


def _pending_merge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    watermark = SILVER_INCREMENTAL_READER.watermark_in(
        read_dataset(spark, data_dir, "layer_watermarks")
    )
    return get_latest_valid_rows(
        SILVER_INCREMENTAL_READER.of(read_bronze(spark, data_dir), watermark)
    )
