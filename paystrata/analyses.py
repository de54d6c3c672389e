"""Quality checks, fraud detectors and estimates that run on a lake, named after the corresponding queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.fraud import accounts, alerting, balances, cashouts, habits, velocity
from paystrata.functions.rules import Rules
from paystrata.graph import communities, cycles, ranking, rings, tracing
from paystrata.models import anomalies, segments, weights
from paystrata.operators import dedupe, gate, validation
from paystrata.operators.increments import GOLD_INCREMENTAL_READER
from paystrata.plans.lake import Lake
from paystrata.plans.runlog import AuditEvent, audited_run, read_watermark, record_audit
from paystrata.quality import (
    history,
    landing,
    profiling,
    quarantine,
    reconciliation,
    runs,
)
from paystrata.reports import breakdowns
from paystrata.schemas import SUCCESS
from paystrata.sketches import distributions, uniques
from paystrata.sources.table import Table


@dataclass(frozen=True)
class LakeDateRange:
    """A view of a lake's layers filtered to an inclusive ingestion date range, unbounded by default."""

    lake: Lake
    first_day: date | None = None
    last_day: date | None = None

    @property
    def rules(self) -> Rules:
        return self.lake.settings.rules

    @property
    def bronze(self) -> DataFrame:
        return self._narrowed(self.lake.bronze_rows())

    @property
    def silver(self) -> DataFrame:
        return self._narrowed(self.lake.silver.read())

    @property
    def gold(self) -> DataFrame:
        return self._narrowed(self.lake.gold.read())

    def _narrowed(self, df: DataFrame) -> DataFrame:
        if self.first_day:
            df = df.where(F.col("ingestion_date") >= self.first_day)
        if self.last_day:
            df = df.where(F.col("ingestion_date") <= self.last_day)
        return df


def _preview_silver_merge(lake: Lake) -> DataFrame:
    """Return the rows that the next Silver run would merge."""
    increment_df = lake.silver_increment.of(
        lake.bronze_rows(), read_watermark(lake.silver_watermark)
    )
    return validation.get_latest_valid_rows(
        increment_df, lake.settings.rules, lake.settings.precedence
    )


def _get_layer_backlogs(lake: Lake) -> DataFrame:
    silver_backlog_df = lake.silver_increment.backlog(
        lake.bronze_rows(), read_watermark(lake.silver_watermark)
    )
    return silver_backlog_df.union(
        GOLD_INCREMENTAL_READER.backlog(
            lake.silver.read(), read_watermark(lake.gold_watermark)
        )
    )


def _estimate_rolling_senders(period: LakeDateRange) -> DataFrame:
    """Estimate rolling distinct senders, rebuilding the period's sketches and reusing stored ones for earlier days."""
    sketches = uniques.SenderSketches(
        period.lake.spark, f"{period.lake.settings.root}/sender_sketches"
    )
    sketches.refresh(period.silver)
    return sketches.rolling_senders()


# These analyses cover the state of the whole lake, so they ignore the date range.
_LAKE_ANALYSES: dict[str, Callable[[Lake], DataFrame]] = {
    "landing_file_health": lambda lake: landing.new_file_health(
        lake.landing, lake.tracker.read()
    ),
    "tracker_reconciliation": lambda lake: reconciliation.reconcile_tracker(
        lake.tracker.read(), lake.bronze_rows()
    ),
    "watermark_increments": _get_layer_backlogs,
    "merge_change_feed": lambda lake: history.field_changes(
        lake.silver.read(), _preview_silver_merge(lake)
    ),
    "gold_restatements": lambda lake: history.restated_days(
        lake.silver.read(), _preview_silver_merge(lake)
    ),
    "audit_run_summary": lambda lake: runs.stage_reliability(lake.audit.read()),
}

_DATE_RANGE_ANALYSES: dict[str, Callable[[LakeDateRange], DataFrame]] = {
    "rule_violations": lambda period: validation.find_violations(
        period.bronze, period.rules
    ),
    "quarantine_reason_daily": lambda period: quarantine.daily_rule_failures(
        period.bronze, period.rules
    ),
    "candidate_rule_impact": lambda period: quarantine.rule_impact(
        period.bronze, rules=period.rules, precedence=period.lake.settings.precedence
    ),
    "batch_validation_metrics": lambda period: gate.evaluate_file_loads(
        period.bronze, period.rules, period.lake.settings.failure_threshold
    ),
    "collateral_drops": lambda period: reconciliation.find_valid_rows_with_rejected_ids(
        period.bronze, period.rules
    ),
    "layer_reconciliation": lambda period: reconciliation.summarize_row_outcomes(
        period.bronze, period.rules, period.lake.settings.precedence
    ),
    "transaction_id_audit": lambda period: reconciliation.find_inconsistent_ids(
        period.bronze
    ),
    "resent_loads": lambda period: reconciliation.find_load_overlaps(period.bronze),
    "gold_stale_days": lambda period: reconciliation.find_stale_days(
        period.gold, period.silver
    ),
    "dedupe_latest": lambda period: dedupe.get_latest_with_load_stats(period.bronze),
    "transaction_version_history": lambda period: history.version_history(
        period.bronze
    ),
    "bronze_column_profile": lambda period: profiling.column_profile(period.bronze),
    "late_arrival_report": lambda period: profiling.arrival_delays(period.bronze),
    "amount_drift": lambda period: profiling.amount_stability(
        period.bronze, period.lake.silver.read()
    ),
    "monthly_type_rollup": lambda period: breakdowns.month_type_rollup(period.silver),
    "fraud_by_hour": lambda period: breakdowns.hourly_fraud_rates(period.silver),
    "fraud_rate_spikes": lambda period: breakdowns.daily_fraud_spikes(period.silver),
    "flag_effectiveness": lambda period: alerting.compute_flag_confusion_matrix(
        period.silver
    ),
    "risk_threshold_curve": lambda period: alerting.backtest_thresholds(period.silver),
    "daily_review_queue": lambda period: alerting.build_review_queue(period.silver),
    "account_profile": lambda period: accounts.build_account_profiles(period.silver),
    "mule_accounts": lambda period: accounts.find_pass_through_days(period.silver),
    "balance_mismatches": lambda period: balances.find_balance_mismatches(
        period.silver
    ),
    "balance_continuity_breaks": lambda period: balances.find_balance_discontinuities(
        period.silver
    ),
    "sender_velocity": lambda period: velocity.with_payment_velocity(period.silver),
    "structuring_alerts": lambda period: velocity.detect_structuring(period.silver),
    "transfer_cashout_match": lambda period: cashouts.match_cashouts(period.silver),
    "amount_outliers": lambda period: habits.find_unusual_amounts(period.silver),
    "double_charges": lambda period: habits.find_repeated_charges(period.silver),
    "new_payee_high_value": lambda period: habits.find_first_time_payees(period.silver),
    "receiver_fraud_history": lambda period: habits.with_receiver_fraud_history(
        period.silver
    ),
    "transfer_round_trips": lambda period: cycles.find_round_trips(period.silver),
    "fraud_rings": lambda period: rings.find_fraud_ring_members(period.silver),
    "fraud_proximity": lambda period: tracing.compute_distances_to_fraud(period.silver),
    "stolen_funds_trace": lambda period: tracing.trace_funds(period.silver),
    "account_flow_rank": lambda period: ranking.compute_weighted_pagerank(
        period.silver
    ),
    "account_communities": lambda period: communities.detect_communities(period.silver),
    "approx_daily_uniques": lambda period: uniques.daily_distinct_counts(period.silver),
    "approx_rolling_senders": _estimate_rolling_senders,
    "approx_amount_quantiles": lambda period: distributions.approx_amount_percentiles(
        period.silver
    ),
    "approx_heavy_receivers": lambda period: distributions.find_frequent_receivers(
        period.bronze
    ),
    "risk_weight_fit": lambda period: weights.fit_signal_weights(period.silver),
    "sender_segments": lambda period: segments.segment_senders(period.silver),
    "payment_anomaly_scores": lambda period: anomalies.fit_and_score_anomalies(
        period.silver
    ),
}

ANALYSES = (*_LAKE_ANALYSES, *_DATE_RANGE_ANALYSES)


def analyse(period: LakeDateRange, name: str) -> DataFrame:
    """Run one of `ANALYSES` and return its result. Detectors treat the period as the complete history."""
    return (
        _LAKE_ANALYSES[name](period.lake)
        if name in _LAKE_ANALYSES
        else _DATE_RANGE_ANALYSES[name](period)
    )


def store_analysis(period: LakeDateRange, name: str) -> DataFrame:
    """Run an analysis, overwrite the table `<root>/analyses/<name>`, record an audit event and return the result."""
    lake = period.lake
    with audited_run(lake, name) as run_id:
        result_df = analyse(period, name)
        table = Table(
            lake.spark, f"{lake.settings.root}/analyses/{name}", result_df.schema
        )
        table.overwrite(result_df)
        stored_df = table.read()
        record_audit(lake, [AuditEvent(run_id, name, SUCCESS, stored_df.count())])
        return stored_df
