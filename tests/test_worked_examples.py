"""Boundary tests for detectors, breakdowns and quality checks, using small datasets and hand-computed results."""

from __future__ import annotations

from datetime import date
from math import log

import pytest
from pyspark.sql import functions as F

from paystrata.fraud import cashouts
from paystrata.fraud.accounts import build_account_profiles, find_pass_through_days
from paystrata.fraud.alerting import compute_flag_confusion_matrix, backtest_thresholds
from paystrata.fraud.balances import (
    find_balance_discontinuities,
    find_balance_mismatches,
)
from paystrata.fraud.habits import (
    find_first_time_payees,
    with_receiver_fraud_history,
    find_repeated_charges,
    find_unusual_amounts,
)
from paystrata.fraud.velocity import detect_structuring
from paystrata.functions.identity import transaction_id
from paystrata.functions.risk import with_risk_features
from paystrata.graph.communities import detect_communities
from paystrata.graph.tracing import compute_distances_to_fraud
from paystrata.operators.dedupe import get_latest_with_load_stats
from paystrata.operators.summary import daily_summary
from paystrata.quality.history import field_changes, version_history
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
from paystrata.reports.breakdowns import (
    daily_fraud_spikes,
    hourly_fraud_rates,
    month_type_rollup,
)
from paystrata.schemas import RUN_AUDIT
from paystrata.sources.records import from_records
from paystrata.streaming.alerts import (
    CashoutPairing,
    HighRiskAlerts,
    WatchlistScreening,
    fraud_watchlist,
)
from paystrata.streaming.lateness import LateRowRouting
from paystrata.streaming.layers import GoldSummary, ValidateAndRoute
from paystrata.streaming.monitors import DailyLimit, SlidingFraudRate
from paystrata.streaming.replay import replay
from tests.builders import (
    make_bronze_df,
    bronze_row,
    cashout,
    day,
    load_time,
    make_silver_df,
    silver_row,
    transfer,
    values,
)


def all_values(df):
    return values(df, *df.columns)


def test_confusion_matrix_compares_flags_with_fraud_labels(spark):
    pairs = [(1, 1), (1, 0), (0, 1), (0, 1), (0, 1), (0, 0), (None, 1), (0, 2)]
    rows = [
        silver_row(str(i), isflaggedfraud=flag, isfraud=label)
        for i, (flag, label) in enumerate(pairs)
    ]
    silver_df = make_silver_df(
        spark, [*rows, silver_row("untyped", transaction_type=None)]
    )
    assert all_values(compute_flag_confusion_matrix(silver_df)) == [
        (None, 0, 0, 0, 1, 0, None, None, 0.0),
        ("PAYMENT", 1, 1, 3, 1, 2, 0.5, 0.25, 300.0),
    ]


def test_backtest_alerts_on_scores_at_or_above_each_threshold(spark):
    rows = [
        silver_row("scores 0", amount=200_000.0, isfraud=1),
        transfer("scores 4", "A", "B", amount=200_001.0, isfraud=1),
        silver_row("scores 6", isflaggedfraud=1, newbalanceorig=0.0),
        silver_row("unlabelled", isflaggedfraud=1, isfraud=None),
    ]
    assert all_values(backtest_thresholds(make_silver_df(spark, rows))) == [
        (0, 3, 2, 400_001.0, 2 / 3, 1.0),
        (2, 2, 1, 200_001.0, 0.5, 0.5),
        (4, 2, 1, 200_001.0, 0.5, 0.5),
        (6, 1, 0, 0.0, 0.0, 0.0),
        (8, 0, 0, 0.0, None, 0.0),
        (10, 0, 0, 0.0, None, 0.0),
    ]


def test_account_profile_counts_self_transfer_in_both_roles_and_fraud_once(spark):
    rows = [transfer("1", "A", "A", 1, isfraud=1), transfer("2", "A", "B", 24)]
    rows.append(transfer("3", "B", "A", 25, amount=None))
    assert all_values(build_account_profiles(make_silver_df(spark, rows))) == [
        ("A", 2, 2, 200.0, 100.0, 1, 1, 25, 2, 1),
        ("B", 1, 1, 0.0, 100.0, 1, 24, 25, 2, 0),
    ]


def test_pass_through_requires_outflow_of_90_to_110_percent_of_large_inflow(spark):
    flows = {
        "low": (3e5, 270_000),
        "high": (3e5, 330_000),
        "under": (3e5, 269_999.99),
        "over": (3e5, 330_000.01),
    }
    rows = []
    for name, (inflow, outflow) in (flows | {"small": (2e5, 2e5)}).items():
        rows += [
            transfer(f"to {name}", "A", name, 24, amount=inflow),
            cashout(name, name, 1, amount=float(outflow)),
        ]
    actual = values(
        find_pass_through_days(make_silver_df(spark, rows)),
        "account_id",
        "outflow_cents",
        "alert_days",
    )
    assert actual == [("high", 33_000_000, 1), ("low", 27_000_000, 1)]


def test_balance_change_must_match_amount_with_sign_reversed_for_cash_in(spark):
    rows = [
        silver_row("right, to a merchant", newbalanceorig=399.995),
        silver_row("cash in", transaction_type="CASH_IN"),
        transfer("short", "A", "B", oldbalanceorg=None, newbalancedest=99.99),
    ]
    assert all_values(find_balance_mismatches(make_silver_df(spark, rows))) == [
        ("cash in", "sender", "C1", 60_000, -20_000),
        ("short", "receiver", "B", 10_000, -1),
    ]


def test_balance_discontinuity_is_reported_only_between_single_entry_hours(spark):
    rows = [
        silver_row(txn_id, step=step) for txn_id, step in zip("abcde", (1, 5, 6, 6, 7))
    ]
    assert all_values(find_balance_discontinuities(make_silver_df(spark, rows))) == [
        ("C1", 5, "b", 1, "a", 10_000)
    ]


def test_structuring_detects_three_near_limit_transfers_within_24_hours(spark):
    payments = [
        (1, 180_000.0),
        (2, 179_999.99),
        (3, 200_000.0),
        (4, 200_000.01),
        (24, 190_000.0),
        (27, 190_000.0),
    ]
    rows = [
        transfer(str(step), "A", f"R{step % 2}", step, amount=amount)
        for step, amount in payments
    ]
    assert all_values(detect_structuring(make_silver_df(spark, rows))) == [
        ("A", 24, 1, 3, 570_000.0, 2)
    ]


def test_unusual_amount_must_exceed_five_times_mean_of_five_prior_payments(spark):
    history = [silver_row(str(step), step=step) for step in range(1, 6)]
    rows = [
        *history,
        silver_row("equal", step=6, amount=500.0),
        silver_row("above", step=6, amount=500.005),
    ]
    assert values(
        find_unusual_amounts(make_silver_df(spark, rows)),
        "transaction_id",
        "history_rows",
    ) == [("above", 5)]
    assert find_unusual_amounts(make_silver_df(spark, rows[1:])).isEmpty()


def test_repeated_charge_is_detected_one_or_two_hours_after_original(spark):
    rows = [
        silver_row(txn_id, step=step) for txn_id, step in zip("bacde", (1, 1, 3, 4, 7))
    ]
    result_df = find_repeated_charges(
        make_silver_df(
            spark, [*rows, silver_row("other amount", step=2, amount=100.01)]
        )
    )
    assert values(result_df, "transaction_id", "original_id", "hours_after") == [
        ("c", "a", 2),
        ("d", "c", 1),
    ]


def test_first_time_payee_flags_all_large_transfers_in_first_hour(spark):
    rows = [
        silver_row("small", sender_id="A", receiver_id="known"),
        transfer("to known", "A", "known", 3, amount=3e5),
        *(transfer(txn_id, "A", "new", 10, amount=3e5) for txn_id in ("first", "twin")),
        transfer("at the limit", "A", "other", 10, amount=2e5),
        transfer("later", "A", "new", 11, amount=3e5),
    ]
    result_df = find_first_time_payees(make_silver_df(spark, rows))
    assert values(result_df, "transaction_id", "known_payees", "idle_hours") == [
        ("first", 1, 7),
        ("twin", 1, 7),
    ]


def test_receiver_fraud_history_uses_only_earlier_loads(spark):
    rows = [
        silver_row("a", 1, isfraud=1, step=99),
        silver_row("b", 1, isfraud=None),
        silver_row("c", 2, isfraud=1),
    ]
    actual = values(
        with_receiver_fraud_history(make_silver_df(spark, rows)),
        "transaction_id",
        "known_rows",
        "known_fraud_rate",
    )
    assert actual == [("a", 0, None), ("b", 0, None), ("c", 2, 0.5)]


def test_cliques_joined_by_one_edge_remain_separate_communities(spark):
    edges = "ab ac ad bc bd cd wx wy wz xy xz yz dz".split()
    members_df = detect_communities(
        make_silver_df(
            spark, [transfer(edge, *edge, isfraud=int(edge == "wx")) for edge in edges]
        )
    )
    assert all_values(members_df) == [
        *((node, "a", 4, 0) for node in "abcd"),
        *((node, "w", 4, 1) for node in "wxyz"),
    ]


def test_fraud_distance_plan_has_two_scans_after_deep_traversal(spark):
    chain = [
        transfer(str(i), f"{i:02d}", f"{i + 1:02d}", isfraud=int(i == 0))
        for i in range(11)
    ]
    distances_df = compute_distances_to_fraud(make_silver_df(spark, chain))
    assert (
        distances_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
    )
    assert [hops for _, hops in values(distances_df, "account_id", "hops")] == [
        1,
        *range(11),
    ]


def test_skewed_cashout_amount_band_is_split_into_ranges(spark):
    skewed_df = spark.range(50_000).select(
        (10_000_000 + F.floor(F.col("id") / 25)).alias("cents")
    )
    banded_df = skewed_df.withColumn("band", cashouts._amount_band(F.col("cents"), 90))
    range_counts_df = banded_df.groupBy(
        "band", F.floor(F.col("cents") / cashouts._range_width_cents(24, 90))
    ).count()
    assert max(values(range_counts_df, "count")) < 50_000 / 8


def test_rollup_subtotals_count_distinct_senders(spark):
    rows = [
        silver_row("march", isfraud=1),
        silver_row("april", 32),
        silver_row("untyped", 32, transaction_type=None),
    ]
    rollup_df = month_type_rollup(make_silver_df(spark, rows)).where(
        "grain <> 'month_type'"
    )
    assert values(
        rollup_df,
        "grain",
        "year_month",
        "transaction_type",
        "unique_senders",
        "fraud_rate",
    ) == [
        ("all", None, None, 1, 1 / 3),
        ("month", "2024_03", None, 1, 1.0),
        ("month", "2024_04", None, 1, 0.0),
        ("type", None, None, 1, 0.0),
        ("type", None, "PAYMENT", 1, 0.5),
    ]


def test_hourly_fraud_rates_map_step_one_to_hour_zero(spark):
    labels = [(1, 1), (25, 0), (24, 0), (0, 0), (2, 2)]
    rates_df = hourly_fraud_rates(
        make_silver_df(
            spark,
            [silver_row(str(step), step=step, isfraud=label) for step, label in labels],
        )
    )
    assert all_values(rates_df) == [
        (0, "PAYMENT", 2, 1, 0.5, 2.0),
        (23, "PAYMENT", 2, 0, 0.0, 0.0),
    ]


def test_fraud_spike_requires_three_baseline_days_and_over_twice_baseline_rate(spark):
    labels = {1: "0000", 2: "1000", 3: "1100", 4: "1100", 9: "1111"}
    rows = [
        silver_row(f"{load} {i}", load, isfraud=int(bit))
        for load in labels
        for i, bit in enumerate(labels[load])
    ]
    actual = values(
        daily_fraud_spikes(make_silver_df(spark, rows)),
        "ingestion_date",
        "baseline_rate",
        "is_spike",
    )
    assert [row[1:] for row in actual] == [
        (None, False),
        (0.0, False),
        (1 / 8, False),
        (1 / 4, False),
        (5 / 12, True),
    ]


def test_arrival_delay_uses_earliest_load_of_each_payment(spark):
    march_first_step = 60 * 24 + 1
    rows = [
        bronze_row(txn_id, load, step=march_first_step)
        for txn_id, load in zip("aabcd", (1, 5, 3, 0, 3))
    ]
    delays_df = arrival_delays(
        make_bronze_df(spark, [*rows, bronze_row("timeless", step=None)])
    )
    assert all_values(delays_df) == [
        (date(2024, 3, 1), *metrics)
        for metrics in [(-1, 1, 0.25), (0, 1, 0.5), (2, 2, 1.0)]
    ]


def test_failure_streaks_ignore_duplicate_audit_events(spark):
    outcomes = [
        (1, "FAILED"),
        (1, "FAILED"),
        (2, "SUCCESS"),
        (2, "FAILED"),
        (3, "KILLED"),
    ]
    base_event = {
        "run_id": "r",
        "job_name": "job",
        "layer": "gold",
        "records_processed": 7,
    }
    events = [
        base_event | {"audit_timestamp": load_time(load), "status": status}
        for load, status in outcomes
    ]
    audit_df = from_records(spark, events, RUN_AUDIT)
    columns = (
        "attempts",
        "failures",
        "records_processed",
        "longest_failure_streak",
        "open_failures",
    )
    assert values(stage_reliability(audit_df), *columns) == [(4, 3, 7, 2, 1)]


def test_each_bronze_row_has_exactly_one_outcome(spark):
    rows = [
        bronze_row("ok"),
        bronze_row("ok"),
        bronze_row("bad", amount=-5.0, step=None),
        bronze_row("bad", 2),
    ]
    bronze_df = make_bronze_df(spark, rows)
    assert values(
        summarize_row_outcomes(bronze_df), "fate", "row_count", "absolute_amount"
    ) == [
        ("COLLATERAL", 1, 100.0),
        ("DUPLICATE", 1, 100.0),
        ("INVALID", 1, 5.0),
        ("KEPT", 1, 100.0),
    ]
    assert values(
        find_valid_rows_with_rejected_ids(bronze_df),
        "ingestion_date",
        "bad_rows",
        "arrived_later",
    ) == [(day(2), 1, True)]
    assert values(
        get_latest_with_load_stats(bronze_df), "transaction_id", "copies", "file_count"
    ) == [("bad", 2, 2), ("ok", 2, 1)]
    failures_df = daily_rule_failures(bronze_df).where("failed_rows > 0")
    assert (
        values(failures_df, "only_reason_rows", "failure_share", "held_amount")
        == [(0, 1 / 3, 5.0)] * 2
    )


def test_version_history_adds_version_only_when_field_changes(spark):
    rows = [
        bronze_row("a", load, isfraud=label)
        for load, label in enumerate([0, 0, None, 0], 1)
    ]
    assert values(
        version_history(make_bronze_df(spark, rows)), "version_no", "isfraud"
    ) == [(1, 0), (2, None), (3, 0)]
    changes_df = field_changes(
        make_bronze_df(spark, rows[:1]), make_bronze_df(spark, rows[2:3])
    )
    assert all_values(changes_df) == [("a", "isfraud", 0.0, None, day(1), day(3))]


def test_rule_impact_counts_lost_frauds_using_latest_label(spark):
    confirmed_rows = [
        bronze_row("confirmed", 1, isfraud=None),
        bronze_row("confirmed", 2, isfraud=1),
    ]
    cleared_rows = [
        bronze_row("cleared", 1, isfraud=1, type=None),
        bronze_row("cleared", 2),
    ]
    impact_df = rule_impact(make_bronze_df(spark, confirmed_rows + cleared_rows)).where(
        "payments_lost = 1"
    )
    assert values(impact_df, "rule_name", "frauds_lost") == [
        ("MISSING_TYPE", 0),
        ("UNKNOWN_LABEL", 1),
    ]


def test_load_overlaps_report_one_row_per_load_with_top_prior_source(spark):
    rows = [
        bronze_row(txn_id, load)
        for load, txn_ids in {1: "aa", 2: "bc", 3: "abcd"}.items()
        for txn_id in txn_ids
    ]
    columns = (
        "source_file",
        "payments",
        "resent_payments",
        "resent_share",
        "main_source_file",
        "main_source_payments",
    )
    first_file, second_file, third_file = (
        bronze_row("", load)["source_file"] for load in (1, 2, 3)
    )
    assert values(find_load_overlaps(make_bronze_df(spark, rows)), *columns) == [
        (first_file, 1, 0, 0.0, None, None),
        (second_file, 2, 0, 0.0, None, None),
        (third_file, 4, 3, 0.75, second_file, 2),
    ]


def test_corrected_fraud_flag_makes_daily_summary_stale(spark):
    gold_df = daily_summary(
        with_risk_features(
            make_silver_df(spark, [silver_row("a"), silver_row("b", 2)])
        ),
        F.lit(None),
    )
    stale_df = find_stale_days(
        gold_df,
        make_silver_df(spark, [silver_row("a", isflaggedfraud=1), silver_row("b", 2)]),
    )
    measures = "avg_risk_score,max_risk_score,total_flagged_frauds"
    assert values(stale_df, "ingestion_date", "finding", "differing_measures") == [
        (day(1), "DIFFERS", measures)
    ]


def test_column_profile_distinguishes_empty_from_null_and_measures_length_in_code_points(
    spark,
):
    txn_types = ["", None, "DEBIT", "DEBIT", "debit", "DÉBIT😀"]
    rows = [
        bronze_row("same", type=txn_type, amount=i % 3 - 1.0, isfraud=None)
        for i, txn_type in enumerate(txn_types)
    ]
    profile = {
        column: metrics
        for _, column, *metrics in column_profile(make_bronze_df(spark, rows)).collect()
    }
    assert len(profile) == 11
    assert profile["type"] == [6, 1, 4, 0.0, 6.0]
    assert profile["amount"] == [6, 0, 3, -1.0, 1.0]
    assert profile["isfraud"] == [6, 6, 0, None, None]


def test_amount_drift_bins_have_inclusive_upper_bounds(spark):
    rows = [
        bronze_row("on", amount=100.0),
        bronze_row("above", 2, amount=100.01),
        bronze_row("zero", 2, amount=0.0),
    ]
    bronze_df = make_bronze_df(
        spark, [*rows, bronze_row("without a baseline", type="DEBIT")]
    )
    drift_df = amount_stability(
        bronze_df, make_silver_df(spark, [silver_row("usual", amount=1.0)])
    )
    # Population stability index (PSI) when two bins swap the proportions 1.5 / 4.5 and 0.5 / 4.5.
    psi = pytest.approx(2 / 4.5 * log(3))
    assert all_values(drift_df) == [
        (day(1), "PAYMENT", 1, 1, 0.0, False),
        (day(2), "PAYMENT", 1, 1, psi, True),
    ]


def test_tracker_reconciliation_reports_first_matching_finding_per_file(spark):
    entries = [
        ("absent", "SUCCESS", 0),
        ("failed", "FAILED", 0),
        ("ok", "SUCCESS", 2),
        ("short", "SUCCESS", 2),
    ]
    tracker_df = spark.createDataFrame(
        [*entries, ("twice", "SUCCESS", 1)], ["file_path", "status", "row_count"]
    )
    loads = [
        ("ok", 1),
        ("ok", 1),
        ("short", 1),
        ("twice", 1),
        ("twice", 2),
        ("unknown", 1),
        ("unknown", 2),
    ]
    bronze_df = make_bronze_df(
        spark, [bronze_row("id", load, source_file=path) for path, load in loads]
    )
    assert values(
        reconcile_tracker(tracker_df, bronze_df),
        "file_path",
        "bronze_rows",
        "loads",
        "finding",
    ) == [
        ("absent", 0, 0, "ABSENT"),
        ("failed", 0, 0, "UNFINISHED"),
        ("ok", 2, 1, "OK"),
        ("short", 1, 1, "COUNT_DIFFERS"),
        ("twice", 2, 2, "RELOADED"),
        ("unknown", 2, 2, "UNTRACKED"),
    ]


def test_null_sender_or_receiver_causes_transaction_id_collision(spark):
    parties = [("C1", None), (None, "C1"), (None, "C1"), ("C1", "M1"), ("C1", "M1")]
    input_df = make_bronze_df(
        spark,
        [
            bronze_row("", nameorig=sender, namedest=receiver)
            for sender, receiver in parties
        ],
    )
    bronze_df = input_df.withColumn("transaction_id", transaction_id()).union(
        make_bronze_df(spark, [bronze_row("no hash")] * 2)
    )
    actual = values(
        find_inconsistent_ids(bronze_df),
        "finding",
        "payments",
        "row_count",
        "mismatched_rows",
    )
    assert actual == [("MISMATCH", 1, 2, 2), ("SHARED", 2, 3, 0)]


def test_row_at_watermark_is_on_time_and_watermark_never_decreases(spark, tmp_path):
    steps_by_load = {1: [100, 1], 2: [28, 27, None], 3: [27, 500]}
    rows = [
        bronze_row(f"{load} {step}", load, step=step)
        for load in steps_by_load
        for step in steps_by_load[load]
    ]
    routed_df = replay(
        LateRowRouting(spark, str(tmp_path)), make_bronze_df(spark, rows)
    )
    assert [metrics for _, *metrics in all_values(routed_df)] == [
        [None, 2, 0, 0],
        [28, 1, 1, 1],
        [28, 1, 1, 0],
    ]


def test_stream_validates_and_routes_rows_with_same_id_independently(
    spark, lake, tmp_path
):
    invalid = {"amount": -5.0, "type": "payment"}
    rows = [
        bronze_row("id"),
        bronze_row("id", amount=None),
        *(bronze_row("id", load, **invalid) for load in (1, 2, 2)),
    ]
    routed_df = replay(
        ValidateAndRoute(lake, str(tmp_path / "job")), make_bronze_df(spark, rows)
    )
    reasons = "INVALID_AMOUNT,INVALID_TRANSACTION_TYPE"
    assert all_values(routed_df) == [
        (day(1), reasons, 1, 5.0),
        (day(1), "VALID", 2, 100.0),
        (day(2), reasons, 2, 10.0),
    ]


def test_gold_summary_counts_daily_distinct_senders_across_batches(
    spark, lake, tmp_path
):
    later_row = silver_row(
        "later", 2, ingestion_date=day(1), receiver_id="M2", amount=50.0, isfraud=1
    )
    gold_df = replay(
        GoldSummary(lake, str(tmp_path / "job")),
        make_silver_df(spark, [silver_row("first"), later_row]),
    )
    measures = (
        "total_transactions",
        "unique_senders",
        "unique_receivers",
        "total_transaction_value",
        "avg_risk_score",
    )
    assert values(gold_df, *measures) == [(2, 1, 2, 150.0, 2.5)]


def test_high_risk_alert_fires_once_per_valid_payment_scoring_at_least_seven(
    spark, tmp_path
):
    score_7 = {"type": "TRANSFER", "isfraud": 1}
    score_6 = {"type": "TRANSFER", "isflaggedfraud": 1}
    rows = [
        bronze_row("seven", **score_7),
        bronze_row("seven", 2, **score_7),
        bronze_row("six", **score_6),
    ]
    bronze_df = make_bronze_df(
        spark, [*rows, bronze_row("invalid", amount=0.0, **score_7)]
    )
    alerts_df = replay(HighRiskAlerts(spark, str(tmp_path)), bronze_df)
    assert values(alerts_df, "transaction_id", "risk_score") == [("seven", 7)]


def test_late_payment_updates_daily_limit_breach_hour(spark, tmp_path):
    rows = [
        silver_row("at the limit", step=5, amount=500_000.0),
        silver_row("over it", step=9, amount=1.0),
        silver_row("late", 2, step=2, amount=0.01),
        silver_row("next day", 2, step=25, amount=500_000.0),
    ]
    breaches_df = replay(DailyLimit(spark, str(tmp_path)), make_silver_df(spark, rows))
    assert all_values(breaches_df) == [("C1", date(2024, 1, 1), 50_000_101, 3, 5)]


def test_each_payment_belongs_to_four_sliding_windows(spark, tmp_path):
    rows = [silver_row("05:00", step=6, isfraud=1), silver_row("06:00", 2, step=7)]
    windows_df = replay(
        SlidingFraudRate(spark, str(tmp_path)), make_silver_df(spark, rows)
    )
    assert [rate for _, rate in values(windows_df, "window_start", "fraud_rate")] == [
        1.0,
        0.5,
        0.5,
        0.5,
        0.0,
    ]


def test_cashout_matches_transfer_in_prior_24_hours_regardless_of_arrival_order(
    spark, tmp_path
):
    rows = [
        transfer("in", "A", "B", 10, load=2),
        *(cashout(str(step), "B", step) for step in (9, 10, 34, 35)),
    ]
    assert values(
        replay(CashoutPairing(spark, str(tmp_path)), make_silver_df(spark, rows)),
        "hours_between",
    ) == [0, 24]


def test_watchlist_screening_checks_sender_and_receiver(spark, tmp_path):
    watchlist = fraud_watchlist(
        make_silver_df(
            spark, [transfer("1", "A", "B", isfraud=1), cashout("2", "A", isfraud=1)]
        )
    )
    rows = [
        bronze_row("self", nameorig="B", namedest="B", amount=0.0),
        bronze_row("clear", namedest="agent"),
    ]
    hits_df = replay(
        WatchlistScreening(spark, str(tmp_path), watchlist),
        make_bronze_df(spark, rows),
        instalments=1,
    )
    assert values(hits_df, "transaction_id", "side") == [
        ("self", "receiver"),
        ("self", "sender"),
    ]
