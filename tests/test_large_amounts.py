"""Test that detectors handle very large payments, using synthetic amounts near the 64-bit limit in cents."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paystrata.fraud.accounts import find_pass_through_days
from paystrata.fraud.alerting import build_review_queue
from paystrata.fraud.balances import (
    find_balance_discontinuities,
    find_balance_mismatches,
)
from paystrata.fraud.cashouts import match_cashouts
from paystrata.fraud.habits import find_unusual_amounts
from paystrata.fraud.velocity import with_payment_velocity
from paystrata.functions.money import rounded_mean, rounded_total
from paystrata.functions.risk import with_risk_features
from paystrata.quality.history import restated_days
from paystrata.reports.analyst import high_risk_payments
from paystrata.reports.catalog import register_tables
from paystrata.streaming.alerts import HighRiskAlerts
from paystrata.streaming.monitors import DailyLimit
from paystrata.streaming.replay import replay
from tests.builders import (
    make_bronze_df,
    bronze_row,
    cashout,
    make_silver_df,
    silver_row,
    transfer,
    values,
)


@pytest.mark.parametrize("amount", [1e16, 5e16])
def test_detectors_handle_very_large_amounts(spark, tmp_path, amount):
    cents = int(amount) * 100
    baseline_rows = [silver_row(str(step), step=step) for step in range(1, 6)]
    large_row = silver_row("large", step=6, amount=amount)
    payments_df = make_silver_df(spark, [*baseline_rows, large_row])
    assert values(
        find_unusual_amounts(payments_df), "transaction_id", "history_mean"
    ) == [("large", 100.0)]
    assert values(
        find_balance_mismatches(payments_df), "expected_cents", "gap_cents"
    ) == [(50_000 - cents, cents - 10_000)]
    breaches_df = replay(DailyLimit(spark, str(tmp_path)), payments_df, instalments=1)
    assert values(breaches_df, "outflow_cents", "crossed_step") == [(cents + 50_000, 6)]
    restated_df = restated_days(
        make_silver_df(spark, baseline_rows), make_silver_df(spark, [large_row])
    )
    assert values(restated_df, "cents_before", "cents_after") == [
        (50_000, cents + 50_000)
    ]

    discontinuity_df = make_silver_df(
        spark, [baseline_rows[0], silver_row("rich", step=2, oldbalanceorg=amount)]
    )
    assert values(
        find_balance_discontinuities(discontinuity_df), "transaction_id", "gap_cents"
    ) == [("rich", cents - 40_000)]
    pass_through_df = make_silver_df(
        spark,
        [
            transfer("in", "A", "B", amount=amount),
            cashout("out", "B", 2, amount=amount),
        ],
    )
    assert values(
        find_pass_through_days(pass_through_df), "inflow_cents", "outflow_cents"
    ) == [(cents, cents)]
    assert values(match_cashouts(pass_through_df), "cashout_id", "transfer_id") == [
        ("out", "in")
    ]


def test_total_raises_on_overflow(spark):
    rows = [transfer(txn_id, "A", "B", amount=5e16) for txn_id in "ab"] + [
        cashout("out", "B", amount=1e17)
    ]
    with pytest.raises(
        PySparkException, match="Too large to count in cents.* 10000000000000000000"
    ):
        find_pass_through_days(make_silver_df(spark, rows)).collect()


def test_rounded_aggregates_handle_extreme_amounts(spark):
    amounts_df = spark.range(30_000).select(
        F.when(F.col("id") == 0, 1e16).otherwise(1.0).alias("amount")
    )
    assert amounts_df.agg(rounded_mean(F.col("amount"))).first()[0] == 333333333334.33
    extreme_df = spark.createDataFrame(
        [(1, 1e300), (1, 3e300), (2, 1.0), (2, math.inf)], "group int, amount double"
    )
    agg_df = extreme_df.groupBy("group").agg(
        rounded_total(extreme_df.amount).alias("sum"),
        rounded_mean(extreme_df.amount).alias("mean"),
    )
    assert values(agg_df, "sum", "mean") == [(4e300, 2e300), (math.inf, math.inf)]


def test_window_sum_rounds_half_cent_up(spark):
    # As doubles these add up to just under 0.805.
    rows = [silver_row("a", amount=0.7), silver_row("b", step=2, amount=0.105)]
    assert values(with_payment_velocity(make_silver_df(spark, rows)), "amount_24h") == [
        0.7,
        0.81,
    ]


def test_risk_score_exceeding_int32_ranks_first(spark, tmp_path):
    labels = {"fraud": 1, "absurd": 2**31 - 1}
    payments_df = make_silver_df(
        spark,
        [
            transfer(txn_id, txn_id, "B", isfraud=label)
            for txn_id, label in labels.items()
        ],
    )
    register_tables(silver=with_risk_features(payments_df))
    assert [row.transaction_id for row in high_risk_payments(spark).collect()] == [
        "absurd",
        "fraud",
    ]
    assert values(build_review_queue(payments_df), "queue_rank", "transaction_id") == [
        (1, "absurd"),
        (2, "fraud"),
    ]
    bronze_df = make_bronze_df(spark, [bronze_row("absurd", isfraud=labels["absurd"])])
    assert values(
        replay(HighRiskAlerts(spark, str(tmp_path)), bronze_df, instalments=1),
        "transaction_id",
    ) == ["absurd"]
