from __future__ import annotations

import hashlib
import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paystrata.functions import clock, money
from paystrata.functions.identity import transaction_id
from paystrata.functions.risk import with_risk_features
from paystrata.functions.rules import (
    INVALID_TRANSACTION_TYPE,
    STANDARD_RULES,
    Rule,
    validation_reason,
)
from paystrata.operators.validation import find_violations
from tests.builders import (
    make_bronze_df,
    bronze_row,
    make_silver_df,
    silver_row,
    values,
)

INT_MAX = 2**31 - 1


def evaluate(spark, expression, cases):
    df = make_bronze_df(spark, [bronze_row("", **overrides) for overrides in cases])
    return [value for (value,) in df.select(expression).collect()]


def test_rules_flag_exactly_the_invalid_values(spark):
    cases = [
        ({}, None),
        ({"amount": 0.0}, "INVALID_AMOUNT"),
        ({"amount": -0.01}, "INVALID_AMOUNT"),
        ({"amount": None}, None),
        ({"amount": math.nan}, None),
        ({"type": None}, None),
        ({"type": "payment"}, "INVALID_TRANSACTION_TYPE"),
        ({"type": "PAYMENT "}, "INVALID_TRANSACTION_TYPE"),
        ({"step": None}, "MISSING_REQUIRED_FIELDS"),
        ({"namedest": None}, "MISSING_REQUIRED_FIELDS"),
        ({"nameorig": ""}, None),
        ({"oldbalanceorg": None, "newbalanceorig": math.nan}, None),
        (
            {"oldbalanceorg": None, "newbalancedest": -1.0},
            "NEGATIVE_OR_INVALID_BALANCE",
        ),
        ({"nameorig": None, "amount": -1.0}, "INVALID_AMOUNT,MISSING_REQUIRED_FIELDS"),
    ]
    assert evaluate(
        spark, validation_reason(), [overrides for overrides, _ in cases]
    ) == [reason for _, reason in cases]


def test_single_rule_returns_violating_row_unchanged(spark):
    df = make_bronze_df(
        spark, [bronze_row("fine", amount=-1.0), bronze_row("unknown", type="BARTER")]
    )
    [violation] = find_violations(df, [INVALID_TRANSACTION_TYPE]).collect()
    assert tuple(violation) == (*df.collect()[1], "INVALID_TRANSACTION_TYPE")


def test_custom_and_standard_rule_reasons_are_sorted_alphabetically(spark):
    rules = [*STANDARD_RULES, Rule("ABSURD_LABEL", "isfraud NOT IN (0, 1)")]
    assert evaluate(
        spark, validation_reason(rules), [{"isfraud": 2, "amount": 0.0}]
    ) == ["ABSURD_LABEL,INVALID_AMOUNT"]


def test_transaction_id_hashes_non_null_key_columns(spark):
    cases = {
        "1||PAYMENT||100.0||C1||M1": {},
        "1||PAYMENT||1.25E7||C1||M1": {"amount": 12_500_000.0},
        "1||1.0E-4||Ｃ1||M1": {"amount": 0.0001, "type": None, "nameorig": "Ｃ1"},
        "": dict.fromkeys(["step", "type", "amount", "nameorig", "namedest"]),
    }
    expected = [hashlib.sha256(text.encode()).hexdigest() for text in cases]
    assert evaluate(spark, transaction_id(), cases.values()) == expected


def test_risk_score(spark):
    all_signals = {
        "isfraud": 1,
        "isflaggedfraud": 1,
        "amount": 200_000.01,
        "newbalanceorig": 0.0,
    }
    cases = [
        ({}, 0),
        ({**all_signals, "transaction_type": "CASH_OUT"}, 15),
        ({"amount": 200_000.0}, 0),
        ({"amount": math.nan}, 2),
        ({"oldbalanceorg": 0.0, "newbalanceorig": 0.0}, 2),
        ({"amount": None, "newbalanceorig": None, "transaction_type": None}, 0),
        ({"isfraud": 2}, 10),
        ({**all_signals, "isflaggedfraud": None}, None),
        ({"isfraud": INT_MAX}, None),
    ]
    scored_df = with_risk_features(
        make_silver_df(spark, [silver_row("", **overrides) for overrides, _ in cases])
    )
    assert [row.risk_score for row in scored_df.collect()] == [
        score for _, score in cases
    ]


def test_balance_diffs_are_positive_for_sender_debit_and_receiver_credit(spark):
    df = make_silver_df(
        spark, [silver_row("a", oldbalancedest=10.0, newbalancedest=110.0)]
    )
    assert values(
        with_risk_features(df), "sender_balance_diff", "receiver_balance_diff"
    ) == [(100.0, 100.0)]


def test_steps_map_to_dates_and_hours_including_non_positive_steps(spark):
    steps = [{"step": step} for step in (0, 1, 24, 25)]
    expected_dates = [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 1, 1),
        date(2024, 1, 2),
    ]
    assert evaluate(spark, clock.event_date(), steps) == expected_dates
    assert evaluate(spark, clock.hour_of_day(), [*steps, {"step": -INT_MAX - 1}]) == [
        23,
        0,
        23,
        0,
        (-(2**31) - 1) % 24,
    ]


def test_cents_round_the_decimal_value_half_up(spark):
    rng = Random(3)
    amounts = [1.005, -1.005, 0.004, 2.675, 1e15 + 0.125]
    amounts += [
        round(rng.uniform(0, 10 ** rng.randrange(15)), rng.choice([2, 3]))
        for _ in range(2000)
    ]
    expected = [
        int((Decimal(repr(amount)) * 100).quantize(1, ROUND_HALF_UP))
        for amount in amounts
    ]
    assert (
        evaluate(
            spark,
            money.cents(F.col("amount")),
            [{"amount": amount} for amount in amounts],
        )
        == expected
    )
    null_or_non_finite_cases = [
        {"amount": amount} for amount in (None, math.nan, math.inf)
    ]
    assert (
        evaluate(spark, money.cents(F.col("amount")), null_or_non_finite_cases)
        == [None] * 3
    )
    with pytest.raises(PySparkException, match="Too large to count in cents"):
        evaluate(spark, money.cents(F.col("amount")), [{"amount": 1e300}])


def test_rounded_aggregates_are_exact_and_propagate_nan(spark):
    amount = F.col("amount")
    total_and_mean = F.array(money.rounded_total(amount), money.rounded_mean(amount))
    assert evaluate(
        spark, total_and_mean, [{"amount": 1.0}, {"amount": 1.01}, {"amount": None}]
    ) == [[2.01, 1.01]]
    assert evaluate(spark, total_and_mean, [{"amount": -1.0}, {"amount": -1.01}]) == [
        [-2.01, -1.01]
    ]
    assert evaluate(
        spark, total_and_mean, [{"amount": 0.004}, {"amount": 1.0}, {"amount": 0.001}]
    ) == [[1.01, 0.34]]
    assert evaluate(spark, total_and_mean, [{"amount": None}]) == [[None, None]]
    assert all(
        map(
            math.isnan,
            evaluate(spark, total_and_mean, [{"amount": 1.0}, {"amount": math.nan}])[0],
        )
    )


def test_ratio_just_below_half_cent_rounds_down_with_large_denominator(spark):
    denominator = F.lit(10**12)
    ratios = F.array(
        *(
            money.rounded_ratio(F.lit(numerator), denominator)
            for numerator in (5 * 10**9 - 1, 5 * 10**9)
        )
    )
    assert evaluate(spark, ratios, [{}]) == [[0.0, 0.01]]
