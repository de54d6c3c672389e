"""Property-based tests comparing the general-purpose operators with brute-force implementations."""

from __future__ import annotations

from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from paystrata.operators.dedupe import deduplicate_by_id
from paystrata.operators.joins import range_join_hourly
from paystrata.operators.running import with_prior_aggregates
from paystrata.schemas import INT, LONG, TEXT, TIMESTAMP, make_schema
from paystrata.sources.records import from_records
from tests.builders import load_time, values

deterministic_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)
keys = st.sampled_from(["a", "A"])
keyed_steps = st.tuples(keys, st.integers(-30, 30))


def make_dataframe(spark, rows, **column_types):
    return from_records(
        spark,
        [dict(zip(column_types, row)) for row in rows],
        make_schema(**column_types),
    )


@deterministic_settings
@given(
    st.lists(keyed_steps, min_size=20),
    st.sets(keyed_steps, min_size=20),
    st.integers(-9, 9),
    st.integers(0, 9),
)
def test_range_join_returns_each_matching_pair_once(
    spark, left_rows, right_rows, lower_bound, width
):
    left_df = make_dataframe(spark, left_rows, key=TEXT, step=INT)
    right_df = make_dataframe(spark, right_rows, key=TEXT, hour=INT)
    joined_df = range_join_hourly(
        left_df, right_df, ["key"], "step", "hour", lower_bound, lower_bound + width
    )
    pairs = [
        (key, step, hour)
        for key, step in left_rows
        for right_key, hour in right_rows
        if key == right_key
    ]
    expected = [
        (key, step, hour)
        for key, step, hour in pairs
        if lower_bound <= step - hour <= lower_bound + width
    ]
    assert values(joined_df, "key", "step", "hour") == sorted(expected)


@deterministic_settings
@given(st.dictionaries(keyed_steps, st.none() | st.integers(-9, 9), min_size=10))
def test_prior_aggregates_accumulate_across_days(spark, events):
    rows = sorted(
        (key, load_time(0) + timedelta(hours=5 * step), value)
        for (key, step), value in events.items()
    )
    actual_df = with_prior_aggregates(
        make_dataframe(spark, rows, key=TEXT, time=TIMESTAMP, value=LONG),
        ["key"],
        "time",
        {"sum": "value"},
        {"max": "value"},
    )
    expected = []
    for key, time, _ in rows:
        prior_values = [
            value
            for other_key, other_time, value in rows
            if other_key == key and other_time < time and value is not None
        ]
        expected.append((sum(prior_values), max(prior_values, default=None)))
    assert [
        row[2:] for row in values(actual_df, "key", "time", "sum", "max")
    ] == expected


@deterministic_settings
@given(
    st.lists(
        st.tuples(
            keys,
            st.none() | st.sampled_from(["", "Z", "a", "Ｃ", "😀"]),
            st.integers(1, 2),
        ),
        min_size=4,
    )
)
def test_deduplicate_keeps_latest_then_greatest_row_regardless_of_partitioning(
    spark, rows
):
    duplicates_df = make_dataframe(
        spark, rows, transaction_id=TEXT, text=TEXT, load=INT
    ).repartition(3)
    sorted_rows = sorted(rows, key=lambda row: (row[2], row[1] is not None, row[1]))
    expected_by_id = {row[0]: row for row in sorted_rows}
    assert values(
        deduplicate_by_id(duplicates_df, ["load"]), *duplicates_df.columns
    ) == sorted(expected_by_id.values())
