"""Tests that compare sketch estimates with exact results computed in pandas."""

from __future__ import annotations

from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from paystrata.sketches import queries
from paystrata.sketches.distributions import (
    PERCENT_LEVELS,
    approx_amount_percentiles,
    find_frequent_receivers,
)


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def silver(data_dir):
    return pd.read_parquet(f"{data_dir}/silver_payments.parquet")


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_daily_uniques(spark, data_dir, silver):
    expected = {
        day: (
            len(day_pdf),
            approx_count(day_pdf.sender_id.nunique()),
            approx_count(day_pdf.receiver_id.nunique()),
            approx_count(len(day_pdf.drop_duplicates(["sender_id", "receiver_id"]))),
        )
        for day, day_pdf in silver.groupby("ingestion_date")
    }
    assert {
        row[0]: row[1:]
        for row in queries.approx_daily_uniques(spark, data_dir).collect()
    } == expected


def test_rolling_senders(spark, data_dir, silver):
    def get_window_senders(end_date, days):
        return silver.sender_id[
            silver.ingestion_date.between(end_date - timedelta(days=days - 1), end_date)
        ]

    expected = {
        day: (
            len(get_window_senders(day, 7)),
            *(
                approx_count(get_window_senders(day, days).nunique())
                for days in (7, 30, 10_000)
            ),
        )
        for day in silver.ingestion_date.unique()
    }
    assert {
        row[0]: row[1:]
        for row in queries.approx_rolling_senders(spark, data_dir).collect()
    } == expected


def test_amount_quantiles(spark, data_dir, silver):
    non_null_pdf = silver.dropna(subset="amount").fillna({"transaction_type": "none"})
    estimates = (
        queries.approx_amount_quantiles(spark, data_dir).fillna("none").collect()
    )
    assert len(estimates) == 5 * non_null_pdf.transaction_type.nunique()
    for payment_type, percentile, count, estimate in estimates:
        amounts = non_null_pdf.amount[non_null_pdf.transaction_type == payment_type]
        min_rank = (amounts < estimate).sum() + 1
        max_rank = (amounts <= estimate).sum()
        tolerance = 0.001 * count + 1
        assert count == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def assert_heavy_hitters(actual_rows, counts):
    total = counts.sum()
    estimates = {row.receiver_id: row.approx_rows for row in actual_rows}
    assert (
        set(counts.index[counts >= 0.002 * total])
        <= estimates.keys()
        <= set(counts.index[counts >= 0.001 * total])
    )
    assert all(
        abs(estimate - counts[receiver]) <= 0.001 * total
        for receiver, estimate in estimates.items()
    )
    assert all(row.total_rows == total for row in actual_rows)


def test_heavy_receivers(spark, data_dir):
    counts = pd.read_parquet(
        f"{data_dir}/bronze_payments.parquet"
    ).namedest.value_counts()
    assert_heavy_hitters(
        queries.approx_heavy_receivers(spark, data_dir).collect(), counts
    )


def test_heavy_receivers_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    receiver = (
        F.when(id_col % 500 == 1, "just heavy")
        .when(id_col % 3 == 0, "hot")
        .otherwise(id_col.cast("string"))
    )
    df = spark.range(400_000, numPartitions=7).select(receiver.alias("namedest"))
    assert_heavy_hitters(
        find_frequent_receivers(df).collect(),
        df.toArrow().to_pandas().namedest.value_counts(),
    )


def test_amount_quantiles_when_row_count_exceeds_sketch_capacity(spark):
    count = 2_000_000
    permuted_amount = (F.col("id") * 7_919 % count + 1).cast("double").alias("amount")
    df = spark.range(count, numPartitions=40).select(
        F.lit("PAYMENT").alias("transaction_type"), permuted_amount
    )
    estimates = {
        row.percent_level: row.approx_amount
        for row in approx_amount_percentiles(df).collect()
    }
    assert estimates == {
        level: pytest.approx(count * level / 100, abs=0.001 * count)
        for level in PERCENT_LEVELS
    }
