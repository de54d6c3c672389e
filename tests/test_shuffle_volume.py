"""Tests that a Silver run shuffles only the few payments that must be compared with each other."""

from __future__ import annotations

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from paystrata.operators import sieve, upsert
from paystrata.operators.validators import conflicting_copies, label_conflicts
from paystrata.plans.silver import quarantine
from paystrata.schemas import BRONZE
from paystrata.session import scoped_settings
from paystrata.sources.scratch import materialize, materialize_measured
from paystrata.sources.table import MIN_ROWS_PER_FILE, Table, is_clustered
from tests.builders import make_bronze_df, bronze_row, day, values
from tests.test_plans_scale import get_query_plan

KEY = ["transaction_id"]
FILLER_ROW_COUNT = 1_000
EMPTY_RELATION_PROPAGATION_RULE = (
    "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
)


@pytest.fixture(autouse=True)
def tables_count_as_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        # Keep empty branches in the final plan so that their shuffles are also counted.
        "spark.sql.adaptive.optimizer.excludedRules": EMPTY_RELATION_PROPAGATION_RULE,
    }
    with scoped_settings(spark, settings):
        yield


def add_filler_rows(spark, rows, id_prefix="p", ingestion_day=1):
    """Return a materialized DataFrame of the given rows plus valid synthetic payments with unique IDs."""
    ids_df = spark.range(FILLER_ROW_COUNT).select(
        F.concat(F.lit(id_prefix), "id").alias("transaction_id")
    )
    filler_df = ids_df.crossJoin(
        make_bronze_df(spark, [bronze_row("any", ingestion_day)]).drop(*KEY)
    )
    return materialize(make_bronze_df(spark, rows).unionByName(filler_df), "payments")


def count_shuffled_id_rows(df) -> float:
    """Execute the DataFrame and sum the row counts of shuffle stages that output transaction_id."""
    df.collect()
    plan = get_query_plan(df)
    row_counts = dict(
        re.findall(
            r"ShuffleQueryStage \((\d+)\), Statistics\(.*rowCount=([\d.E+]+)", plan
        )
    )
    stage_ids = re.findall(r"\((\d+)\) ShuffleQueryStage\nOutput.*transaction_id", plan)
    return sum(float(row_counts[stage_id]) for stage_id in stage_ids)


@pytest.mark.parametrize("address_bits", [3, 19])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, address_bits
):
    monkeypatch.setattr(sieve, "_ADDRESS_BITS", address_bits)
    df = spark.range(2_000).select(
        "id", F.nullif(F.col("id") % 1_000, F.lit(0)).alias("key")
    )
    splits = sieve.split_by_bloom_filter(
        df, ["key"], df.where("id < 100").select(sieve.key_digest(["key"]))
    )
    candidate_ids, unmatched_ids = (values(split_df, "id") for split_df in splits)
    assert sorted(candidate_ids + unmatched_ids) == list(range(2_000))
    assert unmatched_ids and {*range(100), *range(1_000, 1_100)} <= set(candidate_ids)


def test_conflicting_copies_shuffles_only_duplicate_rows(spark):
    duplicates = [
        bronze_row("a", isfraud=0),
        bronze_row("a", isfraud=None),
        bronze_row("b"),
        bronze_row("b"),
    ]
    conflicts_df = conflicting_copies(add_filler_rows(spark, duplicates))
    assert 0 < count_shuffled_id_rows(conflicts_df) < 20
    assert values(conflicts_df, *KEY) == ["a", "a"]


def test_label_conflicts_shuffles_only_candidate_rows(spark):
    batch_df = add_filler_rows(
        spark, [bronze_row("a", isfraud=1), bronze_row("b", isfraud=None)]
    )
    conflicts_df = label_conflicts(
        batch_df,
        add_filler_rows(
            spark, [bronze_row("a", isfraud=0), bronze_row("b", isfraud=0)]
        ),
    )
    assert 0 < count_shuffled_id_rows(conflicts_df) < 20
    assert values(conflicts_df, *KEY) == ["a"]


@pytest.mark.parametrize("by_day", [False, True])
def test_quarantine_shuffles_only_duplicate_and_invalid_ids(spark, open_lake, by_day):
    lake = open_lake(
        validators=[
            partial(
                label_conflicts,
                accepted=make_bronze_df(spark, [bronze_row("c", isfraud=1)]),
            )
        ]
    )
    rows = [
        bronze_row("a", 1),
        bronze_row("a", 2),
        bronze_row("b"),
        bronze_row("b", amount=-1.0),
    ]
    rows += [bronze_row("c", isfraud=0), bronze_row("d", amount=0.0)]
    invalid_count, valid_df = quarantine(
        lake, add_filler_rows(spark, rows), by_day=by_day
    )
    assert 0 < count_shuffled_id_rows(valid_df) < 20
    assert (invalid_count, valid_df.count()) == (3, FILLER_ROW_COUNT + 1)
    assert values(valid_df.where("transaction_id < 'p'"), *KEY, "ingestion_date") == [
        ("a", day(2))
    ]


def test_unordered_rows_count_as_clustered_when_files_reach_min_rows(spark):
    num_tasks = max(spark.sparkContext.defaultParallelism, 4)
    num_days = 20
    for rows_per_file, expected in [
        (MIN_ROWS_PER_FILE, True),
        (MIN_ROWS_PER_FILE - 1, False),
    ]:
        df = spark.range(num_tasks * num_days * rows_per_file, numPartitions=num_tasks)
        assert (
            is_clustered(df.withColumn("day", F.col("id") % num_days), "day")
            is expected
        )


def test_large_merge_shuffles_only_keys_with_matching_hashes(
    spark, tmp_path, monkeypatch
):
    shuffle_counts = {}

    def materialize_spy(df, purpose, **measures):
        shuffle_counts[purpose] = count_shuffled_id_rows(df)
        return materialize_measured(df, purpose, **measures)

    monkeypatch.setattr(upsert, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(upsert, "materialize_measured", materialize_spy)
    table = Table(spark, str(tmp_path / "table"), BRONZE, "ingestion_date")
    table.append(add_filler_rows(spark, [bronze_row("a", 1)]))
    merge = upsert.prepare_merge(
        table, add_filler_rows(spark, [bronze_row("a", 2)], "q", 2), KEY
    )
    assert values(merge.matched, *KEY) == ["a"]
    assert 0 < shuffle_counts["merge-matches"] < 20


def test_repeated_large_merge_does_not_shuffle_replaced_partitions_or_unmatched_rows(
    spark, tmp_path, monkeypatch
):
    shuffle_counts = []
    original_add = upsert.PreparedMerge.add

    def add_spy(merge, df, clustered=False, **measures):
        shuffle_counts.append(count_shuffled_id_rows(df))
        return original_add(merge, df, clustered, **measures)

    monkeypatch.setattr(upsert, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(upsert.PreparedMerge, "add", add_spy)
    table = Table(spark, str(tmp_path / "table"), BRONZE, "ingestion_date")
    null_date_rows = [bronze_row(txn_id, ingestion_date=None) for txn_id in ("b", "c")]
    table.append(add_filler_rows(spark, [bronze_row("a", 1), *null_date_rows]))
    source_df = add_filler_rows(spark, [bronze_row("a", 1), bronze_row("b", 2)], "q", 2)
    for _ in range(2):
        upsert.prepare_merge(table, source_df, KEY).commit()
        counts_by_date = dict(table.read().groupBy("ingestion_date").count().collect())
        assert counts_by_date == {
            day(1): FILLER_ROW_COUNT + 1,
            day(2): FILLER_ROW_COUNT + 1,
            None: 1,
        }
    assert 0 < sum(shuffle_counts) < 20
