from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paystrata.operators import upsert as upsert_module
from paystrata.operators.upsert import AmbiguousMatchError, prepare_merge, upsert
from paystrata.schemas import BRONZE
from paystrata.sources import files
from paystrata.sources.table import MicroBatch, SchemaMismatchError, Table, is_clustered
from tests.builders import make_bronze_df, bronze_row, day, values

KEY = ["transaction_id"]


@pytest.fixture
def table(spark, tmp_path):
    bronze_table = Table(
        spark, str(tmp_path / "odd [name] 100%"), BRONZE, "ingestion_date"
    )
    bronze_table.append(
        make_bronze_df(
            spark, [bronze_row("a", 1), bronze_row("b", 2), bronze_row("c", 3)]
        )
    )
    return bronze_table


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = Table(spark, str(tmp_path / "missing"), BRONZE)
    assert not missing_table.exists()
    assert missing_table.read().schema == BRONZE and missing_table.read().isEmpty()


def test_read_snapshot_is_isolated_from_later_overwrite(spark, table):
    snapshot_df = table.read()
    table.overwrite(make_bronze_df(spark, [bronze_row("z", 1)]), [day(1), day(2)])
    assert values(snapshot_df, "transaction_id") == ["a", "b", "c"]
    assert values(table.read(), "transaction_id") == ["c", "z"]
    assert table.partitions() == [str(day(1)), str(day(3))]


def test_failed_write_leaves_table_unchanged(table):
    failing_expr = F.when(
        F.col("transaction_id") == "c", F.raise_error("no")
    ).otherwise("x")
    failing_df = table.read().withColumn("type", failing_expr)
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert values(table.read(), "type") == ["PAYMENT"] * 3


def test_concurrent_writes_fail_on_later_commit(spark, table, monkeypatch):
    original_publish = files.publish

    def publish_after_concurrent_write(*args):
        monkeypatch.setattr(files, "publish", original_publish)
        table.append(make_bronze_df(spark, [bronze_row("rival")]))
        original_publish(*args)

    monkeypatch.setattr(files, "publish", publish_after_concurrent_write)
    with pytest.raises(FileExistsError):
        table.append(make_bronze_df(spark, [bronze_row("loser")]))
    assert values(table.read(), "transaction_id") == ["a", "b", "c", "rival"]


def test_append_is_idempotent_per_stream_and_batch(spark, table):
    for batch in [MicroBatch("one", 0), MicroBatch("one", 0), MicroBatch("two", 0)]:
        table.append(make_bronze_df(spark, [bronze_row(batch.stream_id)]), batch)
    assert values(table.read([day(1)]), "transaction_id") == ["a", "one", "two"]


def test_append_allows_new_or_missing_columns_but_rejects_type_changes(spark, table):
    df = make_bronze_df(spark, [bronze_row("d")])
    table.append(df.drop("step").withColumn("channel", F.lit("app")))
    assert values(table.read([day(1)]), "transaction_id", "step", "channel") == [
        ("a", 1, None),
        ("d", None, "app"),
    ]
    with pytest.raises(SchemaMismatchError):
        table.append(df.withColumn("step", F.lit("one")))


def test_write_stores_timestamp_statistics_without_changing_session_config(
    spark, table
):
    metadata = pq.read_metadata(next(Path(table.path).rglob("*.parquet")))
    assert (
        metadata.row_group(0)
        .column(BRONZE.names.index("ingestion_timestamp"))
        .statistics.has_min_max
    )
    assert spark.conf.get("spark.sql.parquet.outputTimestampType", None) is None


def test_upsert_applies_source_nulls_and_never_matches_null_keys(spark):
    target_df = make_bronze_df(
        spark, [bronze_row("a"), bronze_row("b"), bronze_row(None)]
    )
    source_df = make_bronze_df(
        spark, [bronze_row(txn_id, amount=None) for txn_id in ("b", "c", None)]
    )
    merged_rows = values(upsert(target_df, source_df, KEY), "transaction_id", "amount")
    assert merged_rows == [
        (None, None),
        (None, 100.0),
        ("a", 100.0),
        ("b", None),
        ("c", None),
    ]


def test_upsert_changes_columns_only_with_schema_evolution(spark):
    target_df = make_bronze_df(spark, [bronze_row("a", step=5)])
    source_df = make_bronze_df(spark, [bronze_row("a"), bronze_row("b")]).withColumn(
        "channel", F.lit("app")
    )
    assert upsert(target_df, source_df, KEY).columns == target_df.columns
    with pytest.raises(SchemaMismatchError, match="step"):
        upsert(target_df, source_df.drop("step"), KEY)
    evolved_df = upsert(target_df, source_df.drop("step"), KEY, evolve=True)
    assert values(evolved_df, "transaction_id", "step", "channel") == [
        ("a", 5, "app"),
        ("b", None, "app"),
    ]


def test_merge_moves_row_and_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read([day(3)]).inputFiles()
    merge = prepare_merge(table, make_bronze_df(spark, [bronze_row("a", 2)]), KEY)
    assert sorted(merge.partitions) == [str(day(1)), str(day(2))]
    merge.commit()
    assert values(table.read(), "transaction_id", "ingestion_date") == [
        ("a", day(2)),
        ("b", day(2)),
        ("c", day(3)),
    ]
    assert table.partitions() == [str(day(2)), str(day(3))]
    assert table.read([day(3)]).inputFiles() == unaffected_files


def test_self_merge_leaves_rows_unchanged(table):
    original_rows = values(table.read(), *BRONZE.names)
    prepare_merge(table, table.read(), KEY).commit()
    assert values(table.read(), *BRONZE.names) == original_rows


def test_merge_rejects_ambiguous_match_even_for_exact_duplicates(spark, table):
    with pytest.raises(AmbiguousMatchError):
        prepare_merge(
            table, make_bronze_df(spark, [bronze_row("a", 9)] * 2), KEY
        ).commit()
    assert values(table.read(), "ingestion_date") == [day(1), day(2), day(3)]


def test_insert_only_merge_keeps_existing_files_and_is_invisible_until_commit(
    spark, table
):
    existing_files = set(table.read().inputFiles())
    merge = prepare_merge(table, make_bronze_df(spark, [bronze_row("d", 1)]), KEY)
    assert values(table.read(), "transaction_id") == ["a", "b", "c"]
    merge.commit()
    assert values(table.read([day(1)]), "transaction_id") == ["a", "d"]
    assert existing_files < set(table.read().inputFiles())


@pytest.mark.parametrize("limit", [0, upsert_module.MAX_BROADCAST_BYTES])
def test_matched_keys_are_broadcast_only_within_size_limit(
    spark, table, monkeypatch, limit
):
    broadcast_calls = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(upsert_module, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_calls.append(df) or original_broadcast(df)
    )
    table.append(make_bronze_df(spark, [bronze_row("neighbour", 1)]))
    prepare_merge(
        table, make_bronze_df(spark, [bronze_row("a", 1, step=7)]), KEY
    ).commit()
    assert values(table.read([day(1)]), "transaction_id", "step") == [
        ("a", 7),
        ("neighbour", 1),
    ]
    assert len(broadcast_calls) == (1 if limit else 0)


def test_conditional_merge_keeps_target_rows_with_equal_or_higher_precedence(
    spark, table
):
    rows = [
        bronze_row("a", 9, step=0),
        bronze_row("b", 9, step=1),
        bronze_row("c", 9, step=2),
        bronze_row("d", 9),
    ]
    source_df = make_bronze_df(spark, rows).withColumn("channel", F.lit("app"))
    prepare_merge(
        table, source_df, KEY, evolve=True, only_if_greater=F.col("step")
    ).commit()
    assert values(table.read(), "transaction_id", "ingestion_date", "channel") == [
        ("a", day(1), None),
        ("b", day(2), None),
        ("c", day(9), "app"),
        ("d", day(9), "app"),
    ]


def test_merge_fails_if_table_changes_between_prepare_and_commit(spark, table):
    merge = prepare_merge(table, make_bronze_df(spark, [bronze_row("d", 1)]), KEY)
    table.append(make_bronze_df(spark, [bronze_row("d", 2)]))
    with pytest.raises(FileExistsError):
        merge.commit()
    assert values(table.read().where("transaction_id = 'd'"), "ingestion_date") == [
        day(2)
    ]


def test_rows_count_as_clustered_only_if_each_task_spans_few_partitions(spark):
    num_tasks = max(spark.sparkContext.defaultParallelism, 4)
    df = spark.range(num_tasks * 1_000, numPartitions=num_tasks)
    assert is_clustered(df.withColumn("day", F.floor(F.col("id") / 100)), "day")
    assert not is_clustered(df.withColumn("day", F.col("id") % 60), "day")


@pytest.mark.parametrize(
    "steps", [[-1, 0, 167, 168, 9_000, 2**31 - 1, -(2**31)], range(0, 30_000, 200), []]
)
def test_pruning_by_step_finds_every_match(spark, table, steps):
    table.append(
        make_bronze_df(spark, [bronze_row(f"at {step}", step=step) for step in steps])
    )
    source_df = make_bronze_df(
        spark, [bronze_row(f"at {step}", 2, step=step, isfraud=1) for step in steps]
    )
    prepare_merge(table, source_df, KEY, prune_by="step").commit()
    assert values(table.read(), "isfraud") == [0, 0, 0] + [1] * len(steps)


def test_pruning_by_step_skips_other_weeks(spark, table):
    source_df = make_bronze_df(spark, [bronze_row("a", 9, step=5_000)])
    assert prepare_merge(table, source_df, KEY).partitions == [str(day(1)), str(day(9))]
    assert prepare_merge(table, source_df, KEY, prune_by="step").partitions == [
        str(day(9))
    ]
