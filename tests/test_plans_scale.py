"""Tests for physical plan properties that determine whether jobs scale to large, skewed data."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from paystrata.operators.joins import skew_safe_join
from paystrata.operators.validation import get_latest_valid_rows
from paystrata.registry import named_queries
from paystrata.session import scoped_settings
from paystrata.sources.datasets import read_bronze
from paystrata.sources.scratch import materialize, shared_folder
from paystrata.streaming.job import StreamJob
from paystrata.streaming.replay import replay

QUERIES = named_queries()


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", columns))
        for columns in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_skew_safe_join_splits_skewed_key_when_joining_own_aggregate(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    with scoped_settings(spark, settings):
        id_col = F.col("id")
        skewed_df = spark.range(60_000, numPartitions=4).select(
            F.when(id_col % 3 == 0, -1).otherwise(id_col).alias("key"),
            F.sha1(id_col.cast("string")),
        )
        joined_df = skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_senders_analysis", {"sender_id", "amount"}),
        ("fraud_trend_analysis", {"ingestion_date", "isfraud", "amount"}),
        ("dashboard_fraud_split", {"ingestion_date", "isfraud"}),
        ("dashboard_day_options", {"ingestion_date"}),
        ("approx_heavy_receivers", {"namedest"}),
        ("approx_amount_quantiles", {"transaction_type", "amount"}),
    ],
)
def test_reports_use_single_scan_with_column_pruning(spark, sample_dir, name, columns):
    assert get_scanned_columns(get_query_plan(QUERIES[name](spark, sample_dir))) == [
        columns
    ]


def test_watermark_filter_is_pushed_down(spark, sample_dir):
    plan = get_query_plan(QUERIES["merge_change_feed"](spark, sample_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ingestion_timestamp", plan)


def test_each_csv_line_is_parsed_once(spark, sample_dir):
    assert (
        get_query_plan(QUERIES["csv_typed_scan"](spark, sample_dir)).count("from_csv")
        == 1
    )


def test_review_queue_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 20, Partial",
        get_query_plan(QUERIES["daily_review_queue"](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    sorted(name for name, query in QUERIES.items() if ".fraud." in query.__module__),
)
def test_detectors_use_only_equi_joins_and_no_python_udfs(spark, sample_dir, name):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python|collect_list|collect_set", plan
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with scoped_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with scoped_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3 and all(
        str(tmp_path) in file for file in materialized_df.inputFiles()
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_high_risk_transactions_are_rebalanced_before_sort_sampling(spark, sample_dir):
    assert "REBALANCE" in get_query_plan(
        QUERIES["high_risk_transactions"](spark, sample_dir)
    )


def test_invalid_id_filter_and_deduplication_share_one_shuffle(spark, sample_dir):
    plan = get_query_plan(get_latest_valid_rows(read_bronze(spark, sample_dir)))
    assert plan.count("hashpartitioning") == 1 and "partial_max" in plan


def test_micro_batches_use_aqe_for_skew_handling(spark, sample_dir, tmp_path):
    plans = []

    class PlanCaptureJob(StreamJob):
        def commit(self, batch_df, batch):
            plans.append(get_query_plan(batch_df.groupBy("namedest").count()))

        def result(self):
            return spark.range(0)

    replay(
        PlanCaptureJob(spark, str(tmp_path)),
        read_bronze(spark, sample_dir),
        instalments=1,
    )
    assert len(plans) == 1 and "AdaptiveSparkPlan" in plans[0]
