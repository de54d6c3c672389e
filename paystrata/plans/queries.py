"""Trial runs of the stages over a data directory. Each uses its own scratch lake and returns the stored result."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.functions.risk import with_risk_features
from paystrata.operators.gate import DEFAULT_THRESHOLD, FAIL, evaluate_file_loads
from paystrata.operators.increments import GOLD_INCREMENTAL_READER
from paystrata.operators.sieve import key_digest, split_by_bloom_filter
from paystrata.operators.validators import conflicting_copies, label_conflicts
from paystrata.plans.adoption import (
    adopt_bronze,
    adopt_silver,
    adopt_silver_watermark,
    create_scratch_lake,
)
from paystrata.plans.chain import run_pipeline
from paystrata.plans.drills import simulate_gate_resume, simulate_silver_restart
from paystrata.plans.gold import run_gold
from paystrata.plans.lake import BRONZE_TABLE, GOLD_TABLE, SILVER_TABLE, Lake
from paystrata.plans.recall import roll_back_and_report
from paystrata.plans.runlog import record_load_metrics, run_history
from paystrata.plans.silver import merge_corrections, quarantine, run_silver
from paystrata.settings import GoldScope
from paystrata.sources.datasets import (
    dataset_path,
    read_bronze,
    read_dataset,
    read_silver,
)
from paystrata.sources.files import escape_glob
from paystrata.sources.scratch import materialize, unique_name
from paystrata.sources.table import is_clustered


def bronze_append_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a batch with added and missing columns to Bronze and return the old and new rows as one table."""
    bronze = create_scratch_lake(spark).bronze
    for batch_df in (
        read_bronze(spark, data_dir),
        read_dataset(spark, data_dir, "bronze_resends"),
    ):
        bronze.append(batch_df, clustered=is_clustered(batch_df, "ingestion_date"))
    return bronze.read()


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all of Bronze and return the quarantine table: distinct invalid rows with all their failure reasons."""
    lake = create_scratch_lake(spark)
    quarantine(lake, read_bronze(spark, data_dir))
    return lake.quarantine.read()


def batch_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics and quality gate result of each Bronze load, and append the metrics to the metrics table."""
    load_metrics = materialize(
        evaluate_file_loads(read_bronze(spark, data_dir)), "loads"
    )
    record_load_metrics(create_scratch_lake(spark), load_metrics)
    return load_metrics


def silver_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver after an initial full load from Bronze."""
    lake = _lake_with_bronze(spark, data_dir)
    run_silver(lake)
    return lake.silver.read().drop("silver_processing_timestamp")


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the Bronze backlog and return Silver with each row's merge action: UPDATE, INSERT or KEEP."""
    lake = _lake_with_backlog(spark, data_dir)
    report = run_silver(lake)
    silver = lake.silver.read()
    updated = silver.limit(0) if report.updated is None else report.updated
    update_actions = updated.select(
        "transaction_id", F.lit("UPDATE").alias("merge_action")
    )
    is_merged = F.col("silver_processing_timestamp").eqNullSafe(report.processed_at)
    merged = (
        silver.where(is_merged)
        .join(update_actions, "transaction_id", "left")
        .fillna({"merge_action": "INSERT"})
    )
    unchanged = silver.where(~is_merged).withColumn("merge_action", F.lit("KEEP"))
    return merged.unionByName(unchanged).drop("silver_processing_timestamp")


def silver_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a recovery: stop Silver before its watermark advances, rerun it and return daily counts."""
    return simulate_silver_restart(_lake_with_backlog(spark, data_dir))


def silver_merge_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver after merging corrections that add columns through schema evolution."""
    lake = create_scratch_lake(spark)
    adopt_silver(lake, data_dir)
    merge_corrections(lake, read_dataset(spark, data_dir, "bronze_resends"))
    return lake.silver.read().drop("silver_processing_timestamp")


def silver_table_validators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Silver with duplicate and label conflict checks; return quarantine with each id's Silver ingestion time."""
    validators = conflicting_copies, partial(
        label_conflicts, accepted=read_silver(spark, data_dir)
    )
    lake = _lake_with_backlog(spark, data_dir, validators=validators)
    run_silver(lake)
    join_keys = ["transaction_id"]
    quarantined = lake.quarantine.read()
    silver = lake.silver.read().select(
        *join_keys, F.col("ingestion_timestamp").alias("silver_ingestion_timestamp")
    )
    return quarantined.join(
        split_by_bloom_filter(
            silver, join_keys, quarantined.select(key_digest(join_keys))
        ).candidates,
        join_keys,
        "left",
    )


def gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold after an initial full load from Silver."""
    lake = create_scratch_lake(spark)
    run_gold(lake, with_risk_features(read_silver(spark, data_dir)))
    return lake.gold.read().drop("gold_processed_timestamp")


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold after two runs split at the exported watermark, each aggregating only its own increment."""
    lake = create_scratch_lake(spark, gold_scope=GoldScope.INCREMENT)
    silver = with_risk_features(read_silver(spark, data_dir))
    watermark = GOLD_INCREMENTAL_READER.watermark_in(
        read_dataset(spark, data_dir, "layer_watermarks")
    )
    run_gold(lake, silver.where(~GOLD_INCREMENTAL_READER.is_pending(watermark)))
    second_report = run_gold(lake, silver)
    run_number = F.when(
        F.col("gold_processed_timestamp") == second_report.processed_at, 2
    ).otherwise(1)
    return (
        lake.gold.read()
        .withColumn("written_by_run", run_number)
        .drop("gold_processed_timestamp")
    )


def gold_touched_days_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold after a Silver merge, recomputing only the days with added, updated or removed payments."""
    lake = _lake_with_backlog(spark, data_dir)
    run_gold(lake)
    run_silver(lake)
    refresh_report = run_gold(lake)
    is_refreshed = F.col("gold_processed_timestamp").eqNullSafe(
        refresh_report.processed_at
    )
    return (
        lake.gold.read()
        .withColumn("refreshed", is_refreshed)
        .drop("gold_processed_timestamp")
    )


def medallion_gate_stop_resume(
    spark: SparkSession, data_dir: str, strict_threshold: float = 0.01
) -> DataFrame:
    """Report table state after a run with a strict threshold and after resuming at the gate with the default one."""
    return simulate_gate_resume(
        _lake_with_bronze(spark, data_dir), [strict_threshold, DEFAULT_THRESHOLD]
    )


def stage_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit events and metrics from running Silver, the quality gate and Gold over all of Bronze."""
    lake = _lake_with_bronze(spark, data_dir)
    run_pipeline(lake, first="silver")
    return run_history(lake).drop("run_id", "audit_timestamp")


def medallion_load_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back every load that individually fails the quality gate and report the impact per day and layer."""
    lake = create_scratch_lake(spark)
    adopt_bronze(lake, data_dir)
    run_silver(lake)
    run_gold(lake)
    return roll_back_and_report(
        lake, evaluate_file_loads(lake.bronze.read()).where(F.col("verdict") == FAIL)
    )


def catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals of the published layers, queried by name from a new session before and after a run."""
    namespace = unique_name("payments").replace("-", "_")
    lake = create_scratch_lake(spark, namespace=namespace)
    for import_table in (adopt_bronze, adopt_silver, adopt_silver_watermark):
        import_table(lake, data_dir)
    run_gold(lake)
    lake.publish()
    before = _read_published_totals(spark, namespace, f"{lake.settings.root}/before")
    run_silver(lake)
    run_gold(lake)
    after = _read_published_totals(spark, namespace, f"{lake.settings.root}/after")
    return before.select(F.lit(1).alias("phase"), "*").union(
        after.select(F.lit(2), "*")
    )


def _read_published_totals(
    spark: SparkSession, namespace: str, snapshot_dir: str
) -> DataFrame:
    payment_cols = ("isfraud", "amount")
    summary_cols = ("total_frauds", "total_transaction_value")
    statements = [
        f"SELECT '{name}' AS table_name, ingestion_date, count(*) AS row_count, sum({fraud_col}) AS frauds, "
        f"sum({value_col}) AS total_value FROM {namespace}.{name} GROUP BY ingestion_date"
        for name, (fraud_col, value_col) in {
            BRONZE_TABLE: payment_cols,
            SILVER_TABLE: payment_cols,
            GOLD_TABLE: summary_cols,
        }.items()
    ]
    totals = spark.newSession().sql(" UNION ALL ".join(statements))
    totals.write.parquet(snapshot_dir)
    return spark.read.schema(totals.schema).parquet(escape_glob(snapshot_dir))


def _lake_with_bronze(spark: SparkSession, data_dir: str, **settings: object) -> Lake:
    return create_scratch_lake(
        spark, bronze_archive=dataset_path(data_dir, "bronze_payments"), **settings
    )


def _lake_with_backlog(spark: SparkSession, data_dir: str, **settings: object) -> Lake:
    lake = _lake_with_bronze(spark, data_dir, **settings)
    adopt_silver(lake, data_dir)
    adopt_silver_watermark(lake, data_dir)
    return lake
