"""Recovery simulations: inject failures at critical points, rerun the stages and report the resulting table state.

Each simulation writes to the lake passed in, so use a scratch lake.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.money import total
from paystrata.operators.gate import FAIL, PASS
from paystrata.plans.bronze import BronzeWriteError, run_bronze
from paystrata.plans.chain import run_pipeline
from paystrata.plans.lake import Lake
from paystrata.plans.runlog import Stopped, read_watermark, stop_after
from paystrata.plans.silver import run_silver
from paystrata.schemas import BRONZE, SUCCESS
from paystrata.sources import files
from paystrata.sources.scratch import unique_name


def simulate_bronze_restart(lake: Lake) -> DataFrame:
    """Interrupt a load after the append but before any file is marked as loaded, then rerun it to completion twice.

    Returns one row per file in Bronze with its tracker state, row and distinct id counts, and the number of rows added
    by the last run. Recovery succeeded if `bronze_rows` equals `row_count` and `last_run_rows` is 0.
    """
    with suppress(Stopped):
        run_bronze(lake, progress=stop_after("bronze"))
    run_bronze(lake)
    counts_before_last_run = (
        lake.bronze.read().groupBy("source_file").agg(F.count("*").alias("rows_before"))
    )
    run_bronze(lake)

    tracker = lake.tracker.read().select(
        F.col("file_path").alias("source_file"), "status", "row_count"
    )
    bronze_counts = (
        lake.bronze.read()
        .groupBy("source_file")
        .agg(
            F.count_distinct("transaction_id").alias("distinct_ids"),
            F.count("*").alias("bronze_rows"),
        )
    )
    return (
        tracker.join(bronze_counts, "source_file", "right")
        .join(counts_before_last_run, "source_file", "left")
        .withColumn("last_run_rows", F.col("bronze_rows") - F.zeroifnull("rows_before"))
        .drop("rows_before")
    )


def simulate_bronze_outage(lake: Lake) -> DataFrame:
    """Attempt to load new files while Bronze is unwritable, then retry once it is writable.

    Returns one row per attempt and file with the resulting tracker state, the Bronze row count, and whether the run
    failed. The outage is simulated by placing the Bronze path under a regular file.
    """
    spark, settings = lake.spark, lake.settings
    blocking_file = f"{settings.root}/{unique_name('outage')}"
    files.write_text(spark, blocking_file, "")
    unwritable_lake = Lake(
        spark,
        replace(
            settings, paths={**settings.paths, "bronze": f"{blocking_file}/bronze"}
        ),
    )
    pending_files = lake.landing.new_files(
        lake.landing.list_files(spark), lake.tracker.read()
    ).select("file_path")

    results = []
    for attempt_number, target_lake in enumerate((unwritable_lake, lake), start=1):
        report = None
        with suppress(BronzeWriteError):
            report = run_bronze(target_lake)
        bronze_counts = (
            lake.bronze.read().groupBy(F.col("source_file").alias("file_path")).count()
        )
        outcomes = pending_files.join(lake.tracker.read(), "file_path").join(
            bronze_counts, "file_path", "left"
        )
        metric_columns = (
            "row_count",
            F.zeroifnull("count").alias("bronze_rows"),
            F.lit(report is None).alias("run_failed"),
        )
        results.append(
            outcomes.select(
                F.lit(attempt_number).alias("attempt"),
                "file_path",
                "status",
                *metric_columns,
            )
        )
    return reduce(DataFrame.union, results)


def simulate_silver_restart(lake: Lake) -> DataFrame:
    """Interrupt Silver after the merge but before the watermark advances, then rerun it.

    Returns one row per day in Silver or quarantine. Recovery succeeded if the Silver metrics match those of an
    uninterrupted run and `stored_quarantined` equals `distinct_quarantined`.
    """
    with suppress(Stopped):
        run_silver(lake, progress=stop_after("silver"))
    run_silver(lake)

    silver_totals = (
        lake.silver.read()
        .groupBy("ingestion_date")
        .agg(
            F.count("*").alias("silver_rows"),
            total(F.col("amount")).alias("silver_amount"),
        )
    )
    occurrence_counts = lake.quarantine.read().groupBy(*BRONZE.names).count()
    quarantine_counts = occurrence_counts.groupBy("ingestion_date").agg(
        F.count("*").alias("distinct_quarantined"),
        F.sum("count").alias("stored_quarantined"),
    )
    daily_metrics = silver_totals.join(quarantine_counts, "ingestion_date", "full")
    metric_columns = {
        name: F.zeroifnull(name)
        for name in daily_metrics.columns
        if name != "ingestion_date"
    }
    watermark = F.lit(read_watermark(lake.silver_watermark)).cast("timestamp")
    return daily_metrics.withColumns({**metric_columns, "watermark_after": watermark})


def simulate_gate_resume(lake: Lake, thresholds: Sequence[float]) -> DataFrame:
    """Run Silver once, then for each threshold run the quality gate and, if it passes, Gold.

    Returns one row per attempt with the gate verdict and the resulting table row counts.
    """
    run_silver(lake)
    results = []
    for attempt_number, threshold in enumerate(thresholds, start=1):
        resumed_lake = Lake(
            lake.spark, replace(lake.settings, failure_threshold=threshold)
        )
        gate_report, _ = run_pipeline(resumed_lake, first="gate")
        result = _table_sizes(resumed_lake).select(
            F.lit(attempt_number).alias("attempt"),
            F.lit(float(threshold)).alias("threshold"),
            F.lit(gate_report.failure_rate).cast("double").alias("failure_rate"),
            F.lit(PASS if gate_report.status == SUCCESS else FAIL).alias("verdict"),
            "*",
        )
        results.append(result)
    return reduce(DataFrame.union, results)


def _table_sizes(lake: Lake) -> DataFrame:
    count_dfs = [
        lake.quarantine.read().select(F.lit(1).alias("quarantined_rows")),
        lake.silver.read().select(F.lit(1).alias("silver_rows")),
        lake.gold.read().select(
            F.lit(1).alias("gold_days"),
            F.col("total_transactions").alias("gold_transactions"),
        ),
    ]
    counts = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs)
    return counts.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in counts.columns)
    )
