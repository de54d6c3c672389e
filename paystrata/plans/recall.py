"""Roll back bad loads from every layer. Silver is written before the quality gate runs, so it may contain them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.clock import ingestion_date_in
from paystrata.operators.joins import skew_safe_join
from paystrata.operators.summary import daily_summary
from paystrata.operators.validation import to_silver, get_latest_valid_rows
from paystrata.plans.gold import replace_days
from paystrata.plans.lake import Lake
from paystrata.plans.runlog import (
    AuditEvent,
    ProgressCallback,
    audited_run,
    next_timestamp_after,
    log_progress,
    now,
    read_watermark,
    record_audit,
)
from paystrata.schemas import SUCCESS
from paystrata.sources.scratch import materialize
from paystrata.sources.table import TableTransaction, Table

LOAD_KEYS = ["source_file", "ingestion_timestamp"]


def roll_back_loads(
    lake: Lake, loads: DataFrame, progress: ProgressCallback = log_progress
) -> None:
    """Take the loads, pairs of `source_file` and `ingestion_timestamp`, out of Bronze, quarantine, Silver and Gold.

    A payment that a recalled row overwrote, or barred by being invalid, comes back from the remaining Bronze rows under
    its own date. One that Bronze no longer has leaves Silver. Gold's affected days are summarised anew from all that
    Silver then holds. Bronze is written last, so a recall that stops is finished by repeating it, and one that has
    finished changes nothing when repeated.
    """
    with audited_run(lake, "recall") as run_id:
        loads = materialize(loads.select(*LOAD_KEYS).distinct(), "loads")
        archive_path = lake.settings.bronze_archive
        if (
            archive_path
            and not _filter_to_loads(
                lake.spark.read.parquet(archive_path), loads
            ).isEmpty()
        ):
            raise ValueError(
                f"Loads in the archive {archive_path} cannot be recalled: it is only read"
            )
        rollback_rows = _filter_to_loads(lake.bronze.read(), loads)
        row_counts = dict(rollback_rows.groupBy("ingestion_date").count().collect())
        if not (days := sorted(row_counts)):
            return

        affected_ids = materialize(
            rollback_rows.select("transaction_id").distinct(), "recalled"
        )
        remaining = skew_safe_join(
            _exclude_loads(lake.bronze_rows(), loads),
            affected_ids,
            "transaction_id",
            "left_semi",
        )
        to_restore = get_latest_valid_rows(
            remaining, lake.settings.rules, lake.settings.precedence
        )
        to_restore = to_restore.join(
            _exclude_loads(lake.quarantine.read(), loads), "transaction_id", "left_anti"
        )
        to_restore = materialize(to_restore, "returning")
        _repair_silver(lake, loads, days, to_restore)
        progress("silver")

        if lake.gold.exists():
            affected_days = sorted(
                {
                    *days,
                    *(
                        day
                        for (day,) in to_restore.select("ingestion_date")
                        .distinct()
                        .collect()
                    ),
                }
            )
            summary = daily_summary(
                lake.silver.read().where(ingestion_date_in(affected_days)), F.lit(now())
            )
            replace_days(lake.gold, summary, affected_days)
        if lake.quarantine.exists():
            _delete_loads(lake.quarantine, loads, None)
        _delete_loads(lake.bronze, loads, days)
        record_audit(
            lake, [AuditEvent(run_id, "recall", SUCCESS, sum(row_counts.values()))]
        )


def roll_back_and_report(lake: Lake, loads: DataFrame) -> DataFrame:
    """Run `roll_back_loads` and return the changes and resulting Gold totals for each day originally in Bronze.

    Payments count as removed if their id was deleted from Silver, restored if an older version replaced a rolled-back
    one, and released if they were blocked only by invalid rows that were rolled back.
    """
    loads = materialize(
        loads.select(*LOAD_KEYS).distinct().withColumn("is_recalled", F.lit(True)),
        "loads",
    )
    bronze, old_silver = (
        df.join(loads, LOAD_KEYS, "left")
        for df in (lake.bronze_rows(), lake.silver.read())
    )
    roll_back_loads(lake, loads)

    old_silver = old_silver.select(
        "transaction_id", F.col("ingestion_date").alias("former_date"), "is_recalled"
    )
    payments = old_silver.join(
        lake.silver.read().select("transaction_id", "ingestion_date"),
        "transaction_id",
        "full",
    )
    change_counts = payments.groupBy(
        F.coalesce("ingestion_date", "former_date").alias("day")
    ).agg(
        F.count_if(F.col("ingestion_date").isNull()).alias("removed_payments"),
        F.count_if(F.col("ingestion_date").isNotNull() & F.col("is_recalled")).alias(
            "restored_payments"
        ),
        F.count_if(F.col("former_date").isNull()).alias("released_payments"),
    )
    quarantine_counts = (
        lake.quarantine.read()
        .groupBy("ingestion_date")
        .agg(F.count("*").alias("quarantined_rows"))
    )
    gold = lake.gold.read().select(
        "ingestion_date",
        "total_transactions",
        "total_frauds",
        "total_transaction_value",
    )
    return (
        bronze.groupBy("ingestion_date")
        .agg(F.count("is_recalled").alias("recalled_rows"))
        .join(quarantine_counts, "ingestion_date", "left")
        .join(
            change_counts.withColumnRenamed("day", "ingestion_date"),
            "ingestion_date",
            "left",
        )
        .fillna(0)
        .join(gold, "ingestion_date", "left")
    )


def _repair_silver(
    lake: Lake, loads: DataFrame, days: list[date], to_restore: DataFrame
) -> None:
    if not lake.silver.exists():
        return
    txn = TableTransaction(lake.silver)
    missing = to_restore.join(
        _exclude_loads(lake.silver.read(), loads), "transaction_id", "left_anti"
    )
    txn.drop(days)
    txn.add(_exclude_loads(lake.silver.read(days), loads), clustered=True)
    txn.add(
        to_silver(
            missing, F.lit(next_timestamp_after(read_watermark(lake.gold_watermark)))
        )
    )
    txn.commit()


def _delete_loads(table: Table, loads: DataFrame, days: list[date] | None) -> None:
    table.overwrite(_exclude_loads(table.read(days), loads), days)


def _filter_to_loads(df: DataFrame, loads: DataFrame) -> DataFrame:
    return df.join(loads, LOAD_KEYS, "left_semi")


def _exclude_loads(df: DataFrame, loads: DataFrame) -> DataFrame:
    return df.join(loads, LOAD_KEYS, "left_anti").select(*df.columns)
