"""The Gold stage: incrementally refresh the daily fraud summary from Silver."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.clock import ingestion_date_in, get_month_partitions
from paystrata.operators.increments import GOLD_INCREMENTAL_READER
from paystrata.operators.summary import daily_summary
from paystrata.plans.lake import Lake
from paystrata.plans.runlog import (
    AuditEvent,
    ProgressCallback,
    StageReport,
    audited_run,
    log_progress,
    now,
    read_watermark,
    record_audit,
    record_metrics,
    write_watermark,
)
from paystrata.schemas import SUCCESS
from paystrata.settings import GoldScope
from paystrata.sources.table import MicroBatch, TableTransaction, Table


def run_gold(
    lake: Lake,
    silver: DataFrame | None = None,
    progress: ProgressCallback = log_progress,
    rebuild: bool = False,
) -> StageReport:
    """Rewrite the days that changed since the watermark and report the payments aggregated and days written.

    `silver` overrides the lake's Silver table when scored payments are stored elsewhere. With `rebuild`, the
    watermark is ignored and every day is recomputed, which repairs stale days.
    """
    with audited_run(lake, "gold") as run_id:
        silver = lake.silver.read() if silver is None else silver
        watermark = None if rebuild else read_watermark(lake.gold_watermark)
        pending = GOLD_INCREMENTAL_READER.locate(silver, watermark)
        if pending is None:
            record_audit(
                lake,
                [
                    AuditEvent(
                        run_id, "gold", SUCCESS, 0, "No Silver rows since the watermark"
                    )
                ],
            )
            return StageReport("gold", SUCCESS, 0, 0)

        days, payments = pending.days, pending.rows
        if rebuild or lake.settings.gold_scope == GoldScope.TOUCHED_DAYS:
            days = sorted({*days, *_days_touched_by_merges(lake, watermark)})
            payments = silver.where(ingestion_date_in(days))
        processed_at = now()
        payment_count, day_count = replace_days(
            lake.gold, daily_summary(payments, F.lit(processed_at)), days
        )
        progress("gold")

        write_watermark(lake.gold_watermark, pending.newest)
        record_metrics(
            lake,
            run_id,
            "gold",
            total_records=payment_count,
            aggregated_records=day_count,
        )
        record_audit(lake, [AuditEvent(run_id, "gold", SUCCESS, day_count)])
        return StageReport(
            "gold", SUCCESS, payment_count, day_count, processed_at=processed_at
        )


def replace_days(
    gold: Table,
    summary: DataFrame,
    days: Sequence[date],
    batch: MicroBatch | None = None,
) -> tuple[int, int]:
    """Upsert the given days and return the payment and day counts in `summary`.

    Only the affected month partitions are rewritten. Any of `days` that is missing from `summary` is deleted.
    """
    months = get_month_partitions(days)
    is_target_day = ingestion_date_in(days)
    txn = TableTransaction(gold)
    merged = gold.read(months).where(~is_target_day).unionByName(summary)
    txn.drop(months)
    metrics = txn.add(
        merged,
        payments=F.sum(F.when(is_target_day, F.col("total_transactions"))),
        days=F.count_if(is_target_day),
    )
    txn.commit(batch)
    return metrics["payments"] or 0, metrics["days"]


def _days_touched_by_merges(lake: Lake, watermark: datetime | None) -> list[date]:
    """Return the days changed by merges since the watermark, including payments' former days no longer in Silver."""
    pending = (
        GOLD_INCREMENTAL_READER.locate(lake.touched_days.read(), watermark)
        if lake.touched_days.exists()
        else None
    )
    return pending.days if pending else []
