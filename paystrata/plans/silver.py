"""The Silver stage: validate new Bronze rows, quarantine the invalid ones and merge the rest into Silver."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.identity import transaction_id
from paystrata.operators.increments import SILVER_INCREMENTAL_READER
from paystrata.operators.sieve import (
    key_digest,
    find_duplicate_digests,
    split_by_bloom_filter,
)
from paystrata.operators.upsert import prepare_merge
from paystrata.operators.validation import (
    to_silver,
    get_quarantine_rows,
    get_latest_valid_rows,
)
from paystrata.plans.gate import is_gate_failing
from paystrata.plans.lake import Lake
from paystrata.plans.runlog import (
    AuditEvent,
    ProgressCallback,
    StageReport,
    audited_run,
    next_timestamp_after,
    log_progress,
    read_watermark,
    record_audit,
    record_validation,
    write_watermark,
)
from paystrata.schemas import SUCCESS
from paystrata.sources.feed import published
from paystrata.sources.scratch import materialize_measured
from paystrata.sources.table import MAX_PARTITIONS_PER_TASK, MicroBatch, is_clustered


def run_silver(lake: Lake, progress: ProgressCallback = log_progress) -> StageReport:
    """Process the Bronze rows since the watermark and report the input and valid row counts.

    The watermark advances only after quarantine and Silver are written, and both writes are idempotent, so an
    interrupted run is safe to retry. An empty increment writes nothing. Neither does a run with no new rows while the
    quality gate is failing, because metrics for the last load alone would supersede those of the failed batch.
    """
    with audited_run(lake, "silver") as run_id:
        watermark = read_watermark(lake.silver_watermark)
        pending = lake.silver_increment.locate(lake.bronze_rows(), watermark)
        if pending is None or (pending.newest == watermark and is_gate_failing(lake)):
            return StageReport("silver", SUCCESS, 0, 0)

        has_few_partitions = len(pending.days) <= MAX_PARTITIONS_PER_TASK
        by_day = not has_few_partitions and is_clustered(pending.rows, "ingestion_date")
        invalid_count, accepted = quarantine(
            lake, pending.rows, since=watermark, by_day=by_day
        )
        progress("quarantine")
        processed_at, updated_ids = merge_into_silver(
            lake, accepted, clustered=has_few_partitions or by_day
        )
        progress("silver")

        # Write metrics before the watermark so a failure in between cannot let a bad batch bypass the quality gate.
        record_validation(lake, run_id, pending.row_count, invalid_count)
        write_watermark(lake.silver_watermark, pending.newest)
        valid_count = pending.row_count - invalid_count
        record_audit(lake, [AuditEvent(run_id, "silver", SUCCESS, valid_count)])
        return StageReport(
            "silver",
            SUCCESS,
            pending.row_count,
            valid_count,
            processed_at=processed_at,
            updated=updated_ids,
        )


def merge_corrections(lake: Lake, corrections: DataFrame) -> None:
    """Validate and merge rows from outside Bronze, whose schema may differ, without advancing the watermark."""
    with audited_run(lake, "silver") as run_id:
        invalid_count, accepted = quarantine(lake, corrections)
        merge_into_silver(lake, accepted)
        record_audit(
            lake,
            [
                AuditEvent(
                    run_id, "silver", SUCCESS, corrections.count() - invalid_count
                )
            ],
        )


def quarantine(
    lake: Lake, bronze: DataFrame, since: datetime | None = None, by_day: bool = False
) -> tuple[int, DataFrame]:
    """Quarantine previously unseen invalid rows; return the distinct invalid count and the deduplicated valid rows.

    `since` must be a lower bound on the input's ingestion time, and allows older quarantine files to be skipped.
    `by_day` indicates that the input is clustered by day, and preserves that clustering in the output.
    """
    settings = lake.settings
    already_quarantined = [
        SILVER_INCREMENTAL_READER.of(table.read(), since)
        for table in (lake.quarantine, lake.released)
        if table.exists()
    ]
    quarantine_rows = get_quarantine_rows(bronze, settings.rules, settings.validators)
    invalid_rows, metrics = materialize_measured(
        quarantine_rows, "invalid", count=F.count("*")
    )
    new_invalid_rows = reduce(_exclude_rows, already_quarantined, invalid_rows)
    if metrics["count"] and not (already_quarantined and new_invalid_rows.isEmpty()):
        lake.quarantine.append(new_invalid_rows)

    # Valid rows with a unique id need no deduplication, so only the remaining rows are grouped by id.
    key_cols = ["transaction_id"]
    candidates, unique_rows = split_by_bloom_filter(
        bronze,
        key_cols,
        find_duplicate_digests(bronze, key_cols).union(
            invalid_rows.select(key_digest(key_cols))
        ),
    )
    deduplicated = get_latest_valid_rows(
        candidates, settings.rules, settings.precedence
    )
    if settings.validators:
        deduplicated = deduplicated.join(invalid_rows, key_cols, "left_anti")
    return metrics["count"], unique_rows.unionByName(
        deduplicated.hint("rebalance", "ingestion_date") if by_day else deduplicated
    )


def merge_into_silver(
    lake: Lake,
    accepted: DataFrame,
    only_if_greater: Column | None = None,
    batch: MicroBatch | None = None,
    clustered: bool = False,
) -> tuple[datetime, DataFrame]:
    """Upsert accepted Bronze rows, one per id, and return their processing timestamp and the ids of replaced rows.

    The affected days are recorded for Gold, and newly inserted payments are published to the feed, if one is
    configured. See `prepare_merge` for `only_if_greater` and `clustered`.
    """
    processed_at = next_timestamp_after(read_watermark(lake.gold_watermark))
    if lake.settings.ids_are_hashes:
        accepted = _with_validated_ids(accepted)
    merge = prepare_merge(
        lake.silver,
        to_silver(accepted, F.lit(processed_at)),
        ["transaction_id"],
        evolve=lake.settings.evolve_silver,
        only_if_greater=only_if_greater,
        clustered=clustered,
        prune_by="step" if lake.settings.ids_are_hashes else None,
    )
    if lake.silver.exists():
        # Record the affected days first: after the commit, the former partitions of moved payments are unknown.
        touched_day_records = [
            {
                "ingestion_date": date.fromisoformat(day),
                "silver_processing_timestamp": processed_at,
            }
            for day in merge.partitions
        ]
        lake.touched_days.record(touched_day_records)
    feed = lake.settings.payment_feed
    with published(merge.inserted, feed) if feed else nullcontext():
        merge.commit(batch)
    return processed_at, merge.matched


def _with_validated_ids(rows: DataFrame) -> DataFrame:
    """Fail on any id that is not its payment's hash, since the existing row may be in a week that the merge prunes."""
    actual_id = F.col("transaction_id")
    mismatch_error = F.raise_error(
        F.concat(
            F.lit("ids_are_hashes is set, but this id is not its payment's hash: "),
            actual_id,
        )
    )
    return rows.withColumn(
        "transaction_id",
        F.when(actual_id == transaction_id(), actual_id).otherwise(mismatch_error),
    )


def _exclude_rows(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Return the distinct rows not in `others`, compared on the columns of `rows`. Missing columns count as null."""
    return rows.subtract(
        others.unionByName(rows.limit(0), allowMissingColumns=True).select(
            *rows.columns
        )
    )
