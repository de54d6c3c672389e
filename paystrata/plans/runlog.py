"""Run metadata for every stage: reports, watermarks, metrics and audit events."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.increments import get_max_timestamp
from paystrata.plans.lake import Lake
from paystrata.schemas import FAILED, SUCCESS, VALIDATION_METRICS
from paystrata.sources.table import MicroBatch, Table

logger = logging.getLogger(__name__)

TIMESTAMP_RESOLUTION = timedelta(microseconds=1)

# Called with the table name after a stage writes to that table. Raising an exception stops the stage at a safe restart
# point, so the callback can be used to report progress, cancel a run or test recovery.
ProgressCallback = Callable[[str], None]


def log_progress(table: str) -> None:
    """Log the table that was written. This is the default progress callback."""
    logger.info("Wrote %s", table)


class Stopped(Exception):
    """Raised when a stage is stopped intentionally."""


def stop_after(last_table: str) -> ProgressCallback:
    """Return a progress callback that stops the stage after `last_table` is written."""

    def on_progress(table: str) -> None:
        if table == last_table:
            raise Stopped(f"Stopped after writing {table}")

    return on_progress


@dataclass(frozen=True)
class StageReport:
    """The status and record counts of a stage run.

    `processed_at` is the timestamp on the Silver or Gold rows written. `updated` holds the ids of replaced Silver rows.
    """

    stage: str
    status: str
    records_in: int | None = None
    records_out: int | None = None
    failure_rate: float | None = None
    processed_at: datetime | None = None
    updated: DataFrame | None = None


def new_run_id() -> str:
    """Generate the id that links a run's audit event to its metrics or tracker row."""
    return str(uuid.uuid4())


def now() -> datetime:
    """Return the current time as a timezone-aware UTC datetime, independent of the session time zone."""
    return datetime.now(UTC)


def next_timestamp_after(timestamp: datetime | None) -> datetime:
    """Return the current time, advanced past `timestamp` if the clock lags, as rows behind a watermark are skipped."""
    return now() if timestamp is None else max(now(), timestamp + TIMESTAMP_RESOLUTION)


def read_watermark(table: Table) -> datetime | None:
    """Return a layer's last processed timestamp, or None before its first run."""
    return (
        get_max_timestamp(table.read(), "last_processed_timestamp")
        if table.exists()
        else None
    )


def write_watermark(table: Table, timestamp: datetime) -> None:
    """Replace a layer's watermark. Call only after the rows up to `timestamp` are committed."""
    table.record([{"last_processed_timestamp": timestamp}], replace=True)


def record_metrics(
    lake: Lake,
    run_id: str,
    metric_type: str,
    batch: MicroBatch | None = None,
    **metrics: float,
) -> None:
    """Append one row to the metrics table. `metrics` maps column names to values; omitted columns are null."""
    record = {
        "run_id": run_id,
        "metric_type": metric_type,
        "created_timestamp": now(),
        **metrics,
    }
    lake.metrics.record([record], batch)


def record_validation(
    lake: Lake,
    run_id: str,
    total_count: int,
    invalid_count: int,
    batch: MicroBatch | None = None,
) -> None:
    """Append the validation metrics that the quality gate evaluates. `total_count` must be at least 1."""
    logger.info(
        "Run %s found %d of %d rows invalid", run_id, invalid_count, total_count
    )
    counts = {
        "total_records": total_count,
        "valid_records": total_count - invalid_count,
        "invalid_records": invalid_count,
    }
    record_metrics(
        lake,
        run_id,
        "silver",
        batch,
        failure_rate=invalid_count / total_count,
        **counts,
    )


def record_load_metrics(lake: Lake, load_metrics: DataFrame) -> None:
    """Append the output of `evaluate_file_loads` to the metrics table, using each load's ingestion timestamp."""
    metric_rows = load_metrics.withColumns(
        {
            "run_id": F.concat_ws(
                "@", "source_file", F.unix_micros("ingestion_timestamp")
            ),
            "aggregated_records": F.lit(None).cast("long"),
            "metric_type": F.lit("silver"),
            "created_timestamp": F.col("ingestion_timestamp"),
        }
    )
    lake.metrics.append(metric_rows.select(*VALIDATION_METRICS.names))


@dataclass(frozen=True)
class AuditEvent:
    """The outcome of one attempt to run a stage or load a file."""

    run_id: str
    layer: str
    status: str = SUCCESS
    records_processed: int = 0
    error_message: str | None = None
    audit_timestamp: datetime = field(default_factory=now)


def record_audit(lake: Lake, events: Iterable[AuditEvent]) -> None:
    """Append events to the audit table under the configured job name."""
    lake.audit.record(
        {"job_name": lake.settings.job_name, **asdict(event)} for event in events
    )


def run_history(lake: Lake) -> DataFrame:
    """Return every audit event joined with its run's metrics, if any."""
    metrics = lake.metrics.read().drop("metric_type", "created_timestamp")
    return lake.audit.read().join(metrics, "run_id", "left")


@contextmanager
def audited_run(lake: Lake, layer: str) -> Iterator[str]:
    """Yield a new run id and record a FAILED audit event if the stage raises an exception."""
    run_id = new_run_id()
    logger.info("Run %s of %s started", run_id, layer)
    try:
        yield run_id
    except Exception as error:
        logger.error("Run %s of %s failed: %s", run_id, layer, error)
        record_audit(
            lake, [AuditEvent(run_id, layer, FAILED, error_message=str(error))]
        )
        raise
    logger.info("Run %s of %s finished", run_id, layer)
