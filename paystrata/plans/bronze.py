"""Bronze stage: ingest the landing files that the file tracker has not marked as loaded.

All new files are read in one scan and appended in one write. The driver handles only file names and outcomes, one
record per file.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from datetime import date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.increments import get_max_timestamp
from paystrata.operators.upsert import upsert
from paystrata.plans.lake import Lake
from paystrata.plans.runlog import (
    TIMESTAMP_RESOLUTION,
    AuditEvent,
    ProgressCallback,
    StageReport,
    next_timestamp_after,
    log_progress,
    new_run_id,
    now,
    record_audit,
)
from paystrata.schemas import (
    DATE,
    FAILED,
    FILE_TRACKER,
    REPLACED,
    STARTED,
    SUCCESS,
    TEXT,
    TIMESTAMP,
    make_schema,
)
from paystrata.sources.landing import to_bronze
from paystrata.sources.records import from_micros, from_records

logger = logging.getLogger(__name__)

# Audit log messages for files that cannot be loaded.
EMPTY_FILE = "Empty file"
INVALID_NAME = "Invalid file naming format: {}"

_LINEAGE_SCHEMA = make_schema(
    uri_name=TEXT, file_path=TEXT, ingestion_date=DATE, ingestion_timestamp=TIMESTAMP
)
# Spark error conditions for missing or unreadable input.
_READ_ERRORS = ("PATH_NOT_FOUND", "FAILED_READ_FILE")


class BronzeWriteError(OSError):
    """Raised when the Bronze write fails. The files are marked FAILED in the tracker, so the next run retries them."""


@dataclass
class _LoadAttempt:
    """The state of a single attempt to load a file."""

    file_path: str
    file_name: str
    uri_name: str
    modification_time: int
    ingestion_date: date | None
    previous_status: str | None
    ingestion_timestamp: datetime
    run_id: str = field(default_factory=new_run_id)
    status: str = STARTED
    row_count: int = 0
    error: str | None = None
    in_bronze: bool = False

    def fail(self, error: object) -> None:
        self.status, self.error = FAILED, str(error).partition("\n\tat ")[0]

    def audit_event(self) -> AuditEvent:
        return AuditEvent(
            self.run_id,
            "bronze",
            FAILED if self.error else SUCCESS,
            self.row_count,
            self.error,
        )


def run_bronze(lake: Lake, progress: ProgressCallback = log_progress) -> StageReport:
    """Append new files to Bronze and report the number of files attempted and rows loaded.

    Empty, misnamed or unreadable files are recorded and retried on the next run, without blocking other files. A
    Bronze write failure is recorded for every file and then raised. Loading is idempotent: no file is appended twice,
    regardless of where a run is interrupted.
    """
    attempts = _new_attempts(lake)
    logger.info("%d files to load from %s", len(attempts), lake.landing.path)
    if not attempts:
        return StageReport("bronze", SUCCESS, 0, 0)
    _resume_interrupted(lake, attempts)
    _upsert_tracker(lake, attempts)
    loadable = [
        attempt
        for attempt in attempts
        if not attempt.in_bronze and _is_loadable(lake, attempt)
    ]
    try:
        _append_files(lake, loadable)
    except Exception as error:
        _record_outcomes(lake, attempts, write_error=error)
        raise BronzeWriteError(f"Could not write to {lake.bronze.path}") from error
    progress("bronze")
    _record_outcomes(lake, attempts)
    return StageReport(
        "bronze", SUCCESS, len(attempts), sum(attempt.row_count for attempt in attempts)
    )


def file_outcomes(lake: Lake) -> DataFrame:
    """Return the file tracker joined with the audit status and error of each file's latest attempt."""
    audit_events = lake.audit.read().select(
        "run_id", F.col("status").alias("audit_status"), "error_message"
    )
    return (
        lake.tracker.read()
        .join(audit_events, "run_id", "left")
        .drop("run_id", "ingestion_timestamp")
    )


def requeue_modified_files(lake: Lake) -> DataFrame:
    """Mark files modified since they were loaded for reload on the next run, and return their tracker rows.

    Bronze retains the earlier load. Silver keeps the latest version of each payment.
    """
    tracker = lake.tracker.read()
    landing_files = lake.landing.list_files(lake.spark).select("file_path", "mod_time")
    is_modified = (F.col("status") == SUCCESS) & (
        F.col("mod_time") > F.col("modification_time")
    )
    modified_files = (
        tracker.join(landing_files, "file_path")
        .where(is_modified)
        .withColumns({"status": F.lit(REPLACED), "ingestion_timestamp": F.lit(now())})
        .select(*FILE_TRACKER.names)
    )
    lake.tracker.overwrite(upsert(tracker, modified_files, ["file_path"]).coalesce(1))
    return modified_files


def next_load_time(lake: Lake) -> datetime:
    """Return a timestamp later than every stored load. Parquet statistics avoid the need to scan rows."""
    timestamps = (
        lake.bronze_rows()
        .select("ingestion_timestamp")
        .union(lake.silver_watermark.read())
    )
    return next_timestamp_after(
        get_max_timestamp(
            timestamps.where(F.col("ingestion_timestamp") >= now()),
            "ingestion_timestamp",
        )
    )


def _new_attempts(lake: Lake) -> list[_LoadAttempt]:
    """Create a load attempt for each pending file, with ingestion timestamps increasing in path order."""
    landing_zone = lake.landing
    pending_files = landing_zone.new_files(
        landing_zone.list_files(lake.spark), lake.tracker.read()
    )
    dated_files = pending_files.withColumn(
        "ingestion_date", landing_zone.file_date()
    ).withColumnRenamed("mod_time", "modification_time")
    new_files = sorted(dated_files.collect(), key=lambda file: file.file_path)
    if not new_files:
        return []
    base_timestamp = next_load_time(lake)
    return [
        _LoadAttempt(
            **file.asDict(),
            ingestion_timestamp=base_timestamp + i * TIMESTAMP_RESOLUTION,
        )
        for i, file in enumerate(new_files)
    ]


def _resume_interrupted(lake: Lake, attempts: list[_LoadAttempt]) -> None:
    """Detect files that an interrupted run appended to Bronze but did not mark as loaded."""
    retries_by_path = {
        attempt.file_path: attempt for attempt in attempts if attempt.previous_status
    }
    if not retries_by_path or not lake.bronze.exists():
        return
    loads = _count_stored_loads(lake, retries_by_path.values()).join(
        lake.tracker.read(), ["file_path", "ingestion_timestamp"]
    )
    for path, micros in loads.select(
        "file_path", F.unix_micros("ingestion_timestamp")
    ).collect():
        if path in retries_by_path:
            retries_by_path[path].ingestion_timestamp = from_micros(micros)
            retries_by_path[path].in_bronze = True


def _is_loadable(lake: Lake, attempt: _LoadAttempt) -> bool:
    """Validate a file and record any error. A non-empty file with no date in its name stays STARTED until renamed."""
    try:
        if not lake.landing.has_rows(lake.spark, attempt.file_name):
            attempt.fail(EMPTY_FILE)
        elif attempt.ingestion_date is None:
            attempt.error = INVALID_NAME.format(attempt.file_name)
    except Py4JJavaError as error:
        attempt.fail(error)
    return attempt.error is None


def _append_files(lake: Lake, attempts: list[_LoadAttempt]) -> None:
    """Append the files in one write. On a read error, bisect the batch to isolate bad files; re-raise other errors."""
    if not attempts:
        return
    try:
        payments = lake.landing.read(
            lake.spark, [attempt.file_name for attempt in attempts]
        )
        bronze = to_bronze(
            payments.join(_build_lineage(lake, attempts), "uri_name"),
            F.col("ingestion_timestamp"),
        )
        lake.bronze.append(bronze, clustered=True)
    except (PySparkException, Py4JJavaError) as error:
        if not any(f"[{condition}" in str(error) for condition in _READ_ERRORS):
            raise
        if len(attempts) == 1:
            attempts[0].fail(error)
        else:
            middle = len(attempts) // 2
            _append_files(lake, attempts[:middle])
            _append_files(lake, attempts[middle:])
    else:
        for attempt in attempts:
            attempt.in_bronze = True


def _record_outcomes(
    lake: Lake, attempts: list[_LoadAttempt], write_error: Exception | None = None
) -> None:
    """Write each outcome to the audit log and file tracker, using row counts read back from Bronze."""
    row_counts = {}
    if written_attempts := [attempt for attempt in attempts if attempt.in_bronze]:
        loads = _count_stored_loads(lake, written_attempts).select(
            "file_path", F.unix_micros("ingestion_timestamp"), "count"
        )
        row_counts = {
            (path, from_micros(micros)): count
            for path, micros, count in loads.collect()
        }
    for attempt in attempts:
        if row_count := row_counts.get(
            (attempt.file_path, attempt.ingestion_timestamp)
        ):
            attempt.status, attempt.row_count = SUCCESS, row_count
            continue
        if attempt.error is None:
            attempt.fail(write_error or EMPTY_FILE)
        logger.warning(
            "Run %s did not load %s: %s",
            attempt.run_id,
            attempt.file_path,
            attempt.error,
        )
    record_audit(lake, [attempt.audit_event() for attempt in attempts])
    _upsert_tracker(lake, attempts)


def _count_stored_loads(lake: Lake, attempts: Iterable[_LoadAttempt]) -> DataFrame:
    """Count Bronze rows per file and ingestion timestamp in the date partitions of these attempts."""
    bronze = lake.bronze.read(attempt.ingestion_date for attempt in attempts)
    return bronze.groupBy(
        F.col("source_file").alias("file_path"), "ingestion_timestamp"
    ).count()


def _build_lineage(lake: Lake, attempts: list[_LoadAttempt]) -> DataFrame:
    return from_records(lake.spark, map(asdict, attempts), _LINEAGE_SCHEMA)


def _upsert_tracker(lake: Lake, attempts: list[_LoadAttempt]) -> None:
    """Upsert the attempts on `file_path`. The paths are already on the driver, so a filter replaces the anti join."""
    unchanged_entries = lake.tracker.read().where(
        ~F.col("file_path").isin([attempt.file_path for attempt in attempts])
    )
    new_entries = from_records(lake.spark, map(asdict, attempts), FILE_TRACKER)
    lake.tracker.overwrite(unchanged_entries.unionByName(new_entries).coalesce(1))
