"""Quality gate stage: block batches with too many invalid rows from reaching Gold."""

from __future__ import annotations

import logging

from pyspark.sql import Row
from pyspark.sql import functions as F

from paystrata.operators.gate import PASS, evaluate_quality_gate
from paystrata.plans.lake import Lake
from paystrata.plans.runlog import AuditEvent, StageReport, new_run_id, record_audit
from paystrata.schemas import FAILED, SUCCESS

logger = logging.getLogger(__name__)


class QualityGateError(RuntimeError):
    """Raised when the latest Silver validation does not pass the failure rate threshold check."""


def run_gate(lake: Lake) -> StageReport:
    """Evaluate the latest Silver run's metrics and audit the verdict. The gate passes if there are no metrics.

    Gold aggregates all new Silver rows, so a pass also releases rows blocked by an earlier gate failure. This is
    recorded in the audit log and logged as a warning. Use `roll_back_loads` to remove those rows.
    """
    result = _latest_verdict(lake)
    threshold = lake.settings.failure_threshold
    status, message = SUCCESS, None
    if result.verdict != PASS:
        invalid_summary = f"{result.invalid_records} of {result.total_records}"
        status = FAILED
        message = (
            f"{invalid_summary} rows are invalid, against a threshold of {threshold}"
        )
        logger.error(
            "Run %s has failure rate %s: %s",
            result.run_id,
            result.failure_rate,
            message,
        )
    elif result.run_id is None:
        logger.warning(
            "No Silver metrics in %s: the gate passes without a check",
            lake.metrics.path,
        )
    elif previous_failure := _previous_failure_message(lake):
        message = f"Unless they were recalled, Gold now gets the rows that this verdict held back: {previous_failure}"
        logger.warning(message)
    record_audit(
        lake,
        [AuditEvent(new_run_id(), "gate", status, result.total_records or 0, message)],
    )
    return StageReport("gate", status, failure_rate=result.failure_rate)


def is_gate_failing(lake: Lake) -> bool:
    """Return whether the gate would fail on the current metrics."""
    return _latest_verdict(lake).verdict != PASS


def enforce_gate(lake: Lake) -> None:
    """Run the gate and raise `QualityGateError` on failure, for orchestrators that expect a failed task to raise."""
    report = run_gate(lake)
    if report.status == FAILED:
        rate_text = (
            "is unknown"
            if report.failure_rate is None
            else f"of {report.failure_rate:.4f} is too high"
        )
        raise QualityGateError(
            f"The failure rate {rate_text}; the threshold is {lake.settings.failure_threshold}"
        )


def _latest_verdict(lake: Lake) -> Row:
    return evaluate_quality_gate(
        lake.metrics.read().coalesce(1), lake.settings.failure_threshold
    ).first()


def _previous_failure_message(lake: Lake) -> str | None:
    """Return the previous gate run's error message if it failed, otherwise None."""
    last_event = (
        lake.audit.read()
        .where(F.col("layer") == "gate")
        .orderBy(F.desc("audit_timestamp"))
        .first()
    )
    return (
        last_event.error_message if last_event and last_event.status == FAILED else None
    )
