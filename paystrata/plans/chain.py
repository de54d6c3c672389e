"""The daily pipeline: Bronze, Silver, quality gate, Gold."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from paystrata.plans.bronze import run_bronze
from paystrata.plans.gate import run_gate
from paystrata.plans.gold import run_gold
from paystrata.plans.lake import Lake
from paystrata.plans.runlog import StageReport
from paystrata.plans.silver import run_silver
from paystrata.schemas import DOUBLE, LONG, SKIPPED, SUCCESS, TEXT, make_schema
from paystrata.sources.records import from_records

STAGES: dict[str, Callable[[Lake], StageReport]] = {
    "bronze": run_bronze,
    "silver": run_silver,
    "gate": run_gate,
    "gold": run_gold,
}

_REPORT_SCHEMA = make_schema(
    stage=TEXT, status=TEXT, records_in=LONG, records_out=LONG, failure_rate=DOUBLE
)


def run_pipeline(
    lake: Lake, first: str = "bronze", last: str = "gold"
) -> list[StageReport]:
    """Run the stages from `first` through `last`. Each reads only the persisted output of upstream stages.

    If the quality gate fails, the remaining stages are reported as SKIPPED. Stage errors are audited and re-raised.
    """
    stage_names = list(STAGES)
    if stage_names.index(first) > stage_names.index(last):
        raise ValueError(f"The {first} stage comes after {last}")
    reports: list[StageReport] = []
    for name in stage_names[stage_names.index(first) : stage_names.index(last) + 1]:
        upstream_succeeded = all(report.status == SUCCESS for report in reports)
        reports.append(
            STAGES[name](lake) if upstream_succeeded else StageReport(name, SKIPPED)
        )
    return reports


def reports_to_dataframe(
    spark: SparkSession, reports: Iterable[StageReport]
) -> DataFrame:
    """Return one row per stage with its status, input and output counts, and the quality gate's failure rate."""
    return from_records(spark, map(vars, reports), _REPORT_SCHEMA)
