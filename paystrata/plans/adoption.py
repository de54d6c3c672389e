"""Import tables exported from a previous deployment, so that the pipeline can resume from its state."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

from paystrata.functions.risk import with_risk_features
from paystrata.operators.increments import (
    GOLD_INCREMENTAL_READER,
    SILVER_INCREMENTAL_READER,
    IncrementalReader,
)
from paystrata.plans.lake import Lake
from paystrata.plans.runlog import write_watermark
from paystrata.settings import Settings
from paystrata.sources.datasets import (
    has_dataset,
    read_bronze,
    read_dataset,
    read_silver,
)
from paystrata.sources.scratch import new_folder
from paystrata.sources.table import Table, is_clustered


def create_scratch_lake(spark: SparkSession, **settings: Any) -> Lake:
    """Create an empty lake in the shared scratch directory, for runs that must not modify the real tables."""
    return Lake(spark, Settings(root=new_folder(spark, "lake"), **settings))


def import_exported_tables(lake: Lake, data_dir: str) -> list[str]:
    """Import the tables present in the export and return their names.

    Gold is not imported because its first run rebuilds it from all of Silver. Bronze is not imported because the
    `bronze_archive` setting allows it to be read in place.
    """
    importers = {
        "silver_payments": adopt_silver,
        "layer_watermarks": adopt_silver_watermark,
        "file_tracker": adopt_tracker,
        "validation_metrics": adopt_metrics,
        "run_audit": adopt_audit,
    }
    exported_tables = [
        name for name in importers if has_dataset(lake.spark, data_dir, name)
    ]
    if not exported_tables:
        raise FileNotFoundError(f"{data_dir} holds none of {', '.join(importers)}")
    for name in exported_tables:
        importers[name](lake, data_dir)
    return exported_tables


def adopt_bronze(lake: Lake, data_dir: str) -> None:
    """Copy the exported Bronze rows into the lake, for jobs that need to modify or publish them."""
    bronze = read_bronze(lake.spark, data_dir)
    _require_new_table(lake.bronze).append(
        bronze, clustered=is_clustered(bronze, "ingestion_date")
    )


def adopt_silver(lake: Lake, data_dir: str) -> None:
    """Import the Silver history with risk features, partitioned by day. A date-ordered export is not shuffled."""
    history = read_silver(lake.spark, data_dir)
    _require_new_table(lake.silver).append(
        with_risk_features(history), clustered=is_clustered(history, "ingestion_date")
    )


def adopt_tracker(lake: Lake, data_dir: str) -> None:
    """Import the file tracker, so that previously loaded files are not reloaded."""
    _require_new_table(lake.tracker).append(
        read_dataset(lake.spark, data_dir, "file_tracker")
    )


def adopt_metrics(lake: Lake, data_dir: str) -> None:
    """Import validation metrics, so that the gate evaluates the last exported Silver run until a newer one exists."""
    _require_new_table(lake.metrics).append(
        read_dataset(lake.spark, data_dir, "validation_metrics")
    )


def adopt_audit(lake: Lake, data_dir: str) -> None:
    """Import the audit log of previous runs."""
    _require_new_table(lake.audit).append(
        read_dataset(lake.spark, data_dir, "run_audit")
    )


def adopt_silver_watermark(lake: Lake, data_dir: str) -> None:
    """Import the Silver watermark. Without it, the first Silver run reads all of Bronze."""
    _import_watermark(lake.silver_watermark, SILVER_INCREMENTAL_READER, data_dir)


def import_gold_watermark(lake: Lake, data_dir: str) -> None:
    """Import the Gold watermark. Without it, the first Gold run aggregates all of Silver."""
    _import_watermark(lake.gold_watermark, GOLD_INCREMENTAL_READER, data_dir)


def _import_watermark(table: Table, reader: IncrementalReader, data_dir: str) -> None:
    watermark = reader.watermark_in(
        read_dataset(table.spark, data_dir, "layer_watermarks")
    )
    if watermark is not None:
        write_watermark(_require_new_table(table), watermark)


def _require_new_table(table: Table) -> Table:
    if table.exists():
        raise FileExistsError(f"{table.path} is in use already")
    return table
