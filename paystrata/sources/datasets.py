"""Readers for payment tables exported to a data directory as `<name>.parquet`, either a file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystrata import schemas
from paystrata.sources import files

# An explicit schema avoids a schema inference job. Tables not listed here may gain or lose columns.
_FIXED_SCHEMAS = {
    "bronze_payments": schemas.BRONZE,
    "silver_payments": schemas.ACCEPTED,
    "file_tracker": schemas.FILE_TRACKER,
    "run_audit": schemas.RUN_AUDIT,
    "layer_watermarks": schemas.make_schema(
        layer=schemas.TEXT, last_processed_timestamp=schemas.TIMESTAMP
    ),
    "landing_files": schemas.make_schema(
        file_path=schemas.TEXT,
        file_name=schemas.TEXT,
        mod_time=schemas.LONG,
        header_line=schemas.TEXT,
    ),
    "landing_lines": schemas.make_schema(
        line_id=schemas.LONG, file_path=schemas.TEXT, line=schemas.TEXT
    ),
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def has_dataset(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table was exported. A new deployment has no metadata tables yet."""
    return files.exists(spark, dataset_path(data_dir, name))


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table, using its fixed schema if it has one."""
    reader = (
        spark.read.schema(_FIXED_SCHEMAS[name])
        if name in _FIXED_SCHEMAS
        else spark.read
    )
    return reader.parquet(files.escape_glob(dataset_path(data_dir, name)))


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed but unvalidated payments with their lineage columns."""
    return read_dataset(spark, data_dir, "bronze_payments")


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read accepted payments, one per transaction ID, without the risk features."""
    return read_dataset(spark, data_dir, "silver_payments")
