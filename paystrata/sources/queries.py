"""Queries over a landing zone's file listing and raw lines, as exported to a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.sources.datasets import has_dataset, read_dataset
from paystrata.sources.landing import LandingZone
from paystrata.sources.payment_csv import is_blank, parse_lines


def landing_new_files(
    spark: SparkSession, data_dir: str, landing_folder: str = "/landing"
) -> DataFrame:
    """Return the payment files that the next Bronze run would try to load, or all of them if there is no tracker."""
    listing = read_dataset(spark, data_dir, "landing_files").select(
        "file_path", "file_name", "mod_time"
    )
    tracker = (
        read_dataset(spark, data_dir, "file_tracker")
        if has_dataset(spark, data_dir, "file_tracker")
        else None
    )
    return LandingZone(landing_folder).new_files(listing, tracker)


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every non-blank line into typed payment columns, keeping the raw text of malformed lines."""
    lines = read_dataset(spark, data_dir, "landing_lines")
    return parse_lines(lines.where(~is_blank(F.col("line")))).drop("line")
