"""Deterministic payment deduplication, independent of input order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATEST_LOAD = ("ingestion_timestamp",)
# For backfills, where load order does not indicate which record is newer.
LATEST_FILE_DATE = ("ingestion_date",)


def row_sort_key(
    columns: Sequence[str], precedence: Sequence[str] = LATEST_LOAD
) -> Column:
    """Build a struct that sorts rows by `precedence`, then by the other columns in order, with nulls first."""
    return F.struct(
        *precedence,
        *(name for name in columns if name not in ("transaction_id", *precedence)),
    )


def deduplicate_by_id(
    df: DataFrame, precedence: Sequence[str] = LATEST_LOAD, **extra_aggs: Column
) -> DataFrame:
    """Return the highest-ranking row per transaction id, with any `extra_aggs` computed over that id's rows.

    Uses an aggregation instead of a window so each task deduplicates its own rows before the shuffle.
    """
    top_row = F.max(row_sort_key(df.columns, precedence)).alias("best")
    grouped_df = df.groupBy("transaction_id").agg(
        top_row, *(expr.alias(name) for name, expr in extra_aggs.items())
    )
    return grouped_df.select("transaction_id", "best.*", *extra_aggs).select(
        *df.columns, *extra_aggs
    )


def get_latest_with_load_stats(bronze: DataFrame) -> DataFrame:
    """Return each payment's latest record, valid or not, with its record count, file count and first ingestion time."""
    latest_df = deduplicate_by_id(
        bronze, copies=F.count("*"), first_seen=F.min("ingestion_timestamp")
    )
    # A distinct count in the same aggregation would send full rows through a second shuffle.
    file_counts_df = bronze.groupBy("transaction_id").agg(
        F.count_distinct("source_file").alias("file_count")
    )
    return latest_df.join(file_counts_df, "transaction_id").select(
        *bronze.columns, "copies", "file_count", "first_seen"
    )
