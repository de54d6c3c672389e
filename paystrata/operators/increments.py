"""Incremental reads: select a layer's unprocessed rows using the watermark from its last run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.clock import ingestion_date_in
from paystrata.sources.records import from_micros


class PendingRows(NamedTuple):
    """Unprocessed rows with their row count, ingestion dates and maximum timestamp."""

    rows: DataFrame
    row_count: int
    days: list[date]
    newest: datetime


@dataclass(frozen=True)
class IncrementalReader:
    """Reads a layer's source by the timestamp column `stamp`. If `inclusive`, rows at the watermark are reprocessed."""

    layer: str
    stamp: str
    inclusive: bool

    def is_pending(self, watermark: datetime | None) -> Column:
        """Return a predicate matching rows that still need processing."""
        if watermark is None:
            return F.lit(True)
        return (
            F.col(self.stamp) >= watermark
            if self.inclusive
            else F.col(self.stamp) > watermark
        )

    def of(self, source_df: DataFrame, watermark: datetime | None) -> DataFrame:
        """Return pending rows, or all rows without a watermark. The literal predicate is pushed down to the Parquet scan."""
        return source_df.where(self.is_pending(watermark))

    def locate(
        self, source_df: DataFrame, watermark: datetime | None
    ) -> PendingRows | None:
        """Find the ingestion dates with pending rows by scanning only two columns. Return None if there are none.

        The returned rows are filtered to those dates, so a full read prunes all other partitions.
        """
        pending_df = self.of(source_df, watermark)
        max_micros = F.unix_micros(F.max(self.stamp)).alias("newest")
        daily_stats = (
            pending_df.groupBy("ingestion_date")
            .agg(F.count("*").alias("row_count"), max_micros)
            .collect()
        )
        if not daily_stats:
            return None
        days = sorted(row.ingestion_date for row in daily_stats)
        return PendingRows(
            rows=pending_df.where(ingestion_date_in(days)),
            row_count=sum(row.row_count for row in daily_stats),
            days=days,
            newest=from_micros(max(row.newest for row in daily_stats)),
        )

    def watermark_in(self, layer_watermarks: DataFrame) -> datetime | None:
        """Look up this layer's watermark in a table with `layer` and `last_processed_timestamp` columns."""
        return get_max_timestamp(
            layer_watermarks.where(F.col("layer") == self.layer),
            "last_processed_timestamp",
        )

    def backlog(self, source_df: DataFrame, watermark: datetime | None) -> DataFrame:
        """Return a one-row summary of the backlog size and the next watermark."""
        watermark_before = F.lit(watermark).cast("timestamp")
        is_pending = self.is_pending(watermark)
        recent_df = (
            source_df
            if watermark is None
            else source_df.where(F.col(self.stamp) >= watermark_before)
        )
        return recent_df.agg(
            F.lit(self.layer).alias("layer"),
            watermark_before.alias("watermark_before"),
            F.count_if(is_pending).alias("pending_rows"),
            F.count_distinct(F.when(is_pending, F.col("ingestion_date"))).alias(
                "pending_days"
            ),
            F.count_if(F.col(self.stamp) == watermark_before).alias("boundary_rows"),
            F.coalesce(F.max(self.stamp), watermark_before).alias("watermark_after"),
        )


# By default Silver reprocesses the load at its watermark, in case that load was incomplete.
SILVER_INCREMENTAL_READER = IncrementalReader(
    "silver", "ingestion_timestamp", inclusive=True
)
GOLD_INCREMENTAL_READER = IncrementalReader(
    "gold", "silver_processing_timestamp", inclusive=False
)


def get_max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum value of a timestamp column, or None if `df` is empty."""
    latest = (
        df.select(F.unix_micros(column).alias("micros"))
        .orderBy(F.desc("micros"))
        .first()
    )
    return from_micros(latest.micros) if latest else None
