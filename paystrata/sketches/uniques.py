"""Approximate distinct account counts using HyperLogLog (HLL)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from paystrata.operators.upsert import upsert
from paystrata.schemas import DATE, LONG, make_schema
from paystrata.sketches.merging import salted_group_by
from paystrata.sources.table import Table

# 2**14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
LOG_REGISTERS = 14

_DAILY_SKETCH_SCHEMA = make_schema(ingestion_date=DATE, rows=LONG, senders=BinaryType())


def _daily_sketches(payments: DataFrame, **sketch_cols: Sequence[str]) -> DataFrame:
    """Return each day's row count and one HLL sketch per keyword argument, built over the columns it lists.

    Values are hashed first so that a sketch can count column combinations, and empty strings, which HLL would ignore.
    """
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*cols), LOG_REGISTERS).alias(name)
        for name, cols in sketch_cols.items()
    ]
    partial_sketches = salted_group_by(payments, "ingestion_date").agg(
        F.count("*").alias("rows"), *sketches
    )
    union_aggs = [F.hll_union_agg(name).alias(name) for name in sketch_cols]
    return partial_sketches.groupBy("ingestion_date").agg(
        F.sum("rows").alias("rows"), *union_aggs
    )


def daily_distinct_counts(payments: DataFrame) -> DataFrame:
    """Return each day's exact payment count and approximate distinct senders, receivers and sender-receiver pairs."""
    sketch_cols = {
        "senders": ["sender_id"],
        "receivers": ["receiver_id"],
        "pairs": ["sender_id", "receiver_id"],
    }
    return _daily_sketches(payments, **sketch_cols).select(
        "ingestion_date",
        F.col("rows").alias("total_transactions"),
        *(F.hll_sketch_estimate(name).alias(f"approx_{name}") for name in sketch_cols),
    )


class SenderSketches:
    """A table of daily HLL sketches for estimating active senders over any date range."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, _DAILY_SKETCH_SCHEMA)

    def refresh(self, payments: DataFrame) -> None:
        """Upsert sketches for the days in `payments`, which must contain complete days. Other days are unchanged."""
        daily_sketches = _daily_sketches(payments, senders=["sender_id"])
        self.table.overwrite(
            upsert(self.table.read(), daily_sketches, ["ingestion_date"])
        )

    def rolling_senders(self) -> DataFrame:
        """Estimate active senders for each day over the trailing 7 and 30 calendar days, and cumulatively.

        No payments are scanned. The windows process one small row per day, regardless of payment volume.
        """
        date_window = Window.orderBy(F.unix_date("ingestion_date"))
        window_7d = date_window.rangeBetween(-6, 0)
        window_30d = date_window.rangeBetween(-29, 0)

        def estimate_senders(window: WindowSpec) -> Column:
            return F.hll_sketch_estimate(F.hll_union_agg("senders").over(window))

        return self.table.read().select(
            "ingestion_date",
            F.sum("rows").over(window_7d).alias("rows_7d"),
            estimate_senders(window_7d).alias("senders_7d"),
            estimate_senders(window_30d).alias("senders_30d"),
            estimate_senders(date_window).alias("senders_to_date"),
        )
