"""Streaming jobs that maintain aggregate tables over Silver rows. Late payments update the affected aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystrata.functions.clock import event_date, event_time
from paystrata.functions.money import cents, cents_to_long, total
from paystrata.functions.risk import has_type, is_fraud
from paystrata.operators.upsert import upsert
from paystrata.schemas import (
    ACCEPTED,
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    select_fields,
    make_schema,
)
from paystrata.sources.scratch import cached
from paystrata.sources.table import MicroBatch, partition_values
from paystrata.streaming.job import AggregatingJob, StreamJob

_WINDOW_SCHEMA = make_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    transaction_type=TEXT,
    txn_count=LONG,
    fraud_rows=LONG,
    fraud_rate=DOUBLE,
    total_amount=DOUBLE,
)
_OUTFLOW_SCHEMA = make_schema(
    sender_id=TEXT, event_date=DATE, step=INT, cents=LONG, txn_count=LONG
)
_BREACH_SCHEMA = make_schema(
    sender_id=TEXT,
    event_date=DATE,
    outflow_cents=LONG,
    txn_count=LONG,
    crossed_step=INT,
)


class SlidingFraudRate(AggregatingJob):
    """Track volume and fraud per payment type over sliding event-time windows. State is one row per window and type."""

    input_layout = select_fields(
        ACCEPTED, "step", "transaction_type", "amount", "isfraud"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ) -> None:
        super().__init__(spark, folder)
        self.length = length
        self.slide = slide
        self.windows = self._table("windows", _WINDOW_SCHEMA)

    def result(self) -> DataFrame:
        return self.windows.read()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        metrics_df = stream_df.groupBy(
            F.window(event_time(), self.length, self.slide), "transaction_type"
        ).agg(
            F.count("*").alias("txn_count"),
            F.count_if(is_fraud()).alias("fraud_rows"),
            (F.count_if(is_fraud()) / F.count("*")).alias("fraud_rate"),
            total(F.col("amount")).alias("total_amount"),
        )
        bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        return metrics_df.withColumns(bounds).select(*_WINDOW_SCHEMA.names)

    def commit(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        # Wrap the merge key in a struct for a null-safe match on transaction_type.
        merge_key = F.struct("window_start", "transaction_type")
        merged_df = upsert(
            self.windows.read().withColumn("key", merge_key),
            batch_df.withColumn("key", merge_key),
            ["key"],
        )
        self.windows.overwrite(merged_df.drop("key"), batch=batch)


class DailyLimit(StreamJob):
    """Flag senders whose daily outflow exceeds `limit`, with the hour in which it was first exceeded.

    Hourly totals are stored by date, so a late payment can cause a breach or move it to an earlier hour. Outflows only
    increase, so a breach can be updated but is never retracted.
    """

    input_layout = select_fields(
        ACCEPTED, "sender_id", "step", "transaction_type", "amount"
    )

    def __init__(self, spark: SparkSession, folder: str, limit: int = 500_000) -> None:
        super().__init__(spark, folder)
        self.limit_cents = limit * 100
        self.breaches = self._table("breaches", _BREACH_SCHEMA, "event_date")
        self._outflows = self._table("outflows", _OUTFLOW_SCHEMA, "event_date")

    def result(self) -> DataFrame:
        return self.breaches.read()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        outflows_df = stream_df.where(
            has_type("PAYMENT", "TRANSFER", "CASH_OUT", "DEBIT") & (F.col("amount") > 0)
        )
        amount_cents = cents(F.col("amount"))
        return outflows_df.select(
            "sender_id",
            event_date().alias("event_date"),
            "step",
            amount_cents.alias("cents"),
        )

    def commit(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        key_cols = ["sender_id", "event_date"]
        hourly_df = batch_df.groupBy(*key_cols, "step").agg(
            cents_to_long(F.sum("cents")).alias("cents"),
            F.count("*").alias("txn_count"),
        )
        self._outflows.append(hourly_df, batch)

        dates = partition_values(batch_df, "event_date")
        outflow = F.sum(F.col("cents").cast("decimal(20,0)"))
        running_total = outflow.over(Window.partitionBy(*key_cols).orderBy("step"))
        breaches_df = (
            self._outflows.read(dates)
            .join(batch_df.select(*key_cols).distinct(), key_cols, "left_semi")
            .withColumn("is_over", running_total > self.limit_cents)
            .groupBy(*key_cols)
            .agg(
                cents_to_long(outflow).alias("outflow_cents"),
                F.sum("txn_count").alias("txn_count"),
                F.min(F.when(F.col("is_over"), F.col("step"))).alias("crossed_step"),
            )
            .where(F.col("crossed_step").isNotNull())
        )
        with cached(breaches_df):
            self.breaches.overwrite(
                upsert(self.breaches.read(dates), breaches_df, key_cols), dates, batch
            )
