"""Base classes for streaming jobs, with checkpointing and exactly-once micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paystrata.functions.clock import event_date, hours
from paystrata.schemas import BRONZE
from paystrata.session import scoped_settings
from paystrata.sources.scratch import cached
from paystrata.sources.table import MicroBatch, Table, partition_values

# State is never evicted, so default to on-disk RocksDB with changelog checkpointing unless the session overrides it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in `folder`, which all executors must be able to access.

    On restart, Spark replays the incomplete micro-batch. Tables track their committed batches and skip them, so
    the job resumes at the first table that has not committed the batch.

    Attributes:
        input_layout: The schema required of the input stream.
        output_mode: The Structured Streaming output mode for the result of `transform`.
        tables: The tables in `folder`.
    """

    input_layout: ClassVar[StructType] = BRONZE
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.tables: list[Table] = []

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far. Safe to read while the job runs, and from another application."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally."""
        return stream_df

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Write one micro-batch of `transform`'s output."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every `interval`, such as '1 minute'. If omitted, process available data and stop."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self._on_batch)
        )
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        with scoped_settings(self.spark, settings):
            return writer.start()

    def drain(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until the query terminates."""
        self.start(stream_df).awaitTermination()

    def _table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> Table:
        self.tables.append(
            Table(self.spark, f"{self.folder}/{name}", schema, partition_by)
        )
        return self.tables[-1]

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so batch IDs from a new checkpoint aren't mistaken for replays.
        self.commit(
            batch_df,
            MicroBatch(
                self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_id,
            ),
        )


class AggregatingJob(StreamJob):
    """A job whose `transform` is a streaming aggregation. Each batch contains only the updated groups."""

    output_mode = "update"

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The state store needs every partition of every batch evaluated once, even for a replay that the tables skip.
        with cached(batch_df):
            if batch_df.count():
                super()._on_batch(batch_df, batch_id)


def event_dates_in_range(df: DataFrame, max_hours: int) -> list[str | None]:
    """Return the event dates within `max_hours` of any row's step, which are the partitions a batch must read."""
    steps_df = df.select(hours().alias("step")).distinct()
    bounds_df = steps_df.select(
        (F.col("step") - max_hours).alias("low"),
        (F.col("step") + max_hours).alias("high"),
    )
    dates_df = bounds_df.select(
        F.explode(F.sequence(event_date("low"), event_date("high"))).alias("day")
    )
    return partition_values(dates_df, "day")
