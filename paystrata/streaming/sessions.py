"""Streaming sessionization by sender, where an arbitrarily late payment can still merge two sessions.

Spark's `session_window` requires a watermark and would drop such a payment. Instead, payments are appended to a
date-partitioned table, each labelled with its session's first step at write time. A session that extends forward
keeps its label. When a session's start moves earlier, the change is recorded in a second, much smaller table. Both
tables are append-only, and a micro-batch reads only the date partitions near its own payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystrata.functions.clock import event_date, hours
from paystrata.functions.money import total
from paystrata.operators.joins import skew_safe_join
from paystrata.schemas import (
    ACCEPTED,
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    select_fields,
    make_schema,
)
from paystrata.sources.scratch import cached
from paystrata.sources.table import MicroBatch
from paystrata.streaming.job import StreamJob, event_dates_in_range

_ACTIVITY_SCHEMA = make_schema(
    sender_id=TEXT,
    step=INT,
    receiver_id=TEXT,
    txn_count=LONG,
    amount=DOUBLE,
    label=INT,
    event_date=DATE,
)
_EARLIER_START_SCHEMA = make_schema(sender_id=TEXT, label=INT, first_step=INT)


class SenderSessions(StreamJob):
    """Group each sender's accepted payments into sessions with at most `max_gap` hours between consecutive payments."""

    input_layout = select_fields(ACCEPTED, "sender_id", "receiver_id", "step", "amount")

    def __init__(
        self, spark: SparkSession, folder: str, max_gap: int = 2, burst_size: int = 5
    ) -> None:
        super().__init__(spark, folder)
        self.max_gap = max_gap
        self.burst_size = burst_size
        self._activity = self._table("activity", _ACTIVITY_SCHEMA, "event_date")
        self._earlier_starts = self._table("earlier_starts", _EARLIER_START_SCHEMA)

    def result(self) -> DataFrame:
        """Return all sessions, including open ones, flagging those with at least `burst_size` payments as bursts."""
        starts_df = _current_starts(self._earlier_starts.read())
        sessions = _with_session_start(self._activity.read(), starts_df).groupBy(
            "sender_id", "first_step"
        )
        return sessions.agg(
            F.max("step").alias("last_step"),
            F.sum("txn_count").alias("txn_count"),
            F.count_distinct("receiver_id").alias("receivers"),
            total(F.col("amount")).alias("total_amount"),
            (F.sum("txn_count") >= self.burst_size).alias("is_burst"),
        )

    def commit(self, df: DataFrame, batch: MicroBatch) -> None:
        activity_df = (
            df.groupBy("sender_id", "step", "receiver_id")
            .agg(F.count("*").alias("txn_count"), F.sum("amount").alias("amount"))
            .withColumn("event_date", event_date())
        )
        senders_df = df.select("sender_id").distinct()
        starts_df = _current_starts(
            skew_safe_join(
                self._earlier_starts.read(), senders_df, "sender_id", "left_semi"
            )
        )
        with cached(self._placed_spans(df, senders_df, starts_df)) as spans_df:
            # Write start updates first so that a retried batch sees the merged sessions and assigns the same labels.
            if self._activity.exists():
                self._earlier_starts.append(
                    _remap_session_labels(spans_df.where("is_stored"), starts_df), batch
                )
            labels_df = spans_df.where("NOT is_stored").select(
                "sender_id",
                F.col("first_step").alias("step"),
                F.col("session_start").alias("label"),
            )
            self._activity.append(
                skew_safe_join(activity_df, labels_df, ["sender_id", "step"]).select(
                    *_ACTIVITY_SCHEMA.names
                ),
                batch,
            )

    def _placed_spans(
        self, df: DataFrame, senders_df: DataFrame, starts_df: DataFrame
    ) -> DataFrame:
        """Assign a `session_start` to the batch's active hours and to stored sessions whose start moves earlier."""
        nearby_activity_df = self._activity.read(event_dates_in_range(df, self.max_gap))
        sender_activity_df = skew_safe_join(
            nearby_activity_df, senders_df, "sender_id", "left_semi"
        )
        stored_df = _with_session_start(sender_activity_df, starts_df).select(
            "sender_id", "first_step", "step", F.lit(True).alias("is_stored")
        )
        new_df = df.select(
            "sender_id",
            F.col("step").alias("first_step"),
            "step",
            F.lit(False).alias("is_stored"),
        )
        spans_df = (
            stored_df.union(new_df)
            .groupBy("sender_id", "first_step", "is_stored")
            .agg(F.max("step").alias("last_step"))
        )

        # The window processes at most two spans per sender and hour, regardless of the sender's payment volume.
        sender_window = Window.partitionBy("sender_id").orderBy(
            "first_step", "is_stored"
        )
        prev_max_step = F.max("last_step").over(
            sender_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = hours("first_step") - prev_max_step <= self.max_gap
        return (
            spans_df.withColumn(
                "opens_at", F.when(is_within_gap, None).otherwise(F.col("first_step"))
            )
            .withColumn("session_start", F.max("opens_at").over(sender_window))
            .where(~F.col("is_stored") | (F.col("session_start") < F.col("first_step")))
            .select("sender_id", "first_step", "is_stored", "session_start")
        )


def _current_starts(start_updates_df: DataFrame) -> DataFrame:
    return start_updates_df.groupBy("sender_id", "label").agg(
        F.min("first_step").alias("first_step")
    )


def _with_session_start(activity_df: DataFrame, starts_df: DataFrame) -> DataFrame:
    """Add `first_step`, the current start of each row's session."""
    joined_df = skew_safe_join(activity_df, starts_df, ["sender_id", "label"], "left")
    return joined_df.withColumn("first_step", F.coalesce("first_step", "label"))


def _remap_session_labels(
    updated_sessions_df: DataFrame, starts_df: DataFrame
) -> DataFrame:
    """Map each updated session's labels (its previous first step and any labels merged earlier) to its new start."""
    merged_labels_df = starts_df.join(updated_sessions_df, ["sender_id", "first_step"])
    labels_df = merged_labels_df.unionByName(
        updated_sessions_df.withColumn("label", F.col("first_step"))
    )
    return labels_df.select(
        "sender_id", "label", F.col("session_start").alias("first_step")
    )
