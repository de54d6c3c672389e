"""Streaming jobs that emit alerts or scores as payments arrive. Output is append-only and never retracted."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paystrata.functions.clock import event_date
from paystrata.functions.risk import (
    HIGH_RISK_SCORE,
    full_risk_score,
    has_type,
    is_fraud,
    risk_score,
)
from paystrata.functions.rules import STANDARD_RULES, Rules
from paystrata.models.classifier import with_fraud_probability
from paystrata.operators.joins import skew_safe_join, range_join_hourly
from paystrata.operators.validation import get_valid_payments
from paystrata.schemas import (
    ACCEPTED,
    BRONZE,
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    select_fields,
    make_schema,
)
from paystrata.sources.table import MicroBatch
from paystrata.streaming.job import AggregatingJob, StreamJob, event_dates_in_range

_ALERT_SCHEMA = make_schema(
    transaction_id=TEXT,
    sender_id=TEXT,
    receiver_id=TEXT,
    transaction_type=TEXT,
    amount=DOUBLE,
    risk_score=INT,
    raised_at=TIMESTAMP,
)
_HIT_SCHEMA = make_schema(
    transaction_id=TEXT,
    side=TEXT,
    account_id=TEXT,
    amount=DOUBLE,
    ingestion_timestamp=TIMESTAMP,
    past_frauds=LONG,
)
_SCORE_SCHEMA = make_schema(
    transaction_id=TEXT,
    ingestion_timestamp=TIMESTAMP,
    isfraud=INT,
    fraud_probability=DOUBLE,
)
_PAIR_SCHEMA = make_schema(
    transfer_id=TEXT,
    cashout_id=TEXT,
    origin_id=TEXT,
    account_id=TEXT,
    amount=DOUBLE,
    hours_between=INT,
)


class HighRiskAlerts(AggregatingJob):
    """Alert on each valid high-risk Bronze row. A re-sent payment alerts again only if an alert field changed."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_score: int = HIGH_RISK_SCORE,
        rules: Rules = STANDARD_RULES,
    ) -> None:
        super().__init__(spark, folder)
        self.min_score = min_score
        self.rules = rules
        self.alerts = self._table("alerts", _ALERT_SCHEMA)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Unlike dropDuplicates, an aggregation collapses duplicates before the shuffle. The timestamp is fixed per
        # micro-batch and stable on replay, so an alert is new exactly when its first and last timestamps are equal.
        scored_df = get_valid_payments(stream_df, self.rules).withColumn(
            "risk_score", risk_score()
        )
        return (
            scored_df.where(full_risk_score() >= self.min_score)
            .withColumn("seen_at", F.current_timestamp())
            .groupBy(*_ALERT_SCHEMA.names[:-1])
            .agg(F.min("seen_at").alias("raised_at"), F.max("seen_at").alias("seen_at"))
        )

    def commit(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.alerts.append(
            batch_df.where(F.col("raised_at") == F.col("seen_at")).drop("seen_at"),
            batch,
        )


def fraud_watchlist(payments_df: DataFrame) -> DataFrame:
    """Return the accounts that have received fraudulent transfers, with the count for each account."""
    fraud_df = payments_df.where(has_type("TRANSFER") & is_fraud())
    return fraud_df.groupBy(F.col("receiver_id").alias("account_id")).agg(
        F.count("*").alias("past_frauds")
    )


class WatchlistScreening(StreamJob):
    """Record a hit for each watchlisted sender or receiver in the Bronze rows, including invalid rows.

    Pass a materialized watchlist: every batch reads it, and its size on disk determines whether it is broadcast.
    """

    input_layout = select_fields(
        BRONZE,
        "transaction_id",
        "nameorig",
        "namedest",
        "amount",
        "ingestion_timestamp",
    )

    def __init__(self, spark: SparkSession, folder: str, watchlist: DataFrame) -> None:
        super().__init__(spark, folder)
        self.watchlist = watchlist
        self.hits = self._table("hits", _HIT_SCHEMA)

    def result(self) -> DataFrame:
        return self.hits.read()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sides = F.stack(
            F.lit(2), F.lit("sender"), "nameorig", F.lit("receiver"), "namedest"
        )
        return stream_df.select(
            "transaction_id",
            sides.alias("side", "account_id"),
            "amount",
            "ingestion_timestamp",
        )

    def commit(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.hits.append(
            skew_safe_join(batch_df, self.watchlist, "account_id").select(
                *_HIT_SCHEMA.names
            ),
            batch,
        )


class FraudScoring(StreamJob):
    """Score each valid Bronze row with the fraud model saved in `model_folder`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_folder: str,
        rules: Rules = STANDARD_RULES,
    ) -> None:
        super().__init__(spark, folder)
        self.model = PipelineModel.load(model_folder)
        self.rules = rules
        self.scores = self._table("scores", _SCORE_SCHEMA)

    def result(self) -> DataFrame:
        return self.scores.read()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_fraud_probability(
            get_valid_payments(stream_df, self.rules), self.model
        ).select(*_SCORE_SCHEMA.names)

    def commit(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.scores.append(batch_df, batch)


class CashoutPairing(StreamJob):
    """Pair Silver transfers with cash-outs of the same amount made by the receiver within `max_hours`.

    The two legs can arrive in either order, with any delay. They are stored in a date-partitioned table because a
    stream-stream join without a watermark would have to keep every transfer in state indefinitely.
    """

    input_layout = select_fields(
        ACCEPTED,
        "transaction_id",
        "transaction_type",
        "sender_id",
        "receiver_id",
        "amount",
        "step",
    )

    def __init__(self, spark: SparkSession, folder: str, max_hours: int = 24) -> None:
        super().__init__(spark, folder)
        self.max_hours = max_hours
        self.pairs = self._table("pairs", _PAIR_SCHEMA)
        self._legs = self._table(
            "legs",
            StructType([*self.input_layout, *make_schema(event_date=DATE)]),
            "event_date",
        )

    def result(self) -> DataFrame:
        return self.pairs.read()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        legs_df = stream_df.where(
            has_type("TRANSFER", "CASH_OUT") & F.col("amount").isNotNull()
        )
        return legs_df.select(
            *self.input_layout.names, event_date().alias("event_date")
        )

    def commit(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        history_df = self._legs.read(event_dates_in_range(batch_df, self.max_hours))
        # Write pairs before legs, so on replay `history_df` contains this batch only if its pairs are committed.
        self.pairs.append(
            self._pair(batch_df, batch_df.union(history_df)).union(
                self._pair(history_df, batch_df)
            ),
            batch,
        )
        self._legs.append(batch_df, batch)

    def _pair(
        self, transfer_source_df: DataFrame, cashout_source_df: DataFrame
    ) -> DataFrame:
        """Range-join transfers to distinct cash-out hours first, so the final join produces only matching pairs."""
        join_keys = ["account_id", "amount"]
        transfers_df = transfer_source_df.where(has_type("TRANSFER")).select(
            F.col("transaction_id").alias("transfer_id"),
            F.col("sender_id").alias("origin_id"),
            F.col("receiver_id").alias("account_id"),
            F.col("step").alias("transfer_step"),
            "amount",
        )
        cashouts_df = cashout_source_df.where(has_type("CASH_OUT")).select(
            F.col("transaction_id").alias("cashout_id"),
            F.col("sender_id").alias("account_id"),
            F.col("step").alias("cashout_step"),
            "amount",
        )
        cashout_hours_df = cashouts_df.drop("cashout_id").distinct()
        return (
            range_join_hourly(
                transfers_df,
                cashout_hours_df,
                join_keys,
                "transfer_step",
                "cashout_step",
                -self.max_hours,
                0,
            )
            .join(cashouts_df, [*join_keys, "cashout_step"])
            .withColumn("hours_between", F.col("cashout_step") - F.col("transfer_step"))
            .select(*_PAIR_SCHEMA.names)
        )
