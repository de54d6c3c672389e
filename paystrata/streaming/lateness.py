"""Route late-arriving payments to a separate table; an event-time watermark would silently drop them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paystrata.operators.joins import skew_safe_join
from paystrata.operators.running import with_prior_aggregates
from paystrata.schemas import BRONZE, INT, make_schema
from paystrata.sources.records import from_records
from paystrata.sources.scratch import cached
from paystrata.sources.table import MicroBatch
from paystrata.streaming.job import StreamJob

_ROUTED_SCHEMA = StructType([*BRONZE, *make_schema(horizon_step=INT)])
_PROGRESS_SCHEMA = make_schema(newest_step=INT)


class LateRowRouting(StreamJob):
    """Append Bronze rows to `on_time`, or to `late` if their step is null or below their load's lateness cutoff.

    A load is all rows with the same ingestion timestamp; loads must arrive complete and in order. The cutoff
    (`horizon_step`) is the maximum step of all earlier loads minus `allowed_hours`, so batch boundaries have no effect.
    """

    def __init__(
        self, spark: SparkSession, folder: str, allowed_hours: int = 72
    ) -> None:
        super().__init__(spark, folder)
        self.allowed_hours = allowed_hours
        self.on_time = self._table("on_time", _ROUTED_SCHEMA)
        self.late = self._table("late", _ROUTED_SCHEMA)
        self._progress = self._table("progress", _PROGRESS_SCHEMA)

    def result(self) -> DataFrame:
        """Return each load's cutoff and its counts of on-time, late and null-step rows."""
        routed_df = self.on_time.read().withColumn("on_time", F.lit(True))
        routed_df = routed_df.union(
            self.late.read().withColumn("on_time", F.lit(False))
        )
        return routed_df.groupBy("ingestion_timestamp", "horizon_step").agg(
            F.count_if("on_time").alias("on_time_rows"),
            F.count_if(~F.col("on_time") & F.col("step").isNotNull()).alias(
                "late_rows"
            ),
            F.count_if(F.col("step").isNull()).alias("untimed_rows"),
        )

    def commit(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        prev_max_step = F.lit(
            self._progress.read().agg(F.max("newest_step")).first()[0]
        ).cast("int")
        loads_df = batch_df.groupBy("ingestion_timestamp").agg(
            F.max("step").alias("newest_step")
        )
        running_max_df = with_prior_aggregates(
            loads_df, [], "ingestion_timestamp", maxima={"earlier_step": "newest_step"}
        )
        cutoff = F.try_subtract(
            F.greatest(prev_max_step, "earlier_step"), F.lit(self.allowed_hours)
        )
        with cached(running_max_df.withColumn("horizon_step", cutoff)) as cutoffs_df:
            progress = cutoffs_df.agg(
                F.greatest(prev_max_step, F.max("newest_step")).alias("newest_step")
            ).first()
            routed_df = skew_safe_join(
                batch_df, cutoffs_df, "ingestion_timestamp"
            ).select(*batch_df.columns, "horizon_step")
            is_late = F.col("step").isNull() | F.coalesce(
                F.col("step") < F.col("horizon_step"), F.lit(False)
            )
            self.on_time.append(routed_df.where(~is_late), batch)
            self.late.append(routed_df.where(is_late), batch)
        # Write progress last, so a replay of this batch still starts from the previous cutoff.
        self._progress.overwrite(
            from_records(self.spark, [progress.asDict()], _PROGRESS_SCHEMA), batch=batch
        )
