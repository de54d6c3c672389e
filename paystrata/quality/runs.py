"""Reliability metrics for pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.running import with_prior_aggregates
from paystrata.schemas import SUCCESS


def stage_reliability(audit_df: DataFrame) -> DataFrame:
    """Compute attempts, failures, throughput and failure streaks per job and layer, ignoring duplicate events.

    Failures are grouped into streaks by the number of strictly earlier successes, so a failure is ordered before
    a success with the same timestamp.
    """
    stage_keys = ["job_name", "layer"]
    succeeded = F.col("status").eqNullSafe(SUCCESS)
    per_timestamp_df = (
        audit_df.distinct()
        .groupBy(*stage_keys, "audit_timestamp")
        .agg(
            F.count_if(succeeded).alias("successes"),
            F.count_if(~succeeded).alias("failures"),
            F.sum(F.when(succeeded, F.col("records_processed"))).alias("records"),
        )
    )
    streaks_df = (
        with_prior_aggregates(
            per_timestamp_df,
            stage_keys,
            "audit_timestamp",
            sums={"streak": "successes"},
        )
        .groupBy(*stage_keys, "streak")
        .agg(
            *(F.sum(name).alias(name) for name in ("successes", "failures", "records")),
            F.max(F.when(F.col("successes") > 0, F.col("audit_timestamp"))).alias(
                "ended_at"
            ),
        )
    )
    return streaks_df.groupBy(*stage_keys).agg(
        F.sum(F.col("successes") + F.col("failures")).alias("attempts"),
        F.sum("failures").alias("failures"),
        F.zeroifnull(F.sum("records")).alias("records_processed"),
        F.max("ended_at").alias("last_success"),
        F.max("failures").alias("longest_failure_streak"),
        F.sum(F.when(F.col("ended_at").isNull(), F.col("failures")).otherwise(0)).alias(
            "open_failures"
        ),
    )
