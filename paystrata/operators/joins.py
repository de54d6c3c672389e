"""Joins that stay parallel when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NO_LIMIT = 2**31 - 1


def skew_safe_join(
    df: DataFrame, summary_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have skewed keys, to a summary with few rows per key.

    Adaptive query execution (AQE) broadcasts the summary if it is small, and otherwise splits skewed partitions across
    tasks. Skew handling only applies when both sides are read directly from a shuffle, and a summary that was just
    grouped by the join key is not shuffled again. An effectively unbounded `coalesce` moves no data but hides the
    summary's output partitioning from the planner, which makes the join eligible for skew handling.
    """
    return df.join(summary_df.coalesce(_NO_LIMIT), on, how)


def range_join_hourly(
    df: DataFrame,
    hourly_df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    hourly_step_col: str,
    min_lag: int,
    max_lag: int,
) -> DataFrame:
    """Join each row to the hourly rows with the same key that are `min_lag` to `max_lag` steps earlier, inclusive.

    `hourly_df` must have one row per key and step. Steps are binned by the width of the range and the bin is added
    to the join key, so each row is compared with at most two bins' worth of hours instead of its key's full history.
    """
    bin_size = max_lag - min_lag + 1
    left_step = F.col(step_col).cast("long")
    right_step = F.col(hourly_step_col).cast("long")
    bins = F.sequence(
        F.floor((right_step + min_lag) / bin_size),
        F.floor((right_step + max_lag) / bin_size),
    )
    binned_df = df.withColumn("period", F.floor(left_step / bin_size))
    joined_df = skew_safe_join(
        binned_df, hourly_df.withColumn("period", F.explode(bins)), [*keys, "period"]
    )
    return joined_df.where((left_step - right_step).between(min_lag, max_lag)).drop(
        "period"
    )
