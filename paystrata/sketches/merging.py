"""Salted two-stage aggregation for merging sketches.

Each scan task produces its own sketch of tens or hundreds of kilobytes. With a million tasks, the single task that
merges them for a key would become the bottleneck. Pre-aggregating by salt bucket reduces its input to a few hundred
sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

SALT_BUCKETS = 512


def salted_group_by(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` plus a salt. The salt is constant within a partition, so tasks build no extra sketches."""
    return df.withColumn("merge_group", F.spark_partition_id() % SALT_BUCKETS).groupBy(
        *keys, "merge_group"
    )
