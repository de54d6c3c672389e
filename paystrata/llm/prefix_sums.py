"""Distributed row numbers and prefix sums for data that is too large to sort in one task.

Rows are range-partitioned and materialized so that the sampled range boundaries cannot change. Each partition is then
processed independently and offset by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.llm.columns import unique_column_name
from paystrata.sources.scratch import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row number within a partition.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order: Sequence[str], name: str
) -> tuple[DataFrame, int]:
    """Add a 0-based row number in ascending order, nulls last, and return the result with the total row count.

    Ties are broken by input partition id, so that a hot key can span several range partitions.
    """
    input_partition_col = unique_column_name(df, "origin")
    partition_col = unique_column_name(df, "part")
    sort_keys = [F.col(key).asc_nulls_last() for key in (*order, input_partition_col)]
    sorted_df = (
        df.withColumn(input_partition_col, F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    position_exprs = {
        partition_col: F.spark_partition_id(),
        name: F.monotonically_increasing_id() % 2**_ROW_BITS,
    }
    partitioned_df = materialize(
        sorted_df.withColumns(position_exprs).drop(input_partition_col), "ranges"
    )

    counts = dict(partitioned_df.groupBy(partition_col).count().collect())
    offsets = list(
        accumulate(
            (
                counts.get(partition_id, 0)
                for partition_id in range(max(counts, default=0) + 1)
            ),
            initial=0,
        )
    )
    offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<long>")[
        F.col(partition_col)
    ]
    return (
        partitioned_df.withColumn(name, offset + F.col(name)).drop(partition_col),
        offsets[-1],
    )


def with_exclusive_prefix_sum(
    df: DataFrame, group_col: str, order: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the sum of `value_col` over the preceding rows with the same `group_col`. Null keys form their own group."""
    segment_col = unique_column_name(df, "cell")
    segment_key = F.struct(
        F.col(group_col).alias("group"), F.spark_partition_id().alias("part")
    )
    partitioned_df = materialize(
        df.repartitionByRange(group_col, *order).withColumn(segment_col, segment_key),
        "ranges",
    )

    frame = Window.unboundedPreceding, -1
    offset_window = (
        Window.partitionBy(F.col(segment_col)["group"])
        .orderBy(F.col(segment_col)["part"])
        .rowsBetween(*frame)
    )
    offsets_df = (
        partitioned_df.groupBy(segment_col)
        .agg(F.sum(value_col).alias(name))
        .withColumn(name, F.zeroifnull(F.sum(name).over(offset_window)))
    )
    local_sum = F.zeroifnull(
        F.sum(value_col).over(
            Window.partitionBy(segment_col).orderBy(*order).rowsBetween(*frame)
        )
    )
    return (
        partitioned_df.join(offsets_df, segment_col)
        .withColumn(name, F.col(name) + local_sum)
        .drop(segment_col)
    )
