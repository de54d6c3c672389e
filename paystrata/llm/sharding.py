"""Hilbert curve sharding, so that a filter on any of several metadata columns can skip most files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm.columns import bind_once, unique_column_name
from paystrata.llm.prefix_sums import with_global_row_number, with_exclusive_prefix_sum

_MAX_DIMENSIONS = 8
_MAX_BITS = 12


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    bits: int = 8,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add `curve_index`, `shard` and `slot`, splitting rows in Hilbert order into shards that differ by at most one row.

    Each column in `dimensions` may have any orderable type and is quantised into `2 ** bits` buckets of roughly equal
    row count. The `ties` columns break ties between rows with the same curve index. `slot` is the zero-based row
    position within a shard.

    Nulls sort first in each dimension. Duplicate rows get separate slots, and rows sharing a hot curve index can be
    split across shards like any others. With fewer rows than shards, some shards are empty.
    """
    if shards < 1 or not 1 <= len(dimensions) <= _MAX_DIMENSIONS:
        raise ValueError(
            f"Give at least one shard and 1 to {_MAX_DIMENSIONS} dimensions"
        )
    if not 1 <= bits <= min(_MAX_BITS, 63 // len(dimensions)):
        raise ValueError(
            f"bits must lie between 1 and {_MAX_BITS}, and all dimensions together must fit 63 bits"
        )
    coords = [
        _bucket_index(F.col(name), bounds, bits)
        for name, bounds in zip(
            dimensions, _compute_bucket_bounds(df, dimensions, bits)
        )
    ]
    indexed = df.withColumn("curve_index", hilbert_index(coords, bits))

    position_col = unique_column_name(indexed, "position")
    numbered, row_count = with_global_row_number(
        indexed, ["curve_index", *ties], position_col
    )
    shard_sql = f"({position_col} * {shards} div {max(row_count, 1)})"
    slot_sql = (
        f"{position_col} - ({shard_sql} * {row_count} + {shards - 1}) div {shards}"
    )
    return numbered.withColumns(
        {"shard": F.expr(shard_sql).cast("int"), "slot": F.expr(slot_sql)}
    ).drop(position_col)


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 1_000_000
) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard` and in Hilbert order."""
    ordered = sharded.sortWithinPartitions("shard", "slot")
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(output_dir)


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point whose coordinates are each below `2 ** bits`.

    Starting at the most significant bit, the point's corner of the current hypercube is reflected and rotated into the
    curve's standard orientation, where corners are in Gray code order (Hamilton, Compact Hilbert Indices, 2006).
    """
    n_dims = len(coords)
    gray_codes = [step ^ step >> 1 for step in range(2**n_dims)]
    inverse_gray = F.lit([gray_codes.index(corner) for corner in range(2**n_dims)])
    entry_points = F.lit(
        [0] + [gray_codes[(step - 1) // 2 * 2] for step in range(1, 2**n_dims)]
    )
    rotations = F.lit(
        [0] + [_count_trailing_ones((step - 1) | 1) for step in range(1, 2**n_dims)]
    )

    def rotate_right(corner: Column, shift: Column) -> Column:
        return (
            F.call_function("shiftright", corner * (2**n_dims + 1), shift) % 2**n_dims
        )

    def make_state(index: Column, entry: Column, rotation: Column) -> Column:
        return F.struct(
            index.cast("long").alias("index"),
            entry.alias("entry"),
            rotation.alias("turn"),
        )

    def update_state(state: Column, corner: Column) -> Column:
        return bind_once(
            inverse_gray[
                rotate_right(corner.bitwiseXOR(state["entry"]), state["turn"])
            ],
            lambda step: make_state(
                state["index"] * 2**n_dims + step,
                state["entry"].bitwiseXOR(
                    rotate_right(entry_points[step], n_dims - state["turn"])
                ),
                (state["turn"] + rotations[step] + 1) % n_dims,
            ),
        )

    def get_corners(point: Column) -> Column:
        def get_corner(level: Column) -> Column:
            return reduce(
                Column.__add__,
                (F.getbit(point[axis], level) * 2**axis for axis in range(n_dims)),
            )

        return F.transform(F.sequence(F.lit(bits - 1), F.lit(0)), get_corner)

    initial_state = make_state(F.lit(0), F.lit(0), F.lit(1 % n_dims))
    return F.aggregate(
        bind_once(F.array(*coords), get_corners), initial_state, update_state
    )["index"]


def _count_trailing_ones(number: int) -> int:
    return (~number & (number + 1)).bit_length() - 1


def _compute_bucket_bounds(
    df: DataFrame, dimensions: Sequence[str], bits: int
) -> list[dict[int, object]]:
    """Compute the lower bound of each non-empty bucket (up to `2 ** bits` per dimension) from exact ranks over all rows.

    Each value is bucketed by its midpoint rank, which separates a hot value from its neighbours.
    """
    value_cols = [f"value_{axis}" for axis in range(len(dimensions))]
    values = df.select(*dimensions).toDF(*value_cols)
    counts = values.groupingSets([[name] for name in value_cols], *value_cols).agg(
        F.count("*").alias("rows"), F.grouping_id().alias("axis")
    )
    ranked = with_exclusive_prefix_sum(counts, "axis", value_cols, "rows", "before")
    bucket = F.floor(
        (F.col("before") + F.col("rows") / 2) / max(values.count(), 1) * 2**bits
    )
    lower_bounds = (
        ranked.groupBy(bucket.alias("cell"))
        .agg(*(F.min(name).alias(name) for name in value_cols))
        .collect()
    )
    return [
        {row["cell"]: row[name] for row in lower_bounds if row[name] is not None}
        for name in value_cols
    ]


def _bucket_index(value: Column, lower_bounds: dict[int, object], bits: int) -> Column:
    """Binary search for the last bucket whose lower bound is at most `value`. Null maps to bucket 0."""
    if not lower_bounds:
        return F.lit(0)
    buckets = sorted(lower_bounds)
    sorted_bounds = F.lit([lower_bounds[bucket] for bucket in buckets])

    def advance(position: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_bounds, position + stride - 1) <= value, position + stride
        ).otherwise(position)

    return F.lit([0, *buckets])[
        F.aggregate(
            F.lit([2**level for level in range(bits, -1, -1)]), F.lit(0), advance
        )
    ]
