"""Upserts: update rows with a matching key and insert the rest."""

from __future__ import annotations

import json
import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.operators.sieve import key_digest, split_by_bloom_filter
from paystrata.sources.scratch import materialize, materialize_measured
from paystrata.sources.table import (
    TableTransaction,
    SchemaMismatchError,
    Table,
    partition_values,
)

# Size limit for broadcasting keys or key hashes, including the hash table overhead of each entry.
MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ENTRY = 64
_BYTES_PER_HASH = 32

# Pruning uses ranges of this width (one week of steps). The number of ranges is capped to keep the predicate small.
_RANGE_WIDTH = 168
_MAX_RANGES = 100


class AmbiguousMatchError(ValueError):
    """Raised when multiple source rows match one target row, which would make the upsert depend on row order."""


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], evolve: bool = False
) -> DataFrame:
    """Return `target` with `source` merged in. Source keys must be unique, and null keys never match.

    Matched rows take all source values, including nulls. With `evolve`, source-only columns are added and columns
    missing from the source keep their target values. Without it, extra columns are ignored and missing ones raise.
    """
    unmatched_target = _filter_by_keys(target, source.select(*keys), "left_anti")
    return unmatched_target.unionByName(
        _build_merged_rows(source, target, keys, evolve), allowMissingColumns=True
    )


class PreparedMerge(TableTransaction):
    """An upsert whose files are staged but not yet committed.

    `inserted` holds the unmatched source rows, and `matched` holds the keys of those that update a target row.
    """

    inserted: DataFrame
    matched: DataFrame


def prepare_merge(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    evolve: bool = False,
    only_if_greater: Column | None = None,
    clustered: bool = False,
    prune_by: str | None = None,
) -> PreparedMerge:
    """Stage the files for an `upsert` into a partitioned table. Commit the result to make them visible.

    Only the table's key columns are scanned in full. A partition is rewritten if it contains a matched row, even if
    the update moves that row elsewhere. Partitions that only receive new rows keep their existing files.

    Args:
        table: The target table.
        source: The rows to merge.
        keys: The merge key columns.
        evolve: Whether to allow schema evolution; see `upsert`.
        only_if_greater: If set, a target row is updated only when this expression is greater for the source row.
        clustered: Whether the source spans few enough partitions to skip rebalancing.
        prune_by: A non-null integer column whose value is the same for rows with equal keys. Matching is then
            limited to ranges around the source's values, and Parquet statistics skip the rest of the table.

    Raises:
        AmbiguousMatchError: Multiple source rows match one target row.
        SchemaMismatchError: The source is missing a column and `evolve` is off, or a column's type differs.
    """
    merge, target = PreparedMerge(table), table.read()
    if not table.exists():
        merge.add(_build_merged_rows(source, target, keys, evolve), clustered)
        merge.inserted, merge.matched = merge.added_rows(), target.select(*keys)
        return merge

    if _check_missing_columns(source, target, evolve) or only_if_greater is not None:
        source, stats = materialize_measured(source, "merge-source", count=F.count("*"))
        matches = _find_matches(
            table,
            _prune_by_range(target, source, prune_by),
            source.select(*keys),
            stats["count"],
        )
        matched_target = _filter_by_keys(
            table.read(matches.partitions), matches.keys, "left_semi"
        )
        if only_if_greater is not None and matches.partitions:
            # Stale source rows are no-ops, so they must not trigger a partition rewrite.
            stale_keys = materialize(
                _find_stale_source_keys(source, matched_target, keys, only_if_greater),
                "merge-losers",
            )
            source = _filter_by_keys(source, stale_keys, "left_anti")
            matches = _build_matches(
                table, _filter_by_keys(matches.rows, stale_keys, "left_anti"), keys
            )
        merge.add(_build_merged_rows(source, matched_target, keys, evolve), clustered)
        staged = merge.added_rows()
    else:
        # Matched rows are fully overwritten, so write the source first and read its keys from the staged files.
        stats = merge.add(
            _build_merged_rows(source, target, keys, evolve),
            clustered,
            count=F.count("*"),
        )
        staged = merge.added_rows()
        matches = _find_matches(
            table,
            _prune_by_range(target, staged, prune_by),
            staged.select(*keys),
            stats["count"],
        )
    merge.inserted, merge.matched = (
        _filter_by_keys(staged, matches.keys, "left_anti"),
        matches.keys,
    )

    if matches.partitions:
        merge.drop(matches.partitions)
        merge.add(_unmatched_rows(table, matches), clustered=True)
    return merge


def find_merge_conflicts(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return duplicate source keys, labelled AMBIGUOUS_MATCH if present in the target, else DUPLICATE_INSERT."""
    duplicate_keys = (
        source.groupBy(*source.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*keys)
        .agg(F.sum("copies").alias("source_rows"), F.count("*").alias("distinct_rows"))
        .where(F.col("source_rows") > 1)
    )
    target_keys = target.select(*keys, F.lit("AMBIGUOUS_MATCH").alias("outcome"))
    return duplicate_keys.join(target_keys, list(keys), "left").fillna(
        {"outcome": "DUPLICATE_INSERT"}
    )


class _Matches(NamedTuple):
    """The keys present in both source and target, and the target partitions that contain them."""

    rows: DataFrame
    keys: DataFrame
    partitions: list[str | None]
    is_broadcast: bool


def _find_matches(
    table: Table, target: DataFrame, source_keys: DataFrame, source_count: int
) -> _Matches:
    keys = source_keys.columns
    target_keys = target.select(
        *keys, F.col(table.partition_by).cast("string").alias("partition")
    )
    target_keys, source_keys = _prefilter_keys_by_hash(
        target_keys, source_keys, source_count
    )
    return _build_matches(
        table, target_keys.join(source_keys.groupBy(*keys).count(), keys), keys
    )


def _prefilter_keys_by_hash(
    target_keys: DataFrame, source_keys: DataFrame, source_count: int
) -> tuple[DataFrame, DataFrame]:
    """Prefilter target and source keys by 8-byte hash to avoid shuffling every key in the table.

    Source hashes are broadcast to the table scan if they fit the size limit. Otherwise only the hashes are shuffled,
    and those present on both sides determine which partitions to read and which keys to compare.
    """
    keys = source_keys.columns
    hashed_target = target_keys.select("*", key_digest(keys))
    source_hashes = source_keys.select(key_digest(keys))
    if source_count * _BYTES_PER_HASH <= MAX_BROADCAST_BYTES:
        return (
            hashed_target.join(
                source_hashes.hint("broadcast"), "digest", "left_semi"
            ).drop("digest"),
            source_keys,
        )
    shared_hashes = materialize(
        hashed_target.join(source_hashes, "digest", "left_semi").select(
            "digest", "partition"
        ),
        "merge-hashes",
    )
    target_keys = _filter_to_partitions(
        target_keys, partition_values(shared_hashes, "partition")
    )
    return (
        split_by_bloom_filter(target_keys, keys, shared_hashes).candidates,
        split_by_bloom_filter(source_keys, keys, shared_hashes).candidates,
    )


def _filter_to_partitions(
    keys_df: DataFrame, partitions: list[str | None]
) -> DataFrame:
    return keys_df.where(
        F.col("partition").isin(partitions) | F.col("partition").isNull()
    )


def _find_stale_source_keys(
    source: DataFrame, target: DataFrame, keys: Sequence[str], version: Column
) -> DataFrame:
    """Return the keys of source rows whose `version` is less than or equal to the matching target row's."""
    joined = source.select(*keys, version.alias("new")).join(
        target.select(*keys, version.alias("old")), list(keys)
    )
    return joined.where(F.col("old") >= F.col("new")).select(*keys)


def _build_matches(table: Table, matched: DataFrame, keys: Sequence[str]) -> _Matches:
    matched, stats = materialize_measured(
        matched,
        "merge-matches",
        homes=F.to_json(F.collect_set(F.array("partition"))),
        ambiguous=F.count_if(F.col("count") > 1),
        key_bytes=F.sum(F.octet_length(F.concat_ws("", *keys)) + _BYTES_PER_ENTRY),
    )
    if stats["ambiguous"]:
        raise AmbiguousMatchError(
            f"Several source rows match one row of {table.path} on {', '.join(keys)}"
        )
    can_broadcast = (stats["key_bytes"] or 0) <= MAX_BROADCAST_BYTES
    matched_keys = (
        F.broadcast(matched.select(*keys)) if can_broadcast else matched.select(*keys)
    )
    return _Matches(
        matched,
        matched_keys,
        [partition for (partition,) in json.loads(stats["homes"])],
        can_broadcast,
    )


def _unmatched_rows(table: Table, matches: _Matches) -> DataFrame:
    """Return the unmatched rows of partitions that contain a match, clustered by partition.

    With broadcast keys, rows are copied between files without a shuffle. Otherwise candidate matches are shuffled,
    skipping partitions in which every row is replaced, as happens when a merge is rerun.
    """
    if matches.is_broadcast:
        return _filter_by_keys(
            table.read(matches.partitions), matches.keys, "left_anti"
        )
    row_counts = (
        table.read(matches.partitions)
        .groupBy(F.col(table.partition_by).cast("string"))
        .count()
        .collect()
    )
    match_counts = dict(matches.rows.groupBy("partition").count().collect())
    partitions = [
        partition for partition, count in row_counts if count > match_counts[partition]
    ]
    keys = matches.keys.columns
    matched_keys = _filter_to_partitions(matches.rows, partitions).select(*keys)
    candidates, unmatched = split_by_bloom_filter(
        table.read(partitions), keys, matched_keys.select(key_digest(keys))
    )
    return unmatched.union(
        _filter_by_keys(candidates, matched_keys, "left_anti").hint(
            "rebalance", table.partition_by
        )
    )


def _prune_by_range(
    target: DataFrame, source: DataFrame, column: str | None
) -> DataFrame:
    """Filter `target` to the ranges of `column` that contain source rows, unless there are too many ranges."""
    if column is None:
        return target
    ranges = (
        source.select(F.floor(F.col(column) / _RANGE_WIDTH) * _RANGE_WIDTH)
        .distinct()
        .take(_MAX_RANGES + 1)
    )
    if len(ranges) > _MAX_RANGES:
        return target
    predicates = (
        F.col(column).between(start, start + _RANGE_WIDTH - 1) for (start,) in ranges
    )
    return target.where(reduce(operator.or_, predicates, F.lit(False)))


def _filter_by_keys(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return rows.join(keys_df, keys_df.columns, how).select(*rows.columns)


def _check_missing_columns(
    source: DataFrame, target: DataFrame, evolve: bool
) -> list[str]:
    missing_columns = [name for name in target.columns if name not in source.columns]
    if missing_columns and not evolve:
        raise SchemaMismatchError(
            f"The source lacks {', '.join(missing_columns)} and schema evolution is off"
        )
    return missing_columns


def _build_merged_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str], evolve: bool
) -> DataFrame:
    """Project source rows onto the post-merge schema, filling missing columns from the matching target rows."""
    columns = target.columns + [
        name for name in source.columns if evolve and name not in target.columns
    ]
    if missing_columns := _check_missing_columns(source, target, evolve):
        source = source.join(target.select(*keys, *missing_columns), list(keys), "left")
    return source.select(*columns)
