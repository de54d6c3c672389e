"""Near-duplicate detection with SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance `k` are split into `k // 2 + 1` segments, some segment differs in at most
one bit (Zhang et al., HmSearch, SSDBM 2013). Each distinct segment is indexed once per bit with that bit replaced by a
wildcard, and an equi-join on these variants finds the segments one bit apart. Fingerprints that share a segment, or
have such neighbouring segments, form a candidate bucket that is verified exactly. Oversized buckets are split
recursively on the unused bits, so no match is missed and no task holds an unbounded group.

The joined tables grow with the corpus. The planner estimates their size from their files, but as hash tables they are
many times larger, so they always use sort-merge joins and are never broadcast through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.graph.components import connected_components
from paystrata.llm import batches
from paystrata.llm.columns import document_key, unique_column_name
from paystrata.operators.joins import skew_safe_join
from paystrata.sources.scratch import materialize

_HASH_SEED = 42
_BIT_MASKS = [*(1 << position for position in range(63)), -(1 << 63)]
_ALL_BITS = -1
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles as a signed long.

    Only ASCII letters are lower-cased. A bit is set if it is set in over half of the shingles' XXH64 hashes, counting
    duplicates. A text with fewer than `shingle_words` words is a single shingle; null or blank text has fingerprint 0.
    """
    return batches.make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 2048,
) -> DataFrame:
    """Return each input row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `bucket_limit` affects performance
    only. Null and blank texts are matched like any other, so they share a group. Rows with duplicate ids are each
    grouped by their own text. `component_id` is null only if every id in the group is null. Other columns are ignored.
    """
    grouped = _assign_duplicate_groups(
        documents, shingle_words, max_distance, bucket_limit
    )
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 2048,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each `find_near_duplicate_groups` group, preserving all columns."""
    # Using top-level key columns instead of a struct lets dropDuplicates and the join share one shuffle.
    key_cols = {
        unique_column_name(documents, field): document_key()[field]
        for field in ("ordinal", "text_hash")
    }
    grouped = _assign_duplicate_groups(
        documents, shingle_words, max_distance, bucket_limit
    )
    leaders = (
        grouped.where(F.col("key") == F.col("leader.key"))
        .select("key.*")
        .toDF(*key_cols)
        .distinct()
        .hint("merge")
    )
    return (
        documents.withColumns(key_cols)
        .dropDuplicates(list(key_cols))
        .join(leaders, list(key_cols), "left_semi")
        .drop(*key_cols)
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, bucket_limit: int = 2048
) -> DataFrame:
    """Assign a `component` label to each distinct `fingerprint` within `max_distance` bits of another."""
    if not 0 <= max_distance < 8:
        raise ValueError("max_distance must lie between 0 and 7")
    buckets = reduce(
        DataFrame.union,
        _iter_bounded_buckets(fingerprints, max_distance // 2 + 1, bucket_limit),
    )
    members = (
        buckets.groupBy("bucket")
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
    )
    edges = members.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance),
        "fingerprint long, neighbour long",
    )
    return connected_components(edges)


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each row's id, key and fingerprint, with the key and id of its group's first document as `leader`."""
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    fingerprinted = materialize(
        documents.select("doc_id", document_key().alias("key"), fingerprint_col),
        "fingerprints",
    )
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(F.struct("key", "doc_id")).alias("leader")
        ),
        "copies",
    )
    components = cluster_fingerprints(
        distinct.select("fingerprint"), max_distance, bucket_limit
    )
    clustered = materialize(
        distinct.join(components.hint("merge"), "fingerprint"), "linked"
    )
    component_leaders = clustered.groupBy("component").agg(
        F.min("leader").alias("leader")
    )
    reassigned = skew_safe_join(
        clustered.drop("leader"), component_leaders.hint("merge"), "component"
    ).select(distinct.columns)
    fingerprint_leaders = (
        distinct.union(reassigned)
        .groupBy("fingerprint")
        .agg(F.min("leader").alias("leader"))
    )
    return skew_safe_join(
        fingerprinted, fingerprint_leaders.hint("merge"), "fingerprint"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = batches.WordSpans.of(pc.ascii_lower(texts))
    data, offsets = words.spaced()
    word_counts = np.diff(words.firsts)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    starts = batches.ranges(words.firsts[:-1], shingle_counts)
    text_idx = np.repeat(np.arange(len(texts)), shingle_counts)
    stops = np.minimum(starts + shingle_words, words.firsts[text_idx + 1])
    shingles = map(
        data.tobytes().__getitem__,
        map(slice, offsets[starts].tolist(), (offsets[stops] - 1).tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(starts)
    )
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
        ).view("<i8")
    )


def _iter_bounded_buckets(
    fingerprints: DataFrame, n_segments: int, bucket_limit: int
) -> Iterator[DataFrame]:
    """Yield size-bounded buckets such that every near-duplicate pair shares one. `unused` masks the bits left to split on."""
    bucket = F.lit(0).cast("long").alias("bucket")
    unused = F.lit(_ALL_BITS).cast("long").alias("unused")
    pending, masks = fingerprints.select("fingerprint", bucket, unused), [_ALL_BITS]
    while masks:
        members = _split_buckets(
            pending, {mask: _split_mask(mask, n_segments) for mask in masks}
        )
        bucket_sizes = members.groupBy("bucket").count().where(F.col("count") > 1)
        members = materialize(
            skew_safe_join(members, bucket_sizes.hint("merge"), "bucket"), "buckets"
        )
        needs_split = (F.col("count") > bucket_limit) & (
            F.bit_count("unused") >= n_segments
        )
        yield members.where(~needs_split).select("bucket", "fingerprint")
        pending = members.where(needs_split).drop("count")
        masks = [mask for (mask,) in pending.select("unused").distinct().collect()]


def _split_mask(mask: int, n_segments: int) -> list[int]:
    bits = [bit for bit in _BIT_MASKS if mask & bit]
    return [
        sum(bits[len(bits) * i // n_segments : len(bits) * (i + 1) // n_segments])
        for i in range(n_segments)
    ]


def _split_buckets(members: DataFrame, mask_splits: dict[int, list[int]]) -> DataFrame:
    """Split each bucket into one sub-bucket per segment value and one per pair of values that differ in one bit."""
    masks = F.coalesce(
        *(
            F.when(F.col("unused") == mask, F.lit(split).cast("array<long>"))
            for mask, split in mask_splits.items()
        )
    )
    segments = members.withColumn("mask", F.explode(masks)).withColumns(
        {
            "segment": F.col("fingerprint").bitwiseAND(F.col("mask")),
            "unused": F.col("unused").bitwiseXOR(F.col("mask")),
        }
    )
    variants = (
        segments.select("bucket", "mask", "segment")
        .distinct()
        .withColumn("wildcard", F.explode(F.lit(_BIT_MASKS)))
        .where(F.col("mask").bitwiseAND(F.col("wildcard")) != 0)
        .withColumn("variant", F.col("segment").bitwiseOR(F.col("wildcard")))
    )
    # A variant matches at most two segments, one per value of the wildcard bit, so this join cannot be skewed.
    join_keys = ["bucket", "mask", "wildcard", "variant"]
    is_bit_set = F.col("segment") == F.col("variant")
    # Prevent a broadcast via the driver: the planner estimates exploded rows at their input size, 64 times too small.
    zero_bit_variants = variants.where(~is_bit_set).hint("merge")
    shared_variants = (
        variants.where(is_bit_set)
        .select(join_keys)
        .join(zero_bit_variants, join_keys, "left_semi")
    )
    neighbours = materialize(shared_variants, "variants").withColumn(
        "segment",
        F.explode(F.array("variant", F.col("variant").bitwiseXOR(F.col("wildcard")))),
    )

    def assign_bucket(df: DataFrame, *key_cols: str) -> DataFrame:
        return df.select(
            "fingerprint",
            F.xxhash64("bucket", "mask", *key_cols).alias("bucket"),
            "unused",
        )

    paired = skew_safe_join(
        segments, neighbours.hint("merge"), ["bucket", "mask", "segment"]
    )
    return assign_bucket(segments, "segment").union(
        assign_bucket(paired, "variant", "wildcard")
    )


def _verify_candidate_pairs(
    stream: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket and emit, in both directions, a minimal set of edges connecting the matches."""
    for batch in stream:
        bucket_sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for chunk in batches.slice_by_size(bucket_sizes**2, 1 << 22):
            members = batch["members"][chunk].flatten().to_numpy()
            offsets = batches.sizes_to_offsets(bucket_sizes[chunk])
            next_idx = np.arange(1, len(members) + 1)
            pair_counts = (
                offsets[batches.offsets_to_parent_indices(offsets) + 1] - next_idx
            )
            left = np.repeat(members, pair_counts)
            right = members[batches.ranges(next_idx, pair_counts)]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            leaves, roots = _to_star_edges(left[is_match], right[is_match])
            yield pa.record_batch(
                {
                    "fingerprint": np.append(leaves, roots),
                    "neighbour": np.append(roots, leaves),
                }
            )


def _to_star_edges(
    source: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the edges `(source, other)` with one from each node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.append(source, other), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = nodes != nodes[root]
    return nodes[is_leaf], nodes[root][is_leaf]
