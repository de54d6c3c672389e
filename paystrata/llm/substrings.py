"""Exact substring deduplication with prefix-partitioned, word-level suffix trees.

The full suffix tree of the corpus is never built. As in ERA (Mansour et al., VLDB 2011), each prefix is extended until
few enough suffixes share it, prefixes are assigned to groups that fit in memory, and one task builds the subtrees of
each group. A deep internal node is a right-maximal repeat; a second tree over the words preceding its leaves extends
it to the left.

The trees are sparse, which reduces shuffle size sixfold without missing any duplicates. Of the suffixes that start in
a window, only the one whose leading words have the minimum hash (the window's anchor, or minimizer) becomes a leaf.
Identical windows select the same anchor, which is shuffled with all the words of the windows that selected it. Hashes
only select and partition suffixes; the trees compare the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.llm import batches
from paystrata.llm.batches import WordSpans, mix_hash64
from paystrata.llm.columns import document_key, unique_column_name, with_struct_fields
from paystrata.llm.suffix_tree import SuffixTree
from paystrata.operators.joins import skew_safe_join
from paystrata.session import scoped_settings
from paystrata.sources.scratch import materialize

_SLICE_BYTES = 6 << 20
# Number of hash bits used to count prefixes, which caps the table of hot prefixes at 64 MB. A collision only makes a
# prefix longer than necessary.
_SLOT_BITS = 24
_PREFIXES_PER_GROUP = 8
_TICKS_PER_PREFIX = 32
# The suffix shuffle is by far the largest. By default Spark would keep its files until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_LEAF_DTYPE = np.dtype(
    [
        ("ordinal", "<i8"),
        ("text_hash", "<i8"),
        ("start", "<i4"),
        ("back", "<i2"),
        ("ahead", "<i2"),
        ("salted", "?"),
    ]
)
_REPEAT_SCHEMA = "ordinal long, text_hash long, start long, stop long, window binary"
_REMOVAL_SCHEMA = "struct<text: string, n_words: long, n_removed: long, removed_spans: array<struct<start: long, stop: long>>>"


@dataclass(frozen=True)
class _WindowConfig:
    window_words: int
    anchor_words: int

    @property
    def choices(self) -> int:
        """Number of possible anchor start positions in a window."""
        return self.window_words - self.anchor_words + 1


def remove_repeats(
    documents: DataFrame,
    window_words: int = 20,
    anchor_words: int = 6,
    group_bytes: int = 16 << 20,
    max_tasks: int = 65_536,
) -> DataFrame:
    """Remove from `text` every word in a window of `window_words` words that also occurs earlier in the corpus.

    An occurrence is earlier if it has a smaller `doc_id` or starts earlier in the same document. Windows are matched
    against the original input, not the text left after removal. Adds `n_words` (before removal), `n_removed` and
    `removed_spans`, the maximal runs of removed words as zero-based positions with `stop` exclusive. The remaining text
    keeps its whitespace. `anchor_words` (maximum prefix length), `group_bytes` (size of the text a group's trees are
    built from) and `max_tasks` affect performance only. With more groups than `max_tasks`, each task processes several
    sequentially.

    Null and empty texts have no words and are returned unchanged; long texts are not truncated. Null ids sort last.
    Rows with the same id and text count as one document and get the same result; different texts that share an id are
    ordered by hash.
    """
    if not 1 <= window_words < 2**15 or min(anchor_words, group_bytes, max_tasks) < 1:
        raise ValueError(
            "window_words must lie between 1 and 32767, and the other sizes must be positive"
        )
    shape = _WindowConfig(window_words, min(anchor_words, window_words))
    texts = documents.select(document_key().alias("key"), "text").select(
        "key.*", "text"
    )

    key_col = unique_column_name(documents, "key")
    spans_col = unique_column_name(documents, "spans")
    repeats = (
        _find_repeated_spans(texts, shape, group_bytes, max_tasks)
        .groupBy("ordinal", "text_hash")
        .agg(F.collect_set(F.shiftleft("start", 32) + F.col("stop")).alias(spans_col))
        .select(F.struct("ordinal", "text_hash").alias(key_col), spans_col)
    )
    joined = skew_safe_join(
        documents.withColumn(key_col, document_key()), repeats, key_col, "left"
    )
    return with_struct_fields(
        joined, batches.make_text_udf(_remove_spans, _REMOVAL_SCHEMA)("text", spans_col)
    ).drop(key_col, spans_col)


def _find_repeated_spans(
    texts: DataFrame, shape: _WindowConfig, group_bytes: int, max_tasks: int
) -> DataFrame:
    """Return possibly overlapping word ranges that together cover every window with an earlier occurrence."""
    hot_slots, groups = _plan_prefixes(texts, shape, group_bytes)
    partition_suffixes = partial(
        _partition_suffixes, shape=shape, crowded=hot_slots, groups=groups
    )
    suffix_blocks = texts.mapInArrow(
        partition_suffixes, "group int, leaves int, block binary"
    )
    grouped = suffix_blocks.repartitionById(min(groups, max_tasks), "group").groupBy(
        "group"
    )
    with scoped_settings(texts.sparkSession, _SHUFFLE_CLEANUP_CONF):
        spans = materialize(
            grouped.applyInArrow(
                lambda blocks: _find_repeats_in_group(blocks, shape), _REPEAT_SCHEMA
            ),
            "repeats",
        )

    # For a salted prefix, each group only knows its local first occurrence of a window. Remove all but the global first.
    position_cols = ["ordinal", "text_hash", "start"]
    local_firsts = spans.where(F.col("window").isNotNull())
    global_firsts = (
        local_firsts.groupBy("window")
        .agg(F.min(F.struct(*position_cols)).alias("first"))
        .select("first.*")
    )
    return spans.where(F.col("window").isNull()).unionByName(
        local_firsts.join(global_firsts, position_cols, "left_anti")
    )


class _Anchors:
    """Anchor suffixes selected by the windows in a batch of texts. Positions are word offsets into the whole batch."""

    def __init__(self, texts: pa.Array, shape: _WindowConfig) -> None:
        self.words = WordSpans.of(texts)
        self._shape = shape
        self._hashes = np.append(
            self.words.hashes(), np.zeros(shape.window_words, np.uint64)
        )
        window_counts = np.maximum(
            np.diff(self.words.firsts) - shape.window_words + 1, 0
        )
        window_starts = batches.ranges(self.words.firsts[:-1], window_counts)
        window_anchors = self._lowest_ahead()[window_starts]
        run_offsets = batches.run_offsets(window_anchors)
        self.at = window_anchors[run_offsets[:-1]]
        self.first = window_starts[run_offsets[:-1]]
        self.stop = window_starts[run_offsets[1:] - 1] + shape.window_words
        self.salt = self._hashes.sum(keepdims=True)

    def _lowest_ahead(self) -> np.ndarray:
        """Return the sliding argmin of the prefix hash over the next `choices` positions, taking the leftmost on ties."""
        n_words = len(self.words.starts)
        prefix_hashes = np.zeros(n_words, np.uint64)
        for depth in range(self._shape.anchor_words):
            prefix_hashes = mix_hash64(
                prefix_hashes + self._hashes[depth : depth + n_words]
            )
        sliding_min = prefix_hashes << np.uint64(32) | np.arange(
            n_words, dtype=np.uint64
        )
        width = 1
        while width < self._shape.choices:
            step = min(width, self._shape.choices - width)
            sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
            width = width + step
        return sliding_min.astype(np.uint32).astype(np.int64)

    def prefixes(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the prefix hashes of the suffixes at `positions`, for each length from 1 to `anchor_words`."""
        prefix_hashes = np.zeros(len(positions), np.uint64)
        for depth in range(self._shape.anchor_words):
            prefix_hashes = mix_hash64(prefix_hashes + self._hashes[positions + depth])
            yield prefix_hashes


def _prefixes_to_slots(prefixes: np.ndarray) -> np.ndarray:
    return (prefixes >> np.uint64(64 - _SLOT_BITS)).astype(np.int32)


def _plan_prefixes(
    texts: DataFrame, shape: _WindowConfig, group_bytes: int
) -> tuple[np.ndarray, int]:
    """Return the hash slots of the hot prefixes that need splitting, and the number of groups.

    Sizes are estimated by systematic sampling weighted by shuffle bytes: a suffix emits its prefixes each time it takes
    the running byte total past another sampling interval (a tick). One pass thus covers prefixes of every length.
    """
    interval_bytes = max(1, group_bytes // (_PREFIXES_PER_GROUP * _TICKS_PER_PREFIX))
    total_slot = -1

    def sample_slots(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for chunk in batches.slice_texts(batch["text"]):
                anchors = _Anchors(batch["text"][chunk], shape)
                offsets = batches.sizes_to_offsets(
                    anchors.words.ends - anchors.words.starts + 1
                )
                running_bytes = batches.sizes_to_offsets(
                    offsets[anchors.stop]
                    - offsets[anchors.first]
                    + _LEAF_DTYPE.itemsize
                )
                sampled = np.repeat(
                    anchors.at,
                    np.diff(
                        (running_bytes + int(anchors.salt[0]) % interval_bytes)
                        // interval_bytes
                    ),
                )
                slots = [
                    np.full(len(sampled), total_slot, np.int32),
                    *map(_prefixes_to_slots, anchors.prefixes(sampled)),
                ]
                yield pa.record_batch({"slot": np.concatenate(slots)})

    slot_counts = (
        texts.select("text")
        .mapInArrow(sample_slots, "slot int")
        .groupBy("slot")
        .count()
    )
    hot_slots = slot_counts.where(F.col("count") > _TICKS_PER_PREFIX).toArrow()
    slots = hot_slots["slot"].to_numpy()
    counts = hot_slots["count"].to_numpy()
    min_groups = (
        int(counts[slots == total_slot].sum()) * interval_bytes // group_bytes + 1
    )
    return slots[slots != total_slot], max(
        min_groups, texts.sparkSession.sparkContext.defaultParallelism
    )


def _partition_suffixes(
    stream: Iterator[pa.RecordBatch],
    shape: _WindowConfig,
    crowded: np.ndarray,
    groups: int,
) -> Iterator[pa.RecordBatch]:
    """Partition anchors by their shortest non-hot prefix, emitting one compressed block per input slice and group.

    `crowded` holds the hash slots of the hot prefixes. A prefix that is still hot at full length, such as common
    boilerplate, is salted per input slice.
    """
    is_hot = np.zeros(1 << _SLOT_BITS, bool)
    is_hot[crowded] = True
    for batch in stream:
        for chunk in batches.slice_texts(batch["text"], _SLICE_BYTES):
            yield _pack_blocks_by_group(batch[chunk], shape, is_hot, groups)


def _pack_blocks_by_group(
    texts: pa.RecordBatch, shape: _WindowConfig, is_hot: np.ndarray, groups: int
) -> pa.RecordBatch:
    anchors = _Anchors(texts["text"], shape)
    partition_keys = np.zeros(len(anchors.at), np.uint64)
    salted = np.ones(len(anchors.at), bool)
    for prefix_hashes in anchors.prefixes(anchors.at):
        partition_keys[salted] = prefix_hashes[salted]
        salted &= is_hot[_prefixes_to_slots(prefix_hashes)]
    partition_keys[salted] += anchors.salt
    group_ids = (mix_hash64(partition_keys) % np.uint64(groups)).astype(np.int32)

    doc_idx = np.searchsorted(anchors.words.firsts, anchors.at, "right") - 1
    doc_keys = [texts[name].to_numpy()[doc_idx] for name in ("ordinal", "text_hash")]
    extents = [
        anchors.at - anchors.words.firsts[doc_idx],
        anchors.at - anchors.first,
        anchors.stop - anchors.at,
    ]
    leaves = np.rec.fromarrays([*doc_keys, *extents, salted], dtype=_LEAF_DTYPE)

    data, offsets = anchors.words.spaced()
    text_bytes = data.tobytes()
    compress = zstandard.ZstdCompressor(level=1).compress
    order = np.argsort(group_ids, kind="stable")
    group_offsets = batches.run_offsets(group_ids[order])

    def encode_block(leaf_idx: np.ndarray) -> bytes:
        text_slices = map(
            slice,
            offsets[anchors.first[leaf_idx]].tolist(),
            offsets[anchors.stop[leaf_idx]].tolist(),
        )
        return compress(
            b"".join(
                [leaves[leaf_idx].tobytes(), *map(text_bytes.__getitem__, text_slices)]
            )
        )

    packed, block_offsets = bytearray(), [0]
    for start, stop in pairwise(group_offsets):
        packed += encode_block(order[start:stop])
        block_offsets.append(len(packed))
    blocks = batches.buffers_to_array(
        np.frombuffer(packed, np.uint8), np.array(block_offsets)
    ).cast(pa.binary())
    leaf_counts = np.diff(group_offsets).astype(np.int32)
    return pa.record_batch(
        {
            "group": group_ids[order[group_offsets[:-1]]],
            "leaves": leaf_counts,
            "block": blocks,
        }
    )


def _unpack_blocks(blocks: pa.Table) -> tuple[np.ndarray, bytearray]:
    """Decompress a group's blocks into its leaves and their concatenated text, with a space after every word."""
    decompress = zstandard.ZstdDecompressor().decompress
    leaf_bytes, text_bytes = bytearray(), bytearray()
    for n_leaves, block in zip(blocks["leaves"].to_pylist(), blocks["block"]):
        payload = memoryview(decompress(block.as_buffer()))
        leaf_bytes += payload[: n_leaves * _LEAF_DTYPE.itemsize]
        text_bytes += payload[n_leaves * _LEAF_DTYPE.itemsize :]
    return np.frombuffer(leaf_bytes, _LEAF_DTYPE), text_bytes


def _find_repeats_in_group(blocks: pa.Table, shape: _WindowConfig) -> pa.Table:
    """Build a group's subtrees and return the repeated spans under their deep nodes.

    Rows with a null `window` are ranges to remove. The others are this group's first occurrences of salted windows.
    """
    leaves, text_bytes = _unpack_blocks(blocks)
    data = np.frombuffer(text_bytes, np.uint8)
    offsets = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    symbols = (
        batches.buffers_to_array(data, offsets).dictionary_encode().indices.to_numpy()
    )
    anchor_pos = (
        batches.sizes_to_offsets(leaves["back"].astype(np.int64) + leaves["ahead"])[:-1]
        + leaves["back"]
    )

    forward_tree = SuffixTree(symbols, anchor_pos, leaves["ahead"])
    candidates = np.flatnonzero(
        forward_tree.under_internal_node(shape.anchor_words) | leaves["salted"]
    )
    candidates = candidates[
        np.lexsort(
            [leaves[name][candidates] for name in ("start", "text_hash", "ordinal")]
        )
    ]
    leaves, anchor_pos = leaves[candidates], anchor_pos[candidates]
    corpus_rank = batches.offsets_to_parent_indices(
        batches.run_offsets(leaves[["ordinal", "text_hash", "start"]])
    )
    backward_tree = SuffixTree(symbols, anchor_pos - 1, leaves["back"], direction=-1)

    def build_spans(
        leaf_idx: np.ndarray,
        max_back: np.ndarray,
        min_back: np.ndarray,
        windows: pa.Array,
    ) -> pa.Table:
        start = leaves["start"][leaf_idx].astype(np.int64)
        span = {
            "start": start - max_back,
            "stop": start - min_back + shape.window_words,
            "window": windows,
        }
        return pa.table(
            {
                "ordinal": leaves["ordinal"][leaf_idx],
                "text_hash": leaves["text_hash"][leaf_idx],
                **span,
            }
        )

    # Windows that start `back` words before their anchors are equal if they share a node in both trees.
    max_back = np.full(len(candidates), -1)
    min_back = np.full(len(candidates), shape.choices)
    local_firsts = []
    for back in range(shape.choices):
        ahead = shape.window_words - back
        leaf_idx = np.flatnonzero((leaves["back"] >= back) & (leaves["ahead"] >= ahead))
        window_keys = (
            forward_tree.nodes(ahead)[candidates[leaf_idx]] * len(candidates)
            + backward_tree.nodes(back)[leaf_idx]
        )
        _, first_idx, inverse = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        duplicates = leaf_idx[
            corpus_rank[leaf_idx] > corpus_rank[leaf_idx[first_idx]][inverse]
        ]
        max_back[duplicates], min_back[duplicates] = back, np.minimum(
            min_back[duplicates], back
        )

        salted_idx = leaf_idx[first_idx][leaves["salted"][leaf_idx[first_idx]]]
        text_slices = map(
            slice,
            offsets[anchor_pos[salted_idx] - back].tolist(),
            offsets[anchor_pos[salted_idx] + ahead].tolist(),
        )
        local_firsts.append(
            build_spans(
                salted_idx,
                back,
                back,
                pa.array(map(text_bytes.__getitem__, text_slices), pa.binary()),
            )
        )

    # All windows of an anchor overlap, so its duplicate windows form a single range.
    matched = np.flatnonzero(max_back >= 0)
    return pa.concat_tables(
        [
            build_spans(
                matched,
                max_back[matched],
                min_back[matched],
                pa.nulls(len(matched), pa.binary()),
            ),
            *local_firsts,
        ]
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's word ranges and remove them, along with the whitespace on one side of each range."""
    words = WordSpans.of(texts)
    word_counts = np.diff(words.firsts).tolist()
    text_offsets = batches.texts_to_buffers(texts)[1]
    results = []
    for i, (original_text, text_spans) in enumerate(
        zip(texts.cast(pa.large_binary()).to_pylist(), spans)
    ):
        if not text_spans.is_valid:
            results.append((original_text, word_counts[i], 0, []))
            continue
        starts, stops = _merge_ranges(np.sort(text_spans.values.to_numpy()))
        first_word = words.firsts[i]
        fragments = []
        position = text_offsets[i]
        for start, stop in zip(starts, stops):
            if stop < word_counts[i]:
                fragments.append(
                    words.data[position : words.starts[first_word + start]]
                )
                position = words.starts[first_word + stop]
            else:
                fragments.append(
                    words.data[
                        position : (
                            words.ends[first_word + start - 1] if start else position
                        )
                    ]
                )
                position = text_offsets[i + 1]
        fragments.append(words.data[position : text_offsets[i + 1]])
        results.append(
            (
                b"".join(fragments),
                word_counts[i],
                sum(stops) - sum(starts),
                list(zip(starts, stops)),
            )
        )
    cleaned_texts, n_words, n_removed, removed_spans = zip(*results)
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    columns = [
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        n_words,
        n_removed,
        pa.array(removed_spans, spans_type),
    ]
    return pa.StructArray.from_arrays(
        columns, ["text", "n_words", "n_removed", "removed_spans"]
    )


def _merge_ranges(packed: np.ndarray) -> tuple[list[int], list[int]]:
    """Merge overlapping or adjacent sorted ranges, each packed as `start << 32 | stop`, and return the starts and stops."""
    starts = packed >> 32
    max_stops = np.maximum.accumulate(packed & 0xFFFFFFFF)
    gaps = starts[1:] > max_stops[:-1]
    return (
        starts[np.append(True, gaps)].tolist(),
        max_stops[np.append(gaps, True)].tolist(),
    )
