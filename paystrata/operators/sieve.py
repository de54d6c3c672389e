"""Bloom filter pre-filtering, so only rows that a join or aggregation could affect are shuffled."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Bloom filter is capped at 2**19 64-bit words, regardless of the number of keys.
_ADDRESS_BITS = 19
_BITS_PER_KEY = 4


class BloomSplit(NamedTuple):
    """Rows split by a Bloom filter into possible matches (`candidates`) and definite non-matches (`others`)."""

    candidates: DataFrame
    others: DataFrame


def key_digest(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, aliased as `digest`. Equal keys of the same types have equal digests."""
    return F.xxhash64(*keys).alias("digest")


def find_duplicate_digests(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return digests shared by multiple rows, which include those of all duplicate keys. Nulls compare as equal."""
    return (
        rows.groupBy(key_digest(keys))
        .count()
        .where(F.col("count") > 1)
        .select("digest")
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], digests_df: DataFrame
) -> BloomSplit:
    """Split `rows`, without shuffling them, by whether their key digest may be in the `digest` column of `digests_df`.

    The digests are aggregated into a bounded-size Bloom filter, which is broadcast. There are no false negatives, but
    the false positive rate is about 5% at five million digests and rises beyond that. Candidates therefore still
    need an exact comparison.
    """
    word_idx, mask = _position(F.col("digest"))
    bloom_df = (
        digests_df.groupBy(word_idx.alias("_sieve_word"))
        .agg(F.bit_or(mask).alias("_sieve_bits"))
        .hint("broadcast")
    )
    word_idx, mask = _position(F.xxhash64(*keys))
    might_contain = (F.col("_sieve_word") == word_idx) & (
        F.col("_sieve_bits").bitwiseAND(mask) == mask
    )
    return BloomSplit(
        rows.join(bloom_df, might_contain, "left_semi"),
        rows.join(bloom_df, might_contain, "left_anti"),
    )


def _position(digest: Column) -> tuple[Column, Column]:
    """Return a digest's Bloom filter word index (from its high bits) and bit mask (from 6-bit slices of its low bits)."""
    bit_offsets = (
        F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    return F.shiftrightunsigned(digest, 64 - _ADDRESS_BITS), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )
