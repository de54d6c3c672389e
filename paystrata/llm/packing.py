"""Harmonic bin packing of tokenised documents into training sequences (Lee and Lee, 1985).

A piece with `capacity / (k + 1) < length <= capacity / k` belongs to size class `k`, and a sequence of that class
holds exactly `k` pieces. Placement is independent across classes and partitions, so each task packs its own documents
with one open sequence per class, and neither text nor token ids are shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.llm.tokens import TextEncoder

_NUMERIC_COLUMNS = (
    "doc_id",
    "doc_row",
    "doc_tokens",
    "start",
    "length",
    "sequence_id",
    "offset",
)
_PARTITION_SHIFT = 33
_BATCH_TOKENS = 1 << 20


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    doc_row: int
    doc_tokens: int
    start: int
    length: int
    ids: bytes


def pack_documents(
    documents_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    num_classes: int = 12,
    max_padding: float = 0.03,
) -> DataFrame:
    """Tokenise each `text`, append `end_id`, and pack the ids into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `doc_row` (unique per input row), `doc_tokens`, the piece's `start` in its
    document and its `length`, its `sequence_id` and `offset` in that sequence, and its `ids` as little-endian uint32
    values. Documents are split according to `piece_lengths`. The output is deterministic for a given partitioning,
    including across task retries.

    A null or empty text yields only `end_id`, and a long text spans as many sequences as needed. Duplicate rows and
    rows with a null id are all packed and can be distinguished by `doc_row`. Other columns are ignored.
    """
    if capacity < 1 or num_classes < 1:
        raise ValueError("capacity and classes must be positive")
    tokenizer_broadcast = documents_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def split_documents(
        batch_iter: Iterator[pa.RecordBatch], base_id: int
    ) -> Iterator[Piece]:
        encoder = TextEncoder(tokenizer_broadcast.value)
        encoded_docs = (
            row
            for batch in batch_iter
            for row in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))
        )
        for doc_row, (doc_id, text_ids) in enumerate(encoded_docs, base_id):
            token_ids = np.append(text_ids, end_id).astype("<u4")
            start = 0
            for length in piece_lengths(
                len(token_ids), capacity, num_classes, max_padding
            ):
                yield Piece(
                    doc_id,
                    doc_row,
                    len(token_ids),
                    start,
                    length,
                    token_ids[start : start + length].tobytes(),
                )
                start += length

    def pack_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << _PARTITION_SHIFT
        sequences = enumerate(
            fill_sequences(split_documents(batch_iter, base_id), capacity, num_classes),
            base_id,
        )
        return map(_to_record_batch, batched(sequences, _BATCH_TOKENS // capacity + 1))

    sorted_df = documents_df.select(
        F.col("doc_id").cast("long"), "text"
    ).sortWithinPartitions("doc_id", "text")
    return sorted_df.mapInArrow(
        pack_partition,
        ", ".join([*(f"{name} long" for name in _NUMERIC_COLUMNS), "ids binary"]),
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one training row per `sequence_id`, with its padded `ids` and the `piece_lengths` for attention masks."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))
    )
    return pieces_df.groupBy("sequence_id").agg(
        padded_ids.alias("ids"), sorted_pieces["length"].alias("piece_lengths")
    )


def piece_lengths(
    num_tokens: int, capacity: int, num_classes: int, max_padding: float
) -> Iterator[int]:
    """Yield a document's piece lengths: full sequences first, then the remainder, split further to limit padding.

    An unsplit piece can waste up to half of its slot in a sequence. If the wasted fraction would exceed `max_padding`,
    a prefix that exactly fits the next class is split off. With `max_padding=1`, only documents over `capacity` are split.
    """
    while num_tokens:
        size_class = max(capacity // num_tokens, 1)
        slot_size = capacity // size_class
        fits_slot = (
            size_class >= num_classes
            or slot_size - num_tokens <= max_padding * slot_size
        )
        length = (
            min(num_tokens, slot_size) if fits_slot else capacity // (size_class + 1)
        )
        yield length
        num_tokens -= length


def fill_sequences(
    pieces: Iterable[Piece], capacity: int, num_classes: int
) -> Iterator[list[Piece]]:
    """Group class-`k` pieces into sequences of `k`. The last class holds all short pieces and uses next-fit packing.

    Pieces in sequences that are still open at the end are repacked using first-fit decreasing.
    """
    open_sequences: dict[int, list[Piece]] = defaultdict(list)
    last_class_tokens = 0
    for piece in pieces:
        size_class = min(capacity // piece.length, num_classes)
        if size_class == num_classes:
            if last_class_tokens + piece.length > capacity:
                yield open_sequences.pop(num_classes)
                last_class_tokens = 0
            last_class_tokens += piece.length
        open_sequences[size_class].append(piece)
        if len(open_sequences[size_class]) == size_class < num_classes:
            yield open_sequences.pop(size_class)

    repacked: list[list[Piece]] = []
    for piece in sorted(
        (piece for pending in open_sequences.values() for piece in pending),
        key=lambda piece: -piece.length,
    ):
        candidates = (
            sequence
            for sequence in repacked
            if sum(other.length for other in sequence) + piece.length <= capacity
        )
        if (sequence := next(candidates, None)) is None:
            repacked.append(sequence := [])
        sequence.append(piece)
    yield from repacked


def _to_record_batch(sequences: Iterable[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    numeric_rows, token_ids = [], []
    for sequence_id, pieces in sequences:
        offset = 0
        for piece in pieces:
            numeric_rows.append((*piece[:-1], sequence_id, offset))
            token_ids.append(piece.ids)
            offset += piece.length
    columns = [pa.array(column, pa.int64()) for column in zip(*numeric_rows)]
    return pa.record_batch(
        [*columns, pa.array(token_ids, pa.binary())], [*_NUMERIC_COLUMNS, "ids"]
    )
