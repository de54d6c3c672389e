from __future__ import annotations

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paystrata.llm import queries
from paystrata.llm.corpus import get_tokenizer_path
from paystrata.llm.packing import (
    Piece,
    assemble_sequences,
    fill_sequences,
    pack_documents,
    piece_lengths,
)
from paystrata.llm.tokens import TextEncoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
)

FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0\u2003\u3000.,!<7éíЯ×漢😀",
    " ",
    " ",
    "  ",
    "'s",
    "'",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"))


def group_rows(rows, key, order):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order]):
        assert row[order] == sum(prev.length for prev in groups[row[key]])
        groups[row[key]].append(row)
    return groups


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == expected


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    (ids,) = TextEncoder(path.read_text(encoding="utf-8")).encode(
        pa.array(["Two  Words, or three"])
    )
    assert (
        ids.tolist()
        == Tokenizer.from_file(str(path))
        .encode("Two  Words, or three", add_special_tokens=False)
        .ids
    )


def test_documents_are_split_only_when_they_fit_their_size_class_poorly():
    assert list(piece_lengths(250, 100, 12, 0.03)) == [100, 100, 50]
    assert list(piece_lengths(98, 100, 12, 0.03)) == [98]
    assert list(piece_lengths(80, 100, 12, 0.03)) == [50, 25, 5]
    assert list(piece_lengths(180, 100, 12, 1)) == [100, 80]


def test_sequence_of_size_class_k_holds_k_pieces():
    pieces = [
        Piece(0, 0, 0, 0, length, b"")
        for length in (60, 40, 30, 34, 26, 33, 70, 45, 20, 20, 20, 20, 20, 20)
    ]
    lengths = [
        [piece.length for piece in sequence]
        for sequence in fill_sequences(pieces, 100, 4)
    ]
    assert lengths == [[60], [40, 34], [30, 26, 33], [70], [20] * 5, [45, 20]]


def test_packing_round_trips_edge_case_and_duplicate_rows(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 5000), "same", "same", "nameless"]
    doc_ids = [*range(len(texts) - 3), 99, 99, None]
    pieces_df = pack_documents(
        documents(spark, texts, doc_ids).withColumn("length", F.lit("x")),
        get_tokenizer_path(),
        1,
        64,
    )
    assert "Exchange" not in get_executed_plan(pieces_df)
    rows = pieces_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df, 7, 64).collect()
    }
    for sequence_id, pieces in group_rows(rows, "sequence_id", "offset").items():
        assert sequences[sequence_id].piece_lengths == [row.length for row in pieces]
        padding = (7).to_bytes(4, "little") * (64 - sum(row.length for row in pieces))
        assert (
            sequences[sequence_id].ids == b"".join(row.ids for row in pieces) + padding
        )
    restored = [
        (
            pieces[0].doc_id,
            np.frombuffer(b"".join(row.ids for row in pieces), "<u4").tolist(),
        )
        for pieces in group_rows(rows, "doc_row", "start").values()
    ]
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert sorted(restored, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, []), get_tokenizer_path(), 1).collect() == []


def test_packed_sequences_query_packs_each_token_once_with_low_padding(
    spark, sample_dir, tokenizer
):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    pieces_by_doc = group_rows(rows, "doc_id", "start")
    for document in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        token_ids = np.array(
            [*tokenizer.encode(document["text"], add_special_tokens=False).ids, 1],
            "<u4",
        )
        pieces = pieces_by_doc.pop(document["doc_id"])
        assert (
            {row.doc_tokens for row in pieces}
            == {sum(row.length for row in pieces)}
            == {len(token_ids)}
        )
        assert all(
            row.ids_crc32 == zlib.crc32(token_ids[row.start : row.start + row.length])
            for row in pieces
        )
    token_counts = [
        sum(row.length for row in pieces)
        for pieces in group_rows(rows, "sequence_id", "offset").values()
    ]
    assert (
        not pieces_by_doc
        and max(token_counts) <= 2048
        and np.mean(token_counts) > 0.98 * 2048
    )
