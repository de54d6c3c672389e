"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), trained in Spark and held in sorted hash arrays.

Texts are normalized to lowercase letters and combining marks, with each run of other characters collapsed to one space.
N-grams are encoded as UTF-32, so Spark can extract their contexts and suffixes with `substring`.

N-grams are never pruned. Models too large to broadcast stay in shared storage, and a join on the hashes fetches the
entries that each block of texts needs. Both paths use the same scoring arithmetic.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.llm import batches
from paystrata.llm.columns import unique_column_name, with_struct_fields
from paystrata.sources.scratch import materialize

_START, _SPACE = 0, ord(" ")
_SYMBOL_BYTES = 4
# Assumed alphabet size for the uniform base distribution that unigrams back off to.
_ALPHABET_SIZE = 1 << 12
_NGRAM_CHUNK_SIZE = 1 << 21
# Lookups are deduplicated per block, so larger blocks reduce shuffle volume but use more task memory.
_BLOCK_BYTES = 4 << 20
_ENTRY_SCHEMA = "corpus int, hash long, is_context boolean, value double"


class HashArray(NamedTuple):
    """A lookup table keyed by sorted 64-bit hashes and queried by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash in `keys`, or `default` if it is missing."""
        if not len(self.hashes):
            return np.full(len(keys), default)
        indices = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


class CharacterModel(NamedTuple):
    """The discounted probability of each n-gram's last character and the backoff weight of each context."""

    chances: HashArray
    backoffs: HashArray


class StoredModels(NamedTuple):
    """Models of any size as a DataFrame of probabilities and backoff weights, with the n-gram count per `corpus`."""

    entries: DataFrame
    sizes: np.ndarray

    def between(self, start: int, stop: int) -> StoredModels:
        """Return the models in the range [`start`, `stop`), reindexed from 0."""
        selected = self.entries.where(F.col("corpus").between(start, stop - 1))
        return StoredModels(
            selected.withColumn("corpus", F.col("corpus") - start),
            self.sizes[start:stop],
        )

    def load(self) -> list[CharacterModel]:
        """Collect the full models into driver memory."""
        entries = self.entries.toArrow()
        return [
            _entries_to_model(entries.filter(pc.field("corpus") == corpus))
            for corpus in range(len(self.sizes))
        ]


class _NgramChunk(NamedTuple):
    """A chunk of consecutive n-grams. `keys` holds the hashes of the distinct n-grams and their contexts, by length."""

    keys: list[tuple[np.ndarray, np.ndarray]]
    is_character: np.ndarray
    entry: np.ndarray
    runs: np.ndarray
    owners: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of characters in this chunk for each text in `owners`."""
        return np.add.reduceat(self.is_character[self.entry], self.runs, dtype=np.int64)

    def bits(self, model: CharacterModel) -> np.ndarray:
        """Return this chunk's negative log-likelihood under `model`, in bits, for each text in `owners`."""
        probs = np.full(len(self.is_character), 1 / _ALPHABET_SIZE)
        for ngram_hashes, context_hashes in self.keys:
            probs = (
                model.chances.get(ngram_hashes, 0.0)
                + model.backoffs.get(context_hashes, 1.0) * probs
            )
        return -np.add.reduceat(
            (np.log2(probs) * self.is_character)[self.entry], self.runs
        )


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count each `gram` of `order` characters over the full `text` of every row, grouped by integer `corpus` id."""
    partial_counts = texts.select(F.col("corpus").cast("int"), "text").mapInArrow(
        partial(_iter_count_batches, order=order), "corpus int, gram binary, count long"
    )
    return partial_counts.groupBy("corpus", "gram").agg(F.sum("count").alias("count"))


def estimate_models(counts: DataFrame, corpora: int, order: int) -> StoredModels:
    """Estimate an independent, unpruned model for each corpus in the output of `count_ngrams`.

    Lower-order n-grams use continuation counts: the number of distinct characters that precede them.
    """
    length = F.octet_length("gram") / _SYMBOL_BYTES
    starts = F.explode(
        F.lit([1 + _SYMBOL_BYTES * offset for offset in range(order - 1)])
    ).alias("start")
    suffixes = counts.select("corpus", "gram", starts).select(
        "corpus", F.substr("gram", "start").alias("gram")
    )
    continuation_counts = (
        suffixes.distinct()
        .groupBy("corpus", F.substr("gram", F.lit(1 + _SYMBOL_BYTES)).alias("gram"))
        .count()
    )
    context_window = Window.partitionBy(
        "corpus", F.substr("gram", F.lit(1), F.octet_length("gram") - _SYMBOL_BYTES)
    )
    stats_cols = {
        "length": length.cast("int"),
        "total": F.sum("count").over(context_window),
        "followers": F.count("*").over(context_window),
        "is_first": F.col("gram") == F.min("gram").over(context_window),
    }
    ngrams = materialize(
        counts.unionByName(continuation_counts).withColumns(stats_cols), "grams"
    )

    # Estimate Ney's discount from the number of n-grams seen exactly once and exactly twice.
    count_stats = np.zeros((3, corpora, order + 1), np.int64)
    rare_counts = (F.count_if(F.col("count") == frequency) for frequency in (1, 2))
    for corpus, n, *stats in (
        ngrams.groupBy("corpus", "length").agg(F.count("*"), *rare_counts).collect()
    ):
        count_stats[:, corpus, n] = stats
    n_distinct, singletons, doubletons = count_stats
    discounts = np.clip((singletons + 1) / (singletons + 2 * doubletons + 2), 0.1, 0.9)
    return StoredModels(
        ngrams.mapInArrow(
            partial(_iter_entry_batches, discounts=discounts), _ENTRY_SCHEMA
        ),
        n_distinct.sum(axis=1),
    )


def compute_cross_entropies(
    texts: pa.Array, models: Sequence[CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits per character of each full text (rows) under each model (columns), and the character counts.

    Texts with no letters have 0 characters and 0 bits.
    """
    bits = np.zeros((len(models), len(texts)))
    char_counts = np.zeros(len(texts), np.int64)
    for chunk in _iter_ngram_chunks(texts, order):
        char_counts[chunk.owners] += chunk.sizes()
        for model_bits, model in zip(bits, models):
            model_bits[chunk.owners] += chunk.bits(model)
    return (bits / np.maximum(char_counts, 1)).T, char_counts


def with_predictions(
    documents: DataFrame,
    models: list[CharacterModel] | StoredModels,
    order: int,
    judge: Callable[[np.ndarray, np.ndarray], pa.Array],
    prediction_type: str,
) -> DataFrame:
    """Score each `text` as in `compute_cross_entropies`, apply `judge`, and add the resulting struct fields as columns.

    In-memory models are shipped to the executors with the UDF. For stored models, the documents are first materialized
    to shared storage to keep their row and block ids stable.
    """
    if not isinstance(models, StoredModels):
        predict_udf = batches.make_text_udf(
            lambda texts: judge(*compute_cross_entropies(texts, models, order)),
            prediction_type,
        )
        return with_struct_fields(documents, predict_udf("text"))

    row_col, block_col, pred_col = (
        unique_column_name(documents, name) for name in ("row", "block", "verdict")
    )
    indexed = documents.withColumn(row_col, F.monotonically_increasing_id())
    indexed = materialize(
        indexed.withColumn(
            block_col, F.arrow_udf(_assign_block_ids, "long")("text", row_col)
        ),
        "texts",
    )
    texts = indexed.select(
        F.col(row_col).alias("row"), F.col(block_col).alias("block"), "text"
    )
    lookup_keys = texts.mapInArrow(
        partial(_iter_lookup_batches, order=order), "block long, hash long"
    )
    # Force a sort-merge join: both sides are far larger than the file sizes the planner uses to choose a broadcast.
    matched_entries = lookup_keys.join(models.entries.hint("merge"), "hash")
    blocks = (
        texts.withColumn("corpus", F.lit(-1))
        .unionByName(matched_entries, allowMissingColumns=True)
        .repartition("block")
    )
    predictions = blocks.sortWithinPartitions("block", "corpus").mapInArrow(
        partial(
            _iter_prediction_batches,
            corpora=len(models.sizes),
            order=order,
            judge=judge,
        ),
        f"row long, verdict {prediction_type}",
    )
    return with_struct_fields(
        indexed.join(predictions.toDF(row_col, pred_col), row_col), F.col(pred_col)
    ).drop(row_col, block_col, pred_col)


def _iter_entry_batches(
    stream: Iterator[pa.RecordBatch], discounts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each n-gram's discounted probability, plus one backoff weight per context, taken from its first n-gram."""
    for batch in stream:
        for length in pc.unique(batch["length"]).to_pylist():
            ngrams = batch.filter(pc.equal(batch["length"], length))
            symbols = (
                batches.texts_to_buffers(ngrams["gram"])[0]
                .view("<u4")
                .reshape(-1, length)
            )
            corpus, count, total, followers, is_first = (
                np.asarray(ngrams[name])
                for name in ("corpus", "count", "total", "followers", "is_first")
            )
            discount = discounts[corpus, length]
            columns = {
                "corpus": np.append(corpus, corpus[is_first]),
                "hash": np.append(
                    _hash_ngrams(symbols), _hash_ngrams(symbols[is_first, :-1])
                ).view(np.int64),
                "is_context": np.repeat([False, True], [len(ngrams), is_first.sum()]),
                "value": np.append(
                    (count - discount) / total, (discount * followers / total)[is_first]
                ),
            }
            yield pa.record_batch(columns)


def _entries_to_model(entries: pa.Table) -> CharacterModel:
    def build_hash_array(table: pa.Table) -> HashArray:
        hashes = table["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        return HashArray(hashes[order], table["value"].to_numpy()[order])

    is_context = entries["is_context"]
    return CharacterModel(
        build_hash_array(entries.filter(pc.invert(is_context))),
        build_hash_array(entries.filter(is_context)),
    )


def _assign_block_ids(texts: pa.Array, rows: pa.Array) -> pa.Array:
    """Assign each text to a block, using the block's first row id as the block id."""
    slices = batches.slice_texts(texts, _BLOCK_BYTES)
    return pa.concat_arrays(
        [pa.repeat(rows[block.start], block.stop - block.start) for block in slices]
    )


def _iter_lookup_batches(
    stream: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct n-gram and context hashes needed to score each block."""
    for block_id, group in _group_consecutive_rows(stream, "block"):
        chunks = _iter_ngram_chunks(
            pa.concat_arrays([batch["text"] for batch in group]), order
        )
        hashes = [
            pc.unique(hashes.view(np.int64))
            for chunk in chunks
            for key in chunk.keys
            for hashes in key
        ]
        lookup_keys = pc.unique(pa.chunked_array(hashes, pa.int64()))
        yield pa.record_batch(
            {"block": pa.repeat(block_id, len(lookup_keys)), "hash": lookup_keys}
        )


def _iter_prediction_batches(
    stream: Iterator[pa.RecordBatch],
    corpora: int,
    order: int,
    judge: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> Iterator[pa.RecordBatch]:
    """Yield the predictions for each block.

    A block's texts must come first, then its entries sorted by corpus, so a task holds one partial model at a time.
    """
    for _, block in _group_consecutive_rows(stream, "block"):
        tables = (
            (corpus, pa.Table.from_batches(group))
            for corpus, group in _group_consecutive_rows(block, "corpus")
        )
        _, texts = next(tables)
        chunks = list(_iter_ngram_chunks(texts["text"].combine_chunks(), order))
        char_counts = np.zeros(len(texts), np.int64)
        for chunk in chunks:
            char_counts[chunk.owners] += chunk.sizes()
        # Default to the uniform distribution, since a corpus with no letters has no model entries.
        bits = np.tile(char_counts * np.log2(_ALPHABET_SIZE), (corpora, 1))
        for corpus, entries in tables:
            model, bits[corpus] = _entries_to_model(entries), 0.0
            for chunk in chunks:
                bits[corpus, chunk.owners] += chunk.bits(model)
        predictions = judge((bits / np.maximum(char_counts, 1)).T, char_counts)
        yield pa.record_batch(
            {"row": texts["row"].combine_chunks(), "verdict": predictions}
        )


def _group_consecutive_rows(
    stream: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by `key_col` across batch boundaries, returning (key, batches) pairs."""
    parts = (
        batch[start:stop]
        for batch in stream
        for start, stop in pairwise(batches.run_offsets(batch[key_col].to_numpy()))
    )
    return groupby(parts, lambda part: part[key_col][0].as_py())


def _iter_ngram_chunks(texts: pa.Array, order: int) -> Iterator[_NgramChunk]:
    for ngrams, text_indices in _iter_ngrams(texts, order):
        codes, unique_indices = _factorize_hashes(_hash_ngrams(ngrams))
        distinct = ngrams[unique_indices]
        keys = [
            (_hash_ngrams(distinct[:, -n:]), _hash_ngrams(distinct[:, -n:-1]))
            for n in range(1, order + 1)
        ]
        run_starts = batches.run_offsets(text_indices)[:-1]
        yield _NgramChunk(
            keys, distinct[:, -1] != _START, codes, run_starts, text_indices[run_starts]
        )


def _iter_count_batches(
    stream: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in stream:
        for corpus in pc.unique(batch["corpus"]):
            texts = batch["text"].filter(pc.equal(batch["corpus"], corpus))
            for ngrams, _ in (
                chunk
                for part in batches.slice_texts(texts)
                for chunk in _iter_ngrams(texts[part], order)
            ):
                codes, unique_indices = _factorize_hashes(_hash_ngrams(ngrams))
                is_character = ngrams[unique_indices, -1] != _START
                distinct = ngrams[unique_indices[is_character]].astype("<u4")
                packed = batches.buffers_to_array(
                    distinct.ravel(),
                    np.arange(len(distinct) + 1) * order * _SYMBOL_BYTES,
                )
                columns = [
                    pa.repeat(corpus, len(distinct)),
                    packed.cast(pa.binary()),
                    np.bincount(codes)[is_character],
                ]
                yield pa.record_batch(columns, ["corpus", "gram", "count"])


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all n-grams in chunks of bounded size, with the index of each n-gram's source text.

    Each text is left-padded with start symbols; n-grams ending in a start symbol do not represent a character.
    """
    symbols, offsets = _encode_symbols(texts)
    padded = np.insert(symbols, np.repeat(offsets[:-1], order - 1), _START)
    padded_offsets = offsets + (order - 1) * np.arange(len(offsets))
    for start in range(order - 1, len(padded), _NGRAM_CHUNK_SIZE):
        ngrams = sliding_window_view(
            padded[start - order + 1 : start + _NGRAM_CHUNK_SIZE], order
        )
        yield ngrams, batches.offsets_to_parent_indices(
            np.clip(padded_offsets, start, start + len(ngrams))
        )


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize the texts and return their concatenated code points and offsets. Texts with no letters become empty."""
    strings = [
        f"{(text or b'').decode(errors='replace')} "
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    offsets = batches.sizes_to_offsets(np.fromiter(map(len, strings), np.int64))

    symbol_map = np.full(code_points.max() + 1, _SPACE, np.uint32)
    is_letter = np.zeros(code_points.max() + 1, bool)
    for code_point in pc.unique(pa.array(code_points)).to_pylist():
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            symbol_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    symbols = symbol_map[code_points]
    in_word = symbols != _SPACE
    has_letter = np.logical_or.reduceat(is_letter[code_points], offsets[:-1])
    keep_mask = (in_word | np.roll(in_word, 1)) & np.repeat(
        has_letter, np.diff(offsets)
    )
    return symbols[keep_mask], batches.sizes_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = batches.mix_hash64(np.full(1, ngrams.shape[1] + 1, np.uint64)).repeat(
        len(ngrams)
    )
    for symbols in ngrams.T:
        hashes = batches.mix_hash64(hashes + symbols)
    return hashes


def _factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the hashes, returning their codes and the index of one occurrence of each distinct hash."""
    encoded = pa.array(hashes).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[codes] = np.arange(len(hashes))
    return codes, unique_indices
