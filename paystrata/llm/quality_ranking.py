"""Quality scores learned from pairwise preferences between documents (Bradley and Terry, 1952).

A document's utility (the `merit` column) is a weighted sum of its features, and the log-odds of preferring one document
to another equal their difference in utility. The weights minimise the logistic loss on pairwise feature differences.
Preferences only define a ranking, so the quality threshold is chosen afterwards, as a utility quantile of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.llm import batches
from paystrata.llm.batches import mix_hash64
from paystrata.llm.labels import resolve_labels
from paystrata.operators.joins import skew_safe_join

_BYTE_CLASSES = {
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "stops": b".,;:",
    "exclamations": b"!?",
    "markup": b"#*$%&<>{}[]\\^~=_@",
    "separators": b"|/",
    "line_ends": b"\n",
}
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES.values(), 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ]
)
# Histogram bins per unit of utility, and the magnitude at which utility is clipped. Together they bound the histogram size.
_STEPS, _MERIT_LIMIT = 100, 100


def with_features(documents_df: DataFrame) -> DataFrame:
    """Add `features`: character-class ratios and duplicate word, trigram and line ratios over the full `text`.

    A null text is treated as empty, and all ratios of an empty text are 0.
    """
    return documents_df.withColumn(
        "features", batches.make_text_udf(_extract_features, "array<double>")("text")
    )


def preferences_from_labels(
    labels_df: DataFrame, max_rows: int = 20_000, num_rounds: int = 3, seed: int = 0
) -> DataFrame:
    """Sample pairs of a good `winner_id` and a poor `loser_id` from at most `max_rows` labelled documents.

    Each round randomly pairs every document once, or a few times in the minority class, avoiding a cross join.
    """
    resolved_df = resolve_labels(labels_df).orderBy(F.xxhash64("doc_id"))
    good_ids, poor_ids = (
        resolved_df.where(F.col("good") == label)
        .limit(max_rows // 2)
        .toArrow()["doc_id"]
        for label in (True, False)
    )
    num_pairs = (
        max(len(good_ids), len(poor_ids)) if len(good_ids) and len(poor_ids) else 0
    )
    rng = np.random.default_rng(seed)
    permutations = [
        np.concatenate([rng.permutation(num_pairs) for _ in range(num_rounds)])
        for _ in range(2)
    ]
    winners, losers = (
        ids.take(indices % max(len(ids), 1))
        for ids, indices in zip((good_ids, poor_ids), permutations)
    )
    pairs = pa.table(
        {"winner_id": winners.cast(pa.int64()), "loser_id": losers.cast(pa.int64())}
    )
    return labels_df.sparkSession.createDataFrame(
        pairs if num_pairs else [], "winner_id long, loser_id long"
    )


def fit_utility_weights(
    features_df: DataFrame,
    preferences_df: DataFrame,
    max_pairs: int = 50_000,
    penalty: float = 1e-3,
) -> list[float]:
    """Fit feature weights on at most `max_pairs` preference pairs, with an L2 `penalty` on the standardised weights.

    Pairs with a null or unknown id are dropped. If none remain, the result is empty, which makes every utility 0.
    """
    pairs = preferences_df.select("winner_id", "loser_id").dropna()
    pairs = pairs.orderBy(F.xxhash64(*pairs.columns)).limit(max_pairs)
    doc_ids_df = F.broadcast(
        pairs.select(F.explode(F.array(*pairs.columns)).alias("doc_id"))
    )
    doc_features = (
        features_df.join(doc_ids_df, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
    )
    doc_features, pairs = doc_features.toArrow(), pairs.toArrow()
    indices = pa.table(
        [
            pc.index_in(ids, doc_features["doc_id"].combine_chunks())
            for ids in pairs.columns
        ],
        pairs.column_names,
    )
    if not (indices := indices.drop_null()).num_rows:
        return []
    features = np.stack(doc_features["features"].to_numpy())
    differences = (
        features[indices["winner_id"].to_numpy()]
        - features[indices["loser_id"].to_numpy()]
    )
    scale = np.sqrt((differences**2).mean(axis=0)) + 1e-2
    return (_minimise_logistic_loss(differences / scale, penalty) / scale).tolist()


def with_utility(features_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add the utility column `merit`, the weighted sum of the `features`."""
    terms = (F.col("features")[i] * weight for i, weight in enumerate(weights))
    return features_df.withColumn("merit", sum(terms, F.lit(0.0)))


def compute_utility_quantile(utility_df: DataFrame, quantile: float) -> float:
    """Return the utility at the given `quantile` of all rows, as closely as ties allow, or 0 for empty input."""
    thresholds, stats = _find_candidate_thresholds(
        utility_df.withColumn("good", F.lit(None).cast("boolean"))
    )
    return float(
        thresholds[np.abs(stats["rows"] - quantile * stats["rows"][-1]).argmin()]
    )


def find_best_utility_threshold(utility_df: DataFrame, labels_df: DataFrame) -> float:
    """Return the corpus utility quantile that misclassifies the fewest labels, breaking ties by the widest gap."""
    thresholds, stats = _find_candidate_thresholds(
        skew_safe_join(
            utility_df.select("doc_id", "merit"),
            resolve_labels(labels_df),
            "doc_id",
            "left",
        )
    )
    errors = stats["good"] + stats["poor"][-1] - stats["poor"]
    return float(thresholds[np.lexsort([-stats["gap"], errors])[0]])


def with_quality_score(utility_df: DataFrame, threshold: float) -> DataFrame:
    """Add `score`, the probability of being preferred to a document at the threshold, and `predicted` (1 if score >= 0.5).

    Scores depend only on the text, so duplicate texts get the same score, as do null and empty texts.
    """
    scored_df = utility_df.withColumn(
        "score", (1 + F.tanh((F.col("merit") - threshold) / 2)) / 2
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _find_candidate_thresholds(
    utility_df: DataFrame,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return candidate utility thresholds and, for each, its `gap` width and the row and label counts below it."""
    clipped_utility = F.least(
        F.greatest("merit", F.lit(-_MERIT_LIMIT)), F.lit(_MERIT_LIMIT)
    )
    count_exprs = {
        "rows": F.count("*"),
        "good": F.count_if("good"),
        "poor": F.count_if(~F.col("good")),
    }
    histogram = utility_df.groupBy(F.floor(clipped_utility * _STEPS).alias("step")).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    histogram = histogram.toArrow().sort_by("step")
    bins = histogram["step"].to_numpy()
    cumulative_counts = {
        name: batches.sizes_to_offsets(histogram[name].to_numpy())
        for name in count_exprs
    }
    if not len(bins):
        return np.zeros(1), cumulative_counts | {"gap": np.zeros(1)}
    gap_starts = np.append(bins[0], bins + 1)
    gap_ends = np.append(bins, bins[-1] + 1)
    return (gap_starts + gap_ends) / (2 * _STEPS), cumulative_counts | {
        "gap": gap_ends - gap_starts
    }


def _minimise_logistic_loss(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise the mean of `log(1 + exp(-difference @ weights))` plus the L2 penalty using Newton's method."""
    num_pairs, num_features = differences.shape
    weights = np.zeros(num_features)
    for _ in range(100):
        error_probs = (1 - np.tanh(differences @ weights / 2)) / 2
        gradient = penalty * weights - error_probs @ differences / num_pairs
        hessian = (
            differences.T * (error_probs * (1 - error_probs))
        ) @ differences / num_pairs + penalty * np.eye(num_features)
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _extract_features(texts: pa.Array) -> pa.Array:
    data, offsets = batches.texts_to_buffers(texts)
    num_classes = len(_BYTE_CLASSES) + 1
    match_positions = np.flatnonzero(_BYTE_TO_CLASS.astype(bool)[data])
    bin_indices = (
        batches.offsets_to_parent_indices(np.searchsorted(match_positions, offsets))
        * num_classes
        + _BYTE_TO_CLASS[data[match_positions]]
    )
    byte_counts = np.bincount(bin_indices, minlength=num_classes * len(texts)).reshape(
        -1, num_classes
    )[:, 1:]

    words = batches.WordSpans.of(texts)
    num_words = np.diff(words.firsts)
    text_indices = batches.offsets_to_parent_indices(words.firsts)
    hashes = words.hashes()
    line_ids = text_indices + np.searchsorted(
        np.flatnonzero(data == ord("\n")), words.starts
    )
    line_starts = batches.run_offsets(line_ids)[:-1]
    line_hashes = np.add.reduceat(hashes, line_starts) if len(hashes) else hashes
    in_same_text = text_indices[2:] == text_indices[:-2]
    trigram_hashes = mix_hash64(
        mix_hash64(mix_hash64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    )[in_same_text]
    adjacent_repeats = text_indices[1:][
        (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    ]
    word_counts = [
        _count_duplicates(hashes, text_indices, len(texts)),
        _count_duplicates(trigram_hashes, text_indices[2:][in_same_text], len(texts)),
        _count_duplicates(line_hashes, text_indices[line_starts], len(texts)),
        np.bincount(adjacent_repeats, minlength=len(texts)),
        np.bincount(text_indices[words.ends - words.starts > 24], minlength=len(texts)),
    ]
    ratios = np.vstack(
        [
            byte_counts.T / np.maximum(np.diff(offsets), 1),
            word_counts / np.maximum(num_words, 1),
        ]
    )
    # Square roots let a linear model respond almost as strongly to small amounts of noise as to large ones.
    features = np.vstack([ratios, np.sqrt(ratios), 1 / np.sqrt(1 + num_words)]).T
    return pa.FixedSizeListArray.from_arrays(features.ravel(), features.shape[1]).cast(
        pa.list_(pa.float64())
    )


def _count_duplicates(
    hashes: np.ndarray, text_indices: np.ndarray, texts: int
) -> np.ndarray:
    """Count the duplicate hashes in each text, excluding first occurrences."""
    index_bits = np.uint64(texts.bit_length())
    keys = np.sort(
        text_indices.astype(np.uint64) << (np.uint64(64) - index_bits)
        | hashes >> index_bits
    )
    duplicate_keys = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount(
        (duplicate_keys >> (np.uint64(64) - index_bits)).astype(np.int64),
        minlength=texts,
    )
