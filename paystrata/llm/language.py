"""Language identification by lowest cross-entropy under per-language character n-gram models, with a rejection threshold.

Thresholds are calibrated per language on held-out labelled texts. Their cross-entropy under their own model gives the
in-language baseline, and their cross-entropy under the runner-up model approximates that of an unknown language.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.llm.kneser_ney import (
    CharacterModel,
    StoredModels,
    count_ngrams,
    estimate_models,
    with_predictions,
)
from paystrata.sources.scratch import materialize

UNDETERMINED = "und"

_MAX_LANGUAGES = 2_000
_CALIBRATION_FOLDS = 10
# Approximate standard deviation of the per-character loss in bits. A text of n characters gets a tolerance of this / sqrt(n).
_MARGIN_BITS = 6.0
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, rejected: boolean, cross_entropy: double, runner_up: double>"


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models and their rejection thresholds (`limits`) in bits per character."""

    languages: list[str]
    order: int
    models: list[CharacterModel] | StoredModels
    limits: np.ndarray


def train_language_models(
    labelled_df: DataFrame,
    order: int = 4,
    broadcast_grams: int = 2_000_000,
    false_rejection_rate: float = 0.001,
) -> LanguageModels:
    """Train one model per language on the full `text` of every row with a non-null `lang`, including duplicates.

    Models with at most `broadcast_grams` n-grams in total are loaded and broadcast. Larger models stay in shared
    storage and are joined to the texts, which is more expensive but gives the same predictions.

    A language's rejection threshold is the midpoint of its texts' median cross-entropy under their own model and under
    the runner-up. It is raised if the fraction of texts above it would exceed `false_rejection_rate`.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    labelled_df = labelled_df.select("lang", "text").where(F.col("lang").isNotNull())
    languages = sorted(
        lang
        for (lang,) in labelled_df.select("lang").distinct().take(_MAX_LANGUAGES + 1)
    )
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"lang has over {_MAX_LANGUAGES} values")
    if not languages:
        return LanguageModels([], order, [], np.zeros(0))

    # Corpus n holds all texts of language n. Corpus n + len(languages) excludes those held out for calibration.
    lang_index = F.array_position(F.lit(languages), F.col("lang")) - 1
    is_holdout = F.xxhash64("text") % _CALIBRATION_FOLDS == 0
    fold_counts_df = count_ngrams(
        labelled_df.withColumn(
            "corpus",
            F.when(is_holdout, lang_index).otherwise(lang_index + len(languages)),
        ),
        order,
    )
    corpus_ids = F.explode(
        F.array_distinct(F.array("corpus", F.col("corpus") % len(languages)))
    )
    counts_df = (
        fold_counts_df.withColumn("corpus", corpus_ids)
        .groupBy("corpus", "gram")
        .agg(F.sum("count").alias("count"))
    )
    stored_models = estimate_models(
        materialize(counts_df, "grams"), 2 * len(languages), order
    )

    def get_models(first_corpus: int) -> list[CharacterModel] | StoredModels:
        models = stored_models.between(first_corpus, first_corpus + len(languages))
        return models.load() if models.sizes.sum() <= broadcast_grams else models

    calibration_models = LanguageModels(
        languages, order, get_models(len(languages)), np.full(len(languages), np.inf)
    )
    limits = _calibrate_thresholds(
        calibration_models, labelled_df.where(is_holdout), false_rejection_rate
    )
    return replace(calibration_models, models=get_models(0), limits=limits)


def identify_language(documents_df: DataFrame, models: LanguageModels) -> DataFrame:
    """Add `lang_pred`, `score`, `rejected`, and the two lowest bits per character as `cross_entropy` and `runner_up`.

    `score` is the predicted language's normalised likelihood in [0, 1], scaled down as the text nears that language's
    threshold. A text above the threshold is `rejected` but keeps its prediction. Ties are broken by language name.

    A text that is null or has no letters is "und", scores 0 and is rejected. Only `text` is read, and it is never
    truncated. If no language was trained, every text is "und", but those containing a letter are not rejected.
    """
    predict = partial(_predict_language, models.languages, models.limits)
    return with_predictions(
        documents_df, models.models, models.order, predict, _PREDICTION_SCHEMA
    )


def _predict_language(
    languages: list[str], limits: np.ndarray, bits: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Build the struct of prediction columns that `identify_language` adds."""
    # Pad with two columns of infinite cross-entropy in case there are fewer than two languages.
    bits = np.hstack([bits, np.full((len(sizes), 2), np.inf)])
    best_index, (best_bits, runner_up_bits) = (
        bits.argmin(axis=1),
        np.sort(bits, axis=1)[:, :2].T,
    )
    has_prediction = (sizes > 0) & np.isfinite(best_bits)
    best_bits = np.where(has_prediction, best_bits, 0.0)
    tolerance = _MARGIN_BITS / np.sqrt(np.maximum(sizes, 1))
    margin = np.append(limits, np.inf)[best_index] + tolerance - best_bits
    normaliser = np.exp2(
        (best_bits[:, None] - bits) * np.maximum(sizes, 1)[:, None]
    ).sum(axis=1)
    columns = {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(
            np.where(has_prediction, best_index, len(languages))
        ),
        "score": np.where(
            has_prediction, (1 + np.tanh(margin)) / 2 / np.maximum(normaliser, 1), 0.0
        ),
        "rejected": (sizes == 0) | (margin < 0),
        "cross_entropy": pa.array(best_bits, mask=~has_prediction),
        "runner_up": pa.array(
            runner_up_bits, mask=~(has_prediction & np.isfinite(runner_up_bits))
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _calibrate_thresholds(
    models: LanguageModels, holdout_df: DataFrame, false_rejection_rate: float
) -> np.ndarray:
    """Compute thresholds from correctly classified held-out texts. A language with none gets the highest threshold."""
    # Round to bound the number of distinct values that an exact percentile holds in memory.
    best_bits = F.round("cross_entropy", 2)
    runner_up_bits = F.round("runner_up", 2)
    midpoint = (
        F.median(best_bits)
        + F.coalesce(F.median(runner_up_bits), 3 * F.median(best_bits))
    ) / 2
    correct_df = identify_language(holdout_df, models).where(
        F.col("lang_pred") == F.col("lang")
    )
    limits = correct_df.groupBy("lang").agg(
        F.greatest(midpoint, F.percentile(best_bits, 1 - false_rejection_rate)).alias(
            "limit"
        )
    )
    limits = dict(limits.dropna().collect())
    return np.array(
        [
            limits.get(lang, max(limits.values(), default=np.inf))
            for lang in models.languages
        ]
    )
