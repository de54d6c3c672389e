"""Tests for language identification. The languages and texts are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paystrata.llm import queries
from paystrata.llm.kneser_ney import (
    count_ngrams,
    compute_cross_entropies,
    estimate_models,
)
from paystrata.llm.language import identify_language, train_language_models
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column_by_id,
    documents,
    get_executed_plan,
    generate_text,
)

SYLLABLES = {
    "north": "sch ung ei ten keit ach pf ber",
    "south": "ción ado ña ll ue ra mente os",
}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (lang, generate_text(seed, 80, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(60)
    ]
    return train_language_models(
        spark.createDataFrame(
            [*rows, (None, "unlabelled"), ("north", None)], LABELLED_SCHEMA
        )
    )


def reference_cross_entropy(training_texts, text):
    """Compute cross-entropy under an interpolated Kneser-Ney trigram model. Expects texts of lowercase words."""

    def extract_trigrams(words):
        padded = f"^^{words} "
        return [padded[i : i + 3] for i in range(len(padded) - 2)]

    counts = {
        3: Counter(
            ngram for words in training_texts for ngram in extract_trigrams(words)
        )
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_prob(ngram):
        if not ngram:
            return 1 / 4096
        count_of_counts = Counter(counts[len(ngram)].values())
        discount = min(
            max(
                (count_of_counts[1] + 1)
                / (count_of_counts[1] + 2 * count_of_counts[2] + 2),
                0.1,
            ),
            0.9,
        )
        successor_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        discounted_count = max(counts[len(ngram)][ngram] - discount, 0)
        return (
            (
                discounted_count
                + discount * len(successor_counts) * compute_prob(ngram[1:])
            )
            / sum(successor_counts)
            if successor_counts
            else compute_prob(ngram[1:])
        )

    return -sum(
        math.log2(compute_prob(ngram)) for ngram in extract_trigrams(text)
    ) / len(extract_trigrams(text))


def test_cross_entropies_match_reference_implementation(spark):
    training_texts = ["the cat sat on the mat", "a cat ate the rat", "that hat"]
    texts = ["the rat sat", "zebra", "t"]
    counts = count_ngrams(
        documents(spark, training_texts).withColumn("corpus", F.lit(0)), 3
    )
    (model,) = estimate_models(counts, 1, 3).load()
    cross_entropies, lengths = compute_cross_entropies(
        pa.array(["The rat, SAT!", *texts[1:]]), [model], 3
    )
    assert cross_entropies[:, 0] == pytest.approx(
        [reference_cross_entropy(training_texts, text) for text in texts]
    )
    assert lengths.tolist() == [12, 6, 2]
    padded = [f"^^{words} " for words in training_texts]
    ngrams = {
        text[end - order : end]
        for text in padded
        for end in range(3, len(text) + 1)
        for order in (1, 2, 3)
    }
    assert (
        len(model.chances.hashes) == len(ngrams) and (model.backoffs.values > 0).all()
    )


def test_high_resource_language_does_not_change_low_resource_predictions(spark):
    small_corpus = [
        (lang, generate_text(seed, 12, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(40)
    ]
    rng = random.Random(0)
    letters = [chr(0x4E00 + i) for i in range(5000)]
    large_corpus = [("wide", "".join(rng.choices(letters, k=2000))) for _ in range(400)]
    input_df = documents(
        spark,
        [
            generate_text(seed, 30, syllables)
            for syllables in SYLLABLES.values()
            for seed in (98, 99)
        ],
    )

    def train_and_predict(rows):
        predictions_df = identify_language(
            input_df,
            train_language_models(spark.createDataFrame(rows, LABELLED_SCHEMA)),
        )
        return (
            predictions_df.orderBy("doc_id")
            .select("lang_pred", "rejected", "cross_entropy")
            .collect()
        )

    baseline = train_and_predict(small_corpus)
    assert [(row.lang_pred, row.rejected) for row in baseline] == [
        ("north", False)
    ] * 2 + [("south", False)] * 2
    assert train_and_predict(small_corpus + large_corpus) == baseline


def test_join_fallback_matches_broadcast_scoring(spark):
    rows = [
        (lang, generate_text(seed, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(30)
    ]
    training_df = spark.createDataFrame([*rows, ("nil", "")], LABELLED_SCHEMA)
    north, south = (
        generate_text(99, 40, syllables) for syllables in SYLLABLES.values()
    )
    texts = [north, south, south, f"{south} " * 16000, *EDGE_CASE_TEXTS]
    input_df = documents(spark, texts).withColumns(
        {"score": F.lit("old"), "_row": F.lit(1), "block": F.lit(2)}
    )
    broadcast_models = train_language_models(training_df)
    stored_models = train_language_models(training_df, broadcast_grams=0)
    expected_df = identify_language(input_df, broadcast_models)
    joined_df = identify_language(input_df, stored_models)
    assert "Join" in get_executed_plan(joined_df) and "Join" not in get_executed_plan(
        expected_df
    )
    assert (
        stored_models.limits.tolist() == broadcast_models.limits.tolist()
        and joined_df.dtypes == expected_df.dtypes
    )
    assert sorted(joined_df.collect()) == sorted(expected_df.collect())
    assert identify_language(documents(spark, []), stored_models).collect() == []


def test_identifies_known_languages_and_rejects_unknown(spark, models):
    north, south = (
        generate_text(99, 40, syllables) for syllables in SYLLABLES.values()
    )
    mostly_south = f"{north} " * 2000 + f"{south} " * 9000
    unknown_lang_texts = [
        "это совсем другой язык, которого никто не учил",
        generate_text(1, 50, "xy qwo zzi jv wyk"),
    ]
    texts = [
        north,
        north.upper(),
        south,
        south,
        mostly_south,
        *unknown_lang_texts,
        None,
        "",
        "12 ... \u0301 😀",
    ]
    input_df = documents(spark, texts).withColumns(
        {"score": F.lit("old"), "_fields": F.lit(1)}
    )
    rows = identify_language(input_df, models).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows[:5]] == [
        "north",
        "north",
        "south",
        "south",
        "south",
    ]
    assert [row.rejected for row in rows] == [False] * 5 + [True] * 5
    assert all(0.5 < row.score <= 1 for row in rows[:5])
    assert all(row.lang_pred in SYLLABLES and 0 <= row.score < 0.5 for row in rows[5:7])
    assert {(row.lang_pred, row.score, row["_fields"]) for row in rows[7:]} == {
        ("und", 0.0, 1)
    }


def test_filtering_on_prediction_evaluates_udf_once(spark, models):
    filtered_df = identify_language(documents(spark, []), models).where(
        "NOT rejected AND score > 0.1"
    )
    assert (
        get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
        and filtered_df.collect() == []
    )


@pytest.mark.parametrize(
    ("rows", "language"),
    [([], "und"), ([("one", "few words")], "one"), ([("nil", "")], "nil")],
)
def test_minimal_training_data_rejects_only_texts_without_letters(
    spark, rows, language
):
    trained_models = train_language_models(spark.createDataFrame(rows, LABELLED_SCHEMA))
    predictions = (
        identify_language(documents(spark, ["words", "?"]), trained_models)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (language, False),
        ("und", True),
    ]


def test_language_id_query_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = column_by_id(sample_dir, "documents", "lang")
    rows = queries.language_id(spark, sample_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(true_labels) and 0.15 < len(held_out) / len(rows) < 0.25
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) > 0.97 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.01 * len(held_out)
