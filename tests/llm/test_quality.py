"""Tests for quality rules and scoring. The low-quality texts in this module are synthetic."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paystrata.llm import quality_ranking as ranking
from paystrata.llm import queries
from paystrata.llm.quality_rules import (
    BaseRule,
    DecisionList,
    apply_quality_rules,
    fit_decision_list,
    learn_quality_rules,
)
from paystrata.llm.thresholds import Condition, Examples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column_by_id,
    documents,
    get_executed_plan,
    generate_text,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def counts_of(row):
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
        row.base_failed,
    )


def test_edge_case_counts_match_python_reference(spark):
    half_repeated = " ".join([*map(str, range(26)), *"abcdefghijklm" * 2])
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "l\n \n \nl\nl\r\nl",
        half_repeated,
        generate_text(1, 60_000),
    ]
    input_df = documents(spark, texts).withColumns(
        {"kept": F.lit("old"), "n_words": F.lit("old"), "_fields": F.lit(1)}
    )
    rows = apply_quality_rules(input_df, DecisionList()).orderBy("doc_id").collect()
    assert list(map(counts_of, rows)) == list(map(plain_counts, texts))
    assert all(row.kept is not row.base_failed and row["_fields"] == 1 for row in rows)


def test_decision_list_learns_conjunction_and_single_condition_despite_label_noise():
    rng = np.random.default_rng(0)
    features = dict(zip("xyz", rng.random((3, 3000))))
    y_true = (features["x"] > 0.7) & (features["y"] <= 0.4) | (features["z"] > 0.9)
    rules = fit_decision_list(
        Examples(features, y_true ^ (rng.random(3000) < 0.02)), min_support=0.005
    ).rules
    y_pred = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (y_pred == y_true).mean() > 0.99 and len(rules) <= 3


def test_reports_first_matching_rule_in_single_native_pass(spark, sample_dir):
    rules = DecisionList(
        (
            (Condition("capital_share", True, 0.5),),
            (Condition("symbols_per_word", True, 0.5),),
        )
    )
    rows = apply_quality_rules(
        documents(spark, ["LOUD#", "calm#", "calm"]), rules, BaseRule(min_words=1)
    ).collect()
    expected = [
        ("capital_share > 0.5", False),
        ("symbols_per_word > 0.5", False),
        (None, True),
    ]
    assert [(row.failed_rule, row.kept) for row in rows] == expected
    plan = get_executed_plan(
        apply_quality_rules(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), rules
        ).where("kept")
    )
    assert not re.search("Python|Exchange", plan) and plan.count("Generate") == 1


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 1)], [(None, 0), (0, None), (1, 0), (1, 1), (7, 0)]]
)
def test_uninformative_labels_yield_no_rules_and_neutral_scores(spark, labels):
    input_df = documents(spark, ["a", "b"])
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    assert learn_quality_rules(input_df, labels) == DecisionList()
    features_df = ranking.with_features(input_df)
    utility_df = ranking.with_utility(
        features_df,
        ranking.fit_utility_weights(
            features_df, ranking.preferences_from_labels(labels)
        ),
    )
    scored_df = ranking.with_quality_score(
        utility_df, ranking.find_best_utility_threshold(utility_df, labels)
    )
    assert [(row.score, row.predicted) for row in scored_df.collect()] == [(0.5, 1)] * 2


def test_learns_no_rules_for_documents_rejected_by_base_rule(spark):
    input_df = documents(
        spark,
        [
            *(generate_text(seed, 80) for seed in range(6)),
            *(f"SPAM{seed} " * 80 for seed in range(6)),
        ],
    )
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < 6)) for doc_id in range(12)], LABELS_SCHEMA
    )
    assert (
        learn_quality_rules(input_df, labels)
        == DecisionList()
        != learn_quality_rules(input_df, labels, BaseRule(0, 100))
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    labels = spark.createDataFrame([(1, 0), (2, 1)], LABELS_SCHEMA)
    assert (
        apply_quality_rules(empty_df, learn_quality_rules(empty_df, labels)).collect()
        == []
    )
    features_df = ranking.with_features(empty_df)
    utility_df = ranking.with_utility(
        features_df,
        ranking.fit_utility_weights(
            features_df, ranking.preferences_from_labels(labels)
        ),
    )
    assert (
        ranking.with_quality_score(
            utility_df, ranking.compute_utility_quantile(utility_df, 0.5)
        ).collect()
        == []
    )


def test_quality_rules_query_matches_reference_counts_and_keeps_good_documents(
    spark, sample_dir
):
    texts = column_by_id(sample_dir, "documents", "text")
    quality = column_by_id(sample_dir, "labels", "quality")
    rows = queries.quality_rules(spark, sample_dir).collect()
    assert {row.doc_id: counts_of(row) for row in rows} == {
        doc_id: plain_counts(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept for row in rows if row.base_failed)
    labelled_rows = [
        row for row in rows if row.doc_id in quality and not row.base_failed
    ]
    assert np.mean([row.kept == quality[row.doc_id] for row in labelled_rows]) > 0.98


def test_learned_rules_generalise_to_held_out_documents(spark, sample_dir):
    input_df, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(
        input_df, labels.where("doc_id % 2 = 0"), BaseRule(0, 100)
    )
    rows = apply_quality_rules(
        input_df.join(labels, "doc_id").where("doc_id % 2 = 1"), rules
    ).collect()
    assert np.mean([(row.failed_rule is None) == row.quality for row in rows]) > 0.96


def test_recovers_utility_weights_from_pairwise_preferences(spark):
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(300, 3))
    pairs = rng.integers(300, size=(8000, 2))
    swap_mask = (
        rng.logistic(size=8000)
        > (features[pairs[:, 0]] - features[pairs[:, 1]]) @ weights
    )
    pairs[swap_mask] = pairs[swap_mask, ::-1]
    features_df = spark.createDataFrame(
        list(enumerate(features.tolist())), "doc_id long, features array<double>"
    )
    preferences_df = spark.createDataFrame(
        [*pairs.tolist(), (None, 1), (1, 999)], "winner_id long, loser_id long"
    )
    fitted_weights = ranking.fit_utility_weights(
        features_df, preferences_df, penalty=1e-5
    )
    assert fitted_weights == pytest.approx(weights, abs=0.15)
    utility_df = ranking.with_utility(features_df, fitted_weights)
    scored_df = ranking.with_quality_score(
        utility_df, ranking.compute_utility_quantile(utility_df, 0.8)
    )
    assert scored_df.where("predicted = 1").count() == pytest.approx(60, abs=1)


def test_edge_case_scores_depend_only_on_text(spark):
    texts = [
        *(generate_text(seed, 80) for seed in range(10)),
        *(generate_text(seed, 80).replace(" ", "### ") for seed in range(10)),
    ]
    input_df = documents(
        spark,
        [*texts, *EDGE_CASE_TEXTS, texts[0], texts[0]],
        [*range(20 + len(EDGE_CASE_TEXTS)), 0, None],
    )
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < 10)) for doc_id in range(20)], LABELS_SCHEMA
    )
    features_df = ranking.with_features(
        input_df.withColumns(
            {"features": F.lit(1), "score": F.lit("old"), "good": F.lit(2)}
        )
    )
    utility_df = ranking.with_utility(
        features_df,
        ranking.fit_utility_weights(
            features_df, ranking.preferences_from_labels(labels)
        ),
    )
    rows = ranking.with_quality_score(
        utility_df, ranking.find_best_utility_threshold(utility_df, labels)
    ).collect()
    assert [row.predicted for row in rows[:20]] == [1] * 10 + [0] * 10
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        rows[20].score == rows[21].score
        and rows[0].score == rows[-1].score == rows[-2].score
    )


def test_quality_scores_query_is_accurate_on_held_out_documents(spark, sample_dir):
    quality = column_by_id(sample_dir, "labels", "quality")
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert len(rows) == len(column_by_id(sample_dir, "documents", "text"))
    held_out = [row for row in rows if row.held_out and row.doc_id in quality]
    assert np.mean([row.predicted == quality[row.doc_id] for row in held_out]) > 0.97
