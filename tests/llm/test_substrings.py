from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paystrata.llm import queries, substrings
from paystrata.llm.columns import document_key
from paystrata.llm.substrings import remove_repeats
from paystrata.llm.suffix_tree import SuffixTree
from paystrata.statements import load_statement
from tests.comparison import assert_matches_sql
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, split_words


def brute_force_deduplicate(texts, window):
    seen, deduplicated = set(), []
    for words in map(split_words, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated


def make_overlapping_texts():
    rng = random.Random(1)
    passages = [split_words(generate_text(seed, 70)) for seed in range(6)]
    texts = [" ".join(rng.choices("ab", k=300)) for _ in range(8)]
    for seed in range(120):
        parts = [generate_text(1000 + seed, rng.randrange(30))]
        for passage in rng.sample(passages, 2):
            start = rng.randrange(40)
            separator = rng.choice([" ", "\n", " \t"])
            parts += [
                separator.join(passage[start : start + rng.randint(17, 45)]),
                str(seed),
            ]
        texts.append(" ".join(parts))
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        *texts[20:30],
        generate_text(7, 30_000) + " " + generate_text(7, 500),
    ]


@pytest.mark.parametrize(
    ("window", "anchor", "group_bytes"),
    [(20, 6, 16 << 20), (20, 3, 4096), (5, 9, 8192), (1, 1, 65536)],
)
def test_deduplication_matches_brute_force_regardless_of_suffix_partitioning(
    spark, window, anchor, group_bytes
):
    texts = make_overlapping_texts()
    rows = (
        remove_repeats(documents(spark, texts), window, anchor, group_bytes)
        .orderBy("doc_id")
        .collect()
    )
    assert [split_words(row.text) for row in rows] == brute_force_deduplicate(
        texts, window
    )
    for text, row in zip(texts, rows):
        assert (
            row.n_words
            == len(split_words(text))
            == row.n_removed + len(split_words(row.text))
        )
        assert row.n_removed == sum(stop - start for start, stop in row.removed_spans)
        assert row.n_removed or row.text == text


def test_max_tasks_limits_task_count_without_missing_duplicates(spark):
    texts = make_overlapping_texts()
    sc = spark.sparkContext
    sc.setJobGroup("few tasks", "")
    try:
        rows = (
            remove_repeats(documents(spark, texts), group_bytes=2048, max_tasks=11)
            .orderBy("doc_id")
            .collect()
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [split_words(row.text) for row in rows] == brute_force_deduplicate(texts, 20)
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("few tasks")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    task_counts = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    # One stage builds the suffix trees. A later stage scans its output files twice, doubling the task count.
    assert 11 in task_counts and max(task_counts) <= 2 * 11


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b c", "x\ty\n\na b c  z ", "a b\nc q", "p  a b c\n", "a b c"]
    rows = remove_repeats(documents(spark, texts), 3).orderBy("doc_id").collect()
    assert [row.text for row in rows] == ["a b c", "x\ty\n\nz ", "q", "p", ""]
    assert [tuple(span) for span in rows[1].removed_spans] == [(2, 5)]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    input_df = documents(
        spark, ["a b c", "a b c", "a b c d", "a b c e", "u v w"], [5, 5, None, 9, 9]
    )
    rows = remove_repeats(
        input_df.withColumns({"_key": F.lit("mine"), "n_words": F.lit("old")}), 3
    ).collect()
    actual = sorted((row.text, row.doc_id, row.n_words) for row in rows)
    assert actual == [
        ("a b c", 5, 3),
        ("a b c", 5, 3),
        ("d", None, 4),
        ("e", 9, 4),
        ("u v w", 9, 3),
    ]
    assert {row["_key"] for row in rows} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_passage_shared_by_all_documents_does_not_cause_partition_skew(spark):
    texts = [
        f"{generate_text(seed, 60)} {generate_text(0, 30)}" for seed in range(1, 1500)
    ]
    keyed_df = (
        documents(spark, texts)
        .repartition(16)
        .select(document_key().alias("key"), "text")
        .select("key.*", "text")
    )
    window_config = substrings._WindowConfig(20, 6)
    group_bytes = 64 << 10
    hot_prefixes, num_groups = substrings._plan_prefixes(
        keyed_df, window_config, group_bytes
    )
    blocks = substrings._partition_suffixes(
        iter(keyed_df.toArrow().to_batches()), window_config, hot_prefixes, num_groups
    )
    leaf_counts = sum(
        np.bincount(block["group"], block["leaves"], num_groups) for block in blocks
    )
    assert len(hot_prefixes) and leaf_counts.max() < min(
        len(texts), 3 * leaf_counts.mean()
    )


def test_internal_nodes_group_suffixes_by_common_prefix():
    banana = np.array([1, 0, 2, 0, 2, 0], np.int32)
    tree = SuffixTree(banana, np.arange(6), 6 - np.arange(6))
    assert tree.under_internal_node(3).tolist() == [
        False,
        True,
        False,
        True,
        False,
        False,
    ]
    assert tree.under_internal_node(2).tolist() == [
        False,
        True,
        True,
        True,
        True,
        False,
    ]
    assert len(set(tree.nodes(1)[[1, 3, 5]])) == 1


def test_substring_dedup_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.substring_dedup(spark, sample_dir),
        load_statement("substring_dedup"),
        sample_dir,
    )
