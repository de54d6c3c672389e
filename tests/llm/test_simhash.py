from __future__ import annotations

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from paystrata.llm import queries, simhash
from paystrata.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from paystrata.sources.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    split_words,
)


def plain_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def brute_force_component_labels(fingerprints, max_distance):
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        labels != (next_labels := np.where(adjacency, labels, len(values)).min(axis=1))
    ).any():
        labels = next_labels
    return labels.tolist()


@pytest.fixture
def stored_plans(monkeypatch):
    plans = {}

    def record_plan_and_materialize(rows, purpose):
        plans[purpose] = get_executed_plan(rows)
        return materialize(rows, purpose)

    monkeypatch.setattr(simhash, "materialize", record_plan_and_materialize)
    return plans


def test_edge_case_fingerprints_match_python_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "Mixed CASE words here", generate_text(1, 20_000)]
    rows = (
        documents(spark, texts)
        .select("doc_id", fingerprint(F.col("text")))
        .orderBy("doc_id")
        .collect()
    )
    assert [value % 2**64 for _, value in rows] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(("max_distance", "bucket_limit"), [(3, 40), (5, 2048)])
def test_clusters_match_brute_force_even_when_buckets_are_split(
    spark, max_distance, bucket_limit
):
    rng, values = random.Random(3), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(10):
            values.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            )
    values |= {0xF00D << 48 | rng.getrandbits(22) for _ in range(300)}
    signed_values = sorted(value - (value >> 63 << 64) for value in values)
    df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    component_by_fingerprint = dict(
        cluster_fingerprints(df, max_distance, bucket_limit).collect()
    )
    labels = [component_by_fingerprint.get(value, value) for value in signed_values]
    assert [labels.index(label) for label in labels] == brute_force_component_labels(
        signed_values, max_distance
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    original = generate_text(1, 3000)
    other = generate_text(2, 100)
    texts = [
        original,
        original + " more",
        original.upper(),
        other,
        other,
        None,
        "",
        generate_text(3, 50),
    ]
    input_df = documents(spark, texts, [4, 2, None, 7, 7, 8, 9, None]).withColumn(
        "_key", F.length("text")
    )
    rows = drop_near_duplicates(
        input_df.withColumn("fingerprint", F.lit("mine"))
    ).collect()
    assert len(rows) == 4
    assert {(row.doc_id, row.text) for row in rows} == {
        (2, texts[1]),
        (7, other),
        (8, None),
        (None, texts[-1]),
    }
    assert all(
        row.fingerprint == "mine" and row["_key"] == (row.text and len(row.text))
        for row in rows
    )


def test_deduplication_does_not_broadcast_variants(spark, stored_plans):
    deduplicated_df = drop_near_duplicates(
        documents(
            spark,
            [
                generate_text(1, 3000),
                generate_text(1, 3000) + " more",
                generate_text(2, 100),
            ],
        )
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2]
    assert "Broadcast" not in stored_plans["variants"]


def test_grouping_does_not_broadcast_fingerprints_or_buckets(spark, stored_plans):
    groups_df = find_near_duplicate_groups(
        documents(
            spark,
            [
                generate_text(1, 3000),
                generate_text(1, 3000) + " more",
                generate_text(2, 100),
            ],
        )
    )
    assert sorted((row.doc_id, row.component_id) for row in groups_df.collect()) == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]
    assert "Broadcast" not in stored_plans["variants"] + stored_plans[
        "buckets"
    ] + get_executed_plan(groups_df)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    fingerprints = list(map(plain_fingerprint, docs["text"]))
    component_ids = [
        docs["doc_id"][i] for i in brute_force_component_labels(fingerprints, 3)
    ]
    expected = list(
        zip(docs["doc_id"], (f"{value:016x}" for value in fingerprints), component_ids)
    )
    assert (
        sorted(map(tuple, queries.simhash_groups(spark, sample_dir).collect()))
        == expected
    )
