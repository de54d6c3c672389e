from __future__ import annotations

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paystrata.llm import queries
from paystrata.llm.neighbours import (
    _limit_duplicate_vectors,
    build_index,
    find_nearest_neighbours,
)
from tests.llm.samples import get_executed_plan

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(rows, ids, vectors):
    """Validate ranks and scores, then return recall@10 against the exact nearest neighbours."""
    hits = []
    for query_id in ids[ids % 100 == 0]:
        distances = dict(
            zip(ids, np.sqrt(((vectors - vectors[ids == query_id]) ** 2).sum(axis=1)))
        )
        del distances[query_id]
        results = sorted(
            (row for row in rows if row.query_id == query_id),
            key=lambda row: (row.score, row.vec_id),
        )
        assert [row.rank for row in results] == list(range(1, 11))
        assert [row.score for row in results] == pytest.approx(
            [distances[row.vec_id] for row in results], rel=1e-12
        )
        nearest_ids = sorted(distances, key=lambda vec_id: (distances[vec_id], vec_id))[
            :10
        ]
        hits += [row.vec_id in nearest_ids for row in results]
    return np.mean(hits)


def test_nearest_neighbours_query_reaches_90_percent_recall(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.stack(table["embedding"].to_numpy()).astype(float)
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, large_dir).collect(), ids, vectors
        )
        >= 0.9
    )


def test_finds_unsampled_rows_and_duplicates_across_tiles(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 8))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(df, sample_rows=600)
    rows = find_nearest_neighbours(
        index, df.where("vec_id % 10 = 0"), tile_rows=90
    ).collect()
    assert compute_recall(rows, np.arange(3000), vectors) >= 0.95
    assert sorted(row.vec_id for row in rows if row.query_id == 300) == list(
        range(0, 30, 3)
    )


def test_reported_recall_is_measured_against_full_dataset(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 6))
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(df, recall=0.7, trees=1, sample_rows=300, trial_queries=600)
    ground_truth = np.argsort(((vectors[:, None] - vectors) ** 2).sum(axis=2))[:, 1:11]
    hits = sum(
        row.vec_id in ground_truth[row.query_id]
        for row in find_nearest_neighbours(index, df).collect()
    )
    assert (
        0.7 <= index.recall == pytest.approx(hits / ground_truth.size)
        and index.recall < 0.9
    )


def test_duplicate_vectors_are_limited_to_lowest_ids_before_shuffle(spark):
    df = spark.range(500, numPartitions=4).selectExpr(
        "id AS vec_id", "array(1D, id % 2) AS embedding"
    )
    candidates_df = _limit_duplicate_vectors(df, 3)
    assert sorted(row.vec_id for row in candidates_df.collect()) == list(range(6))
    assert re.search(r"WindowGroupLimit .*Partial", get_executed_plan(candidates_df))
    results = find_nearest_neighbours(
        build_index(df), df.where("vec_id IN (2, 499)"), neighbours=2
    ).collect()
    assert sorted(map(tuple, results)) == [
        (2, 1, 0, 0.0),
        (2, 2, 4, 0.0),
        (499, 1, 1, 0.0),
        (499, 2, 3, 0.0),
    ]


def test_clustered_vectors_need_few_leaf_probes(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(100, 32))[
        rng.integers(100, size=5000)
    ] + 0.1 * rng.normal(size=(5000, 32))
    index = build_index(
        spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    )
    forest = index.forest
    assert index.probes < 0.02 * forest.leaf_count
    order = list(forest.nearest_leaves(vectors[0]))
    assert sorted(order) == list(range(forest.leaf_count)) and set(order[:8]) == set(
        forest.leaves_of(vectors[:1])[0]
    )


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 1.0]),
        (1, [4.0, 5.0]),
        (1, [4.0, 5.0]),
        (3, [1.0, 2.0]),
        (2, [2.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_rows,
        (None, [1.0, 1.0]),
        *((100 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"leaves": F.lit(1), "score": F.lit("x")}
    )
    results = find_nearest_neighbours(
        build_index(df), df.where("vec_id % 100 = 0")
    ).collect()
    assert sorted(map(tuple, results)) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, 5.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert find_nearest_neighbours(build_index(df), df).collect() == []
