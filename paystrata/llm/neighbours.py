"""Approximate nearest-neighbour search using a forest of random-projection trees, with exact reranking.

Each vector is indexed by its leaf in every tree, and each query selects the leaves to probe. Adjacent leaves are
grouped into blocks, and one task compares a block's rows with the queries that probe its leaves. A block with too many
rows or queries is split into tiles, so no candidates are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.llm import batches
from paystrata.llm.projection_forest import ProjectionForest
from paystrata.sources.scratch import materialize

_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A forest, the number of leaves to probe per query, and the indexed `rows` (`vec_id`, `embedding`, `leaves`).

    `recall` is measured on the trial queries at that number of probes, against their exact neighbours among all rows.
    """

    forest: ProjectionForest
    probes: int
    recall: float
    rows: DataFrame


def build_index(
    vectors_df: DataFrame,
    neighbours: int = 10,
    recall: float = 0.98,
    trees: int = 8,
    sample_rows: int = 20_000,
    trial_queries: int = 200,
    seed: int = 0,
) -> VectorIndex:
    """Index every valid (`vec_id`, `embedding`) row using a forest built from at most `sample_rows` of them.

    The probe count is tuned so that `trial_queries` random rows reach `recall` against a brute-force search of the
    whole table. Clustered or dense vectors need fewer probes than scattered ones.

    A row is excluded if its id is null or its vector is null, all zeros, not of the most common dimension, or has a
    null or non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    valid_df = _filter_valid_vectors(vectors_df)
    most_common = (
        valid_df.groupBy(F.size("embedding").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    dim = most_common["size"] if most_common else 1
    deduplicated_df = materialize(_deduplicate_by_id(valid_df, dim), "vectors")
    sample = (
        deduplicated_df.orderBy(F.xxhash64(F.lit(seed), "vec_id"))
        .limit(trial_queries + sample_rows)
        .toArrow()
    )
    # Trial queries are held out from the training sample, unless the table is too small for both.
    trial_sample = sample[:trial_queries]
    training_sample = sample[-sample_rows:]
    forest = ProjectionForest.grow(
        _to_matrix(training_sample["embedding"], dim), trees, neighbours + 1, seed
    )

    @F.arrow_udf("array<long>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        leaf_ids = forest.leaves_of(_to_matrix(embeddings, dim))
        return pa.FixedSizeListArray.from_arrays(leaf_ids.ravel(), trees).cast(
            pa.list_(pa.int64())
        )

    indexed_df = materialize(
        deduplicated_df.withColumn("leaves", assign_leaves("embedding")), "index"
    )
    visit_counts = _count_required_leaf_visits(
        forest, indexed_df, trial_sample, neighbours
    ) or [trees]
    probes = max(trees, int(np.quantile(visit_counts, recall, method="higher")))
    return VectorIndex(
        forest, probes, float(np.mean(np.array(visit_counts) <= probes)), indexed_df
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries_df: DataFrame,
    neighbours: int = 10,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Return approximate nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score` (Euclidean distance).

    Queries follow the schema and validation rules of `build_index` and never match a row with the same id. Distances
    are exact in double precision, and ties go to the smaller id. `tile_rows` bounds the rows and queries per task.
    Heavily duplicated vectors cost no more to query than vectors with a few duplicates.
    """
    forest = index.forest
    probes = index.probes
    dim = index.forest.normals.shape[1]

    @F.arrow_udf("array<long>")
    def select_probe_leaves(embeddings: pa.Array) -> pa.Array:
        probe_leaves = [
            sorted(islice(forest.nearest_leaves(query), probes))
            for query in _to_matrix(embeddings, dim)
        ]
        return pa.array(probe_leaves, pa.list_(pa.int64()))

    # Queries are small but compute-heavy, so size-based partitioning would leave most cores idle.
    probes_df = _deduplicate_by_id(_filter_valid_vectors(queries_df), dim).repartition(
        queries_df.sparkSession.sparkContext.defaultParallelism
    )
    probes_df = materialize(
        probes_df.withColumn("leaves", select_probe_leaves("embedding")), "probes"
    )
    candidates_df = materialize(
        _limit_duplicate_vectors(index.rows, neighbours + 1), "contenders"
    )
    leaf_sizes = _count_rows_per_leaf(candidates_df, forest)
    leaf_to_block = np.unique(
        batches.sizes_to_offsets(leaf_sizes)[1:] // max(tile_rows // 2, 1),
        return_inverse=True,
    )[1]
    row_blocks_df = _explode_by_block(candidates_df, leaf_to_block)
    query_blocks_df = _explode_by_block(probes_df, leaf_to_block)
    row_part_counts = (
        np.bincount(leaf_to_block, leaf_sizes).astype(np.int64) // tile_rows + 1
    )
    queries_per_block = dict(query_blocks_df.groupBy("block").count().collect())
    query_part_counts = [
        queries_per_block.get(block, 0) // tile_rows + 1
        for block in range(len(row_part_counts))
    ]

    part_counts = {
        "row_part": F.lit(row_part_counts.tolist())[F.col("block")],
        "query_part": F.lit(query_part_counts)[F.col("block")],
    }
    row_tiles_df = _assign_tiles(
        row_blocks_df, part_counts, own="row_part", other="query_part"
    )
    query_tiles_df = _assign_tiles(
        query_blocks_df, part_counts, own="query_part", other="row_part"
    )
    tile_keys = ["block", "row_part", "query_part"]
    matches_df = (
        row_tiles_df.groupBy(tile_keys)
        .cogroup(query_tiles_df.groupBy(tile_keys))
        .applyInArrow(
            lambda rows, queries: _rerank(rows, queries, dim, neighbours), _MATCH_SCHEMA
        )
    )
    deduplicated_df = matches_df.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    return _select_top_k(deduplicated_df, neighbours).select(
        "query_id", "rank", "vec_id", "score"
    )


def _select_top_k(matches_df: DataFrame, neighbours: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return matches_df.withColumn("rank", rank).where(F.col("rank") <= neighbours)


def _count_required_leaf_visits(
    forest: ProjectionForest,
    indexed_df: DataFrame,
    trial_sample: pa.Table,
    neighbours: int,
) -> list[int]:
    """Find the trial queries' exact neighbours in one full scan and count the leaf visits needed to reach each."""
    dim = forest.normals.shape[1]
    queries = dict(
        zip(
            trial_sample["vec_id"].to_pylist(),
            _to_matrix(trial_sample["embedding"], dim),
        )
    )

    def scan_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            ids = batch["vec_id"].to_numpy()
            vectors = _to_matrix(batch["embedding"], dim)
            for query_id, query in queries.items():
                indices, scores = _find_nearest_candidates(
                    query, np.flatnonzero(ids != query_id), ids, vectors, neighbours
                )
                matches = {
                    "query_id": np.full(len(indices), query_id),
                    "vec_id": ids[indices],
                    "score": scores,
                }
                yield pa.record_batch(
                    matches | {"leaves": batch["leaves"].take(indices)}
                )

    nearest_df = _select_top_k(
        indexed_df.mapInArrow(scan_partition, f"{_MATCH_SCHEMA}, leaves array<long>"),
        neighbours,
    )
    neighbour_leaves = (
        nearest_df.groupBy("query_id").agg(F.collect_list("leaves")).collect()
    )
    return [
        visits
        for query_id, leaves in neighbour_leaves
        for visits in forest.visits_to_find(queries[query_id], leaves)
    ]


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors_df.where(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _deduplicate_by_id(valid_df: DataFrame, dim: int) -> DataFrame:
    return (
        valid_df.where(F.size("embedding") == dim)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _limit_duplicate_vectors(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the `max_copies` smallest ids per distinct vector. The rest have the same leaves and always rank lower.

    Spark applies the limit in each task before the shuffle, so a heavily duplicated vector does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        df.withColumn("place", row_number)
        .where(F.col("place") <= max_copies)
        .drop("place")
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(embeddings), np.float64).reshape(-1, dim)


def _count_rows_per_leaf(df: DataFrame, forest: ProjectionForest) -> np.ndarray:
    counts = (
        df.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().toArrow()
    )
    return np.bincount(
        counts["leaf"].to_numpy(), counts["count"].to_numpy(), forest.leaf_count
    ).astype(np.int64)


def _explode_by_block(df: DataFrame, leaf_to_block: np.ndarray) -> DataFrame:
    """Explode each row into one row per `block` covered by its sorted `leaves`, keeping only that block's leaves."""

    def explode_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            leaf_counts = batch["leaves"].value_lengths().to_numpy()
            for chunk in batches.slice_by_size(leaf_counts, 1 << 16):
                leaves = batch["leaves"][chunk].flatten()
                row_indices = batches.offsets_to_parent_indices(
                    batches.sizes_to_offsets(leaf_counts[chunk])
                )
                block_ids = leaf_to_block[leaves.to_numpy()]
                run_offsets = batches.run_offsets(
                    row_indices * len(leaf_to_block) + block_ids
                )
                exploded = (
                    batch[chunk]
                    .select(["vec_id", "embedding"])
                    .take(row_indices[run_offsets[:-1]])
                )
                exploded = exploded.append_column(
                    "leaves", pa.ListArray.from_arrays(run_offsets, leaves)
                )
                yield exploded.append_column(
                    "block", pa.array(block_ids[run_offsets[:-1]], pa.int32())
                )

    embedding_type = df.schema["embedding"].dataType.simpleString()
    return df.mapInArrow(
        explode_partition,
        f"vec_id long, embedding {embedding_type}, leaves array<long>, block int",
    )


def _assign_tiles(
    df: DataFrame, part_counts: dict[str, Column], own: str, other: str
) -> DataFrame:
    """Salt one side of each block by id hash into its `own` parts, and replicate it across the `other` side's parts."""
    salted_df = df.withColumn(own, F.pmod(F.hash("vec_id"), part_counts[own]))
    return salted_df.withColumn(
        other, F.explode(F.sequence(F.lit(0), part_counts[other] - 1))
    )


def _rerank(rows: pa.Table, queries: pa.Table, dim: int, neighbours: int) -> pa.Table:
    """Return the nearest rows in the probed leaves for each query in a tile."""
    leaves = rows["leaves"].combine_chunks()
    sort_order = np.argsort(leaves.flatten().to_numpy())
    leaf_ids = leaves.flatten().to_numpy()[sort_order]
    row_indices = leaves.value_parent_indices().to_numpy()[sort_order]
    ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows["embedding"], dim)

    matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    query_rows = zip(
        queries["vec_id"].to_pylist(),
        _to_matrix(queries["embedding"], dim),
        queries["leaves"].to_numpy(),
    )
    for query_id, query, probe_leaves in query_rows:
        starts = np.searchsorted(leaf_ids, probe_leaves)
        in_leaves = np.zeros(len(ids), bool)
        in_leaves[
            row_indices[
                batches.ranges(
                    starts, np.searchsorted(leaf_ids, probe_leaves, "right") - starts
                )
            ]
        ] = True
        indices, scores = _find_nearest_candidates(
            query,
            np.flatnonzero(in_leaves & (ids != query_id)),
            ids,
            vectors,
            neighbours,
        )
        matches.append((np.full(len(indices), query_id), ids[indices], scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)],
        ["query_id", "vec_id", "score"],
    )


def _find_nearest_candidates(
    query: np.ndarray,
    candidates: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact distances of the `k` nearest candidates, breaking ties by smaller id."""
    if not len(candidates):
        return candidates, np.zeros(0)
    differences = vectors.take(candidates, axis=0)
    differences -= query
    distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
    kth = min(k, len(distances)) - 1
    shortlist = np.flatnonzero(distances <= np.partition(distances, kth)[kth])
    top_k = shortlist[
        np.lexsort([ids[candidates[shortlist]], distances[shortlist]])[:k]
    ]
    return candidates[top_k], distances[top_k]
