"""Breadth-first searches seeded from confirmed fraud. Each iteration writes only the newly visited nodes."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.risk import has_type, is_between_accounts, is_fraud
from paystrata.graph.links import build_undirected_edges, filter_inter_account_transfers
from paystrata.operators.joins import skew_safe_join, range_join_hourly
from paystrata.sources.files import escape_glob
from paystrata.sources.scratch import materialize, new_folder, store

# After this many levels, prune the edges into their nodes so that later anti-joins can skip those levels.
_LEVELS_PER_PRUNING = 4


def compute_distances_to_fraud(payments: DataFrame) -> DataFrame:
    """Compute each account's shortest hop distance to a fraud receiver in the undirected transfer graph.

    `nearest_seed` is that receiver, with ties broken by smallest id. It and `hops` are null if none is reachable.
    """
    transfers = filter_inter_account_transfers(payments)
    edges = materialize(build_undirected_edges(transfers), "links")
    seeds = (
        transfers.where(is_fraud())
        .select(F.col("receiver_id").alias("account_id"))
        .distinct()
    )
    start = seeds.withColumns({"hops": F.lit(0), "nearest_seed": F.col("account_id")})

    def expand_frontier(active_edges: DataFrame, frontier: DataFrame) -> DataFrame:
        reached = skew_safe_join(
            active_edges,
            frontier.withColumnRenamed("account_id", "neighbour_id"),
            "neighbour_id",
        )
        return (
            reached.groupBy("account_id")
            .agg(F.min("hops") + 1, F.min("nearest_seed"))
            .toDF(*frontier.columns)
        )

    distances = _breadth_first_search(start, edges, ["account_id"], expand_frontier)
    return edges.select("account_id").distinct().join(distances, "account_id", "left")


def trace_funds(payments: DataFrame, max_hours: int = 24) -> DataFrame:
    """Return fraudulent transfers and their downstream transfers and cash-outs, at any depth.

    A payment is downstream of a transfer if that transfer's receiver sends it 1 to `max_hours` hours later. `hops` is
    the length of the shortest such path and `origin_id` is the fraudulent transfer at its start, with ties broken by
    smallest id.
    """
    columns = ["transaction_id", "transaction_type", "sender_id", "receiver_id", "step"]
    outflows = payments.where(has_type("TRANSFER", "CASH_OUT") & is_between_accounts())
    is_origin = has_type("TRANSFER") & is_fraud()
    origins = materialize(
        outflows.where(is_origin).select(
            *columns, F.lit(0).alias("hops"), F.col("transaction_id").alias("origin_id")
        ),
        "origins",
    )
    candidates = outflows.where(~is_origin)
    inflows = _trace_tainted_inflows(
        origins, candidates.where(has_type("TRANSFER")), max_hours
    )
    downstream = (
        _join_prior_inflows(candidates, inflows, max_hours)
        .groupBy(*columns)
        .agg(_shortest_path())
    )
    return origins.unionByName(downstream.select(*columns, "chain.*"))


def _trace_tainted_inflows(
    origins: DataFrame, transfers: DataFrame, max_hours: int
) -> DataFrame:
    """Return each account and step at which stolen funds arrive by transfer, with the shortest path from an origin.

    The search reads a column-pruned copy of the transfers: it doesn't need transaction ids, which dominate row size.
    """
    node_cols = ["receiver_id", "step"]
    edges = materialize(transfers.select("sender_id", *node_cols), "links")
    start = origins.groupBy(*node_cols, "hops").agg(
        F.min("origin_id").alias("origin_id")
    )

    def expand_frontier(active_edges: DataFrame, frontier: DataFrame) -> DataFrame:
        reached = _join_prior_inflows(active_edges, frontier, max_hours)
        return (
            reached.groupBy(*node_cols)
            .agg(_shortest_path())
            .select(*node_cols, "chain.*")
        )

    return _breadth_first_search(start, edges, node_cols, expand_frontier)


def _breadth_first_search(
    start: DataFrame,
    edges: DataFrame,
    node_cols: list[str],
    expand_frontier: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Search until the frontier is empty and return all levels as one scan. `node_cols` identify an edge's target."""
    spark = start.sparkSession
    levels_dir = new_folder(spark, "levels")
    frontier = store(start, f"{levels_dir}/0")
    recent_levels = []
    for depth in count(1):
        if frontier.isEmpty():
            return spark.read.schema(start.schema).parquet(
                escape_glob(levels_dir), recursiveFileLookup=True
            )
        recent_levels.append(frontier.select(*node_cols))
        visited = reduce(DataFrame.union, recent_levels)
        if len(recent_levels) == _LEVELS_PER_PRUNING:
            edges = materialize(
                skew_safe_join(edges, visited, node_cols, "left_anti"), "links"
            )
            recent_levels = []
        frontier = store(
            expand_frontier(edges, frontier).join(visited, node_cols, "left_anti"),
            f"{levels_dir}/{depth}",
        )


def _join_prior_inflows(
    outflows: DataFrame, inflows: DataFrame, max_hours: int
) -> DataFrame:
    """Join each outflow to every inflow that its sender received 1 to `max_hours` hours earlier."""
    sender_inflows = inflows.withColumnsRenamed(
        {"receiver_id": "sender_id", "step": "arrival_step"}
    )
    return range_join_hourly(
        outflows, sender_inflows, ["sender_id"], "step", "arrival_step", 1, max_hours
    )


def _shortest_path() -> Column:
    return F.min(F.struct((F.col("hops") + 1).alias("hops"), "origin_id")).alias(
        "chain"
    )
