"""Entry points that run the graph jobs on a data directory's Silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystrata.graph.communities import detect_communities
from paystrata.graph.cycles import find_round_trips
from paystrata.graph.ranking import compute_weighted_pagerank
from paystrata.graph.rings import find_fraud_ring_members
from paystrata.graph.tracing import compute_distances_to_fraud, trace_funds
from paystrata.sources.datasets import read_silver


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by confirmed fraudulent transfers into rings, each to be investigated as one case."""
    return find_fraud_ring_members(read_silver(spark, data_dir))


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by direct and indirect inflow of funds, using amount-weighted PageRank."""
    return compute_weighted_pagerank(read_silver(spark, data_dir))


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly transfer among themselves, and count the fraud receivers in each."""
    return detect_communities(read_silver(spark, data_dir))


def fraud_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's nearest known fraud receiver and the number of hops to it."""
    return compute_distances_to_fraud(read_silver(spark, data_dir))


def stolen_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace funds from fraudulent transfers through downstream transfers to cash-outs."""
    return trace_funds(read_silver(spark, data_dir))


def transfer_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds that return to their sender through two other accounts within three days, a sign of laundering."""
    return find_round_trips(read_silver(spark, data_dir))
