"""Circles of accounts that mostly transfer among themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.risk import is_fraud
from paystrata.graph.links import build_undirected_edges, filter_inter_account_transfers
from paystrata.operators.joins import skew_safe_join
from paystrata.sources.scratch import materialize

# Iterations that share one job, and with it one shuffle of the edges.
_ITERATIONS_PER_JOB = 5


def propagate_labels(links: DataFrame, iterations: int) -> DataFrame:
    """Each account's `community_id` after synchronous label propagation over symmetric links.

    Accounts start with their own id and take the most frequent label among themselves and their neighbours, the
    smallest one on ties. Votes are counted per label first, so no task holds all labels around one account.
    """
    if iterations < 1:
        raise ValueError("Label propagation needs at least one iteration")
    own_vote = links.select(
        "account_id", F.col("account_id").alias("neighbour_id")
    ).distinct()
    voters = materialize(links.union(own_vote), "voters")
    votes = voters.withColumn("community_id", F.col("neighbour_id"))
    winner = F.min(F.struct(-F.col("count"), "community_id"))["community_id"].alias(
        "community_id"
    )
    for iteration in range(1, iterations + 1):
        labels = (
            votes.groupBy("account_id", "community_id")
            .count()
            .groupBy("account_id")
            .agg(winner)
        )
        if iteration % _ITERATIONS_PER_JOB == 0 or iteration == iterations:
            labels = materialize(labels, "labels")
        votes = skew_safe_join(
            voters,
            labels.withColumnRenamed("account_id", "neighbour_id"),
            "neighbour_id",
        )
    return labels


def detect_communities(payments: DataFrame, iterations: int = 10) -> DataFrame:
    """Every account on a transfer, with its community's size and the number of members that received fraud."""
    transfers = filter_inter_account_transfers(payments)
    labels = propagate_labels(build_undirected_edges(transfers), iterations)
    receivers = (
        transfers.where(is_fraud())
        .select(F.col("receiver_id").alias("account_id"))
        .distinct()
    )
    communities = (
        labels.join(
            receivers.withColumn("received_fraud", F.lit(True)), "account_id", "left"
        )
        .groupBy("community_id")
        .agg(
            F.count("*").alias("community_size"),
            F.count("received_fraud").alias("fraud_receivers"),
        )
    )
    return skew_safe_join(labels, communities, "community_id").select(
        "account_id", *communities.columns
    )
