"""Fraud rings: connected components of the graph of confirmed fraudulent transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.money import total
from paystrata.functions.risk import is_fraud
from paystrata.graph.components import connected_components
from paystrata.graph.links import build_undirected_edges, filter_inter_account_transfers
from paystrata.operators.joins import skew_safe_join
from paystrata.sources.scratch import materialize


def find_fraud_ring_members(payments: DataFrame) -> DataFrame:
    """Return each account involved in a fraudulent transfer with its ring's id, size, transfer count and total amount.

    The ring id is the smallest account id in the ring.
    """
    frauds = filter_inter_account_transfers(payments).where(is_fraud())
    outflows = frauds.groupBy(F.col("sender_id").alias("account_id")).agg(
        F.count("*").alias("transfers"), F.sum("amount").alias("amount")
    )
    members = materialize(
        connected_components(build_undirected_edges(frauds)).join(
            outflows, "account_id", "left"
        ),
        "members",
    )
    rings = members.groupBy("component").agg(
        F.min("account_id").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.sum("transfers").alias("ring_transfers"),
        total(F.col("amount")).alias("ring_amount"),
    )
    return skew_safe_join(
        members.select("account_id", "component"), rings, "component"
    ).drop("component")
