"""Edge list construction shared by all graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.risk import has_type, is_between_accounts


def filter_inter_account_transfers(payments: DataFrame) -> DataFrame:
    """Return the transfers between two different accounts."""
    return payments.where(has_type("TRANSFER") & is_between_accounts())


def build_undirected_edges(transfers: DataFrame) -> DataFrame:
    """Return distinct (`account_id`, `neighbour_id`) edges in both directions."""
    symmetric_edges = F.stack(
        F.lit(2), "sender_id", "receiver_id", "receiver_id", "sender_id"
    )
    return transfers.select(
        symmetric_edges.alias("account_id", "neighbour_id")
    ).distinct()
