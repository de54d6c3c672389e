"""Round-trip detection: cycles in which funds return to their sender through two other accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.clock import hours
from paystrata.graph.links import filter_inter_account_transfers
from paystrata.operators.joins import skew_safe_join
from paystrata.sources.scratch import materialize

_LEGS = {
    "first": ("account_a", "account_b"),
    "second": ("account_b", "account_c"),
    "third": ("account_c", "account_a"),
}


def find_round_trips(payments: DataFrame, max_hours: int = 72) -> DataFrame:
    """Find all transfer cycles a -> b -> c -> a whose steps strictly increase and span at most `max_hours`.

    Account triangles are found first, then valid step combinations, and the transfers are joined last, so parallel
    edges cause fan-out only in the final result.
    """
    transfers = filter_inter_account_transfers(payments).withColumn("step", hours())
    trips = _find_increasing_steps(
        _find_triangles(_links(transfers, max_hours)), max_hours
    )
    for leg, (sender, receiver) in _LEGS.items():
        join_keys = [sender, receiver, f"{leg}_step"]
        leg_transfers = transfers.select(
            "sender_id", "receiver_id", "step", "transaction_id", "amount"
        )
        trips = trips.join(
            leg_transfers.toDF(*join_keys, f"{leg}_id", f"{leg}_amount"), join_keys
        )
    return trips.select(
        *(f"{leg}_id" for leg in _LEGS),
        *(sender for sender, _ in _LEGS.values()),
        (F.col("third_step") - F.col("first_step")).cast("int").alias("hours"),
        F.least(*(f"{leg}_amount" for leg in _LEGS)).alias("min_amount"),
    )


def _links(transfers: DataFrame, max_hours: int) -> DataFrame:
    """Build an edge list per `span`, a window of two time buckets that covers every cycle starting in the first.

    Each edge lists its distinct steps, at most 2 * `max_hours`. `uphill` is true if the receiver has a higher degree
    than the sender, with ties broken by id. Accounts that only send or only receive are excluded.
    """
    bucket = F.floor(F.col("step") / max_hours)
    edges = (
        transfers.withColumn("span", F.explode(F.array(bucket - 1, bucket)))
        .groupBy("span", "sender_id", "receiver_id")
        .agg(F.collect_set("step").alias("steps"))
    )
    endpoints = F.stack(
        F.lit(2), "sender_id", F.lit(True), "receiver_id", F.lit(False)
    ).alias("account_id", "sends")
    degrees = (
        edges.select("span", endpoints)
        .groupBy("span", "account_id")
        .agg(F.count("*").alias("links"), F.count_if("sends").alias("outgoing"))
        .where(F.col("outgoing").between(1, F.col("links") - 1))
        .drop("outgoing")
    )
    for role in ("sender", "receiver"):
        edges = skew_safe_join(
            edges,
            degrees.toDF("span", f"{role}_id", f"{role}_links"),
            ["span", f"{role}_id"],
        )
    to_higher_degree = F.expr(
        "(sender_links, sender_id) < (receiver_links, receiver_id)"
    )
    return materialize(
        edges.select(
            "span",
            "sender_id",
            "receiver_id",
            "steps",
            to_higher_degree.alias("uphill"),
        ),
        "links",
    )


def _find_triangles(edges: DataFrame) -> DataFrame:
    """Enumerate each directed triangle once, starting from its lowest-degree account.

    Paths are only extended towards higher-degree accounts, of which there are few, so a hub's incoming edges are
    never joined with its outgoing edges (Suri and Vassilvitskii, WWW 2011).
    """
    outgoing = edges.where("uphill").drop("uphill").toDF("span", "x", "y", "xy_steps")
    incoming = (
        edges.where("NOT uphill").drop("uphill").toDF("span", "z", "x", "zx_steps")
    )
    closing = edges.drop("uphill").toDF("span", "y", "z", "yz_steps")
    return outgoing.join(incoming, ["span", "x"]).join(closing, ["span", "y", "z"])


def _find_increasing_steps(triangles: DataFrame, max_hours: int) -> DataFrame:
    """Find strictly increasing step triples within `max_hours` for all three rotations of each triangle."""
    rotations = F.stack(
        F.lit(3),
        *("x", "y", "z", "xy_steps", "yz_steps", "zx_steps"),
        *("y", "z", "x", "yz_steps", "zx_steps", "xy_steps"),
        *("z", "x", "y", "zx_steps", "xy_steps", "yz_steps"),
    ).alias(
        "account_a", "account_b", "account_c", "first_step", "second_step", "third_step"
    )
    first, second, third = (F.col(f"{leg}_step") for leg in _LEGS)
    step_triples = (
        triangles.select("span", rotations)
        .withColumn("first_step", F.explode(first))
        .where(F.floor(first / max_hours) == F.col("span"))
        .withColumn("second_step", F.explode(second))
        .where((first < second) & (second < first + max_hours))
        .withColumn("third_step", F.explode(third))
        .where((second < third) & (third <= first + max_hours))
    )
    return materialize(step_triples, "timings")
