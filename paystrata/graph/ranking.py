"""Where transferred money gathers: PageRank weighted by amounts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.graph.links import filter_inter_account_transfers
from paystrata.operators.joins import skew_safe_join
from paystrata.sources.scratch import materialize

# Iterations that share one job, and with it one shuffle of the edges.
_ITERATIONS_PER_JOB = 4


def compute_weighted_pagerank(
    payments: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Each account's rank after a fixed number of iterations from an even start. The ranks add up to 1.

    An account divides its rank among its receivers by the amounts it sent them. What is damped, or held by accounts
    that sent nothing, is spread evenly over all.

    That even share would need a global sum in every iteration. But the iteration is linear: the result is a weighted
    sum of waves, where wave k is what has become of one unit per account after k transfers. The waves need no global
    sum and shrink to the accounts that money still reaches, and their weights follow from their totals at the end.
    """
    shares = materialize(_compute_transition_weights(payments, damping), "shares")
    accounts = shares.select(
        F.explode(F.array("account_id", "receiver_id")).alias("account_id")
    ).distinct()
    wave = accounts.withColumns({"mass": F.lit(1.0), "hops": F.lit(0)})
    stored = [wave]
    for job in batched(range(1, iterations + 1), _ITERATIONS_PER_JOB):
        waves = []
        for hops in job:
            passed_on = skew_safe_join(shares, wave, "account_id").groupBy(
                F.col("receiver_id").alias("account_id")
            )
            wave = passed_on.agg(
                F.sum(F.col("share") * F.col("mass")).alias("mass"),
                F.lit(hops).alias("hops"),
            )
            waves.append(wave)
        stored.append(materialize(reduce(DataFrame.union, waves), "waves"))
        wave = stored[-1].where(F.col("hops") == job[-1])

    all_waves = reduce(DataFrame.union, stored)
    totals = dict(all_waves.groupBy("hops").sum("mass").collect())
    weights = _compute_hop_weights(
        [totals.get(hops, 0.0) for hops in range(iterations + 1)]
    )
    return all_waves.groupBy("account_id").agg(
        F.sum(F.col("mass") * F.lit(weights)[F.col("hops")]).alias("flow_rank")
    )


def _compute_transition_weights(payments: DataFrame, damping: float) -> DataFrame:
    """The damped fraction of an account's rank that goes to each receiver. NaN or infinite amounts have none."""
    amount = F.col("amount")
    transfers = filter_inter_account_transfers(payments).where(
        (amount > 0) & (amount < math.inf)
    )
    flows = transfers.groupBy(
        F.col("sender_id").alias("account_id"), "receiver_id"
    ).agg(F.sum(amount).alias("amount"))
    outflows = flows.groupBy("account_id").agg(F.sum(amount).alias("outflow"))
    share = (damping * amount / F.col("outflow")).alias("share")
    return skew_safe_join(flows, outflows, "account_id").select(
        "account_id", "receiver_id", share
    )


def _compute_hop_weights(totals: Sequence[float]) -> list[float]:
    """In each iteration all waves move one hop on, and a new wave 0 makes up for the rank that they lost."""
    weights: list[float] = []
    for _ in totals:
        carried = math.fsum(
            weight * total for weight, total in zip(weights, totals[1:])
        )
        weights.insert(0, (1 - carried) / max(totals[0], 1))
    return weights
