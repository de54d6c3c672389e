"""Approximate amount percentiles and most frequent receivers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.sketches.merging import salted_group_by

PERCENT_LEVELS = (25, 50, 75, 95, 99)
# At this size a KLL sketch takes about 200 KB, with a normalised rank error below 0.04% at 99% confidence.
KLL_SIZE = 8192


def approx_amount_percentiles(
    payments: DataFrame, levels: Sequence[int] = PERCENT_LEVELS
) -> DataFrame:
    """Estimate amount percentiles per payment type. Each estimate is an observed amount; NaN is treated as infinity."""
    non_null_df = payments.where(F.col("amount").isNotNull())
    partial_sketches = salted_group_by(non_null_df, "transaction_type").agg(
        F.count("*").alias("rows"),
        F.kll_sketch_agg_double(F.nanvl("amount", F.lit(math.inf)), KLL_SIZE).alias(
            "sketch"
        ),
    )
    ranks = F.lit([level / 100 for level in levels])
    quantiles_by_type = partial_sketches.groupBy("transaction_type").agg(
        F.sum("rows").alias("amount_rows"),
        F.kll_sketch_get_quantile_double(
            F.kll_merge_agg_double("sketch", KLL_SIZE), ranks
        ).alias("amounts"),
    )
    estimates = quantiles_by_type.select(
        "*", F.posexplode("amounts").alias("position", "approx_amount")
    )
    percent_level = F.lit(list(levels))[F.col("position")].alias("percent_level")
    return estimates.select(
        "transaction_type", percent_level, "amount_rows", "approx_amount"
    )


def find_frequent_receivers(bronze: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all receivers with at least `min_share` of the rows, and none with less than half that share.

    The frequent-items sketch tracks enough receivers to keep its error below a quarter of `min_share`, so the
    threshold is set midway between the two bounds.
    """
    top_k = F.lit(math.ceil(2 / min_share))
    max_tracked = F.lit(math.ceil(20 / min_share))
    partial_sketches = salted_group_by(bronze.where(F.col("namedest").isNotNull())).agg(
        F.count("*").alias("rows"),
        F.call_function(
            "approx_top_k_accumulate", F.col("namedest"), max_tracked
        ).alias("sketch"),
    )
    # Group by a constant: a global aggregate can produce an empty sketch, which Spark fails to serialise.
    merged_df = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
    )
    most_frequent = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    receivers = merged_df.select(
        F.inline(most_frequent).alias("receiver_id", "approx_rows"), "total_rows"
    )
    return receivers.where(
        F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows")
    )
