"""Match each cash-out to the incoming transfer that most likely funded it.

A naive join would produce the cross product of a busy account's transfers and cash-outs. Instead, transfers are
bucketed by account, hour and amount band. Bands grow geometrically and are slightly narrower than the interval of
amounts that can match a cash-out. That interval therefore covers a suffix of the cash-out's own band and prefixes of
the next one or two, each of which is a running aggregate over the bucket's sorted amounts. Each cash-out thus needs at
most one probe row per hour and band, regardless of how many transfers match. To spread a skewed bucket across tasks,
it is split into amount ranges, with one row per range carrying the cumulative totals forward.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.clock import hours
from paystrata.functions.money import cents
from paystrata.functions.risk import has_type, is_between_accounts
from paystrata.operators.joins import skew_safe_join, range_join_hourly
from paystrata.sources.scratch import materialize

_BUCKET_KEYS = ["account_id", "transfer_step", "band"]
_CASHOUT_KEYS = ["account_id", "cashout_step", "cashout_cents"]


def match_cashouts(
    payments_df: DataFrame, max_hours: int = 24, min_percent: int = 90
) -> DataFrame:
    """Find cash-outs of `min_percent` to 100 percent of a transfer their sender received up to `max_hours` earlier.

    The latest matching transfer is returned, with ties broken by smallest id; `candidates` counts all matches.
    """
    if not 0 < min_percent < 100:
        raise ValueError("min_percent must lie strictly between 0 and 100")
    positive_payments_df = payments_df.where(F.col("amount") > 0).withColumn(
        "cents", cents(F.col("amount"))
    )
    transfer_struct = F.struct(
        F.col("transaction_id").alias("transfer_id"),
        F.col("sender_id").alias("origin_id"),
        F.col("amount").alias("transfer_amount"),
    )
    transfers_df = (
        positive_payments_df.where(has_type("TRANSFER") & is_between_accounts())
        .groupBy(
            F.col("receiver_id").alias("account_id"),
            hours().alias("transfer_step"),
            "cents",
        )
        .agg(F.count("*").alias("transfers"), F.min(transfer_struct).alias("transfer"))
        .withColumn("band", _amount_band(F.col("cents"), min_percent))
    )
    transfers_df = materialize(transfers_df, "arrivals")
    cashouts_df = positive_payments_df.where(has_type("CASH_OUT")).select(
        F.col("transaction_id").alias("cashout_id"),
        F.col("sender_id").alias("account_id"),
        hours().alias("cashout_step"),
        F.col("cents").alias("cashout_cents"),
        F.col("amount").alias("cashout_amount"),
    )
    probes_df = materialize(
        _build_probes(
            cashouts_df.select(*_CASHOUT_KEYS).distinct(),
            transfers_df,
            max_hours,
            min_percent,
        ),
        "probes",
    )

    hours_between = (
        (F.col("cashout_step") - F.col("transfer_step"))
        .cast("int")
        .alias("hours_between")
    )
    matches_df = (
        _match_probes(
            probes_df, transfers_df, _range_width_cents(max_hours, min_percent)
        )
        .groupBy(*_CASHOUT_KEYS)
        .agg(
            F.sum("transfers").alias("candidates"),
            F.min(F.struct(hours_between, "transfer.*")).alias("best"),
        )
    )
    return skew_safe_join(cashouts_df, matches_df, _CASHOUT_KEYS).select(
        "cashout_id",
        "best.transfer_id",
        "account_id",
        "best.origin_id",
        "best.hours_between",
        "best.transfer_amount",
        "cashout_amount",
        "candidates",
    )


def _band_width(min_percent: int) -> float:
    """Return a log-scale band width just below the accepted amount ratio; the 1% margin absorbs floating-point error."""
    return 0.99 * math.log(100 / min_percent)


def _amount_band(amount_cents: Column, min_percent: int) -> Column:
    nonzero_cents = F.when(amount_cents == 0, min_percent / 200).otherwise(amount_cents)
    return F.floor(F.log(nonzero_cents) / _band_width(min_percent))


def _range_width_cents(max_hours: int, min_percent: int) -> Column:
    """Return the width that balances ranges per band against the maximum probes per range (one per cent and hour)."""
    band_width_cents = F.exp(F.col("band") * _band_width(min_percent)) * (
        100 / min_percent - 1
    )
    return F.ceil(F.sqrt(band_width_cents / (max_hours + 1)))


def _build_probes(
    cashouts_df: DataFrame, transfers_df: DataFrame, max_hours: int, min_percent: int
) -> DataFrame:
    """Build one probe row per cash-out and non-empty candidate bucket, with the scan direction and amount bound."""
    cashout_cents = F.col("cashout_cents")
    max_cents = F.floor(cashout_cents * 100 / min_percent)
    cashout_bands_df = cashouts_df.where(cashout_cents.isNotNull()).select(
        "*",
        max_cents.alias("largest"),
        F.posexplode(
            F.sequence(
                _amount_band(cashout_cents, min_percent),
                _amount_band(max_cents, min_percent),
            )
        ).alias("bands_up", "band"),
    )
    buckets_df = transfers_df.select(*_BUCKET_KEYS).distinct()
    is_descending = F.col("bands_up") == 0
    return (
        range_join_hourly(
            cashout_bands_df,
            buckets_df,
            ["account_id", "band"],
            "cashout_step",
            "transfer_step",
            0,
            max_hours,
        )
        .withColumns(
            {
                "from_top": is_descending,
                "position": F.when(is_descending, -cashout_cents).otherwise(
                    F.col("largest")
                ),
            }
        )
        .drop("largest", "bands_up")
    )


def _match_probes(
    probes_df: DataFrame, transfers_df: DataFrame, range_width_cents: Column
) -> DataFrame:
    """Return probes that match at least one transfer, with the match count and the transfer with the smallest id."""
    scan_positions = F.stack(
        F.lit(2), F.lit(True), -F.col("cents"), F.lit(False), F.col("cents")
    ).alias("from_top", "position")
    amounts_df = (
        skew_safe_join(
            transfers_df,
            probes_df.select(*_BUCKET_KEYS).distinct(),
            _BUCKET_KEYS,
            "left_semi",
        )
        .select("*", scan_positions)
        .drop("cents")
    )
    combined_df = amounts_df.unionByName(probes_df, allowMissingColumns=True)
    combined_df = combined_df.withColumn(
        "range", F.floor(F.col("position").cast("double") / range_width_cents)
    )
    scan_keys = [*_BUCKET_KEYS, "from_top"]
    range_keys = [*_BUCKET_KEYS, "from_top", "range"]

    preceding_window = (
        Window.partitionBy(*scan_keys)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals_df = (
        combined_df.groupBy(*range_keys)
        .agg(F.sum("transfers").alias("carried"), F.min("transfer").alias("first"))
        .withColumns(
            {
                "carried": F.sum("carried").over(preceding_window),
                "first": F.min("first").over(preceding_window),
            }
        )
    )
    running_window = Window.partitionBy(*range_keys).orderBy("position")
    running_totals = {
        "transfers": F.zeroifnull("carried")
        + F.zeroifnull(F.sum("transfers").over(running_window)),
        "transfer": F.least("first", F.min("transfer").over(running_window)),
    }
    cumulative_df = combined_df.join(prefix_totals_df, range_keys).withColumns(
        running_totals
    )
    return cumulative_df.where(
        F.col("cashout_step").isNotNull() & (F.col("transfers") > 0)
    )
