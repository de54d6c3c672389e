"""Running aggregates for keys whose history may be too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def with_prior_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums (0 if none) and maxima (null if none) over each key's strictly earlier rows.

    `df` must have one row per key and timestamp, none of them null. `sums` and `maxima` map output column names to
    source columns. Each key's rows are partitioned by day and aggregated in parallel, so only one row per day is
    needed to carry the totals forward.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_specs = [(name, F.sum, source) for name, source in sums.items()]
    agg_specs += [(name, F.max, source) for name, source in maxima.items()]
    binned_df = df.withColumn(
        "period", F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY)
    )

    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_days_df = (
        binned_df.groupBy(*keys, "period")
        .agg(*(agg_fn(source).alias(name) for name, agg_fn, source in agg_specs))
        .select(
            *keys,
            "period",
            *(
                agg_fn(name).over(prior_days_window).alias(name)
                for name, agg_fn, _ in agg_specs
            ),
        )
    )

    intraday_window = (
        Window.partitionBy(*keys, "period")
        .orderBy(timestamp_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = {
        name: F.zeroifnull(name) + F.zeroifnull(F.sum(source).over(intraday_window))
        for name, source in sums.items()
    }
    totals |= {
        name: F.greatest(name, F.max(source).over(intraday_window))
        for name, source in maxima.items()
    }
    return (
        binned_df.join(prior_days_df, [*keys, "period"])
        .withColumns(totals)
        .drop("period")
    )
