"""Temporary views that expose Bronze, Silver and Gold to reports and ad hoc SQL."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from paystrata.plans.lake import BRONZE_TABLE, GOLD_TABLE, SILVER_TABLE, Lake


def register_tables(
    bronze: DataFrame | None = None,
    silver: DataFrame | None = None,
    gold: DataFrame | None = None,
) -> None:
    """Register the given layers as temporary views under their standard table names."""
    for view_name, df in {
        BRONZE_TABLE: bronze,
        SILVER_TABLE: silver,
        GOLD_TABLE: gold,
    }.items():
        if df is not None:
            df.createOrReplaceTempView(view_name)


def register_lake(lake: Lake) -> None:
    """Register the current snapshot of each layer as a temporary view. Call again to pick up later writes."""
    register_tables(lake.bronze_rows(), lake.silver.read(), lake.gold.read())


def run_sql(
    spark: SparkSession, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run one SQL statement over the registered tables, binding `:name` markers from `parameters`."""
    return spark.sql(query, args=dict(parameters or {}))
