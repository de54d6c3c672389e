"""Working space in the cluster's shared folder, `spark.checkpoint.dir`, where results outlive lost executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from paystrata.session import is_local
from paystrata.sources.files import escape_glob


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paystrata-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a unique directory name from a descriptive prefix and a UUID."""
    return f"{prefix}-{uuid.uuid4().hex}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/paystrata/{unique_name(prefix)}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so that it is computed only once.

    This truncates the lineage of iterative jobs and gives the planner accurate size statistics, so later joins
    broadcast the result if it is small and shuffle it otherwise.
    """
    return store(rows, new_folder(rows.sparkSession, prefix))


def materialize_measured(
    rows: DataFrame, prefix: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return aggregate metrics, observed during the write to avoid a second job."""
    obs = Observation()
    return (
        materialize(
            rows.observe(obs, *(expr.alias(name) for name, expr in metrics.items())),
            prefix,
        ),
        obs.get,
    )


def store(rows: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a `with` block, then unpersist it. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
