"""Quality label preparation for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate labels to one row per `doc_id`, with `good` set to true where `quality` is 1.

    Labels with a null id or a value other than 0 or 1 are dropped, as are documents with conflicting labels.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    quality_bounds = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("worst"), F.max("quality").alias("best")
    )
    return quality_bounds.where(F.col("worst") == F.col("best")).select(
        "doc_id", (F.col("best") == 1).alias("good")
    )


def sample_labelled_rows(df: DataFrame, labels: DataFrame, max_ids: int) -> DataFrame:
    """Return the rows of `df` for up to `max_ids` labelled ids, adding the `good` column.

    The sample takes the ids from `resolve_labels` with the lowest hashes and is broadcast to avoid shuffling `df`.
    """
    sampled_labels = resolve_labels(labels).orderBy(F.xxhash64("doc_id")).limit(max_ids)
    return df.drop("good").join(F.broadcast(sampled_labels), "doc_id")
