"""Batch-level validators: checks that compare a row with the rest of the batch or with another table.

A validator is any function that takes a batch of Bronze rows and returns the invalid ones with a `validation_reason`.
Call one directly, or add it to `Settings.validators` to run it alongside the row-level rules.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.joins import skew_safe_join
from paystrata.operators.sieve import (
    key_digest,
    find_duplicate_digests,
    split_by_bloom_filter,
)
from paystrata.schemas import PAYMENT

Validator = Callable[[DataFrame], DataFrame]


def combine_findings(findings: Iterable[DataFrame]) -> DataFrame:
    """Union validator results by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), findings)


def conflicting_copies(batch: DataFrame) -> DataFrame:
    """Return all rows that share an id within a load but differ in payment fields, since none can be trusted."""
    keys = ["transaction_id", "source_file", "ingestion_timestamp"]
    candidates = split_by_bloom_filter(
        batch, keys, find_duplicate_digests(batch, keys)
    ).candidates
    key_struct = F.struct(*keys).alias("copy")
    payload = F.struct(*PAYMENT.names)
    conflicts = (
        candidates.groupBy(key_struct)
        .agg((F.min(payload) != F.max(payload)).alias("differ"))
        .where("differ")
    )
    invalid_rows = skew_safe_join(
        candidates.select("*", key_struct), conflicts, "copy", "left_semi"
    )
    return invalid_rows.select(
        *batch.columns, F.lit("CONFLICTING_COPIES").alias("validation_reason")
    )


def label_conflicts(batch: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return rows whose fraud label differs from the `accepted` payment with the same id. Null labels are ignored."""
    keys = ["transaction_id"]
    label_differs = F.col("isfraud") != F.col("accepted_label")
    labels = accepted.select(*keys, F.col("isfraud").alias("accepted_label"))
    # Join only hashes and labels first, so that few ids need a full key comparison.
    label_pairs = batch.select(key_digest(keys), "isfraud").join(
        labels.select(key_digest(keys), "accepted_label"), "digest"
    )
    candidates, labels = (
        split_by_bloom_filter(df, keys, label_pairs.where(label_differs)).candidates
        for df in (batch, labels)
    )
    invalid_rows = candidates.join(labels, keys).where(label_differs)
    return invalid_rows.select(
        *batch.columns, F.lit("LABEL_CONFLICT").alias("validation_reason")
    )
