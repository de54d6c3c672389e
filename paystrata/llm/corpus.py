"""Corpus table loading and the settings shared by the named queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.sources import files
from paystrata.sources.datasets import dataset_path, read_dataset

SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 3}
REPEAT_WINDOW_WORDS = 20
MIX_PARAMS = {"weights": (5, 2, 1), "budget_share": 1.5, "max_epochs": 2}
PACKING_PARAMS = {"end_id": 1, "capacity": 2048}

_SMALL_TABLE_BYTES = 64 << 20
_BYTES_PER_TASK = 1 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named table. Small tables with few input files are repartitioned to use otherwise idle cores."""
    df = read_dataset(spark, data_dir, name)
    size_bytes = files.total_bytes(spark, dataset_path(data_dir, name))
    num_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_TASK
    )
    return (
        df.repartition(num_tasks)
        if size_bytes <= _SMALL_TABLE_BYTES and len(df.inputFiles()) < num_tasks
        else df
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_language_holdout() -> Column:
    """Check whether a document is in the 20% holdout set used to evaluate language identification."""
    return in_fold(0, 5)


def get_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
