"""Build training sequences from raw documents: language filtering, two deduplication stages, mixing and packing.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is checkpointed as
Parquet in the shared folder and read back, so no stage is recomputed when an executor is lost.
All stages except the last preserve their input columns. See each stage's operator for how it handles nulls, empty and
long texts, duplicate rows and empty tables.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_FOLDER [WORK_FOLDER]
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.llm import corpus, language, mixing, packing, simhash, substrings
from paystrata.session import build_session
from paystrata.sources import files
from paystrata.sources.scratch import new_folder, store, unique_name


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the language models trained on the labelled documents."""
    models = language.train_language_models(docs.where(~corpus.is_language_holdout()))
    return _apply_operator(
        docs,
        lambda df: language.identify_language(df, models).where(~F.col("rejected")),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return simhash.drop_near_duplicates(docs, **corpus.SIMHASH_PARAMS)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages after their first occurrence, and drop documents that lose all their words."""
    should_keep = (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    return _apply_operator(
        docs,
        lambda df: substrings.remove_repeats(df, corpus.REPEAT_WINDOW_WORDS).where(
            should_keep
        ),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, with its original id; truncate each source's last to its budget."""
    return _apply_operator(
        docs,
        lambda df: mixing.apply_mix_plan(mixing.plan_mix(df, **corpus.MIX_PARAMS)),
        "source",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning each chunk with its token ids, their checksum and its position."""
    chunks_df = packing.pack_documents(
        docs, corpus.get_tokenizer_path(), **corpus.PACKING_PARAMS
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run the stages on the `documents` table of a data directory and return the packed chunks.

    Stage outputs are written under `work_folder`, which defaults to a new directory in the shared folder. Pass the work
    folder of an earlier run with the same documents and settings to resume after its last completed stage.
    """
    work_folder = work_folder or new_folder(spark, "pipeline")
    docs = corpus.read_corpus(spark, sf_dir)
    pending_stages = STAGES
    for stage_number, (name, _) in enumerate(STAGES, 1):
        if output_path := _find_completed_output(spark, f"{work_folder}/{name}"):
            docs = spark.read.parquet(files.escape_glob(output_path))
            pending_stages = STAGES[stage_number:]
    for name, stage in pending_stages:
        docs = store(
            stage(spark, docs, sf_dir), f"{work_folder}/{name}/{unique_name('attempt')}"
        )
    return docs


def _find_completed_output(spark: SparkSession, stage_folder: str) -> str | None:
    """Return the path of an attempt with a `_SUCCESS` marker, if any. Partial output of failed attempts is ignored."""
    attempt_paths = (
        f"{stage_folder}/{name}"
        for name in sorted(files.matching_names(spark, stage_folder, "attempt-*"))
    )
    return next(
        (path for path in attempt_paths if files.exists(spark, f"{path}/_SUCCESS")),
        None,
    )


def _apply_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], *input_cols: str
) -> DataFrame:
    """Apply an operator that drops, repeats or shortens documents. Recompute `n_chars` and preserve other columns."""
    passthrough_struct = F.struct("*").dropFields("text").alias("others")
    result_df = operator(docs.select("doc_id", "text", *input_cols, passthrough_struct))
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return result_df.select(
        *(
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


if __name__ == "__main__":
    if len(sys.argv) not in (3, 4):
        sys.exit(__doc__)
    run(build_session(), sys.argv[1], *sys.argv[3:]).write.parquet(sys.argv[2])
