"""Queries that run each corpus operator on its full table in a data directory, reducing texts and ids to digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.llm import (
    corpus,
    extraction,
    language,
    mixing,
    neighbours,
    packing,
    quality_ranking,
    simhash,
)
from paystrata.llm.columns import words
from paystrata.llm.corpus import read_corpus
from paystrata.llm.quality_rules import apply_quality_rules, learn_quality_rules
from paystrata.llm.sharding import assign_shards
from paystrata.llm.substrings import remove_repeats
from paystrata.sources.datasets import read_dataset
from paystrata.sources.scratch import materialize


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base rule and the rules learned from the labels."""
    documents = read_corpus(spark, sf_dir).select("doc_id", "text")
    rules = learn_quality_rules(documents, read_dataset(spark, sf_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_quality_rules(documents, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rule"
    )


def hilbert_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight shards of equal row count along a Hilbert curve over source, language and size."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    text_stats = (F.length(text_bytes).cast("long") + 1).alias("size"), F.crc32(
        text_bytes
    ).alias("text_crc32")
    documents = read_dataset(spark, sf_dir, "documents")
    metadata = materialize(
        documents.select("doc_id", "source", "lang", *text_stats), "sizes"
    )
    sharded = assign_shards(
        metadata, ["source", "lang", "size"], shards=8, ties=["text_crc32", "doc_id"]
    )
    law_col = F.lit("rows").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        law_col,
        "shard",
        "slot",
        grown_shard_col,
        "curve_index",
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of each embedding whose id is divisible by 100."""
    vectors = read_dataset(spark, sf_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors), vectors.where(F.col("vec_id") % 100 == 0)
    )


def main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, adverts, comments and markup."""
    tree = extraction.train_block_tree(extraction.example_pages(spark))
    pages = extraction.extract_main_text(read_corpus(spark, sf_dir, "pages"), tree)
    return pages.select("page_id", "url", "text", "n_chars")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a weighted mix of the sources."""
    plan = mixing.plan_mix(read_corpus(spark, sf_dir), **corpus.MIX_PARAMS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each tokenised document chunk with its position in a training sequence and a checksum of its token ids."""
    chunks = packing.pack_documents(
        read_corpus(spark, sf_dir), corpus.get_tokenizer_path(), **corpus.PACKING_PARAMS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_row",
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus(spark, sf_dir), **corpus.SIMHASH_PARAMS
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words substring deduplication removes from each document, and a digest of those remaining."""
    deduplicated = remove_repeats(
        read_corpus(spark, sf_dir).select("doc_id", "text"), corpus.REPEAT_WINDOW_WORDS
    )
    digest = F.sha2(F.concat_ws(" ", words(F.col("text"))), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    documents = read_corpus(spark, sf_dir).withColumn(
        "held_out", corpus.is_language_holdout()
    )
    predictions = language.identify_language(
        documents, language.train_language_models(documents.where("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "rejected", "cross_entropy"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality using preferences derived from the labels, with one third held out."""
    held_out = corpus.in_fold(1, 3)
    train_labels = read_dataset(spark, sf_dir, "labels").where(~held_out)
    features = quality_ranking.with_features(read_corpus(spark, sf_dir)).select(
        "doc_id", "features"
    )
    features = materialize(features, "features")
    weights = quality_ranking.fit_utility_weights(
        features, quality_ranking.preferences_from_labels(train_labels)
    )
    utilities = quality_ranking.with_utility(features, weights)
    scored = quality_ranking.with_quality_score(
        utilities, quality_ranking.find_best_utility_threshold(utilities, train_labels)
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
