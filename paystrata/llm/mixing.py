"""Weighted mixing of sources with exact word budgets.

Each source's documents are ordered by a seeded hash and repeated over epochs until the source's budget is reached.
Range partitioning and prefix sums over (source, key, size) locate the document where the final epoch ends. This single
cutoff per source determines how many words are taken from each document, so the texts themselves are never sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.llm.columns import unique_column_name, word_count
from paystrata.llm.prefix_sums import with_global_row_number, with_exclusive_prefix_sum
from paystrata.operators.joins import skew_safe_join
from paystrata.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_WITH_LEADING_SPACE = r"\G[\x20\x09-\x0D]*+[^\x20\x09-\x0D]+"


def plan_mix(
    documents_df: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size` in words, its source's `source_size` and `target`, and the words `taken` from it.

    The budget, `budget_share` times the total word count, is split among sources by weight. `weights` is either a
    mapping from source to weight (default 0) or a list cycled over the sources in code-point order, nulls last. Targets
    are capped at `max_epochs` times the source size, and the excess is redistributed by weight. The words taken from a
    source, including repeats, sum to its rounded target. The result is deterministic regardless of partitioning.

    Null or blank texts have size 0 and contribute nothing. A null source is treated as its own source. Duplicate rows
    are all counted and get equal allocations, so a cutoff on `n` duplicates leaves up to `n - 1` budget words unused.
    """
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    size = word_count(F.col("text"))
    counts_df = documents_df.groupBy(
        "source", sort_key.alias("key"), size.alias("size")
    ).agg(F.count("*").alias("copies"))
    sizes_df = materialize(
        counts_df.withColumn("words", F.col("size") * F.col("copies")), "sizes"
    )
    sources_df = _with_weights(
        sizes_df.groupBy("source").agg(F.sum("words").alias("source_size")), weights
    )
    cutoffs_df = _with_epoch_cutoffs(
        _with_targets(sources_df, budget_share, max_epochs), sizes_df
    )

    join_key = unique_column_name(documents_df, "source")
    plan_col = unique_column_name(documents_df, "plan")
    plans_df = materialize(
        cutoffs_df.select(
            F.struct("source").alias(join_key), F.struct("*").alias(plan_col)
        ),
        "cuts",
    )
    plan, doc_size = F.col(plan_col), F.col("size")
    last_epoch_words = (
        F.when(sort_key < plan["key"], doc_size)
        .when(sort_key == plan["key"], plan["cut_words"])
        .otherwise(0)
    )
    words_taken = plan["epochs"] * doc_size + last_epoch_words
    return (
        skew_safe_join(
            documents_df.withColumns({join_key: F.struct("source"), "size": size}),
            plans_df,
            join_key,
        )
        .withColumns(
            {
                "source_size": plan["source_size"],
                "target": plan["target"],
                "taken": words_taken,
            }
        )
        .drop(join_key, plan_col)
    )


def apply_mix_plan(plan_df: DataFrame) -> DataFrame:
    """Expand a `plan_mix` result to one row per document and `epoch`, truncating the text at each source's cutoff."""
    epochs = F.sequence(F.lit(0), F.expr("(taken - 1) div size").cast("int"))
    remaining_words = F.col("taken") - F.col("epoch") * F.col("size")
    spaced_words = F.regexp_extract_all("text", F.lit(_WORD_WITH_LEADING_SPACE), 0)
    truncated_text = F.when(
        remaining_words < F.col("size"),
        F.array_join(F.slice(spaced_words, 1, remaining_words.cast("int")), ""),
    )
    exploded_df = plan_df.where(F.col("taken") > 0).withColumn(
        "epoch", F.explode(epochs)
    )
    return exploded_df.withColumn("text", truncated_text.otherwise(F.col("text")))


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    values = list(
        map(float, weights.values() if isinstance(weights, Mapping) else weights)
    )
    if not values or not all(0 <= value < float("inf") for value in values):
        raise ValueError("weights must be given, finite and not negative")
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in zip(weights, values)
        )
        return materialize(
            sources_df.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0))),
            "sources",
        )
    ranked_df, _ = with_global_row_number(sources_df, ["source"], "rank")
    return ranked_df.withColumn(
        "weight", F.lit(values)[F.col("rank") % len(values)]
    ).drop("rank")


def _with_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each `target` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    max_words = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = max_words <= weight * level
        remaining_budget = F.sum("source_size") * float(budget_share) - F.sum(
            F.when(is_capped, max_words).otherwise(0.0)
        )
        next_level = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-12):
            return sources_df.select(
                "source",
                "source_size",
                F.least(max_words, weight * level).alias("target"),
            )
        level = next_level


def _with_epoch_cutoffs(sources_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Add each source's full `epochs`, the cutoff `key` of its partial epoch, and the `cut_words` taken at that key."""
    budget = F.round("target").cast("long")
    budgets_df = sources_df.withColumns(
        {"group": F.struct("source"), "budget": budget}
    ).withColumns(
        {
            "epochs": F.expr("budget div greatest(source_size, 1)"),
            "rest": F.expr("budget % greatest(source_size, 1)"),
        }
    )
    prefix_sums_df = with_exclusive_prefix_sum(
        sizes_df, "source", ["key", "size"], "words", "before"
    )
    remaining_words = F.col("rest") - F.col("before")
    cutoffs_df = (
        skew_safe_join(
            prefix_sums_df.withColumn("group", F.struct("source")),
            budgets_df.select("group", "rest"),
            "group",
        )
        .where((remaining_words >= 0) & (remaining_words < F.col("words")))
        .select("group", "key", F.expr("(rest - before) div copies").alias("cut_words"))
    )
    return budgets_df.join(cutoffs_df, "group", "left").drop("group", "budget", "rest")
