"""Quality rules learned as a decision list (sequential covering as in IREP and RIPPER; Cohen, 1995).

A rule is a conjunction of thresholds on text statistics that flags low-quality documents. It is grown on two thirds of
the labelled rows not covered by earlier rules and pruned on the remaining third. The list compiles to one CASE WHEN
expression, so filtering a corpus takes a single scan with no shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm.columns import bind_once, with_struct_fields
from paystrata.llm.labels import sample_labelled_rows
from paystrata.llm.text_statistics import text_counts, text_ratios
from paystrata.llm.thresholds import Condition, Examples

Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Document rejection rules, in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Column) -> Column:
        """Return the description of the first rule matching the feature struct, or null if none matches."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(_covers(rule, features), _format_rule(rule))
        return case_expr

    def __str__(self) -> str:
        return "\n".join(
            [
                *(f"if {_format_rule(rule)}: reject" for rule in self.rules),
                "otherwise: keep",
            ]
        )


@dataclass(frozen=True)
class BaseRule:
    """Fixed rule applied before the learned rules. Rejects documents with too few words or too much repetition."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self, counts: Column) -> Column:
        """Return whether a `text_counts` struct fails the rule."""
        n_words = counts["n_words"]
        return (n_words < self.min_words) | (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * n_words
        )


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    base_rule: BaseRule = BaseRule(),
    max_rows: int = 20_000,
) -> DecisionList:
    """Learn a decision list from at most `max_rows` documents whose `quality` in `labels` is 0 or 1.

    Documents that fail the base rule are excluded: widening a rule to cover them would only add false positives.
    See `sample_labelled_rows` for which labels are used. With no low-quality examples, the list is empty and keeps
    every document.
    """
    labelled = sample_labelled_rows(
        documents.select("doc_id", "text"), labels, max_rows
    )
    counts = F.col("counts")
    uncovered = with_struct_fields(
        labelled, F.struct(text_counts(F.col("text")).alias("counts"))
    ).where(~base_rule.failed(counts))
    examples = uncovered.select(
        "doc_id", text_ratios(counts).alias("features"), (~F.col("good")).alias("label")
    )
    return fit_decision_list(Examples.sample(examples, max_rows))


def apply_quality_rules(
    documents: DataFrame, rules: DecisionList, base_rule: BaseRule = BaseRule()
) -> DataFrame:
    """Add the `text_counts` fields, `base_failed`, `failed_rule` (the first matching learned rule, if any) and `kept`.

    `kept` is true if no rule rejects the document. Null and empty texts fail the base rule, long texts are not
    truncated, and each row's result depends only on its own text.
    """

    def evaluate_rules(counts: Column) -> Column:
        failed_rule = bind_once(text_ratios(counts), rules.first_match)
        return counts.withField("base_failed", base_rule.failed(counts)).withField(
            "failed_rule", failed_rule
        )

    evaluated = with_struct_fields(
        documents, bind_once(text_counts(F.col("text")), evaluate_rules)
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & F.col("failed_rule").isNull()
    )


def fit_decision_list(
    examples: Examples,
    max_rules: int = 16,
    max_conditions: int = 3,
    min_support: float = 0.001,
) -> DecisionList:
    """Fit rules for the positive class one at a time, until the next has too little support or at most 50% precision."""
    min_positives = max(2, min_support * len(examples.labels))
    rules: list[Rule] = []
    while len(rules) < max_rules:
        # Stratified split: hold out every third row of each class for pruning, so a rare class appears in both sets.
        prune_mask = (
            np.where(
                examples.labels, np.cumsum(examples.labels), np.cumsum(~examples.labels)
            )
            % 3
            == 0
        )
        if not (grown_rule := _grow_rule(examples.where(~prune_mask), max_conditions)):
            break
        rule = _prune_rule(grown_rule, examples.where(prune_mask))
        covered = _covers(rule, examples.features)
        true_positives = examples.labels[covered].sum()
        if true_positives < min_positives or 2 * true_positives <= covered.sum():
            break
        rules.append(rule)
        examples = examples.where(~covered)
    return DecisionList(tuple(rules))


def _grow_rule(examples: Examples, max_conditions: int) -> Rule:
    """Greedily add the condition with the highest FOIL gain until the rule covers no negative examples."""
    rule: Rule = ()
    while len(rule) < max_conditions and 0 < examples.labels.sum() < len(
        examples.labels
    ):
        precision = examples.labels.mean()

        def foil_gain(
            positives: np.ndarray,
            negatives: np.ndarray,
            prior_precision: float = precision,
        ) -> np.ndarray:
            return positives * np.log2(
                np.maximum(positives, 1) / (positives + negatives) / prior_precision
            )

        if (condition := examples.best_condition(foil_gain)) is None:
            break
        rule += (condition,)
        examples = examples.where(condition.holds(examples.features))
    return rule


def _prune_rule(rule: Rule, examples: Examples) -> Rule:
    """Return the rule prefix that scores best on the held-out examples, preferring the shortest on ties."""

    def score_prefix(prefix: Rule) -> int:
        labels = examples.labels[_covers(prefix, examples.features)]
        return 2 * labels.sum() - len(labels)

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)


def _covers(
    rule: Rule, features: Mapping[str, np.ndarray] | Column
) -> np.ndarray | Column:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _format_rule(rule: Rule) -> str:
    return " and ".join(map(str, rule))
