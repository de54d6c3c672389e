"""Quarantine analysis: validation failures by rule, candidate rule impact and row repair."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.identity import transaction_id
from paystrata.functions.money import total
from paystrata.functions.risk import is_fraud
from paystrata.functions.rules import (
    CANDIDATE_RULES,
    STANDARD_RULES,
    Rules,
    is_invalid,
    validation_reason,
)
from paystrata.operators.dedupe import LATEST_LOAD, row_sort_key


def daily_rule_failures(
    bronze_df: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Per day and rule, count failed rows and rows that fail only that rule, and sum the quarantined amount."""
    failed_rule_count = sum(rule.broken().cast("int") for rule in rules)
    rule_metrics = [
        F.struct(
            F.lit(rule.name).alias("validation_reason"),
            F.count("*").alias("total_rows"),
            F.count_if(rule.broken()).alias("failed_rows"),
            F.count_if(rule.broken() & (failed_rule_count == 1)).alias(
                "only_reason_rows"
            ),
            (F.count_if(rule.broken()) / F.count("*")).alias("failure_share"),
            total(F.when(rule.broken(), F.abs("amount"))).alias("held_amount"),
        )
        for rule in rules
    ]
    daily_df = bronze_df.groupBy("ingestion_date").agg(
        F.array(*rule_metrics).alias("rules")
    )
    return daily_df.select("ingestion_date", F.inline("rules"))


def rule_impact(
    bronze_df: DataFrame,
    candidates: Rules = CANDIDATE_RULES,
    rules: Rules = STANDARD_RULES,
    precedence: Sequence[str] = LATEST_LOAD,
) -> DataFrame:
    """Measure the impact of adding each candidate alone to `rules`, to avoid unexpected quality gate failures.

    `newly_invalid_rows` are valid now but fail the candidate; `added_failure_share` is their share of all rows.
    `payments_lost` counts the ids that would no longer reach Silver. `frauds_lost` counts the subset whose
    Silver record is labelled as fraud, regardless of which duplicate fails the rule.
    """
    invalid = is_invalid(rules)
    # Columns after `isfraud` cannot affect which label is selected, so the sort key omits them.
    retained_row = F.max(
        row_sort_key(
            bronze_df.columns[: bronze_df.columns.index("isfraud") + 1], precedence
        )
    )
    per_id_df = bronze_df.groupBy("transaction_id").agg(
        F.count("*").alias("copies"),
        F.bool_and(~invalid).alias("survives"),
        retained_row["isfraud"].alias("isfraud"),
        *(
            F.count_if(rule.broken() & ~invalid).alias(f"rows_{index}")
            for index, rule in enumerate(candidates)
        ),
    )
    impact_metrics = [
        F.struct(
            F.lit(candidate.name).alias("rule_name"),
            F.zeroifnull(F.sum(f"rows_{index}")).alias("newly_invalid_rows"),
            (F.sum(f"rows_{index}") / F.sum("copies")).alias("added_failure_share"),
            F.count_if(F.col("survives") & (F.col(f"rows_{index}") > 0)).alias(
                "payments_lost"
            ),
            F.count_if(
                F.col("survives") & (F.col(f"rows_{index}") > 0) & is_fraud()
            ).alias("frauds_lost"),
        )
        for index, candidate in enumerate(candidates)
    ]
    return per_id_df.agg(F.array(*impact_metrics).alias("impacts")).select(
        F.inline("impacts")
    )


def repaired_type(payment_type: Column) -> Column:
    """Normalise a type: trim spaces, uppercase ASCII letters and replace '-' with '_'. Homoglyphs are not fixed."""
    return F.translate(
        F.trim(payment_type), ascii_lowercase + "-", ascii_uppercase + "_"
    )


def with_repairs(quarantine_df: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Add each row's repaired type, any remaining validation failures and, if now valid, its new transaction id."""
    repaired_df = quarantine_df.withColumns(
        {"original_type": F.col("type"), "type": repaired_type(F.col("type"))}
    )
    remaining_reason = validation_reason(rules)
    repair_cols = {
        "type": F.col("original_type"),
        "repaired_type": F.col("type"),
        "remaining_reason": remaining_reason,
        "released": remaining_reason.isNull(),
        "new_transaction_id": F.when(remaining_reason.isNull(), transaction_id()),
    }
    return repaired_df.withColumns(repair_cols).drop("original_type")
