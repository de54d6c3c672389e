"""Split Bronze rows into invalid rows for quarantine and valid rows for Silver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.risk import with_risk_features
from paystrata.functions.rules import (
    STANDARD_RULES,
    Rules,
    rule_violation_columns,
    is_invalid,
    validation_reason,
)
from paystrata.operators.dedupe import LATEST_LOAD, deduplicate_by_id
from paystrata.operators.validators import Validator, combine_findings
from paystrata.schemas import PAYMENT, SILVER_NAMES


def find_violations(bronze: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return one row per Bronze row and violated rule, using a single scan."""
    violated_rules = F.array_compact(
        F.array(*rule_violation_columns(rules)).cast("array<string>")
    )
    return bronze.where(is_invalid(rules)).withColumn(
        "validation_reason", F.explode(violated_rules)
    )


def get_invalid_rows(bronze: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return rows that violate any rule, including duplicates, with all reasons in `validation_reason`."""
    return bronze.where(is_invalid(rules)).withColumn(
        "validation_reason", validation_reason(rules)
    )


def get_valid_rows(bronze: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return rows that pass every rule, regardless of other rows with the same id."""
    return bronze.where(~is_invalid(rules))


def get_valid_payments(bronze: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return the result of `get_valid_rows` with Silver column names, including duplicates."""
    return get_valid_rows(bronze, rules).withColumnsRenamed(SILVER_NAMES)


def get_quarantine_rows(
    bronze: DataFrame,
    rules: Rules = STANDARD_RULES,
    validators: Sequence[Validator] = (),
) -> DataFrame:
    """Return distinct invalid rows with all their reasons. Duplicates from different loads remain separate rows."""
    if not validators:
        return get_invalid_rows(bronze, rules).distinct()
    findings = combine_findings(
        [find_violations(bronze, rules), *(validate(bronze) for validate in validators)]
    )
    reasons = F.concat_ws(",", F.sort_array(F.collect_set("validation_reason")))
    return findings.groupBy(*bronze.columns).agg(reasons.alias("validation_reason"))


def validation_counts(bronze: DataFrame, rules: Rules = STANDARD_RULES) -> list[Column]:
    """Return single-pass aggregates for a batch's validation metrics. Extra copies of an invalid row count as valid."""
    total_count = F.count("*")
    invalid_count = F.count_distinct(
        F.when(is_invalid(rules), F.struct(*bronze.columns))
    )
    return [
        total_count.alias("total_records"),
        (total_count - invalid_count).alias("valid_records"),
        invalid_count.alias("invalid_records"),
        F.try_divide(invalid_count, total_count).alias("failure_rate"),
    ]


def deduplicate_invalid_first(
    bronze: DataFrame,
    rules: Rules = STANDARD_RULES,
    precedence: Sequence[str] = LATEST_LOAD,
) -> DataFrame:
    """Add `is_invalid` and keep one row per transaction id: an invalid row if there is one, otherwise the latest.

    Ranking invalid rows first lets a single shuffle both deduplicate and identify the ids to drop as invalid.
    """
    return deduplicate_by_id(
        bronze.withColumn("is_invalid", is_invalid(rules)), ("is_invalid", *precedence)
    )


def get_latest_valid_rows(
    bronze: DataFrame,
    rules: Rules = STANDARD_RULES,
    precedence: Sequence[str] = LATEST_LOAD,
) -> DataFrame:
    """Return the latest row for each transaction id that has no invalid rows."""
    return (
        deduplicate_invalid_first(bronze, rules, precedence)
        .where(~F.col("is_invalid"))
        .drop("is_invalid")
    )


def to_silver(bronze: DataFrame, processed_at: Column) -> DataFrame:
    """Cast, rename, timestamp and score accepted Bronze rows to match the Silver schema. Extra columns are kept."""
    typed = bronze.withColumns(
        {field.name: F.col(field.name).try_cast(field.dataType) for field in PAYMENT}
    )
    return with_risk_features(
        typed.withColumnsRenamed(SILVER_NAMES).withColumns(
            {
                "transaction_type": F.upper("transaction_type"),
                "silver_processing_timestamp": processed_at,
            }
        )
    )
