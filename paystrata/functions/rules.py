"""Row-level validation rules for Bronze data."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True, order=True)
class Rule:
    """A named SQL condition that is true for invalid rows. A row passes if the condition evaluates to null."""

    name: str
    condition: str

    def broken(self) -> Column:
        """Return whether a row violates this rule; never null."""
        return F.coalesce(F.expr(self.condition), F.lit(False))


# Default rules. Their names are recorded as quarantine reasons.
INVALID_AMOUNT = Rule("INVALID_AMOUNT", "amount <= 0")
INVALID_TRANSACTION_TYPE = Rule(
    "INVALID_TRANSACTION_TYPE",
    "type NOT IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN')",
)
MISSING_REQUIRED_FIELDS = Rule(
    "MISSING_REQUIRED_FIELDS", "step IS NULL OR nameorig IS NULL OR namedest IS NULL"
)
NEGATIVE_OR_INVALID_BALANCE = Rule(
    "NEGATIVE_OR_INVALID_BALANCE",
    "oldbalanceorg < 0 OR newbalanceorig < 0 OR oldbalancedest < 0 OR newbalancedest < 0",
)
STANDARD_RULES = (
    INVALID_AMOUNT,
    INVALID_TRANSACTION_TYPE,
    MISSING_REQUIRED_FIELDS,
    NEGATIVE_OR_INVALID_BALANCE,
)

# Opt-in rules for cases that the standard rules miss. They apply only if a deployment enables them.
CANDIDATE_RULES = (
    Rule("MISSING_AMOUNT", "amount IS NULL OR isnan(amount)"),
    Rule("MISSING_TYPE", "type IS NULL"),
    Rule("SELF_PAYMENT", "nameorig = namedest"),
    Rule(
        "UNKNOWN_LABEL", "(isfraud IN (0, 1) AND isflaggedfraud IN (0, 1)) IS NOT TRUE"
    ),
)

Rules = Sequence[Rule]


def is_invalid(rules: Rules = STANDARD_RULES) -> Column:
    """Return whether a row violates any rule; never null."""
    return reduce(operator.or_, (rule.broken() for rule in rules), F.lit(False))


def rule_violation_columns(rules: Rules = STANDARD_RULES) -> list[Column]:
    """Return one column per rule, in alphabetical order, holding the rule's name if violated and null otherwise."""
    return [F.when(rule.broken(), rule.name) for rule in sorted(rules)]


def validation_reason(rules: Rules = STANDARD_RULES) -> Column:
    """Return the sorted, comma-separated names of all violated rules, or null for a valid row."""
    return F.when(is_invalid(rules), F.concat_ws(",", *rule_violation_columns(rules)))
