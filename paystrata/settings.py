"""Deployment configuration: table locations, data quality settings and job options."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum
from pkgutil import resolve_name

from paystrata.functions.rules import STANDARD_RULES, Rule, Rules
from paystrata.operators.dedupe import LATEST_LOAD
from paystrata.operators.gate import DEFAULT_THRESHOLD, validate_threshold
from paystrata.operators.validators import Validator
from paystrata.sources.landing import LandingZone


class GoldScope(StrEnum):
    """Controls which Silver rows a Gold run aggregates for each day it writes."""

    # All rows of each day with an inserted, updated or removed payment. Gold always matches a full rebuild.
    TOUCHED_DAYS = "touched_days"
    # Only rows processed since the watermark. Correct only if each day's data arrives in a single run.
    INCREMENT = "increment"


@dataclass(frozen=True)
class Settings:
    """Configuration for a single deployment.

    Attributes:
        root: Base directory for all tables not listed in `paths`.
        landing: Landing zone for incoming CSV files. Required only by the Bronze stage.
        paths: Per-table path overrides, keyed by attribute name in `Lake`.
        bronze_archive: Historical Parquet data in the Bronze schema that predates this deployment. It is treated
            as part of Bronze and read in place.
        payment_feed: Directory to which Silver also writes each payment when it is first accepted. Consumed by the
            monitors of accepted payments.
        namespace: Shared catalog namespace for the Bronze, Silver and Gold tables. Not published by default.
        job_name: Job name recorded in the run audit.
        failure_threshold: Maximum fraction of invalid rows that the quality gate allows.
        rules: Row-level validation rules.
        validators: Batch-level checks that the Silver stage applies in addition to the row-level rules.
        precedence: Leading sort columns used to choose between duplicates of a payment.
        reread_last_load: Whether Silver reprocesses the load at its watermark. This guards against Bronze writers
            with non-atomic loads; the built-in writer is atomic. It costs a second merge of that load and overwrites
            any corrections made to it since.
        ids_are_hashes: Whether every ID is the hash of its payment, which holds for all rows loaded from CSV files.
            Duplicates then share a step, so a merge scans only the weeks in its batch instead of all of Silver.
            A merge rejects rows that violate this assumption. Check imported rows with `transaction_id_audit` first.
        evolve_silver: Whether to allow schema evolution, where a merge adds columns to Silver or omits existing ones.
        gold_scope: See `GoldScope`.
        max_bytes_per_batch: Maximum bytes a stream reads per micro-batch. Defaults to the entire backlog.
        spark: Spark properties for the session created by the CLI.
    """

    root: str
    landing: LandingZone | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    bronze_archive: str | None = None
    payment_feed: str | None = None
    namespace: str | None = None
    job_name: str = "wallet_daily"
    failure_threshold: float = DEFAULT_THRESHOLD
    rules: Rules = STANDARD_RULES
    validators: Sequence[Validator] = ()
    precedence: Sequence[str] = LATEST_LOAD
    reread_last_load: bool = True
    ids_are_hashes: bool = False
    evolve_silver: bool = True
    gold_scope: GoldScope = GoldScope.TOUCHED_DAYS
    max_bytes_per_batch: int | None = None
    spark: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        validate_threshold(self.failure_threshold)


def load_settings(path: str) -> Settings:
    """Load `Settings` from a TOML file.

    Entries in the `[rules]` table extend the standard rules, and `validators` lists functions as "module:function".
    """
    with open(path, "rb") as file:
        config = tomllib.load(file)
    if "landing" in config:
        config["landing"] = LandingZone(**config["landing"])
    if "gold_scope" in config:
        config["gold_scope"] = GoldScope(config["gold_scope"])
    conditions = {rule.name: rule.condition for rule in STANDARD_RULES} | config.get(
        "rules", {}
    )
    config["rules"] = tuple(
        Rule(name, condition) for name, condition in conditions.items()
    )
    try:
        config["validators"] = tuple(map(resolve_name, config.get("validators", ())))
    except (ImportError, AttributeError) as error:
        raise ValueError(f"unknown validator: {error}") from error
    return Settings(**config)
