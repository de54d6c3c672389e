"""Release quarantined rows whose only validation failure is a misspelt payment type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.plans.bronze import next_load_time
from paystrata.plans.lake import Lake
from paystrata.quality.quarantine import with_repairs


def release_repaired_rows(lake: Lake) -> DataFrame:
    """Move rows that pass every rule after repair from quarantine to Bronze, and return every row's repair result.

    Released rows get a new id and ingestion timestamp, so the next Silver run picks them up. The originals go to the
    `released` table so that reprocessing their load does not quarantine them again. Quarantine is written last, so
    an interrupted run may release rows twice but never loses them. Silver deduplicates any repeated rows.
    """
    quarantined = lake.quarantine.read()
    repairs = with_repairs(quarantined, lake.settings.rules)
    if lake.settings.validators:
        repairs = _apply_validator_failures(
            repairs, [rule.name for rule in lake.settings.rules]
        )
    released = repairs.where("released")
    if released.isEmpty():
        return repairs
    loaded_at = F.lit(next_load_time(lake))
    repaired = released.withColumns(
        {
            "transaction_id": F.col("new_transaction_id"),
            "type": F.col("repaired_type"),
            "ingestion_timestamp": loaded_at,
            "processing_timestamp": loaded_at,
        }
    )
    lake.bronze.append(repaired.select(*quarantined.columns).drop("validation_reason"))
    lake.released.append(released.select(*quarantined.columns))
    lake.quarantine.overwrite(
        repairs.where("NOT released").select(*quarantined.columns)
    )
    return repairs


def _apply_validator_failures(repairs: DataFrame, rule_names: list[str]) -> DataFrame:
    """Keep rows that failed a table-level validator in quarantine, since repairs only address row-level rules."""
    validator_failures = F.array_except(
        F.split("validation_reason", ","), F.lit(rule_names).cast("array<string>")
    )
    remaining_reason = F.nullif(
        F.concat_ws(",", "remaining_reason", validator_failures), F.lit("")
    )
    new_id = F.when(remaining_reason.isNull(), F.col("new_transaction_id"))
    return repairs.withColumns(
        {
            "remaining_reason": remaining_reason,
            "released": remaining_reason.isNull(),
            "new_transaction_id": new_id,
        }
    )
