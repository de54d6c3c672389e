"""Change history for corrected payments and restatements of published daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.money import cents, cents_to_long
from paystrata.schemas import CORRECTABLE_FIELDS


def field_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per correctable field that differs between incoming and existing payments with the same id."""
    matched = existing.alias("old").join(incoming.alias("new"), "transaction_id")
    comparisons = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(f"old.{name}").cast("double").alias("old_value"),
            F.col(f"new.{name}").cast("double").alias("new_value"),
        )
        for name in CORRECTABLE_FIELDS
    ]
    return matched.select(
        "transaction_id",
        F.inline(F.array(*comparisons)),
        F.col("old.ingestion_date").alias("old_date"),
        F.col("new.ingestion_date").alias("new_date"),
    ).where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def restated_days(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the existing days whose payment count, fraud count or value would change if `incoming` were merged.

    Value is compared in whole cents, so resending an unchanged payment causes no restatement. Entirely new days
    are excluded because their totals have not been published yet.
    """
    metric_names = ("payments", "frauds", "cents")
    entry = F.struct("ingestion_date", "isfraud", "amount")
    upserts = incoming.select("transaction_id", entry.alias("new")).join(
        existing.select("transaction_id", entry.alias("old")), "transaction_id", "left"
    )
    signed_entries = upserts.select(
        F.stack(F.lit(2), F.lit(1), "new", F.lit(-1), "old").alias("sign", "entry")
    )

    def sum_by_day(entries: DataFrame, suffix: str) -> DataFrame:
        values = (F.lit(1), F.col("isfraud").cast("long"), cents(F.col("amount")))
        sums = [F.sum(F.col("sign") * F.zeroifnull(value)) for value in values]
        daily_totals = entries.groupBy("ingestion_date").agg(*sums)
        return daily_totals.toDF(
            "ingestion_date", *(f"{name}_{suffix}" for name in metric_names)
        )

    before = sum_by_day(existing.withColumn("sign", F.lit(1)), "before")
    changes = sum_by_day(signed_entries.select("sign", "entry.*"), "change")
    return (
        before.join(changes, "ingestion_date")
        .where(F.greatest(*(F.col(f"{name}_change") != 0 for name in metric_names)))
        .withColumns(
            {
                f"{name}_after": F.col(f"{name}_before") + F.col(f"{name}_change")
                for name in metric_names
            }
        )
        .withColumns(
            {
                name: cents_to_long(F.col(name))
                for name in ("cents_before", "cents_after")
            }
        )
        .select(
            "ingestion_date",
            *(
                f"{name}_{suffix}"
                for name in metric_names
                for suffix in ("before", "after")
            ),
        )
    )


def version_history(bronze: DataFrame) -> DataFrame:
    """Return every version of each payment's correctable fields with its validity period (SCD Type 2).

    If a load contains several versions of a payment, the maximum by field order is used. The window functions
    therefore process at most one row per id and load, regardless of the number of duplicates.
    """
    load_states = bronze.groupBy(
        "transaction_id", F.col("ingestion_timestamp").alias("valid_from")
    ).agg(F.max(F.struct(*CORRECTABLE_FIELDS)).alias("state"))
    version_window = Window.partitionBy("transaction_id").orderBy("valid_from")
    versions = load_states.withColumn(
        "previous", F.lag("state").over(version_window)
    ).where(~F.col("state").eqNullSafe(F.col("previous")))
    return versions.select(
        "transaction_id",
        F.row_number().over(version_window).alias("version_no"),
        "state.*",
        "valid_from",
        F.lead("valid_from").over(version_window).alias("valid_to"),
    )
