"""File- and row-level reconciliation from the landing directory through to Gold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.identity import ID_FIELDS, transaction_id
from paystrata.functions.money import total
from paystrata.functions.risk import indicator, is_fraud, with_risk_features
from paystrata.functions.rules import STANDARD_RULES, Rules, is_invalid
from paystrata.operators.dedupe import LATEST_LOAD
from paystrata.operators.joins import skew_safe_join
from paystrata.operators.summary import daily_summary
from paystrata.operators.validation import deduplicate_invalid_first, get_valid_rows
from paystrata.schemas import DOUBLE, GOLD, SUCCESS


def find_valid_rows_with_rejected_ids(
    bronze_df: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return valid rows excluded from Silver only because an invalid row shares their id.

    `arrived_later` flags rows ingested after all invalid rows with that id, which may be corrections.
    """
    rejected_ids_df = (
        bronze_df.where(is_invalid(rules))
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("bad_rows"),
            F.max("ingestion_timestamp").alias("last_bad_load"),
        )
    )
    df = skew_safe_join(
        get_valid_rows(bronze_df, rules), rejected_ids_df, "transaction_id"
    )
    return df.withColumn(
        "arrived_later", F.col("ingestion_timestamp") > F.col("last_bad_load")
    ).drop("last_bad_load")


def summarize_row_outcomes(
    bronze_df: DataFrame,
    rules: Rules = STANDARD_RULES,
    precedence: Sequence[str] = LATEST_LOAD,
) -> DataFrame:
    """Aggregate row counts, absolute amounts and fraud counts by day and outcome for a full Silver load.

    Outcomes are INVALID (fails validation), COLLATERAL (shares an id with an invalid row), KEPT or DUPLICATE.
    Rows with the same id, validity and metrics are pre-aggregated before joining to the deduplication result.
    """
    metrics = F.struct(
        "ingestion_date", F.abs("amount").alias("size"), is_fraud().alias("is_fraud")
    )
    deduplicated_df = deduplicate_invalid_first(bronze_df, rules, precedence).select(
        "transaction_id",
        F.col("is_invalid").alias("is_tainted"),
        metrics.alias("kept_figures"),
    )
    counts_df = bronze_df.groupBy(
        "transaction_id",
        is_invalid(rules).alias("is_invalid"),
        metrics.alias("figures"),
    ).count()

    kept_count = indicator(
        ~F.col("is_tainted") & (F.col("figures") == F.col("kept_figures"))
    ).cast("long")
    drop_reason = (
        F.when(F.col("is_invalid"), "INVALID")
        .when(F.col("is_tainted"), "COLLATERAL")
        .otherwise("DUPLICATE")
    )
    outcomes = F.stack(
        F.lit(2), F.lit("KEPT"), kept_count, drop_reason, F.col("count") - kept_count
    ).alias("fate", "rows")
    row_count = F.col("rows")
    return (
        skew_safe_join(counts_df, deduplicated_df, "transaction_id")
        .select("figures.*", outcomes)
        .where(row_count > 0)
        .groupBy("ingestion_date", "fate")
        .agg(
            F.sum(row_count).alias("row_count"),
            total(row_count * F.col("size")).alias("absolute_amount"),
            F.sum(row_count * indicator(F.col("is_fraud"))).alias("fraud_rows"),
        )
    )


def find_inconsistent_ids(bronze_df: DataFrame) -> DataFrame:
    """Return colliding or mismatched transaction ids, which would break deduplication and merges.

    An id is SHARED if its rows differ in their identifying fields; since the hash skips nulls, that can happen
    without any tampering. It is a MISMATCH if its single payment hashes to a different id.
    """
    payments_df = bronze_df.groupBy("transaction_id", *ID_FIELDS).agg(
        F.count("*").alias("copies")
    )
    mismatch_count = F.when(
        F.col("transaction_id") != transaction_id(), F.col("copies")
    ).otherwise(0)
    finding = F.when(F.col("payments") > 1, "SHARED").when(
        F.col("mismatched_rows") > 0, "MISMATCH"
    )
    return (
        payments_df.groupBy("transaction_id")
        .agg(
            F.count("*").alias("payments"),
            F.sum("copies").alias("row_count"),
            F.sum(mismatch_count).alias("mismatched_rows"),
        )
        .withColumn("finding", finding)
        .where(F.col("finding").isNotNull())
    )


def find_stale_days(
    gold_df: DataFrame, silver_df: DataFrame, tolerance: float = 1e-11
) -> DataFrame:
    """Return days whose Gold row is MISSING, is ORPHANED, or DIFFERS from Silver, with the `differing_measures`.

    All measures are compared. Floating-point sums are order-dependent, so doubles use a relative `tolerance`.
    """
    excluded_cols = ("ingestion_date", "gold_processed_timestamp", "year_month")
    measure_cols = sorted(name for name in GOLD.names if name not in excluded_cols)
    stored_df = gold_df.select("ingestion_date", F.struct(*measure_cols).alias("gold"))
    expected_df = daily_summary(with_risk_features(silver_df), F.lit(None)).select(
        "ingestion_date", F.struct(*measure_cols).alias("silver")
    )

    def measure_matches(name: str) -> Column:
        stored = F.col("gold")[name]
        expected = F.col("silver")[name]
        if GOLD[name].dataType != DOUBLE:
            return stored.eqNullSafe(expected)
        return stored.eqNullSafe(expected) | (
            F.abs(F.try_divide(stored, expected) - 1) <= tolerance
        ).eqNullSafe(True)

    mismatches = F.concat_ws(
        ",", *(F.when(~measure_matches(name), name) for name in measure_cols)
    )
    finding = (
        F.when(F.col("gold").isNull(), "MISSING")
        .when(F.col("silver").isNull(), "ORPHANED")
        .otherwise("DIFFERS")
    )
    count_cols = [
        F.col(layer)[measure].alias(f"{layer}_{name}")
        for layer in ("gold", "silver")
        for name, measure in (
            ("rows", "total_transactions"),
            ("frauds", "total_frauds"),
        )
    ]
    stale_df = stored_df.join(expected_df, "ingestion_date", "full").where(
        mismatches != ""
    )
    return stale_df.select(
        "ingestion_date",
        *count_cols,
        finding.alias("finding"),
        mismatches.alias("differing_measures"),
    )


def reconcile_tracker(tracker_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Compare the tracker with Bronze for every file path in either, reporting the first failed check or OK."""
    loaded_files_df = bronze_df.groupBy(F.col("source_file").alias("file_path")).agg(
        F.count("*").alias("bronze_rows"),
        F.count_distinct("ingestion_timestamp").alias("loads"),
    )
    finding = (
        F.when(F.col("status").isNull(), "UNTRACKED")
        .when(F.col("status") != SUCCESS, "UNFINISHED")
        .when(F.col("bronze_rows") == 0, "ABSENT")
        .when(F.col("loads") > 1, "RELOADED")
        .when(F.col("tracked_rows") != F.col("bronze_rows"), "COUNT_DIFFERS")
        .otherwise("OK")
    )
    return (
        tracker_df.select(
            "file_path", "status", F.col("row_count").alias("tracked_rows")
        )
        .join(loaded_files_df, "file_path", "full")
        .fillna(0, ["bronze_rows", "loads"])
        .withColumn("finding", finding)
    )


def find_load_overlaps(bronze_df: DataFrame) -> DataFrame:
    """Count each load's previously ingested payments and identify the load that first delivered the most.

    The tracker identifies files only by path, so a file resent under another name is ingested again and appears
    here with a `resent_share` near 1. Each payment is attributed to its first load, ordered by timestamp and then
    path, which avoids a pairwise comparison of the loads that contain it.
    """
    load_keys = ["source_file", "ingestion_timestamp"]
    current_load = F.struct(
        F.col("ingestion_timestamp").alias("first_loaded"),
        F.col("source_file").alias("first_file"),
    )
    # Deduplicate first so each window partition has at most one row per load, however often a payment repeats.
    origin_counts_df = (
        bronze_df.select("transaction_id", *load_keys)
        .distinct()
        .withColumn(
            "first", F.min(current_load).over(Window.partitionBy("transaction_id"))
        )
        .groupBy(*load_keys, "first")
        .agg(F.count("*").alias("shared"))
    )
    is_resent = F.col("first") != current_load
    loads_df = origin_counts_df.groupBy(*load_keys).agg(
        F.sum("shared").alias("payments"),
        F.sum(F.when(is_resent, F.col("shared")).otherwise(0)).alias("resent_payments"),
        F.min(
            F.when(
                is_resent,
                F.struct((-F.col("shared")).alias("fewer"), "first.*", "shared"),
            )
        ).alias("main"),
    )
    return loads_df.select(
        *load_keys,
        "payments",
        "resent_payments",
        (F.col("resent_payments") / F.col("payments")).alias("resent_share"),
        F.col("main.first_file").alias("main_source_file"),
        F.col("main.first_loaded").alias("main_source_loaded"),
        F.col("main.shared").alias("main_source_payments"),
    )
