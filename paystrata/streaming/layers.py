"""Streaming jobs for Bronze, Silver and Gold. Write each table from its stream or its batch stage, not both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paystrata.functions.clock import ingestion_date_in
from paystrata.functions.money import total
from paystrata.functions.risk import with_risk_features
from paystrata.functions.rules import is_invalid
from paystrata.operators.dedupe import deduplicate_by_id, row_sort_key
from paystrata.operators.summary import (
    combine_totals,
    daily_accounts,
    daily_totals,
    summary_from_parts,
)
from paystrata.operators.validation import get_invalid_rows, get_valid_rows
from paystrata.plans.bronze import next_load_time
from paystrata.plans.gold import replace_days
from paystrata.plans.lake import Lake
from paystrata.plans.runlog import now, record_validation
from paystrata.plans.silver import merge_into_silver
from paystrata.schemas import (
    ACCEPTED,
    BRONZE,
    LONG,
    PAYMENT,
    SILVER,
    SILVER_NAMES,
    select_fields,
    make_schema,
)
from paystrata.sources.records import from_records
from paystrata.sources.table import MicroBatch, partition_values
from paystrata.streaming.job import StreamJob


class LakeJob(StreamJob):
    """A streaming job that writes to the tables of a lake."""

    def __init__(self, lake: Lake, folder: str) -> None:
        super().__init__(lake.spark, folder)
        self.lake = lake


class FileIngest(LakeJob):
    """Ingest each file from `LandingZone.stream` into Bronze exactly once. The checkpoint replaces the file tracker.

    Rows from the part files of an incomplete folder are buffered in a staging table. They are promoted to Bronze on
    the first start or micro-batch after the folder's completion marker appears.
    """

    def __init__(self, lake: Lake, folder: str) -> None:
        super().__init__(lake, folder)
        self._waiting = self._table(
            "waiting", StructType([*BRONZE, *make_schema(batch=LONG)])
        )

    def result(self) -> DataFrame:
        return self.lake.bronze.read()

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        self._admit_finished_folders()
        return super().start(stream_df, interval)

    def commit(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        if self._waiting.holds(batch):
            # A replay must split the rows the same way, even if a completion marker has appeared since.
            incomplete_folders = partition_values(
                self._waiting.read().where(F.col("batch") == batch.number),
                "source_file",
            )
        else:
            incomplete_folders = self.lake.landing.unfinished_folders(self.spark)
        is_pending = (
            F.col("source_file").isin(incomplete_folders)
            if incomplete_folders
            else F.lit(False)
        )
        if incomplete_folders:
            self._waiting.append(
                batch_df.where(is_pending).withColumn(
                    "batch", F.lit(batch.number).cast(LONG)
                ),
                batch,
            )
        self.lake.bronze.append(batch_df.where(~is_pending), batch, clustered=True)
        self._admit_finished_folders()

    def _admit_finished_folders(self) -> None:
        """Append each completed folder's staged rows to Bronze as a separate batch, making the write idempotent."""
        if not self._waiting.exists():
            return
        lake, staged_df = self.lake, self._waiting.read()
        landing_files_df = lake.landing.list_files(self.spark).select(
            F.col("file_path").alias("source_file")
        )
        for path in partition_values(
            staged_df.join(landing_files_df, "source_file", "left_semi"), "source_file"
        ):
            if not lake.bronze.holds(
                folder_batch := MicroBatch(f"{self.folder} {path}", 0)
            ):
                timestamps = dict.fromkeys(
                    ("ingestion_timestamp", "processing_timestamp"),
                    F.lit(next_load_time(lake)),
                )
                folder_df = (
                    staged_df.where(F.col("source_file") == path)
                    .drop("batch")
                    .withColumns(timestamps)
                )
                lake.bronze.append(folder_df, folder_batch, clustered=True)


class ValidateAndRoute(LakeJob):
    """Validate each Bronze row independently, route it to `accepted` or quarantine, and record per-batch metrics."""

    def __init__(self, lake: Lake, folder: str) -> None:
        super().__init__(lake, folder)
        self.accepted = self._table("accepted", BRONZE)

    def result(self) -> DataFrame:
        """Return the row count and total absolute amount per date and outcome (VALID or the quarantine reasons)."""
        routed_df = self.accepted.read().unionByName(
            self.lake.quarantine.read(), allowMissingColumns=True
        )
        outcome = F.coalesce("validation_reason", F.lit("VALID")).alias("outcome")
        return routed_df.groupBy("ingestion_date", outcome).agg(
            F.count("*").alias("row_count"),
            total(F.abs("amount")).alias("absolute_amount"),
        )

    def commit(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        rules = self.lake.settings.rules
        row_count, invalid_count = batch_df.agg(
            F.count("*"), F.count_if(is_invalid(rules))
        ).first()
        if not row_count:
            return
        self.accepted.append(get_valid_rows(batch_df, rules), batch)
        if invalid_count:
            self.lake.quarantine.append(get_invalid_rows(batch_df, rules), batch)
        record_validation(
            self.lake,
            f"{batch.stream_id}/{batch.number}",
            row_count,
            invalid_count,
            batch,
        )


class SilverUpsert(LakeJob):
    """Upsert Bronze rows into Silver, keeping the latest valid record for each payment regardless of arrival order.

    Unlike in the Silver batch stage, an invalid row never causes other rows to be rejected, and all its duplicates
    are quarantined. Otherwise the result would depend on batch boundaries.
    """

    def result(self) -> DataFrame:
        return self.lake.silver.read()

    def commit(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        lake, settings = self.lake, self.lake.settings
        if lake.silver.holds(batch):
            return
        lake.quarantine.append(get_invalid_rows(batch_df, settings.rules), batch)
        latest_df = deduplicate_by_id(
            get_valid_rows(batch_df, settings.rules), settings.precedence
        )
        sort_key = row_sort_key(
            [SILVER_NAMES.get(name, name) for name in BRONZE.names], settings.precedence
        )
        merge_into_silver(lake, latest_df, only_if_greater=sort_key, batch=batch)


class GoldSummary(LakeJob):
    """Maintain exact daily Gold aggregates across any number of Silver batches. Each payment must arrive only once."""

    input_layout = select_fields(
        ACCEPTED,
        "ingestion_date",
        *(SILVER_NAMES.get(name, name) for name in PAYMENT.names),
    )

    def __init__(self, lake: Lake, folder: str) -> None:
        super().__init__(lake, folder)
        empty_df = from_records(lake.spark, [], SILVER)
        self._totals = self._table("totals", daily_totals(empty_df).schema)
        self._accounts = self._table(
            "accounts", daily_accounts(empty_df).schema, "ingestion_date"
        )

    def result(self) -> DataFrame:
        return self.lake.gold.read()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_risk_features(stream_df)

    def commit(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        dates = [
            date for (date,) in batch_df.select("ingestion_date").distinct().collect()
        ]
        if not dates:
            return
        accounts_df = daily_accounts(batch_df)
        self._accounts.append(
            accounts_df.join(
                self._accounts.read(dates), accounts_df.columns, "left_anti"
            ),
            batch,
        )
        self._totals.overwrite(
            combine_totals(self._totals.read().union(daily_totals(batch_df))),
            batch=batch,
        )
        totals_df = self._totals.read().where(ingestion_date_in(dates))
        summary_df = summary_from_parts(
            totals_df, self._accounts.read(dates), F.lit(now())
        )
        replace_days(self.lake.gold, summary_df, dates, batch)
