"""Table definitions for one deployment."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paystrata import schemas
from paystrata.operators.increments import SILVER_INCREMENTAL_READER, IncrementalReader
from paystrata.settings import Settings
from paystrata.sources.landing import LandingZone
from paystrata.sources.table import Table
from paystrata.sources.views import publish_view

# The table names that analysts use.
BRONZE_TABLE = "bronze_transactions"
SILVER_TABLE = "silver_transactions"
GOLD_TABLE = "gold_fraud_daily_summary"


class Lake:
    """Stateless table handles. All state is stored in the tables, so a restarted job relies only on them."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        path_overrides = dict(settings.paths)

        def make_table(
            name: str,
            schema: StructType,
            partition_by: str | None = None,
            view: str | None = None,
        ) -> Table:
            publish = partial(
                publish_view,
                namespace=settings.namespace,
                name=view,
                home=f"{settings.root}/catalog",
            )
            path = path_overrides.pop(name, f"{settings.root}/{name}")
            return Table(
                spark,
                path,
                schema,
                partition_by,
                publish if view and settings.namespace else None,
            )

        self.spark = spark
        self.settings = settings
        self.bronze = make_table(
            "bronze", schemas.BRONZE, "ingestion_date", BRONZE_TABLE
        )
        self.quarantine = make_table("quarantine", schemas.QUARANTINE)
        self.released = make_table("released", schemas.QUARANTINE)
        self.silver = make_table(
            "silver", schemas.SILVER, "ingestion_date", SILVER_TABLE
        )
        self.gold = make_table("gold", schemas.GOLD, "year_month", GOLD_TABLE)
        self.tracker = make_table("tracker", schemas.FILE_TRACKER)
        self.silver_watermark = make_table("silver_watermark", schemas.WATERMARK)
        self.gold_watermark = make_table("gold_watermark", schemas.WATERMARK)
        self.touched_days = make_table("touched_days", schemas.TOUCHED_DAYS)
        self.metrics = make_table("metrics", schemas.VALIDATION_METRICS)
        self.audit = make_table("audit", schemas.RUN_AUDIT)
        if path_overrides:
            raise ValueError(
                f"Paths are set for unknown tables: {', '.join(sorted(path_overrides))}"
            )

    @property
    def landing(self) -> LandingZone:
        """The landing zone for new files. Raises ValueError if none is configured."""
        if self.settings.landing is None:
            raise ValueError("This needs a landing folder in the settings")
        return self.settings.landing

    @property
    def silver_increment(self) -> IncrementalReader:
        """The incremental reader that Silver uses to read Bronze, configured from the settings."""
        return replace(
            SILVER_INCREMENTAL_READER, inclusive=self.settings.reread_last_load
        )

    def tables(self) -> list[Table]:
        """Return all layer and control tables."""
        return [value for value in vars(self).values() if isinstance(value, Table)]

    def publish(self) -> None:
        """Publish Bronze, Silver and Gold views in the configured namespace. Later writes republish automatically."""
        if self.settings.namespace is None:
            raise ValueError("This needs a namespace in the settings")
        for layer in (self.bronze, self.silver, self.gold):
            layer.after_commit(layer)

    def bronze_rows(self) -> DataFrame:
        """Return all Bronze rows, including the archive if one is configured."""
        bronze = self.bronze.read()
        if self.settings.bronze_archive is None:
            return bronze
        return bronze.unionByName(self._archive, allowMissingColumns=True)

    @cached_property
    def _archive(self) -> DataFrame:
        return self.spark.read.parquet(self.settings.bronze_archive)
