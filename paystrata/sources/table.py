"""Parquet tables with atomic commits.

Spark cannot overwrite Parquet files that the same job reads, and a job that fails during an overwrite leaves a
partially written table. Every change is therefore written to a new folder, and a small snapshot file then lists the
folders that make up the table:

    silver/write=w1f0c.../ingestion_date=2024-03-01/part-....parquet
    silver/_pointers/0000000007.json

Files are never modified or deleted. A DataFrame returned by `read` stays pinned to its snapshot, even if Spark
recomputes it after losing an executor. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paystrata.session import scoped_settings
from paystrata.sources import files
from paystrata.sources.records import to_parquet_bytes, from_records

# A write task opens one file per partition value. Up to this many per task, a shuffle costs more than it saves.
MAX_PARTITIONS_PER_TASK = 4
# A shuffle is also not worthwhile if the output files average this many rows, about a megabyte of payments.
MIN_ROWS_PER_FILE = 10_000

# Spark's default, INT96, has no usable statistics; TIMESTAMP_MICROS lets a watermark filter skip earlier loads' files.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Opening a file has a fixed cost, so even a small write across many daily partitions benefits from several tasks.
_REBALANCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}
# List a few months of daily partitions on the driver; above this threshold Spark runs a listing job.
_READ_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "256"}
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class SchemaMismatchError(ValueError):
    """Raised when incoming rows are incompatible with the target table's schema."""


class MicroBatch(NamedTuple):
    """Identifies a streaming micro-batch. A table commits each batch only once, so replays are idempotent."""

    stream_id: str
    number: int


@dataclass(frozen=True)
class _Snapshot:
    """One version of a table: its schema, each partition's folders and each stream's last committed batch."""

    version: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def latest(cls, table: Table) -> _Snapshot:
        name = files.last_matching_name(
            table.spark, f"{table.path}/_pointers", "*.json"
        )
        if name is None:
            return cls()
        return cls(
            **json.loads(files.read_text(table.spark, f"{table.path}/_pointers/{name}"))
        )

    def publish(self, table: Table) -> None:
        """Publish the snapshot atomically. Fails if another writer has already published this version."""
        temp_path = f"{table.path}/_pointers/{uuid.uuid4().hex}.draft"
        files.write_text(table.spark, temp_path, json.dumps(asdict(self)))
        files.publish(
            table.spark, temp_path, f"{table.path}/_pointers/{self.version:010d}.json"
        )

    def columns(self, default_schema: StructType) -> StructType:
        return StructType.fromJson(self.schema) if self.schema else default_schema

    def holds(self, batch: MicroBatch | None) -> bool:
        return (
            batch is not None and self.batches.get(batch.stream_id, -1) >= batch.number
        )


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table. Reads use `schema` until the first write, and the stored schema afterwards.

    `after_commit` is called after each successful commit.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    after_commit: Callable[[Table], None] | None = None

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return _Snapshot.latest(self).version > 0

    def holds(self, batch: MicroBatch | None) -> bool:
        """Return whether this micro-batch has already been committed."""
        return batch is not None and _Snapshot.latest(self).holds(batch)

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted(_Snapshot.latest(self).folders)

    def stored_schema(self) -> StructType:
        """Return the schema that `read` uses."""
        return _Snapshot.latest(self).columns(self.schema)

    def live_folders(self) -> list[tuple[str, str]]:
        """Return the write ID and partition value, as strings, of each folder in the current snapshot."""
        folders = _Snapshot.latest(self).folders
        return [
            (folder.partition("/")[0].removeprefix("write="), key)
            for key in folders
            for folder in folders[key]
        ]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given partitions. Columns added later are null in older rows."""
        snapshot = _Snapshot.latest(self)
        keys = snapshot.folders if partitions is None else _partition_keys(partitions)
        folders = [folder for key in keys for folder in snapshot.folders.get(key, ())]
        return _scan(self, folders, snapshot.columns(self.schema))

    def append(
        self, rows: DataFrame, batch: MicroBatch | None = None, clustered: bool = False
    ) -> None:
        """Append rows to the table. See `TableTransaction.add` for details."""
        if not self.holds(batch):
            transaction = TableTransaction(self)
            transaction.add(rows, clustered)
            transaction.commit(batch)

    def overwrite(
        self,
        rows: DataFrame,
        partitions: Iterable[object] | None = None,
        batch: MicroBatch | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table by default. Partitions left empty are dropped."""
        if not self.holds(batch):
            transaction = TableTransaction(self)
            transaction.drop(partitions)
            transaction.add(rows)
            transaction.commit(batch)

    def record(
        self,
        records: Iterable[Mapping[str, Any]],
        batch: MicroBatch | None = None,
        replace: bool = False,
    ) -> None:
        """Append a few metadata records to an unpartitioned table, or overwrite it if `replace` is set."""
        if not self.holds(batch):
            transaction = TableTransaction(self)
            if replace:
                transaction.drop()
            transaction.add_records(records)
            transaction.commit(batch)


class TableTransaction:
    """Staged changes to a table that become visible atomically on `commit`."""

    def __init__(self, table: Table) -> None:
        self._table = table
        self._base = _Snapshot.latest(table)
        self._schema = self._base.columns(StructType())
        self._added: list[tuple[str, str]] = []
        self._dropped: set[str] = set()

    @property
    def partitions(self) -> list[str]:
        """The partition values affected by this transaction, as strings."""
        return sorted(self._dropped.union(key for key, _ in self._added))

    def add(
        self, rows: DataFrame, clustered: bool = False, **metrics: Column
    ) -> dict[str, Any]:
        """Stage rows and return their observed `metrics`. New columns extend the schema; missing ones read as null.

        Rows are rebalanced by the partition column, so a small partition gets one file and a large one is split
        across tasks. Set `clustered` to skip that shuffle when each task already writes only a few partitions.
        """
        table, settings = self._table, _WRITE_SETTINGS
        self._schema = _evolve_schema(self._schema, rows.schema)
        if rows.isLocal():
            rows = rows.coalesce(1)
        elif table.partition_by and not clustered:
            rows = rows.hint("rebalance", table.partition_by)
            settings = settings | _REBALANCE_SETTINGS
        write_id = _new_write_id()
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(value.alias(name) for name, value in metrics.items())
            )
        with scoped_settings(rows.sparkSession, settings):
            rows.write.parquet(
                f"{table.path}/{write_id}", partitionBy=table.partition_by
            )
        self._added += _list_write_folders(table, write_id)
        return observation.get if metrics else {}

    def add_records(self, records: Iterable[Mapping[str, Any]]) -> None:
        """Stage a few records using the table's declared schema. The driver writes them to avoid a Spark job."""
        table, write_id = self._table, _new_write_id()
        self._schema = _evolve_schema(self._schema, table.schema)
        files.write_bytes(
            table.spark,
            f"{table.path}/{write_id}/records.parquet",
            to_parquet_bytes(records, table.schema),
        )
        self._added += _list_write_folders(table, write_id)

    def added_rows(self) -> DataFrame:
        """Read the staged rows back from their files."""
        return _scan(self._table, [folder for _, folder in self._added], self._schema)

    def drop(self, partitions: Iterable[object] | None = None) -> None:
        """Drop the existing rows of the given partitions. By default, drop all existing rows and their schema."""
        self._dropped.update(
            self._base.folders if partitions is None else _partition_keys(partitions)
        )
        if partitions is None and not self._added:
            self._schema = StructType()

    def commit(self, batch: MicroBatch | None = None) -> None:
        """Publish a new snapshot unless `batch` is already committed. Fails on a concurrent modification."""
        base = self._base
        if base.holds(batch):
            return
        folders = {
            key: list(existing)
            for key, existing in base.folders.items()
            if key not in self._dropped
        }
        for key, folder in self._added:
            folders.setdefault(key, []).append(folder)
        batches = base.batches | ({batch.stream_id: batch.number} if batch else {})
        _Snapshot(base.version + 1, self._schema.jsonValue(), folders, batches).publish(
            self._table
        )
        if self._table.after_commit:
            self._table.after_commit(self._table)


def partition_values(rows: DataFrame, column: str) -> list[str | None]:
    """Collect the distinct partition values as strings: one per day or month, regardless of the row count."""
    return [
        value
        for (value,) in rows.select(column)
        .distinct()
        .select(F.col(column).cast("string"))
        .collect()
    ]


def is_clustered(rows: DataFrame, column: str) -> bool:
    """Return whether a file scan can be written without a shuffle, with enough parallelism and few small files.

    This requires few distinct values of the column per task, or a high average row count per output file.
    Only that column is scanned. A single input file is not scanned at all, as it is always worth rebalancing.
    """
    if len(rows.inputFiles()) == 1:
        return False
    cores = rows.sparkSession.sparkContext.defaultParallelism
    task_counts_df = (
        rows.select(F.spark_partition_id().alias("task"), column)
        .groupBy("task", column)
        .count()
    )
    aggregates = [
        F.count("*"),
        F.approx_count_distinct("task"),
        F.approx_count_distinct(column),
        F.avg("count"),
    ]
    num_files, num_tasks, num_partitions, rows_per_file = task_counts_df.agg(
        *aggregates
    ).first()
    has_few_files = num_files <= num_partitions + MAX_PARTITIONS_PER_TASK * num_tasks
    return num_tasks >= cores / 2 and (
        has_few_files or rows_per_file >= MIN_ROWS_PER_FILE
    )


def _new_write_id() -> str:
    return f"write=w{uuid.uuid4().hex}"


def _scan(table: Table, folders: list[str], schema: StructType) -> DataFrame:
    if not folders:
        return from_records(table.spark, [], schema)
    paths = [files.escape_glob(f"{table.path}/{folder}") for folder in folders]
    with scoped_settings(table.spark, _READ_SETTINGS):
        return (
            table.spark.read.schema(schema)
            .option("basePath", table.path)
            .parquet(*paths)
            .select(*schema.names)
        )


def _list_write_folders(table: Table, write_id: str) -> list[tuple[str, str]]:
    """Return a (partition value, folder) pair for each folder created by a write."""
    if not table.partition_by:
        return [("", write_id)]
    names = files.matching_names(
        table.spark, f"{table.path}/{write_id}", f"{table.partition_by}=*"
    )
    return [(unquote(name.partition("=")[2]), f"{write_id}/{name}") for name in names]


def _partition_keys(partitions: Iterable[object]) -> list[str]:
    return sorted(
        {NULL_PARTITION if value is None else str(value) for value in partitions}
    )


def _evolve_schema(
    stored_schema: StructType, incoming_schema: StructType
) -> StructType:
    merged_schema = StructType(list(stored_schema))
    stored_types = {column.name.lower(): column.dataType for column in stored_schema}
    for column in incoming_schema:
        expected = stored_types.get(column.name.lower())
        if expected is None:
            merged_schema.add(column.name, column.dataType)
        elif expected.simpleString() != column.dataType.simpleString():
            raise SchemaMismatchError(
                f"{column.name} is stored as {expected.simpleString()}: got {column.simpleString()}"
            )
    return merged_schema
