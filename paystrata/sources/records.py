"""Conversion helpers for small sets of metadata records, such as audit events or a file listing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from records, filling missing columns with null.

    Converting via Arrow gives the planner size statistics, and reading the result needs no Python worker.
    """
    table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def to_parquet_bytes(records: Iterable[Mapping[str, Any]], schema: StructType) -> bytes:
    """Serialise records to the bytes of a Parquet file."""
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_pylist(list(records), to_arrow_schema(schema)), buffer)
    return buffer.getvalue().to_pybytes()


def from_micros(micros: int | None) -> datetime | None:
    """Convert `unix_micros` to a UTC datetime. Collected timestamps are naive local times, ambiguous when DST ends."""
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)
