"""Structured Streaming file sources that read new files as they arrive in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from paystrata.sources.files import escape_glob, matching_names


def file_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes each file once, regardless of its age or name.

    With `max_bytes_per_batch`, a backlog is split into several micro-batches, each committed as it completes.
    """
    options = {
        # By default Spark ignores files that are a week older than the newest it has seen.
        "maxFileAge": "36500d",
        # Without this, Spark 4.1 rereads all files in a batch for each path that contains a glob character like `[`.
        "recursiveFileLookup": True,
    }
    if max_bytes_per_batch:
        options["maxBytesPerTrigger"] = max_bytes_per_batch
    return spark.readStream.options(**options)


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from a directory. `schema` must not include partition columns."""
    if partition_cols := set(schema.names) & {
        name.partition("=")[0] for name in matching_names(spark, folder, "*=*")
    }:
        raise ValueError(
            f"{folder} keeps {', '.join(partition_cols)} in folder names; a stream needs it in the files"
        )
    return (
        file_stream_reader(spark, max_bytes_per_batch)
        .schema(schema)
        .parquet(escape_glob(folder))
    )
