"""Replay historical payments through a streaming job to backtest a monitor before it goes live."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.sources.arrivals import parquet_stream
from paystrata.streaming.job import StreamJob


def replay(job: StreamJob, history_df: DataFrame, instalments: int = 2) -> DataFrame:
    """Stream all of `history_df` through a new job in ingestion order and return the job's result.

    The job's input columns are written to its input directory in `instalments` batches covering equal ingestion
    time intervals. The job stops after each batch and resumes from its checkpoint. Rows with the same ingestion
    timestamp are never split across batches.
    """
    if instalments < 1:
        raise ValueError("A replay needs at least one instalment")
    input_dir = f"{job.folder}/inbox"
    ingestion_ts = F.col("ingestion_timestamp")
    min_ts, max_ts = history_df.agg(
        *(F.zeroifnull(F.unix_micros(agg(ingestion_ts))) for agg in (F.min, F.max))
    ).first()
    bounds = [
        min_ts + (max_ts + 1 - min_ts) * i // instalments
        for i in range(instalments + 1)
    ]
    for start, end in pairwise(F.timestamp_micros(F.lit(bound)) for bound in bounds):
        batch_df = history_df.where((ingestion_ts >= start) & (ingestion_ts < end))
        batch_df.select(*job.input_layout.names).write.mode("append").parquet(input_dir)
        job.drain(parquet_stream(job.spark, input_dir, job.input_layout))
    return job.result()
