"""An append-only feed that contains each accepted payment once, for streaming jobs and downstream teams.

Silver is unsuitable as a feed because its merges rewrite files and redelivered payments are merged again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from paystrata.schemas import TEXT, make_schema
from paystrata.sources import files
from paystrata.sources.scratch import unique_name


@contextmanager
def published(payments: DataFrame, feed: str) -> Iterator[None]:
    """Write new payments to a feed subdirectory before the `with` block commits them to Silver.

    If the block fails, the next run treats the same payments as new. To keep retries idempotent, the subdirectory is
    marked as pending until the block succeeds, and payments already in a pending subdirectory are skipped.
    """
    spark = payments.sparkSession
    pending = [
        files.escape_glob(f"{feed}/{name}")
        for name in files.matching_names(spark, f"{feed}/_pending", "*")
    ]
    if pending:
        pending_ids = spark.read.schema(make_schema(transaction_id=TEXT)).parquet(
            *pending
        )
        payments = payments.join(pending_ids, "transaction_id", "left_anti")
    batch_name = unique_name("merge")
    files.make_folder(spark, f"{feed}/{batch_name}")
    files.write_text(spark, f"{feed}/_pending/{batch_name}", "")
    payments.write.mode("append").parquet(f"{feed}/{batch_name}")
    yield
    files.publish(
        spark, f"{feed}/_pending/{batch_name}", f"{feed}/{batch_name}/_CONFIRMED"
    )
