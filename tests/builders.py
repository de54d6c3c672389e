"""Builders for small payment test datasets. All accounts and amounts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from paystrata.schemas import ACCEPTED, BRONZE, PAYMENT, SILVER_NAMES
from paystrata.sources.landing import COMPLETION_MARKER
from paystrata.sources.records import from_records

Record = dict[str, Any]


def day(day_number: int) -> date:
    return date(2024, 3, 1) + timedelta(days=day_number - 1)


def load_time(day_number: int) -> datetime:
    return datetime(2024, 3, 1, 2, 0, 0, 123456, tzinfo=UTC) + timedelta(
        days=day_number
    )


def bronze_row(transaction_id: str, load: int = 1, **overrides: Any) -> Record:
    """Build a Bronze payment record with valid defaults, sourced from the file for day `load`."""
    return {
        "transaction_id": transaction_id,
        "step": 1,
        "type": "PAYMENT",
        "amount": 100.0,
        "nameorig": "C1",
        "oldbalanceorg": 500.0,
        "newbalanceorig": 400.0,
        "namedest": "M1",
        "oldbalancedest": 0.0,
        "newbalancedest": 0.0,
        "isfraud": 0,
        "isflaggedfraud": 0,
        "ingestion_timestamp": load_time(load),
        "processing_timestamp": load_time(load),
        "source_file": f"/landing/wallet_transactions_{day(load):%Y%m%d}.csv",
        "ingestion_date": day(load),
        **overrides,
    }


def silver_row(transaction_id: str, load: int = 1, **overrides: Any) -> Record:
    renamed = {
        SILVER_NAMES.get(name, name): value
        for name, value in bronze_row(transaction_id, load).items()
    }
    return {
        **renamed,
        "silver_processing_timestamp": load_time(load) + timedelta(hours=1),
        **overrides,
    }


def transfer(
    transaction_id: str, sender: str, receiver: str, step: int = 1, **overrides: Any
) -> Record:
    fields = {
        "transaction_type": "TRANSFER",
        "sender_id": sender,
        "receiver_id": receiver,
        "step": step,
    }
    return silver_row(transaction_id, **fields | overrides)


def cashout(
    transaction_id: str, sender: str, step: int = 1, **overrides: Any
) -> Record:
    return transfer(
        transaction_id, sender, "agent", step, transaction_type="CASH_OUT", **overrides
    )


def make_bronze_df(spark: SparkSession, records: Iterable[Record]) -> DataFrame:
    return from_records(spark, records, BRONZE)


def make_silver_df(spark: SparkSession, records: Iterable[Record]) -> DataFrame:
    return from_records(spark, records, ACCEPTED)


def csv_line(
    step: int = 1,
    payment_type: str = "PAYMENT",
    amount: str = "100.00",
    isfraud: int = 0,
) -> str:
    return f"{step},{payment_type},{amount},C1,500.00,400.00,M1,0.00,0.00,{isfraud},0"


def file_name(name: str | int) -> str:
    """Return the standard file name for a day number, or a string name unchanged."""
    return (
        name if isinstance(name, str) else f"wallet_transactions_{day(name):%Y%m%d}.csv"
    )


def write_landing_file(
    landing_dir: Path, name: str | int, lines: Iterable[str]
) -> None:
    """Write a CSV file with a header to the landing directory."""
    text = "".join(f"{line}\n" for line in [",".join(PAYMENT.names), *lines])
    (landing_dir / file_name(name)).write_text(text, encoding="utf-8")


def write_landing_parts(
    landing_dir: Path,
    name: str | int,
    parts: Iterable[Iterable[str]],
    complete: bool = True,
) -> Path:
    """Write a directory of CSV part files under the landing directory and return its path."""
    parts_dir = landing_dir / file_name(name)
    parts_dir.mkdir()
    for i, lines in enumerate(parts):
        write_landing_file(parts_dir, f"part-{i}.csv", lines)
    if complete:
        (parts_dir / COMPLETION_MARKER).touch()
    return parts_dir


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for multiple columns, with nulls first."""
    tuples = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [value for (value,) in tuples] if len(columns) == 1 else tuples
