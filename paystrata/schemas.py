"""Schemas for the payment files, the lake layers and the metadata tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


# The fields of a payment file, in file order. They are mapped by position, not by header name.
_PAYMENT = {
    "step": INT,
    "type": TEXT,
    "amount": DOUBLE,
    "nameorig": TEXT,
    "oldbalanceorg": DOUBLE,
    "newbalanceorig": DOUBLE,
    "namedest": TEXT,
    "oldbalancedest": DOUBLE,
    "newbalancedest": DOUBLE,
    "isfraud": INT,
    "isflaggedfraud": INT,
}

# Maps Bronze column names to the names used in Silver and downstream.
SILVER_NAMES = {
    "type": "transaction_type",
    "nameorig": "sender_id",
    "namedest": "receiver_id",
}

# Payment fields that are not hashed into the transaction id, so a correction can update them.
CORRECTABLE_FIELDS = (
    "oldbalanceorg",
    "newbalanceorig",
    "oldbalancedest",
    "newbalancedest",
    "isfraud",
    "isflaggedfraud",
)

PAYMENT = make_schema(**_PAYMENT)

BRONZE = make_schema(
    transaction_id=TEXT,
    **_PAYMENT,
    ingestion_timestamp=TIMESTAMP,
    processing_timestamp=TIMESTAMP,
    source_file=TEXT,
    ingestion_date=DATE,
)

# Silver before the risk features are added.
ACCEPTED = make_schema(
    **{SILVER_NAMES.get(field.name, field.name): field.dataType for field in BRONZE},
    silver_processing_timestamp=TIMESTAMP,
)

SILVER = make_schema(
    **{field.name: field.dataType for field in ACCEPTED},
    sender_balance_diff=DOUBLE,
    receiver_balance_diff=DOUBLE,
    is_full_depletion=INT,
    is_high_value=INT,
    type_risk=INT,
    risk_score=INT,
)

QUARANTINE = make_schema(
    **{field.name: field.dataType for field in BRONZE}, validation_reason=TEXT
)

GOLD = make_schema(
    ingestion_date=DATE,
    total_transactions=LONG,
    unique_senders=LONG,
    unique_receivers=LONG,
    total_frauds=LONG,
    total_flagged_frauds=LONG,
    fraud_rate=DOUBLE,
    total_transaction_value=DOUBLE,
    fraud_amount=DOUBLE,
    avg_fraud_amount=DOUBLE,
    high_value_txns=LONG,
    full_depletion_events=LONG,
    cash_out_count=LONG,
    transfer_count=LONG,
    avg_risk_score=DOUBLE,
    max_risk_score=INT,
    fraud_ratio_percent=DOUBLE,
    gold_processed_timestamp=TIMESTAMP,
    year_month=TEXT,
)

FILE_TRACKER = make_schema(
    file_path=TEXT,
    run_id=TEXT,
    file_name=TEXT,
    modification_time=LONG,
    row_count=LONG,
    status=TEXT,
    ingestion_timestamp=TIMESTAMP,
)

WATERMARK = make_schema(last_processed_timestamp=TIMESTAMP)

TOUCHED_DAYS = make_schema(ingestion_date=DATE, silver_processing_timestamp=TIMESTAMP)

VALIDATION_METRICS = make_schema(
    run_id=TEXT,
    total_records=LONG,
    valid_records=LONG,
    invalid_records=LONG,
    failure_rate=DOUBLE,
    aggregated_records=LONG,
    metric_type=TEXT,
    created_timestamp=TIMESTAMP,
)

RUN_AUDIT = make_schema(
    run_id=TEXT,
    job_name=TEXT,
    layer=TEXT,
    status=TEXT,
    records_processed=LONG,
    error_message=TEXT,
    audit_timestamp=TIMESTAMP,
)

# File and stage statuses used in the file tracker, the audit log and run reports.
STARTED = "STARTED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
SKIPPED = "SKIPPED"
REPLACED = "REPLACED"
