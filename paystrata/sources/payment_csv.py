"""Parsing of payment CSV data from files, streams or a column of raw lines.

Fields are mapped by position. Short lines are padded with nulls, extra fields are dropped and an invalid number nulls
only its own field. Malformed lines are kept as rows and checked later by the row-level validation rules.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField

from paystrata.schemas import DOUBLE, PAYMENT, TEXT, make_schema
from paystrata.sources.files import escape_glob

CORRUPT_RECORD = "corrupt_record"

# Read fields as strings and cast afterwards, because the JVM would accept "5d" or "0x1p3" as an amount.
_STRING_SCHEMA = make_schema(**dict.fromkeys([*PAYMENT.names, CORRUPT_RECORD], TEXT))
_CSV_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD,
    "escape": '"',
}
# The file reader keeps a raw line only if its field count is wrong. Lines with invalid numbers are rebuilt from fields.
_TO_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_DECIMAL_NUMBER = (
    r"^ *(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Inf|Infinity)|NaN) *$"
)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces. Blank lines do not count as rows."""
    return F.trim(line) == ""


def read_payment_files(
    spark: SparkSession, paths: Sequence[str], keep_corrupt: bool = False
) -> DataFrame:
    """Read payments from CSV files with headers, adding the URI-encoded source path as `file_uri`."""
    return _scan_csv(
        lambda: spark.read,
        [escape_glob(path) for path in paths],
        F.lit(True),
        keep_corrupt,
    )


def stream_payment_files(
    make_reader: Callable[[], DataStreamReader], folder: str, file_filter: Column
) -> DataFrame:
    """Like `read_payment_files`, but stream the files under `folder` whose `file_uri` satisfies `file_filter`."""
    return _scan_csv(make_reader, escape_glob(folder), file_filter, keep_corrupt=False)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into payment columns, adding `corrupt_record` with the raw text of malformed lines."""
    fields = F.from_csv("line", _STRING_SCHEMA.simpleString(), _CSV_READ_OPTIONS)
    # A generator runs the parser once per line; a projection would be inlined into every filter on its fields.
    return _cast_payment_fields(
        lines.select("*", F.inline(F.array(fields))), lines.columns, F.col("line")
    )


def _scan_csv(
    make_reader: Callable[[], DataFrameReader | DataStreamReader],
    paths: str | list[str],
    file_filter: Column,
    keep_corrupt: bool,
) -> DataFrame:
    def filter_files(df: DataFrame) -> DataFrame:
        return df.withColumn("file_uri", F.col("_metadata.file_path")).where(
            file_filter
        )

    raw_df = filter_files(
        make_reader()
        .schema(_STRING_SCHEMA)
        .options(header=True, **_CSV_READ_OPTIONS)
        .csv(paths)
    )
    payments = _cast_payment_fields(
        raw_df, ["file_uri"], F.to_csv(F.struct(*PAYMENT.names), _TO_CSV_OPTIONS)
    )
    # Only the CSV reader can distinguish a file's header from a repeated header row, but it skips lines of only tabs
    # or other control characters as blank. Those must count as invalid rows, so recover them with a text scan.
    line = F.col("line")
    lines = filter_files(make_reader().text(paths)).withColumnRenamed("value", "line")
    control_char_lines = lines.where(
        (line < "!") & line.rlike(r"\A[\x00-\x20]*\z") & ~is_blank(line)
    )
    payments = payments.unionByName(parse_lines(control_char_lines).drop("line"))
    return payments if keep_corrupt else payments.drop(CORRUPT_RECORD)


def _cast_payment_fields(
    raw_df: DataFrame, passthrough_cols: Sequence[str], line: Column
) -> DataFrame:
    numeric_fields = [f for f in PAYMENT if f.dataType != TEXT]
    parsed_df = raw_df.withColumns(
        {f"{f.name}_value": _parse_number(f) for f in numeric_fields}
    )
    cast_failures = [
        F.col(f.name).isNotNull() & F.col(f"{f.name}_value").isNull()
        for f in numeric_fields
    ]
    return parsed_df.select(
        *passthrough_cols,
        *(
            F.col(f"{f.name}_value" if f in numeric_fields else f.name).alias(f.name)
            for f in PAYMENT
        ),
        F.coalesce(CORRUPT_RECORD, F.when(F.greatest(*cast_failures), line)).alias(
            CORRUPT_RECORD
        ),
    )


def _parse_number(field: StructField) -> Column:
    text = F.col(field.name)
    if field.dataType != DOUBLE:
        return text.try_cast(field.dataType)
    # Fast path: a castable value is decimal if it ends in a digit and has no hex prefix. Only others need the regex.
    is_plain_decimal = (
        F.substring(text, -1, 1).between("0", "9")
        & ~text.contains("x")
        & ~text.contains("X")
    )
    return F.when(is_plain_decimal | text.rlike(_DECIMAL_NUMBER), text.try_cast(DOUBLE))
