"""CSV exports for consumers outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paystrata.sources.files import escape_glob

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, folder: str) -> None:
    """Write `df` to a new directory of CSV files with headers, at full precision. Nulls become empty fields."""
    df.write.options(**_CSV_OPTIONS).csv(folder)


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of `export_csv`, failing on any field that doesn't match the schema."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(escape_glob(folder))
    )
