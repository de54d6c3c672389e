"""Text column expressions and helpers for adding columns to DataFrames with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Return the number of words as a long."""
    return F.size(words(text)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    Exploding a single-element array blocks predicate pushdown. Otherwise a downstream filter on the fields would be
    pushed below the projection and re-evaluate the struct for every reference.
    """
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, F.explode(F.array(struct)))
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def document_key() -> Column:
    """Return the key that sorts and identifies documents: `doc_id` (nulls last), with a `text` hash as tiebreaker."""
    ordinal = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return F.struct(ordinal.alias("ordinal"), F.xxhash64("text").alias("text_hash"))
