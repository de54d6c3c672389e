"""Validate landing files before loading. Columns are mapped by position, so reordered columns go undetected later."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.operators.joins import skew_safe_join
from paystrata.schemas import PAYMENT
from paystrata.sources.landing import LandingZone
from paystrata.sources.payment_csv import CORRUPT_RECORD, is_blank, parse_lines


def header_state(header_line: Column) -> Column:
    """Classify a header as MISSING, OK, REORDERED, EXTENDED or OTHER, ignoring ASCII case and spaces around names."""
    lowercase_header = F.translate(header_line, ascii_uppercase, ascii_lowercase)
    column_names = F.transform(
        F.split(lowercase_header, ","), lambda name: F.trim(name)
    )
    expected = F.lit(PAYMENT.names)
    return (
        F.when(header_line.isNull(), "MISSING")
        .when(column_names == expected, "OK")
        .when(F.sort_array(column_names) == F.sort_array(expected), "REORDERED")
        .when(F.slice(column_names, 1, len(PAYMENT)) == expected, "EXTENDED")
        .otherwise("OTHER")
    )


def file_health(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each listed file's header state and its total, blank, malformed and duplicate line counts.

    `listing` has `file_path` and `header_line`; `lines` has `file_path` and each `line` after the header.
    """
    return _compute_file_health(
        listing, lines.groupBy("file_path", "line").agg(F.count("*").alias("copies"))
    )


def new_file_health(landing_zone: LandingZone, tracker: DataFrame) -> DataFrame:
    """Return `file_health` for the files that the next Bronze run would attempt, read directly from the landing zone.

    A multipart file has a header in each part. Its state is that of the first header that is not OK, if any.
    """
    spark = tracker.sparkSession
    new_files = landing_zone.new_files(landing_zone.list_files(spark), tracker)
    lines = landing_zone.read_text(
        spark, [file.file_name for file in new_files.select("file_name").collect()]
    )
    headers = lines.groupBy("uri_name", "file_uri").agg(
        F.min_by("line", "position").alias("line")
    )
    header_sort_key = F.struct(header_state(F.col("line")) == "OK", "file_uri")
    header_lines = headers.groupBy("uri_name").agg(
        F.min_by("line", header_sort_key).alias("header_line")
    )
    distinct_lines = (
        lines.select("uri_name", "line", F.lit(1).alias("copies"))
        .union(headers.select("uri_name", "line", F.lit(-1)))
        .groupBy("uri_name", "line")
        .agg(F.sum("copies").alias("copies"))
        .where(F.col("copies") > 0)
    )
    return _compute_file_health(
        new_files.join(header_lines, "uri_name", "left"),
        skew_safe_join(distinct_lines, new_files, "uri_name"),
    )


def _compute_file_health(listing: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    parsed_lines = parse_lines(distinct_lines)
    occurrences = F.col("copies")
    is_blank_line = is_blank(F.col("line"))
    counts = parsed_lines.groupBy("file_path").agg(
        F.sum(occurrences).alias("line_count"),
        F.sum(F.when(is_blank_line, occurrences)).alias("blank_lines"),
        F.sum(
            F.when(~is_blank_line & F.col(CORRUPT_RECORD).isNotNull(), occurrences)
        ).alias("malformed_lines"),
        F.sum(F.when(~is_blank_line, occurrences - 1)).alias("repeated_lines"),
    )
    headers = listing.select(
        "file_path", header_state(F.col("header_line")).alias("header_state")
    )
    return headers.join(counts, "file_path", "left").fillna(0)
