"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "two words",
    "no\xa0break\u2003inside \x1c\x00 words\x85too",
    "İstanbul STRAẞE 😀 漢字 e\u0301",
    "x" * 70_000,
    "12 345 !!! ###",
    "la " * 400,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, num_words: int, syllables: str = "ka mi to ru sen la vo pe di nu ost ar"
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        list(zip(ids, texts)), "doc_id long, text string"
    ).coalesce(3)


def column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
