from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from paystrata.llm.corpus import get_tokenizer_path
from paystrata.sources.scratch import materialize
from tests.llm.samples import DOCUMENTS_SCHEMA, generate_text, split_words


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_text(500, 60)
    clean_texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(40)}
    # Synthetic cases: no letters, a script unseen in training, two duplicates, and a passage repeated in two later texts.
    edge_cases = {
        50: None,
        51: "1234",
        52: "язык которого нет " * 9,
        53: clean_texts[1],
        54: clean_texts[2].upper(),
    }
    edge_cases |= {
        55: f"{generate_text(501, 100)} {passage}",
        56: f"{passage}\n{generate_text(502, 100)}",
        57: passage,
    }
    edge_cases[None] = generate_text(503, 9000)
    rows = [
        (
            doc_id,
            text,
            None if doc_id in edge_cases else "xx",
            [None, "a", "b"][(doc_id or 0) % 3],
            text and len(text),
        )
        for doc_id, text in (clean_texts | edge_cases).items()
    ]
    docs_df = spark.createDataFrame([*rows, rows[0]], DOCUMENTS_SCHEMA)
    docs_df = docs_df.withColumns(
        {name: F.lit("mine") for name in ("score", "size", "others", "n_words", "a.b")}
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, ""), name)
        outputs[name] = docs_df.collect()
        assert name == "packing" or docs_df.dtypes == input_df.dtypes

    assert (clean_texts | edge_cases).keys() - {
        row.doc_id for row in outputs["language_id"]
    } == {50, 51, 52}
    assert sorted(row.doc_id or 0 for row in outputs["simhash_near_dedup"]) == [
        0,
        *clean_texts,
        55,
        56,
        57,
    ]
    deduped = {row.doc_id: row.text for row in outputs["substring_dedup"]}
    assert deduped == clean_texts | {
        55: edge_cases[55],
        56: generate_text(502, 100),
        None: edge_cases[None],
    }

    mixed_rows = outputs["source_mixing"]
    assert (
        abs(
            sum(len(split_words(row.text)) for row in mixed_rows)
            - 1.5 * len(split_words(" ".join(deduped.values())))
        )
        < 2
    )
    assert all(
        row.n_chars == len(row.text) and set(row[5:]) == {"mine"} for row in mixed_rows
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    tokens_by_doc = {}
    for row in sorted(outputs["packing"], key=lambda row: row.start):
        tokens_by_doc.setdefault(row.doc_row, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    assert sorted(
        tokenizer.decode(ids[:-1]) for ids in tokens_by_doc.values()
    ) == sorted(row.text for row in mixed_rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_resumes_after_last_completed_stage_and_ignores_failed_write(
    spark, tmp_path, monkeypatch
):
    spark.createDataFrame([(1, "text", "xx", "a", 4)], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    started_stages = []

    def make_stage(name):
        def stage(spark, docs_df, sf_dir):
            started_stages.append(name)
            suffix = (
                F.raise_error("made-up outage")
                if started_stages == ["one", "two"]
                else F.lit(name)
            )
            return docs_df.withColumn("text", F.concat_ws(" ", "text", suffix))

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage(name) for name in ("one", "two", "three")],
    )
    dirs = str(tmp_path), str(tmp_path / "work [1]")
    with pytest.raises(Exception, match="made-up outage"):
        corpus_pipeline.run(spark, *dirs)
    for _ in range(2):
        assert [row.text for row in corpus_pipeline.run(spark, *dirs).collect()] == [
            "text one two three"
        ]
    assert started_stages == ["one", "two", "two", "three"]
