from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from paystrata.llm import queries
from paystrata.llm.mixing import apply_mix_plan, plan_mix
from paystrata.llm.prefix_sums import with_global_row_number, with_exclusive_prefix_sum
from paystrata.session import scoped_settings
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, split_words

SCHEMA = "doc_id long, text string, source string"
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        targets |= {source: 2.0 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def totals(rows, value_fn):
    sums = Counter()
    for row in rows:
        sums[row.source] += value_fn(row)
    return dict(sums)


def test_source_mix_query_meets_target_word_counts(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    sizes = totals(rows, lambda row: row.size)
    assert {row.source: row.source_size for row in rows} == sizes
    assert {row.source: row.target for row in rows} == pytest.approx(
        reference_targets(sizes)
    )
    assert totals(rows, lambda row: row.taken) == pytest.approx(
        reference_targets(sizes), abs=0.5
    )
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    assert max(totals(rows, lambda row: row.taken % row.size > 0).values()) == 1


def test_edge_case_mix_meets_targets_regardless_of_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 10 + seed) for seed in range(90)),
        generate_text(0, 20_000),
    ]
    rows = [
        (i or None, text, ["é", "Z", None, "a", "😀", "\uffff"][i % 6])
        for i, text in enumerate(texts)
    ]
    input_df = spark.createDataFrame([*rows, (500, None, "blank")], SCHEMA)
    input_df = input_df.withColumns({"size": F.lit(""), "_plan": F.lit(1)})
    plan_df = plan_mix(input_df, (5, 2, 1), 1.5)
    plan_rows = plan_df.orderBy("doc_id").collect()
    targets = reference_targets(
        totals(plan_rows, lambda row: len(split_words(row.text)))
    )
    assert len(plan_rows) == len(rows) + 1 and {row["_plan"] for row in plan_rows} == {
        1
    }
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)

    mixed_rows = apply_mix_plan(plan_df).collect()
    assert totals(mixed_rows, lambda row: len(split_words(row.text))) | {
        "blank": 0
    } == pytest.approx(targets, abs=0.5)
    assert all(texts[row.doc_id or 0].startswith(row.text) for row in mixed_rows)
    with scoped_settings(spark, NO_COALESCE_SETTINGS):
        assert (
            plan_mix(input_df.repartition(5), (5, 2, 1), 1.5)
            .orderBy("doc_id")
            .collect()
            == plan_rows
        )


def test_plan_mix_handles_named_weights_and_duplicate_rows(spark):
    input_df = spark.createDataFrame(
        [(1, "a b c d", "web")] * 2 + [(2, "e f", "books"), (3, "g h", "spam")], SCHEMA
    )
    plan_df = plan_mix(input_df, {"web": 1, "books": 3}, max_epochs=3).orderBy("doc_id")
    assert [(row.target, row.taken) for row in plan_df.collect()] == [
        (6.0, 3),
        (6.0, 3),
        (6.0, 6),
        (0.0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    assert (
        apply_mix_plan(plan_mix(spark.createDataFrame([], SCHEMA), (1,))).collect()
        == []
    )


def test_prefix_sums_and_row_numbers_span_range_partitions(spark):
    df = spark.range(600).withColumn("source", F.when(F.col("id") % 3 == 0, "rare"))
    with scoped_settings(spark, NO_COALESCE_SETTINGS):
        rows = (
            with_exclusive_prefix_sum(df, "source", ["id"], "id", "before")
            .orderBy("id")
            .collect()
        )
        numbered_df, count = with_global_row_number(df, ["source"], "position")
    assert all(
        row.before
        == sum(prev.id for prev in rows[: row.id] if prev.source == row.source)
        for row in rows
    )
    assert [row.source for row in numbered_df.orderBy("position").collect()] == [
        "rare"
    ] * 200 + [None] * 400
    assert count == 600 and len(numbered_df.inputFiles()) > 2
    assert sorted(row.position for row in numbered_df.collect()) == list(range(600))
