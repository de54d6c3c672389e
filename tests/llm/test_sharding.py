from __future__ import annotations

import zlib
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paystrata.llm import queries
from paystrata.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.samples import column_by_id


def assert_equal_contiguous_shards(rows, num_shards):
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    slots_by_shard = [
        [row.slot for row in sorted_rows if row.shard == shard]
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard) and sum(
        map(len, slots_by_shard)
    ) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    assert all(
        prev.curve_index <= curr.curve_index for prev, curr in pairwise(sorted_rows)
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    grid_df = spark.createDataFrame(list(product(range(2**bits), repeat=dimensions)))
    path = sorted(
        grid_df.select(
            hilbert_index(list(map(F.col, grid_df.columns)), bits), "*"
        ).collect()
    )
    assert [point[0] for point in path] == list(range(2 ** (bits * dimensions)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1
        for prev, curr in pairwise(path)
    )


def test_shards_allow_file_skipping_on_either_dimension(spark, tmp_path):
    df = spark.range(4096).selectExpr(
        "id", "pow(id % 64, 4) AS x", "format_string('%02d', id div 64) AS y"
    )
    write_shards(assign_shards(df, ["x", "y"], 16), str(tmp_path / "shards"))
    files = [
        pq.read_table(path).to_pydict()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sorted(row_id for file in files for row_id in file["id"]) == list(
        range(4096)
    )
    for column, value in (("x", 20.0**4), ("y", "41")):
        assert (
            sum(
                len(file["id"])
                for file in files
                if min(file[column]) <= value <= max(file[column])
            )
            == 1024
        )


def test_handles_nulls_ties_and_column_name_collisions(spark):
    rows = [(1, "hot", 5.0, None)] * 40 + [
        (None, None, None, None),
        (2, "a", float("nan"), None),
        (3, "", -1.0, None),
    ]
    input_df = spark.createDataFrame(
        rows, "doc_id long, source string, size double, lang string"
    )
    input_df = input_df.withColumns(
        {"shard": F.lit("old"), "_position": F.lit("mine"), "_part": F.lit("mine")}
    )
    sharded = assign_shards(
        input_df, ["source", "size", "lang"], 8, ties=["doc_id"]
    ).collect()
    assert len(sharded) == 43 and {
        (row["_position"], row["_part"]) for row in sharded
    } == {("mine", "mine")}
    assert_equal_contiguous_shards(sharded, 8)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    sharded = assign_shards(spark.range(count), ["id"], 8).collect()
    assert len(sharded) == count
    assert_equal_contiguous_shards(sharded, 8)


def test_hilbert_shards_query_assigns_every_document(spark, sample_dir):
    rows = queries.hilbert_shards(spark, sample_dir).collect()
    texts = {
        doc_id: text.encode()
        for doc_id, text in column_by_id(sample_dir, "documents", "text").items()
    }
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert sorted(row[:3] for row in rows) == expected
    assert_equal_contiguous_shards(rows, 8)
