"""Comparing a query's rows with those of its SQL statement in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_in_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Same columns, types and rows, in any order. Doubles may differ as much as sums in another order do."""
    actual = result.toArrow()
    expected = run_in_duckdb(sql, data_dir)
    assert _columns(actual) == _columns(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, got, wanted)), f"{got} instead of {wanted}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, str(column.type).partition("[")[0]) for column in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    exact_first = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    ordered = table.sort_by([(column.name, "ascending") for column in exact_first])
    return list(zip(*(column.to_pylist() for column in ordered.columns)))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
