"""Compare results as bags of rows, whichever engine made them."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(tables: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in the folder ``tables``."""
    with duckdb.connect() as connection:
        for file in Path(tables).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return pa.table(connection.sql(statement))


def rows_of(result: DataFrame | pa.Table) -> list[dict]:
    """The rows as dicts, with instants as naive UTC times."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def index_by_key(result: DataFrame | pa.Table, *key: str) -> dict:
    """The rows by their ``key``, which must be unique."""
    rows = rows_of(result)
    by_key = {
        tuple(row[name] for name in key) if key[1:] else row[key[0]]: row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Same columns in the same order, and the same rows in any order."""
    assert actual.schema.names == expected.schema.names
    got = _sort_rows(rows_of(actual))
    wanted = _sort_rows(rows_of(expected))
    assert len(got) == len(wanted), f"{len(got)} rows instead of {len(wanted)}"
    for row, other in zip(got, wanted):
        differing = {
            name: other[name] for name in row if _values_differ(row[name], other[name])
        }
        assert not differing, f"expected {differing} in {row}"


def assert_same_report(
    actual: pa.Table, expected: pa.Table, unrounded: pa.Table
) -> None:
    """The same cells per ``date``, except that a value exactly halfway may round either way."""
    assert actual.schema.names == expected.schema.names
    got = index_by_key(actual, "date")
    wanted = index_by_key(expected, "date")
    assert got.keys() == wanted.keys()
    values = {str(day): row for day, row in index_by_key(unrounded, "date").items()}
    for day, row in got.items():
        for name in (name for name in row if row[name] != wanted[day][name]):
            cells, problem = (
                row[name],
                wanted[day][name],
            ), f"expected {wanted[day]} for {row}"
            assert all(re.fullmatch(r"-?\d+\.\d\d", cell) for cell in cells), problem
            low, high = sorted(map(Decimal, cells))
            assert high - low == Decimal("0.01"), problem
            assert math.isclose(
                values[day][name], (low + high) / 2, rel_tol=1e-14
            ), problem


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_rows(rows: Iterable[Mapping]) -> list[Mapping]:
    def exact_values_first(row: Mapping) -> tuple:
        exact = [repr(value) for value in row.values() if not isinstance(value, float)]
        return exact, [
            float(f"{value:.9g}") for value in row.values() if isinstance(value, float)
        ]

    return sorted(rows, key=exact_values_first)


def _values_differ(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return not math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(value) is not type(other) or value != other
