"""Helpers for comparing Spark results with reference SQL implementations of the same queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from caregap.queries import sql
from caregap.sources.tables import TABLES


class SqlOracle:
    """Runs the reference SQL in DuckDB over a directory of input tables, caching each result."""

    def __init__(self, folder: str | Path):
        self._database = duckdb.connect()
        self._database.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            self._database.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )

    def table(self, name: str) -> pa.Table:
        """Return the result of the named statement as an Arrow table."""
        for step in [*sql.resolve_dependencies(name), name]:
            self._database.execute(
                f"CREATE TABLE IF NOT EXISTS {step} AS\n{sql.read_statement(step)}"
            )
        return self._database.table(name).to_arrow_table()

    def rows(self, name: str) -> list[dict]:
        """Return the result of the named statement as a list of dictionaries."""
        return self.table(name).to_pylist()


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, in any row order and within float tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls last."""
    return sort_nulls_last(
        [tuple(row) for row in df.select(*columns or df.columns).collect()]
    )


def sort_nulls_last(rows: list[tuple]) -> list[tuple]:
    """Sort tuples with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
