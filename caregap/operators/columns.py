"""Helpers for finding, validating, unioning and summing columns by name."""

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from caregap.errors import InputError


def find_first_match(names: Iterable[str], accepted: Collection[str]) -> str | None:
    """Return the first of ``names`` that is also in ``accepted``, or None.

    Pass candidates first to match them in priority order, or a table's columns first to get the
    leftmost match.
    """
    return next((name for name in names if name in accepted), None)


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise :class:`InputError` if ``df`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InputError(f"{table_name} lacks required columns: {', '.join(missing)}")


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    Spark inlines a projected expression into the filters and projections that use it, even into a
    lambda, where it then runs once per array element. Generators are never inlined.
    """
    return df.withColumn(name, explode(array(expr)))


def string_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema with a string column for each name."""
    return ", ".join(f"{name} string" for name in names)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.sql(
        f"SELECT inline(from_json('[]', 'array<struct<{schema}>>')) LIMIT 0"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Group by ``key_columns`` and sum every other column, keeping its name."""
    return df.groupBy(*key_columns).agg(
        *[F.sum(c).alias(c) for c in df.columns if c not in key_columns]
    )
