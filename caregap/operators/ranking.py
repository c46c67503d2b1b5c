"""Ranking, deduplication and running totals for groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    spark_partition_id,
    zeroifnull,
)

from caregap.session import materialize


def ascending(*names: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(name) for name in names]


def descending(*names: str) -> list[Column]:
    """Return descending sort expressions with nulls last."""
    return [desc_nulls_last(name) for name in names]


def order_by_measure_desc(group: str, measure: str, tiebreaker: str) -> list[Column]:
    """Return sort expressions ordering by group, then measure descending, then tiebreaker."""
    return ascending(group) + descending(measure) + ascending(tiebreaker)


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a limit of up to 1,000 both before and after the shuffle, so each task shuffles
    at most ``limit`` rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key according to ``order``. Null is treated as a regular key value."""
    # Key columns are listed from coarse to fine. Sorting on the finest first lets the sort prefix
    # alone resolve nearly every comparison.
    return top_n_per_group(df, key[::-1], order, 1, "_choice").drop("_choice")


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add the cumulative sum of each value within its group, including the current row.

    A plain window would sort each group in one task. Instead, rows are range-partitioned by the
    sort order, summed within each partition, and offset by the group's totals from preceding
    partitions. The ``by`` columns must not be null and ``order`` must break all ties.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )
    partition_cols = [*by, "_slice"]
    preceding_partitions = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = partitioned.groupBy(*partition_cols).agg(
        *[
            zeroifnull(F.sum(F.sum(value)).over(preceding_partitions)).alias(
                f"_before_{name}"
            )
            for name, value in totals.items()
        ]
    )
    return partitioned.join(offsets, partition_cols).select(
        *df.columns,
        *[
            (col(f"_before_{name}") + F.sum(value).over(running_window)).alias(name)
            for name, value in totals.items()
        ],
    )


def add_row_numbers(
    df: DataFrame, by: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add ``position``, the 1-based row number in each group; see :func:`add_running_totals`."""
    return add_running_totals(df, by, order, {"position": lit(1)})
