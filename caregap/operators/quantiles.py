"""Exact interpolated quantiles without collecting all of a group's values in one task."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    percentile,
    percentile_approx,
    when,
)

SKETCH_ACCURACY = 10_000


class Quantile(NamedTuple):
    """A quantile to compute, given by a value column and a probability. Nulls are ignored."""

    value: Column
    probability: float


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, Quantile],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute each named quantile per group, interpolated at sorted position ``(n - 1) p``.

    Spark's exact ``percentile`` holds every distinct value of a group in one task. A first pass
    therefore uses a sketch to find narrow bounds guaranteed to contain the two values adjacent to
    the quantile. Clamping all other values to those bounds preserves the ranks of these two, and
    ``percentile`` then holds at most ``10 / accuracy`` of the values.

    ``df`` is scanned twice, so it should be materialized. The groups are broadcast, so their keys
    must be low-cardinality, such as states, and not null.
    """
    bounds = df.groupBy(*by).agg(
        *[
            _estimate_quantile_bounds(quantile, accuracy).alias(f"_{name}")
            for name, quantile in quantiles.items()
        ]
    )
    exact_aggs = [
        percentile(_clamp(value, col(f"_{name}")), probability).alias(name)
        for name, (value, probability) in quantiles.items()
    ]
    return df.join(broadcast(bounds), list(by)).groupBy(*by).agg(*exact_aggs)


def _estimate_quantile_bounds(quantile: Quantile, accuracy: int) -> Column:
    """Return bounds around the quantile, or null if the group is too small to need clamping."""
    # The sketch's rank error is at most n / accuracy, and interpolation uses values less than two
    # ranks from n * p. For n > accuracy, a margin of four times the sketch error covers both.
    value, probability = quantile
    margin = 4 / accuracy
    bound_probabilities = [
        max(probability - margin, 0.0),
        min(probability + margin, 1.0),
    ]
    return when(
        count(value) > accuracy, percentile_approx(value, bound_probabilities, accuracy)
    )


def _clamp(value: Column, bounds: Column) -> Column:
    low, high = bounds[0], bounds[1]
    return when(value < low, low).when(value > high, high).otherwise(value)
