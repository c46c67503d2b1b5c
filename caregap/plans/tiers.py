"""Classify counties into quartiles and tiers by providers per resident aged 65 or over."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, elt, expr, lit, when

from caregap.functions.numbers import safe_divide
from caregap.operators.quantiles import Quantile, exact_quantiles
from caregap.plans.supply import RATE

ZERO_PROVIDERS, LOW_DENSITY, HIGHER_CAPACITY, NOT_RANKED = TIERS = (1, 2, 3, 4)
GAP_TIERS = (ZERO_PROVIDERS, LOW_DENSITY)

CUT_PROBABILITIES = {"q1_cut": 0.25, "q2_cut": 0.5, "q3_cut": 0.75}

# Published quartile labels, in ascending order.
QUARTILE_LABELS = ("Q1 (Lowest)", "Q2", "Q3", "Q4 (Highest)")


def get_tier_labels(min_pop_65p: int) -> tuple[str, ...]:
    """Return the published tier labels, in tier order."""
    return (
        f"Zero providers (≥{min_pop_65p:,} residents age 65+)",
        "Low density (lowest quartile, >0 providers)",
        "Higher capacity (upper 75%)",
        f"Not ranked (<{min_pop_65p:,} residents age 65+)",
    )


def map_tier_to_value(values: Sequence[str]) -> Column:
    """Map the row's ``tier`` to one of four values, or to null if the tier is null."""
    return elt("tier", *map(lit, values))


def is_eligible(min_pop_65p: int) -> Column:
    """Check whether a county's 65+ population is large enough for a meaningful rate. Never null."""
    return expr(f"coalesce(pop_65p >= {min_pop_65p}, false)")


def compute_quartile_cuts(
    rates: DataFrame, min_pop_65p: int, group_cols: Sequence[str] = ("state",)
) -> DataFrame:
    """Compute exact quartiles of the eligible counties' rates per group; null if there are none."""
    eligible_rate = when(is_eligible(min_pop_65p), col(RATE))
    quantiles = {
        name: Quantile(eligible_rate, p) for name, p in CUT_PROBABILITIES.items()
    }
    return exact_quantiles(rates, group_cols, quantiles)


def classify_tier(
    eligible: Column, provider_count: Column, rate: Column, q1_cut: Column
) -> Column:
    """Return a county's tier. A rate equal to ``q1_cut`` falls in the lowest quartile."""
    return (
        when(~eligible, NOT_RANKED)
        .when(provider_count == 0, ZERO_PROVIDERS)
        .when(rate <= q1_cut, LOW_DENSITY)
        .otherwise(HIGHER_CAPACITY)
    )


def with_cuts(
    counties: DataFrame, cuts: DataFrame, group_cols: Sequence[str] = ("state",)
) -> DataFrame:
    """Join each group's cut points to its counties.

    ``cuts`` is small enough to broadcast: one row per state, or per state in a few releases.
    """
    return counties.join(broadcast(cuts), list(group_cols))


def assign_tiers(
    rates: DataFrame,
    cuts: DataFrame,
    min_pop_65p: int,
    group_cols: Sequence[str] = ("state",),
) -> DataFrame:
    """Add the 65+ population share, eligibility, quartile and tier to each county.

    Quartiles are assigned by comparing rates with the cut points rather than by row position, so
    counties with equal rates always fall in the same quartile.
    """
    eligible = is_eligible(min_pop_65p)
    provider_count = col("providers_total")
    rate = col(RATE)
    quartile_cases = [
        when(rate <= col(cut), label)
        for cut, label in zip(CUT_PROBABILITIES, QUARTILE_LABELS)
    ]
    quartile = coalesce(*quartile_cases, lit(QUARTILE_LABELS[-1]))
    tiered = with_cuts(rates, cuts, group_cols).select(
        *rates.columns,
        safe_divide(col("pop_65p"), col("total_pop")).alias("aging_share"),
        eligible.alias("eligible_for_rate"),
        (eligible & (provider_count == 0)).alias("zero_provider_eligible"),
        when(eligible, quartile).alias("provider_density_quartile"),
        when(eligible, rate <= col("q1_cut")).alias("preparedness_gap_q1"),
        classify_tier(eligible, provider_count, rate, col("q1_cut")).alias("tier"),
    )
    return tiered.withColumn(
        "preparedness_4cat", map_tier_to_value(get_tier_labels(min_pop_65p))
    )
