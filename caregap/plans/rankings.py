"""County rankings and summary totals for planning reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    grouping_id,
    lit,
    when,
)

from caregap.functions.numbers import RATE_BASE, rate_per_population, rounded_ratio
from caregap.operators.columns import union_by_name
from caregap.operators.ranking import (
    ascending,
    descending,
    add_row_numbers,
    add_running_totals,
    top_n_per_group,
)
from caregap.plans.supply import RATE
from caregap.plans.tiers import GAP_TIERS, with_cuts

TOP_COUNTIES_LIMIT = 10
EXTREME_COUNTIES_LIMIT = 5


def get_top_counties_by_supply(
    supply: DataFrame, limit: int = TOP_COUNTIES_LIMIT
) -> DataFrame:
    """Return the top ``limit`` counties per state by provider count."""
    order = descending("providers_total") + ascending("county_geoid")
    return top_n_per_group(supply, ["state"], order, limit).select(
        "state", "position", "county_geoid", "hha_n", "snf_n", "providers_total"
    )


def compute_quartile_distribution(metrics: DataFrame) -> DataFrame:
    """Count eligible counties per state and quartile. Ties can make the quartiles uneven."""
    counts = (
        metrics.filter("eligible_for_rate")
        .groupBy("state", "provider_density_quartile")
        .agg(count("*").alias("n_counties"))
    )
    # Each window partition holds at most four quartile rows, not one row per county.
    state_total = F.sum("n_counties").over(Window.partitionBy("state"))
    return counts.withColumn("pct", rounded_ratio(col("n_counties"), state_total, 1))


def zero_supply_counties(metrics: DataFrame) -> DataFrame:
    """Return the eligible counties with no providers, numbered by name within each state."""
    columns = [
        "county_geoid",
        "county_name",
        "total_pop",
        "pop_65p",
        "providers_total",
        RATE,
    ]
    counties = metrics.filter("zero_provider_eligible").select("state", *columns)
    numbered = add_row_numbers(
        counties, ["state"], ascending("county_name", "county_geoid")
    )
    return numbered.select("state", "position", *columns)


def get_extreme_counties(
    metrics: DataFrame, limit: int = EXTREME_COUNTIES_LIMIT
) -> DataFrame:
    """Return each state's bottom and top eligible counties by rate. Small states' lists may overlap."""
    sort_columns = (RATE, "providers_total", "pop_65p")
    order_by_group = {
        f"Bottom {limit} (eligible, lowest density)": ascending(*sort_columns),
        f"Top {limit} (eligible, highest density)": descending(*sort_columns),
    }

    def build_rank_group(group: str) -> DataFrame:
        eligible = metrics.filter("eligible_for_rate").withColumn(
            "rank_group", lit(group)
        )
        return top_n_per_group(
            eligible,
            ["state"],
            order_by_group[group] + ascending("county_geoid"),
            limit,
        )

    return union_by_name(map(build_rank_group, order_by_group)).select(
        "state",
        "rank_group",
        "position",
        "county_name",
        "county_geoid",
        "pop_65p",
        "providers_total",
        rounded_ratio(col("providers_total"), col("pop_65p"), 2, RATE_BASE).alias(RATE),
    )


def compute_tier_totals(metrics: DataFrame) -> DataFrame:
    """Aggregate counties, providers and 65+ population by state and tier, with all subtotals.

    The pooled rate excludes providers in counties whose 65+ population is missing or not positive.
    """
    total_pop_65p = expr("zeroifnull(sum(pop_65p) FILTER (WHERE pop_65p > 0))")
    rate_numerator = expr("sum(providers_total) FILTER (WHERE pop_65p > 0)")
    levels = lit(["state_tier", "state", "tier", "all"])
    totals = metrics.cube("state", "tier").agg(
        get(levels, grouping_id().cast("int")).alias("level"),
        count("*").alias("n_counties"),
        F.sum("providers_total").alias("providers_total"),
        total_pop_65p.alias("pop_65p"),
        rate_per_population(rate_numerator, total_pop_65p).alias("pooled_rate"),
    )
    return totals.select(
        "level",
        "state",
        "tier",
        "n_counties",
        "providers_total",
        "pop_65p",
        "pooled_rate",
    )


def provider_shortfall(metrics: DataFrame, cuts: DataFrame) -> DataFrame:
    """Compute the additional providers each gap county needs to exceed its state's current Q1 cut.

    Counties are prioritized by tier, then by descending 65+ population. The running total is the
    number of providers a state must add to close every gap up to and including that county.
    """
    pop_65p = col("pop_65p")
    current_providers = col("providers_total")
    q1_cut = col("q1_cut")
    # Solving for the count can be off by one when the rate falls exactly on the cut, so check the
    # counts around the estimate with the same formula that assigns the tiers.
    estimate = floor(q1_cut * pop_65p / RATE_BASE)
    candidates = [
        when(rate_per_population(n, pop_65p) > q1_cut, n)
        for n in (estimate, estimate + 1)
    ]
    gaps = with_cuts(metrics.filter(col("tier").isin(*GAP_TIERS)), cuts).select(
        "state",
        "county_geoid",
        "tier",
        "pop_65p",
        "providers_total",
        "q1_cut",
        (coalesce(*candidates, estimate + 2) - current_providers).alias(
            "providers_needed"
        ),
    )
    priority_order = (
        ascending("tier") + descending("pop_65p") + ascending("county_geoid")
    )
    totals = {"priority": lit(1), "cumulative_needed": col("providers_needed")}
    return add_running_totals(gaps, ["state"], priority_order, totals)
