"""Sensitivity analysis of tier assignments under alternative assumptions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from caregap.operators.columns import union_by_name
from caregap.operators.joins import hot_key_join, lookup_join, hint_shuffle_if_large
from caregap.operators.quantiles import Quantile, exact_quantiles
from caregap.operators.ranking import ascending, add_running_totals
from caregap.plans.postal import MATCH_OVERLAP
from caregap.plans.supply import COUNTY_KEY, RATE, RATE_COLUMN_BY_COUNT
from caregap.plans.tiers import (
    CUT_PROBABILITIES,
    GAP_TIERS,
    HIGHER_CAPACITY,
    TIERS,
    assign_tiers,
    is_eligible,
    compute_quartile_cuts,
    classify_tier,
    with_cuts,
)
from caregap.plans.zip_sources import ZIP_KEY
from caregap.session import materialize

MIN_POPULATION_SCENARIOS = (250, 500, 1000, 2500, 5000)


def _q1_quantile(rate_column: str, min_pop_65p: int) -> Quantile:
    return Quantile(
        when(is_eligible(min_pop_65p), col(rate_column)), CUT_PROBABILITIES["q1_cut"]
    )


def _tier(count_column: str, min_pop_65p: int, cut_column: str) -> Column:
    return classify_tier(
        is_eligible(min_pop_65p),
        col(count_column),
        col(RATE_COLUMN_BY_COUNT[count_column]),
        col(cut_column),
    )


def nationwide_tiers(metrics: DataFrame, min_pop_65p: int) -> DataFrame:
    """Compute each county's national quartile, tier and rank alongside its state-level tier."""
    counties = materialize(
        metrics.selectExpr(
            "'ALL' AS scope",
            *COUNTY_KEY,
            "total_pop",
            "pop_65p",
            "providers_total",
            RATE,
            "tier",
        ).withColumnRenamed("tier", "state_tier")
    )
    cuts = compute_quartile_cuts(counties, min_pop_65p, ["scope"])
    # Rank the distinct rates to avoid skew from the many counties that share a rate, such as zero.
    rate_counts = (
        counties.filter(is_eligible(min_pop_65p)).groupBy("scope", RATE).count()
    )
    ranks = add_running_totals(
        rate_counts, ["scope"], ascending(RATE), {"at_or_below": col("count")}
    )
    ranked = hot_key_join(
        counties, hint_shuffle_if_large(materialize(ranks.drop("scope"))), [RATE]
    )
    return assign_tiers(ranked, cuts, min_pop_65p, ["scope"]).selectExpr(
        *COUNTY_KEY,
        RATE,
        "state_tier",
        "provider_density_quartile AS national_quartile",
        "tier AS national_tier",
        "if(eligible_for_rate, at_or_below - count + 1, NULL) AS national_rank",
    )


def compute_tier_sensitivity(
    rates: DataFrame,
    min_pop_65p: int,
    scenario_thresholds: Sequence[int] = MIN_POPULATION_SCENARIOS,
) -> DataFrame:
    """Count each state's counties per tier, and tier changes, under other population thresholds."""
    thresholds = {*scenario_thresholds, min_pop_65p}
    cuts = {
        f"cut_{threshold}": _q1_quantile(RATE, threshold) for threshold in thresholds
    }
    tiers = {
        threshold: _tier("providers_total", threshold, f"cut_{threshold}")
        for threshold in thresholds
    }
    scenarios = [
        struct(
            lit(threshold).alias("min_pop_65p"),
            col(f"cut_{threshold}").alias("q1_cut"),
            tiers[threshold].alias("tier"),
        )
        for threshold in scenario_thresholds
    ]
    return (
        with_cuts(rates, exact_quantiles(rates, ["state"], cuts))
        .select(
            "state", tiers[min_pop_65p].alias("usual_tier"), inline(array(*scenarios))
        )
        .groupBy("state", "min_pop_65p", "q1_cut")
        .agg(
            *[expr(f"count_if(tier = {tier}) AS tier_{tier}") for tier in TIERS],
            expr("count_if(tier != usual_tier) AS n_changed"),
        )
    )


def compute_tiers_by_registry(rates: DataFrame, min_pop_65p: int) -> DataFrame:
    """Compute each county's tier per provider type and flag gaps masked by the combined tier."""
    count_columns = {
        "tier": "providers_total",
        "hha_tier": "hha_n",
        "snf_tier": "snf_n",
    }
    cuts = {
        f"cut_{column}": _q1_quantile(RATE_COLUMN_BY_COUNT[column], min_pop_65p)
        for column in count_columns.values()
    }
    tiered = with_cuts(rates, exact_quantiles(rates, ["state"], cuts)).select(
        *COUNTY_KEY,
        *[
            _tier(column, min_pop_65p, f"cut_{column}").alias(name)
            for name, column in count_columns.items()
        ],
    )
    has_registry_gap = least("hha_tier", "snf_tier").isin(*GAP_TIERS)
    return tiered.withColumn(
        "hidden_gap", (col("tier") == HIGHER_CAPACITY) & has_registry_gap
    )


def allocate_agencies_by_land_area(
    agencies: DataFrame, overlaps: DataFrame
) -> DataFrame:
    """Count agencies per county, both as matched and weighted by the county's share of ZIP land area.

    Agencies are pre-aggregated per ZIP, so a skewed ZIP is joined to its overlaps only once.
    """
    zip_counts = agencies.groupBy(*ZIP_KEY, "county_geoid", "match_method").agg(
        count("ccn").alias("agencies")
    )
    matched_counts = materialize(zip_counts).filter(
        "agencies > 0 AND county_geoid IS NOT NULL"
    )
    land_overlaps = overlaps.filter("arealand_part > 0").withColumnRenamed(
        "zcta5", "zip5"
    )
    zip_areas = land_overlaps.groupBy(*ZIP_KEY).agg(
        F.sum("arealand_part").alias("zip_land"),
        lit(MATCH_OVERLAP).alias("match_method"),
    )
    with_area = matched_counts.join(zip_areas, [*ZIP_KEY, "match_method"], "left")
    direct_counts = with_area.selectExpr(
        *COUNTY_KEY, "agencies", "nvl2(zip_land, 0D, agencies) AS weight"
    )
    allocated_counts = lookup_join(
        land_overlaps,
        with_area.filter("zip_land IS NOT NULL").drop("county_geoid"),
        ZIP_KEY,
        "inner",
    ).selectExpr(
        *COUNTY_KEY, "0L AS agencies", "agencies * (arealand_part / zip_land) AS weight"
    )
    return (
        union_by_name([direct_counts, allocated_counts])
        .groupBy(*COUNTY_KEY)
        .agg(F.sum("agencies").alias("hha_n"), F.sum("weight").alias("hha_weighted"))
    )


def diff_tier_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the counties whose quartile or tier changed between snapshots, with the likely cause."""

    def prefix_columns(metrics: DataFrame, prefix: str) -> DataFrame:
        return metrics.selectExpr(
            *COUNTY_KEY,
            f"pop_65p AS {prefix}_pop_65p",
            f"provider_density_quartile AS {prefix}_quartile",
            f"tier AS {prefix}_tier",
        )

    diff_columns = [
        f"{prefix}_{name}"
        for name in ("pop_65p", "quartile", "tier")
        for prefix in ("old", "new")
    ]
    cause = (
        when(isnull("old_pop_65p") | isnull("new_pop_65p"), "missing_population")
        .when(isnull("old_quartile") | isnull("new_quartile"), "eligibility")
        .otherwise("rate_or_cuts")
    )
    return (
        prefix_columns(old, "old")
        .join(prefix_columns(new, "new"), ["county_geoid", "state"], "full")
        .filter("NOT (old_tier <=> new_tier AND old_quartile <=> new_quartile)")
        .select(*COUNTY_KEY, *diff_columns, cause.alias("cause"))
    )
