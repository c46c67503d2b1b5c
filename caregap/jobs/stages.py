"""Pipeline stages. Each reads the input tables and the stored outputs of upstream stages."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from caregap.jobs.caches import PopulationCache, ZipCache
from caregap.operators.columns import union_by_name
from caregap.operators.joins import SaltedKey, hint_shuffle_if_large
from caregap.operators.ranking import order_by_measure_desc
from caregap.plans import (
    charts,
    maps,
    names,
    population,
    postal,
    quality,
    rankings,
    supply,
    tiers,
)
from caregap.plans.study import NAME_INPUTS, ZIP_INPUTS, Study
from caregap.registries import AGENCIES, FACILITIES, Registry
from caregap.session import run_concurrently, materialize
from caregap.sources.outputs import Kind, Outputs, Publisher


@dataclass(frozen=True)
class Stage:
    """A pipeline stage, named after the function it runs.

    Attributes:
        inputs: Input tables that must exist.
        needs: Upstream stage outputs that must already be stored.
        datasets, reports, charts: The main outputs, listed in the run manifest.
        check: Raises if any other prerequisite is missing. Called before the run writes anything.
    """

    work: Callable[[Study, Outputs, Publisher], None]
    inputs: tuple[str, ...] = ()
    needs: tuple[str, ...] = ()
    datasets: tuple[str, ...] = ()
    reports: tuple[str, ...] = ()
    charts: tuple[str, ...] = ()
    check: Callable[[Study, Outputs], None] = lambda study, stored: None

    @property
    def name(self) -> str:
        """The name used to run and report the stage."""
        return self.work.__name__

    @property
    def outputs(self) -> dict[str, Kind]:
        """A mapping from each main output's name to its kind."""
        names_by_kind = {
            Kind.DATASET: self.datasets,
            Kind.REPORT: self.reports,
            Kind.CHART: self.charts,
        }
        return {
            name: kind
            for kind, output_names in names_by_kind.items()
            for name in output_names
        }


def ingest_facilities(study: Study, _: Outputs, publish: Publisher) -> None:
    """Clean and deduplicate the nursing facility registry."""
    _ingest(study, FACILITIES, "facilities", publish)


def ingest_agencies(study: Study, _: Outputs, publish: Publisher) -> None:
    """Clean and deduplicate the home health agency registry."""
    _ingest(study, AGENCIES, "agencies", publish)


def _ingest(
    study: Study, registry: Registry, table_name: str, publish: Publisher
) -> None:
    """Ingest a feed with one full scan and one column-pruned scan shared by both reports."""
    study.inputs.parse_once(registry.feed)
    providers_df, feed_counts_df = run_concurrently(
        study.inputs.spark,
        lambda: publish.dataset(f"ingest_{table_name}", getattr(study, table_name)),
        lambda: materialize(
            quality.aggregate_feed_counts(study.cleaned(registry), registry)
        ),
    )
    profile_df = quality.build_ingest_profile(feed_counts_df, providers_df, registry)
    publish.report(f"qc_ingest_profile/{registry.code}", profile_df)
    publish.report(
        f"top_values/{registry.code}",
        quality.get_top_locations(feed_counts_df, registry),
    )


def geocode_by_name(study: Study, stored: Outputs, publish: Publisher) -> None:
    """Geocode facilities to counties by name and report the unmatched names."""
    facilities_df = stored.dataset("ingest_facilities")
    crosswalk_df = publish.dataset("area_name_crosswalk", study.crosswalk)
    lookup_df = materialize(names.name_lookup(crosswalk_df, study.aliases))
    geocoded_df = publish.dataset(
        "geocode_by_name", names.place_by_name(facilities_df, lookup_df)
    )
    publish.report("qc_name_match", quality.summarize_name_matches(geocoded_df))
    publish.report("qc_unmatched_names", quality.rank_unmatched_names(geocoded_df))


def geocode_by_postal_code(study: Study, stored: Outputs, publish: Publisher) -> None:
    """Geocode agencies to counties by ZIP code and cache the lookup service's results.

    Entries cached by earlier runs are read only in offline mode or when ``reuse_cache`` is set.
    Otherwise a rerun would report its own earlier lookups as cache hits and not be idempotent.
    """
    cache = ZipCache(stored)

    def materialize_sources() -> None:
        study.dominant_overlaps, _ = run_concurrently(
            stored.spark,
            lambda: publish.dataset("dominant_overlap", study.dominant_overlaps),
            lambda: study.store("fresh_zips"),
        )

    geocode_and_cache(
        study, stored.dataset("ingest_agencies"), materialize_sources, cache, publish
    )
    publish.dataset("lookup_cache_upsert", cache.read())


def geocode_and_cache(
    study: Study,
    agencies_df: DataFrame,
    materialize_sources: Callable[[], None],
    cache: ZipCache,
    publish: Publisher,
) -> None:
    """Geocode the stored agencies, publish them with their reports, and cache new lookup results.

    ``materialize_sources`` prepares the study's overlaps and lookup results. It runs concurrently
    with the agency corrections.
    """
    cached_df = study.cached_zips
    if study.settings.offline or study.settings.reuse_cache:
        cached_df = cache.behind(cached_df)

    def apply_corrections() -> tuple[SaltedKey, DataFrame]:
        salted_key = postal.crowded_zips(agencies_df)
        return salted_key, study.correct(agencies_df, salted_key, stored=True)

    def build_lookup() -> DataFrame:
        materialize_sources()
        zip_counties_df = postal.zip_lookup(
            study.dominant_overlaps, cached_df, study.fresh_zips
        )
        return hint_shuffle_if_large(materialize(zip_counties_df))

    (salted_key, corrected_df), lookup_df = run_concurrently(
        study.inputs.spark, apply_corrections, build_lookup
    )
    dominant_df = study.dominant_overlaps
    fresh_df = study.fresh_zips
    geocoded_df = postal.place_by_zip(corrected_df, lookup_df, salted_key)
    zip_summary_df = materialize(
        postal.summarize_zip_matches(
            publish.dataset("geocode_by_postal_code", geocoded_df)
        )
    )
    unresolved_df = postal.find_unresolved_zips(
        zip_summary_df, postal.known_zips(dominant_df, cached_df)
    )
    sort_order = order_by_measure_desc("state", "n", "match_method")
    publish.report("qc_postal_match", quality.summarize_postal_matches(zip_summary_df))
    publish.report(
        "qc_match_methods", quality.count_match_methods(zip_summary_df), sort_order
    )
    publish.report("unresolved_keys", unresolved_df)
    publish.report(
        "qc_unmatched_postal_codes", quality.rank_unmatched_zips(zip_summary_df)
    )
    cache.update(
        union_by_name(
            [cached_df, postal.select_new_cache_entries(unresolved_df, fresh_df)]
        )
    )


def area_supply(_: Study, stored: Outputs, publish: Publisher) -> None:
    """Count providers per county and reconcile the counts against the input rows."""
    providers_df = supply.union_providers(
        stored.dataset("geocode_by_postal_code"), stored.dataset("geocode_by_name")
    )
    sort_order = order_by_measure_desc("state", "providers_total", "county_geoid")
    counts_df = publish.dataset(
        "area_supply", supply.count_providers(providers_df), sort_order
    )
    publish.report(
        "qc_rollup_reconciliation", quality.reconcile_rollup(providers_df, counts_df)
    )
    publish.report(
        "top_areas_by_supply", rankings.get_top_counties_by_supply(counts_df)
    )


def population_snapshot(study: Study, stored: Outputs, publish: Publisher) -> None:
    """Store each new population vintage and report extracts with an unknown layout."""
    population_df = PopulationCache(study, stored).all_vintages()
    publish.report(
        "qc_unknown_population_pulls",
        population.find_unknown_layout_extracts(population_df),
    )
    publish.dataset("population_snapshot", population_df)


def supply_demand_rates(study: Study, stored: Outputs, publish: Publisher) -> None:
    """Compute population and provider rates for every county and report coverage gaps."""
    counts_df = stored.dataset("area_supply")
    population_df = PopulationCache(study, stored).vintage(study.settings.vintage)
    rates_df = publish.dataset(
        "supply_demand_rates",
        supply.compute_county_rates(study.counties, population_df, counts_df),
    )
    publish.report("qc_missing_demand", quality.missing_population(rates_df))
    publish.report(
        "qc_spine_coverage",
        quality.check_county_coverage(rates_df, study.shapes, study.states),
    )


def preparedness_metrics(study: Study, stored: Outputs, publish: Publisher) -> None:
    """Assign each state's counties to tiers and report thresholds, counts and extremes."""
    rates_df = supply.conform_rates(
        stored.dataset("supply_demand_rates"), study.settings.code_width
    )
    min_pop_65p = study.settings.min_pop_65p
    thresholds_df = materialize(tiers.compute_quartile_cuts(rates_df, min_pop_65p))
    publish.report(
        "qc_thresholds", quality.build_threshold_table(thresholds_df, min_pop_65p)
    )
    metrics_df = publish.dataset(
        "preparedness_metrics", tiers.assign_tiers(rates_df, thresholds_df, min_pop_65p)
    )
    publish.report("qc_tier_counts", quality.count_tiers(metrics_df))
    publish.report(
        "band_distribution", rankings.compute_quartile_distribution(metrics_df)
    )
    publish.report("top_bottom_areas", rankings.get_extreme_counties(metrics_df))
    publish.report("zero_supply_areas", rankings.zero_supply_counties(metrics_df))


def tier_map_layer(study: Study, stored: Outputs, publish: Publisher) -> None:
    """Build the layer, label points and legend of the tier map."""
    metrics_df = stored.dataset("preparedness_metrics")
    publish.chart(
        "tier_map_legend",
        maps.build_tier_legend(metrics_df, study.settings.min_pop_65p),
    )
    labels_df = publish.chart(
        "area_label_points", maps.compute_label_points(metrics_df, study.shapes)
    ).result()
    publish.chart(
        "tier_map_layer", maps.build_tier_layer(metrics_df, study.shapes, labels_df)
    )


def trend_chart_tables(study: Study, stored: Outputs, publish: Publisher) -> None:
    """Build the density vs. aging scatter plot (axes, points, trend lines) and the chart notes."""
    metrics_df = stored.dataset("preparedness_metrics")
    limits_df = publish.chart(
        "scatter_axes", charts.compute_scatter_limits(metrics_df)
    ).result()
    publish.chart(
        "chart_notes",
        charts.chart_notes(metrics_df, limits_df, study.settings.min_pop_65p),
    )
    points_df = publish.chart(
        "scatter_dataset", charts.build_scatter_points(metrics_df, limits_df)
    ).result()
    publish.chart("linear_trend", charts.fit_trend_lines(points_df))


def summary_chart_tables(_: Study, stored: Outputs, publish: Publisher) -> None:
    """Build the summary bar chart tables from the published reports to keep the two consistent."""
    tier_counts_df = stored.report(
        "qc_tier_counts", counties_total="bigint", counties_eligible="bigint"
    )
    zero_supply_df = stored.report("zero_supply_areas", pop_65p="double")
    match_methods_df = stored.report("qc_match_methods", n="bigint")
    publish.chart(
        "summary_chart_tables/eligibility",
        charts.build_eligibility_bars(tier_counts_df),
    )
    publish.chart(
        "summary_chart_tables/zero_provider",
        charts.build_largest_gap_bars(zero_supply_df),
    )
    publish.chart(
        "summary_chart_tables/match_method",
        charts.build_match_method_bars(match_methods_df),
    )


STAGES = (
    Stage(
        ingest_facilities,
        inputs=(FACILITIES.feed, "state_codes"),
        datasets=("ingest_facilities",),
        reports=("qc_ingest_profile/snf", "top_values/snf"),
    ),
    Stage(
        ingest_agencies,
        inputs=(AGENCIES.feed, "state_codes"),
        datasets=("ingest_agencies",),
        reports=("qc_ingest_profile/hha", "top_values/hha"),
    ),
    Stage(
        geocode_by_name,
        inputs=NAME_INPUTS,
        needs=("ingest_facilities",),
        datasets=("area_name_crosswalk", "geocode_by_name"),
        reports=("qc_name_match", "qc_unmatched_names"),
    ),
    Stage(
        geocode_by_postal_code,
        inputs=ZIP_INPUTS,
        needs=("ingest_agencies",),
        datasets=("dominant_overlap", "geocode_by_postal_code", "lookup_cache_upsert"),
        reports=("qc_postal_match", "qc_match_methods", "qc_unmatched_postal_codes"),
    ),
    Stage(
        area_supply,
        needs=("geocode_by_name", "geocode_by_postal_code"),
        datasets=("area_supply",),
        reports=("qc_rollup_reconciliation", "top_areas_by_supply"),
    ),
    Stage(
        population_snapshot,
        datasets=("population_snapshot",),
        check=lambda study, stored: PopulationCache(study, stored).require(),
    ),
    Stage(
        supply_demand_rates,
        inputs=("state_codes", "county_codes", "county_shapes"),
        needs=("area_supply",),
        datasets=("supply_demand_rates",),
        reports=("qc_missing_demand", "qc_spine_coverage"),
    ),
    Stage(
        preparedness_metrics,
        needs=("supply_demand_rates",),
        datasets=("preparedness_metrics",),
        reports=(
            "qc_thresholds",
            "qc_tier_counts",
            "band_distribution",
            "zero_supply_areas",
            "top_bottom_areas",
        ),
    ),
    Stage(
        tier_map_layer,
        inputs=("county_shapes",),
        needs=("preparedness_metrics",),
        charts=("area_label_points", "tier_map_layer"),
    ),
    Stage(
        trend_chart_tables,
        needs=("preparedness_metrics",),
        charts=("scatter_dataset", "linear_trend"),
    ),
    Stage(
        summary_chart_tables,
        needs=("qc_tier_counts", "zero_supply_areas", "qc_match_methods"),
        charts=(
            "summary_chart_tables/eligibility",
            "summary_chart_tables/zero_provider",
            "summary_chart_tables/match_method",
        ),
    ),
)
