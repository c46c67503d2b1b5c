"""Queries for rankings, totals and chart data derived from the county tiers."""

from pyspark.sql import DataFrame, SparkSession

from caregap.plans import charts, rankings
from caregap.plans.study import Study
from caregap.queries import open_outputs
from caregap.registries import AGENCIES
from caregap.session import materialize
from caregap.sources.outputs import Kind


def top_areas_by_supply(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the ten counties with the most providers in each state."""
    return rankings.get_top_counties_by_supply(Study.of(spark, input_folder).supply)


def band_distribution(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the distribution of each state's ranked counties across quartiles."""
    return rankings.compute_quartile_distribution(Study.of(spark, input_folder).metrics)


def zero_supply_areas(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the counties that meet the minimum population for ranking but have no providers."""
    study = Study.of(spark, input_folder)
    return study.sorting_counties(rankings.zero_supply_counties, study.metrics)


def top_bottom_areas(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the five worst- and five best-supplied ranked counties in each state."""
    return rankings.get_extreme_counties(Study.of(spark, input_folder).metrics)


def state_national_rollup(spark: SparkSession, input_folder: str) -> DataFrame:
    """Roll up counties, 65+ population and providers by state and tier, with (sub)totals."""
    return rankings.compute_tier_totals(Study.of(spark, input_folder).metrics)


def providers_needed(spark: SparkSession, input_folder: str) -> DataFrame:
    """Compute how many providers each gap county needs to leave its state's lowest quartile."""
    study = Study.of(spark, input_folder)
    return study.sorting_counties(
        rankings.provider_shortfall, study.metrics, study.cuts
    )


def scatter_axes(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the axis limits for each state's scatter plot of provider density vs. 65+ share."""
    return charts.compute_scatter_limits(Study.of(spark, input_folder).stored_metrics)


def scatter_dataset(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the points for the scatter plot of provider density vs. 65+ population share."""
    metrics = Study.of(spark, input_folder).stored_metrics
    return charts.build_scatter_points(metrics, charts.compute_scatter_limits(metrics))


def linear_trend(spark: SparkSession, input_folder: str) -> DataFrame:
    """Fit a linear regression of provider density on 65+ population share for each state."""
    return charts.fit_trend_lines(scatter_dataset(spark, input_folder))


def chart_notes(spark: SparkSession, input_folder: str) -> DataFrame:
    """Build each state's chart footnotes: minimum population, axis cap and gap counts."""
    study = Study.of(spark, input_folder)
    limits = charts.compute_scatter_limits(study.stored_metrics)
    return charts.chart_notes(study.stored_metrics, limits, study.settings.min_pop_65p)


def figure_labels(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write and return the titles, axis titles and percent labels of each state's figures."""
    study = Study.of(spark, input_folder)
    metrics = study.stored_metrics
    limits = materialize(charts.compute_scatter_limits(metrics))
    figures = charts.list_available_figures(
        metrics, study.shapes, limits, study.cleaned(AGENCIES)
    )
    labels = charts.figure_labels(figures, limits, study.states)
    return open_outputs(spark, output_folder).write_table(
        Kind.CHART, "figure_labels", labels
    )
