"""Queries that run a single pipeline stage or the full pipeline.

A stage query writes the stage's input tables, runs the stage to produce all of its outputs, then
reads back and returns the main one.
"""

from pyspark.sql import DataFrame, SparkSession

from caregap.jobs.runner import Run
from caregap.plans import quality, rankings
from caregap.plans.supply import COUNTY_KEY, RATE, count_providers, union_providers
from caregap.queries import open_outputs
from caregap.registries import PROVIDER_KEY
from caregap.session import map_concurrently, materialize
from caregap.settings import Settings
from caregap.sources.outputs import Kind

DEFAULT_STATE = "TX"


def _create_run(
    spark: SparkSession, input_folder: str, output_folder: str | None, **options
) -> Run:
    return Run(
        spark, input_folder, open_outputs(spark, output_folder).folder.path, **options
    )


def _run_stage(run: Run, stage: str, **input_tables: DataFrame) -> None:
    def write_input(name: str) -> None:
        run.outputs.write_table(Kind.DATASET, name, input_tables[name])

    map_concurrently(run.outputs.spark, write_input, input_tables)
    run.run_stage(stage)


def ingest_facilities(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Return one cleaned row per nursing facility and state, and write the ingest reports."""
    run = _create_run(spark, input_folder, output_folder)
    _run_stage(run, "ingest_facilities")
    return run.outputs.dataset("ingest_facilities")


def ingest_agencies(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Return one cleaned row per home health agency and state, and write the ingest reports."""
    run = _create_run(spark, input_folder, output_folder)
    _run_stage(run, "ingest_agencies")
    return run.outputs.dataset("ingest_agencies")


def geocode_by_name(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Geocode each facility by its county name, and report the unmatched names."""
    run = _create_run(spark, input_folder, output_folder)
    _run_stage(run, "geocode_by_name", ingest_facilities=run.study.facilities)
    return run.outputs.dataset("geocode_by_name")


def geocode_by_postal_code(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Geocode each agency by ZIP, recording the match method, and update the ZIP cache."""
    run = _create_run(spark, input_folder, output_folder)
    _run_stage(run, "geocode_by_postal_code", ingest_agencies=run.study.agencies)
    return run.outputs.dataset("geocode_by_postal_code")


def geocode_offline_rerun(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Geocode the agencies, then rerun offline to show that the ZIP cache alone is sufficient."""
    folder = open_outputs(spark, output_folder).folder.path
    join_key_expr = f"struct({', '.join(PROVIDER_KEY)}) AS key"
    online_df = geocode_by_postal_code(spark, input_folder, folder)
    baseline_df = materialize(
        online_df.selectExpr(join_key_expr, "match_method AS first_match_method")
    )
    offline_run = Run(spark, input_folder, folder, Settings(offline=True))
    offline_run.run_stage("geocode_by_postal_code")
    offline_df = offline_run.outputs.dataset("geocode_by_postal_code").selectExpr(
        "*", join_key_expr
    )
    return offline_df.join(baseline_df, "key").select(
        *PROVIDER_KEY, "zip5", "county_geoid", "first_match_method", "match_method"
    )


def area_supply(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Count both registries' providers per county, and reconcile the counts with the input rows."""
    run = _create_run(spark, input_folder, output_folder)
    _run_stage(
        run,
        "area_supply",
        geocode_by_name=run.study.placed_facilities,
        geocode_by_postal_code=run.study.placed_agencies,
    )
    return run.outputs.dataset("area_supply")


def population_snapshot(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Return numeric population per county and vintage. Each vintage is stored once for reuse."""
    run = _create_run(spark, input_folder, output_folder)
    _run_stage(run, "population_snapshot")
    return run.outputs.dataset("population_snapshot")


def supply_demand_rates(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Every county with its providers per 10,000 older residents. Also reports on coverage."""
    run = _create_run(spark, input_folder, output_folder)
    _run_stage(run, "supply_demand_rates", area_supply=run.study.supply)
    return run.outputs.dataset("supply_demand_rates")


def preparedness_metrics(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Compute each county's within-state tier (the main output), and write the tier reports."""
    run = _create_run(spark, input_folder, output_folder)
    _run_stage(run, "preparedness_metrics", supply_demand_rates=run.study.rates)
    return run.outputs.dataset("preparedness_metrics")


def tier_map_layer(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Return each boundary's tier, color and label. Geometry and label points are only written."""
    run = _create_run(spark, input_folder, output_folder)
    _run_stage(run, "tier_map_layer", preparedness_metrics=run.study.metrics)
    return run.outputs.chart("tier_map_layer").drop(
        "label_lon", "label_lat", "geometry"
    )


def summary_chart_tables(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Build the eligibility, largest-gap and match-method bar chart data from the CSV reports."""
    run = _create_run(spark, input_folder, output_folder)
    study = run.study
    study.store("placed_agencies")
    study.supply = count_providers(
        union_providers(study.placed_agencies, study.facility_counties)
    )
    with run.outputs.publishing() as publisher:
        publisher.report(
            "qc_match_methods", quality.count_match_methods(study.placed_agencies)
        )
        publisher.report("qc_tier_counts", quality.count_tiers(study.stored_metrics))
        publisher.report(
            "zero_supply_areas", rankings.zero_supply_counties(study.stored_metrics)
        )
    run.run_stage("summary_chart_tables")
    return run.outputs.chart("summary_chart_tables")


def full_run(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Run every stage for all states, and return the manifest of outputs and their row counts."""
    run = _create_run(spark, input_folder, output_folder, settings=settings)
    run.start()
    return run.manifest()


def single_state_run(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Run every stage for one state and return its metrics, preserving other states' outputs."""
    run = _create_run(spark, input_folder, output_folder, state=state)
    run.start()
    return run.outputs.dataset("preparedness_metrics")


def resume_stopped_run(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Resume the interrupted run in ``output_folder``, and return the county tiers."""
    run = _create_run(spark, input_folder, output_folder)
    run.resume()
    return run.outputs.dataset("preparedness_metrics").select(
        *COUNTY_KEY,
        "hha_n",
        "snf_n",
        "providers_total",
        RATE,
        "provider_density_quartile",
        "tier",
    )
