"""Data quality gate that publishes a state's tiers only if its reconciliation checks pass."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_and, broadcast, col, count, expr

from caregap.operators.columns import union_by_name, sum_by
from caregap.plans.supply import COUNTY_KEY
from caregap.session import materialize
from caregap.sources.merged_table import MergeOnReadTable
from caregap.sources.outputs import Kind, Outputs

MIN_PASS_PERCENT = 95


def get_published_metrics_table(
    outputs: Outputs, template_df: DataFrame
) -> MergeOnReadTable:
    """Return the metrics table read by downstream consumers, with the schema of ``template_df``."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in template_df.dtypes)
    path = outputs.folder / "published/preparedness_metrics"
    return MergeOnReadTable(
        outputs.spark, path, schema, lambda df: df.dropDuplicates(COUNTY_KEY)
    )


def run_quality_checks(
    providers_df: DataFrame, metrics_df: DataFrame, min_percent: float
) -> DataFrame:
    """Run four checks per state with counties, returning ``n_good``, ``n_total`` and pass flags.

    The checks measure the share of facilities matched to a county, agencies with a ZIP matched to
    a county, counties with population data, and counted providers located in a listed county.
    A check with both counts at zero passes.
    """
    is_matched_expr = "bigint(coalesce(county_geoid, '') != '')"
    provider_checks_expr = f"""
        stack(2,
            if(registry = 'snf', 'name_match', 'zip_match'),
                {is_matched_expr}, bigint(registry = 'snf' OR zip5 IS NOT NULL),
            'supply_kept', 0L, nvl2(ccn, {is_matched_expr}, 0L))"""
    county_checks_expr = """
        stack(4,
            'name_match', 0L, 0L,
            'zip_match', 0L, 0L,
            'population', bigint(total_pop + pop_65p IS NOT NULL), 1L,
            'supply_kept', providers_total, 0L)"""
    check_counts_df = union_by_name(
        df.selectExpr(
            "state",
            f"{stack_expr} AS (check_name, n_good, n_total)",
            f"{n} AS n_counties",
        )
        for df, stack_expr, n in (
            (providers_df, provider_checks_expr, 0),
            (metrics_df, county_checks_expr, 1),
        )
    )
    return (
        sum_by(check_counts_df, ["state", "check_name"])
        .filter("n_counties > 0")
        .drop("n_counties")
        .withColumn("passed", 100 * col("n_good") >= min_percent * col("n_total"))
        .withColumn("published", bool_and("passed").over(Window.partitionBy("state")))
    )


def publish_if_valid(
    providers_df: DataFrame,
    metrics_df: DataFrame,
    outputs: Outputs,
    min_percent: float = MIN_PASS_PERCENT,
) -> DataFrame:
    """Atomically replace the published rows of the states that pass :func:`run_quality_checks`.

    A failing state keeps its previously published rows, and its new rows are quarantined in the
    ``held_back`` dataset with their ``failed_checks``. Returns the check results with each state's
    current published row count. ``metrics_df`` should already be materialized.
    """
    checks_df = materialize(run_quality_checks(providers_df, metrics_df, min_percent))
    passing_states = [
        row.state
        for row in checks_df.filter("published").select("state").distinct().collect()
    ]
    failures_by_state = checks_df.filter("NOT passed").groupBy("state")
    failed_checks_df = failures_by_state.agg(
        expr("sort_array(collect_list(check_name)) AS failed_checks")
    )
    outputs.write_table(
        Kind.DATASET, "held_back", metrics_df.join(broadcast(failed_checks_df), "state")
    )

    table = get_published_metrics_table(outputs, metrics_df)
    is_passing = col("state").isin(passing_states)
    table.replace(
        union_by_name([metrics_df.filter(is_passing), table.read().filter(~is_passing)])
    )
    published_counts_df = (
        table.read().groupBy("state").agg(count("*").alias("n_published"))
    )
    return checks_df.join(published_counts_df, "state", "left").fillna(
        0, ["n_published"]
    )
