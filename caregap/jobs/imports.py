"""Assign county tiers from a rates table exported from a spreadsheet."""

from pyspark.sql import DataFrame

from caregap.operators.columns import require_columns
from caregap.plans import supply, tiers
from caregap.session import materialize
from caregap.settings import Settings
from caregap.sources.delimited import read_text_columns
from caregap.sources.outputs import Outputs


def assign_tiers_to_imported_rates(
    path: str, outputs: Outputs, settings: Settings
) -> DataFrame:
    """Publish and return county metrics computed from CSV files that follow the rates schema.

    County codes are zero-padded, and ``geoid_text`` preserves the raw value. Unparseable numbers
    become null; no rows are dropped.
    """
    raw_df = read_text_columns(outputs.spark, path)
    require_columns(raw_df, supply.COUNTY_KEY, path)
    with_raw_geoid_df = raw_df.withColumn("geoid_text", raw_df.county_geoid)
    rates_df = materialize(supply.conform_rates(with_raw_geoid_df, settings.code_width))
    quartile_cuts = tiers.compute_quartile_cuts(rates_df, settings.min_pop_65p)
    metrics_df = tiers.assign_tiers(rates_df, quartile_cuts, settings.min_pop_65p)
    with outputs.publishing() as publisher:
        return publisher.dataset("imported_metrics", metrics_df)
