"""Row-level lineage: whether each raw registry row was counted in a county, or why it was dropped."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnull,
    monotonically_increasing_id,
    when,
)

from caregap.functions.text import is_missing
from caregap.operators.columns import union_by_name
from caregap.operators.joins import lookup_join
from caregap.operators.ranking import ascending, deduplicate_by_key
from caregap.plans import ingest
from caregap.plans.study import Study
from caregap.plans.supply import COUNTY_KEY
from caregap.registries import AGENCIES, FACILITIES, PROVIDER_KEY, REGISTRIES, Registry
from caregap.session import materialize


class RowLineage(NamedTuple):
    """Feed rows split into counted and dropped, each with ``registry``, ``state`` and ``fate``.

    Rows in ``lost`` also have their cleaned fields, and ``state_as_given`` where ``state`` is null.
    """

    counted: DataFrame
    lost: DataFrame


def trace_row_lineage(study: Study) -> RowLineage:
    """Trace each feed row through state filtering, deduplication and county assignment.

    A row is dropped as ``unknown_state`` or ``duplicate`` or, after deduplication, as
    ``no_county``, ``no_key`` or ``unlisted_county``. All other rows are ``counted``.

    Rows are tracked by a surrogate ``row_id``. Joining on the provider key instead would cause
    skew by sending all copies of a heavily duplicated provider to one task.
    """
    keep_key_letters = study.settings.keep_key_letters
    cleaned = union_by_name(
        ingest.with_registry(
            ingest.clean_fields(study.inputs[r.feed], r, keep_key_letters), r
        )
        for r in REGISTRIES
    ).withColumnRenamed("state", "state_as_given")
    states = broadcast(study.states.select("state"))
    feed_rows = materialize(
        cleaned.join(states, expr("state_as_given = state"), "left").withColumn(
            "row_id", monotonically_increasing_id()
        )
    )

    def deduplicate(registry: Registry) -> DataFrame:
        registry_rows = ingest.filter_by_registry(feed_rows, registry).filter(
            "state IS NOT NULL"
        )
        order = ingest.dedup_order(registry) + ascending("row_id")
        return deduplicate_by_key(
            registry_rows.select("row_id", *registry.columns), PROVIDER_KEY, order
        )

    providers = study.place(
        materialize(deduplicate(AGENCIES)), materialize(deduplicate(FACILITIES))
    )
    listed_counties = study.counties.selectExpr(*COUNTY_KEY, "true AS is_listed")
    outcome = (
        when(is_missing(col("county_geoid")), "no_county")
        .when(isnull("ccn"), "no_key")
        .when(isnull("is_listed"), "unlisted_county")
        .otherwise("counted")
    )
    outcomes = materialize(
        lookup_join(providers, listed_counties, COUNTY_KEY).select(
            "row_id", "registry", "state", "county_geoid", outcome.alias("fate")
        )
    )
    final_outcome = expr(
        "coalesce(fate, if(state IS NULL, 'unknown_state', 'duplicate'))"
    )
    dropped = (
        feed_rows.join(outcomes.drop("registry", "state"), "row_id", "left")
        .withColumn("fate", final_outcome)
        .filter("fate != 'counted'")
    )
    return RowLineage(outcomes.filter("fate = 'counted'"), dropped.drop("row_id"))


def count_row_outcomes(lineage: RowLineage) -> DataFrame:
    """Count rows per registry, state and outcome. The counts sum to the total number of feed rows."""
    key = ["registry", "state", "fate"]
    outcomes = union_by_name(df.select(*key) for df in lineage)
    return outcomes.groupBy(*key).agg(count("*").alias("n_rows"))
