"""Registry history: per-release snapshots and changes between releases."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from caregap.operators.columns import union_by_name
from caregap.operators.ranking import ascending, descending, deduplicate_by_key
from caregap.plans import ingest, supply, tiers
from caregap.plans.study import Study
from caregap.registries import (
    AGENCIES,
    FACILITIES,
    LISTING_DETAILS,
    LISTING_KEY,
    PROVIDER_KEY,
    REGISTRIES,
    Registry,
)
from caregap.session import materialize


def newest_listings(rows: DataFrame) -> DataFrame:
    """Return each provider's latest row, by ``release_date`` and then ``received_at``."""
    order = descending("release_date", "received_at") + ascending(*LISTING_DETAILS)
    return deduplicate_by_key(rows, LISTING_KEY, order)


def build_agency_versions(cleaned: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of releases with unchanged agency details.

    Rows are first deduplicated to one per agency and release, so window partitions stay small
    however often an agency was resent. A release that omits the agency does not close its version.
    """
    detail_cols = [field.name for field in AGENCIES.details]
    listings = deduplicate_by_key(
        cleaned.filter("ccn IS NOT NULL"),
        ["release_date", *PROVIDER_KEY],
        descending("received_at") + ingest.dedup_order(AGENCIES),
    )
    agency_window = Window.partitionBy("ccn", "state").orderBy("release_date")
    forward_window = agency_window.rowsBetween(0, Window.unboundedFollowing)
    details = struct(*detail_cols)
    version_starts = listings.withColumns(
        {
            "is_start": ~details.eqNullSafe(lag(details).over(agency_window)),
            "listings_left": count("*").over(forward_window),
        }
    ).filter("is_start")
    return version_starts.select(
        *PROVIDER_KEY,
        *detail_cols,
        F.col("release_date").alias("valid_from"),
        lead("release_date").over(agency_window).alias("valid_to"),
        (
            F.col("listings_left") - lead("listings_left", 1, 0).over(agency_window)
        ).alias("n_releases"),
    )


def diff_releases(rows: DataFrame) -> DataFrame:
    """Find providers that were added, removed, moved or renamed between consecutive releases."""
    key = ["release_date", *LISTING_KEY]
    latest_first = descending("received_at") + ascending(*LISTING_DETAILS)
    listings = materialize(
        deduplicate_by_key(rows.filter("ccn IS NOT NULL"), key, latest_first).select(
            *key, struct("provider_name", "zip").alias("listing")
        )
    )
    # The window and broadcast are cheap: there is only one row per registry and release.
    registry_window = Window.partitionBy("registry").orderBy("release_date")
    release_pairs = broadcast(
        listings.select("registry", "release_date")
        .distinct()
        .withColumn("earlier_release", lag("release_date").over(registry_window))
        .dropna()
    )
    current = listings.withColumnRenamed("listing", "new").join(
        release_pairs, ["registry", "release_date"]
    )
    previous = listings.withColumnsRenamed(
        {"listing": "old", "release_date": "earlier_release"}
    ).join(release_pairs, ["registry", "earlier_release"])

    def normalize_name(side: str) -> Column:
        return expr(f"nullif(upper({side}.provider_name), '')")

    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(F.col("old.zip") != F.col("new.zip"), "moved")
        .when(normalize_name("old") != normalize_name("new"), "renamed")
    )
    return (
        previous.join(current, key[::-1], "full")
        .withColumn("change_type", change_type)
        .filter("change_type IS NOT NULL")
        .selectExpr(
            *LISTING_KEY,
            "release_date",
            "change_type",
            "old.provider_name AS old_name",
            "new.provider_name AS new_name",
            "old.zip AS old_zip",
            "new.zip AS new_zip",
        )
    )


def get_release_dates(study: Study) -> list[date]:
    """Collect the sorted release dates of both registries. There are only a few per year."""
    dates = union_by_name(
        study.inputs[registry.feed].select("release_date") for registry in REGISTRIES
    )
    return sorted(row.release_date for row in dates.distinct().collect())


def compute_latest_supply(study: Study) -> DataFrame:
    """Count providers per county in each registry's latest release, and add both release dates."""
    latest_dates = {
        r: study.inputs[r.feed].agg(F.max("release_date")).first()[0]
        for r in REGISTRIES
    }
    date_cols = {
        registry: lit(value).cast("date") for registry, value in latest_dates.items()
    }
    agencies, facilities = (
        study.cleaned(r).filter(F.col("release_date") == date_cols[r])
        for r in (AGENCIES, FACILITIES)
    )
    counts = study.supply_of(agencies, facilities)
    return counts.withColumns(
        {f"{registry.code}_release": col for registry, col in date_cols.items()}
    )


def compute_tiers_per_release(study: Study, releases: Sequence[date]) -> DataFrame:
    """Compute each county's supply and tier independently for each release.

    ``release_date`` is an extra grouping key throughout, so all releases are processed in one pass.
    """
    extra_keys = ["release_date"]
    release_date = F.col("release_date")

    def filter_to_releases(registry: Registry) -> DataFrame:
        # Without the explicit null check, Spark infers it for only one branch and scans twice.
        return study.cleaned(registry).filter(
            release_date.isNotNull() & release_date.isin(*releases)
        )

    counts = study.supply_of(
        filter_to_releases(AGENCIES), filter_to_releases(FACILITIES), *extra_keys
    )
    counties = study.counties.withColumn(
        "release_date", explode(lit(list(releases)).cast("array<date>"))
    )
    population = study.population_in(study.settings.vintage)
    rates = materialize(
        supply.compute_county_rates(counties, population, counts, extra_keys)
    )
    min_pop_65p = study.settings.min_pop_65p
    group_keys = [*extra_keys, "state"]
    metrics = tiers.assign_tiers(
        rates,
        tiers.compute_quartile_cuts(rates, min_pop_65p, group_keys),
        min_pop_65p,
        group_keys,
    )
    return metrics.select(
        *extra_keys, *supply.COUNTY_KEY, "hha_n", "snf_n", supply.RATE, "tier"
    )


def with_previous_tier(release_tiers: DataFrame) -> DataFrame:
    """Add each county's tier from the previous release."""
    county_window = Window.partitionBy("county_geoid").orderBy("release_date")
    return release_tiers.withColumn("previous_tier", lag("tier").over(county_window))
