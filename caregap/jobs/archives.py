"""Incrementally maintained tables: current listings, tiers by release and tier snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from caregap.functions.dates import to_utc_date
from caregap.operators.columns import string_columns_ddl
from caregap.plans import history, supply, tiers
from caregap.plans.study import Study
from caregap.registries import LISTING_DETAILS, LISTING_KEY
from caregap.session import map_concurrently, materialize, scratch_folder
from caregap.sources.files import Folder
from caregap.sources.merged_table import MergeOnReadTable
from caregap.sources.partitioned_table import PartitionedTable

_LISTING_SCHEMA = f"{string_columns_ddl(LISTING_KEY + LISTING_DETAILS)}, release_date date, received_at timestamp"
_RELEASE_TIER_SCHEMA = (
    "release_date date, state string, county_geoid string, hha_n bigint, snf_n bigint, "
    f"{supply.RATE} double, tier int"
)


def current_listings(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the table of each provider's latest listing.

    Merges are idempotent, and batches may arrive out of order.
    """
    return MergeOnReadTable(spark, path, _LISTING_SCHEMA, history.newest_listings)


def merge_by_month(cleaned_df: DataFrame, listings_table: MergeOnReadTable) -> None:
    """Upsert cleaned rows into the listings table, one batch per UTC month of arrival.

    The rows are first staged in monthly partitions so that each batch scans only one partition.
    """
    spark = cleaned_df.sparkSession
    staging_path = f"{scratch_folder(spark)}/arrivals"
    keyed_df = cleaned_df.filter("ccn IS NOT NULL").withColumn(
        "month", trunc(to_utc_date("received_at"), "month")
    )
    keyed_df.write.partitionBy("month").parquet(staging_path)
    staged_df = spark.read.schema(keyed_df.schema).parquet(staging_path)
    for (month,) in sorted(staged_df.select("month").distinct().collect()):
        listings_table.merge(staged_df.filter(col("month") == month))


def backfill_tiers(
    study: Study, path: str, releases: Sequence[date] | None = None
) -> DataFrame:
    """Compute and write tiers for the given releases (default: all); return all stored releases.

    Only the partitions of the given releases are overwritten. ``previous_tier`` is derived at read
    time, so reprocessing one release cannot leave the next one stale.
    """
    releases = history.get_release_dates(study) if releases is None else releases
    table = PartitionedTable(
        study.inputs.spark, path, _RELEASE_TIER_SCHEMA, "release_date"
    )
    table.store(history.compute_tiers_per_release(study, releases), releases)
    return history.with_previous_tier(table.read())


def get_tier_snapshots(
    study: Study, path: str, earlier_vintage: int
) -> tuple[DataFrame, DataFrame]:
    """Return the metrics snapshots for an earlier population vintage and the study's vintage.

    The study's snapshot is recomputed. The earlier snapshot is computed only if it has not been
    committed yet, and is otherwise left unchanged.
    """
    spark = study.inputs.spark
    min_pop_65p = study.settings.min_pop_65p
    folder = Folder(spark, path)
    supply_df = materialize(study.supply)

    def get_snapshot(vintage: int) -> DataFrame:
        partition = f"vintage={vintage}"
        if vintage != earlier_vintage or not folder.is_committed(partition):
            population_df = study.population_in(vintage)
            rates_df = materialize(
                supply.compute_county_rates(study.counties, population_df, supply_df)
            )
            metrics_df = tiers.assign_tiers(
                rates_df,
                tiers.compute_quartile_cuts(rates_df, min_pop_65p),
                min_pop_65p,
            )
            folder.write(partition, metrics_df.write.parquet)
        return spark.read.parquet(folder / partition)

    earlier_df, current_df = map_concurrently(
        spark, get_snapshot, [earlier_vintage, study.settings.vintage]
    )
    return earlier_df, current_df
