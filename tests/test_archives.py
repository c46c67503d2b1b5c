"""Tests for the tables that jobs persist between runs and for their side outputs."""

from datetime import date

import pyarrow.compute as pc
from pyspark.sql.functions import count, month

from caregap import Settings, Study
from caregap.jobs import archives
from caregap.jobs.caches import PopulationCache
from caregap.queries import lookups, quality
from caregap.sources.outputs import Outputs
from tests.expected import assert_same_table, collect_sorted


def test_listings_upsert_is_idempotent_and_order_independent(
    spark, sample_folder, plain_sql, tmp_path
):
    df = Study.of(spark, sample_folder).cleaned_rows.filter("ccn IS NOT NULL")
    listings = archives.current_listings(spark, tmp_path)
    is_late = month("received_at") > 6
    for batch in (df.filter(is_late), df.filter(~is_late), df.filter(is_late)):
        listings.merge(batch)
    expected = plain_sql.table("registry_upsert")
    assert_same_table(listings.read().select(*expected.column_names), expected)


def test_zip_cache_upsert_is_idempotent(spark, sample_folder, plain_sql, tmp_path):
    lookups.lookup_cache_upsert(spark, sample_folder, tmp_path)
    rerun_df = lookups.lookup_cache_upsert(spark, sample_folder, tmp_path)
    assert_same_table(rerun_df, plain_sql.table("lookup_cache_upsert"))


def test_population_vintage_is_cached_once_on_first_arrival(spark, tmp_path):
    def make_cache_from_csv(*lines: str) -> PopulationCache:
        header = "geoid,vintage,dp05_0001e,dp05_0024e"
        (tmp_path / "county_population.csv").write_text("\n".join([header, *lines]))
        return PopulationCache(
            Study.of(spark, tmp_path), Outputs(spark, tmp_path / "output")
        )

    first = make_cache_from_csv("4800001,2022,10,1")
    assert first.vintage(2023).isEmpty()
    assert collect_sorted(first.vintage(2022), "total_pop") == [(10,)]
    second = make_cache_from_csv("4800001,2022,99,9", "4800001,2023,20,2")
    assert collect_sorted(second.all_vintages(), "vintage", "total_pop") == [
        (2022, 10),
        (2023, 20),
    ]


def test_backfilling_one_release_overwrites_only_its_partition(
    spark, sample_folder, plain_sql, tmp_path
):
    study = Study.of(spark, sample_folder)
    archives.backfill_tiers(study, str(tmp_path))
    files_before = set(tmp_path.glob("release_date=*/*.parquet"))
    backfilled_df = archives.backfill_tiers(study, str(tmp_path), [date(2024, 4, 1)])
    changed_files = files_before ^ set(tmp_path.glob("release_date=*/*.parquet"))
    assert {path.parent.name for path in changed_files} == {"release_date=2024-04-01"}
    assert_same_table(backfilled_df, plain_sql.table("tiers_by_release"))


def test_published_snapshot_is_not_overwritten(
    spark, sample_folder, plain_sql, tmp_path
):
    study = Study.of(spark, sample_folder)
    archives.get_tier_snapshots(
        Study(study.inputs, Settings(vintage=2022)), tmp_path, 2021
    )
    published_files = set(tmp_path.glob("vintage=2022/*.parquet"))
    _, latest_df = archives.get_tier_snapshots(study, tmp_path, 2022)
    assert set(tmp_path.glob("vintage=2022/*.parquet")) == published_files != set()
    assert_same_table(latest_df, plain_sql.table("preparedness_metrics"))


def test_excluded_rows_are_persisted_with_exclusion_reason(
    spark, sample_folder, plain_sql, tmp_path
):
    quality.qc_row_fates(spark, sample_folder, tmp_path)
    excluded_df = spark.read.parquet(str(tmp_path / "datasets/lost_rows"))
    assert_same_table(
        excluded_df.groupBy("registry", "state", "fate").agg(
            count("*").alias("n_rows")
        ),
        plain_sql.table("qc_row_fates").filter(pc.field("fate") != "counted"),
    )
