"""Incremental geocoding of agencies by release, with a ZIP cache shared across runs."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, lit

from caregap.functions.dates import to_utc_date
from caregap.jobs.caches import ZipCache
from caregap.jobs.stages import geocode_and_cache
from caregap.operators.columns import union_by_name
from caregap.plans import ingest, zip_sources
from caregap.plans.study import Study
from caregap.registries import AGENCIES
from caregap.session import run_concurrently, scratch_folder
from caregap.sources.outputs import Outputs


def geocode_releases(study: Study, outputs: Outputs) -> DataFrame:
    """Geocode agencies by ZIP for every release, oldest first, and return the union of the results.

    Each run uses its own release, the cache state from the previous run, and the responses fetched
    between its release date and the next. Outputs are written to ``releases/<date>``. Committed
    releases are not reprocessed, so the job can be rerun whenever a new release arrives.
    """
    spark, cache = outputs.spark, ZipCache(outputs)
    study = Study(study.inputs, replace(study.settings, reuse_cache=True))
    release_dates_df = study.inputs[AGENCIES.feed].select("release_date").distinct()
    releases = sorted(release for (release,) in release_dates_df.collect())
    if not releases:
        return study.placed_agencies.selectExpr("date(NULL) AS release_date", "*")

    prior_releases = F.filter(
        lit(releases), lambda release: release <= to_utc_date("fetched_at")
    )
    effective_release = coalesce(array_max(prior_releases), lit(releases[0]))
    deduplicated_df = ingest.deduplicate_providers(
        study.cleaned(AGENCIES), AGENCIES, ["release_date"]
    )
    agencies_df, candidates_df, _ = run_concurrently(
        spark,
        lambda: _partition_by_release(deduplicated_df),
        lambda: _partition_by_release(
            study.candidates.withColumn("release_date", effective_release)
        ),
        lambda: study.store("dominant_overlaps", "cached_zips"),
    )
    release_dfs = []
    for release in releases:
        release_dir = f"releases/{release}"
        in_release = col("release_date") == release
        release_outputs = Outputs(spark, outputs.folder / release_dir)
        if not outputs.folder.is_committed(release_dir):
            best_candidates_df = zip_sources.select_best_candidates(
                candidates_df.filter(in_release)
            )
            study.fresh_zips = zip_sources.to_cache_entries(best_candidates_df)
            release_agencies_df = agencies_df.filter(in_release).drop("release_date")
            with release_outputs.publishing() as publisher:
                geocode_and_cache(
                    study,
                    release_agencies_df,
                    lambda: study.store("fresh_zips"),
                    cache,
                    publisher,
                )
            outputs.folder.mark_committed(release_dir)
        geocoded_df = release_outputs.dataset("geocode_by_postal_code")
        release_dfs.append(geocoded_df.select(lit(release).alias("release_date"), "*"))
    return union_by_name(release_dfs)


def _partition_by_release(df: DataFrame) -> DataFrame:
    """Stage the rows partitioned by release date so that each run scans only one partition."""
    staging_path = f"{scratch_folder(df.sparkSession)}/rows"
    df.write.partitionBy("release_date").parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)
