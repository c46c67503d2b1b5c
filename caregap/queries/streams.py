"""Queries that run a streaming job until all available files have been processed.

Rerunning a query with the same ``output_folder`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from caregap.plans.study import Study
from caregap.queries import open_outputs
from caregap.streaming.job import StreamJob
from caregap.streaming.lookups import CacheRefresher, LookupWaits, MatchMonitor
from caregap.streaming.providers import AgencyIngest, SupplyCounter, UploadLoader


def _run_stream_job(
    job_cls: type[StreamJob],
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None,
) -> DataFrame:
    folder = open_outputs(spark, output_folder).folder / f"streams/{job_cls.__name__}"
    return job_cls(Study.of(spark, input_folder), folder).catch_up()


def stream_ingest_agencies(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Incrementally clean and deduplicate agencies as raw rows arrive."""
    return _run_stream_job(AgencyIngest, spark, input_folder, output_folder)


def stream_registry_files(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Load each valid upload once, quarantine invalid ones, and return the daily load log."""
    return _run_stream_job(UploadLoader, spark, input_folder, output_folder)


def stream_area_supply(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Incrementally update provider counts per county from both registry streams."""
    return _run_stream_job(SupplyCounter, spark, input_folder, output_folder)


def stream_match_quality(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Report daily county match quality for incoming agency rows."""
    return _run_stream_job(MatchMonitor, spark, input_folder, output_folder)


def stream_lookup_cache(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Refresh the ZIP cache from incoming lookup service responses, and return it."""
    return _run_stream_job(CacheRefresher, spark, input_folder, output_folder)


def stream_lookup_wait(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Join incoming agencies with an unknown ZIP to the lookup response received within a week."""
    return _run_stream_job(LookupWaits, spark, input_folder, output_folder)
