"""Tests for streaming jobs with out-of-order rows, restarts and injected crashes."""

from collections.abc import Callable
from itertools import count, permutations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from caregap import Study
from caregap.errors import InputError
from caregap.sources.appended_table import AppendOnlyTable
from caregap.sources.merged_table import MergeOnReadTable
from caregap.streaming.lookups import CacheRefresher, LookupWaits, MatchMonitor
from caregap.streaming.providers import AgencyIngest, SupplyCounter, UploadLoader
from tests.expected import assert_same_table, collect_sorted

NUM_DELIVERIES = 3

# Each entry holds the job, the reference query its result must match, its streaming inputs, and
# the write counts after which to inject a crash. A crash occurs either between the two table
# writes of a micro-batch, or after the last write but before Spark commits the batch.
JOBS = [
    (AgencyIngest, "stream_ingest_agencies", ["agency_feed"], [1]),
    (UploadLoader, "stream_registry_files", ["registry_files"], [1, 3]),
    (SupplyCounter, "stream_area_supply", ["agency_feed", "facility_feed"], [1, 2]),
    (MatchMonitor, "stream_match_quality", ["agency_feed"], [1]),
    (CacheRefresher, "stream_lookup_cache", ["zip_lookup_responses"], [2]),
    (LookupWaits, "stream_lookup_wait", ["agency_feed", "zip_lookup_responses"], [1]),
]


def _write_delivery(
    source: Path, target: Path, tables: list[str], delivery: int
) -> None:
    """Write one random split of each table to the target folder as a new Parquet file."""
    for name in tables:
        rows = pq.read_table(source / f"{name}.parquet")
        indices = np.random.default_rng(0).permutation(rows.num_rows)[
            delivery::NUM_DELIVERIES
        ]
        (target / f"{name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            rows.take(indices), target / f"{name}.parquet" / f"{delivery}.parquet"
        )


def _inject_crash_after(num_writes: int, patch: pytest.MonkeyPatch) -> None:
    call_counter = count(1)

    def with_crash(write_fn: Callable) -> Callable:
        def wrapper(*args) -> None:
            write_fn(*args)
            if next(call_counter) == num_writes:
                raise OSError("made-up crash")

        return wrapper

    patch.setattr(MergeOnReadTable, "merge", with_crash(MergeOnReadTable.merge))
    patch.setattr(AppendOnlyTable, "append", with_crash(AppendOnlyTable.append))


@pytest.mark.parametrize(
    ("job", "name", "tables", "crashes"), JOBS, ids=[job[1] for job in JOBS]
)
def test_rows_are_processed_exactly_once_across_crashes(
    spark,
    sample_folder,
    input_folder,
    plain_sql,
    tmp_path,
    monkeypatch,
    job,
    name,
    tables,
    crashes,
):
    landing_folder = input_folder(*tables)

    def create_job():
        return job(Study.of(spark, landing_folder), str(tmp_path))

    _write_delivery(sample_folder, landing_folder, tables, 0)
    assert not create_job().catch_up().isEmpty()

    _write_delivery(sample_folder, landing_folder, tables, 1)
    for num_writes in crashes:
        with monkeypatch.context() as patch:
            _inject_crash_after(num_writes, patch)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                create_job().catch_up()

    _write_delivery(sample_folder, landing_folder, tables, 2)
    assert_same_table(create_job().catch_up(), plain_sql.table(name))


@pytest.mark.parametrize(
    "order", list(permutations(["agency_feed", "zip_lookup_responses"]))
)
def test_result_is_independent_of_stream_arrival_order(
    spark, sample_folder, input_folder, plain_sql, tmp_path, order
):
    landing_folder = input_folder(*order)
    for name in order:
        (landing_folder / f"{name}.parquet").mkdir()
    job = LookupWaits(Study.of(spark, landing_folder), str(tmp_path))
    for name in order:
        for delivery in range(NUM_DELIVERIES):
            _write_delivery(sample_folder, landing_folder, [name], delivery)
        job.catch_up()
    assert_same_table(job.result(), plain_sql.table("stream_lookup_wait"))


def test_stream_resolves_header_aliases_or_rejects_feed(
    spark, sample_folder, input_folder, plain_sql, tmp_path
):
    def create_job(key_header: str) -> AgencyIngest:
        folder = input_folder("agency_feed")
        feed = pq.read_table(sample_folder / "agency_feed.parquet")
        renamed = feed.rename_columns({"cms_certification_number_ccn": key_header})
        pq.write_table(renamed, folder / "agency_feed.parquet")
        return AgencyIngest(Study.of(spark, folder), str(tmp_path / key_header))

    assert_same_table(create_job("CCN").catch_up(), plain_sql.table("ingest_agencies"))
    with pytest.raises(InputError, match="no ccn column"):
        create_job("number").start()


def test_renamed_column_in_later_file_fails_job_until_fixed(
    spark, sample_folder, input_folder, plain_sql, tmp_path
):
    folder = input_folder("agency_feed")
    feed = pq.read_table(sample_folder / "agency_feed.parquet")
    landing_folder = folder / "agency_feed.parquet"
    landing_folder.mkdir()
    pq.write_table(feed[:100], landing_folder / "early.parquet")
    job = AgencyIngest(Study.of(spark, folder), str(tmp_path))
    count_before = job.catch_up().count()

    late_file = landing_folder / "late delivery.parquet"
    pq.write_table(
        feed[100:].rename_columns({"cms_certification_number_ccn": "ccn"}), late_file
    )
    with pytest.raises(
        StreamingQueryException, match="delivery.parquet has .'ccn'. in place of"
    ):
        job.catch_up()
    assert job.result().count() == count_before

    pq.write_table(feed.append_column("remark", feed["state"])[100:], late_file)
    assert_same_table(job.catch_up(), plain_sql.table("ingest_agencies"))


def test_job_uses_rocksdb_state_store_regardless_of_session_config(
    spark, sample_folder, tmp_path
):
    query = MatchMonitor(Study.of(spark, sample_folder), str(tmp_path)).start()
    query.awaitTermination()
    assert (
        "rocksdbSstFileSize" in query.recentProgress[0].stateOperators[0].customMetrics
    )
    assert "HDFSBacked" in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
