"""End-to-end pipeline tests: published outputs, failure handling, resume and idempotency."""

import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_type

from caregap import Run, Settings
from caregap.__main__ import main
from caregap.errors import InputError, StageError
from caregap.jobs.stages import STAGES
from caregap.queries import sql, stages
from caregap.sources.outputs import Kind, Outputs
from caregap.sources.tables import TABLES
from tests.expected import SqlOracle, assert_same_table, collect_sorted

DIRTY_TABLES = ("agency_feed", "facility_feed", "county_aliases", "zip_lookup_cache")

STAGE_NAMES = [stage.name for stage in STAGES]
OUTPUTS = {
    name.partition("/")[0]: kind
    for stage in STAGES
    for name, kind in stage.outputs.items()
}


@pytest.fixture(scope="module")
def sample_folder(sample_folder, tmp_path_factory) -> Path:
    """Copy the sample tables, adding nulls, duplicates and random row order to DIRTY_TABLES."""
    folder = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(0)
    for name in TABLES:
        rows = pq.read_table(sample_folder / f"{name}.parquet")
        if name in DIRTY_TABLES:
            for index, field in enumerate(rows.schema):
                if pa.types.is_string(field.type):
                    with_nulls = pc.if_else(
                        rng.random(rows.num_rows) < 0.03, None, rows[index]
                    )
                    rows = rows.set_column(index, field, with_nulls)
            rows = rows.take(rng.permutation(rows.num_rows * 11 // 10) % rows.num_rows)
        pq.write_table(rows, folder / f"{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def plain_sql(sample_folder) -> SqlOracle:
    return SqlOracle(sample_folder)


@pytest.fixture(scope="module")
def published(spark, sample_folder, tmp_path_factory) -> Path:
    """Return the output folder of a completed run, shared by read-only tests."""
    folder = tmp_path_factory.mktemp("published")
    stages.full_run(spark, sample_folder, folder)
    return folder


@pytest.fixture
def output(published, tmp_path) -> Path:
    """Return a copy of a completed run's output folder, for tests that modify it."""
    return shutil.copytree(published, tmp_path / "output")


def _files(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@pytest.mark.parametrize("name", list(filter(sql.exists, OUTPUTS)))
def test_published_output_matches_reference_sql(spark, published, plain_sql, name):
    expected = plain_sql.table(name)
    actual = Outputs(spark, published).read(OUTPUTS[name], name)
    columns = [
        actual[field.name].cast(from_arrow_type(field.type))
        for field in expected.schema
    ]
    assert_same_table(actual.select(*columns), expected)


def test_map_layer_preserves_geometry_and_has_label_points(published, sample_folder):
    layer = pq.read_table(published / "charts/tier_map_layer").sort_by("county_geoid")
    shapes = pq.read_table(sample_folder / "county_shapes.parquet").sort_by("geoid")
    assert layer["geometry"].to_pylist() == shapes["geometry"].to_pylist()
    assert layer["label"].is_null() == layer["label_lon"].is_null()


def test_rerun_is_idempotent(spark, sample_folder, output, plain_sql):
    assert main(["run", str(sample_folder), str(output)]) == 0
    counts = {
        name: plain_sql.table(name).num_rows for name in filter(sql.exists, OUTPUTS)
    }
    counts["area_label_points"] = pc.count(
        plain_sql.table("tier_map_layer")["label"]
    ).as_py()
    manifest = Run(spark, sample_folder, output).manifest()
    assert collect_sorted(manifest) == sorted(
        (name, kind, counts[name]) for name, kind in OUTPUTS.items()
    )
    for name in (name for name, kind in OUTPUTS.items() if kind == Kind.DATASET):
        csv_df = spark.read.csv(str(output / "datasets_csv" / name), header=True)
        assert csv_df.count() == counts[name]


def test_failed_run_reports_stage_and_resumes_without_feeds(
    spark, sample_folder, input_folder, output, plain_sql
):
    def area_supply(_, outputs, __):
        outputs.write_table(Kind.DATASET, "area_supply", spark.range(1))
        raise OSError("made-up failure")

    failing_stages = [
        replace(s, work=area_supply) if s.name == "area_supply" else s for s in STAGES
    ]
    with pytest.raises(StageError, match="area_supply failed: made-up failure"):
        Run(spark, sample_folder, output, stages=failing_stages).start()

    geocode_mtimes = _files(output / "datasets/geocode_by_postal_code")
    resumed_run = Run(spark, input_folder("agency_feed", "facility_feed"), output)
    assert resumed_run.finished() == STAGE_NAMES[: STAGE_NAMES.index("area_supply")]
    resumed_run.resume()
    assert resumed_run.finished() == STAGE_NAMES
    assert _files(output / "datasets/geocode_by_postal_code") == geocode_mtimes
    metrics = resumed_run.outputs.dataset("preparedness_metrics")
    assert_same_table(metrics, plain_sql.table("preparedness_metrics"))


def test_output_without_success_marker_is_incomplete(spark, sample_folder, output):
    (output / "datasets/geocode_by_name/_SUCCESS").unlink()
    run = Run(spark, sample_folder, output)
    assert run.finished() == ["ingest_facilities", "ingest_agencies"]
    with pytest.raises(InputError, match="run stage geocode_by_name first"):
        run.run_stage("area_supply")


def test_changed_settings_invalidate_completed_stages(spark, sample_folder, published):
    assert Run(spark, sample_folder, published, Settings(vintage=2022)).finished() == []


def test_inputs_are_validated_before_writing(input_folder, tmp_path, spark, capsys):
    assert (
        main(["run", str(input_folder("county_codes")), str(tmp_path / "output")]) == 1
    )
    assert "Missing input county_codes" in capsys.readouterr().err
    assert not (tmp_path / "output").exists()


def test_single_state_run_writes_only_its_own_outputs(
    spark, sample_folder, output, plain_sql
):
    metrics = plain_sql.table("preparedness_metrics")
    state = pc.min(metrics["state"]).as_py()
    mtimes_before = _files(output)
    result = stages.single_state_run(spark, sample_folder, output, state)
    assert_same_table(result, metrics.filter(pc.field("state") == state))
    assert _files(output) == mtimes_before | _files(output / "states" / state)


def test_unknown_state_is_rejected(spark, sample_folder, tmp_path):
    with pytest.raises(InputError, match="'tx' is not in state_codes"):
        Run(spark, sample_folder, tmp_path, state="tx")


def test_agencies_are_geocoded_without_cache_or_responses(
    spark, input_folder, output, plain_sql
):
    run = Run(spark, input_folder("zip_lookup_cache", "zip_lookup_responses"), output)
    run.run_stage("geocode_by_postal_code")
    methods = run.outputs.report("qc_match_methods").select("match_method").distinct()
    assert collect_sorted(methods) == [("census_zcta",), ("unmatched",)]
    existing_entries = plain_sql.table("lookup_cache_upsert")
    assert_same_table(run.outputs.dataset("lookup_cache_upsert"), existing_entries)


def test_rates_reuse_stored_population(spark, input_folder, output, plain_sql):
    run = Run(spark, input_folder("county_population"), output)
    run.run_stage("supply_demand_rates")
    rates = run.outputs.dataset("supply_demand_rates")
    assert_same_table(rates, plain_sql.table("supply_demand_rates"))


def test_charts_handle_empty_zero_supply_report(
    spark, sample_folder, output, plain_sql
):
    run = Run(spark, sample_folder, output)
    empty_report = pa.Table.from_pylist([], plain_sql.table("zero_supply_areas").schema)
    with run.outputs.publishing() as publisher:
        publisher.report("zero_supply_areas", spark.createDataFrame(empty_report))
    run.run_stage("summary_chart_tables")
    charts = run.outputs.chart("summary_chart_tables").select("chart").distinct()
    assert collect_sorted(charts) == [("eligibility",), ("match_method",)]
