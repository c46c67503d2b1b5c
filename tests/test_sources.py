"""Tests for input readers and table storage, including interrupted writes."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from caregap import Inputs, Study
from caregap.errors import InputError
from caregap.operators.columns import sum_by
from caregap.queries.stages import ingest_agencies
from caregap.session import configured
from caregap.sources.appended_table import AppendOnlyTable
from caregap.sources.delimited import read_csv, write_csv, write_partitioned_csv
from caregap.sources.merged_table import MergeOnReadTable, prefilter_by_keys
from caregap.sources.outputs import Kind, Outputs
from caregap.sources.partitioned_table import PartitionedTable
from tests.expected import assert_same_table, collect_sorted

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def _read_csv_text(folder: Path) -> str:
    return "".join(file.read_text() for file in folder.rglob("*.csv"))


def test_csv_export_round_trips(table, tmp_path):
    # Synthetic edge cases for CSV writers and readers.
    values = [
        "007",
        'a "b", c',
        "back\\",
        '\\"',
        '"',
        " padded\t",
        "n/a",
        "NULL",
        "安心",
        "#1",
    ]
    values += ["two\nlines", "two\r\nlines", "cut\rshort"]
    rows = [("07", value) for value in values]
    source_df = table("state string, text string", [*rows, ("TX", ""), ("TX", None)])
    written_df = write_partitioned_csv(source_df, str(tmp_path / "export"), "state")
    assert collect_sorted(written_df) == [*sorted(rows), ("TX", None), ("TX", None)]
    assert {path.name for path in tmp_path.glob("export/state=*")} == {
        "state=07",
        "state=TX",
    }


def test_empty_report_keeps_header(spark, table, tmp_path):
    write_csv(table("a string, b int", []), str(tmp_path / "report"))
    assert _read_csv_text(tmp_path) == "a,b\n"
    assert read_csv(spark, str(tmp_path / "report")).columns == ["a", "b"]


def test_csv_feed_accepts_header_aliases(spark, sample_folder, input_folder, plain_sql):
    folder = input_folder("agency_feed")
    header_aliases = {
        "cms_certification_number_ccn": "providerID",
        "state": "state.code",
        "zip_code": "ZIP5",
    }
    feed = spark.read.parquet(str(sample_folder / "agency_feed.parquet")).repartition(3)
    write_csv(feed.withColumnsRenamed(header_aliases), str(folder / "agency_feed.csv"))
    assert_same_table(
        ingest_agencies(spark, folder), plain_sql.table("ingest_agencies")
    )


def test_csv_feed_accepts_blank_and_duplicate_headers(spark, tmp_path):
    content = "\ufeffCCN,,Name,Name,State,County\r\n01,x,A,B,TX,C\r\n"
    (tmp_path / "facility_feed.csv").write_text(content, encoding="utf-8")
    feed = Inputs(spark, tmp_path)["facility_feed"]
    assert collect_sorted(feed, "ccn", "provider_name", "county_raw", "zip") == [
        ("01", "A", "C", None)
    ]


@pytest.mark.parametrize("extra", ["note", ""])
def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path, extra):
    (tmp_path / "agency_feed.csv").mkdir()
    (tmp_path / "agency_feed.csv/a.csv").write_text(
        f"ccn,state,zip,{extra}\n1,TX,11111,\n"
    )
    (tmp_path / "agency_feed.csv/b.csv").write_text(
        f"zip,state,ccn,{extra}\n22222,TX,2,\n"
    )
    with pytest.raises((InputError, *SPARK_ERRORS), match="header"):
        Inputs(spark, tmp_path)["agency_feed"].collect()


@pytest.mark.parametrize(
    ("name", "header", "complaint"),
    [
        ("agency_feed", "ccn,state,city", "no zip column"),
        ("county_codes", "state_code,county", "county_code"),
        ("county_population", "GEOID,vintage,DP05_0001E", "layouts"),
    ],
)
def test_error_identifies_missing_input_or_column(
    spark, tmp_path, name, header, complaint
):
    with pytest.raises(InputError, match=f"Missing input {name}"):
        Inputs(spark, tmp_path).require(name)
    (tmp_path / f"{name}.csv").write_text(f"{header}\n")
    with pytest.raises(InputError, match=complaint):
        Inputs(spark, tmp_path).require(name)


@pytest.mark.parametrize(
    ("pair", "layout"),
    [("DP05_0001E,DP05_0024E", "codes"), ("total_popE,pop_65pE", "aliases")],
)
def test_population_file_accepts_either_layout(spark, tmp_path, pair, layout):
    (tmp_path / "county_population.csv").write_text(
        f"GEOID,vintage,{pair}\n0700001,2023,1e3,(X)\n"
    )
    assert collect_sorted(Study.of(spark, tmp_path).population) == [
        ("0700001", 2023, layout, 1000, None)
    ]


def test_reads_boundaries_from_geojson(spark, sample_folder, tmp_path):
    def to_geojson(geoid: str, name: str, geometry: list) -> str:
        parts = [
            [[[v["x"], v["y"]] for v in ring] for ring in polygon]
            for polygon in geometry
        ]
        geom_type, coordinates = (
            ("Polygon", parts[0]) if len(parts) == 1 else ("MultiPolygon", parts)
        )
        shape = {"type": geom_type, "coordinates": coordinates}
        return json.dumps(
            {"properties": {"GEOID": geoid, "NAME": name}, "geometry": shape}
        )

    shapes = (
        pq.read_table(sample_folder / "county_shapes.parquet")
        .sort_by("geoid")
        .to_pylist()
    )
    (tmp_path / "county_shapes.geojsonl").write_text(
        "\n".join(to_geojson(**s) for s in shapes)
    )
    assert (
        Study.of(spark, tmp_path).shapes.orderBy("geoid").toArrow().to_pylist()
        == shapes
    )


def test_missing_zip_cache_reads_as_empty(spark, tmp_path, plain_sql):
    empty_table = plain_sql.table("scan_lookup_cache").slice(0, 0)
    assert_same_table(Study.of(spark, tmp_path).cached_zips, empty_table)


def _make_totals_table(spark, folder: Path) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark, folder, "key string, n long", lambda df: sum_by(df, ["key"]), 2
    )


def test_merge_is_idempotent_per_batch_and_compacts(spark, table, tmp_path):
    totals = _make_totals_table(spark, tmp_path)
    batch = table("key string, n long", [("a", 1), ("a", 1)])
    assert totals.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 0, 3, 4, 4, 5, 6):
        totals.merge(batch, batch_id)
    assert collect_sorted(totals.read()) == [("a", 14)]
    assert len(list(tmp_path.iterdir())) == 3


def test_merge_preserves_files_from_previous_runs(spark, table, tmp_path):
    batch = table("key string, n long", [("a", 1)])
    _make_totals_table(spark, tmp_path).merge(batch)
    (previous_part,) = tmp_path.iterdir()
    totals = _make_totals_table(spark, tmp_path)
    for _ in range(4):
        totals.merge(batch)
    assert previous_part.exists()
    assert collect_sorted(totals.read()) == [("a", 5)]


def test_failed_merge_leaves_table_unchanged(spark, table, tmp_path):
    totals = _make_totals_table(spark, tmp_path)
    batch = table("key string, n long", [("a", 1)])
    totals.merge(batch, 0)
    failing_batch = spark.range(1).selectExpr(
        "string(raise_error('made up')) AS key", "id AS n"
    )
    with pytest.raises(SPARK_ERRORS):
        totals.merge(failing_batch, 1)
    assert collect_sorted(totals.read()) == [("a", 1)]
    totals.merge(batch, 1)
    assert collect_sorted(totals.read()) == [("a", 2)]


def test_incomplete_partitions_are_ignored(spark, table, tmp_path):
    schema = "vintage int, people int"
    vintages = PartitionedTable(spark, tmp_path, schema, "vintage")
    assert vintages.read().isEmpty()
    vintages.store(table(schema, [(2021, 1), (2022, 1), (2023, 1)]), [2020, 2021, 2022])
    (tmp_path / "vintage=2022/_SUCCESS").unlink()
    assert list(filter(vintages.has, range(2020, 2024))) == [2021]
    assert collect_sorted(vintages.read()) == [(2021, 1)]
    vintages.store(table(schema, [(2021, 2), (2022, 2), (2023, 2)]), [2022, 2023])
    assert collect_sorted(vintages.read()) == [(2021, 1), (2022, 2), (2023, 2)]


def test_overwritten_output_is_archived(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    outputs.write_table(Kind.DATASET, "numbers", spark.range(3))
    outputs.write_table(Kind.DATASET, "numbers", spark.range(1))
    (archived_path,) = tmp_path.glob("_superseded/datasets/numbers/*")
    assert outputs.dataset("numbers").count() == 1
    assert pq.read_table(archived_path).num_rows == 3


def _write_feed_with_tenth_name(folder: Path, name: str) -> Path:
    lines = [
        f'{n},{name if n == 10 else f"Care {n}"},TX,11111\n' for n in range(1, 1001)
    ]
    (folder / "agency_feed.csv").write_text("ccn,name,state,zip\n" + "".join(lines))
    return folder


@pytest.mark.parametrize(
    ("written", "read", "is_split"),
    [
        ('"A, ""B"""', 'A, "B"', True),
        ('12" Care', '12" Care', True),
        ('"A\n\nB"', "A\n\nB", False),
    ],
)
def test_csv_read_keeps_all_rows_and_splits_unless_multiline(
    spark, configure, tmp_path, written, read, is_split
):
    configure({"spark.sql.files.maxPartitionBytes": 4096})
    feed = Inputs(spark, _write_feed_with_tenth_name(tmp_path, written))["agency_feed"]
    rows = feed.selectExpr("provider_name", "spark_partition_id() AS task").collect()
    assert (len(rows), rows[9].provider_name) == (1000, read)
    assert (len({row.task for row in rows}) > 1) == is_split


# The quoting in these values is intentionally malformed.
@pytest.mark.parametrize(
    "name", ['"Unclosed', '"Unclosed,TX,1\n11,"Again', '"Closed" early']
)
def test_malformed_quoting_raises_with_file_name(spark, tmp_path, name):
    with pytest.raises(InputError, match="Broken quoting in .*agency_feed.csv"):
        ingest_agencies(spark, _write_feed_with_tenth_name(tmp_path, name))


def test_tables_work_with_spark_success_markers_disabled(spark, table, tmp_path):
    batch = table("key string, n long", [("a", 1)])
    append_table = AppendOnlyTable(spark, tmp_path / "log", "key string, n long")
    merge_table = _make_totals_table(spark, tmp_path / "totals")
    outputs = Outputs(spark, tmp_path)
    with configured(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        batch.write.parquet(str(tmp_path / "plain"))
        append_table.append(batch, 0)
        merge_table.merge(batch)
        outputs.write_table(Kind.DATASET, "numbers", batch)
    assert not (tmp_path / "plain/_SUCCESS").exists()
    assert (
        collect_sorted(append_table.read())
        == collect_sorted(merge_table.read())
        == [("a", 1)]
    )
    assert outputs.has(Kind.DATASET, "numbers")


def test_small_batches_avoid_full_table_rewrite_and_scan(
    spark, table, tmp_path, capsys
):
    totals = _make_totals_table(spark, tmp_path)
    batch = table("key string, n long", [("a", 1)])
    totals.merge(spark.range(20_000).selectExpr("md5(string(id)) AS key", "id AS n"))
    (large_part,) = tmp_path.iterdir()
    for _ in range(5):
        totals.merge(batch)
    assert [
        part for part in tmp_path.iterdir() if pq.read_table(part).num_rows > 1
    ] == [large_part]
    assert totals.read().count() == 20_001
    filtered_df = totals.read(lambda df: prefilter_by_keys(df, batch, "key"))
    assert collect_sorted(filtered_df) == [("a", 5)]
    filtered_df.explain()
    assert "EqualTo(key,a)" in capsys.readouterr().out
