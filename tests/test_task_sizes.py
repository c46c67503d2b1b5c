"""Tests that larger inputs increase the number of tasks rather than the data per task."""

from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    input_file_name,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from caregap import Study, session
from caregap.operators.clustering import k_means
from caregap.operators.joins import SaltedKey, hot_key_join
from caregap.plans import postal
from caregap.queries import geography, lookups, rankings, scenarios
from caregap.settings import Settings
from tests import small_world
from tests.expected import collect_sorted

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def _max_rows_per_task(df: DataFrame) -> int:
    tasks = df.select(spark_partition_id().alias("task"), "*").toArrow()["task"]
    return max(tasks.value_counts().field("counts").to_pylist())


def _max_rows_per_file(stored_df: DataFrame) -> int:
    files = stored_df.select(input_file_name().alias("file")).toArrow()["file"]
    return max(files.value_counts().field("counts").to_pylist())


@pytest.fixture
def scaled_down(configure, monkeypatch) -> None:
    """Lower thresholds so test tables count as large, while Spark alone would use one task each."""
    monkeypatch.setattr(session, "SORT_TASK_BYTES", 32 << 10, raising=False)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 1,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


def _write(df: DataFrame, folder: str, name: str) -> None:
    writer = df.coalesce(1).write.option("parquet.block.size", 16 << 10)
    writer.parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def many_counties(spark, scaled_down, tmp_path, monkeypatch) -> str:
    """Write 8,000 ranked counties in one state, with increasing 65+ population.

    Even-numbered counties have one provider; the rest have none.
    """
    folder = small_world.write(tmp_path, county_codes=None, county_population=None)
    counties = spark.range(8000).selectExpr(
        "id", "string(4800000 + id) AS geoid", "md5(string(id)) AS name"
    )
    codes = ["'48' AS state_code", "right(geoid, 5) AS county_code", "name AS county"]
    _write(counties.selectExpr(*codes), folder, "county_codes")
    vintage = f"{Settings().vintage} AS vintage"
    population = ["'50000' AS total_pope", "string(1000 + id) AS pop_65pe"]
    _write(
        counties.selectExpr("geoid", "name", vintage, *population),
        folder,
        "county_population",
    )
    supply = counties.filter("id % 2 = 0").selectExpr(
        "'TX' AS state", "geoid AS county_geoid", "1L AS hha_n", "0L AS snf_n"
    )
    monkeypatch.setattr(
        Study, "supply", supply.withColumn("providers_total", col("hha_n"))
    )
    return folder


def test_large_feed_is_sorted_in_small_partitions(
    spark, scaled_down, tmp_path, monkeypatch
):
    folder = small_world.write(tmp_path, agency_feed=None)
    feed = spark.range(8000).selectExpr(
        "string(id div 2) AS ccn",
        "md5(string(id)) AS name",
        "'TX' AS state",
        "'22222' AS zip",
    )
    _write(feed, folder, "agency_feed")
    study = Study.of(spark, folder)
    scan_sizes = []
    shuffle_sizes = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        if "provider_name" in df.columns:
            scan_sizes.append(_max_rows_per_task(study.inputs["agency_feed"]))
            shuffle_sizes.append(_max_rows_per_task(df))
        return session.materialize(df)

    monkeypatch.setattr("caregap.plans.study.materialize", materialize_spy)
    nonzero_supply = study.supply.filter("hha_n > 0")
    assert collect_sorted(nonzero_supply, "county_geoid", "hha_n") == [
        (small_world.BIRCH, 4000)
    ]
    assert max(scan_sizes) < 8000 / 4
    assert max(shuffle_sizes) < 4000 / 4


def test_limit_task_size_keeps_stricter_settings_and_restores_config(spark, configure):
    configure({MAX_PARTITION_BYTES_KEY: "1m", "spark.sql.shuffle.partitions": 50})
    original_conf = spark.conf.getAll
    for num_tasks, expected_partitions in ((1, "50"), (100, "200")):
        with session.limit_task_size(spark, num_tasks * session.SORT_TASK_BYTES):
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(1 << 20)
            assert spark.conf.get(INITIAL_PARTITIONS_KEY) == expected_partitions
        assert spark.conf.getAll == original_conf


def test_large_cache_is_upserted_in_small_partitions(spark, scaled_down, tmp_path):
    folder = small_world.write(tmp_path / "inputs", zip_lookup_cache=None)
    entries = spark.range(8000).selectExpr(
        "string(70000 + id) AS zip5",
        f"'{small_world.BIRCH}' AS county_geoid",
        "md5(string(id)) AS match_source",
        "'TX' AS state",
    )
    _write(entries, folder, "zip_lookup_cache")
    cache = lookups.lookup_cache_upsert(spark, folder, str(tmp_path / "outputs"))
    retained_entries = cache.filter("zip5 BETWEEN '70000' AND '77999'")
    assert collect_sorted(retained_entries, *entries.columns) == collect_sorted(entries)
    assert len(cache.inputFiles()) > 4


def test_k_means_does_not_sort_rows_per_restart(spark, monkeypatch, capsys):
    points = spark.range(40).selectExpr(
        "id", "id % 2 * 10 + id / 100 AS x", "double(id % 2) AS y"
    )
    original_collect = type(points).collect
    monkeypatch.setattr(
        type(points), "collect", lambda df: df.explain() or original_collect(df)
    )
    clustered = k_means(points, "id", ["x", "y"], 2)
    plans = capsys.readouterr().out
    assert "min_by" in plans and "Sort" not in plans
    members = clustered.groupBy("cluster").agg(
        sort_array(collect_list("id")).alias("ids")
    )
    assert sorted(row.ids for row in members.collect()) == [
        [*range(n, 40, 2)] for n in (0, 1)
    ]


def test_county_edges_are_matched_in_small_partitions(spark, scaled_down, tmp_path):
    corners = ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))
    ring = ", ".join(f"struct((id + {x}) / 100 AS x, {y}D AS y)" for x, y in corners)
    squares = spark.range(8000).selectExpr(
        "string(4800000 + id) AS geoid",
        "'Ash' AS name",
        f"array(array(array({ring}))) AS geometry",
    )
    _write(squares, str(tmp_path), "county_shapes")
    borders = geography.county_adjacency(spark, str(tmp_path))
    assert collect_sorted(borders) == [
        (str(n), str(n + 1), 1, True) for n in range(4800000, 4807999)
    ]
    assert _max_rows_per_task(borders) < 8000 / 2


def test_zip_overrides_are_matched_in_small_partitions(
    spark, scaled_down, tmp_path, monkeypatch
):
    folder = small_world.write(tmp_path, agency_feed=None, zip_overrides=None)
    offices = spark.range(8000).selectExpr(
        "id", "'TX' AS state", "'ASH' AS city", "upper(md5(string(id))) AS address"
    )
    _write(
        offices.selectExpr("*", "string(id) AS ccn", "'11111' AS zip"),
        folder,
        "agency_feed",
    )
    rules = offices.filter("id % 2 = 0").toDF(
        "rule_id", "state", "city", "address_text"
    )
    overrides = rules.selectExpr("*", "'11111' AS zip_from", "'22222' AS zip_to")
    _write(overrides, folder, "zip_overrides")
    task_sizes = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        task_sizes.append(_max_rows_per_task(df))
        return session.materialize(df)

    monkeypatch.setattr("caregap.plans.postal.materialize", materialize_spy)
    corrected = Study.of(spark, folder).corrected_agencies
    assert collect_sorted(corrected.selectExpr("int(ccn)", "zip5")) == [
        (n, "11111" if n % 2 else "22222") for n in range(8000)
    ]
    assert max(task_sizes) < 4000 / 4


def test_county_rates_are_joined_in_small_partitions(spark, many_counties):
    rates = Study.of(spark, many_counties).stored_rates
    assert collect_sorted(rates, "county_geoid", "pop_65p", "providers_total") == [
        (str(4800000 + n), 1000 + n, 1 - n % 2) for n in range(8000)
    ]
    assert _max_rows_per_file(rates) < 8000 / 4


def test_agencies_per_zip_are_counted_in_small_partitions(
    spark, scaled_down, tmp_path, monkeypatch
):
    folder = small_world.write(tmp_path, agency_feed=None)
    feed = spark.range(9000).selectExpr(
        "md5(string(id)) AS ccn",
        "'TX' AS state",
        "string(70000 + least(id, 8000)) AS zip",
    )
    _write(feed, folder, "agency_feed")
    task_sizes = []
    original_crowded_zips = postal.crowded_zips

    def crowded_zips_spy(agencies: DataFrame) -> SaltedKey:
        task_sizes.append(
            _max_rows_per_task(agencies.groupBy(xxhash64("state", "zip")).count())
        )
        return original_crowded_zips(agencies)

    monkeypatch.setattr(postal, "crowded_zips", crowded_zips_spy)
    assert list(Study.of(spark, folder).crowded_zips.salts.values()) == [2]
    assert max(task_sizes) < 8000 / 2


def test_linear_trend_limits_task_size_for_every_sort(
    spark, configure, tmp_path, monkeypatch, capsys
):
    folder = small_world.write(tmp_path)
    expected = collect_sorted(
        rankings.linear_trend(spark, folder), "state", "n_points", "caption"
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    split_sizes = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        df.explain()
        if "Sort" in capsys.readouterr().out:
            split_sizes.append(spark.conf.get(MAX_PARTITION_BYTES_KEY))
        return session.materialize(df)

    for module in ("study", "postal"):
        monkeypatch.setattr(f"caregap.plans.{module}.materialize", materialize_spy)
    trend = materialize_spy(rankings.linear_trend(spark, folder))
    assert (
        expected and collect_sorted(trend, "state", "n_points", "caption") == expected
    )
    assert set(split_sizes) == {str(session.SORT_TASK_BYTES)}


def test_supply_gaps_are_ranked_in_small_partitions(spark, many_counties):
    needed = rankings.providers_needed(spark, many_counties)
    assert collect_sorted(needed, "county_geoid", "priority", "cumulative_needed") == [
        (str(4800001 + 2 * n), 4000 - n, 4000 - n) for n in range(4000)
    ]
    assert _max_rows_per_file(needed) < 4000 / 2
    unserved = rankings.zero_supply_areas(spark, many_counties)
    assert [n for _, n in collect_sorted(unserved, "county_name", "position")] == [
        *range(1, 4001)
    ]
    assert _max_rows_per_file(unserved) < 4000 / 2


def test_national_ranks_are_computed_in_small_partitions(
    spark, many_counties, monkeypatch
):
    low_threshold_join = partial(hot_key_join, hot_from=1000)
    monkeypatch.setattr(
        "caregap.plans.scenarios.hot_key_join", low_threshold_join, raising=False
    )
    tiers = scenarios.national_tiers(spark, many_counties)
    assert collect_sorted(tiers, "county_geoid", "national_tier", "national_rank") == [
        (str(4800000 + n), *((1, 1) if n % 2 else (3, 8000 - n // 2)))
        for n in range(8000)
    ]
    assert _max_rows_per_file(tiers) < 4000
