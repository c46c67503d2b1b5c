"""Tests for behavior that only matters on large or skewed data, using synthetic rows."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from caregap import Study
from caregap.operators.joins import hot_key_join
from caregap.operators.ranking import ascending, deduplicate_by_key, add_row_numbers
from caregap.plans import estimates, postal
from caregap.session import materialize, get_shared_folder
from tests import small_world
from tests.expected import collect_sorted


def _get_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def _largest_task_share(df: DataFrame) -> float:
    sizes = (
        df.select(spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .value_counts()
    )
    counts = sizes.field("counts").to_pylist()
    return max(counts) / sum(counts)


def test_skewed_zip_is_split_across_tasks(spark, configure):
    # Scale thresholds down with the data to simulate a lookup that is too large to broadcast.
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    agencies = spark.range(0, 100_000, 1, 16).selectExpr(
        "md5(string(id)) AS ccn",
        "if(id < 0, 'OK', 'TX') AS state",
        "string(id % 2 * (id % 4999)) AS zip5",
    )
    overlaps = spark.range(5000).selectExpr(
        "if(id < 0, 'OK', 'TX') AS state",
        "string(id) AS zcta5",
        "string(id) AS county_geoid",
        "1D AS land_share",
        "1L AS n_counties",
        "false AS is_multicounty",
    )
    empty_df = overlaps.withColumnRenamed("zcta5", "zip5").limit(0)
    geocoded = postal.place_by_zip(
        agencies, postal.zip_lookup(overlaps, empty_df, empty_df)
    )
    assert _largest_task_share(geocoded) < 0.1


def test_hot_key_join_balances_partitions_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 5000 END AS key"
    df = spark.range(0, 180_000, 1, 16).selectExpr(key_expr)
    lookup = spark.range(5000).selectExpr("id AS key", "-id AS value")
    assert _largest_task_share(hot_key_join(df, lookup, ["key"])) < 0.1


def test_study_handles_zip_and_county_skew_without_aqe(spark, configure, tmp_path):
    folder = small_world.write(tmp_path, agency_feed=None, facility_feed=None)
    feed = spark.range(0, 60_000, 1, 4).selectExpr(
        "string(id) AS ccn",
        "'TX' AS state",
        "'Ash' AS city",
        "concat(id, ' Oak St') AS address",
        "CASE id % 3 WHEN 0 THEN '11111' WHEN 1 THEN string(60000 + id % 5000) END AS zip",
        "CASE id % 3 WHEN 0 THEN 'Ash' WHEN 1 THEN concat('Name ', id % 5000) END AS county",
    )
    for name in ("agency_feed", "facility_feed"):
        feed.write.parquet(f"{folder}/{name}.parquet")
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    configure({"spark.sql.shuffle.partitions": 32})
    study = Study.of(spark, folder)
    assert _largest_task_share(study.placed_agencies) < 0.1
    assert _largest_task_share(study.placed_facilities) < 0.1


def test_overrides_for_hot_zip_avoid_pairwise_comparison(spark):
    # Comparing every agency with every rule would take ten billion comparisons.
    locality = ["'TX' AS state", "'ASH' AS city"]
    agencies = spark.range(200_000).selectExpr(
        "id", *locality, "'11111' AS zip", "concat('#', id, ' ELM ST') AS address"
    )
    rules = spark.range(0, 200_000, 4).selectExpr(
        "id AS rule_id",
        *locality,
        "concat('#', id, ' ELM') AS address_text",
        "'11111' AS zip_from",
        "'22222' AS zip_to",
    )
    corrected = postal.apply_zip_overrides(materialize(agencies), materialize(rules))
    totals = corrected.selectExpr(
        "count(*)", "count(rule_id)", "count_if(rule_id = id)"
    )
    assert collect_sorted(totals) == [(200_000, 50_000, 50_000)]


def test_partial_deduplication_runs_before_shuffle(spark, capsys):
    df = spark.range(9).selectExpr("id % 2 AS key", "id")
    plan = _get_plan(deduplicate_by_key(df, ["key"], ascending("id")), capsys)
    assert "Partial" in plan[plan.index("Exchange") :]


def test_row_numbering_splits_large_group_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    configure({"spark.sql.shuffle.partitions": 32})
    df = spark.range(50_000).selectExpr("'TX' AS state", "id")
    numbered = add_row_numbers(df, ["state"], ascending("id"))
    assert numbered.filter("position != id + 1").isEmpty()
    assert _largest_task_share(numbered) < 0.2


def test_rates_scan_each_feed_once(spark, sample_folder, capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    rates = Study.of(spark, sample_folder).rates
    rates.collect()
    final_plan = _get_plan(rates, capsys).partition("== Initial Plan ==")[0]
    assert final_plan.count("agency_feed") == final_plan.count("facility_feed") == 1


def test_name_lookup_prunes_geometry_column(spark, sample_folder, capsys):
    assert "geometry" not in _get_plan(
        Study.of(spark, sample_folder).name_lookup, capsys
    )


def test_vintage_filter_is_pushed_down_to_every_scan(
    spark, sample_folder, capsys, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = _get_plan(Study.of(spark, sample_folder).population_in(2023), capsys)
    assert plan.count("EqualTo(vintage,2023)") == plan.count("FileScan")


def test_heavy_hitter_zips_are_detected_with_more_zips_than_counters(spark):
    frequent_zips = (
        "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1010 = 1 THEN 'light' END"
    )
    df = spark.range(0, 500_000, 1, 5).selectExpr(
        "'TX' AS state", f"coalesce({frequent_zips}, string(id % 99991)) AS zip"
    )
    heavy_hitters = estimates.crowded_zips(df)
    assert collect_sorted(heavy_hitters) == [
        ("TX", "heavy", 500_000, pytest.approx(1000, abs=500))
    ]


def test_sketches_count_distinct_providers_across_releases(spark):
    df = spark.range(600_000).selectExpr(
        "'hha' AS registry",
        "'TX' AS state",
        "date_add(date '2024-01-01', int(id div 300000)) AS release_date",
        "string(id % 400000) AS ccn",
    )
    counts = estimates.estimate_distinct_providers(estimates.provider_sketches(df))
    estimated = [n for _, n in collect_sorted(counts, "release_date", "distinct_ccn")]
    assert estimated == pytest.approx([300_000, 300_000, 400_000], rel=0.05)


def test_audit_sample_depends_on_seed_but_not_row_order(spark):
    geocoded = spark.range(2000).selectExpr(
        "'TX' AS state",
        "string(id) AS ccn",
        "'hud_usps' AS match_method",
        "'11111' AS zip5",
        "'4800001' AS county_geoid",
    )
    baseline = collect_sorted(estimates.draw_audit_sample(geocoded))
    assert (
        collect_sorted(estimates.draw_audit_sample(geocoded.repartition(7))) == baseline
    )
    assert collect_sorted(estimates.draw_audit_sample(geocoded, seed=1)) != baseline


def test_materialize_writes_to_shared_folder(spark):
    file, *_ = materialize(spark.range(1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_cluster_without_checkpoint_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
