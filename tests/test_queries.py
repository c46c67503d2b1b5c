"""Tests for every built-in query on the sample tables.

Queries with exact results are compared with their reference SQL. The rest are checked against
their stated guarantees. End-to-end runs are tested separately.
"""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from caregap.catalog import get_builtin_queries
from caregap.queries import sql
from caregap.registries import REGISTRIES
from tests.brute_force import contains, edit_distance, mercator, winding_number
from tests.expected import assert_same_table

QUERIES = get_builtin_queries()


def query(*names: str):
    """Parametrize a test so that the ``result`` fixture holds each named query's output."""
    return pytest.mark.parametrize("name", names)


@pytest.fixture(scope="module")
def running(request, spark, sample_folder):
    """Run the selected tests' queries in a thread pool, since one query leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_query(name: str):
        df = QUERIES[name](spark, str(sample_folder))
        return df, df.toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, name):
    return running[name].result()[1]


@pytest.fixture(scope="module")
def geometries(sample_folder):
    shapes = pq.read_table(sample_folder / "county_shapes.parquet").to_pylist()
    return {shape["geoid"]: shape["geometry"] for shape in shapes}


@pytest.fixture
def plausible_counties(plain_sql):
    metrics = plain_sql.table("preparedness_metrics").to_pandas()
    return metrics.query("eligible_for_rate and 0 < aging_share <= 1").set_index(
        "county_geoid"
    )


@query(*filter(sql.exists, QUERIES))
def test_result_matches_reference_sql(result, plain_sql, name):
    assert result.num_rows > 0
    assert_same_table(result, plain_sql.table(name))


@query(*[name for name in QUERIES if name != "full_run"])
def test_plan_has_no_cross_join_python_udf_or_global_window(running, name, capsys):
    running[name].result()[0].explain()
    plan = capsys.readouterr().out
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan)
    assert "SinglePartition" not in plan or "Window " not in plan


@query("qc_cleaning_effects")
def test_cleaning_effects_account_for_every_value(result, sample_folder):
    for registry in REGISTRIES:
        feed = pq.read_table(sample_folder / f"{registry.feed}.parquet")
        effects = (
            result.to_pandas().query("registry == @registry.code").set_index("field")
        )
        counts = effects.drop(columns="registry")
        assert counts.sum(axis=1).to_dict() == dict.fromkeys(
            registry.columns, feed.num_rows
        )

        raw_zips = feed["zip_code"].drop_null().to_pylist()
        n_unchanged = sum(
            bool(re.fullmatch("[0-9]{5}", zip_code)) for zip_code in raw_zips
        )
        n_invalid = sum(not re.search("[0-9]{5}", zip_code) for zip_code in raw_zips)
        n_missing = feed.num_rows - len(raw_zips)
        n_modified = len(raw_zips) - n_unchanged - n_invalid
        assert counts.loc["zip"].to_list() == [
            n_missing,
            n_unchanged,
            n_modified,
            n_invalid,
        ]


@query("alias_suggestions")
def test_alias_suggestions_minimize_edit_distance(result, plain_sql):
    counties = plain_sql.rows("area_name_crosswalk")
    expected = set()
    for state, unmatched_name, n, _ in map(
        dict.values, plain_sql.rows("qc_unmatched_names")
    ):
        if unmatched_name is not None:
            candidates = [
                (
                    edit_distance(unmatched_name.lower(), county_name.lower()),
                    geoid,
                    county_name,
                )
                for county_state, geoid, _, county_name in map(dict.values, counties)
                if county_state == state and county_name
            ]
            matches = [candidate for candidate in candidates if candidate[0] <= 2]
            distance, geoid, suggestion = min(matches, default=(None, None, None))
            expected.add(
                (state, unmatched_name, n, geoid, suggestion, distance, len(matches))
            )
    assert Counter(tuple(row.values()) for row in result.to_pylist()) == Counter(
        expected
    )


@query("area_label_points")
def test_each_zero_provider_county_has_interior_label_point(
    result, plain_sql, geometries
):
    zero_supply_geoids = {
        row["county_geoid"] for row in plain_sql.rows("zero_supply_areas")
    }
    assert sorted(result["county_geoid"].to_pylist()) == sorted(
        zero_supply_geoids & set(geometries)
    )
    for point in result.to_pylist():
        assert contains(
            geometries[point["county_geoid"]], point["lon"], point["lat"], mercator
        )


@query("overview_map_layer")
def test_overview_layer_preserves_tiers_with_fewer_vertices(
    result, plain_sql, geometries
):
    layer = plain_sql.rows("tier_map_layer")
    rings = [
        (
            row["tier"],
            np.array(re.findall(r"([-\d.]+) ([-\d.]+)", row["wkt"]), float).tolist(),
        )
        for row in result.to_pylist()
    ]
    assert (
        sum(len(ring) for _, ring in rings)
        < sum(county["n_vertices"] for county in layer) / 3
    )
    tier_matches, offsets = [], (-0.005, 0.005)
    for county in layer:
        geometry = geometries[county["county_geoid"]]
        x, y = pd.DataFrame(geometry[0][0]).agg(["min", "max"]).mean()
        if all(contains(geometry, x + dx, y + dy) for dx in offsets for dy in offsets):
            winding_by_tier = Counter()
            for tier, ring in rings:
                winding_by_tier[tier] += winding_number(x, y, ring)
            tier_matches.append(
                winding_by_tier == Counter(filter(None, [county["tier"]]))
            )
    assert len(tier_matches) > len(layer) / 2
    assert all(tier_matches)


@query("approx_quantile_cuts")
def test_approx_quantiles_are_within_rank_error_bound(result, plain_sql):
    eligible = (
        plain_sql.table("supply_demand_rates").to_pandas().query("pop_65p >= 1000")
    )
    scopes = {"ALL": eligible, **dict(iter(eligible.groupby("state")))}
    assert Counter(result["scope"].to_pylist()) == dict.fromkeys(scopes, 4)
    for scope, percent, n, cutoff in map(dict.values, result.to_pylist()):
        rates = scopes[scope].providers_per_10k_65p
        assert n == len(rates)
        assert (rates < cutoff).sum() <= (percent / 100 + 0.001) * n + 1
        assert (rates <= cutoff).sum() >= (percent / 100 - 0.001) * n - 1


@query("approx_distinct_providers")
def test_approx_distinct_providers_are_within_five_percent(result, plain_sql):
    ccns_by_group = {}
    for row in plain_sql.rows("registry_rows"):
        for release in (row["release_date"], None):
            ccns_by_group.setdefault(
                (row["registry"], row["state"], release), []
            ).append(row["ccn"])
    assert result.num_rows == len(ccns_by_group)
    for *group, n_rows, estimate in map(dict.values, result.to_pylist()):
        assert n_rows == len(ccns_by_group[tuple(group)])
        assert estimate == pytest.approx(
            len(set(ccns_by_group[tuple(group)]) - {None}), rel=0.05, abs=2
        )


@query("approx_top_zips")
def test_approx_top_zips_finds_heavy_hitters(result, plain_sql):
    rows = [row for row in plain_sql.rows("agency_rows") if row["zip"]]
    totals = Counter(row["state"] for row in rows)
    counts = Counter((row["state"], row["zip"]) for row in rows)
    top_zips = {(row["state"], row["zip"]): row for row in result.to_pylist()}
    for (state, zip_code), count in counts.items():
        if (state, zip_code) in top_zips:
            assert count >= 0.001 * totals[state]
            assert top_zips[state, zip_code]["state_rows"] == totals[state]
            assert (
                abs(top_zips[state, zip_code]["n_estimate"] - count)
                <= 0.001 * totals[state]
            )
        else:
            assert count < 0.002 * totals[state]


@query("match_audit_sample")
def test_audit_sample_covers_every_stratum(result, plain_sql):
    geocoded = (
        plain_sql.table("geocode_by_postal_code").to_pandas().dropna(subset="ccn")
    )
    geocoded = geocoded.fillna({"match_method": "unmatched"})
    sample = result.to_pandas()
    stratum_cols = ["state", "match_method"]
    sizes = geocoded.groupby(stratum_cols).size()
    assert len(sample.drop_duplicates().merge(geocoded)) == len(sample)
    assert sample.groupby(stratum_cols).size().equals(sizes.clip(upper=20))
    assert sample.groupby(stratum_cols).stratum_size.max().equals(sizes)
    assert np.allclose(sample.groupby(stratum_cols).weight.sum(), sizes)


@query("expected_supply_model")
def test_expected_supply_model_maximizes_likelihood(result, plausible_counties):
    counties = plausible_counties
    fitted = result.to_pandas().set_index("county_geoid").loc[counties.index]
    design = np.c_[
        np.ones(len(counties)), counties.aging_share, np.log(counties.total_pop)
    ]
    residuals = counties.providers_total - fitted.expected_providers
    log_rates = np.log(fitted.expected_providers / counties.pop_65p)
    assert result.num_rows == len(counties)
    assert np.allclose(design @ np.linalg.lstsq(design, log_rates)[0], log_rates)
    assert np.allclose(residuals @ design, 0, atol=1e-6)
    assert np.allclose(
        fitted.supply_ratio, counties.providers_total / fitted.expected_providers
    )


@query("county_peer_groups")
def test_peer_group_inertia_is_close_to_best_k_means_baseline(
    result, plausible_counties
):
    counties = plausible_counties
    groups = result.to_pandas().set_index("county_geoid").loc[counties.index]
    rates = np.log1p(counties[["hha_per_10k_65p", "snf_per_10k_65p"]])
    features = pd.concat(
        [np.log(counties.pop_65p), counties.aging_share, rates], axis=1
    )
    points = (features - features.mean()) / features.std(ddof=0)

    def compute_squared_distances(labels) -> np.ndarray:
        centroids = points.groupby(np.asarray(labels)).mean().to_numpy()
        return ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)

    def compute_baseline_inertia(seed: int) -> float:
        labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(30):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    squared_errors = (
        (points - points.groupby(groups.peer_group).transform("mean")) ** 2
    ).sum(axis=1)
    assert result.num_rows == len(counties)
    assert groups.peer_group.nunique() == 5
    assert all(
        name == min(members.index) for name, members in groups.groupby("peer_group")
    )
    assert np.allclose(groups.squared_distance, squared_errors)
    assert (
        np.isclose(
            compute_squared_distances(groups.peer_group).min(axis=1), squared_errors
        ).mean()
        >= 0.98
    )
    assert squared_errors.sum() <= 1.05 * min(map(compute_baseline_inertia, range(50)))
