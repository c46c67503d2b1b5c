"""Approximate aggregations and sampling, for cases where exact results are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from caregap.operators.ranking import top_n_per_group
from caregap.plans.postal import UNMATCHED
from caregap.plans.supply import RATE
from caregap.plans.tiers import is_eligible
from caregap.session import materialize

CUT_PERCENTS = (25, 50, 75, 95)
AUDIT_SAMPLE_SIZE = 20

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# 2^14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14

# Minimum share of a state's rows for a ZIP to be reported. With this many counters the sketch error
# is under 0.03% of rows, so a ZIP at 0.2% is always reported and one under 0.1% never is.
_HEAVY_HITTER_SHARE = 0.0015
_SKETCH_COUNTERS = 10_000


def estimate_quantile_cuts(rates: DataFrame, min_pop_65p: int) -> DataFrame:
    """Estimate rate quantiles of ranked counties in one pass, per state and for ``ALL`` states."""
    probabilities = [percent / 100 for percent in CUT_PERCENTS]
    quantiles = (
        rates.filter(is_eligible(min_pop_65p))
        .rollup("state")
        .agg(
            count("*").alias("n_counties"),
            percentile_approx(RATE, probabilities, _QUANTILE_ACCURACY).alias("cuts"),
        )
    )
    cuts = inline(arrays_zip(lit(list(CUT_PERCENTS)), "cuts")).alias(
        "cut_percent", "cut"
    )
    return quantiles.select("*", cuts).selectExpr(
        "coalesce(state, 'ALL') AS scope", "cut_percent", "n_counties", "cut"
    )


def provider_sketches(df: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of provider keys per registry, state and release."""
    return df.groupBy("registry", "state", "release_date").agg(
        count("*").alias("n_rows"), hll_sketch_agg("ccn", _HLL_BITS).alias("sketch")
    )


def estimate_distinct_providers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct providers per release and across all releases (null ``release_date``)."""
    grouping_sets = [("registry", "state", "release_date"), ("registry", "state")]
    return sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_ccn"),
    )


def crowded_zips(df: DataFrame) -> DataFrame:
    """Find each state's heavy-hitter ZIPs using a fixed-size top-k sketch."""
    top_k = int(1 / _HEAVY_HITTER_SHARE) * 2
    return (
        df.filter("zip IS NOT NULL")
        .groupBy("state")
        .agg(
            count("*").alias("state_rows"),
            expr(f"approx_top_k(zip, {top_k}, {_SKETCH_COUNTERS}) AS frequent"),
        )
        .selectExpr("state", "state_rows", "inline(frequent) AS (zip, n_estimate)")
        .filter(col("n_estimate") >= col("state_rows") * _HEAVY_HITTER_SHARE)
        .select("state", "zip", "state_rows", "n_estimate")
    )


def draw_audit_sample(
    matched_agencies: DataFrame, size: int = AUDIT_SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to ``size`` agencies per state and match method, with weights.

    Rows with the lowest hash of key and seed are selected, so the sample is unbiased and
    reproducible regardless of row order.
    """
    stratum_key = ["state", "match_method"]
    columns = ["state", "ccn", "match_method", "zip5", "county_geoid"]
    labelled = matched_agencies.select(*columns).fillna(UNMATCHED, ["match_method"])
    agencies = materialize(labelled).filter("ccn IS NOT NULL")
    # Small enough to broadcast: at most four match methods per state.
    stratum_sizes = broadcast(
        agencies.groupBy(*stratum_key).agg(count("*").alias("stratum_size"))
    )
    hash_order = [xxhash64(lit(seed), "state", "ccn"), col("ccn")]
    return (
        top_n_per_group(agencies, stratum_key, hash_order, size)
        .join(stratum_sizes, stratum_key)
        .select(*columns, "stratum_size")
        .withColumn("weight", expr(f"stratum_size / least(stratum_size, {size})"))
    )
