"""Statistical models of county provider supply: regression, smoothing, clustering, forecasting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    exp,
    expr,
    lit,
    log,
    try_divide,
    when,
)

from caregap.functions.numbers import RATE_BASE, double_literal, rate_per_population
from caregap.operators.clustering import k_means
from caregap.operators.regression import (
    fit_poisson,
    least_squares,
    linear_predictor_sql,
)
from caregap.plans.supply import COUNTY_KEY, RATE

SUPPLY_FEATURES = ("aging_share", "log_total_pop")

PEER_GROUPS = 5
PEER_FEATURES = {
    "log_pop_65p": "ln(pop_65p)",
    "aging_share": "aging_share",
    "log_hha_rate": "ln(1 + hha_per_10k_65p)",
    "log_snf_rate": "ln(1 + snf_per_10k_65p)",
}

FORECAST_YEAR = 2030
MIN_VINTAGES = 3


def filter_plausible_counties(metrics: DataFrame) -> DataFrame:
    """Keep eligible counties whose 65+ share of the total population is in (0, 1]."""
    return metrics.filter("eligible_for_rate AND aging_share > 0 AND aging_share <= 1")


def build_supply_training_data(metrics: DataFrame) -> DataFrame:
    """Select the counties and features used to train the supply model."""
    return filter_plausible_counties(metrics).selectExpr(
        *COUNTY_KEY,
        "providers_total",
        "pop_65p",
        "aging_share",
        "ln(total_pop) AS log_total_pop",
    )


def fit_supply_model(training_data: DataFrame) -> list[float] | None:
    """Fit Poisson coefficients for providers per resident aged 65+; ``None`` if no fit exists."""
    return fit_poisson(training_data, "providers_total", "pop_65p", SUPPLY_FEATURES)


def build_coefficient_table(
    spark: SparkSession, coefficients: Sequence[float] | None
) -> DataFrame:
    """Return the coefficients as one row with a column per term; all null if there is no fit."""
    terms = ("intercept", *SUPPLY_FEATURES)
    values = (
        map(double_literal, coefficients)
        if coefficients
        else ["double(NULL)"] * len(terms)
    )
    return spark.sql(f"VALUES ({', '.join(values)})").toDF(*terms)


def predict_expected_supply(
    features: DataFrame, coefficients: Sequence[float] | None
) -> DataFrame:
    """Predict each county's provider count and compute the ratio of actual to expected supply."""
    predictor_sql = (
        linear_predictor_sql(coefficients, SUPPLY_FEATURES) if coefficients else "NULL"
    )
    return features.selectExpr(
        *COUNTY_KEY,
        "providers_total",
        f"pop_65p * exp({predictor_sql}) AS expected_providers",
    ).withColumn("supply_ratio", try_divide("providers_total", "expected_providers"))


def compute_smoothed_rates(rates: DataFrame) -> DataFrame:
    """Shrink each county's rate toward its state mean, more strongly for smaller populations.

    Uses the empirical Bayes estimator of Marshall (1991): the prior variance is the
    between-county variance in excess of the expected sampling variance.
    """
    counties = rates.filter("pop_65p > 0").withColumn(
        "own", expr("providers_total / pop_65p")
    )
    means = counties.groupBy("state").agg(
        expr("sum(providers_total) / sum(pop_65p) AS mean")
    )
    variance_sql = "sum(pop_65p * pow(own - mean, 2)) / sum(pop_65p)"
    priors = (
        counties.join(broadcast(means), "state")
        .groupBy("state", "mean")
        .agg(expr(f"greatest(0, {variance_sql} - mean / avg(pop_65p)) AS real_spread"))
    )
    weight_sql = "if(real_spread > 0, real_spread / (real_spread + mean / pop_65p), 0)"
    return (
        counties.join(broadcast(priors), "state")
        .withColumn("own_weight", expr(weight_sql))
        .selectExpr(
            *COUNTY_KEY,
            RATE,
            f"{RATE_BASE} * mean AS state_rate",
            "own_weight",
            f"{RATE_BASE} * (own_weight * own + (1 - own_weight) * mean) AS smoothed_rate",
        )
    )


def build_peer_features(metrics: DataFrame) -> DataFrame:
    """Build the population, age and supply features used to cluster counties."""
    feature_exprs = [f"{formula} AS {name}" for name, formula in PEER_FEATURES.items()]
    return filter_plausible_counties(metrics).selectExpr(*COUNTY_KEY, *feature_exprs)


def compute_scaling_stats(features: DataFrame) -> DataFrame:
    """Compute each feature's mean and standard deviation, which is exactly 0 if it is constant."""
    return (
        features.unpivot([], list(PEER_FEATURES), "feature", "value")
        .groupBy("feature")
        .agg(
            avg("value").alias("mean"),
            expr("if(min(value) < max(value), stddev_pop(value), 0) AS deviation"),
        )
    )


def cluster_counties(features: DataFrame, scaling_stats: Sequence[Row]) -> DataFrame:
    """Standardize the features and assign each county a k-means ``cluster``."""
    standardized = {
        stats.feature: (
            (col(stats.feature) - stats.mean) / stats.deviation
            if stats.deviation
            else lit(0.0)
        )
        for stats in scaling_stats
    }
    counties = features.withColumns(standardized)
    return k_means(counties, "county_geoid", list(PEER_FEATURES), PEER_GROUPS)


def compute_peer_centroids(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's size and centroid, labeled by its lowest county GEOID."""
    return clustered.groupBy("cluster").agg(
        F.min("county_geoid").alias("peer_group"),
        count("*").alias("n_counties"),
        *[avg(name).alias(f"mean_{name}") for name in PEER_FEATURES],
    )


def compute_centroid_distances(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each county's peer group and its squared distance to the group's centroid.

    There are only a few centroids, so they are broadcast.
    """
    distance_sql = " + ".join(f"pow({name} - mean_{name}, 2)" for name in PEER_FEATURES)
    return clustered.join(broadcast(centroids), "cluster").selectExpr(
        *COUNTY_KEY, "peer_group", f"{distance_sql} AS squared_distance"
    )


def forecast_demand(
    rates: DataFrame, population: DataFrame, year: int = FORECAST_YEAR
) -> DataFrame:
    """Forecast each county's 65+ population and provider rate in ``year`` by log-linear trend."""
    fit = least_squares(log("pop_65p"), col("vintage") - year)
    has_min_vintages = count("*") >= MIN_VINTAGES
    forecast_column = f"pop_65p_{year}"
    growth = (
        population.filter("pop_65p > 0")
        .groupBy("county_geoid")
        .agg(
            count("*").alias("n_vintages"),
            when(has_min_vintages, exp(fit["slope"])).alias("growth_factor"),
            when(has_min_vintages, exp(fit["intercept"])).alias(forecast_column),
        )
    )
    return (
        rates.join(growth.hint("merge"), "county_geoid", "left")
        .fillna(0, ["n_vintages"])
        .select(
            *COUNTY_KEY,
            "providers_total",
            "n_vintages",
            "growth_factor",
            forecast_column,
            rate_per_population(col("providers_total"), col(forecast_column)).alias(
                f"rate_{year}"
            ),
        )
    )


def infer_zip_counties(
    unmatched_zips: DataFrame, matched_facilities: DataFrame
) -> DataFrame:
    """Predict each unmatched ZIP's county as the most common one among facilities in that ZIP."""
    predictions = (
        matched_facilities.dropna(subset=["ccn", "zip", "geoid"])
        .groupBy("zip", "state", "geoid")
        .agg(count("*").alias("votes"))
        .groupBy("zip", "state")
        .agg(
            F.sum("votes").alias("n_examples"),
            expr("min(struct(-votes, geoid)).geoid AS predicted_geoid"),
            expr("max(votes) / sum(votes) AS confidence"),
        )
    )
    return unmatched_zips.join(predictions, ["state", "zip"], "left").fillna(
        0, ["n_examples"]
    )
