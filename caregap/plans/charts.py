"""Chart data tables, which can be rendered with any plotting tool."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    lit,
    printf,
    when,
)

from caregap.functions.numbers import is_finite, format_percent, snap_to_zero
from caregap.operators.columns import union_by_name
from caregap.operators.quantiles import Quantile, exact_quantiles
from caregap.operators.ranking import ascending, descending, top_n_per_group
from caregap.operators.regression import least_squares
from caregap.plans.postal import MATCH_METHODS
from caregap.plans.supply import RATE
from caregap.plans.tiers import NOT_RANKED, map_tier_to_value, with_cuts

MAX_GAP_BARS = 15

# Scatter chart legend labels and colors, by tier.
POINT_GROUPS = (
    "Zero providers (eligible)",
    "Low density (Q1)",
    "Higher capacity (Q2–Q4)",
    "Not ranked",
)
POINT_COLORS = ("#C65D57", "#E3A84A", "#5B7DAA", "#BDBDBD")

# Published text for chart captions, notes and bar labels.
TREND_CAPTION = "Eligible counties trend: slope = %.2f providers per 10k 65+ per +1.0 in aging share; R² = %.3f"
MAP_NOTE = (
    "Agencies and nursing facilities count alike. Ranked from %s older residents."
)
SCATTER_NOTE = (
    "The top twentieth of rates, above %s, is left out. Gray: under %s older residents."
)
ELIGIBILITY_NOTE = "%d of the ranked counties have no provider at all."
ELIGIBLE_LABEL = "Eligible (ranked)"
INELIGIBLE_LABEL = "Not eligible / not ranked"

# Per figure: (title with a state placeholder, x-axis title, y-axis title, caveat).
FIGURE_LABELS = {
    "tier_map": (
        "Where %s has few long-term-care providers for its older residents",
        None,
        None,
        "Counts show that providers are present, not their beds, their use or how far they reach.",
    ),
    "scatter": (
        "Provider density against aging in the counties of %s",
        "Share of residents aged 65+",
        "Providers per 10,000 residents aged 65+",
        None,
    ),
    "eligibility": (
        "Counties of %s that are large enough to rank",
        "Counties",
        None,
        None,
    ),
    "zero_provider": (
        "Largest counties of %s with no provider",
        "Residents aged 65+",
        None,
        None,
    ),
    "match_method": (
        "How the agencies of %s were placed in counties",
        "Method",
        "Records",
        None,
    ),
}

_EPSILON = 1e-9


def _filter_plottable(metrics: DataFrame) -> DataFrame:
    return metrics.filter(is_finite("aging_share") & is_finite(RATE))


def compute_scatter_limits(metrics: DataFrame) -> DataFrame:
    """Compute per-state axis limits, excluding outliers that would distort the scale."""
    share, rate = col("aging_share"), col(RATE)
    quantiles = {
        "share_p02": Quantile(share, 0.02),
        "share_p98": Quantile(share, 0.98),
        "rate_p95": Quantile(rate, 0.95),
    }
    return exact_quantiles(_filter_plottable(metrics), ["state"], quantiles).selectExpr(
        "state",
        "greatest(0, share_p02) AS x_low",
        "least(1, share_p98) AS x_high",
        "0D AS y_low",
        "rate_p95 AS y_high",
    )


def build_scatter_points(metrics: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the counties within their state's axis limits. Outliers are dropped, not clamped."""
    return (
        with_cuts(_filter_plottable(metrics), limits)
        .filter(
            f"aging_share BETWEEN x_low AND x_high AND {RATE} BETWEEN y_low AND y_high"
        )
        .select(
            "state",
            "county_geoid",
            "aging_share",
            RATE,
            "tier",
            map_tier_to_value(POINT_GROUPS).alias("point_group"),
            map_tier_to_value(POINT_COLORS).alias("color"),
        )
    )


def fit_trend_lines(points: DataFrame) -> DataFrame:
    """Fit a least-squares line to each state's ranked counties, with endpoints and a caption."""
    fit = least_squares(col(RATE), col("aging_share"))
    x_min = F.min("aging_share")
    x_max = F.max("aging_share")
    aggs = {
        **fit,
        "x_min": x_min,
        "x_max": x_max,
        "y_at_min": fit["intercept"] + fit["slope"] * x_min,
        "y_at_max": fit["intercept"] + fit["slope"] * x_max,
    }
    lines = (
        points.filter(col("tier") != NOT_RANKED)
        .groupBy("state")
        .agg(
            count("*").alias("n_points"),
            *[expr.alias(name) for name, expr in aggs.items()],
        )
        .withColumns({name: snap_to_zero(col(name), _EPSILON) for name in aggs})
    )
    caption = when(isnotnull("r2"), format_string(TREND_CAPTION, "slope", "r2"))
    return lines.withColumn("caption", caption)


def chart_notes(metrics: DataFrame, limits: DataFrame, min_pop_65p: int) -> DataFrame:
    """Build the explanatory notes for each state's charts."""
    min_pop_label, max_rate_label = lit(f"{min_pop_65p:,}"), F.expr(
        "format_number(y_high, '0.#')"
    )
    notes = {
        "tier_map": format_string(MAP_NOTE, min_pop_label),
        "scatter": when(
            max_rate_label.isNotNull(),
            format_string(SCATTER_NOTE, max_rate_label, min_pop_label),
        ),
        "eligibility": format_string(ELIGIBILITY_NOTE, "without_providers"),
    }
    return (
        metrics.groupBy("state")
        .agg(count_if("zero_provider_eligible").alias("without_providers"))
        .join(limits, "state", "left")
        .withColumns(notes)
        .unpivot("state", list(notes), "chart", "note")
        .dropna()
    )


def figure_labels(
    figures: DataFrame, limits: DataFrame, states: DataFrame
) -> DataFrame:
    """Build the titles, caveat and percent labels for each ``state`` and ``figure`` in ``figures``."""

    def get_label(index: int) -> Column:
        texts = {
            name: lit(labels[index]).cast("string")
            for name, labels in FIGURE_LABELS.items()
        }
        return coalesce(
            *[when(col("figure") == name, text) for name, text in texts.items()]
        )

    def format_axis_limit(name: str) -> Column:
        return when(col("figure") == "scatter", format_percent(name)).alias(
            f"{name}_label"
        )

    return (
        figures.distinct()
        .join(broadcast(states), "state")
        .join(limits, "state", "left")
        .select(
            "state",
            "figure",
            printf(get_label(0), coalesce("state_name", "state")).alias("title"),
            get_label(1).alias("x_title"),
            get_label(2).alias("y_title"),
            get_label(3).alias("caveat"),
            format_axis_limit("x_low"),
            format_axis_limit("x_high"),
        )
    )


def list_available_figures(
    metrics: DataFrame, shapes: DataFrame, limits: DataFrame, agencies: DataFrame
) -> DataFrame:
    """Return a ``state`` and ``figure`` row for each record in a figure, without deduplicating."""
    # Avoid a broadcast: both sides have one row per county, even if they are small on disk.
    shape_geoids = shapes.selectExpr("geoid AS county_geoid").hint("merge")
    figure_data = {
        "tier_map": metrics.join(shape_geoids, "county_geoid"),
        "scatter": build_scatter_points(metrics, limits),
        "eligibility": metrics,
        "zero_provider": metrics.filter("zero_provider_eligible"),
        "match_method": agencies,
    }
    return union_by_name(
        df.select("state", lit(name).alias("figure"))
        for name, df in figure_data.items()
    )


def build_eligibility_bars(tier_counts: DataFrame) -> DataFrame:
    """Build two bars per state: ranked and unranked county counts."""
    bars = tier_counts.selectExpr(
        "state",
        f"""stack(2,
            1, '{ELIGIBLE_LABEL}', counties_eligible,
            2, '{INELIGIBLE_LABEL}', counties_total - counties_eligible
        ) AS (position, label, n)""",
    )
    return _to_bar_schema(bars, "eligibility", "label", "n")


def build_largest_gap_bars(
    zero_supply: DataFrame, limit: int = MAX_GAP_BARS
) -> DataFrame:
    """Build bars for each state's top zero-provider counties by 65+ population."""
    order = descending("pop_65p") + ascending("county_name", "county_geoid")
    largest = top_n_per_group(zero_supply.drop("position"), ["state"], order, limit)
    return _to_bar_schema(
        largest, "zero_provider", "county_name", "pop_65p", "county_geoid"
    )


def build_match_method_bars(match_methods: DataFrame) -> DataFrame:
    """Build one bar per state and agency-to-county match method."""
    ordered = top_n_per_group(
        match_methods, ["state"], ascending("match_method"), len(MATCH_METHODS)
    )
    return _to_bar_schema(ordered, "match_method", "match_method", "n")


def _to_bar_schema(
    df: DataFrame, chart: str, label_col: str, value_col: str, geoid_col: str = "NULL"
) -> DataFrame:
    return df.selectExpr(
        "state",
        f"'{chart}' AS chart",
        "position",
        f"{label_col} AS label",
        f"string({geoid_col}) AS county_geoid",
        f"double({value_col}) AS value",
    )
