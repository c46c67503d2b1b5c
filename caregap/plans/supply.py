"""Provider counts per county, and rates per 10,000 residents aged 65 or over."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from caregap.errors import InputError
from caregap.functions.codes import pad_code
from caregap.functions.numbers import parse_number, rate_per_population
from caregap.operators.columns import find_first_match, require_columns, union_by_name
from caregap.plans.ingest import with_registry
from caregap.plans.states import with_state
from caregap.registries import AGENCIES, FACILITIES, REGISTRIES

COUNTY_KEY = ["state", "county_geoid"]

RATE = "providers_per_10k_65p"

# Maps each provider count column to the rate column derived from it.
RATE_COLUMN_BY_COUNT = {
    "providers_total": RATE,
    "hha_n": "hha_per_10k_65p",
    "snf_n": "snf_per_10k_65p",
}

_COUNTS = ["hha_n", "snf_n", "providers_total"]

_DIRECTORY_COLUMNS = (
    "registry",
    "state",
    "ccn",
    "provider_name",
    "address",
    "city",
    "zip",
    "phone",
    "county_name",
    "county_geoid",
    "match_method",
)


def union_providers(agencies: DataFrame, facilities: DataFrame) -> DataFrame:
    """Union both county-matched registries, with ``registry`` and a common ``county_geoid``."""
    require_columns(agencies, ["county_geoid"], "The table of placed agencies")
    geoid_col = find_first_match(("county_geoid", "geoid"), facilities.columns)
    if geoid_col is None:
        raise InputError(
            "The table of placed facilities has neither county_geoid nor geoid"
        )
    renamed_facilities = facilities.withColumnRenamed(geoid_col, "county_geoid")
    return union_by_name(
        [
            with_registry(agencies, AGENCIES),
            with_registry(renamed_facilities, FACILITIES),
        ]
    )


def build_provider_directory(providers: DataFrame) -> DataFrame:
    """Select the provider columns intended for external consumers."""
    return providers.select(*_DIRECTORY_COLUMNS)


def tally(providers: DataFrame, *group_cols: str) -> DataFrame:
    """Count providers by state and ``group_cols`` into a ``weight`` column."""
    return providers.groupBy("state", *group_cols).agg(count("ccn").alias("weight"))


def count_providers(
    providers: DataFrame,
    group_cols: Sequence[str] = (),
    weight_expr: str = "nvl2(ccn, 1, 0)",
) -> DataFrame:
    """Count each registry's providers per county. The input must already be deduplicated.

    ``weight_expr`` is a SQL expression for the number of providers that a row represents. By
    default that is one; a row with a null key puts its county in the output but is not counted.
    """
    count_exprs = [
        expr(
            f"sum(if(registry = '{registry.code}', {weight_expr}, 0)) AS {registry.code}_n"
        )
        for registry in REGISTRIES
    ]
    return (
        providers.filter("county_geoid != ''")
        .groupBy(*group_cols, *COUNTY_KEY)
        .agg(*count_exprs, expr(f"sum({weight_expr}) AS providers_total"))
    )


def build_county_list(county_codes: DataFrame, states: DataFrame) -> DataFrame:
    """Return the distinct counties of the given states, including those without providers."""
    counties = county_codes.selectExpr(
        "concat(state_code, county_code) AS county_geoid", "county AS county_name"
    )
    return with_state(counties.distinct(), states, "county_geoid")


def compute_county_rates(
    counties: DataFrame,
    population: DataFrame,
    supply: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Join every county to one vintage's population and its provider counts, and compute rates.

    Missing counts are filled with zero. A missing population stays null and yields null rates.
    """
    require_columns(supply, [*COUNTY_KEY, *_COUNTS], "The supply table")
    county_population = population.select("county_geoid", "total_pop", "pop_65p")
    pop_65p = col("pop_65p")
    # Each side has about one row per county, so a broadcast would use a lot of memory for little gain.
    return (
        counties.join(county_population.hint("merge"), "county_geoid", "left")
        .join(supply.hint("merge"), ["county_geoid", "state", *group_cols], "left")
        .select(
            *group_cols, *COUNTY_KEY, "county_name", "total_pop", "pop_65p", *_COUNTS
        )
        .fillna(0, _COUNTS)
        .withColumns(
            {
                rate: rate_per_population(col(n), pop_65p)
                for n, rate in RATE_COLUMN_BY_COUNT.items()
            }
        )
    )


def conform_rates(rates: DataFrame, code_width: int) -> DataFrame:
    """Restore the :func:`compute_county_rates` schema after a round trip through other tools.

    Pads the county codes and casts the numeric columns, parsing any that arrive as strings.
    """
    required_cols = [*COUNTY_KEY, "total_pop", "pop_65p", "providers_total", RATE]
    require_columns(rates, required_cols, "The table of rates")
    target_types = dict.fromkeys(
        ["total_pop", "pop_65p", *RATE_COLUMN_BY_COUNT.values()], "double"
    )
    target_types |= dict.fromkeys(_COUNTS, "bigint")
    casts = {
        name: (parse_number(name) if dtype == "string" else col(name)).try_cast(
            target_types[name]
        )
        for name, dtype in rates.dtypes
        if target_types.get(name, dtype) != dtype
    }
    padded_geoid = pad_code(col("county_geoid").cast("string"), code_width)
    return rates.withColumns({"county_geoid": padded_geoid, **casts})
