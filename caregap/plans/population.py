"""Conform population extracts in either column layout to a single numeric schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit, when

from caregap.functions.codes import extract_state_code
from caregap.functions.numbers import parse_number
from caregap.sources.tables import POPULATION_LAYOUTS

UNKNOWN_LAYOUT = "unknown"

POPULATION_SCHEMA = (
    "county_geoid string, vintage int, layout string, total_pop double, pop_65p double"
)


def conform_population(population: DataFrame) -> DataFrame:
    """Return one row per county and vintage with numeric ``total_pop`` and ``pop_65p``.

    The layout is detected once per extract (one state and vintage) as the first whose two columns
    each have at least one non-null value in the extract. Values are never mixed across layouts.
    """

    def parse_population(index: int) -> Column:
        candidates = [
            when(col("layout") == layout, col(columns[index]))
            for layout, columns in POPULATION_LAYOUTS.items()
        ]
        return parse_number(coalesce(*candidates))

    extract_key = ["state_code", "vintage"]
    rows = population.withColumn("state_code", extract_state_code("geoid"))
    layout_checks = [
        when((count(total_column) > 0) & (count(pop_65p_column) > 0), layout)
        for layout, (total_column, pop_65p_column) in POPULATION_LAYOUTS.items()
    ]
    layouts = rows.groupBy(*extract_key).agg(
        coalesce(*layout_checks, lit(UNKNOWN_LAYOUT)).alias("layout")
    )
    # Broadcast the layouts, which have only one row per state and vintage.
    return (
        rows.join(broadcast(layouts), extract_key)
        .select(
            col("geoid").alias("county_geoid"),
            "vintage",
            "layout",
            parse_population(0).alias("total_pop"),
            parse_population(1).alias("pop_65p"),
        )
        .distinct()
    )


def get_vintages(population: DataFrame) -> set[int]:
    """Return the distinct vintage years in a population table."""
    return {row.vintage for row in population.select("vintage").distinct().collect()}


def profile_extracts(conformed: DataFrame) -> DataFrame:
    """Report each extract's layout and its counts of counties with missing or invalid values."""
    state_code = extract_state_code("county_geoid").alias("state_code")
    return conformed.groupBy(state_code, "vintage", "layout").agg(
        count("*").alias("n_counties"),
        expr("count_if(total_pop IS NULL OR pop_65p IS NULL) AS n_missing"),
        expr("count_if(least(total_pop, pop_65p) <= 0) AS n_not_positive"),
        expr("count_if(pop_65p > total_pop AND total_pop > 0) AS n_older_than_total"),
    )


def find_unknown_layout_extracts(conformed: DataFrame) -> DataFrame:
    """Return the extracts with an unrecognized layout, whose counties have null populations."""
    return profile_extracts(conformed).filter(col("layout") == UNKNOWN_LAYOUT)
