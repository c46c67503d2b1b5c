"""Match facilities to counties by county name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caregap.functions.text import place_key
from caregap.operators.columns import union_by_name
from caregap.operators.joins import SaltedKey, lookup_join
from caregap.operators.ranking import ascending, deduplicate_by_key
from caregap.plans.states import with_state


def build_name_crosswalk(shapes: DataFrame, states: DataFrame) -> DataFrame:
    """Return each boundary's state, GEOID, official name and normalized name join key."""
    county_names = shapes.select(
        "geoid",
        col("name").alias("county_name_official"),
        place_key("name").alias("county_name"),
    )
    return with_state(county_names, states, "geoid", "left")


def normalize_aliases(aliases: DataFrame) -> DataFrame:
    """Normalize both alias names to join keys and keep one target per state and spelling."""
    normalized = aliases.select(
        "state",
        place_key("from_name").alias("from_name"),
        place_key("to_name").alias("to_name"),
    )
    return deduplicate_by_key(
        normalized.dropna(), ["state", "from_name"], ascending("to_name")
    )


def name_lookup(crosswalk: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each state and ``spelling`` to a county, preferring a single-hop alias to a direct match.

    Merging the aliases into the crosswalk means the facilities need only one join.
    """
    name_key = ["state", "county_name"]
    counties = deduplicate_by_key(
        crosswalk.dropna(subset=name_key), name_key, ascending("geoid")
    )
    aliased = aliases.selectExpr(
        "state", "from_name AS spelling", "to_name AS county_name", "1 AS precedence"
    )
    direct = counties.selectExpr("*", "county_name AS spelling", "2 AS precedence")
    candidates = union_by_name([lookup_join(aliased, counties, name_key), direct])
    return deduplicate_by_key(
        candidates, ["state", "spelling"], ascending("precedence")
    ).drop("precedence")


def place_by_name(facilities: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add each facility's ``geoid``. Unmatched rows are kept, with the name that was looked up.

    Each distinct name is normalized and resolved once, then joined back with salting for skewed
    names. ``facilities`` is scanned more than once, so it should be materialized.
    """
    join_key = ["state", "county_raw"]
    resolved = resolve_names(facilities.select(*join_key).distinct(), lookup)
    rows = facilities.drop("county_name")
    joined = SaltedKey.count(rows, join_key).join(rows, resolved, rows.columns)
    return joined.select(*rows.columns, *resolved.columns[len(join_key) :])


def resolve_names(raw_names: DataFrame, lookup: DataFrame) -> DataFrame:
    """Unsalted variant of :func:`place_by_name`, for a small lookup or few rows per name."""
    normalized = raw_names.withColumn("spelling", place_key("county_raw"))
    return lookup_join(normalized, lookup, ["state", "spelling"]).selectExpr(
        *raw_names.columns,
        "coalesce(county_name, spelling) AS county_name",
        "geoid",
        "county_name_official",
    )
