"""Broadcast joins against the states table, which two-digit codes limit to 100 rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from caregap.functions.codes import extract_state_code


def filter_known_states(df: DataFrame, states: DataFrame) -> DataFrame:
    """Keep the rows whose ``state`` is in ``states``."""
    return df.join(broadcast(states.select("state")), "state", "left_semi")


def with_state(
    df: DataFrame, states: DataFrame, geoid_column: str, how: str = "inner"
) -> DataFrame:
    """Add ``state`` by joining on the state code prefix of the county GEOID in ``geoid_column``."""
    keyed = df.withColumn("state_code", extract_state_code(geoid_column))
    state_lookup = broadcast(states.select("state", "state_code"))
    return keyed.join(state_lookup, "state_code", how).select("state", *df.columns)


def with_state_code(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add the ``state_code`` for each row's ``state``, dropping rows with an unknown state."""
    return df.join(broadcast(states.select("state", "state_code")), "state")
