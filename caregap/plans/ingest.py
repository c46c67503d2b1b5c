"""Cleaning and deduplication of raw registry feeds into one row per provider."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from caregap.functions.codes import alphanumeric_key
from caregap.functions.text import tidy_place_name
from caregap.operators.ranking import ascending, deduplicate_by_key
from caregap.plans.states import filter_known_states
from caregap.registries import PROVIDER_KEY, Registry


def clean_fields(
    feed: DataFrame, registry: Registry, keep_key_letters: bool = False
) -> DataFrame:
    """Replace each registry field with its cleaned value. Other columns pass through."""
    cleaned_cols = {field.name: field.clean(field.name) for field in registry.fields}
    if keep_key_letters:
        cleaned_cols["ccn"] = alphanumeric_key("ccn")
    return feed.withColumns(cleaned_cols)


def clean_feed(
    feed: DataFrame,
    registry: Registry,
    states: DataFrame,
    keep_key_letters: bool = False,
) -> DataFrame:
    """Clean the feed and filter to ``states``, keeping duplicates. Supports streaming input."""
    return filter_known_states(clean_fields(feed, registry, keep_key_letters), states)


def dedup_order(registry: Registry) -> list[Column]:
    """Return the sort order that makes deduplication deterministic regardless of arrival order."""
    return ascending(*[field.name for field in registry.details])


def deduplicate_providers(
    cleaned: DataFrame, registry: Registry, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per provider and ``extra_keys`` value, chosen by :func:`dedup_order`.

    Rows with a null key collapse into one provider per state. They still appear in reports but
    do not count toward supply.
    """
    df = cleaned.select(*extra_keys, *registry.columns)
    return deduplicate_by_key(df, [*extra_keys, *PROVIDER_KEY], dedup_order(registry))


def with_county_name(facilities: DataFrame) -> DataFrame:
    """Add ``county_name``, the normalized form of ``county_raw``."""
    return facilities.withColumn("county_name", tidy_place_name("county_raw"))


def with_registry(df: DataFrame, registry: Registry) -> DataFrame:
    """Prepend a ``registry`` code column so the rows can be unioned with the other registry."""
    return df.select(lit(registry.code).alias("registry"), "*")


def filter_by_registry(df: DataFrame, registry: Registry) -> DataFrame:
    """Filter to one registry and drop the ``registry`` column; the inverse of :func:`with_registry`."""
    return df.filter(col("registry") == registry.code).drop("registry")
