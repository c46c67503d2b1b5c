"""Caches persisted across runs: ZIP lookup results and parsed population vintages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from caregap.operators.columns import union_by_name
from caregap.operators.ranking import ascending, deduplicate_by_key
from caregap.plans.population import POPULATION_SCHEMA, get_vintages
from caregap.plans.study import Study
from caregap.plans.zip_sources import CACHE_SCHEMA, ZIP_KEY, newest_entries
from caregap.sources.merged_table import MergeOnReadTable
from caregap.sources.outputs import Outputs
from caregap.sources.partitioned_table import PartitionedTable

_SOURCE_TABLE = "county_population"


class ZipCache:
    """Persistent cache of ZIP lookups. Incoming entries always take precedence over cached ones."""

    def __init__(self, outputs: Outputs):
        path = outputs.folder / "cache/zip_lookups"
        self._table = MergeOnReadTable(
            outputs.spark, path, CACHE_SCHEMA, newest_entries
        )

    def read(self) -> DataFrame:
        """Return the cached entries."""
        return self._table.read()

    def behind(self, incoming_df: DataFrame) -> DataFrame:
        """Return the incoming entries, falling back to cached entries for all other ZIPs."""
        combined_df = union_by_name(
            [incoming_df.withColumn("given", lit(True)), self.read()]
        )
        return deduplicate_by_key(combined_df, ZIP_KEY, ascending("given")).drop(
            "given"
        )

    def update(self, incoming_df: DataFrame) -> None:
        """Upsert the incoming entries, one per ZIP. An interrupted update loses no data."""
        self._table.replace(self.behind(incoming_df))


class PopulationCache:
    """Cache of parsed population data. A cached vintage is never reloaded from the source."""

    def __init__(self, study: Study, outputs: Outputs):
        self._study = study
        self._table = PartitionedTable(
            outputs.spark,
            outputs.folder / "cache/population",
            POPULATION_SCHEMA,
            "vintage",
        )

    def vintage(self, vintage: int) -> DataFrame:
        """Return one vintage, loading it on a cache miss. Empty until the source provides it."""
        self._store_if_new([vintage])
        return self._table.read().filter(col("vintage") == vintage)

    def require(self) -> None:
        """Validate the source table, unless it is absent and a cached vintage can be used instead."""
        if self._study.inputs.has(_SOURCE_TABLE) or not self._table.values():
            self._study.inputs.require(_SOURCE_TABLE)

    def all_vintages(self) -> DataFrame:
        """Return all cached vintages, first loading any new ones if the source table exists."""
        self.require()
        if self._study.inputs.has(_SOURCE_TABLE):
            is_cached = col("vintage").isin(
                [int(year) for year in self._table.values()]
            )
            self._store_if_new(
                get_vintages(self._study.inputs[_SOURCE_TABLE].filter(~is_cached))
            )
        return self._table.read()

    def _store_if_new(self, vintages: Iterable[int]) -> None:
        if new_vintages := [
            vintage for vintage in vintages if not self._table.has(vintage)
        ]:
            self._table.store(self._study.population, new_vintages)
