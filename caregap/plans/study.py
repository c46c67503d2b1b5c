"""The DataFrame pipeline from the input tables to the county tiers."""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caregap.operators.columns import create_empty_df, union_by_name
from caregap.operators.joins import SaltedKey, hint_shuffle_if_large
from caregap.plans import (
    access,
    ingest,
    names,
    population,
    postal,
    supply,
    tiers,
    zip_sources,
)
from caregap.registries import AGENCIES, FACILITIES, REGISTRIES, Registry
from caregap.session import (
    run_concurrently,
    map_concurrently,
    materialize,
    limit_task_size,
)
from caregap.settings import Settings
from caregap.sources.inputs import Inputs

NAME_INPUTS = ("state_codes", "county_shapes", "county_aliases")
ZIP_INPUTS = ("state_codes", "zcta_overlaps", "zip_lookup_cache", "zip_overrides")
ZIP_SOURCES = (*ZIP_INPUTS, "zip_lookup_responses")
COUNTY_INPUTS = ("state_codes", "county_codes", "county_population")
FEEDS = tuple(registry.feed for registry in REGISTRIES)


class Study:
    """The intermediate tables of the analysis, each built lazily from the inputs on first access.

    A study publishes no outputs and reads only the inputs that the requested table needs. Use it
    for ad hoc queries, and :class:`caregap.Run` to publish results. Assigning to a table, such
    as ``study.supply``, overrides it for every downstream table built afterwards.
    """

    def __init__(self, inputs: Inputs, settings: Settings | None = None):
        self.inputs = inputs
        self.settings = settings or Settings()

    @classmethod
    def of(cls, spark: SparkSession, input_folder: str) -> "Study":
        """Create a study of all states with the default settings."""
        return cls(Inputs(spark, input_folder))

    def store(self, *table_names: str) -> None:
        """Materialize the named tables so that downstream tables built later reuse them."""

        def materialize_table(table_name: str) -> None:
            setattr(self, table_name, materialize(getattr(self, table_name)))

        map_concurrently(self.inputs.spark, materialize_table, table_names)

    def sorting_counties(
        self, analysis: Callable[..., DataFrame], *args: object
    ) -> DataFrame:
        """Run an analysis that sorts counties, materializing it in small tasks for large inputs."""
        if self.inputs.are_small(*COUNTY_INPUTS):
            return analysis(*args)
        with self._small_tasks(*COUNTY_INPUTS):
            return materialize(analysis(*args))

    @cached_property
    def _is_small(self) -> bool:
        return self.inputs.are_small(*ZIP_SOURCES)

    def _staged(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result unless all ZIP lookups are small.

        The driver holds a plan's broadcasts until its last stage ends, and a new copy of the plan
        for every shuffle in it. A large study therefore runs as several short plans.
        """
        return df if self._is_small else self._stored(df, *FEEDS, *ZIP_SOURCES)

    def _stored(self, df: DataFrame, *input_names: str) -> DataFrame:
        """Materialize ``df``, keeping task size bounded as the named input tables grow."""
        with self._small_tasks(*input_names):
            return materialize(df)

    def _small_tasks(self, *input_names: str) -> AbstractContextManager[None]:
        return limit_task_size(self.inputs.spark, self.inputs.size(*input_names))

    def _staged_lookup(self, lookup: DataFrame) -> DataFrame:
        return lookup if self._is_small else hint_shuffle_if_large(self._staged(lookup))

    @property
    def states(self) -> DataFrame:
        """The states included in the study."""
        return self.inputs["state_codes"]

    @property
    def shapes(self) -> DataFrame:
        """The county boundaries."""
        return self.inputs["county_shapes"]

    @cached_property
    def borders(self) -> DataFrame:
        """The pairs of adjacent counties, materialized unless the boundary table is small."""
        pairs = access.build_county_adjacency(self.shapes)
        source = "county_shapes"
        return pairs if self.inputs.are_small(source) else self._stored(pairs, source)

    def clean(self, feed: DataFrame, registry: Registry) -> DataFrame:
        """Clean the given registry rows and filter them to the study's states."""
        return ingest.clean_feed(
            feed, registry, self.states, self.settings.keep_key_letters
        )

    def cleaned(self, registry: Registry) -> DataFrame:
        """Return all cleaned rows of one registry, before deduplication."""
        return self.clean(self.inputs[registry.feed], registry)

    @cached_property
    def cleaned_rows(self) -> DataFrame:
        """All cleaned rows of both registries, before deduplication."""
        self.inputs.require("state_codes", *FEEDS)
        return union_by_name(
            ingest.with_registry(self.cleaned(registry), registry)
            for registry in REGISTRIES
        )

    @cached_property
    def facilities(self) -> DataFrame:
        """One cleaned row per nursing facility."""
        deduplicated = ingest.deduplicate_providers(
            self.cleaned(FACILITIES), FACILITIES
        )
        return ingest.with_county_name(deduplicated)

    @cached_property
    def agencies(self) -> DataFrame:
        """One cleaned row per home health agency."""
        return ingest.deduplicate_providers(self.cleaned(AGENCIES), AGENCIES)

    @cached_property
    def crosswalk(self) -> DataFrame:
        """The code and names of each county with a boundary."""
        return names.build_name_crosswalk(self.shapes, self.states)

    @cached_property
    def aliases(self) -> DataFrame:
        """The normalized county name aliases, with one target name per alias."""
        return names.normalize_aliases(self.inputs["county_aliases"])

    @cached_property
    def name_lookup(self) -> DataFrame:
        """The lookup table from each known county name or alias to its county."""
        return names.name_lookup(self.crosswalk, self.aliases)

    @cached_property
    def placed_facilities(self) -> DataFrame:
        """The facilities with their matched county."""
        self.inputs.require(FACILITIES.feed, *NAME_INPUTS)
        return self._place_by_name(self.facilities)

    @cached_property
    def facility_counties(self) -> DataFrame:
        """A cheaper version of :attr:`placed_facilities` without city, ZIP and coordinates."""
        self.inputs.require(FACILITIES.feed, *NAME_INPUTS)
        deduplicated = ingest.deduplicate_providers(
            self.cleaned(FACILITIES), FACILITIES.for_placement()
        )
        return self._place_by_name(deduplicated)

    def _place_by_name(self, facilities: DataFrame) -> DataFrame:
        if self.inputs.are_small(*NAME_INPUTS):
            return names.resolve_names(facilities.drop("county_name"), self.name_lookup)
        return names.place_by_name(materialize(facilities), self.name_lookup)

    @cached_property
    def overlaps(self) -> DataFrame:
        """The overlap area of each ZIP Code Tabulation Area (ZCTA) with each county."""
        return zip_sources.filter_state_overlaps(
            self.inputs["zcta_overlaps"], self.states
        )

    @cached_property
    def dominant_overlaps(self) -> DataFrame:
        """The county with the largest share of each ZCTA's land area."""
        return zip_sources.select_dominant_counties(self.overlaps)

    @cached_property
    def cached_zips(self) -> DataFrame:
        """The normalized entries of the input ZIP cache."""
        return zip_sources.normalize_cache(self.inputs["zip_lookup_cache"])

    @cached_property
    def candidates(self) -> DataFrame:
        """The candidate counties that the lookup service returned for each ZIP."""
        return zip_sources.parse_lookup_candidates(
            self.inputs["zip_lookup_responses"], self.states
        )

    @cached_property
    def fresh_zips(self) -> DataFrame:
        """The lookup service's best candidate per ZIP, as cache entries; empty when offline."""
        if self.settings.offline:
            return create_empty_df(self.inputs.spark, zip_sources.CACHE_SCHEMA)
        return zip_sources.to_cache_entries(
            zip_sources.select_best_candidates(self.candidates)
        )

    @cached_property
    def known_zips(self) -> DataFrame:
        """The ZIPs that resolve without calling the lookup service."""
        return postal.known_zips(self.dominant_overlaps, self.cached_zips)

    @cached_property
    def zip_lookup(self) -> DataFrame:
        """The lookup table from each known ZIP to its county."""
        return postal.zip_lookup(
            self.dominant_overlaps, self.cached_zips, self.fresh_zips
        )

    @cached_property
    def crowded_zips(self) -> SaltedKey:
        """The salted join key for skewed ZIPs, computed from two columns of the feed.

        When the lookups are broadcast, agencies are not shuffled by ZIP, so the count is skipped.
        """
        if self._is_small:
            return postal.UNSALTED_ZIP_KEY
        return self._count_crowded(self.cleaned(AGENCIES))

    def _count_crowded(self, agencies: DataFrame) -> SaltedKey:
        with self._small_tasks(*FEEDS, *ZIP_SOURCES):
            return postal.crowded_zips(agencies)

    @cached_property
    def _rules(self) -> DataFrame:
        rules = self.inputs["zip_overrides"]
        return (
            rules
            if self.inputs.are_small("zip_overrides")
            else hint_shuffle_if_large(rules)
        )

    @cached_property
    def corrected_agencies(self) -> DataFrame:
        """The agencies with the manual ZIP overrides applied."""
        agencies = self._staged(self.agencies)
        return self.correct(agencies, self.crowded_zips, stored=not self._is_small)

    @cached_property
    def placed_agencies(self) -> DataFrame:
        """The agencies with their matched county and the source of the match."""
        self.inputs.require(AGENCIES.feed, *ZIP_INPUTS)
        return postal.place_by_zip(
            self.corrected_agencies, self.zip_lookup, self.crowded_zips
        )

    def correct(
        self, agencies: DataFrame, salted_key: SaltedKey, stored: bool = False
    ) -> DataFrame:
        """Apply the manual ZIP overrides to the given cleaned agencies.

        If the agencies are materialized (``stored``), rules are matched eagerly, in small tasks.
        """
        as_patterns = self.settings.override_patterns
        with self._small_tasks(*FEEDS, *ZIP_SOURCES) if stored else nullcontext():
            return postal.apply_zip_overrides(
                agencies, self._rules, salted_key, stored, as_patterns
            )

    def place_agencies(self, agencies: DataFrame) -> DataFrame:
        """Apply ZIP overrides to cleaned, materialized agencies and match them to counties."""
        salted_key = postal.crowded_zips(agencies)
        return postal.place_by_zip(
            self.correct(agencies, salted_key), self.zip_lookup, salted_key
        )

    def place(self, agencies: DataFrame, facilities: DataFrame) -> DataFrame:
        """Match cleaned, materialized agencies and facilities to counties, and union them."""
        return supply.union_providers(
            self.place_agencies(agencies),
            names.place_by_name(facilities, self.name_lookup),
        )

    def supply_of(
        self, agency_rows: DataFrame, facility_rows: DataFrame, *group_cols: str
    ) -> DataFrame:
        """Count the providers in the given cleaned rows by county and ``group_cols``.

        Providers are pre-aggregated by ZIP or county name and only the counts are matched to
        counties, so a skewed ZIP is a single row by the time it is joined.
        """
        agencies = ingest.deduplicate_providers(
            agency_rows, AGENCIES.for_placement(), group_cols
        )
        facilities = ingest.deduplicate_providers(
            facility_rows, FACILITIES.for_placement(), group_cols
        )
        zip_counts, zip_lookup, name_counts, name_lookup = run_concurrently(
            self.inputs.spark,
            lambda: self._tally_by_zip(agencies, *group_cols),
            lambda: self._staged_lookup(self.zip_lookup),
            lambda: self._staged(supply.tally(facilities, *group_cols, "county_raw")),
            lambda: self._staged_lookup(self.name_lookup),
        )
        partial_counts = supply.union_providers(
            postal.place_by_zip(zip_counts, zip_lookup),
            names.resolve_names(name_counts, name_lookup),
        )
        return self._staged(
            supply.count_providers(partial_counts, group_cols, "weight")
        )

    def _tally_by_zip(self, agencies: DataFrame, *group_cols: str) -> DataFrame:
        agencies = self._staged(agencies)
        salted_key = (
            postal.UNSALTED_ZIP_KEY if self._is_small else self._count_crowded(agencies)
        )
        corrected = self.correct(agencies, salted_key, stored=not self._is_small)
        return self._staged(supply.tally(corrected, *group_cols, "zip5"))

    @cached_property
    def providers(self) -> DataFrame:
        """The providers of both registries with their matched county."""
        self.inputs.require(*FEEDS, *NAME_INPUTS, *ZIP_INPUTS)
        return supply.union_providers(self.placed_agencies, self.placed_facilities)

    @cached_property
    def supply(self) -> DataFrame:
        """Provider counts per county, omitting counties without providers."""
        self.inputs.require(*FEEDS, *NAME_INPUTS, *ZIP_INPUTS)
        return self.supply_of(self.cleaned(AGENCIES), self.cleaned(FACILITIES))

    @cached_property
    def counties(self) -> DataFrame:
        """All listed counties in the study's states."""
        return supply.build_county_list(self.inputs["county_codes"], self.states)

    @cached_property
    def population(self) -> DataFrame:
        """The population per county, for all vintages."""
        return population.conform_population(self.inputs["county_population"])

    def population_in(self, vintage: int) -> DataFrame:
        """Return the population per county for one vintage."""
        return self.population.filter(col("vintage") == vintage)

    @cached_property
    def rates(self) -> DataFrame:
        """Every county with its population, provider counts and rates."""
        self.inputs.require(*FEEDS, *NAME_INPUTS, *ZIP_INPUTS, *COUNTY_INPUTS)
        vintage_population = self.population_in(self.settings.vintage)
        return supply.compute_county_rates(
            self.counties, vintage_population, self.supply
        )

    @cached_property
    def stored_rates(self) -> DataFrame:
        """:attr:`rates`, materialized so that reusing it does not rescan the feeds."""
        return self._stored(self.rates, *COUNTY_INPUTS)

    @cached_property
    def cuts(self) -> DataFrame:
        """Each state's quartile cut points."""
        return tiers.compute_quartile_cuts(self.stored_rates, self.settings.min_pop_65p)

    @cached_property
    def metrics(self) -> DataFrame:
        """Every county with its quartile and tier."""
        return tiers.assign_tiers(
            self.stored_rates, self.cuts, self.settings.min_pop_65p
        )

    @cached_property
    def stored_metrics(self) -> DataFrame:
        """:attr:`metrics`, materialized for analyses that read it several times."""
        return materialize(self.metrics)
