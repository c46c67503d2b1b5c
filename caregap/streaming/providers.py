"""Streaming jobs for registry data: agency ingestion, file uploads and county supply counts."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from caregap.functions.dates import to_utc_date
from caregap.operators.columns import union_by_name, sum_by, string_columns_ddl
from caregap.operators.joins import hint_shuffle_if_large
from caregap.operators.ranking import ascending, deduplicate_by_key
from caregap.plans import ingest, supply, uploads
from caregap.registries import (
    AGENCIES,
    FACILITIES,
    LISTING_DETAILS,
    LISTING_KEY,
    REGISTRIES,
)
from caregap.sources.appended_table import AppendOnlyTable
from caregap.sources.merged_table import MergeOnReadTable, prefilter_by_keys
from caregap.sources.tables import TABLES
from caregap.streaming.job import StreamJob


class AgencyIngest(StreamJob):
    """Upserts one cleaned row per agency. A new row replaces the current one only if it sorts first."""

    @cached_property
    def agencies(self) -> MergeOnReadTable:
        """The cleaned, deduplicated agency table."""
        return self.table(
            "agencies",
            string_columns_ddl(AGENCIES.columns),
            lambda df: ingest.deduplicate_providers(df, AGENCIES),
        )

    def source(self) -> DataFrame:
        return self.clean(self.stream(AGENCIES.feed), AGENCIES)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.agencies.merge(batch, batch_id)

    def result(self) -> DataFrame:
        return self.agencies.read()


class UploadLoader(StreamJob):
    """Loads each valid uploaded file once and quarantines the rest. The result is the load log."""

    @cached_property
    def records(self) -> AppendOnlyTable:
        """The conformed records from all valid files."""
        fields_ddl = string_columns_ddl(["registry", *uploads.RECORD_FIELDS])
        schema = f"file_id bigint, record_no bigint, {fields_ddl}"
        return AppendOnlyTable(self.spark, f"{self.folder}/records", schema)

    @cached_property
    def rejected(self) -> AppendOnlyTable:
        """The rejected files, stored in full with their validation status."""
        schema = f"{TABLES['registry_files'].schema}, status string"
        return AppendOnlyTable(self.spark, f"{self.folder}/rejected", schema)

    @cached_property
    def log(self) -> MergeOnReadTable:
        """Counts of files and loaded records by registry, day and status."""
        return self.table(
            "log",
            "registry string, received_on date, status string, n_files bigint, n_records bigint",
            lambda df: sum_by(df, ["registry", "received_on", "status"]),
        )

    def source(self) -> DataFrame:
        return uploads.validate_files(self.stream("registry_files"))

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        files = self.hold("files", batch)
        is_valid = col("status") == uploads.OK
        self.records.append(uploads.conform_files(files.filter(is_valid)), batch_id)
        self.rejected.append(files.filter(~is_valid), batch_id)
        log_columns = {
            "received_on": to_utc_date("received_at"),
            "n_files": lit(1).cast("bigint"),
            "n_records": when(is_valid, col("n_records")).otherwise(0),
        }
        self.log.merge(files.withColumns(log_columns), batch_id)

    def result(self) -> DataFrame:
        return self.log.read()


class SupplyCounter(StreamJob):
    """Incrementally maintains provider counts per county from both registries.

    Counts are never recomputed. When an incoming row replaces a provider's current row, the old
    row's county is decremented and the new row's county is incremented.
    """

    _KEPT = (*LISTING_KEY, *LISTING_DETAILS, "county_geoid")
    _COUNTS = ("hha_n", "snf_n", "providers_total", "n_rows")

    @cached_property
    def providers(self) -> MergeOnReadTable:
        """The current row for each provider, with its county."""
        return self.table(
            "providers", string_columns_ddl(self._KEPT), _deduplicate_listings
        )

    @cached_property
    def counts(self) -> MergeOnReadTable:
        """Provider counts per county. ``n_rows`` includes current rows with a null key."""
        measures_ddl = ", ".join(f"{name} bigint" for name in self._COUNTS)
        has_nonzero_count = " OR ".join(f"{name} != 0" for name in self._COUNTS)
        return self.table(
            "counts",
            f"{string_columns_ddl(supply.COUNTY_KEY)}, {measures_ddl}",
            lambda df: sum_by(df, supply.COUNTY_KEY).filter(has_nonzero_count),
        )

    def prepare(self) -> None:
        self.study.store("zip_lookup", "name_lookup")
        self.study.zip_lookup = hint_shuffle_if_large(self.study.zip_lookup)
        self.study.name_lookup = hint_shuffle_if_large(self.study.name_lookup)

    def source(self) -> DataFrame:
        return union_by_name(
            ingest.with_registry(
                self.clean(self.stream(registry.feed), registry), registry
            )
            for registry in REGISTRIES
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        incoming = self.hold(
            "arrived",
            _deduplicate_listings(batch.select(*LISTING_KEY, *LISTING_DETAILS)),
        )
        changelog = self.hold("swaps", self._swaps(incoming))
        # Merge the counts first: their deltas can only be computed before the batch is merged into
        # the providers table, so a replay must never find the providers ahead of the counts.
        self.counts.merge(_compute_count_deltas(changelog), batch_id)
        self.providers.merge(changelog.filter("sign = 1"), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read().drop("n_rows")

    def _swaps(self, incoming: DataFrame) -> DataFrame:
        """Return the changelog: upserted rows with ``sign`` 1 and the rows they replace with -1."""
        # Wrap the join key in a struct for null-safe equality, so a state's null-key row matches.
        join_key = struct(*LISTING_KEY).alias("key")

        def filter_to_incoming_keys(df: DataFrame) -> DataFrame:
            candidates = prefilter_by_keys(df, incoming, "ccn").select("*", join_key)
            return candidates.join(incoming.select(join_key), "key", "left_semi").drop(
                "key"
            )

        agencies, facilities = (
            ingest.filter_by_registry(incoming, r) for r in (AGENCIES, FACILITIES)
        )
        with_county = self.study.place(agencies, facilities).select(*self._KEPT)
        before = self.providers.read(filter_to_incoming_keys)
        after = _deduplicate_listings(union_by_name([before, with_county]))
        signed = union_by_name(
            [after.selectExpr("*", "1 AS sign"), before.selectExpr("*", "-1 AS sign")]
        )
        return sum_by(signed, self._KEPT).filter("sign != 0")


def _deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Keep the first row per provider, ordered by the columns that follow the key."""
    return deduplicate_by_key(
        listings, LISTING_KEY, ascending(*listings.columns[len(LISTING_KEY) :])
    )


def _compute_count_deltas(changelog: DataFrame) -> DataFrame:
    delta_expr = "nvl2(ccn, sign, 0)"
    return changelog.filter("county_geoid != ''").selectExpr(
        *supply.COUNTY_KEY,
        *[
            f"if(registry = '{r.code}', {delta_expr}, 0) AS {r.code}_n"
            for r in REGISTRIES
        ],
        f"{delta_expr} AS providers_total",
        "sign AS n_rows",
    )
