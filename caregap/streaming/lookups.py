"""Streaming jobs for ZIP lookups: match quality, cache refresh and pending lookup tracking."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sha2, struct, to_json, unhex, unix_micros

from caregap.functions.dates import to_utc_date
from caregap.operators.columns import union_by_name, sum_by
from caregap.operators.joins import lookup_join, next_event_join
from caregap.operators.ranking import ascending, descending, deduplicate_by_key
from caregap.plans import postal, zip_sources
from caregap.plans.zip_sources import CACHE_SCHEMA, ZIP_KEY, candidate_order
from caregap.registries import AGENCIES
from caregap.sources.merged_table import MergeOnReadTable, prefilter_by_keys
from caregap.streaming.job import StreamJob

MAX_RESPONSE_WAIT = timedelta(hours=168)


class MatchMonitor(StreamJob):
    """Counts agency rows by county match outcome, per state and arrival date.

    Rows are deduplicated on all raw columns. Duplicates can arrive at any time, so Spark's state
    store keeps a hash of every row seen.
    """

    _DAY = ("state", "received_on")
    _OUTCOMES = {
        "n_rows": "true",
        "n_primary": f"match_method = '{postal.MATCH_OVERLAP}'",
        "n_cached": f"match_method = '{postal.MATCH_CACHE}'",
        "n_fresh": f"match_method = '{postal.MATCH_SERVICE}'",
        "n_unmatched": "zip5 IS NOT NULL AND county_geoid IS NULL",
        "n_no_zip": "zip5 IS NULL",
    }

    @cached_property
    def daily(self) -> MergeOnReadTable:
        """The table of match counts per state and date."""
        counts_ddl = ", ".join(f"{name} bigint" for name in self._OUTCOMES)
        schema = f"state string, received_on date, {counts_ddl}"
        return self.table("daily", schema, lambda df: sum_by(df, self._DAY))

    def prepare(self) -> None:
        self.study.store("zip_lookup")

    def source(self) -> DataFrame:
        raw_df = self.stream(AGENCIES.feed)
        # Use epoch microseconds because to_json truncates timestamps to milliseconds.
        row_struct = struct(*raw_df.columns).withField(
            "received_at", unix_micros("received_at")
        )
        row_hash = unhex(sha2(to_json(row_struct), 256))
        cleaned_df = self.clean(
            raw_df.withColumn("digest", row_hash).dropDuplicates(["digest"]), AGENCIES
        )
        return cleaned_df.select("state", "address", "city", "zip", "received_at")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        agencies_df = self.hold("rows", batch_df)
        counts_df = (
            self.study.place_agencies(agencies_df)
            .groupBy("state", to_utc_date("received_at").alias("received_on"))
            .agg(
                *[
                    expr(f"count_if({condition}) AS {name}")
                    for name, condition in self._OUTCOMES.items()
                ]
            )
        )
        self.daily.merge(counts_df, batch_id)

    def result(self) -> DataFrame:
        return self.daily.read()


class CacheRefresher(StreamJob):
    """Upserts the latest valid lookup response for each ZIP into the ZIP cache."""

    @cached_property
    def cache(self) -> MergeOnReadTable:
        """The cache table, with extra columns for ranking stored entries against late responses."""

        def get_latest_entries(entries_df: DataFrame) -> DataFrame:
            priority_order = descending("fetched_at", "hud_tot_ratio", "res_ratio")
            return deduplicate_by_key(
                entries_df, ZIP_KEY, priority_order + ascending("county_geoid")
            )

        return self.table(
            "cache",
            f"{CACHE_SCHEMA}, fetched_at timestamp, res_ratio double",
            get_latest_entries,
        )

    def prepare(self) -> None:
        # Seed the cache as batch 0. Seed entries have no fetch time, so any response replaces them.
        seed_df = self.study.cached_zips.selectExpr(
            "*", "timestamp(NULL) AS fetched_at", "double(NULL) AS res_ratio"
        )
        self.cache.merge(seed_df, 0)

    def source(self) -> DataFrame:
        return zip_sources.parse_lookup_candidates(
            self.stream("zip_lookup_responses"), self.study.states
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        entries_df = zip_sources.to_cache_entries(batch_df, "fetched_at", "res_ratio")
        self.cache.merge(entries_df, batch_id + 1)

    def result(self) -> DataFrame:
        return self.cache.read().drop("fetched_at", "res_ratio")


class LookupWaits(StreamJob):
    """Joins each agency row with an unknown ZIP to the first response in the following week.

    A stream-stream outer join requires watermarks, which drop late rows. Instead, both sides are
    persisted, and a waiting row is re-evaluated whenever a potentially matching response arrives.
    """

    _WAIT_KEY = ("state", "received_at", "ccn", "zip5")
    _ANSWER = (
        "answered_at timestamp, county_geoid string, tot_ratio double, res_ratio double"
    )

    @cached_property
    def answers(self) -> MergeOnReadTable:
        """The table of top-ranked counties per ZIP and response timestamp."""
        return self.table(
            "answers",
            f"state string, zip5 string, {self._ANSWER}",
            lambda df: deduplicate_by_key(
                df, [*ZIP_KEY, "answered_at"], candidate_order()
            ),
        )

    @cached_property
    def waits(self) -> MergeOnReadTable:
        """The table of agency rows with an unknown ZIP, each with its earliest response so far."""
        earliest_first = ascending("answered_at") + candidate_order()
        return self.table(
            "waits",
            f"state string, ccn string, zip5 string, received_at timestamp, {self._ANSWER}",
            lambda df: deduplicate_by_key(df, self._WAIT_KEY, earliest_first),
        )

    def prepare(self) -> None:
        self.study.store("known_zips")

    def source(self) -> DataFrame:
        responses_df = self.stream("zip_lookup_responses")
        agencies_df = self.clean(self.stream(AGENCIES.feed), AGENCIES)
        candidates_df = zip_sources.parse_lookup_candidates(
            responses_df, self.study.states
        )
        return union_by_name(
            [
                agencies_df.select(
                    "state", "ccn", "address", "city", "zip", "received_at"
                ),
                candidates_df.withColumnRenamed("fetched_at", "answered_at"),
            ]
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = self.hold("arrivals", batch_df)
        responses_df = events_df.filter("answered_at IS NOT NULL")
        self.answers.merge(responses_df, batch_id)
        pending_df = self.hold(
            "due",
            union_by_name([self._new_waits(events_df), self._waits_near(responses_df)]),
        )
        pending_zips_df = pending_df.select(*ZIP_KEY).distinct()
        candidates_df = self.answers.read(
            lambda df: lookup_join(
                prefilter_by_keys(df, pending_df, "zip5"),
                pending_zips_df,
                ZIP_KEY,
                "left_semi",
            )
        )
        self.waits.merge(
            next_event_join(
                pending_df,
                candidates_df,
                ZIP_KEY,
                "received_at",
                "answered_at",
                MAX_RESPONSE_WAIT,
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.waits.read().drop("tot_ratio", "res_ratio")

    def _new_waits(self, events_df: DataFrame) -> DataFrame:
        agencies_df = events_df.filter("ccn IS NOT NULL AND zip IS NOT NULL").drop(
            "zip5"
        )
        corrected_df = self.study.correct(agencies_df, postal.crowded_zips(agencies_df))
        unmatched_df = lookup_join(
            corrected_df, self.study.known_zips, ZIP_KEY, "left_anti"
        )
        return unmatched_df.select(*self._WAIT_KEY)

    def _waits_near(self, responses_df: DataFrame) -> DataFrame:
        """Return stored waits from a week before their ZIP's first new response to its last."""
        answered_micros = unix_micros("answered_at")
        time_ranges_df = responses_df.groupBy(*ZIP_KEY).agg(
            (
                F.min(answered_micros) - MAX_RESPONSE_WAIT // timedelta(microseconds=1)
            ).alias("since"),
            F.max(answered_micros).alias("until"),
        )

        def filter_by_time_range(waits_df: DataFrame) -> DataFrame:
            joined_df = lookup_join(
                prefilter_by_keys(waits_df, responses_df, "zip5"),
                time_ranges_df,
                ZIP_KEY,
                "inner",
            )
            return joined_df.filter("unix_micros(received_at) BETWEEN since AND until")

        return self.waits.read(filter_by_time_range).select(*self._WAIT_KEY)
