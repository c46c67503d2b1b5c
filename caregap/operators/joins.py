"""Joins that stay linear and parallel when the join keys are heavily skewed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
    xxhash64,
)

from caregap.operators.columns import union_by_name
from caregap.session import materialize, get_shuffle_partitions

# A key is hot if it has at least this many rows and at least 0.1% of all rows. That leaves at most
# 1,000 hot keys to broadcast.
HOT_KEY_ROWS = 50_000
_MAX_HOT_KEYS = 1_000

MOST_BROADCAST_ROWS = 100_000

_ROWS_PER_SALT = 500
_SALTS_PER_PARTITION = 4

# A year has about 50,000 buckets. The window over a whole key only processes one row per bucket.
_TIME_BUCKET_SECONDS = 600


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large table to a lookup table of any size. Null keys never match.

    Spark broadcasts the lookup if its measured size is small. Otherwise adaptive query execution
    (AQE) splits a hot key across tasks, but only if both sides are shuffled specifically for this
    join. A lookup that was just reduced to one row per key reuses its partitioning, which would
    leave the hot key in one task. Also joining on a hash of the key forces both sides to shuffle.
    """
    if any(rows.schema[name].dataType != lookup.schema[name].dataType for name in on):
        raise TypeError(
            f"The join columns {list(on)} must have the same types on both sides"
        )
    key_hash = xxhash64(*on).alias("_digest")
    joined = rows.select("*", key_hash).join(
        lookup.select("*", key_hash), ["_digest", *on], how
    )
    return joined.drop("_digest")


def hint_shuffle_if_large(stored: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a materialized table if it has too many rows to broadcast.

    Spark estimates size from the files on disk, but a table of codes is many times larger in
    memory.
    """
    return stored.hint("merge") if stored.count() > MOST_BROADCAST_ROWS else stored


@dataclass(frozen=True)
class SaltedKey:
    """A join key and the number of salts to use for each of its skewed values.

    AQE detects skew by comparing compressed bytes with the session's thresholds, so it can miss a
    hot key with narrow rows. This class counts the keys up front instead. The counts only affect
    the query plan, so they may come from any cheaper table with a similar key distribution.

    Attributes:
        on: The join columns.
        salts: The number of salts for each of the most frequent values, keyed by the value's hash.
    """

    on: tuple[str, ...]
    salts: Mapping[int, int]

    @classmethod
    def count(
        cls, rows: DataFrame, on: Sequence[str], weight: str = "1"
    ) -> "SaltedKey":
        """Find the hot keys in ``rows``, counting each row as ``weight`` rows."""
        key_counts = rows.groupBy(xxhash64(*on)).agg(expr(f"sum({weight}) AS n"))
        hot_keys = key_counts.filter(f"n >= {2 * _ROWS_PER_SALT}").orderBy(desc("n"))
        max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        salts = {
            key: min(n // _ROWS_PER_SALT, max_salts)
            for key, n in hot_keys.take(_MAX_HOT_KEYS)
        }
        return cls(tuple(on), salts)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        salt_by: Sequence[str],
        extra_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Run a :func:`lookup_join`, salting the rows of hot keys by a hash of ``salt_by``.

        Only the lookup rows of hot keys are replicated, once per salt. The columns in
        ``extra_keys`` are added to the join key.
        """
        if not self.salts:
            return lookup_join(rows, lookup, [*self.on, *extra_keys])
        salted = rows.withColumns(self.salting(salt_by))
        replicated = lookup.withColumn(
            "_salt", explode(sequence(lit(0), self._n_salts() - 1))
        )
        return lookup_join(salted, replicated, [*self.on, *extra_keys, "_salt"]).drop(
            "_salt"
        )

    def salting(self, salt_by: Sequence[str]) -> dict[str, Column]:
        """Return the salt column derived from ``salt_by``, or an empty dict if no key is hot."""
        return (
            {"_salt": pmod(xxhash64(*salt_by), self._n_salts())} if self.salts else {}
        )

    def _n_salts(self) -> Column:
        map_entries = ", ".join(
            f"{key}L, {n_salts}L" for key, n_salts in self.salts.items()
        )
        return coalesce(expr(f"map({map_entries})")[xxhash64(*self.on)], lit(1))


def hot_key_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], hot_from: int = HOT_KEY_ROWS
) -> DataFrame:
    """Run a left :func:`lookup_join`, broadcasting hot keys so their rows are never shuffled.

    AQE detects skew in compressed bytes and can miss a hot key with narrow rows. This function
    counts the keys instead, so ``rows`` should be materialized. ``lookup`` must have one row per
    key.
    """
    row_count = rows.count()
    if row_count < hot_from:
        return lookup_join(rows, lookup, on)
    is_hot = col("count") >= max(hot_from, row_count / _MAX_HOT_KEYS)
    hot_keys = rows.groupBy(*on).count().filter(is_hot).drop("count")
    # Struct equality is null-safe, so a null key can be hot while still matching no lookup row.
    key = struct(*on).alias("_key")
    hot_lookup = materialize(
        hot_keys.join(lookup, list(on), "left").select("*", key).drop(*on)
    )
    keyed = rows.select("*", key)
    cold_joined = lookup_join(
        keyed.join(broadcast(hot_lookup), "_key", "left_anti"), lookup, on
    )
    return union_by_name([cold_joined, keyed.join(broadcast(hot_lookup), "_key")]).drop(
        "_key"
    )


def substring_join(
    rows: DataFrame,
    patterns: DataFrame,
    on: Sequence[str],
    text: str,
    pattern: str,
    salted_key: SaltedKey | None = None,
) -> DataFrame:
    """Join rows to the patterns with the same key that occur in their text, once per occurrence.

    Testing each row against every pattern of its key is quadratic for a hot key. Instead,
    substrings of each text are equi-joined to the patterns, so the work per row depends on its text
    and not on the number of patterns. Substrings start only at a character that begins some
    pattern. A prefix as long as the shortest pattern is matched first, then the full substring.
    ``salted_key`` optionally gives the hot values for a subset of the key columns.
    """
    # Both collected sets are bounded: one by the alphabet size, the other by the pattern length.
    pattern_stats = patterns.groupBy(*on).agg(
        expr(f"collect_set(left({pattern}, 1)) AS _initials"),
        expr(f"min(length({pattern})) AS _shortest"),
    )
    pattern_prefixes = (
        lookup_join(patterns, pattern_stats, on, "inner")
        .groupBy(*on, expr(f"left({pattern}, _shortest) AS _stem"))
        .agg(expr(f"collect_set(length({pattern})) AS _lengths"))
    )
    key = salted_key or SaltedKey(tuple(on), {})
    candidate_prefixes = (
        key.join(
            rows,
            pattern_stats,
            rows.columns,
            [name for name in on if name not in key.on],
        )
        .filter("_shortest IS NOT NULL")
        .selectExpr("*", f"explode(sequence(1, length({text}) + 1)) AS _start")
        .filter(f"array_contains(_initials, substr({text}, _start, 1))")
        .selectExpr(
            *rows.columns, "_start", f"substr({text}, _start, _shortest) AS _stem"
        )
    )
    substrings = (
        lookup_join(candidate_prefixes, pattern_prefixes, [*on, "_stem"], "inner")
        .selectExpr("*", "explode(_lengths) AS _length")
        .filter(f"_start + _length - 1 <= length({text})")
        .selectExpr(*rows.columns, f"substr({text}, _start, _length) AS {pattern}")
    )
    return lookup_join(substrings, patterns, [*on, pattern], "inner")


def next_event_join(
    rows: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    row_time: str,
    event_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Forward as-of join each row to the first event with its key within ``tolerance``.

    Both ends of the interval are inclusive. Unmatched rows are kept, with nulls. ``events`` must
    be unique by key and time.

    No row is paired with more than one event. The distinct row and event timestamps form a
    timeline per key, which is split into short buckets to spread a hot key across tasks. Each
    timestamp matches the next event in its own bucket, or else the first event in a later one.
    """
    payload_cols = [name for name in events.columns if name not in (*on, event_time)]
    event_structs = events.select(
        *on,
        col(event_time).alias(row_time),
        struct(event_time, *payload_cols).alias("_event"),
    )
    timeline = union_by_name(
        [event_structs, rows.select(*on, row_time).distinct()]
    ).withColumns(
        {
            "_slot": floor(unix_seconds(row_time) / _TIME_BUCKET_SECONDS),
            "_is_row": isnull("_event"),
        }
    )
    bucket_key = [*on, "_slot"]
    start = Window.unboundedPreceding
    later_buckets = (
        Window.partitionBy(*on).orderBy(desc("_slot")).rowsBetween(start, -1)
    )
    rest_of_bucket = (
        Window.partitionBy(*bucket_key)
        .orderBy(desc(row_time), "_is_row")
        .rowsBetween(start, 0)
    )
    fallback_events = timeline.groupBy(*bucket_key).agg(
        F.min(F.min("_event")).over(later_buckets).alias("_beyond")
    )
    next_events = timeline.join(fallback_events, bucket_key).withColumn(
        "_event", coalesce(F.min("_event").over(rest_of_bucket), "_beyond")
    )
    delay = unix_micros(f"_event.{event_time}") - unix_micros(row_time)
    matches = next_events.filter(
        col("_is_row") & (delay <= tolerance // timedelta(microseconds=1))
    )
    return lookup_join(rows, matches.select(*on, row_time, "_event.*"), [*on, row_time])
