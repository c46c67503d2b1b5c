"""A merge-on-read Parquet table with atomic, exactly-once batch writes."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from caregap.operators.columns import create_empty_df
from caregap.sources.files import Folder

Transform = Callable[[DataFrame], DataFrame]

_MAX_PUSHDOWN_VALUES = 1_000


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Return a superset of the rows in ``df`` whose ``column`` value appears in ``keys_df``.

    A small key set is pushed down to the scan, which skips most pages of a table sorted by that
    column. A large key set would touch nearly every page, so ``df`` is returned unfiltered.
    """
    keys = [
        key
        for (key,) in keys_df.select(column).distinct().take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    if len(keys) > _MAX_PUSHDOWN_VALUES:
        return df
    return df.filter(col(column).isin(set(keys) - {None}) | isnull(column))


class _Part(NamedTuple):
    """A table part holding the merged batches from ``since`` through ``batch_id``."""

    batch_id: int
    since: int

    @classmethod
    def parse(cls, name: str) -> "_Part":
        batch_id, suffix = name.split("-")
        first_batch_id = {"snapshot": 0, "changes": batch_id}.get(
            suffix, suffix.removeprefix("since")
        )
        return cls(int(batch_id), int(first_batch_id))

    @property
    def name(self) -> str:
        suffix = {0: "snapshot", self.batch_id: "changes"}.get(
            self.since, f"since{self.since}"
        )
        return f"{self.batch_id:012d}-{suffix}"


class MergeOnReadTable:
    """A table stored as its latest snapshot plus the batches merged since that snapshot.

    Each merge writes one new subdirectory, which becomes visible only once committed, so a failure
    at any point leaves the previous version readable. A merge normally writes only the incoming
    batch. Once there are ``compaction_threshold`` parts, it also compacts the most recent parts of
    similar size (size-tiered compaction), so small batches never rewrite a large table. Assumes a
    single writer.

    Args:
        schema: The table schema as a DDL string.
        combine: Reduces rows to one per key. The result must not depend on how the rows were
            split into batches, as with a minimum or a sum.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Transform,
        compaction_threshold: int = 8,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._empty = create_empty_df(spark, schema)
        self._combine = combine
        self._most_parts = compaction_threshold
        self._written: list[_Part] = []

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Read the table as of the last committed merge; empty if there is none.

        ``key_filter`` is applied before combining, so only rows for the selected keys are combined.
        """
        parts = self._live_parts()
        df = key_filter(self._scan(parts)) if key_filter else self._scan(parts)
        return self._combine(df) if len(parts) > 1 else df

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch. Passing increasing ``batch_id`` values makes replays idempotent."""
        parts = self._live_parts()
        next_id = parts[-1].batch_id + 1 if parts else 0
        batch_id = next_id if batch_id is None else batch_id
        if batch_id < next_id:
            return
        parts_to_compact = self._due_for_folding(parts)
        df = batch_df.select(*self._empty.columns)
        if parts_to_compact:
            df = self._scan(parts_to_compact).unionByName(df)
        self._write(
            _Part(
                batch_id, parts_to_compact[0].since if parts_to_compact else batch_id
            ),
            df,
            parts,
        )

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, which may derive from the table itself."""
        parts = self._live_parts()
        part = _Part(parts[-1].batch_id + 1 if parts else 0, since=0)
        self._write(part, df.select(*self._empty.columns), parts)

    def _write(self, part: _Part, df: DataFrame, live_parts: list[_Part]) -> None:
        """Write a part, retaining those it replaces until the next write for in-flight readers."""
        self._folder.write(
            part.name, self._combine(df).to(self._empty.schema).write.parquet
        )
        for stale_part in set(self._written) - set(live_parts):
            self._folder.remove(stale_part.name)
            self._written.remove(stale_part)
        self._written.append(part)

    def _due_for_folding(self, parts: list[_Part]) -> list[_Part]:
        if len(parts) < self._most_parts:
            return []
        sizes = [self._folder.size(part.name) for part in parts]
        start = len(parts) - 1
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return parts[start:]

    def _live_parts(self) -> list[_Part]:
        live_parts: list[_Part] = []
        for part in map(_Part.parse, self._folder.committed()):
            live_parts = [
                *(older for older in live_parts if older.batch_id < part.since),
                part,
            ]
        return live_parts

    def _scan(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return self._empty
        paths = [self._folder / part.name for part in parts]
        return self._spark.read.schema(self._empty.schema).parquet(*paths)
