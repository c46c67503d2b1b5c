"""Readers and writers for a run's output datasets, reports and chart tables."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from enum import StrEnum
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from caregap.session import CONCURRENT_JOBS, materialize
from caregap.sources.delimited import read_csv, write_csv
from caregap.sources.files import Folder

_SORT_COLUMNS = ("registry", "state", "rank_group", "position")


class Kind(StrEnum):
    """The type of an output, which determines its location and file format."""

    DATASET = "dataset"
    REPORT = "report"
    CHART = "chart"
    ANSWER = "answer"

    def location(self, name: str) -> str:
        """Return the path of an output of this kind, relative to the output directory."""
        return f"{self}s/{name}"


class Outputs:
    """Published results, each in its own subdirectory that the next run replaces.

    ``datasets/<name>``, ``charts/<name>`` and ``answers/<name>`` (single-query results) are
    Parquet. ``reports/<name>`` is CSV, as is ``datasets_csv/<name>``, a dataset export for users
    without Spark. An output may be written in parts, named ``<name>/<part>``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def path(self, kind: Kind, name: str) -> str:
        """Return the full path of an output."""
        return self.folder / kind.location(name)

    def has(self, kind: Kind, name: str) -> bool:
        """Return whether an output has been committed."""
        return self.folder.is_committed(kind.location(name))

    def dataset(self, name: str) -> DataFrame:
        """Read a stored dataset."""
        return self.read(Kind.DATASET, name)

    def chart(self, name: str) -> DataFrame:
        """Read a stored chart table."""
        return self.read(Kind.CHART, name)

    def report(self, name: str, **dtypes: str) -> DataFrame:
        """Read a stored report. Columns not in ``dtypes`` stay strings to keep leading zeros."""
        df = self.read(Kind.REPORT, name)
        return df.withColumns(
            {column: df[column].cast(dtype) for column, dtype in dtypes.items()}
        )

    def read(self, kind: Kind, name: str) -> DataFrame:
        """Read a stored output of any kind, including all of its parts."""
        if kind == Kind.REPORT:
            return read_csv(self.spark, self.path(kind, name), recursiveFileLookup=True)
        return self.spark.read.parquet(self.path(kind, name), recursiveFileLookup=True)

    def write_table(self, kind: Kind, name: str, df: DataFrame) -> DataFrame:
        """Write an output as Parquet and return a DataFrame backed by the written files."""
        path = self.folder.write(kind.location(name), df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(path)

    @contextmanager
    def publishing(self) -> Iterator["Publisher"]:
        """Yield a :class:`Publisher`. On exit, wait for all writes and raise the first error."""
        with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
            publisher = Publisher(self, pool)
            yield publisher
            publisher.wait()


class Publisher:
    """Writes Parquet datasets synchronously and all other outputs in background threads."""

    def __init__(self, outputs: Outputs, pool: ThreadPoolExecutor):
        self._outputs = outputs
        self._pool = pool
        self._pending: list[Future] = []

    def dataset(
        self, name: str, df: DataFrame, order: Sequence[Column] = ()
    ) -> DataFrame:
        """Write a dataset as Parquet and CSV, and return the stored Parquet table.

        If ``order`` is given, both copies are globally sorted when read in file name order.
        """
        if order:
            df = materialize(df).orderBy(*order)
            self._start_csv(df, f"datasets_csv/{name}")
            return self._outputs.write_table(Kind.DATASET, name, df)
        stored_df = self._outputs.write_table(Kind.DATASET, name, df)
        self._start_csv(stored_df, f"datasets_csv/{name}")
        return stored_df

    def chart(self, name: str, df: DataFrame) -> Future[DataFrame]:
        """Write a chart table asynchronously. The future resolves to the stored table."""
        return self._start(self._outputs.write_table, Kind.CHART, name, df)

    def report(self, name: str, df: DataFrame, order: Sequence[Column] = ()) -> None:
        """Write a report as CSV with a header, sorted by ``order`` or else within partitions."""
        leading_columns = [column for column in _SORT_COLUMNS if column in df.columns]
        locally_sorted_df = df.sortWithinPartitions(
            *dict.fromkeys([*leading_columns, *df.columns])
        )
        sorted_df = df.orderBy(*order) if order else locally_sorted_df
        self._start_csv(sorted_df, Kind.REPORT.location(name))

    def wait(self) -> None:
        """Wait for the background writes and raise the first error."""
        for future in self._pending:
            future.result()

    def _start_csv(self, df: DataFrame, location: str) -> None:
        self._start(self._outputs.folder.write, location, partial(write_csv, df))

    def _start(self, write_fn: Callable, *args: object) -> Future:
        future = self._pool.submit(
            inheritable_thread_target(self._outputs.spark)(write_fn), *args
        )
        self._pending.append(future)
        return future
