"""Base class for streaming jobs: checkpointing, sink tables and query lifecycle."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caregap.plans.study import Study
from caregap.registries import Registry
from caregap.session import configured, scratch_folder
from caregap.sources.inputs import IncrementalSource, select_registry_columns
from caregap.sources.merged_table import MergeOnReadTable, Transform

MAX_BYTES_PER_BATCH = 256 * 2**30

# Streaming state grows with the feed, so keep it on disk in RocksDB rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


class StreamJob(ABC):
    """A streaming job that merges micro-batches of input files into tables in one directory.

    Jobs do not use watermarks, so late data is never dropped. On restart, Spark replays the
    unfinished batch with the same batch ID and each table skips IDs it has already committed,
    giving exactly-once results. The checkpoint and tables must therefore be kept together; to
    reprocess from scratch, use a new directory. Lookup tables are read once per job.

    A file with renamed columns fails the job before its batch is written. To recover, replace it
    with a file of the same name that has the expected columns, then restart the job.
    """

    def __init__(
        self, study: Study, folder: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    ):
        self.study = study
        self.spark = study.inputs.spark
        self.folder = folder
        self._max_bytes_per_batch = max_bytes_per_batch
        self._scratch = scratch_folder(self.spark)
        self._arrivals: dict[str, IncrementalSource] = {}

    def prepare(self) -> None:
        """Run setup before the query starts or restarts. No-op by default."""

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame to consume."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or using ``availableNow`` if omitted."""
        self.prepare()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.source()
            .writeStream.foreachBatch(self._check_and_absorb)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        # The query copies the session config at startup, so a temporary override is enough.
        with configured(self.spark, _ROCKSDB_STATE_SETTINGS):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the result."""
        self.start().awaitTermination()
        return self.result()

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a stream."""
        self._arrivals[name] = IncrementalSource(self.study.inputs, name)
        return self._arrivals[name].stream(self._max_bytes_per_batch)

    def clean(self, raw_df: DataFrame, registry: Registry) -> DataFrame:
        """Clean and filter raw feed rows with the same logic as the batch pipeline."""
        return self.study.clean(select_registry_columns(raw_df, registry), registry)

    def table(self, name: str, schema: str, combine: Transform) -> MergeOnReadTable:
        """Return a merge-on-read table in this job's directory."""
        return MergeOnReadTable(self.spark, f"{self.folder}/{name}", schema, combine)

    def hold(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse within a batch. The next batch overwrites the files."""
        path = f"{self._scratch}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _check_and_absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        for source in self._arrivals.values():
            source.check_new_files()
        self.absorb(batch_df, batch_id)
