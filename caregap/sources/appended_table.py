"""An append-only Parquet table with exactly-once batch writes."""

from pyspark.sql import DataFrame, SparkSession

from caregap.operators.columns import create_empty_df
from caregap.sources.files import Folder


class AppendOnlyTable:
    """A table with one subfolder per batch, each visible only after Spark has committed it."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._empty = create_empty_df(spark, schema)

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if ``batch_id`` is already committed."""
        name = f"{batch_id:012d}"
        if not self._folder.is_committed(name):
            self._folder.write(name, batch_df.to(self._empty.schema).write.parquet)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        paths = [self._folder / name for name in self._folder.committed()]
        return (
            self._spark.read.schema(self._empty.schema).parquet(*paths)
            if paths
            else self._empty
        )
