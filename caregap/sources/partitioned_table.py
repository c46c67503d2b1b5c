"""A Parquet table whose partitions, such as vintages or releases, are each committed as a unit."""

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caregap.operators.columns import create_empty_df
from caregap.sources.files import Folder


class PartitionedTable:
    """A table partitioned by a low-cardinality column. Only committed partitions are read."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_column: str
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._empty = create_empty_df(spark, schema)
        self._column = partition_column

    def has(self, value: object) -> bool:
        """Return whether the partition for ``value`` has been committed."""
        return self._folder.is_committed(self._name(value))

    def values(self) -> list[str]:
        """Return the values of the committed partitions as strings."""
        return [name.partition("=")[2] for name in self._folder.committed()]

    def store(self, df: DataFrame, values: Collection[object]) -> None:
        """Overwrite the partitions for ``values`` with the matching rows of ``df`` in one pass.

        Existing partitions stay in place until the new ones are staged. A value with no matching
        rows ends up with no partition.
        """
        folder = self._folder
        staging_dir = f"_incoming-{uuid.uuid4().hex}"
        filtered_df = df.filter(col(self._column).isin(*values))
        filtered_df.write.partitionBy(self._column).parquet(folder / staging_dir)
        for partition_dir in map(self._name, values):
            folder.vacate(partition_dir)
            if folder.has(f"{staging_dir}/{partition_dir}"):
                folder.move(f"{staging_dir}/{partition_dir}", partition_dir)
                folder.mark_committed(partition_dir)
        folder.remove(staging_dir)

    def read(self) -> DataFrame:
        """Read all committed partitions. Filters on the partition column prune partitions."""
        paths = [self._folder / name for name in self._folder.committed()]
        if not paths:
            return self._empty
        reader = self._spark.read.schema(self._empty.schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths).select(*self._empty.columns)

    def _name(self, value: object) -> str:
        return f"{self._column}={value}"
