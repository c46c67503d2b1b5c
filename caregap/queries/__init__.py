"""Predefined queries, each a function of a Spark session and the folder of input tables.

Every query runs from the inputs alone, with the default settings. Queries that write output also
take an ``output_folder``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""

from pyspark.sql import SparkSession

from caregap.session import new_scratch_path
from caregap.sources.outputs import Outputs


def open_outputs(spark: SparkSession, output_folder: str | None) -> Outputs:
    """Open the outputs in ``output_folder``, or in a new scratch folder if none is given."""
    return Outputs(spark, output_folder or new_scratch_path(spark, "outputs"))
