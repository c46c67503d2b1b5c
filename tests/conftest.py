"""Shared fixtures for the Spark session and sample tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caregap import build_session
from tests.expected import SqlOracle


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset so that results depending on the session time zone fail.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01", 2
        )
    return Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_SAMPLE", "sf0.01")


@pytest.fixture(scope="session")
def plain_sql(sample_folder: Path) -> SqlOracle:
    return SqlOracle(sample_folder)


@pytest.fixture(scope="session")
def table(spark: SparkSession):
    """Return a factory that creates a DataFrame from a DDL schema and row tuples."""

    def create_df(schema: str, rows) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))

    return create_df


@pytest.fixture
def input_folder(sample_folder: Path, tmp_path_factory: pytest.TempPathFactory):
    """Return a factory that symlinks the sample tables into a new directory.

    The named tables are excluded so that a test can supply its own.
    """

    def create_input_dir(*excluded_tables: str) -> Path:
        input_dir = tmp_path_factory.mktemp("inputs")
        for source in sample_folder.glob("*.parquet"):
            if source.stem not in excluded_tables:
                (input_dir / source.name).symlink_to(source)
        return input_dir

    return create_input_dir


@pytest.fixture
def configure(spark: SparkSession):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
