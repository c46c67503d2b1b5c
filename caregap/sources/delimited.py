"""Read external delimited text files, and write and read this library's own CSV output."""

from urllib.parse import unquote

from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit, regexp_count
from pyspark.sql.types import StringType, StructField, StructType

from caregap.errors import InputError
from caregap.functions.csv_text import QUOTED_FIELD
from caregap.functions.headers import clean_column_names
from caregap.session import map_concurrently
from caregap.sources.files import escape_glob

# RFC 4180 quoting: backslashes are literal characters and whitespace is part of the value.
_CSV_OPTIONS = {
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str, sep: str = ",") -> None:
    """Write a new CSV folder, with a header even if it has no rows. Nulls become empty fields."""
    _create_csv_writer(rows, len(rows.columns)).csv(path, sep=sep)


def write_partitioned_csv(rows: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Write like :func:`write_csv`, partitioned by ``partition_col``, and read the result back."""
    _create_csv_writer(rows, len(rows.columns) - 1).partitionBy(partition_col).csv(path)
    multi_line = not _has_one_record_per_line(rows.sparkSession, path, ",")
    written_df = read_csv(
        rows.sparkSession, path, schema=rows.schema, multiLine=multi_line
    )
    if not written_df.inputFiles():
        _create_csv_writer(rows.limit(0), len(rows.columns)).csv(path, mode="append")
    return written_df.select(*rows.columns)


def read_csv(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Read the output of :func:`write_csv`. Without a ``schema``, every column is a string."""
    reader = spark.read.options(
        **_CSV_OPTIONS, header=True, lineSep="\n", multiLine=True
    )
    return reader.csv(path, mode="FAILFAST", **options)


def read_text_columns(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a file, or a folder of files with the same header, as snake-case string columns.

    Quoting is validated first, because Spark's parser would read the rest of a file into one field
    after an unclosed quote. If every line is a complete record, large files are split across
    tasks. If quoted fields contain line breaks, each file is read by a single task.

    Raises:
        InputError: A file has malformed quoting, or the headers differ. Headers must be identical
            because Spark matches columns across files by position.
    """
    multi_line = not _has_one_record_per_line(spark, path, sep)
    if multi_line:
        _validate_quoting(spark, path, sep)

    def create_reader() -> DataFrameReader:
        return spark.read.options(**_CSV_OPTIONS, sep=sep, multiLine=multi_line)

    def read_header(csv_path: str) -> list[str]:
        return [name or "" for name in create_reader().csv(csv_path).first() or ()]

    header = read_header(path)
    if not header:
        raise InputError(f"{path} has no header")
    clean_names = clean_column_names(header)
    # Spark validates each file's header on read, but only if the names are distinct and non-empty.
    spark_can_validate = all(header) and len({name.lower() for name in header}) == len(
        header
    )
    field_names = (
        header if spark_can_validate else [f"_{index}" for index in range(len(header))]
    )
    schema = StructType(
        [StructField(field_name, StringType()) for field_name in field_names]
    )
    rows = (
        create_reader()
        .schema(schema)
        .csv(path, header=True, enforceSchema=not spark_can_validate)
    )
    if not spark_can_validate:
        files = [escape_glob(unquote(file)) for file in rows.inputFiles()]
        if any(
            file_header not in (header, [])
            for file_header in map_concurrently(spark, read_header, files)
        ):
            raise InputError(f"The files in {path} have different headers")
    return rows.toDF(*clean_names)


def _read_lines_with_quotes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, recursiveFileLookup=True).filter(
        col("value").contains('"')
    )


def _build_record_pattern(sep: str, bare_quotes: bool) -> str:
    """Build a regex that matches a complete record.

    With ``bare_quotes``, an unquoted field may contain quotes after its first character.
    """
    sep = rf"\x{{{ord(sep):x}}}"
    unquoted_field = f'(?!")[^{sep}]*+' if bare_quotes else f'[^"{sep}]*+'
    return rf"\A\uFEFF?+(?:(?:{QUOTED_FIELD}|{unquoted_field})(?:{sep}|\z))*+\z"


def _has_one_record_per_line(spark: SparkSession, path: str, sep: str) -> bool:
    is_record = col("value").rlike(_build_record_pattern(sep, bare_quotes=True))
    return _read_lines_with_quotes(spark, path).filter(~is_record).isEmpty()


def _validate_quoting(spark: SparkSession, path: str, sep: str) -> None:
    """Check that each line is a valid record after balancing the quotes of multiline fields."""
    file_window = Window.partitionBy("file").orderBy("block", "number")
    quote_count = regexp_count("value", lit('"'))
    lines = (
        _read_lines_with_quotes(spark, path)
        .selectExpr(
            "value",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS number",
        )
        .withColumn(
            "open_after", (F.sum(quote_count).over(file_window) % 2).cast("int")
        )
        .withColumn("open_before", (col("open_after") + quote_count) % 2)
        .withColumn("is_last", lead("number").over(file_window).isNull())
    )
    balanced_line = expr(
        """repeat('"', open_before) || value || repeat('"', open_after)"""
    )
    is_valid = balanced_line.rlike(_build_record_pattern(sep, bare_quotes=False))
    malformed_lines = lines.filter(~is_valid | expr("is_last AND open_after = 1"))
    if line := malformed_lines.orderBy("file", "block", "number").first():
        raise InputError(
            f"Broken quoting in {unquote(line.file)}, at or before: {line.value[:80]}"
        )


def _create_csv_writer(rows: DataFrame, fields_per_line: int) -> DataFrameWriter:
    # Quote empty values in single-column output, or their lines would be skipped as blank.
    empty_value = '""' if fields_per_line == 1 else ""
    return rows.write.options(
        **_CSV_OPTIONS,
        header=True,
        lineSep="\n",
        emptyValue=empty_value,
        nullValue=empty_value,
    )
