"""Helpers for keying documents and passing their other columns through an operator unchanged."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from caregap.session import configured, materialize

_COMPACT_STORAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def digest(value: Column) -> Column:
    """Hash a string or binary column into a 16-byte join key: the first half of its SHA-256."""
    return unhex(substring(sha2(value, 256), 1, 32))


def document_key(id_column: str = "doc_id") -> Column:
    """Return a non-null ``key`` column that two rows share only if their ID and text are equal."""
    id_string = coalesce(col(id_column).cast("string"), lit(""))
    return digest(concat_ws(":", id_string, "text")).alias("key")


def pack_rows(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return df.select(struct("*").alias("row"), *extra_cols)


def unpack_rows(
    packed_df: DataFrame, outputs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Reverse :func:`pack_rows`. ``outputs`` replace columns of the same name or are appended."""
    remaining_outputs = dict(outputs or {})
    unpacked_cols = [
        (
            remaining_outputs.pop(name.lower()).alias(name.lower())
            if name.lower() in remaining_outputs
            else col("row")[name].alias(name)
        )
        for name in packed_df.schema["row"].dataType.names
    ]
    return packed_df.select(
        *unpacked_cols,
        *(value.alias(name) for name, value in remaining_outputs.items())
    )


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose :func:`document_key` is not in ``rejected_df.key``."""
    return unpack_rows(
        pack_rows(docs_df, document_key()).join(
            rejected_df.select("key"), "key", "left_anti"
        )
    )


def materialize_compressed(df: DataFrame) -> DataFrame:
    """:func:`~caregap.session.materialize` for tables of about the size of the corpus.

    The table is compressed harder, and the shuffle files behind it are released as soon as it is
    written, since nothing can need them again.
    """
    with configured(df.sparkSession, _COMPACT_STORAGE_CONF):
        return materialize(df)
