"""Per-document token counts for flat token files that have no index.

Each file contains only fixed-width ids, with an end-of-document id after each document. Files are
split into blocks that are scanned independently, so even a single large file uses the whole
cluster. A prefix scan over one summary row per block then gives the start offset of each block's
first document and the number of documents before it.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from caregap.errors import InputError
from caregap.llm.documents import materialize_compressed
from caregap.llm.raw_files import open_file
from caregap.llm.workers import ship_library
from caregap.session import get_shuffle_partitions

BLOCK_TOKENS = 1 << 20


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in ``path``, which may be a file, folder or glob pattern.

    The columns are ``file``, the document's zero-based ``ordinal`` and ``start`` within that file,
    ``n_tokens`` including the end id, and whether it is ``terminated`` by an end id. An end id that
    directly follows another is an empty document of one token. Ids after a file's last end id form
    an unterminated document. Empty files and folders produce no rows.

    Raises:
        InputError: A file's size is not a multiple of the item size of ``id_type``, a NumPy dtype.
    """
    id_limits = np.iinfo(id_type)
    id_bytes = np.dtype(id_type).itemsize
    if not id_limits.min <= end_id <= id_limits.max or block_tokens < 1:
        raise ValueError(
            f"end_id must fit {id_type}, and block_tokens must be positive"
        )
    files = materialize_compressed(
        spark.read.format("binaryFile").load(path).selectExpr("path AS file", "length")
    )
    if invalid_file := files.filter(f"length % {id_bytes} != 0").first():
        raise InputError(
            f"{invalid_file.file} does not hold a whole number of {id_bytes}-byte ids"
        )

    ship_library(spark)
    blocks = (
        files.filter("length > 0")
        .selectExpr("file", f"length DIV {id_bytes} AS file_tokens")
        .selectExpr(
            "*", f"explode(sequence(0L, file_tokens - 1, {block_tokens}L)) AS block"
        )
        .repartition(get_shuffle_partitions(spark), "file", "block")
    )
    scan_fn = partial(_scan_blocks, end_id, np.dtype(id_type), block_tokens)
    schema = "file string, block long, ends array<long>, open_ended boolean"
    return _merge_block_boundaries(
        materialize_compressed(blocks.mapInArrow(scan_fn, schema))
    )


def _scan_blocks(
    end_id: int, id_type: np.dtype, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's exclusive document end offsets in the file, skipping blocks with none."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        start = row["block"]
        stop = min(row["block"] + block_tokens, row["file_tokens"])
        with open_file(row["file"]) as source:
            data = source.read_at(
                (stop - start) * id_type.itemsize, start * id_type.itemsize
            )
        is_doc_end = np.frombuffer(data, id_type) == end_id
        is_unterminated = stop == row["file_tokens"] and not is_doc_end[-1]
        is_doc_end[-1] |= is_unterminated
        end_offsets = start + 1 + np.flatnonzero(is_doc_end)
        if len(end_offsets):
            yield pa.record_batch(
                [[row["file"]], [start], [end_offsets], [is_unterminated]],
                names=["file", "block", "ends", "open_ended"],
            )


def _merge_block_boundaries(blocks: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.selectExpr(
        "file", "block", "size(ends) AS n_ends", "element_at(ends, -1) AS last_end"
    ).select(
        "file",
        "block",
        zeroifnull(F.sum("n_ends").over(preceding_window)).alias("documents_before"),
        zeroifnull(F.max("last_end").over(preceding_window)).alias("first_start"),
    )
    documents_sql = """
        transform(ends, (stop, i) -> named_struct(
            'ordinal', documents_before + i,
            'start', if(i = 0, first_start, ends[i - 1]),
            'stop', stop,
            'terminated', NOT open_ended OR i < size(ends) - 1))
    """
    return (
        blocks.join(block_offsets, ["file", "block"])
        .selectExpr("file", f"inline({documents_sql})")
        .selectExpr(
            "file", "ordinal", "start", "stop - start AS n_tokens", "terminated"
        )
    )
