"""Helpers for running NumPy code on the executors in batches of a few megabytes."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from caregap.session import scratch_folder
from caregap.sources.files import Folder

SLICE_BYTES = 4 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_module_sources(resources.files("caregap"), "caregap"):
            archive.writestr(name, source)
    folder = Folder(spark, scratch_folder(spark))
    name = f"caregap-{uuid.uuid4().hex}.zip"
    folder.write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.qualified}/{name}")
    _shipped_contexts.add(spark.sparkContext)


def _iter_module_sources(
    package: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def bytes_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a string or binary column.

    See :func:`iter_byte_slices` for how each batch is sliced.
    """

    def compute_batch(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in iter_byte_slices(values)])

    ship_library(spark)
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in a later filter.
    return arrow_udf(compute_batch, return_type).asNondeterministic()


def iter_byte_slices(values: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield slices of whole values, about ``SLICE_BYTES`` each, as binary with nulls made empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets = flatten(values)
    slice_starts = np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES, prepend=-1))
    for start, stop in pairwise([*slice_starts.tolist(), len(values)]):
        yield slice(start, stop), values[start:stop]


def flatten(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and their ``len(values) + 1`` offsets."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array by splitting ``data`` at ``offsets``; the inverse of :func:`flatten`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
