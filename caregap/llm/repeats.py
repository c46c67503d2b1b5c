"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A window is a ``length``-byte substring of one text. Identical windows must land in the same shard,
so each is partitioned by its anchor (minimizer): the minimum hash of its substrings of a fixed,
shorter length. Consecutive windows usually share an anchor and are grouped into one segment. A
segment whose anchor occurs only once cannot contain a duplicate and is not shuffled. The rest are
sharded by anchor, and a suffix array over the raw bytes of each shard finds the duplicate windows.
Hashes are used only for partitioning, so collisions add work but never change the result.

Identical texts and segments are shuffled once, with a copy count. A hot anchor that still exceeds
the shard size, such as one at the edge of a widely quoted passage, is salted across several shards.
Each shard resolves its local duplicates and forwards one copy of each distinct window. Forwarded
windows are repartitioned with longer anchors, up to the full window, at which point no skew remains.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from caregap.llm.documents import digest, pack_rows, materialize_compressed, unpack_rows
from caregap.llm.suffix_array import (
    sliding_uint64_view,
    compute_permuted_lcp,
    build_suffix_array,
)
from caregap.llm.workers import bytes_udf, flatten
from caregap.operators.joins import SaltedKey, lookup_join
from caregap.session import get_shuffle_partitions

WINDOW_BYTES = 400
SHARD_BYTES = 1 << 19

# Never occurs in valid UTF-8. Keeps common prefixes short; correctness does not depend on it.
_SEPARATOR = 0xFF
_WINDOW_BATCH_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SEGMENTS_SCHEMA = (
    "array<struct<anchor: long, offset: int, windows: int, echoes: boolean>>"
)

# Ranges sorted by start are also sorted by stop, since no two of them share a window.
_MERGED_SPANS_SQL = """
    zip_with(
        filter(ranges, (this, i) -> i = 0 OR this.start > ranges[i - 1].stop),
        filter(ranges, (this, i) -> i = size(ranges) - 1 OR this.stop < ranges[i + 1].start),
        (opening, closing) -> named_struct('start', opening.start, 'stop', closing.stop))
"""
_BETWEEN_SPANS_SQL = """
    zip_with(
        array_prepend(spans.stop, 0),
        array_append(spans.start, length(data)),
        (start, stop) -> string(substring(data, start + 1, stop - start)))
"""
_TRIM_PARTIAL_UTF8_SQL = """
    transform(remains, part -> coalesce(
        try_validate_utf8(part), btrim(make_valid_utf8(part), '\N{REPLACEMENT CHARACTER}')))
"""


def remove_duplicate_substrings(
    docs: DataFrame, length: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Texts are treated as UTF-8. All occurrences are removed, including the first. Occurrences may
    be in the same text and may overlap, but never span two texts. Duplicate rows count as separate
    occurrences. Texts shorter than ``length`` are unchanged, null is treated as empty, and empty
    input produces empty output. Each row is returned with three additional columns:

    - ``spans``: the maximal removed ranges, as byte offsets ``start`` and ``stop``;
    - ``kept``: the remaining bytes;
    - ``kept_text``: the remaining bytes as valid UTF-8, with partially removed characters dropped;
      null if the text is null.
    """
    if min(length, shard_bytes) < 1:
        raise ValueError("length and shard_bytes must be positive")
    text_bytes = coalesce("text", lit("")).cast("binary")
    distinct_texts = materialize_compressed(
        docs.filter(octet_length("text") >= length)
        .groupBy(text_bytes.alias("data"))
        .agg(count("*").alias("copies"))
        .withColumn("key", digest(col("data")))
    )
    ranges = _find_duplicate_ranges(
        distinct_texts, length, _choose_anchor_lengths(length), shard_bytes
    )
    spans = materialize_compressed(
        ranges.groupBy("key")
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("ranges"))
        .selectExpr("key", f"{_MERGED_SPANS_SQL} AS spans")
    )
    packed_rows = pack_rows(docs, digest(text_bytes).alias("key"))
    remaining_parts = (
        SaltedKey.count(distinct_texts, ["key"], "copies")
        .join(packed_rows, spans, ["row.doc_id"])
        .selectExpr(
            "row", "coalesce(spans, array()) AS spans", "binary(row.text) AS data"
        )
        .selectExpr("row", "spans", f"{_BETWEEN_SPANS_SQL} AS remains")
    )
    kept_text = when(isnotnull("row.text"), concat_ws("", expr(_TRIM_PARTIAL_UTF8_SQL)))
    kept_bytes = concat_ws("", "remains").cast("binary")
    return unpack_rows(
        remaining_parts,
        {"spans": col("spans"), "kept": kept_bytes, "kept_text": kept_text},
    )


def _choose_anchor_lengths(length: int) -> list[int]:
    """Return the anchor length for each pass, in ascending order.

    Short anchors produce fewer, longer segments; long anchors distinguish similar segments.
    """
    return sorted({max(1, length // 4), length + 1 - math.isqrt(length), length})


def _find_duplicate_ranges(
    strings: DataFrame, length: int, anchor_lengths: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return ``key``, ``start`` and ``stop`` for each run of duplicate windows.

    ``strings`` should be materialized, with a unique ``key``, the ``data`` and a ``copies`` count.
    """
    anchor_length, *longer_anchor_lengths = anchor_lengths
    candidates = materialize_compressed(
        _extract_candidate_segments(strings, length, anchor_length)
    )
    segments = materialize_compressed(
        candidates.groupBy(col("stretch").alias("key"), "anchor", "data")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("size", F.length("data"))
    )
    anchor_sizes = segments.groupBy("anchor").agg(F.sum("size").alias("load"))
    total_bytes, max_anchor_bytes = anchor_sizes.agg(
        zeroifnull(F.sum("load")), zeroifnull(F.max("load"))
    ).first()
    num_shards = 1 + total_bytes // shard_bytes
    if longer_anchor_lengths and max_anchor_bytes > shard_bytes:
        num_salts = ceil(2 * col("load") / shard_bytes).alias("salts")
        hot_anchors = materialize_compressed(
            anchor_sizes.filter(col("load") > shard_bytes).select("anchor", num_salts)
        )
        salted_segments = lookup_join(segments, hot_anchors, ["anchor"])
        runs = _search_shards(
            salted_segments, pmod(xxhash64("key"), "salts"), length, num_shards
        )
        duplicates = _select_confirmed_duplicates(runs).unionByName(
            _find_duplicates_across_salts(
                runs, length, longer_anchor_lengths, shard_bytes
            )
        )
    else:
        duplicates = _select_confirmed_duplicates(
            _search_shards(segments, lit(None), length, num_shards)
        )
    segment_offsets = candidates.select("key", "offset", "stretch")
    return lookup_join(
        segment_offsets,
        duplicates.withColumnRenamed("key", "stretch"),
        ["stretch"],
        "inner",
    ).selectExpr("key", "offset + start AS start", "offset + stop AS stop")


def _select_confirmed_duplicates(runs: DataFrame) -> DataFrame:
    return runs.filter("repeated").select("key", "start", "stop")


def _find_duplicates_across_salts(
    runs: DataFrame, length: int, anchor_lengths: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Find windows that are unique within their shard but match one forwarded by another shard."""
    forwarded = runs.filter("data IS NOT NULL").selectExpr(
        "concat(key, binary(string(start))) AS key",
        "data",
        "1L + int(repeated) AS copies",
        "key AS stretch",
        "start AS offset",
    )
    return (
        _find_duplicate_ranges(
            forwarded.drop("stretch", "offset"), length, anchor_lengths, shard_bytes
        )
        .join(forwarded.filter("copies = 1"), "key")
        .selectExpr(
            "stretch AS key", "offset + start AS start", "offset + stop AS stop"
        )
    )


def _extract_candidate_segments(
    strings: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Extract the segments whose anchor occurs at least twice."""
    compute_segments = partial(_compute_segments_batch, length, anchor_length)
    segments_udf = bytes_udf(strings.sparkSession, compute_segments, _SEGMENTS_SCHEMA)
    segments = materialize_compressed(
        strings.select("key", "copies", inline(segments_udf("data")))
    )
    duplicate_anchors = (
        segments.groupBy("anchor")
        .agg(expr("sum(copies + int(echoes)) AS occurrences"))
        .filter("occurrences > 1")
    )
    candidates_by_key = materialize_compressed(
        lookup_join(segments, duplicate_anchors, ["anchor"], "left_semi")
        .groupBy("key")
        .agg(collect_list(struct("anchor", "offset", "windows")).alias("stretches"))
    )
    return (
        strings.select("key", "copies", "data")
        .join(candidates_by_key, "key")
        .selectExpr("key", "copies", "data", "inline(stretches)")
        .withColumn(
            "data", expr(f"substring(data, offset + 1, windows + {length - 1})")
        )
        .withColumn("stretch", digest(col("data")))
    )


def _compute_segments_batch(
    length: int, anchor_length: int, strings: pa.Array
) -> pa.Array:
    data, bounds = flatten(strings)
    segment_batches, list_offsets = [], [0]
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        list_offsets.append(list_offsets[-1])
        for chunk_start in range(start, stop - length + 1, _WINDOW_BATCH_SIZE):
            chunk = data[
                chunk_start : min(stop, chunk_start + _WINDOW_BATCH_SIZE + length - 1)
            ]
            anchors, offsets, window_counts, may_self_repeat = _compute_segments(
                chunk, length, anchor_length
            )
            segment_batches.append(
                (
                    anchors,
                    offsets + (chunk_start - start),
                    window_counts,
                    may_self_repeat,
                )
            )
            list_offsets[-1] += len(anchors)
    columns = [np.concatenate(column) for column in zip(*segment_batches, strict=True)]
    segments = pa.StructArray.from_arrays(
        columns, ["anchor", "offset", "windows", "echoes"]
    )
    return pa.ListArray.from_arrays(list_offsets, segments)


def _compute_segments(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's anchor, offset, window count and possible self-repeat flag.

    The flag (the ``echoes`` column) is set when the anchor substring slides out of a window but
    the next window has the same anchor. This always happens between two identical windows of the
    same segment.
    """
    hashes = _hash_substrings(data, anchor_length)
    anchors = hashes
    for shift in _get_doubling_shifts(1, length - anchor_length + 1):
        anchors = np.minimum(anchors[:-shift], anchors[shift:])
    same_as_next = np.append(anchors[1:] == anchors[:-1], False)
    bounds = np.append(0, np.flatnonzero(~same_as_next) + 1)
    # Periodic text never changes anchor, so split at fixed intervals to limit segment length.
    if np.diff(bounds).max() > 2 * length:
        bounds = np.union1d(bounds, np.arange(0, len(anchors), 2 * length))
    bounds = bounds.astype(np.int32)
    may_self_repeat = np.logical_or.reduceat(
        same_as_next & (hashes[: len(anchors)] == anchors), bounds[:-1]
    )
    return (
        anchors[bounds[:-1]].view(np.int64),
        bounds[:-1],
        np.diff(bounds),
        may_self_repeat,
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    initial_width = 8 if length >= 8 else 1
    hashes = (sliding_uint64_view(data) if initial_width == 8 else data).astype(
        np.uint64
    )
    for shift in _get_doubling_shifts(initial_width, length):
        mixed = hashes[:-shift] * _HASH_MULTIPLIER
        mixed ^= mixed >> 29
        mixed += hashes[shift:]
        hashes = mixed
    return hashes * _HASH_MULTIPLIER


def _get_doubling_shifts(width: int, length: int) -> list[int]:
    """Return the shifts that combine overlapping spans of ``width`` items into ``length`` items."""
    shifts = []
    while width < length:
        shifts.append(min(width, length - width))
        width += shifts[-1]
    return shifts


def _search_shards(
    segments: DataFrame, salt: Column, length: int, num_shards: int
) -> DataFrame:
    """Return runs of windows that are ``repeated`` in their shard or forwarded with ``data``."""
    shard = pmod(xxhash64("anchor", salt), num_shards).alias("shard")
    schema = "key binary, start int, stop int, repeated boolean, data binary"
    return materialize_compressed(
        segments.select(
            "key", "data", "copies", salt.isNotNull().alias("salted"), shard
        )
        .repartition(get_shuffle_partitions(segments.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(lambda table: _search_shard(table, length), schema)
    )


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    concatenated, bounds = flatten(
        shard["data"].combine_chunks().cast(pa.large_binary())
    )
    data = np.insert(concatenated, bounds[1:], _SEPARATOR)
    segment_starts = bounds + np.arange(len(bounds))
    repeat_counts = np.stack(
        [np.diff(bounds) - length + 1, np.full(len(shard), length)], axis=1
    ).ravel()

    def expand_to_windows(values: np.ndarray) -> np.ndarray:
        """Repeat each segment's value at its window start positions, with zero elsewhere."""
        return np.repeat(
            np.stack([values, np.zeros_like(values)], axis=1).ravel(), repeat_counts
        )

    copies = np.minimum(shard["copies"].to_numpy(), 2).astype(np.int8)
    is_duplicate, is_first = _classify_windows(data, expand_to_windows(copies), length)
    is_forwarded = is_first & expand_to_windows(shard["salted"].to_numpy())

    run_bounds = np.flatnonzero(
        np.diff(is_duplicate, prepend=False) | np.diff(is_forwarded, prepend=False)
    )
    should_emit = (is_duplicate | is_forwarded)[run_bounds[:-1]]
    run_starts = run_bounds[:-1][should_emit]
    run_stops = run_bounds[1:][should_emit] + length - 1
    segment_indices = np.searchsorted(segment_starts, run_starts, "right") - 1
    forwarded_data = [
        data[start:stop].tobytes() if is_forwarded[start] else None
        for start, stop in zip(run_starts.tolist(), run_stops.tolist(), strict=True)
    ]
    return pa.table(
        {
            "key": shard["key"].take(segment_indices),
            "start": (run_starts - segment_starts[segment_indices]).astype(np.int32),
            "stop": (run_stops - segment_starts[segment_indices]).astype(np.int32),
            "repeated": is_duplicate[run_starts],
            "data": pa.array(forwarded_data, pa.binary()),
        }
    )


def _classify_windows(data: np.ndarray, copies: np.ndarray, length: int) -> np.ndarray:
    """Return two masks over positions: duplicate windows, and each window's first occurrence.

    Adjacent suffixes with a common prefix of at least ``length`` bytes start identical windows.
    """
    suffix_array = build_suffix_array(data)
    group_ids = (
        (compute_permuted_lcp(data, suffix_array) < length)
        .take(suffix_array)
        .cumsum(dtype=np.int32)
    )
    ranks = np.flatnonzero(copies.take(suffix_array) > 0)
    window_starts = suffix_array[ranks]
    group_starts = np.flatnonzero(np.diff(group_ids[ranks], prepend=0) != 0)
    occurrences = np.add.reduceat(
        copies.take(window_starts), group_starts, dtype=np.int32
    )
    masks = np.zeros((2, len(data)), bool)
    masks[0].put(
        window_starts,
        np.repeat(occurrences > 1, np.diff(group_starts, append=len(window_starts))),
    )
    masks[1].put(np.minimum.reduceat(window_starts, group_starts), True)
    return masks
