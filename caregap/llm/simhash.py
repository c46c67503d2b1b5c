"""Near-duplicate detection with SimHash (Charikar, 2002), using exact tiled comparison.

Distinct fingerprints are grouped into tiles by population count (popcount). Hamming distances
between two tiles are computed with XOR and bit counts. Tile pairs whose popcounts differ by more
than the radius are skipped, since they cannot contain a match.

That alone prunes only about half of all pairs, so tiles are also partitioned into regions (LSH
buckets). Given ``radius + 1`` disjoint bands of bits, two matching fingerprints agree on at least
one band, so bucketing by each band misses no matches. The band width is chosen to keep regions near
``region_size``, which makes the work scale linearly with the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    isnull,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from caregap.llm.documents import (
    document_key,
    pack_rows,
    materialize_compressed,
    unpack_rows,
)
from caregap.llm.workers import bytes_udf, ship_library
from caregap.operators.graph import connected_components
from caregap.operators.joins import SaltedKey, lookup_join
from caregap.operators.ranking import deduplicate_by_key
from caregap.session import get_shuffle_partitions

HASH_SEED = 42

# Batch sizes chosen so that per-bit counts fit in uint16 and distances fit in the CPU cache.
_HASHES_PER_COUNT = 65_535
_COMPARISON_BATCH_ROWS = 32


@dataclass(frozen=True)
class SimHash:
    """Clusters documents whose 64-bit fingerprints are within Hamming distance ``radius``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null or blank text has fingerprint zero, which
    is matched like any other. ``tile_size`` and ``region_size`` affect only the execution plan.
    """

    shingle_words: int = 3
    radius: int = 3
    tile_size: int = 2048
    region_size: int = 16_384

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.tile_size, self.region_size) < 1:
            raise ValueError(
                "shingle_words, tile_size and region_size must be positive"
            )
        if not 0 <= self.radius < 64:
            raise ValueError("radius must be between 0 and 63")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

        ``component_id`` is the smallest id in the connected component, or null if all of its ids
        are null. Duplicate rows are preserved, and empty input produces empty output.
        """
        doc_fingerprints = self._fingerprints(docs)
        distinct_fingerprints = self._distinct(doc_fingerprints)
        salted_key = SaltedKey.count(distinct_fingerprints, ["fingerprint"], "copies")
        return salted_key.join(
            doc_fingerprints, self._leaders(distinct_fingerprints), ["key"]
        ).selectExpr("doc_id", "fingerprint", "leader.doc_id AS component_id")

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each group. Nulls sort last; ties keep one row."""
        representatives = self._leaders(self._distinct(self._fingerprints(docs)))
        representative_keys = representatives.filter("first = leader").select(
            "leader.key"
        )
        distinct_rows = deduplicate_by_key(
            pack_rows(docs, document_key()), ["key"], [F.hash(to_json("row"))]
        )
        return unpack_rows(distinct_rows.join(representative_keys, "key", "left_semi"))

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges ``a``, ``b`` that span each component of distinct ``fingerprint`` values.

        Each tile pair emits only a spanning forest of its matches, so a cluster of near-duplicates
        produces roughly one row per member. ``fingerprints`` is evaluated more than once.
        """
        spark = fingerprints.sparkSession
        ship_library(spark)
        tiles = materialize_compressed(self._tiles(fingerprints))
        tile_keys = tiles.select("tile", "tile.region", "tile.ones")
        candidate_tiles = tile_keys.selectExpr(
            "tile AS other",
            "region",
            f"explode(sequence(ones - {self.radius}, ones)) AS ones",
        )
        tile_pairs = (
            tile_keys.join(candidate_tiles, ["region", "ones"])
            .filter("tile <= other")
            .join(tiles, "tile")
            .join(tiles.toDF("other", "other_members"), "other")
            .repartition(get_shuffle_partitions(spark), "tile", "other")
            .select("members", "other_members")
        )
        return tile_pairs.mapInArrow(
            partial(_compare_tiles, self.radius), "a long, b long"
        ).distinct()

    def _fingerprints(self, docs: DataFrame) -> DataFrame:
        fingerprint_udf = bytes_udf(
            docs.sparkSession,
            partial(_compute_fingerprints, self.shingle_words),
            "long",
        )
        return materialize_compressed(
            docs.select(
                "doc_id", document_key(), fingerprint_udf("text").alias("fingerprint")
            )
        )

    @staticmethod
    def _distinct(doc_fingerprints: DataFrame) -> DataFrame:
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
        return materialize_compressed(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min(sort_key).alias("first"), count("*").alias("copies")
            )
        )

    def _leaders(self, distinct_fingerprints: DataFrame) -> DataFrame:
        """Return each ``fingerprint`` with its ``first`` document and its component's ``leader``.

        The leader is the component's representative: the minimum ``first`` among its fingerprints.
        """
        components = connected_components(self.links(distinct_fingerprints)).toDF(
            "fingerprint", "component"
        )
        members = materialize_compressed(
            components.join(distinct_fingerprints, "fingerprint")
        )
        representatives = members.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        assignments = lookup_join(members, representatives, ["component"]).select(
            "fingerprint", "leader"
        )
        return distinct_fingerprints.join(
            assignments, "fingerprint", "left"
        ).selectExpr("fingerprint", "first", "coalesce(leader, first) AS leader")

    def _tiles(self, fingerprints: DataFrame) -> DataFrame:
        """Return each ``tile`` with its ``members``. Large popcount groups span several tiles."""
        num_bands = self.radius + 1
        num_regions = max(1, fingerprints.count() / self.region_size)
        band_bits = min(math.ceil(math.log2(num_regions)), 64 // num_bands)
        region_sql = (
            f"shiftright(fingerprint, lane * {band_bits}) & {(1 << band_bits) - 1}"
        )
        bucketed = fingerprints.selectExpr(
            "fingerprint",
            f"explode(sequence(0, {num_bands - 1 if band_bits else 0})) AS lane",
        ).selectExpr(
            "fingerprint",
            f"({region_sql}) * {num_bands} + lane AS region",
            "bit_count(fingerprint) AS ones",
        )
        group_cols = ["region", "ones"]
        tile_counts = bucketed.groupBy(*group_cols).agg(
            ceil(count("*") / self.tile_size).alias("parts")
        )
        tile_key = struct(
            *group_cols, pmod(xxhash64("fingerprint"), "parts").alias("part")
        )
        return (
            lookup_join(bucketed, tile_counts, group_cols)
            .groupBy(tile_key.alias("tile"))
            .agg(collect_list("fingerprint").alias("members"))
        )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a UTF-8 text's SimHash: the bits set in over half of its XXH64 shingle hashes."""
    words = text.lower().split()
    shifted_words = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(
            xxh64_intdigest,
            map(b" ".join, zip(*shifted_words, strict=False)),
            repeat(HASH_SEED),
        ),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprints = [fingerprint(text, shingle_words) for text in texts.to_pylist()]
    return pa.array(np.array(fingerprints, np.uint64).view(np.int64))


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [
            _build_spanning_forest(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
            for left, right in zip(*batch.columns, strict=True)
        ]
        yield pa.record_batch(list(np.concatenate(forests, axis=1)), names=["a", "b"])


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Return a 2 x N array of edges from matched fingerprints to their root in this tile pair."""
    members = np.concatenate([left, right])
    roots = np.arange(len(members))
    for start in range(0, len(left), _COMPARISON_BATCH_ROWS):
        diff_bits = (left[start : start + _COMPARISON_BATCH_ROWS, None] ^ right).view(
            np.uint64
        )
        matches = np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        if len(matches):
            rows, columns = np.divmod(matches, len(right))
            _union_components(roots, start + rows, len(left) + columns)
    edges = np.stack([members, members[roots]])
    return edges[:, edges[0] != edges[1]]


def _union_components(
    roots: np.ndarray, left_nodes: np.ndarray, right_nodes: np.ndarray
) -> None:
    """Union the components of each node pair in place, with full path compression."""
    while (
        (left_roots := roots[left_nodes]) != (right_roots := roots[right_nodes])
    ).any():
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
