"""Euclidean k-nearest-neighbor search using one vantage-point tree per shard of vectors.

A routing tree built from a sample partitions the space into regions, and each vector is assigned
to a shard of its region. A query first searches its home region. The k-th distance found there
prunes other regions by the triangle inequality, and the query is routed only to those remaining.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, expr, lit, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from caregap.llm.documents import materialize_compressed
from caregap.llm.vantage_tree import VantagePointTree
from caregap.llm.workers import ship_library
from caregap.operators.joins import lookup_join
from caregap.operators.ranking import ascending, deduplicate_by_key, top_n_per_group
from caregap.session import get_shuffle_partitions

ArrowRows = pa.Table | pa.RecordBatch

SHARD_VALUES = 1 << 19
SAMPLE_VALUES = 1 << 22
LEAF_SIZE = 64

_SAMPLES_PER_SHARD = 32
_REGION_KEY = ["length", "region"]
_CELL_KEY = [*_REGION_KEY, "shard", "block"]

_VALID_VECTOR_SQL = """
    vec_id IS NOT NULL
    AND exists(embedding, value -> value != 0)
    AND forall(embedding, value -> abs(value) < double('infinity'))
"""


def find_nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = 1.0,
    shard_values: int = SHARD_VALUES,
    leaf_size: int = LEAF_SIZE,
    sample_values: int = SAMPLE_VALUES,
) -> DataFrame:
    """Return the ``k`` nearest neighbors of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. The result has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``distance``. A subtree is pruned if its triangle-inequality lower
    bound, times ``relaxation``, exceeds the current k-th distance. A factor of 1 gives exact
    search. Larger factors are faster, and each returned distance is at most that factor times the
    true distance at its rank; see :func:`compute_recall`.

    Distances are exact, in double precision, and ties are broken by the smaller id. Rows are
    dropped if the id is null or the vector is null, zero, or has a null or non-finite component. A
    query is compared only to vectors with the same dimension and a different id, and returns all
    of them if there are fewer than ``k``. Duplicate candidates are ranked separately; duplicate
    query ids are deduplicated, keeping the vector that sorts first. If either input is empty, so
    is the result.

    A task holds one shard of vectors and one block of queries, each limited to roughly
    ``shard_values`` components. Within a region, both are hash-partitioned by id and embedding, so
    identical vectors do not cause skew. Regions are built from a sample of at most
    ``sample_values`` components, which bounds the broadcast size. Every vector is indexed, and
    exact search results do not depend on the sample.
    """
    if relaxation < 1 or min(k, shard_values, leaf_size, sample_values) < 1:
        raise ValueError("k, relaxation and all sizes must be at least 1")
    spark = vectors.sparkSession
    ship_library(spark)
    routing_trees = spark.sparkContext.broadcast(
        _build_routing_trees(
            _filter_valid_vectors(vectors), shard_values, sample_values
        )
    )
    candidates = materialize_compressed(
        _assign_home_region(_filter_valid_vectors(vectors), routing_trees)
    )
    unique_queries = deduplicate_by_key(
        _filter_valid_vectors(queries), ["vec_id"], ascending("embedding")
    )
    home_queries = materialize_compressed(
        _assign_home_region(unique_queries, routing_trees)
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, relaxation, leaf_size)

    def search_regions(routed_queries: DataFrame) -> DataFrame:
        shards, blocks = _group_by_cell(candidates, routed_queries, shard_values)
        schema = "query_id long, vec_id long, distance double"
        return shards.cogroup(blocks).applyInArrow(search_shard, schema)

    def select_top_k(matches: DataFrame) -> DataFrame:
        return top_n_per_group(
            matches, ["query_id"], ascending("distance", "vec_id"), k, "rank"
        )

    home_neighbors = materialize_compressed(
        select_top_k(search_regions(home_queries.withColumn("limit", lit(math.inf))))
    )
    kth_distances = home_neighbors.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "distance AS limit"
    )
    bounded_queries = (
        home_queries.withColumnRenamed("region", "home")
        .join(kth_distances, "vec_id", "left")
        .fillna(math.inf, "limit")
        .withColumn("reach", col("limit") / relaxation)
    )
    other_neighbors = search_regions(
        materialize_compressed(
            _route_to_regions(bounded_queries, routing_trees).filter("region != home")
        )
    )
    neighbors = select_top_k(home_neighbors.drop("rank").unionByName(other_neighbors))
    return neighbors.select("query_id", "rank", "vec_id", "distance")


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbors in ``approximate``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = approximate.select(*join_keys, lit(1).alias("hit")).distinct()
    recall = exact.join(hits, join_keys, "left").agg(avg(zeroifnull("hit"))).first()[0]
    return 1.0 if recall is None else recall


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return df.filter(_VALID_VECTOR_SQL).selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS length"
    )


def _build_routing_trees(
    df: DataFrame, shard_values: int, sample_values: int
) -> dict[int, VantagePointTree]:
    """Build one tree per sampled vector dimension, whose leaves are regions of about one shard."""
    count, total_values, max_length = df.selectExpr(
        "count(*)", "sum(length)", "max(length)"
    ).first()
    if not count or total_values <= shard_values:
        return {}
    sample_size = min(
        count,
        _SAMPLES_PER_SHARD * total_values // shard_values,
        sample_values // max_length,
    )
    sample_key = pmod(xxhash64("vec_id", "embedding"), 1 << 52) / (1 << 52)
    # Pre-filter so that the task selecting the lowest sample keys does not grow with the input.
    sample = (
        df.filter(sample_key * count < 2 * sample_size)
        .distinct()
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()
    )
    return {
        length: VantagePointTree(
            np.arange(len(group)),
            _to_embedding_matrix(group),
            math.ceil(sample_size / count * shard_values / length),
        )
        for length, group in _group_by_length(sample)
    }


def _assign_home_region(df: DataFrame, atlas: Broadcast) -> DataFrame:
    """Add the ``region`` that contains each row's vector."""
    return _route_to_regions(df.withColumn("reach", lit(-math.inf)), atlas).drop(
        "reach"
    )


def _route_to_regions(df: DataFrame, atlas: Broadcast) -> DataFrame:
    """Emit each row for its home ``region`` and every other region within the radius ``reach``."""
    return df.mapInArrow(
        partial(_route_batches, atlas), StructType([*df.schema]).add("region", "long")
    )


def _route_batches(
    atlas: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route rows to regions. Vectors whose dimension has no routing tree share a single region."""
    for length, rows in (
        group for batch in batches for group in _group_by_length(batch)
    ):
        routes = [(0, np.arange(len(rows)))]
        if tree := atlas.value.get(length):
            routes = tree.leaves_near(
                _to_embedding_matrix(rows), rows["reach"].to_numpy()
            )
        for region, row_indices in routes:
            yield rows.take(row_indices).append_column(
                "region", pa.repeat(region, len(row_indices))
            )


def _group_by_cell(
    candidates: DataFrame, routed_queries: DataFrame, shard_values: int
) -> tuple[GroupedData, GroupedData]:
    """Group both inputs for a cogroup of every candidate shard and query block in each region."""
    num_buckets = ceil(F.sum("length") / shard_values)
    shard_counts = candidates.groupBy(*_REGION_KEY).agg(num_buckets.alias("shards"))
    bucket_counts = materialize_compressed(
        routed_queries.groupBy(*_REGION_KEY)
        .agg(num_buckets.alias("blocks"))
        .join(shard_counts, _REGION_KEY)
    )

    def bucket_and_replicate(
        df: DataFrame, bucket_col: str, replica_col: str
    ) -> GroupedData:
        return (
            lookup_join(df, bucket_counts, _REGION_KEY, "inner")
            .withColumn(
                bucket_col, pmod(xxhash64("embedding", "vec_id"), f"{bucket_col}s")
            )
            .withColumn(replica_col, expr(f"explode(sequence(0L, {replica_col}s - 1))"))
            .drop("shards", "blocks")
            .repartition(get_shuffle_partitions(df.sparkSession), *_CELL_KEY)
            .groupBy(*_CELL_KEY)
        )

    return bucket_and_replicate(candidates, "shard", "block"), bucket_and_replicate(
        routed_queries, "block", "shard"
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, relaxation: float, leaf_size: int
) -> pa.Table:
    if not len(shard) or not len(block):
        empty_ids = np.empty(0, np.int64)
        return pa.table(
            {"query_id": empty_ids, "vec_id": empty_ids, "distance": np.empty(0)}
        )
    query_ids = block["vec_id"].to_numpy()
    tree = VantagePointTree(
        shard["vec_id"].to_numpy(), _to_embedding_matrix(shard), leaf_size
    )
    result = tree.search(
        query_ids, _to_embedding_matrix(block), k, relaxation, block["limit"].to_numpy()
    )
    is_match = np.isfinite(result.distances)
    return pa.table(
        {
            "query_id": np.repeat(query_ids, is_match.sum(axis=1)),
            "vec_id": result.neighbors[is_match],
            "distance": result.distances[is_match],
        }
    )


def _group_by_length(rows: ArrowRows) -> Iterator[tuple[int, ArrowRows]]:
    lengths = rows["length"].to_numpy()
    return (
        (length, rows.filter(lengths == length))
        for length in np.unique(lengths).tolist()
    )


def _to_embedding_matrix(rows: ArrowRows) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
