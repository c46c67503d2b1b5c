"""Stratified sharding: equal-sized shards that preserve the source distribution of the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, to_json, xxhash64

from caregap.llm.documents import digest, pack_rows, materialize_compressed, unpack_rows
from caregap.operators.joins import HOT_KEY_ROWS, SaltedKey, lookup_join
from caregap.operators.ranking import ascending, deduplicate_by_key, add_row_numbers
from caregap.sources.files import escape_glob


def assign_stratified_shards(
    docs: DataFrame, num_shards: int, stratum: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it.

    Rows in each stratum are ordered by a seeded hash of ``doc_id``, and the row with rank r of n
    gets the fractional rank (r - 1/2) / n. A global sort on that value spreads each stratum evenly,
    so any contiguous range has the same distribution as the corpus. The sorted rows are split into
    shards whose row counts differ by at most one. No stratum or shard is sorted in a single task.

    Null is treated as its own stratum. Rows with equal or null ids are ordered by content, and
    duplicate rows are distributed like distinct ones. If there are fewer rows than shards, some
    shards are empty. The result is independent of the input partitioning.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    # JSON distinguishes nulls and separators from text; the cast keeps the microseconds JSON drops.
    serialized_row = concat(to_json("row"), col("row").cast("string"))
    packed_rows = pack_rows(docs).withColumn("key", digest(serialized_row))
    stratum_col = struct(col("row")[stratum].alias("value")).alias("stratum")
    row_counts = materialize_compressed(
        packed_rows.groupBy("key", stratum_col, "row.doc_id").count()
    )
    stratum_sizes = materialize_compressed(
        row_counts.groupBy("stratum").agg(F.sum("count").alias("size"))
    )
    total_rows, max_copies = (
        n or 0 for n in row_counts.agg(F.sum("count"), F.max("count")).first()
    )

    hashed = row_counts.selectExpr("*", "explode(sequence(1L, count)) AS copy").select(
        "stratum", xxhash64(lit(seed), "doc_id", "copy").alias("draw"), "key", "copy"
    )
    ranked = add_row_numbers(hashed, ["stratum"], ascending("draw", "key", "copy"))
    fractional_ranks = materialize_compressed(
        SaltedKey.count(stratum_sizes, ["stratum"], "size")
        .join(ranked, stratum_sizes, ["position"])
        .selectExpr(
            "(double(position) - 0.5D) / size AS fraction", "draw", "key", "copy"
        )
    )
    assignments = (
        add_row_numbers(
            fractional_ranks, [], ascending("fraction", "draw", "key", "copy")
        )
        .selectExpr("key", "position - 1 AS place")
        .selectExpr("*", f"place * {num_shards} DIV {total_rows} AS shard")
        .selectExpr(
            "*",
            f"place - (shard * {total_rows} + {num_shards - 1}) DIV {num_shards} AS slot",
        )
    )
    distinct_rows = deduplicate_by_key(packed_rows, ["key"], ascending("key")).hint(
        "merge"
    )
    # Splitting a skewed key costs a second shuffle of the texts, so only do it for hot keys.
    if max_copies >= HOT_KEY_ROWS:
        sharded_docs = lookup_join(assignments, distinct_rows, ["key"])
    else:
        sharded_docs = assignments.join(distinct_rows, "key", "left")
    return unpack_rows(
        sharded_docs, {"shard": col("shard").cast("int"), "slot": col("slot")}
    )


def write_shards(sharded_docs: DataFrame, folder: str) -> DataFrame:
    """Write the output of :func:`assign_stratified_shards` as Parquet, partitioned by shard.

    ``folder`` must not exist yet. Each shard is written by multiple tasks, and its files are in
    slot order when sorted by name. Returns the rows read back from those files. ``sharded_docs`` is
    evaluated twice, so it should be materialized.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(folder, compression="zstd")
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        escape_glob(folder)
    )
