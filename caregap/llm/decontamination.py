"""Detect benchmark contamination in training documents, tolerating word substitutions.

A spaced seed (Ma, Tromp and Li, 2002) hashes the words at the 1 positions of a mask, so words at
the 0 positions may differ. Documents and benchmark items are joined on their seeds, and each hit
is then verified by comparing the surrounding words. Only built-in Spark functions are used.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, expr, struct

from caregap.llm.documents import (
    document_key,
    materialize_compressed,
    exclude_documents,
)
from caregap.operators.joins import lookup_join

# About 50 MB as a hash table. Larger benchmarks fall back to a shuffle join.
MAX_BROADCAST_SEEDS = 1_000_000

_WORDS_SQL = r"regexp_extract_all(lower(text), r'[\p{L}\p{M}\p{N}]+', 0)"

# For each alignment, slice the document words aligned with the item, from item position `first`.
_ALIGNED_WORDS_SQL = """
    transform(alignments, this -> named_struct(
        'item', this.item,
        'shift', this.shift,
        'first', greatest(0, -this.shift),
        'facing', slice(words, greatest(0, this.shift) + 1, this.length + least(0, this.shift))))
"""


@dataclass(frozen=True)
class SpacedSeedMatcher:
    """Matches ``window`` consecutive words to an item, allowing up to ``substitutions`` mismatches.

    Text is lowercased and tokenized into runs of letters and digits. An item shorter than
    ``window`` must match exactly and in full, and an item shorter than every mask never matches.
    Null and empty texts have no words. Both inputs are deduplicated on ID and text, and null IDs
    are preserved. An empty benchmark produces no matches.

    Raises:
        ValueError: For some combination of substituted positions, none of the ``masks`` would
            detect the overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1011111", "1110001101")
    most_broadcast_seeds: int = MAX_BROADCAST_SEEDS

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window:
            raise ValueError("substitutions must be at least 0 and fewer than window")
        if not all("1" in mask and set(mask) <= {"0", "1"} for mask in self.masks):
            raise ValueError("A mask consists of ones, at least one, and zeros")
        seed_positions = [
            {shift + offset for offset in _get_set_bit_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(substituted) for positions in seed_positions
            ):
                raise ValueError(
                    f"No mask finds an overlap whose words {substituted} were replaced"
                )

    def overlaps(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return one row per matching alignment of an item (``item_id``, ``text``) with a document.

        Each row has the document's ``key`` and ``doc_id``, the ``item_id``, the overlap's 0-based
        word offsets ``doc_start`` and ``item_start``, its length ``n_words``, and the number of
        matching words ``n_equal``.

        Only the words aligned with an item are shuffled for verification, so a document that
        contains a whole benchmark is shuffled roughly once rather than once per item.
        """
        items_df = materialize_compressed(
            benchmark_df.select(
                document_key("item_id"), "item_id", expr(_WORDS_SQL).alias("words")
            )
            .filter("size(words) > 0")
            .distinct()
        )
        item_seeds_df = materialize_compressed(
            self._seeds(items_df).toDF("item", "length", "item_position", "seed")
        )
        distinct_seeds_df = materialize_compressed(
            item_seeds_df.select("seed").distinct()
        )
        if distinct_seeds_df.count() <= self.most_broadcast_seeds:
            distinct_seeds_df = broadcast(distinct_seeds_df)

        texts_df = docs_df.select(document_key(), "doc_id", "text")
        doc_seeds_df = self._seeds(
            texts_df.selectExpr("key", f"{_WORDS_SQL} AS words")
        ).drop("length")
        hits_df = materialize_compressed(
            doc_seeds_df.join(distinct_seeds_df, "seed", "left_semi").distinct()
        )
        alignments_df = materialize_compressed(
            lookup_join(hits_df, item_seeds_df, ["seed"], "inner")
            .withColumn("shift", col("position") - col("item_position"))
            .groupBy("key")
            .agg(collect_set(struct("item", "length", "shift")).alias("alignments"))
        )
        candidates_df = (
            texts_df.join(alignments_df, "key")
            .selectExpr("key", "doc_id", "alignments", f"{_WORDS_SQL} AS words")
            .selectExpr("key", "doc_id", f"inline({_ALIGNED_WORDS_SQL})")
        )
        return self._verify(candidates_df, items_df).distinct()

    def report(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated``, ``item_ids`` and ``longest_overlap`` per document."""
        overlap_summary_df = (
            self.overlaps(docs_df, benchmark_df)
            .groupBy("key")
            .agg(
                collect_set("item_id").alias("items"), F.max("n_words").alias("longest")
            )
        )
        return (
            docs_df.select(document_key(), "doc_id")
            .distinct()
            .join(overlap_summary_df, "key", "left")
            .selectExpr(
                "doc_id",
                "longest IS NOT NULL AS contaminated",
                "sort_array(coalesce(items, array())) AS item_ids",
                "zeroifnull(longest) AS longest_overlap",
            )
        )

    def drop_contaminated(
        self, docs_df: DataFrame, benchmark_df: DataFrame
    ) -> DataFrame:
        """Drop documents that overlap any benchmark item, preserving all columns."""
        return exclude_documents(
            docs_df, materialize_compressed(self.overlaps(docs_df, benchmark_df))
        )

    def _seeds(self, tokenized_df: DataFrame) -> DataFrame:
        """Return ``key``, ``length`` (in words), ``position`` and ``seed`` wherever a mask fits."""
        seed_exprs = [
            f"if(position + {len(mask)} <= size(hashes), xxhash64({mask_index}, "
            + ", ".join(
                f"hashes[position + {offset}]" for offset in _get_set_bit_offsets(mask)
            )
            + "), NULL)"
            for mask_index, mask in enumerate(self.masks)
        ]
        return (
            tokenized_df.selectExpr(
                "key", "transform(words, word -> xxhash64(word)) AS hashes"
            )
            .selectExpr("*", "size(hashes) AS length")
            .selectExpr("*", "explode(sequence(0, length)) AS position")
            .selectExpr("*", f"explode(array({', '.join(seed_exprs)})) AS seed")
            .drop("hashes")
            .filter("seed IS NOT NULL")
        )

    def _verify(self, candidates_df: DataFrame, items_df: DataFrame) -> DataFrame:
        """Compare the aligned words and keep candidates that have enough matches in one window.

        ``equal`` holds the item positions whose words match. ``dense`` holds the indices into
        ``equal`` that start a window with enough matches. Rows with an empty ``dense`` are dropped.
        """
        return (
            lookup_join(
                candidates_df,
                items_df.withColumnRenamed("key", "item"),
                ["item"],
                "inner",
            )
            .selectExpr(
                "*",
                "first + size(facing) AS stop",
                f"least(size(words), {self.window}) AS span",
                f"if(span < {self.window}, span, span - {self.substitutions}) AS needed",
            )
            .selectExpr(
                "*",
                "filter(sequence(first, stop - 1), i -> words[i] = facing[i - first]) AS equal",
            )
            .selectExpr(
                "*",
                """filter(sequence(0, size(equal)), i -> stop - first >= span
                          AND get(equal, i + needed - 1) - get(equal, i) < span) AS dense""",
            )
            .selectExpr("*", "explode(slice(dense, 1, 1)) AS opening")
            .selectExpr("*", "array_max(dense) AS closing")
            .selectExpr(
                "key",
                "doc_id",
                "item_id",
                "equal[opening] + shift AS doc_start",
                "equal[opening] AS item_start",
                "equal[closing + needed - 1] - equal[opening] + 1 AS n_words",
                "closing + needed - opening AS n_equal",
            )
        )


def _get_set_bit_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]
