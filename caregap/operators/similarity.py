"""Exact edit-distance join that uses signature blocking to limit the candidate pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, levenshtein

from caregap.operators.columns import union_by_name
from caregap.operators.joins import lookup_join
from caregap.session import repartition_evenly

MAX_EDITS = 2

# Deletion variants are very selective, but their count grows quadratically with string length.
_MAX_DELETION_LENGTH = 30


def fuzzy_join(
    queries: DataFrame,
    words: DataFrame,
    on: Sequence[str],
    query_col: str,
    word_col: str,
) -> DataFrame:
    """Join rows with equal ``on`` keys whose strings are within two edits, adding ``distance``.

    Blocking misses no matches. Short words use deletion signatures: two strings within two edits
    become equal after deleting at most two characters from each. Long words use segment
    signatures: two edits leave at least one of three segments unchanged. In both inputs, strings
    should be unique within ``on``.
    """
    limit = _MAX_DELETION_LENGTH
    word_signatures = [
        _build_deletion_signatures(words.filter(length(word_col) <= limit), word_col),
        _build_segment_signatures(
            words.filter(length(word_col) > limit), word_col, leeway=0
        ),
    ]
    query_signatures = [
        _build_deletion_signatures(
            queries.filter(length(query_col) <= limit + MAX_EDITS), query_col
        ),
        _build_segment_signatures(
            queries.filter(length(query_col) > limit - MAX_EDITS),
            query_col,
            leeway=MAX_EDITS,
        ),
    ]
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast a
    # table about 100x larger than estimated.
    return (
        lookup_join(
            union_by_name(query_signatures),
            union_by_name(word_signatures).hint("merge"),
            [*on, "_signature"],
            "inner",
        )
        .drop("_signature")
        .distinct()
        .withColumn("distance", levenshtein(query_col, word_col, MAX_EDITS))
        .filter("distance >= 0")
    )


def _build_deletion_signatures(df: DataFrame, text_col: str) -> DataFrame:
    """Hash each variant with characters i and j deleted. Positions past the end delete nothing."""
    variant = f"overlay(overlay({text_col}, '', _j, 1), '', _i, 1)"
    return (
        repartition_evenly(df)
        .selectExpr("*", f"explode(sequence(1, length({text_col}) + 1)) AS _i")
        .selectExpr("*", f"explode(sequence(_i + 1, length({text_col}) + 2)) AS _j")
        .selectExpr(*df.columns, f"xxhash64({variant}) AS _signature")
    )


def _build_segment_signatures(df: DataFrame, text_col: str, leeway: int) -> DataFrame:
    """Hash the three segments of a string for each word length and shift within ``leeway``."""
    start = "int(_third * _n div 3)"
    end = "int((_third + 1) * _n div 3)"
    segment = f"substr({text_col}, greatest({start} + _shift, 0) + 1, {end} - {start})"
    lengths = f"sequence(length({text_col}) - {leeway}, length({text_col}) + {leeway})"
    return (
        df.selectExpr("*", f"explode({lengths}) AS _n")
        .selectExpr("*", "explode(sequence(0, 2)) AS _third")
        .selectExpr("*", f"explode(sequence(-{leeway}, {leeway})) AS _shift")
        .selectExpr(*df.columns, f"xxhash64(_n, _third, {segment}) AS _signature")
    )
