"""License detection by hashing normalized text, using only built-in Spark functions.

Normalization follows the SPDX matching guidelines: case, punctuation, whitespace, list markers,
copyright lines and spelling variants are ignored, and all other words must match.
"""

import json
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    expr,
    from_json,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    unhex,
)

from caregap.llm.documents import digest, document_key, materialize_compressed
from caregap.llm.known_licenses import LONG_LICENSE_DIGESTS, build_license_variants

# Limits the broadcast to a few megabytes. Larger catalogs use a shuffle join.
MAX_BROADCAST_DIGESTS = 100_000

# Maps words that the guidelines treat as equivalent to their canonical form. "And" is dropped
# because it is equivalent to "&", which is stripped as punctuation.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "and": "",
    "authorisation": "authorization",
    "authorised": "authorized",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
}

# Require a copyright symbol, year or year placeholder, so that lines that merely start with
# "copyright" do not match. An "all rights reserved" on the next line is part of the notice.
_COPYRIGHT_LINE = (
    r"(?:copyright[ :]*+(?:\(c\)|©|\d{4}|[<\[{])|(?:\(c\)|©) *+\d{4}).*+"
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved[^\p{L}\p{N}\n]*+$)?"
)
_LIST_MARKER = r"(?:\d{1,2}|[a-z])[.)](?=\h)"
_IGNORED_TEXT_PATTERN = (
    rf"(?m)^[^\p{{L}}\p{{N}}\n©(]*+(?:{_COPYRIGHT_LINE}|\(?{_LIST_MARKER})"
)


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match each document's full text, paragraphs and lines against a license catalog.

    ``catalog`` has one row per license variant, with ``license`` and ``text`` columns. It defaults
    to :func:`load_builtin_catalog` plus the digests of long licenses such as the GPL. The result
    has one row per document:

    - ``doc_id``;
    - ``digest``: hex digest of the full normalized text, for grouping unknown licenses;
    - ``text_license``: the license matching the full text, if any; the smallest name on a tie;
    - ``licenses``: all licenses matching the full text, a paragraph or a line, sorted.

    Licenses that are only mentioned within a line, or whose text was modified, are not detected.
    Null and empty texts get the digest of the empty string and no license. Rows with the same id
    and text are deduplicated. Catalog rows that contain a null or have no words are ignored.
    """
    digests = (
        _load_builtin_digests(docs.sparkSession)
        if catalog is None
        else _compute_catalog_digests(catalog)
    )
    digests = materialize_compressed(digests.distinct())
    if digests.count() <= MAX_BROADCAST_DIGESTS:
        digests = broadcast(digests)

    paragraphs = transform(
        split(concat_ws(" ", "lines"), "  "),
        lambda paragraph: replace(paragraph, lit(" ")),
    )
    segments = array_remove(concat(paragraphs, "lines"), "")
    match_units = array_distinct(array_prepend(segments, concat_ws("", "lines")))
    return (
        docs.select(document_key(), "doc_id", _normalize_lines().alias("lines"))
        .select("key", "doc_id", posexplode(match_units).alias("number", "unit"))
        .select("key", "doc_id", "number", digest(col("unit")).alias("digest"))
        .join(digests, "digest", "left")
        .filter("number = 0 OR license IS NOT NULL")
        .groupBy("key", "doc_id")
        .agg(
            expr("lower(hex(min(digest) FILTER (WHERE number = 0))) AS digest"),
            expr("min(license) FILTER (WHERE number = 0) AS text_license"),
            expr("sort_array(collect_set(license)) AS licenses"),
        )
        .drop("key")
    )


def load_builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog of short licenses, standard headers and notices."""
    variants = from_json(
        lit(json.dumps(build_license_variants())), "map<string, array<string>>"
    )
    per_license = spark.range(0, 1, 1, 1).select(
        explode(variants).alias("license", "texts")
    )
    return per_license.select("license", explode("texts").alias("text"))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog from text files named after their license, such as SPDX's ``MIT.txt``."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "regexp_replace(_metadata.file_name, '[.]txt$', '') AS license", "value AS text"
    )


def _compute_catalog_digests(catalog: DataFrame) -> DataFrame:
    return (
        catalog.select("license", concat_ws("", _normalize_lines()).alias("wording"))
        .filter("license IS NOT NULL AND wording != ''")
        .select("license", digest(col("wording")).alias("digest"))
    )


def _load_builtin_digests(spark: SparkSession) -> DataFrame:
    license_by_digest = create_map(
        *map(lit, chain.from_iterable(LONG_LICENSE_DIGESTS.items()))
    )
    long_licenses = spark.range(0, 1, 1, 1).select(
        explode(license_by_digest).alias("hex", "license")
    )
    return _compute_catalog_digests(load_builtin_catalog(spark)).union(
        long_licenses.select("license", unhex("hex"))
    )


def _normalize_lines() -> Column:
    """Split ``text`` into lines and concatenate the normalized words of each line."""
    spellings = create_map(*map(lit, chain.from_iterable(EQUIVALENT_SPELLINGS.items())))

    def normalize_line(line: Column) -> Column:
        words = regexp_extract_all(line, lit(r"[\p{L}\p{N}]+"), 0)
        return concat_ws(
            "", transform(words, lambda word: coalesce(spellings[word], word))
        )

    text = replace(lower(coalesce("text", lit(""))), lit("\r\n"), lit("\n"))
    return transform(
        split(regexp_replace(text, _IGNORED_TEXT_PATTERN, ""), "\n"), normalize_line
    )
