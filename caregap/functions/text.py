"""Cleaning and normalization of free text and place names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    collate,
    initcap,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    trim,
    when,
)

from caregap.functions import ColumnOrName, as_column

# Case-sensitive placeholders that the registries use for missing values.
NULL_TOKENS = ("", "NA", "N/A", "NULL")

# Place-type designators that are excluded from join keys.
PLACE_STOP_WORDS = ("county", "cnty")

# Matches any run of Unicode whitespace except a single space before a word, which is already clean.
_IRREGULAR_WHITESPACE_PATTERN = r"(?U)(?! \S)\s+"

# Fast path: matches ASCII words separated by single spaces, excluding null tokens. Most values
# match, and the check is much cheaper than cleaning them.
_CLEAN_TEXT_PATTERN = rf"\A(?!(?:{'|'.join(NULL_TOKENS)})\z)[!-~]++(?: [!-~]++)*+\z"


def strip_blanks(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and tabs, but no other whitespace."""
    return btrim(text, lit(" \t"))


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def is_missing(text: Column) -> Column:
    """Check whether a string is null or empty. Never returns null."""
    return text.isNull() | (text == "")


def tokens_to_null(text: ColumnOrName, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Trim spaces and tabs, then convert missing-value tokens to null."""
    stripped = strip_blanks(text)
    return when(~stripped.isin(*tokens), stripped)


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "))


def clean_text(text: ColumnOrName) -> Column:
    """Convert null tokens to null and normalize whitespace.

    Applied to every raw registry value. The result may be an empty string.
    """
    text = as_column(text)
    return when(text.rlike(_CLEAN_TEXT_PATTERN), text).otherwise(
        normalize_whitespace(tokens_to_null(text))
    )


def title_case(text: ColumnOrName) -> Column:
    """Capitalize by Unicode word boundaries: a hyphen starts a word, an apostrophe does not."""
    return initcap(collate(text, "UNICODE")).cast("string")


def normalize_place_name(
    name: ColumnOrName, stop_words: Sequence[str] = PLACE_STOP_WORDS
) -> Column:
    """Lowercase a place name and remove periods, stop words and extra whitespace. May be empty."""
    stop_word_pattern = rf"(?U)\b(?<!\w['’])(?:{'|'.join(stop_words)})\b(?!['’]\w)"
    return normalize_whitespace(
        regexp_replace(replace(lower(name), lit(".")), stop_word_pattern, "")
    )


def tidy_place_name(name: ColumnOrName) -> Column:
    """Apply :func:`normalize_place_name` and convert the result to title case."""
    return title_case(normalize_place_name(name))


def place_key(name: ColumnOrName) -> Column:
    """Build the join key for a place name: ``DE VARN Cnty.`` -> ``De Varn``.

    A name that is empty after normalization becomes null, so it never matches in a join.
    """
    return empty_to_null(tidy_place_name(name))
