"""Normalization of identifiers, phone numbers, ZIPs and county codes. All remain strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_like,
    regexp_replace,
    substring,
    upper,
    when,
)

from caregap.functions import ColumnOrName
from caregap.functions.text import clean_text, empty_to_null, tokens_to_null

ZIP_WIDTH = 5
STATE_CODE_WIDTH = 2
GEOID_WIDTH = 7


def digits_only(text: ColumnOrName) -> Column:
    """Remove all characters except 0-9. The result may be an empty string."""
    return regexp_replace(text, "[^0-9]+", "")


def provider_key(text: ColumnOrName) -> Column:
    """Return the digits of a certification number, or null if it has none."""
    return empty_to_null(digits_only(text))


def alphanumeric_key(text: ColumnOrName) -> Column:
    """Build a key like :func:`provider_key`, but keep letters and uppercase them."""
    has_digits = regexp_like(text, lit("[0-9]"))
    return when(has_digits, regexp_replace(upper(text), "[^A-Z0-9]+", ""))


def phone_digits(text: ColumnOrName) -> Column:
    """Extract the digits of a phone number: null if missing, an empty string if it has none."""
    return digits_only(tokens_to_null(text))


def state_abbreviation(text: ColumnOrName) -> Column:
    """Clean and uppercase a raw state value without validating it."""
    return upper(clean_text(text))


def strict_zip(text: ColumnOrName) -> Column:
    """Extract the first five consecutive digits, or null if absent (as in ``501``)."""
    return empty_to_null(regexp_extract(text, f"[0-9]{{{ZIP_WIDTH}}}", 0))


def lenient_zip(text: ColumnOrName) -> Column:
    """Extract the first five digits, consecutive or not, and zero-pad: ``501`` -> ``00501``."""
    return lpad(empty_to_null(digits_only(text)), ZIP_WIDTH, "0")


def pad_code(code: ColumnOrName, width: int = GEOID_WIDTH) -> Column:
    """Left-pad a code with zeros to ``width``. Longer codes are never truncated."""
    return lpad(code, greatest(length(code), lit(width)), "0")


def extract_state_code(geoid: ColumnOrName) -> Column:
    """Return the state prefix of a county GEOID."""
    return substring(geoid, 1, STATE_CODE_WIDTH)
