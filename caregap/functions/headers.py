"""Snake-case normalization of headers stored in a column and of DataFrame column names."""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    concat_ws,
    lower,
    regexp_replace,
    transform,
    translate,
    when,
)

from caregap.functions import ColumnOrName

# Applied in order after accents are stripped. The patterns behave the same in Java and Python.
_HEADER_REPLACEMENTS = (
    ("['\"\u0300-\u036f]", ""),
    ("%", " percent "),
    ("#", " number "),
    ("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", " "),
    ("[^A-Za-z0-9]+", "_"),
    ("^_|_$", ""),
    ("^(?![A-Za-z])", "x"),
)

# Maps each accented Latin letter to its ASCII base letter.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x2130))
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii() and base.isalpha()
}


def snake_case(header: ColumnOrName) -> Column:
    """``County/Parish`` gives ``county_parish``, ``ZIPCode`` gives ``zip_code``."""
    name = translate(header, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values()))
    for pattern, replacement in _HEADER_REPLACEMENTS:
        name = regexp_replace(name, pattern, replacement)
    return lower(name)


def suffix_duplicate_names(names: ColumnOrName) -> Column:
    """Suffix the second and later occurrences of a name in an array with ``_2``, ``_3``, ..."""

    def add_suffix(name: Column, index: Column) -> Column:
        occurrence = array_size(
            F.filter(F.slice(names, 1, index + 1), lambda other: other == name)
        )
        return concat_ws("_", name, when(occurrence > 1, occurrence.cast("string")))

    return transform(names, add_suffix)


def clean_column_names(headers: Iterable[str]) -> list[str]:
    """Normalize column names using the :func:`snake_case` and :func:`suffix_duplicate_names` rules."""
    name_counts: Counter[str] = Counter()
    names = []
    for header in headers:
        name = "".join(_BASE_LETTERS.get(char, char) for char in header)
        for pattern, replacement in _HEADER_REPLACEMENTS:
            name = re.sub(pattern, replacement, name)
        name = name.lower()
        name_counts[name] += 1
        names.append(name if name_counts[name] == 1 else f"{name}_{name_counts[name]}")
    return names
