"""Strict parsing of CSV files whose entire content is stored in a string column.

``from_csv`` requires one schema for all rows and tolerates malformed quoting, but each upload has
its own schema and must be rejected if malformed. All regex quantifiers here are possessive, so
matching runs in linear time without recursion, regardless of file size.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    contains,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    replace,
    split,
    substring,
    when,
)

from caregap.functions import ColumnOrName

QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_WELL_FORMED_FILE = rf'\A\uFEFF?+(?:(?:{QUOTED_FIELD}|[^",\n]*+)(?:,|\r?\n|\z))*+\z'
_RECORD = r'(?:\A\uFEFF|(?!\A\uFEFF))((?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++)'
_FIELD_WITH_DELIMITER = rf'({QUOTED_FIELD}|[^",]*+),'


def is_well_formed(content: ColumnOrName) -> Column:
    """Check that every double quote opens, closes or is escaped within a quoted field."""
    return regexp_like(content, lit(_WELL_FORMED_FILE))


def split_records(content: ColumnOrName) -> Column:
    """Split a well-formed file into records, header first, dropping the BOM and empty lines."""
    return regexp_extract_all(content, lit(_RECORD), 1)


def split_fields(record: ColumnOrName) -> Column:
    """Split a well-formed record into raw fields. Use :func:`unquote` to get their values."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_WITH_DELIMITER), 1
    )
    return when(contains(record, lit('"')), quote_aware_fields).otherwise(
        split(record, ",")
    )


def count_fields(record: ColumnOrName) -> Column:
    """Return the number of fields in a well-formed record."""
    return array_size(split_fields(record))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
