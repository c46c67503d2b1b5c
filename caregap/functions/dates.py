"""Date functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    regexp_extract,
    unix_seconds,
)

from caregap.functions import ColumnOrName

_SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input."""
    return regexp_extract(text, r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0).try_cast("date")
