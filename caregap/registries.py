"""Provider registry definitions: fields, header aliases and cleaning functions."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column

from caregap.functions import ColumnOrName
from caregap.functions.codes import (
    phone_digits,
    provider_key,
    state_abbreviation,
    strict_zip,
)
from caregap.functions.text import clean_text

PROVIDER_KEY = ("state", "ccn")
ARRIVAL_COLUMNS = ("release_date", "received_at")


@dataclass(frozen=True)
class Field:
    """A cleaned field and its snake-case header aliases, in order of precedence."""

    name: str
    headers: tuple[str, ...]
    clean: Callable[[ColumnOrName], Column] = clean_text


@dataclass(frozen=True)
class Registry:
    """The definition of a provider registry.

    Attributes:
        code: Short name, used as the ``registry`` value and as the count and rate column prefix.
        feed: Name of the raw input table.
        details: Non-key fields, in the tie-breaking order used for deduplication.
        locator: The field used to geocode a provider to a county.
    """

    code: str
    feed: str
    details: tuple[Field, ...]
    locator: Field

    @property
    def fields(self) -> tuple[Field, ...]:
        """The key fields followed by the detail fields."""
        return (STATE, CCN, *self.details)

    @property
    def columns(self) -> list[str]:
        """The names of all fields."""
        return [field.name for field in self.fields]

    def for_placement(self) -> "Registry":
        """Return a copy of the registry without the detail fields that follow the locator.

        Those fields only break ties between rows that geocode to the same county, so a job that
        needs only each provider's county can avoid reading, cleaning and shuffling them.
        """
        return replace(
            self, details=self.details[: self.details.index(self.locator) + 1]
        )


# Header aliases that the registries have used for each field.
CCN = Field(
    "ccn",
    (
        "cms_certification_number_ccn",
        "cms_certification_number",
        "provider_ccn",
        "provider_id",
        "ccn",
    ),
    provider_key,
)
NAME = Field("provider_name", ("provider_name", "facility_name", "name"))
STATE = Field("state", ("state", "provider_state", "state_code"), state_abbreviation)
CITY = Field("city", ("city", "city_town", "provider_city"))
ZIP = Field("zip", ("zip_code", "zip", "provider_zip_code"), strict_zip)
COUNTY = Field("county_raw", ("county_parish", "county", "county_name"))
LATITUDE = Field("latitude", ("latitude", "lat"))
LONGITUDE = Field("longitude", ("longitude", "lon", "lng"))
ADDRESS = Field(
    "address", ("address", "street_address", "provider_address", "address_line_1")
)
AGENCY_CITY = Field("city", (*CITY.headers, "city_name"))
AGENCY_ZIP = Field("zip", (*ZIP.headers, "zip5"), strict_zip)
PHONE = Field(
    "phone",
    ("phone_number", "phone", "provider_phone", "telephone_number"),
    phone_digits,
)

# Candidate names for detecting the ZIP column in any table.
ZIP_COLUMNS = ("zip", "zipcode", "zip_code", "postal_code")

FACILITIES = Registry(
    "snf",
    "facility_feed",
    (NAME, COUNTY, CITY, ZIP, LATITUDE, LONGITUDE),
    locator=COUNTY,
)
AGENCIES = Registry(
    "hha",
    "agency_feed",
    (NAME, ADDRESS, AGENCY_CITY, AGENCY_ZIP, PHONE),
    locator=AGENCY_ZIP,
)
REGISTRIES = (AGENCIES, FACILITIES)

# Key and detail columns for the union of both registries. Each registry's fields keep their
# tie-breaking order and the other registry's are null, so one sort order works for both.
LISTING_KEY = ("registry", *PROVIDER_KEY)
LISTING_DETAILS = tuple(
    field.name
    for field in (NAME, ADDRESS, COUNTY, CITY, ZIP, PHONE, LATITUDE, LONGITUDE)
)
