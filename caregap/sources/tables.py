"""Input table definitions: schemas, file formats, and optional tables and columns."""

from dataclasses import dataclass

from caregap.sources import geojson

GEOMETRY_TYPE = "array<array<array<struct<x:double,y:double>>>>"

# Alternative column pairs for total population and population aged 65+ in a population extract.
POPULATION_LAYOUTS = {
    "codes": ("dp05_0001e", "dp05_0024e"),
    "aliases": ("total_pope", "pop_65pe"),
}


@dataclass(frozen=True)
class TableSpec:
    """The schema and read options of an input table.

    Attributes:
        columns: Name and data type of each column to read.
        layouts: Alternative column groups, at least one of which must be fully present.
        dispensable: Other optional columns. Missing columns are read as null.
        optional: Whether a missing table is read as an empty DataFrame.
        state_key: Column containing the state abbreviation, if any.
        code_key: Column whose values are prefixed with the state code, if any.
        suffix: File extension of the table's text format.
        sep: Field delimiter, if the text format is delimited.
    """

    columns: dict[str, str]
    layouts: tuple[tuple[str, ...], ...] = ()
    dispensable: tuple[str, ...] = ()
    optional: bool = False
    state_key: str | None = None
    code_key: str | None = None
    suffix: str = "csv"
    sep: str = ","

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def required(self) -> list[str]:
        """The columns that must be present in the source data."""
        optional_columns = set(self.dispensable).union(*self.layouts)
        return [name for name in self.columns if name not in optional_columns]


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_ARRIVAL_COLUMN_TYPES = {"release_date": "date", "received_at": "timestamp"}

TABLES = {
    "agency_feed": TableSpec(
        _string_columns(
            "cms_certification_number_ccn",
            "provider_name",
            "address",
            "city_town",
            "state",
        )
        | _string_columns("zip_code", "telephone_number", "type_of_ownership")
        | _ARRIVAL_COLUMN_TYPES
    ),
    "facility_feed": TableSpec(
        _string_columns(
            "cms_certification_number_ccn",
            "provider_name",
            "city_town",
            "state",
            "zip_code",
        )
        | _string_columns("county_parish", "latitude", "longitude", "ownership_type")
        | _ARRIVAL_COLUMN_TYPES
    ),
    "registry_files": TableSpec(
        {"file_id": "bigint", "received_at": "timestamp"}
        | _string_columns("registry", "file_name", "content")
    ),
    "state_codes": TableSpec(
        _string_columns("state", "state_code", "state_name"),
        dispensable=("state_name",),
        state_key="state",
    ),
    "county_codes": TableSpec(
        _string_columns("state_code", "county_code", "county"), code_key="state_code"
    ),
    "county_shapes": TableSpec(
        _string_columns("geoid", "name") | {"geometry": GEOMETRY_TYPE},
        code_key="geoid",
        suffix=geojson.SUFFIX,
    ),
    "county_aliases": TableSpec(
        _string_columns("state", "from_name", "to_name"), state_key="state"
    ),
    "county_population": TableSpec(
        {"geoid": "string", "vintage": "int"}
        | _string_columns(*POPULATION_LAYOUTS["codes"], *POPULATION_LAYOUTS["aliases"]),
        layouts=tuple(POPULATION_LAYOUTS.values()),
        code_key="geoid",
    ),
    "zcta_overlaps": TableSpec(
        _string_columns("geoid_zcta5_20", "geoid_county_20")
        | {"arealand_part": "double", "areawater_part": "double"},
        code_key="geoid_county_20",
        suffix="txt",
        sep="|",
    ),
    "zip_lookup_responses": TableSpec(
        {"request_id": "bigint", "fetched_at": "timestamp", "http_status": "int"}
        | _string_columns("state", "body"),
        optional=True,
        state_key="state",
    ),
    "zip_lookup_cache": TableSpec(
        _string_columns(
            "state",
            "zip5",
            "county_geoid",
            "hud_tot_ratio",
            "match_source",
            "retrieval_date",
        ),
        dispensable=("hud_tot_ratio", "match_source", "retrieval_date"),
        optional=True,
        state_key="state",
    ),
    "zip_overrides": TableSpec(
        {"rule_id": "bigint"}
        | _string_columns("state", "city", "address_text", "zip_from", "zip_to"),
        state_key="state",
    ),
}
