"""Brewery record fields and table schemas."""

from datetime import date

# Fields of a brewery record, in the order the API returns them.
RECORD_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)
COORDINATES = ("longitude", "latitude")
TEXT_FIELDS = tuple(field for field in RECORD_FIELDS if field not in COORDINATES)
VALUE_FIELDS = tuple(field for field in RECORD_FIELDS if field != "id")

# Fields that must be non-null strings in every record.
MANDATORY_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "city",
    "country",
    "state",
)

# Known brewery types. Each type is encoded as its index, so new types must be appended.
BREWERY_TYPES = (
    "beergarden",
    "location",
    "taproom",
    "micro",
    "nano",
    "regional",
    "brewpub",
    "large",
    "planning",
    "bar",
    "contract",
    "proprietor",
    "closed",
)

# Composite key for per-feed tables. The id comes first because it is the more selective sort key.
FEED_KEY = ("id", "feed_id")

# Columns of the silver star schema.
FACT_COLUMNS = ("id", "name", "country", "brewery_type", "status")
ADDRESS_COLUMNS = (
    "id",
    "country",
    "state",
    "state_province",
    "city",
    "postal_code",
    "address_1",
    "address_2",
    "address_3",
    "street",
)
ADDITIONAL_COLUMNS = ("id", "phone", "website_url", "latitude", "longitude")

# Records per API page.
PAGE_SIZE = 50

# Sentinel date for the manually maintained baseline, so that it sorts before every real snapshot.
BASELINE_DATE = date(1900, 1, 1)


def record_ddl(
    fields: tuple[str, ...] = RECORD_FIELDS, coordinate_type: str = "double"
) -> str:
    """Build a DDL schema for the given fields, using ``coordinate_type`` for coordinates and string for the rest."""
    return ", ".join(
        f"{name} {coordinate_type if name in COORDINATES else 'string'}"
        for name in fields
    )


RECORD_SCHEMA = record_ddl()
FACT_SCHEMA = "id string, name string, country string, brewery_type int, status string"
GOLD_SCHEMA = "country string, brewery_type string, num_of_breweries bigint"

INPUT_TABLES = {
    "api_extracts": (
        "extract_id bigint, feed_id bigint, run_date date, requested_at timestamp, "
        "http_status int, body string"
    ),
    "api_pages": (
        "extract_id bigint, page int, fetched_at timestamp, elapsed_ms int, http_status int, body string"
    ),
    "landing_records": f"row_id bigint, feed_id bigint, snapshot_date date, landed_at timestamp, {RECORD_SCHEMA}",
    "baseline_records": f"row_id bigint, feed_id bigint, {RECORD_SCHEMA}",
    "bronze_breweries": f"{RECORD_SCHEMA}, status string",
    "silver_fact": FACT_SCHEMA,
    "silver_addresses": record_ddl(ADDRESS_COLUMNS),
    "country_regions": "country string, region_name string",
}
