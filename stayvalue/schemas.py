"""Explicit table schemas and key columns.

Schema inference is never used because it would turn the postal code ``02110`` into a number.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
INSTANT = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def schema(*fields: StructField, **types: DataType) -> StructType:
    """Build a schema from existing fields followed by new nullable ones."""
    return StructType(
        [*fields, *(StructField(name, data_type) for name, data_type in types.items())]
    )


# Rates have no hotel id, so they join to the catalog on chain and phone. The join key is not unique
# and can be heavily skewed: a large share of all hotels may list the same central booking number.
HOTEL_KEY = ["chain_code", "formatted_phone"]
# A listing is a hotel key within one region and city. It has at most one nightly rate per date.
LOCATION_KEY = ["search_city", "city"]
LISTING_KEY = [*LOCATION_KEY, *HOTEL_KEY]
NIGHT_KEY = [*LISTING_KEY, "check_in_date"]
HOTEL_NIGHT_KEY = [*HOTEL_KEY, "check_in_date"]
# A series tracks one hotel night for one search code across successive fetches.
SERIES_KEY = ["search_code", *HOTEL_NIGHT_KEY]
# A site is a physical building, regardless of its phone number.
SITE_KEY = ["chain_code", "zip_code", "street"]
REQUEST_KEY = ["search_code", "check_in"]
# Identifies a hotel in one search code's results. Its offers share most of their text, so they compress well together.
HOTEL_RESULT_KEY = ["search_code", "name", *SITE_KEY, "phone_number"]

RATES = schema(
    search_code=TEXT,
    name=TEXT,
    chain_code=TEXT,
    lon=DOUBLE,
    lat=DOUBLE,
    street_num=TEXT,
    street=TEXT,
    zip_code=TEXT,
    city=TEXT,
    country=TEXT,
    state=TEXT,
    phone_number=TEXT,
    check_in_date=DATE,
    rate_type=TEXT,
    room=TEXT,
    beds=INT,
    bed_type=TEXT,
    currency=TEXT,
    base=DOUBLE,
    total=DOUBLE,
)
ROOM_RATES = schema(*RATES, fetched_at=INSTANT, stored_at=INSTANT)

RESPONSES = schema(
    response_id=LONG,
    search_code=TEXT,
    check_in=DATE,
    fetched_at=INSTANT,
    stored_at=INSTANT,
    body=TEXT,
    transport_error=TEXT,
)

CATALOG = schema(
    name=TEXT,
    brand=TEXT,
    hotel_id=TEXT,
    lon=DOUBLE,
    lat=DOUBLE,
    category=TEXT,
    website_url=TEXT,
    localization=TEXT,
    property_type=TEXT,
    address=TEXT,
    city=TEXT,
    postal_code=TEXT,
    country=TEXT,
    phone_number=TEXT,
    rating=TEXT,
    reviews=TEXT,
    state=TEXT,
    description=TEXT,
)
CATALOG_FILES = schema(file_id=LONG, exported_at=INSTANT, kml=TEXT)

POINTS = schema(off_peak_points=INT, standard_points=INT, peak_points=INT)
PROPERTIES = schema(
    *(
        StructField("category", INT) if field.name == "category" else field
        for field in CATALOG
    ),
    *POINTS,
    chain_code=TEXT,
)

AWARD_CHART = schema(StructField("category", LONG), *POINTS)
BRAND_CHAINS = schema(brand=TEXT, chain_code=TEXT, searched=FLAG)
SEARCH_REGIONS = schema(search_code=TEXT, search_city=TEXT, lon=DOUBLE, lat=DOUBLE)
SEARCH_DATES = schema(draw_no=LONG, check_in=DATE)
EXCLUDED_HOTELS = schema(name=TEXT)
AWARD_CALENDAR = schema(
    notice_id=LONG,
    hotel_id=TEXT,
    first_date=DATE,
    last_date=DATE,
    tier=TEXT,
    published_at=INSTANT,
)

# Maps report column names to their published headings.
REPORT_HEADINGS = {
    "hotel": "Hotel",
    "region": "Region",
    "city_town": "City/Town",
    "brand": "Brand",
    "category": "Category",
    "standard_points": "Standard Points",
    "value": "Average Value (cpp)",
    "confidence": "Confidence",
}
