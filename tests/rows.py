"""Factories for test input rows. All hotels, brands, addresses and phone numbers are fictional."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayvalue import Warehouse, schemas

SCHEMAS = {
    "room_rates": schemas.ROOM_RATES,
    "offer_responses": schemas.RESPONSES,
    "hotel_catalog": schemas.CATALOG,
    "catalog_files": schemas.CATALOG_FILES,
    "search_regions": schemas.SEARCH_REGIONS,
    "search_dates": schemas.SEARCH_DATES,
    "award_chart": schemas.AWARD_CHART,
    "brand_chains": schemas.BRAND_CHAINS,
    "excluded_hotels": schemas.EXCLUDED_HOTELS,
    "daily_rates": schemas.ROOM_RATES,
    "award_calendar": schemas.AWARD_CALENDAR,
}
PLACEMARK_LAYOUT = (
    *(
        "brand",
        "hotel_id",
        "lon",
        "lat",
        "category",
        None,
        "website_url",
        None,
        None,
        "localization",
    ),
    *(
        "property_type",
        "address",
        "city",
        "postal_code",
        "country",
        "phone_number",
        "rating",
        "reviews",
        "state",
    ),
    *(None, "description"),
)


def make_date(day_offset: int) -> date:
    return date(2021, 5, 1) + timedelta(days=day_offset)


def make_timestamp(minutes: float = 0, days: int = 0) -> datetime:
    return datetime(2021, 3, 1, tzinfo=UTC) + timedelta(days=days, minutes=minutes)


DEFAULT_LOOKUPS = {
    "search_regions": [
        ("BAY", "Bayside", -71.0, 42.0),
        ("BA2", "Bayside", -71.2, 42.1),
        ("HIL", "Hillcrest", -71.5, 42.2),
        ("LAK", "Lakeland", -79.0, 44.0),
        ("FAR", "Faraway", None, 10.0),
    ],
    "search_dates": [
        (1, make_date(0)),
        (2, make_date(9)),
        (3, make_date(0)),
        (4, make_date(400)),
    ],
    "award_chart": [
        (category, points - 3_000, points, points + 5_000)
        for category, points in enumerate(
            [7_500, 12_500, 17_500, 25_000, 35_000, 50_000, 60_000, 85_000], start=1
        )
    ],
    "brand_chains": [
        ("Alder", "AL", True),
        ("Alder Grand", "AL", False),
        ("Birch", "BI", True),
        ("Nap", "NA", False),
    ],
    "excluded_hotels": [("Omega",), ("Omega",)],
}


def make_rate(**overrides) -> dict:
    return {
        "search_code": "BAY",
        "name": "ALPHA",
        "chain_code": "AL",
        "lon": -71.05,
        "lat": 42.05,
        "street_num": "12",
        "street": "12 Pier Rd",
        "zip_code": "02110",
        "city": "BAYTOWN",
        "country": "US",
        "state": "MA",
        "phone_number": "555-000-0001",
        "check_in_date": make_date(0),
        "rate_type": "Flexible Rate",
        "room": "BASIC",
        "beds": 1,
        "bed_type": "KING",
        "currency": "USD",
        "base": 90.0,
        "total": 100.0,
        "fetched_at": make_timestamp(),
        "stored_at": make_timestamp(1),
    } | overrides


def make_hotel(**overrides) -> dict:
    return {
        "name": "Alpha",
        "brand": "Alder",
        "hotel_id": "H1",
        "lon": -71.05,
        "lat": 42.05,
        "category": "5.0",
        "website_url": "https://stays.example/h1",
        "localization": "en-US",
        "property_type": "Hotel",
        "address": "12 Pier Road",
        "city": "Baytown",
        "postal_code": "02110",
        "country": "USA",
        "phone_number": "+1 555-000-0001",
        "rating": "4.2",
        "reviews": "1,802",
        "state": "MA",
        "description": "By the water.",
    } | overrides


def make_offer_entry(*rates: dict) -> dict:
    """Build the JSON response entry for one hotel and its offers."""
    first_rate = rates[0]
    address = [
        first_rate["zip_code"],
        first_rate["city"],
        first_rate["country"],
        first_rate["state"],
    ]
    return {
        "hotel": {
            "name": first_rate["name"],
            "chainCode": first_rate["chain_code"],
            "longitude": first_rate["lon"],
            "latitude": first_rate["lat"],
            "address": {
                "lines": [first_rate["street"]],
                **dict(zip("wxyz", address, strict=True)),
            },
            "contact": {"phone": first_rate["phone_number"]},
        },
        "offers": [
            {
                "checkInDate": row["check_in_date"] and str(row["check_in_date"]),
                "room": {
                    "description": {"text": f"{row['rate_type'] or ''}, sea view"},
                    "typeEstimated": {
                        "category": row["room"],
                        "beds": row["beds"],
                        "bedType": row["bed_type"],
                    },
                },
                "price": {
                    "currency": row["currency"],
                    "base": row["base"],
                    "total": str(row["total"]),
                },
            }
            for row in rates
        ],
    }


def make_response(response_id: int, body: dict | str | None, **overrides) -> dict:
    return {
        "response_id": response_id,
        "search_code": "BAY",
        "check_in": make_date(0),
        "fetched_at": make_timestamp(),
        "stored_at": make_timestamp(1),
        "body": json.dumps(body) if isinstance(body, dict) else body,
        "transport_error": "timed out" if body is None else None,
    } | overrides


def placemark(row: dict, values: int = len(PLACEMARK_LAYOUT)) -> str:
    escaped_values = [
        "" if row.get(field) is None else escape(str(row[field]))
        for field in ("name", *PLACEMARK_LAYOUT, None)
    ]
    data_xml = "".join(
        f"<Data><value>{value}</value></Data>"
        for value in escaped_values[1 : values + 1]
    )
    return f"<Placemark><name>{escaped_values[0]}</name><ExtendedData>{data_xml}</ExtendedData></Placemark>"


def make_kml_file(
    file_id: int, *placemarks: str, exported_at: datetime | None = None
) -> dict:
    kml = f'<kml xmlns="http://maps.example/kml"><Document>{"".join(placemarks)}</Document></kml>'
    return {
        "file_id": file_id,
        "exported_at": exported_at or make_timestamp(),
        "kml": kml,
    }


def create_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_warehouse(
    spark: SparkSession, warehouse_dir: Path, **tables: list
) -> Warehouse:
    """Write all input tables as Parquet. Omitted lookup tables use their defaults; other omitted tables are empty."""
    warehouse_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, (DEFAULT_LOOKUPS | tables).get(name, [])),
            warehouse_dir / f"{name}.parquet",
        )
    return Warehouse(spark, str(warehouse_dir))
