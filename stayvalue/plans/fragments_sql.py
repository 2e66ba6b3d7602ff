"""DuckDB SQL expression builders shared by the reference queries."""

from pyspark.sql.types import StructType

from stayvalue.schemas import DOUBLE, TEXT

HOTEL_KEY_SQL = "chain_code, formatted_phone"
LISTING_KEY_SQL = f"search_city, city, {HOTEL_KEY_SQL}"
NIGHT_KEY_SQL = f"{LISTING_KEY_SQL}, check_in_date"
SERIES_KEY_SQL = f"search_code, {HOTEL_KEY_SQL}, check_in_date"
IS_FLEXIBLE = "rate_type = 'Flexible Rate' AND country IN ('US', 'CA')"
WHITE_SPACE = r"\s\x0b\x{85}\pZ"


def all_not_null(columns: str) -> str:
    """Check that all of the comma-separated columns are non-null."""
    return " AND ".join(f"{name.strip()} IS NOT NULL" for name in columns.split(","))


def clean_columns(schema: StructType) -> str:
    """Build a select list of all columns, replacing empty strings and non-finite numbers with null."""
    templates = {
        TEXT: "nullif({0}, '') AS {0}",
        DOUBLE: "CASE WHEN isfinite({0}) THEN {0} END AS {0}",
    }
    return ", ".join(
        templates.get(field.dataType, "{0}").format(field.name) for field in schema
    )


def parse_double(expr: str) -> str:
    """Parse a string as a double, returning null if it is invalid or non-finite."""
    return f"CASE WHEN isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


def category(expr: str) -> str:
    """Parse a category string as an integer."""
    return f"try_cast(trunc({parse_double(expr)}) AS INTEGER)"


def phone_key(expr: str) -> str:
    """Normalize a phone number to a digits-only join key."""
    digits = f"left(regexp_replace(nullif({expr}, ''), '[^0-9]', '', 'g'), 11)"
    return f"CASE WHEN length({digits}) < 11 THEN '1' || {digits} ELSE {digits} END"


def normalize_city(expr: str) -> str:
    """Normalize a city name to title case."""
    capitalized_word = "CASE WHEN w IN ('by', 'JW', 'at', 'US') THEN w ELSE upper(w[1]) || lower(w[2:]) END"
    words = f"list_transform(regexp_extract_all({expr}, '[^{WHITE_SPACE}-]+'), lambda w: {capitalized_word})"
    return (
        f"CASE WHEN {expr} <> '' THEN coalesce(array_to_string({words}, ' '), '') END"
    )


def first_word(expr: str) -> str:
    """Extract the first whitespace-delimited word of a string."""
    return f"nullif(regexp_extract({expr}, '[^{WHITE_SPACE}]+'), '')"


def convert_to_usd(amount: str) -> str:
    """Convert CAD amounts to USD, leaving other amounts unchanged."""
    return f"CASE WHEN currency = 'CAD' THEN 0.78::DOUBLE * {amount} ELSE {amount} END"


def cents_per_point(price: str, points: str) -> str:
    """Compute cents per point, rounded to two decimal places."""
    return f"round_even({price} * 100 / nullif({points}, 0) * 100, 0) / 100"


def exceeds_bound(price: str, bound: str) -> str:
    """Check whether a price exceeds a bound, allowing for floating-point error."""
    return f"coalesce({price} - ({bound}) >= 1e-6, false)"


def has_valid_coordinates(table: str) -> str:
    """Check that a row's longitude and latitude are within valid ranges."""
    return f"{table}.lon BETWEEN -180 AND 180 AND {table}.lat BETWEEN -90 AND 90"


def great_circle_km(left: str, right: str) -> str:
    """Compute the haversine distance in kilometers between rows of two table aliases."""
    lat_term, lon_term = (
        f"pow(sin(radians({right}.{axis} - {left}.{axis}) / 2), 2)"
        for axis in ("lat", "lon")
    )
    return f"2 * 6371 * asin(sqrt(least({lat_term} + cos(radians({left}.lat)) * cos(radians({right}.lat)) * {lon_term}, 1)))"
