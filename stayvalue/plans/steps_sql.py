"""DuckDB SQL reference implementations of the individual valuation steps."""

from stayvalue.plans.collection_sql import FLAT_OFFERS, HOTEL_ENTRIES
from stayvalue.plans.fragments_sql import (
    HOTEL_KEY_SQL,
    IS_FLEXIBLE,
    LISTING_KEY_SQL,
    NIGHT_KEY_SQL,
    category,
    clean_columns,
    convert_to_usd,
    first_word,
    phone_key,
    normalize_city,
)
from stayvalue.plans.valuation_sql import (
    LISTING_AVERAGES,
    NOT_EXCLUDED,
    NIGHTS_WITH_OUTLIER_TESTS,
)
from stayvalue.schemas import CATALOG, RATES, ROOM_RATES


def _count_by_raw_value(table: str, column: str, result_expr: str) -> str:
    return f"SELECT {column}, {result_expr}, count(*) AS occurrences FROM {table} GROUP BY {column}"


CLEAN_RATES = f"SELECT {clean_columns(ROOM_RATES)} FROM room_rates"
CLEAN_CATALOG = f"SELECT {clean_columns(CATALOG)} FROM hotel_catalog"

REQUEST_GRID = """
SELECT draw_no, search_code, check_in, 50 AS radius,
       (SELECT coalesce(string_agg(DISTINCT chain_code, ',' ORDER BY chain_code), '')
        FROM brand_chains WHERE searched) AS chains,
       false AS best_rate_only, 'LIGHT' AS view_name
FROM search_dates, search_regions
"""

ADDRESSES = f"""
SELECT response_id, nullif(address ->> '$.lines[0]', '') AS street, nullif(parts[2], '') AS zip_code,
       nullif(parts[3], '') AS city, nullif(parts[4], '') AS country, nullif(parts[5], '') AS state,
       {first_word("street")} AS street_num
FROM (SELECT response_id, if(usable, entry -> '$.hotel.address', NULL) AS address, address ->> '$.*' AS parts
      FROM ({HOTEL_ENTRIES}))
"""

ROOMS = f"SELECT response_id, room, beds, bed_type FROM ({FLAT_OFFERS})"

ALL_OFFERS = f"""
SELECT {clean_columns(RATES)} FROM room_rates UNION ALL SELECT * EXCLUDE (response_id) FROM ({FLAT_OFFERS})
"""

FLEXIBLE_RATES = f"SELECT * FROM ({CLEAN_RATES}) WHERE {IS_FLEXIBLE}"

DISTINCT_OFFERS = f"SELECT DISTINCT {clean_columns(RATES)} FROM room_rates"

RATES_WITH_REGION = f"SELECT r.*, search_city FROM ({CLEAN_RATES}) AS r LEFT JOIN search_regions USING (search_code)"

COVERED_PROPERTIES = (
    f"SELECT * FROM ({CLEAN_CATALOG}) WHERE country IN ('USA', 'Canada')"
)

PROPERTIES_WITH_PHONE = (
    f"SELECT * FROM ({CLEAN_CATALOG}) WHERE phone_number IS NOT NULL"
)

PROPERTY_POINTS = f"""
SELECT p.*, off_peak_points, standard_points, peak_points
FROM (SELECT hotel_id, name, {category("category")} AS category FROM ({CLEAN_CATALOG})) AS p
LEFT JOIN award_chart AS a ON a.category = p.category
"""

PROPERTY_CHAINS = f"""
SELECT hotel_id, name, brand, chain_code FROM ({CLEAN_CATALOG}) LEFT JOIN brand_chains USING (brand)
"""

NIGHTS_WITH_STATISTICS = f"SELECT * EXCLUDE (is_outlier_m1, is_outlier_m2, kept) FROM ({NIGHTS_WITH_OUTLIER_TESTS})"

ABOVE_WHISKER = f"SELECT {NIGHT_KEY_SQL}, adj_total, w_max FROM ({NIGHTS_WITH_OUTLIER_TESTS}) WHERE is_outlier_m1 = 1"

ABOVE_THREE_SIGMA = f"SELECT {NIGHT_KEY_SQL}, adj_total, mean_price, std FROM ({NIGHTS_WITH_OUTLIER_TESTS}) WHERE is_outlier_m2 = 1"

KEPT_NIGHTS = (
    f"SELECT {NIGHT_KEY_SQL}, adj_total FROM ({NIGHTS_WITH_OUTLIER_TESTS}) WHERE kept"
)

DATE_COUNTS = f"SELECT {LISTING_KEY_SQL}, num_dates FROM ({LISTING_AVERAGES})"

AVERAGE_PRICES = (
    f"SELECT DISTINCT {HOTEL_KEY_SQL}, avg_min_rate FROM ({LISTING_AVERAGES})"
)

NON_EXCLUDED_PROPERTIES = f"SELECT * FROM ({CLEAN_CATALOG}) WHERE {NOT_EXCLUDED}"

STREET_NUMBERS = _count_by_raw_value(
    "room_rates", "street", f"{first_word('street')} AS street_num"
)

DESCRIPTIONS = f"""
SELECT nullif(unnest(json_extract(entry, '$.offers[*]')) ->> '$.room.description.text', '') AS description
FROM ({HOTEL_ENTRIES})
"""

LABELS = _count_by_raw_value(
    f"({DESCRIPTIONS})",
    "description",
    r"nullif(regexp_extract(description, '^[^,\n]*'), '') AS rate_type",
)

NORMALIZED_CITIES = _count_by_raw_value(
    "room_rates", "city", f"{normalize_city('city')} AS tidy_city"
)

PHONE_KEYS = _count_by_raw_value(
    "room_rates", "phone_number", f"{phone_key('phone_number')} AS formatted_phone"
)

CATEGORY_NUMBERS = _count_by_raw_value(
    "hotel_catalog", "category", f"{category('category')} AS category_number"
)

USD_PRICES = f"SELECT name, check_in_date, currency, total, {convert_to_usd('total')} AS adj_total FROM ({CLEAN_RATES})"
