"""DuckDB SQL reference implementations of the collection queries."""

from stayvalue.plans.fragments_sql import (
    IS_FLEXIBLE,
    clean_columns,
    first_word,
    parse_double,
)
from stayvalue.schemas import RATES

CLASSIFIED_RESPONSES = """
SELECT *, CASE WHEN body IS NULL THEN 'transport'
               WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
               WHEN json_type(doc, '$.errors') <> 'NULL' THEN 'api'
               WHEN json_type(doc, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'malformed' END AS kind
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM offer_responses)
"""

ATTEMPTS = f"""
SELECT DISTINCT response_id, search_code, check_in, fetched_at, kind,
       CASE WHEN kind = 'api' THEN doc ->> '$.errors[0].status' END AS status,
       CASE kind WHEN 'api' THEN doc ->> '$.errors[0].title' WHEN 'transport' THEN transport_error END AS title
FROM ({CLASSIFIED_RESPONSES})
"""

RESPONSE_ERRORS = (
    f"SELECT * EXCLUDE (fetched_at) FROM ({ATTEMPTS}) WHERE kind IS NOT NULL"
)

HOTEL_ENTRIES = f"""
SELECT *, coalesce(len(members) = 5 AND members[1] = 'lines', false) AS usable
FROM (SELECT *, json_keys(entry, '$.hotel.address') AS members
      FROM (SELECT response_id, search_code, fetched_at, unnest(json_extract(doc, '$.data[*]')) AS entry
            FROM ({CLASSIFIED_RESPONSES}) WHERE kind IS NULL))
"""

TIMED_OFFERS = f"""
WITH offers AS (
    SELECT response_id, search_code, fetched_at, entry -> '$.hotel' AS hotel,
           CASE WHEN usable THEN entry ->> '$.hotel.address.*' END AS address,
           CASE WHEN usable THEN nullif(entry ->> '$.hotel.address.lines[0]', '') END AS street,
           unnest(json_extract(entry, '$.offers[*]')) AS offer
    FROM ({HOTEL_ENTRIES})
), texts AS (
    SELECT *, hotel ->> '$.longitude' AS lon_text, hotel ->> '$.latitude' AS lat_text,
           offer ->> '$.checkInDate' AS date_text, offer ->> '$.room.typeEstimated.beds' AS beds_text,
           offer ->> '$.price.base' AS base_text, offer ->> '$.price.total' AS total_text
    FROM offers
)
SELECT response_id, fetched_at, search_code,
       nullif(hotel ->> '$.name', '') AS name, nullif(hotel ->> '$.chainCode', '') AS chain_code,
       {parse_double("lon_text")} AS lon, {parse_double("lat_text")} AS lat, {first_word("street")} AS street_num, street,
       nullif(address[2], '') AS zip_code, nullif(address[3], '') AS city,
       nullif(address[4], '') AS country, nullif(address[5], '') AS state,
       nullif(hotel ->> '$.contact.phone', '') AS phone_number,
       CASE WHEN date_text LIKE '____-__-__' THEN try_cast(date_text AS DATE) END AS check_in_date,
       nullif(regexp_extract(offer ->> '$.room.description.text', '^[^,\\n]*'), '') AS rate_type,
       nullif(offer ->> '$.room.typeEstimated.category', '') AS room,
       CASE WHEN {parse_double("beds_text")} % 1 = 0 THEN try_cast({parse_double("beds_text")} AS INTEGER) END AS beds,
       nullif(offer ->> '$.room.typeEstimated.bedType', '') AS bed_type,
       nullif(offer ->> '$.price.currency', '') AS currency, {parse_double("base_text")} AS base,
       {parse_double("total_text")} AS total
FROM texts
"""

FLAT_OFFERS = f"SELECT * EXCLUDE (fetched_at) FROM ({TIMED_OFFERS})"

RATES_FROM_RESPONSES = (
    f"SELECT DISTINCT * EXCLUDE (response_id) FROM ({FLAT_OFFERS}) WHERE {IS_FLEXIBLE}"
)

FLEXIBLE_OFFERS = (
    f"SELECT DISTINCT {clean_columns(RATES)} FROM room_rates WHERE {IS_FLEXIBLE}"
)

OPEN_REQUESTS = f"""
SELECT search_code, check_in, draw_no, count(response_id) AS attempts, max(fetched_at) AS last_attempt_at
FROM (SELECT search_code, check_in, min(draw_no) AS draw_no FROM search_dates, search_regions GROUP BY ALL)
LEFT JOIN ({ATTEMPTS}) USING (search_code, check_in)
GROUP BY ALL
HAVING count(response_id) = count(kind)
"""
