"""Brute-force DuckDB SQL reference implementations of the matching queries."""

from stayvalue.plans.catalog_sql import ENRICHED_PROPERTIES
from stayvalue.plans.fragments_sql import (
    HOTEL_KEY_SQL,
    NIGHT_KEY_SQL,
    exceeds_bound,
    first_word,
    cents_per_point,
    all_not_null,
    normalize_city,
)
from stayvalue.plans.valuation_sql import (
    CONFIDENCE,
    HOTEL_VALUES,
    IS_BEST_ROW_OF_HOTEL,
    KEYED_PROPERTIES,
    LISTING_VALUES,
    NORMALIZED_RATES,
    NOT_EXCLUDED,
)


def _postal_key(postal_code: str) -> str:
    return f"nullif(upper(regexp_replace(split_part({postal_code}, '-', 1), '[^A-Za-z0-9]', '', 'g')), '')"


def _encode_single_byte(expr: str) -> str:
    """Encode each character as its index in the pair's ``alphabet``, since DuckDB measures edit distance in bytes."""
    return f"array_to_string(list_transform(string_split({expr}, ''), lambda c: chr(list_position(alphabet, c))), '')"


UNMATCHED_RATES = f"FROM ({NORMALIZED_RATES}) SEMI JOIN (FROM ({LISTING_VALUES}) WHERE NOT matched) USING ({HOTEL_KEY_SQL})"

ADDRESS_MATCHES = f"""
SELECT r.chain_code, formatted_phone, hotel_id, count(DISTINCT check_in_date) AS dates,
       count(*) OVER (PARTITION BY r.chain_code, formatted_phone) AS candidates
FROM ({UNMATCHED_RATES}) AS r
JOIN ({ENRICHED_PROPERTIES}) AS p ON p.chain_code = r.chain_code
 AND {_postal_key("zip_code")} = {_postal_key("postal_code")}
 AND upper({first_word("street")}) = upper({first_word("address")})
WHERE hotel_id IS NOT NULL
GROUP BY r.chain_code, formatted_phone, hotel_id
"""

ADDRESS_KEY_SQL = "chain_code, postal_key, street_number"
SITE_KEY_SQL = f"{HOTEL_KEY_SQL}, postal_key, street_number"

SITE_PRICES = f"""
WITH site_nights AS (
    SELECT {SITE_KEY_SQL}, check_in_date, min(adj_total) AS price, min(search_city) AS region
    FROM (SELECT *, {_postal_key("zip_code")} AS postal_key, upper({first_word("street")}) AS street_number
          FROM ({NORMALIZED_RATES}))
    WHERE {all_not_null(f"{NIGHT_KEY_SQL}, {ADDRESS_KEY_SQL}")} GROUP BY ALL
), bounded AS (
    SELECT *, round_even(price * 10000, 0)::HUGEINT AS units, min(region) OVER site AS search_city,
           avg(price) OVER site AS mean, stddev_samp(price) OVER site AS std,
           quantile_cont(price, 0.75) OVER site - quantile_cont(price, 0.25) OVER site AS iqr
    FROM site_nights WINDOW site AS (PARTITION BY {SITE_KEY_SQL})
)
SELECT {SITE_KEY_SQL}, search_city, count(*) AS num_dates,
       round_even(sum(units)::DOUBLE / (count(units) * 100), 0) / 100 AS avg_min_rate
FROM bounded WHERE NOT ({exceeds_bound("price", "mean + 1.5 * iqr")} AND {exceeds_bound("price", "mean + 3 * std")})
GROUP BY ALL
"""

HOTELS_WITH_ADDRESS_KEY = f"""
SELECT *, count(DISTINCT hotel_id) OVER (PARTITION BY {ADDRESS_KEY_SQL}) AS hotels
FROM (SELECT *, {_postal_key("postal_code")} AS postal_key, upper({first_word("address")}) AS street_number
      FROM ({ENRICHED_PROPERTIES}) WHERE hotel_id IS NOT NULL)
"""

SITE_VALUES = f"""
SELECT *, {cents_per_point("avg_min_rate", "standard_points")} AS value
FROM (SELECT {SITE_KEY_SQL}, num_dates, avg_min_rate, {CONFIDENCE} AS confidence, coalesce(max(hotels), 0) AS candidates,
             max(hotel_id) FILTER (hotels = 1) AS hotel_id, max(standard_points) FILTER (hotels = 1) AS standard_points
      FROM (FROM ({SITE_PRICES}) QUALIFY count(*) OVER (PARTITION BY {HOTEL_KEY_SQL}) > 1)
      LEFT JOIN ({HOTELS_WITH_ADDRESS_KEY}) USING ({ADDRESS_KEY_SQL}) GROUP BY ALL)
"""

RECOVERED_VALUES = f"""
SELECT hotel_id, name, brand, category, search_city, {HOTEL_KEY_SQL}, lon, lat, standard_points, num_dates, avg_min_rate,
       {cents_per_point("avg_min_rate", "standard_points")} AS value
FROM (FROM ({SITE_PRICES}) ANTI JOIN ({KEYED_PROPERTIES}) USING ({HOTEL_KEY_SQL}) WHERE avg_min_rate IS NOT NULL
      QUALIFY rank() OVER (PARTITION BY {ADDRESS_KEY_SQL} ORDER BY num_dates DESC, avg_min_rate DESC, formatted_phone) = 1)
JOIN ({HOTELS_WITH_ADDRESS_KEY}) USING ({ADDRESS_KEY_SQL})
WHERE hotels = 1 AND value IS NOT NULL AND {NOT_EXCLUDED}
  AND hotel_id NOT IN (SELECT hotel_id FROM ({HOTEL_VALUES}))
QUALIFY {IS_BEST_ROW_OF_HOTEL}
"""

NAME_MATCHES = f"""
WITH sources AS (SELECT DISTINCT {HOTEL_KEY_SQL}, city, name FROM ({UNMATCHED_RATES}) WHERE {all_not_null("city, name")}),
hotels AS (
    SELECT hotel_id, chain_code, lower({normalize_city("city")}) AS town, lower(name) AS theirs
    FROM ({ENRICHED_PROPERTIES}) WHERE {all_not_null("hotel_id, name")}
), pairs AS (
    SELECT s.*, hotel_id, theirs, lower(name) AS ours,
           list_distinct(string_split(lower(name) || theirs, '')) AS alphabet
    FROM sources AS s JOIN hotels AS h ON h.chain_code = s.chain_code AND town = lower(city)
), measured AS (
    SELECT *, levenshtein({_encode_single_byte("ours")}, {_encode_single_byte("theirs")}) AS edits,
           greatest(length(ours), length(theirs)) AS longer
    FROM pairs
)
SELECT {HOTEL_KEY_SQL}, city, name, hotel_id, 1 - edits / longer AS similarity FROM measured WHERE 5 * edits <= longer
QUALIFY row_number() OVER (PARTITION BY {HOTEL_KEY_SQL}, city, name ORDER BY similarity DESC, hotel_id) = 1
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE records AS (
    SELECT *, concat_ws('|', {HOTEL_KEY_SQL}, zip_code, street) AS label, count(*) OVER (PARTITION BY {HOTEL_KEY_SQL}) <= 5 AS own_line
    FROM (SELECT DISTINCT {HOTEL_KEY_SQL}, zip_code, street FROM ({NORMALIZED_RATES})
          WHERE {all_not_null(f"{HOTEL_KEY_SQL}, zip_code, street")})
), links AS (
    SELECT a.label, b.label AS other FROM records AS a JOIN records AS b USING (chain_code, zip_code, street)
    UNION
    SELECT a.label, b.label FROM records AS a JOIN records AS b USING ({HOTEL_KEY_SQL}) WHERE a.own_line
), reached AS (
    SELECT label, label AS origin FROM records
    UNION
    SELECT other, origin FROM reached JOIN links USING (label)
)
SELECT {HOTEL_KEY_SQL}, zip_code, street, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM records JOIN (SELECT label, min(origin) AS cluster_id FROM reached GROUP BY label) USING (label)
"""
