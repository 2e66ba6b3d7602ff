"""DuckDB SQL reference implementations of the incremental load queries, using a full recompute."""

from stayvalue.plans.collection_sql import FLEXIBLE_OFFERS, RATES_FROM_RESPONSES
from stayvalue.plans.fragments_sql import (
    HOTEL_KEY_SQL,
    IS_FLEXIBLE,
    phone_key,
    all_not_null,
)
from stayvalue.plans.valuation_sql import KEYED_REPORT, NIGHTS, NORMALIZED_RATES

MERGED_RATES = f"""
WITH held AS ({FLEXIBLE_OFFERS})
SELECT *, false AS inserted FROM held
UNION ALL
SELECT *, true FROM (({RATES_FROM_RESPONSES}) EXCEPT FROM held)
"""

LATEST_PRICES = f"""
SELECT {HOTEL_KEY_SQL}, check_in_date, fetched_at, adj_total AS price, search_code, search_city
FROM ({NORMALIZED_RATES}) WHERE {all_not_null(f"{HOTEL_KEY_SQL}, check_in_date, adj_total")}
QUALIFY row_number() OVER (PARTITION BY {HOTEL_KEY_SQL}, check_in_date ORDER BY fetched_at DESC, adj_total, search_code) = 1
"""

REFRESHED_REPORT = f"""
SELECT * EXCLUDE ({HOTEL_KEY_SQL}, touched), touched IS NOT NULL AS refreshed
FROM ({KEYED_REPORT})
LEFT JOIN (SELECT DISTINCT chain_code, {phone_key("phone_number")} AS formatted_phone, true AS touched
           FROM room_rates WHERE {IS_FLEXIBLE} AND stored_at >= TIMESTAMPTZ '2021-03-26 00:00:00+00') USING ({HOTEL_KEY_SQL})
"""

RETIRED_RATES = f"""
SELECT search_city, check_in_date, rows_before, IF(check_in_date < '2021-09-01', 0, rows_before) AS rows_after,
       coalesce(nights, 0) AS archived_nights, archived_mean
FROM (SELECT search_city, check_in_date, count(*) AS rows_before
      FROM room_rates LEFT JOIN search_regions USING (search_code) GROUP BY ALL)
LEFT JOIN (SELECT search_city, check_in_date, count(*) AS nights, avg(adj_total) AS archived_mean
           FROM ({NIGHTS}) WHERE check_in_date < '2021-09-01' GROUP BY ALL) USING (search_city, check_in_date)
"""
