"""Batch DuckDB SQL reference implementations of the streaming queries' final results."""

from stayvalue.plans.collection_sql import ATTEMPTS
from stayvalue.plans.fragments_sql import (
    HOTEL_KEY_SQL,
    NIGHT_KEY_SQL,
    SERIES_KEY_SQL,
    all_not_null,
)
from stayvalue.plans.prices_sql import QUOTES_WITH_PREVIOUS
from stayvalue.plans.rankings_sql import RESPONSE_QUOTES
from stayvalue.plans.valuation_sql import KEYED_PROPERTIES, NORMALIZED_RATES

FAILURE_WINDOWS = f"""
SELECT to_timestamp((floor(epoch(fetched_at) / 600) - back) * 600) AS window_start, count(*) AS responses,
       count(kind) AS failed, count(*) FILTER (status = '429') AS throttled, count(kind) / count(*) AS failure_share
FROM ({ATTEMPTS}), (SELECT unnest([0, 1, 2]) AS back) GROUP BY window_start
"""

RETRY_RECOVERIES = f"""
WITH attempts AS ({ATTEMPTS})
SELECT f.response_id, f.search_code, f.check_in, f.fetched_at AS failed_at,
       s.response_id AS recovery_id, s.fetched_at AS recovered_at
FROM (FROM attempts WHERE kind IS NOT NULL) AS f
LEFT JOIN (FROM attempts WHERE kind IS NULL) AS s ON s.search_code = f.search_code AND s.check_in = f.check_in
 AND s.fetched_at > f.fetched_at AND s.fetched_at <= f.fetched_at + INTERVAL 60 MINUTE
QUALIFY row_number() OVER (PARTITION BY f.response_id ORDER BY s.fetched_at, s.response_id) = 1
"""

REDEMPTION_ALERTS = f"""
SELECT *, price * 100 / standard_points AS night_value
FROM ({RESPONSE_QUOTES})
JOIN (SELECT {HOTEL_KEY_SQL}, max(standard_points) AS standard_points
      FROM ({KEYED_PROPERTIES}) WHERE standard_points > 0 GROUP BY ALL) USING ({HOTEL_KEY_SQL})
WHERE night_value >= 1.5
"""

CHEAPEST_NIGHTS = f"""
SELECT {NIGHT_KEY_SQL}, min(adj_total) AS adj_total, max(fetched_at) AS last_fetched_at
FROM ({NORMALIZED_RATES}) WHERE {all_not_null(NIGHT_KEY_SQL)} GROUP BY ALL
"""

PRICE_DROPS = f"""
SELECT {SERIES_KEY_SQL}, search_city, fetched_at, price, previous_price FROM ({QUOTES_WITH_PREVIOUS})
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY {SERIES_KEY_SQL}) AND price < previous_price
"""
