"""DuckDB SQL reference implementations of the stay queries, computed at daily granularity."""

from stayvalue.plans.fragments_sql import HOTEL_KEY_SQL
from stayvalue.plans.valuation_sql import HOTEL_VALUES, KEPT_PRICES

DAILY_TIERS = """
SELECT hotel_id, first_date + step::INTEGER AS check_in_date, arg_max(tier, (published_at, notice_id)) AS tier
FROM (SELECT *, unnest(range(last_date - first_date + 1)) AS step FROM award_calendar
      WHERE hotel_id <> '' AND first_date <= last_date AND tier IN ('off_peak', 'standard', 'peak'))
GROUP BY ALL
"""

TIER_PERIODS = f"""
SELECT hotel_id, min(check_in_date) AS first_date, max(check_in_date) AS last_date, tier, count(*)::INTEGER AS days
FROM (SELECT *, check_in_date - (row_number() OVER (PARTITION BY hotel_id, tier ORDER BY check_in_date))::INTEGER AS run
      FROM ({DAILY_TIERS}))
GROUP BY hotel_id, tier, run
"""

AWARD_NIGHTS = f"""
WITH room_rates AS (FROM daily_rates)
SELECT hotel_id, check_in_date, price,
       CASE tier WHEN 'off_peak' THEN off_peak_points WHEN 'peak' THEN peak_points ELSE standard_points END AS points
FROM (SELECT hotel_id, category, check_in_date, min(adj_total) AS price
      FROM ({HOTEL_VALUES}) JOIN ({KEPT_PRICES}) USING ({HOTEL_KEY_SQL}) GROUP BY ALL)
JOIN award_chart USING (category)
LEFT JOIN ({DAILY_TIERS}) USING (hotel_id, check_in_date)
"""

STAY_VALUES = f"""
WITH priced AS ({AWARD_NIGHTS})
SELECT a.hotel_id, a.check_in_date, nights, sum(b.price) AS cash_total, sum(b.points)::BIGINT AS points_total,
       cash_total * 100 / nullif(points_total, 0) AS stay_value
FROM (SELECT *, unnest([2, 3, 5, 7]) AS nights FROM priced) AS a
JOIN priced AS b ON a.hotel_id = b.hotel_id AND b.check_in_date - a.check_in_date BETWEEN 0 AND nights - 1
GROUP BY a.hotel_id, a.check_in_date, nights
HAVING count(*) = nights
"""
