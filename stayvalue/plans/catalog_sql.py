"""DuckDB SQL reference implementations of the catalog queries.

DuckDB has no XML parser, so these queries use regular expressions. A file is considered well-formed if
its root element is closed, which is sufficient as long as truncation is the only form of corruption.
"""

from stayvalue.plans.fragments_sql import (
    category,
    clean_columns,
    parse_double,
    phone_key,
)
from stayvalue.schemas import CATALOG


def _xml_element_regex(tag: str) -> str:
    return rf"'(?s)<(?:\w+:)?{tag}(?:\s[^>]*?)?(?:/>|>(.*?)</(?:\w+:)?{tag}>)'"


def _decode_xml_text(xml_expr: str) -> str:
    tokens = (
        rf"regexp_extract_all({xml_expr}, '(?s)<!\[CDATA\[.*?\]\]>|&[#\w]+;|[^<&]+')"
    )
    decoded_token = """CASE WHEN t LIKE '<%' THEN t[10:-4]
                   WHEN t LIKE '&#%' THEN chr(('0' || t[3:-2])::INTEGER)
                   WHEN t = '&amp;' THEN '&' WHEN t = '&lt;' THEN '<' WHEN t = '&gt;' THEN '>'
                   WHEN t = '&quot;' THEN '"' WHEN t = '&apos;' THEN '''' ELSE t END"""
    return f"nullif(array_to_string(list_transform({tokens}, lambda t: {decoded_token}), ''), '')"


IS_WELL_FORMED = r"regexp_matches(kml, '</(\w+:)?kml>\s*$')"
CATALOG_COLUMNS = ", ".join(CATALOG.names)

PLACEMARK_VALUES = f"""
WITH files AS (
    SELECT file_id, exported_at, regexp_extract_all(kml, {_xml_element_regex("Placemark")}, 1) AS found
    FROM catalog_files WHERE {IS_WELL_FORMED}
), marks AS (
    SELECT file_id, exported_at, unnest(found) AS mark, generate_subscripts(found, 1)::INTEGER AS position FROM files
)
SELECT file_id, position, exported_at, {_decode_xml_text("raw_name")} AS name,
       list_transform(regexp_extract_all(mark, {_xml_element_regex("value")}, 1), lambda raw: {_decode_xml_text("raw")}) AS v
FROM (SELECT *, regexp_extract(mark, {_xml_element_regex("name")}, 1) AS raw_name FROM marks)
"""

PLACEMARKS = f"""
SELECT file_id, position, exported_at, coalesce(len(v), 0)::INTEGER AS value_count, name,
       v[1] AS brand, v[2] AS hotel_id, {parse_double("v[3]")} AS lon, {parse_double("v[4]")} AS lat, v[5] AS category,
       v[7] AS website_url, v[10] AS localization, v[11] AS property_type, v[12] AS address, v[13] AS city,
       v[14] AS postal_code, v[15] AS country, v[16] AS phone_number, v[17] AS rating, v[18] AS reviews,
       v[19] AS state, v[21] AS description
FROM ({PLACEMARK_VALUES})
"""

ENRICHED_PROPERTIES = f"""
SELECT p.*, off_peak_points, standard_points, peak_points, chain_code
FROM (SELECT * REPLACE ({category("category")} AS category)
      FROM (SELECT * REPLACE ({clean_columns(CATALOG)}) FROM hotel_catalog WHERE country IN ('USA', 'Canada'))) AS p
LEFT JOIN award_chart AS a ON a.category = p.category
LEFT JOIN brand_chains AS b ON b.brand = p.brand
"""

ENRICHED_PLACEMARKS = (
    f"WITH hotel_catalog AS ({PLACEMARKS}) FROM ({ENRICHED_PROPERTIES})"
)

PROPERTIES_FROM_KML = f"SELECT * EXCLUDE (file_id, position, exported_at, value_count) FROM ({ENRICHED_PLACEMARKS})"

CATALOG_REJECTS = f"""
WITH placemarks AS ({PLACEMARKS})
SELECT file_id, 0 AS position, if({IS_WELL_FORMED}, 'empty_file', 'bad_file') AS reason, NULL::VARCHAR AS name
FROM catalog_files ANTI JOIN placemarks USING (file_id)
UNION ALL
SELECT file_id, position, 'wrong_value_count', name FROM placemarks WHERE value_count <> 21
UNION ALL
FROM (SELECT file_id, position,
             unnest([if(name IS NULL, 'no_name', NULL), if(hotel_id IS NULL, 'no_hotel_id', NULL),
                     if(phone_number IS NULL, 'no_phone', NULL),
                     if({category("p.category")} IN (SELECT category FROM award_chart), NULL, 'bad_category'),
                     if(p.brand IN (SELECT brand FROM brand_chains), NULL, 'unknown_brand')]) AS reason, name
      FROM placemarks AS p WHERE value_count = 21)
WHERE reason IS NOT NULL
"""

LATEST_PLACEMARKS = f"""
FROM ({PLACEMARKS}) WHERE value_count = 21 AND hotel_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY exported_at DESC, file_id DESC, position DESC) = 1
"""

UPSERTED_CATALOG = f"""
WITH incoming AS ({LATEST_PLACEMARKS})
SELECT {CATALOG_COLUMNS},
       if(hotel_id IN (SELECT hotel_id FROM hotel_catalog), 'updated', 'inserted') AS action, exported_at
FROM incoming
UNION ALL
SELECT {CATALOG_COLUMNS}, 'kept', NULL FROM hotel_catalog ANTI JOIN incoming USING (hotel_id)
"""

CATALOG_CHANGES = f"""
WITH stored AS (
    SELECT hotel_id, [min(nullif(name, '')), min(nullif(brand, '')), min({category("category")}::VARCHAR),
                      min({phone_key("phone_number")})] AS old_values
    FROM hotel_catalog WHERE hotel_id <> '' GROUP BY hotel_id
), incoming AS (
    SELECT hotel_id, [name, brand, {category("category")}::VARCHAR, {phone_key("phone_number")}] AS new_values
    FROM ({LATEST_PLACEMARKS})
)
FROM (SELECT hotel_id, unnest(['name', 'brand', 'category', 'phone']) AS change,
             unnest(old_values) AS old_value, unnest(new_values) AS new_value
      FROM stored JOIN incoming USING (hotel_id))
WHERE old_value IS DISTINCT FROM new_value
UNION ALL SELECT hotel_id, 'added', NULL, NULL FROM incoming ANTI JOIN stored USING (hotel_id)
UNION ALL SELECT hotel_id, 'missing', NULL, NULL FROM stored ANTI JOIN incoming USING (hotel_id)
"""

CATEGORY_HISTORY = f"""
WITH editions AS (
    SELECT hotel_id, exported_at, {category("category")} AS level
    FROM ({PLACEMARKS}) WHERE value_count = 21 AND hotel_id IS NOT NULL AND level IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hotel_id, exported_at ORDER BY file_id DESC, position DESC) = 1
), runs AS (
    SELECT hotel_id, level, min(exported_at) AS valid_from, count(*) AS exports
    FROM (SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY exported_at)
                    - row_number() OVER (PARTITION BY hotel_id, level ORDER BY exported_at) AS run FROM editions)
    GROUP BY hotel_id, level, run
)
SELECT hotel_id, valid_from, lead(valid_from) OVER (PARTITION BY hotel_id ORDER BY valid_from) AS valid_to,
       level AS category, exports
FROM runs
"""
