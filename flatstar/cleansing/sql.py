"""The cleansing jobs stated independently in DuckDB SQL. The tests compare each query with its statement."""

from flatstar.star.sql import CLEANED_CTE


def distance_km_sql(a: str, b: str) -> str:
    """An expression for the great-circle distance between the positions of two rows."""
    return f"""2 * 6371 * asin(sqrt(greatest(0, least(1, sin(radians({a}.latitude - {b}.latitude) / 2) ^ 2
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
          * sin(radians({a}.longitude - {b}.longitude) / 2) ^ 2))))"""


CONFORM_SPELLINGS = """
WITH labels AS (
    UNPIVOT staged_offers ON offer_type, offer_type_of_building, market, city_name, voivodeship, month
    INTO NAME field VALUE spelling
),
counted AS (SELECT field, spelling, count(*) AS offers FROM labels GROUP BY ALL)
SELECT field, spelling, first(spelling ORDER BY offers DESC, spelling) OVER alike AS canonical, offers,
       (sum(offers) OVER alike)::BIGINT AS group_offers
FROM counted
WINDOW alike AS (PARTITION BY field, lower(nfc_normalize(spelling)))
QUALIFY count(*) OVER alike > 1
"""

APPLY_AREA_REVIEWS = f"""
WITH {CLEANED_CTE},
decisions AS (
    SELECT DISTINCT ON (row_id) * FROM area_reviews
    WHERE verdict IN ('keep', 'drop') OR verdict = 'correct' AND checked_area > 0
    ORDER BY reviewed_at DESC, review_id DESC
)
SELECT row_id, CASE verdict WHEN 'keep' THEN area WHEN 'correct' THEN checked_area ELSE clean_area END AS area,
       CASE verdict WHEN 'keep' THEN 'kept' WHEN 'correct' THEN 'corrected'
            ELSE if(cleaned.area > 1500, 'repaired', 'typed') END AS source,
       review_id
FROM cleaned LEFT JOIN decisions USING (row_id)
WHERE verdict IS DISTINCT FROM 'drop'
"""

RESOLVE_LOCATIONS = f"""
WITH places AS (
    SELECT city_name, voivodeship, longitude, latitude, count(*) AS offers FROM staged_offers GROUP BY ALL
),
close AS (
    SELECT p.*, location_key, {distance_km_sql("p", "t")} AS km,
           replace(strip_accents(lower(city_name)), 'ł', 'l') = replace(strip_accents(lower(city)), 'ł', 'l')
               AS is_namesake
    FROM places p JOIN dim_location t ON t.latitude BETWEEN p.latitude - 0.3 AND p.latitude + 0.3
),
best AS (
    SELECT DISTINCT ON (city_name, voivodeship, longitude, latitude) * FROM close
    WHERE km <= if(is_namesake, 25, 2)
    ORDER BY is_namesake DESC, km, location_key
)
SELECT places.*, location_key,
       CASE is_namesake WHEN true THEN 'name' WHEN false THEN 'position' ELSE 'none' END AS method
FROM places LEFT JOIN best USING (city_name, voivodeship, longitude, latitude)
"""
