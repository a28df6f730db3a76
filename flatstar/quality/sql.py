"""The audits stated independently in DuckDB SQL. The tests compare each query with its statement."""

from flatstar.cleansing.sql import APPLY_AREA_REVIEWS
from flatstar.star.sql import (
    CLEANED_CTE,
    LOOSE_FACTS_CTE,
    LOOSE_PROPERTY_MATCH,
    STAR_JOIN,
    normalize_city_name_sql,
)

_NATURAL_KEYS = {
    "offer": "offer_type",
    "market": "market_label",
    "date": "year, month",
    "location": "city, region",
    "property": "property_type, floor, area_code, rooms_category",
}
_RELATIONS = [
    ("city_region", "location", "city", "region"),
    ("region_country", "location", "region", "country"),
    ("status_label", "location", "status_code", "status_label"),
    ("month_quarter", "date", "year_month", "quarter"),
    ("month_label", "date", "year_month", "month_label"),
    ("area_label", "property", "area_code", "area_category"),
]
_WIDTHS = dict(
    offer_type=64,
    offer_type_of_building=64,
    city_name=64,
    voivodeship=64,
    market=16,
    month=16,
)
_BAND = """CASE WHEN area > 4500 THEN 'outlier' WHEN area > 1500 THEN 'ambiguous'
                WHEN area IS NULL THEN 'missing' ELSE 'ok' END"""

AUDIT_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT 'dim_{name}' AS dimension, count(*) AS orphan_facts, count(DISTINCT {name}_key) AS orphan_keys,
           (SELECT count(*) FROM dim_{name} ANTI JOIN fact_offer_snapshot USING ({name}_key)) AS unused_members
    FROM fact_offer_snapshot ANTI JOIN dim_{name} USING ({name}_key)"""
    for name in _NATURAL_KEYS
)

AUDIT_DIMENSION_KEYS = " UNION ALL ".join(f"""(
    WITH twins AS (SELECT * FROM dim_{name} QUALIFY count(*) OVER (PARTITION BY {natural_key}) > 1),
    repeats AS (SELECT {name}_key FROM dim_{name} GROUP BY ALL HAVING count({name}_key) > 1)
    SELECT 'dim_{name}' AS dimension, count(*) AS members, count(*) - count({name}_key) AS null_keys,
           (SELECT count(*) FROM repeats) AS repeated_keys, (SELECT count(*) FROM twins) AS twin_members,
           (SELECT count(*) FROM fact_offer_snapshot SEMI JOIN twins USING ({name}_key)) AS twin_facts
    FROM dim_{name})""" for name, natural_key in _NATURAL_KEYS.items())

AUDIT_HIERARCHIES = " UNION ALL ".join(
    f"""
    SELECT '{relation}' AS relation, {child}::VARCHAR AS child, count(DISTINCT [{parent}]) AS parents,
           count(offer_key) AS facts
    FROM dim_{name} LEFT JOIN fact_offer_snapshot USING ({name}_key)
    WHERE {child} IS NOT NULL GROUP BY {child} HAVING parents > 1"""
    for relation, name, child, parent in _RELATIONS
)

AUDIT_COLUMN_WIDTHS = " UNION ALL ".join(f"""
    SELECT '{field}' AS field, {width} AS max_width, max(length({field}))::INT AS longest,
           count(*) FILTER (length({field}) > {width}) AS too_long,
           count(DISTINCT {field}) FILTER (length({field}) > {width}) AS too_long_values,
           count(*) - count({field}) AS nulls
    FROM staged_offers""" for field, width in _WIDTHS.items())

AUDIT_CITY_STATUSES = f"""
SELECT entry.city_name, count(*) OVER (PARTITION BY {normalize_city_name_sql("entry.city_name")}) - 1 AS colliding_entries,
       count(row_id) AS offers, count(DISTINCT offer.city_name) AS spellings
FROM city_statuses entry
LEFT JOIN staged_offers offer ON {normalize_city_name_sql("entry.city_name")} = {normalize_city_name_sql("offer.city_name")}
GROUP BY entry.city_name
"""

AUDIT_UNMATCHED_OFFERS = f"""
WITH {CLEANED_CTE},
flagged AS (
    SELECT row_id, offer_type NOT IN (SELECT offer_type FROM dim_offer) AS no_offer,
           market NOT IN (SELECT market_label FROM dim_market) AS no_market,
           NOT EXISTS (FROM dim_date d WHERE d.year = c.year AND month_label = c.month) AS no_date,
           city_name NOT IN (SELECT city FROM dim_location) AS no_location,
           row_id NOT IN (SELECT row_id FROM cleaned o, dim_property p WHERE {LOOSE_PROPERTY_MATCH}) AS no_property
    FROM cleaned c
)
SELECT * FROM flagged WHERE no_offer OR no_market OR no_date OR no_location OR no_property
"""

AUDIT_CITY_FANOUT = """
SELECT city_name, count(DISTINCT (voivodeship, longitude, latitude, population)) AS locations,
       count(DISTINCT voivodeship) AS regions, count(DISTINCT (longitude, latitude)) AS positions,
       count(DISTINCT population) AS populations, count(*) AS offers, offers * (locations - 1) AS extra_rows
FROM staged_offers
GROUP BY city_name
HAVING locations > 1
"""

LOAD_RECONCILIATION = f"""
WITH {CLEANED_CTE}, {LOOSE_FACTS_CTE},
loaded AS (SELECT year, month_label AS month, count(*) AS n FROM loose_facts GROUP BY ALL),
losses AS (
    SELECT year::INT AS year, month, count(*) AS staged, count(*) - count(month_no) AS lost_month,
           count(month_no) FILTER (rooms > 4) AS lost_rooms,
           count(DISTINCT (offer_type, market, city_name, nullif(offer_type_of_building, 'Unknown'),
                           nullif(floor, 100), rooms, clean_area, price))
               FILTER (rooms <= 4 AND month_no IS NOT NULL) AS different
    FROM cleaned GROUP BY ALL
)
SELECT year, month, staged, lost_month, lost_rooms, staged - lost_month - lost_rooms - different AS collapsed,
       coalesce(n, 0) - different AS multiplied, coalesce(n, 0) AS facts
FROM losses LEFT JOIN loaded USING (year, month)
"""

AUDIT_AREA_OUTLIERS = f"""
SELECT voivodeship, {_BAND} AS band,
       count(*) AS offers, count(*) / sum(count(*)) OVER (PARTITION BY voivodeship) AS share,
       min(area) AS min_area, max(area) AS max_area
FROM staged_offers
GROUP BY voivodeship, band
"""

AUDIT_AREA_REPAIR = f"""
WITH {CLEANED_CTE},
implied AS (
    SELECT *, price / price_per_meter AS implied_area FROM cleaned WHERE least(price, price_per_meter) > 0 AND area > 0
)
SELECT row_id, clean_area, implied_area,
       [d FOR d IN [1, 10, 100] IF abs(area / d - implied_area) <= 0.02 * implied_area][1] AS better_divisor
FROM implied
WHERE abs(clean_area - implied_area) > 0.02 * implied_area
"""

AUDIT_REPAIR_HIT_RATE = f"""
WITH {CLEANED_CTE},
decided AS (SELECT row_id, if(review_id IS NULL, NULL, area) AS truth FROM ({APPLY_AREA_REVIEWS}))
SELECT {_BAND} AS band, count(*) AS offers, count(truth) AS settled,
       count(*) FILTER (abs(clean_area - truth) <= 0.02 * abs(truth)) AS rule_agrees,
       rule_agrees / nullif(settled, 0) AS hit_rate
FROM cleaned JOIN decided USING (row_id)
GROUP BY band
"""

VALIDATION_SUITE = f"""
WITH {CLEANED_CTE},
staging AS (
    SELECT count(*) AS checked, count(*) FILTER (price <= 0) AS staged_price,
           count(*) - count(area) AS staged_area_null, count(*) - count(floor) AS staged_floor_null,
           count(*) - count(offer_type_of_building) AS staged_type_null,
           count(*) FILTER (area <= 0 OR area > 1500) AS staged_area_range,
           count(*) FILTER (rooms > 4) AS staged_rooms, count(*) - count(month_no) AS staged_month,
           count(*) FILTER (length(market) > 16) AS staged_market_width
    FROM cleaned
),
fact AS (
    SELECT count(*) AS checked, count(*) FILTER (price <= 0) AS fact_price,
           count(*) FILTER (area <= 0 OR area > 1500) AS fact_area,
           count(*) - (SELECT count(*) FROM {STAR_JOIN}) AS fact_keys,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_offer_snapshot)) AS fact_repeats
    FROM fact_offer_snapshot
)
SELECT rule, checked, failed, failed = 0 AND checked > 0 AS passed
FROM ((UNPIVOT staging ON COLUMNS('staged_') INTO NAME rule VALUE failed)
      UNION ALL (UNPIVOT fact ON COLUMNS('fact_') INTO NAME rule VALUE failed))
"""
