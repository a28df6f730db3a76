"""The cube jobs stated independently in DuckDB SQL. The tests compare each query with its statement."""

from flatstar.star.sql import STAR_JOIN

_MEASURES = "count(*) AS offers, sum(price) AS price_sum, sum(area) AS area_sum"

CUBE_PROCESS = f"""
SELECT offer_key, market_key, date_key, location_key, property_key, {_MEASURES}
FROM {STAR_JOIN}
GROUP BY ALL
"""

CUBE_ADHOC_QUERY = f"""
SELECT (2 - bit_count(grouping(year, quarter)))::INT AS time_level,
       (2 - bit_count(grouping(country, region)))::INT AS geography_level,
       market_label, rooms_category, year, quarter,
       if(grouping(quarter) = 0, max(quarter_label), NULL) AS quarter_label,
       country, region, {_MEASURES}, avg(price / nullif(area, 0)) AS avg_price_m2
FROM {STAR_JOIN}
GROUP BY market_label, rooms_category, ROLLUP (year, quarter), ROLLUP (country, region)
"""

# Per attribute: its member, its parent, its caption and what it is ordered by.
_MEMBERS = {
    "quarter": ("year || '-' || quarter", "year", "quarter_label", "year, quarter"),
    "month": (
        "year || '-' || month",
        "year || '-' || quarter",
        "month_label",
        "year, month",
    ),
    "region": ("region", "country", "region", "region"),
    "city": ("city", "region", "city", "city"),
    "status_code": ("status_code", "NULL", "status_label", "status_code"),
    "area_code": ("area_code", "NULL", "area_category", "area_code"),
}
_ATTRIBUTES = {
    "offer": "offer_type",
    "market": "market_label",
    "date": "year quarter month",
    "location": "country region city status_code population",
    "property": "property_type floor area_code rooms_category",
}


def _members_sql(dimension: str, attribute: str) -> str:
    member, parent, caption, order = _MEMBERS.get(
        attribute, (attribute, "NULL", attribute, attribute)
    )
    return f"""
    SELECT '{attribute}' AS attribute, ({member})::VARCHAR AS member, ({parent})::VARCHAR AS parent,
           max({caption}::VARCHAR) OVER (PARTITION BY {member}) AS caption,
           dense_rank() OVER (ORDER BY {order} NULLS FIRST) AS position, facts
    FROM dim_{dimension}
         LEFT JOIN (SELECT {dimension}_key, count(*) AS facts FROM resolved GROUP BY ALL) USING ({dimension}_key)"""


CUBE_MEMBERS = f"""
WITH resolved AS (SELECT * FROM {STAR_JOIN})
SELECT attribute, member, parent, caption, position, coalesce(sum(facts), 0)::BIGINT AS offers
FROM ({" UNION ALL ".join(_members_sql(table, name) for table, names in _ATTRIBUTES.items() for name in names.split())})
GROUP BY ALL
"""

CUBE_DRILL_THROUGH = f"""
SELECT label, city, offer_type, property_type, floor, rooms_category, area, price
FROM {STAR_JOIN}
WHERE market_label = 'primary' AND status_code IN (1, 2)
"""

CUBE_REFRESH = f"""
SELECT year_month, region, market_label, {_MEASURES}
FROM fact_offer_snapshot JOIN dim_date USING (date_key) JOIN dim_location USING (location_key)
     JOIN dim_market USING (market_key)
GROUP BY ALL
"""

ROLLUP_TIME = f"""
SELECT (3 - bit_count(grouping(year, quarter, month)))::INT AS level, year, quarter, month, {_MEASURES}
FROM fact_offer_snapshot JOIN dim_date USING (date_key)
GROUP BY ROLLUP (year, quarter, month)
HAVING offers > 0
"""

ROLLUP_GEOGRAPHY = f"""
SELECT (3 - bit_count(grouping(country, region, city)))::INT AS level, country, region, city, {_MEASURES}
FROM fact_offer_snapshot JOIN dim_location USING (location_key)
GROUP BY ROLLUP (country, region, city)
HAVING offers > 0
"""

CUBE_PROPERTY = f"""
SELECT grouping(property_type, floor, area_code, rooms_category)::INT AS totalled,
       property_type, floor, area_code, rooms_category, {_MEASURES}
FROM fact_offer_snapshot JOIN dim_property USING (property_key)
GROUP BY CUBE (property_type, floor, area_code, rooms_category)
HAVING offers > 0
"""

CUBE_OFFER_MARKET_YEAR = f"""
SELECT grouping(offer_type, market_label, year)::INT AS totalled, offer_type, market_label, year, {_MEASURES}
FROM fact_offer_snapshot JOIN dim_offer USING (offer_key) JOIN dim_market USING (market_key)
     JOIN dim_date USING (date_key)
GROUP BY CUBE (offer_type, market_label, year)
HAVING offers > 0
"""

CUBE_TIME_BY_GEOGRAPHY = f"""
WITH cells AS (
    SELECT (2 - bit_count(grouping(year, quarter)))::INT AS time_level,
           (2 - bit_count(grouping(region, city)))::INT AS place_level, year, quarter, region, city, {_MEASURES}
    FROM fact_offer_snapshot JOIN dim_date USING (date_key) JOIN dim_location USING (location_key)
         JOIN dim_market USING (market_key)
    WHERE market_label = 'aftermarket'
    GROUP BY ROLLUP (year, quarter), ROLLUP (region, city)
    HAVING offers > 0
)
SELECT *, if(place_level = 2, offers / max(offers) OVER (PARTITION BY year, quarter, region), NULL) AS region_share
FROM cells
"""

OFFERS_BY_STATUS = f"""
SELECT status_code, min(status_label) AS status_label, count(DISTINCT location_key) AS locations, {_MEASURES}
FROM fact_offer_snapshot JOIN dim_location USING (location_key)
GROUP BY status_code
"""
