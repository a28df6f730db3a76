"""The reports stated independently in DuckDB SQL. The tests compare each query with its statement."""

WAREHOUSE_TOTALS = """
SELECT count(*) AS offers, sum(price) AS price_sum, sum(area) AS area_sum,
       (SELECT count(*) FROM dim_location) AS locations
FROM fact_offer_snapshot
"""

TOP_PRICED_OFFERS = """
SELECT row_number() OVER (ORDER BY price DESC, area DESC NULLS LAST)::INT AS place, price, area
FROM fact_offer_snapshot
QUALIFY place <= 10
"""

REPORT_OFFERS_OVERVIEW = """
SELECT offer_type,
       nullif(count(*) FILTER (market_label = 'aftermarket'), 0) AS aftermarket_offers,
       sum(price) FILTER (market_label = 'aftermarket') AS aftermarket_price,
       nullif(count(*) FILTER (market_label = 'primary'), 0) AS primary_offers,
       sum(price) FILTER (market_label = 'primary') AS primary_price,
       nullif(count(*) FILTER (market_label NOT IN ('aftermarket', 'primary')), 0) AS other_offers,
       sum(price) FILTER (market_label NOT IN ('aftermarket', 'primary')) AS other_price
FROM fact_offer_snapshot JOIN dim_offer USING (offer_key) JOIN dim_market USING (market_key)
GROUP BY offer_type
"""

OFFERS_OVERVIEW_CELLS = """
WITH cells AS (
    SELECT offer_type, market_label, count(*) AS offers, sum(price::VARCHAR::DECIMAL(38, 2)) AS price_sum
    FROM fact_offer_snapshot JOIN dim_offer USING (offer_key) JOIN dim_market USING (market_key)
    GROUP BY ALL
)
SELECT *, if(price_sum < 0, '-', '') || format('{:,}', trunc(abs(price_sum))::HUGEINT)
          || right(price_sum::VARCHAR, 3) AS price_text
FROM cells
"""

REPORT_OFFERS_BY_MONTH = """
SELECT label, min(year_month) AS year_month, count(*) AS offers, avg(price) AS avg_price,
       avg(price / nullif(area, 0)) AS avg_price_m2
FROM fact_offer_snapshot JOIN dim_date USING (date_key)
GROUP BY label
"""

OFFERS_BY_CALENDAR_MONTH = """
SELECT year, month, arg_min(month_label, date_key) AS month_label, count(*) AS offers
FROM fact_offer_snapshot JOIN dim_date USING (date_key)
GROUP BY year, month
"""

OFFERS_BY_MONTH_NAME = """
SELECT month_label, count(*) AS offers, count(DISTINCT year) AS years,
       row_number() OVER (ORDER BY month_label)::INT AS place
FROM fact_offer_snapshot JOIN dim_date USING (date_key)
GROUP BY month_label
"""

OFFERS_BY_REGION = """
SELECT region, count(*) AS offers
FROM fact_offer_snapshot JOIN dim_location USING (location_key)
GROUP BY region
"""

REGION_FILTER_OPTIONS = """
SELECT (1 - grouping(region))::INT AS level, region,
       if(grouping(region) = 1, 'All', '   ' || region) AS caption, count(price) AS offers
FROM dim_location LEFT JOIN fact_offer_snapshot USING (location_key)
GROUP BY ROLLUP (region)
"""

REPORT_OFFERS_BY_CITIES = """
SELECT region, city, count(*) AS offers
FROM fact_offer_snapshot JOIN dim_location USING (location_key)
WHERE region IN ('Velmia', 'Dorvania', 'Świerland')
GROUP BY ALL
"""

REPORT_PRICES_IN_REGIONS = """
SELECT city, avg(price / nullif(area, 0)) AS avg_price_m2, count(*) AS offers
FROM fact_offer_snapshot JOIN dim_location USING (location_key)
WHERE region = 'Velmia'
GROUP BY city
HAVING bool_or(area <> 0)
"""

REPORT_PROPERTY_CATEGORIES = """
WITH listed AS (
    SELECT unnest(['floor', 'area', 'rooms']) AS breakdown,
           unnest([floor::VARCHAR, area_category, rooms_category]) AS category, price, area
    FROM fact_offer_snapshot JOIN dim_property USING (property_key)
)
SELECT breakdown, category, avg(price / nullif(area, 0)) AS avg_price_m2, count(*) AS offers
FROM listed
GROUP BY breakdown, category
HAVING bool_or(area <> 0)
"""

PUBLISH_REPORTS = f"""
WITH towns AS (
    SELECT region AS heading, city AS item, count(*) AS offers, avg(price / nullif(area, 0)) AS avg_price_m2
    FROM fact_offer_snapshot JOIN dim_location USING (location_key)
    GROUP BY ALL
)
SELECT 'overview' AS report, market_label AS heading, offer_type AS item, count(*) AS offers, sum(price) AS price_sum
FROM fact_offer_snapshot JOIN dim_offer USING (offer_key) JOIN dim_market USING (market_key)
GROUP BY ALL
UNION ALL BY NAME SELECT 'months' AS report, label AS item, offers, avg_price, avg_price_m2
                  FROM ({REPORT_OFFERS_BY_MONTH})
UNION ALL BY NAME SELECT 'property' AS report, breakdown AS heading, category AS item, offers, avg_price_m2
                  FROM ({REPORT_PROPERTY_CATEGORIES})
UNION ALL BY NAME SELECT 'cities' AS report, heading, item, offers FROM towns
UNION ALL BY NAME SELECT 'prices' AS report, * FROM towns WHERE avg_price_m2 IS NOT NULL
"""
