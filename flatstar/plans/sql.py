"""Independent DuckDB reference queries that the tests compare against the warehouse pipelines."""

from flatstar.cleansing.sql import APPLY_AREA_REVIEWS, RESOLVE_LOCATIONS
from flatstar.ingest.sql import IMPORT_OFFER_FILES, PARSE_OFFER_RECORDS, SCANNED_RECORDS
from flatstar.star.sql import CLEANED_CTE, LOOSE_FACTS_CTE, build_cleaned_offers_cte

_STAR_TOTALS = f"""{build_cleaned_offers_cte("staging")}, {LOOSE_FACTS_CTE},
    totals (table_name, row_count, price_sum, area_sum) AS (
        SELECT 'staging', count(*), sum(price), sum(area) FROM staging
        UNION ALL SELECT 'dim_offer', count(DISTINCT offer_type), NULL, NULL FROM staging
        UNION ALL SELECT 'dim_market', count(DISTINCT market), NULL, NULL FROM staging
        UNION ALL SELECT 'dim_date', count(DISTINCT (year, month)), NULL, NULL FROM cleaned WHERE month_no > 0
        UNION ALL SELECT 'dim_location', count(*), NULL, NULL FROM towns
        UNION ALL SELECT 'dim_property', count(*), NULL, NULL FROM kinds
        UNION ALL SELECT 'fact_offer_snapshot', count(*), sum(price), sum(area) FROM loose_facts
    )"""

WAREHOUSE_BUILD_ALL = f"""
WITH staging AS ({IMPORT_OFFER_FILES}), {_STAR_TOTALS}, {SCANNED_RECORDS}
SELECT * FROM totals
UNION ALL SELECT 'rejects', count(*), NULL, NULL FROM scanned ANTI JOIN staging USING (file_id, record_no)
"""

WAREHOUSE_PACKAGE_RUN = f"""
WITH staging AS (SELECT * FROM ({PARSE_OFFER_RECORDS}) WHERE accepted), {_STAR_TOTALS},
logged AS (SELECT unnest(['import', 'schema', 'data', 'rerun']) AS step, * FROM totals)
SELECT step, table_name, if(step = 'schema' AND table_name <> 'staging', 0, row_count) AS row_count
FROM logged
WHERE step <> 'import' OR table_name = 'staging'
"""

CURATED_WAREHOUSE_LOAD = f"""
WITH {CLEANED_CTE},
screened AS (
    SELECT row_id, offer_type, market, year, month_no, offer_type_of_building, floor, rooms_category, price,
           reviewed.area, coalesce(city, city_name) AS city, coalesce(region, voivodeship) AS region,
           CASE WHEN source IS NULL THEN 'dropped'
                WHEN length(market) > 16 OR length(month) > 16 THEN 'too_wide'
                WHEN month_no IS NULL THEN 'bad_month'
                WHEN cleaned.area > 1500 AND review_id IS NULL THEN 'held' END AS refusal
    FROM cleaned LEFT JOIN ({APPLY_AREA_REVIEWS}) reviewed USING (row_id)
         JOIN ({RESOLVE_LOCATIONS}) USING (city_name, voivodeship, longitude, latitude)
         LEFT JOIN dim_location USING (location_key)
)
SELECT row_id, if(row_id = min(row_id) OVER alike, 'loaded', 'repeat') AS outcome, city, region, area, price
FROM screened
WHERE refusal IS NULL
WINDOW alike AS (
    PARTITION BY offer_type, market, year, month_no, city, region, offer_type_of_building, floor, rooms_category,
                 area, price
)
UNION ALL BY NAME SELECT row_id, refusal AS outcome FROM screened WHERE refusal IS NOT NULL
"""
