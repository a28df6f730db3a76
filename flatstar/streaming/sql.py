"""Independent DuckDB reference queries that the tests compare with each streaming job's final result."""

from flatstar.ingest.sql import PARSE_OFFER_RECORDS, SCANNED_RECORDS, checked_records
from flatstar.market.sql import LISTING_OBSERVATIONS, rated
from flatstar.star.sql import CLEANED_CTE

STREAM_IMPORT_FILES = f"""
WITH {SCANNED_RECORDS}, {checked_records("scanned")},
counting AS (
    SELECT file_name, last(file_id ORDER BY received_at, file_id) AS file_id, count(*) AS deliveries
    FROM export_files GROUP BY file_name
)
SELECT file_name, file_id, deliveries, count(record_no) - count(stage) AS accepted, count(stage) AS rejected,
       sum(price) FILTER (stage IS NULL) AS price_sum
FROM counting LEFT JOIN checked USING (file_id)
GROUP BY ALL
"""

STREAM_REJECT_MONITOR = f"""
WITH verdicts AS (SELECT DISTINCT batch_id, record_no, accepted FROM ({PARSE_OFFER_RECORDS})),
days AS (SELECT DISTINCT batch_id, record_no, received_at::DATE AS day FROM raw_offers)
SELECT day, count(*) AS records, count(*) FILTER (NOT accepted) AS rejected, 5 * rejected > records AS alarm
FROM days JOIN verdicts USING (batch_id, record_no)
GROUP BY day
"""

STREAM_STAR_LOAD = f"""
WITH {CLEANED_CTE},
loaded AS (
    SELECT DISTINCT offer_type, market, year, month, month_no, city_name, voivodeship, longitude, latitude,
           population, offer_type_of_building, floor, rooms_category, clean_area, price
    FROM cleaned WHERE month_no IS NOT NULL
)
SELECT year::INT AS year, month_no AS month, voivodeship AS region, count(*) AS facts,
       count(DISTINCT (city_name, longitude, latitude, population)) AS locations, sum(price) AS price_sum
FROM loaded
GROUP BY ALL
"""

STREAM_CUBE_MEASURES = """
SELECT year_month, region, count(*) AS offers, sum(price) AS price_sum, sum(area) AS area_sum,
       avg(price / nullif(area, 0)) AS avg_price_m2
FROM fact_offer_snapshot JOIN dim_date USING (date_key) JOIN dim_location USING (location_key)
GROUP BY ALL
"""

STREAM_PRICE_ALERTS = f"""
WITH {CLEANED_CTE}, {rated("location", "date")},
towns AS (
    SELECT city AS city_name, region AS voivodeship, median(rate) AS benchmark_m2
    FROM rated WHERE year = 2022 GROUP BY ALL HAVING count(*) >= 10
)
SELECT row_id, price / clean_area AS price_m2, benchmark_m2, if(price_m2 < benchmark_m2, 'low', 'high') AS alert
FROM cleaned JOIN towns USING (city_name, voivodeship)
WHERE price > 0 AND area > 0 AND price_m2 NOT BETWEEN 0.5 * benchmark_m2 AND 2 * benchmark_m2
"""

STREAM_LATEST_PRICES = f"""
WITH {LISTING_OBSERVATIONS}
SELECT row_id, year::INT * 100 + month_no AS year_month, price, count(*) OVER flat AS sightings,
       max(price) OVER flat AS highest_price
FROM sightings
WINDOW flat AS (PARTITION BY listing)
QUALIFY row_number() OVER (flat ORDER BY period DESC, loaded_at DESC, row_id DESC) = 1
"""
