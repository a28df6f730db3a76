"""Independent DuckDB SQL implementations of the market analyses. Tests compare each query with its reference SQL."""

from flatstar.cleansing.sql import distance_km_sql
from flatstar.star.sql import CLEANED_CTE


def rated(*dimensions: str) -> str:
    """Build the `rated` CTE: fact rows with a positive price and area, plus their `rate`, joined to `dimensions`."""
    joins = " ".join(f"JOIN dim_{name} USING ({name}_key)" for name in dimensions)
    return f"rated AS (SELECT *, price / area AS rate FROM fact_offer_snapshot {joins} WHERE price > 0 AND area > 0)"


# CTEs ending in `sightings`: staged rows with a valid month, plus their `listing` key and `period`.
LISTING_OBSERVATIONS = f"""{CLEANED_CTE},
    sightings AS (
        SELECT *, year::INT * 12 + month_no AS period,
               struct_pack(city_name, voivodeship, offer_type, market, offer_type_of_building, floor, rooms, area)
                   AS listing
        FROM cleaned WHERE month_no IS NOT NULL
    )"""

_MONTHLY_LISTINGS = f"""{LISTING_OBSERVATIONS},
    monthly AS (
        SELECT listing, voivodeship, year::INT AS year, month_no, period, min(price) AS price, min(row_id) AS row_id
        FROM sightings GROUP BY ALL
    )"""

_REGIONAL_MEDIANS = f"""{rated("location", "date")},
    monthly AS (
        SELECT region, year, month, year * 12 + month AS period, count(*) AS offers, median(rate) AS median_m2
        FROM rated GROUP BY ALL
    )"""

PRICE_M2_PERCENTILES = f"""
WITH {rated("location", "date")}
SELECT region, city, year, count(*) AS offers,
       {", ".join(f"quantile_cont(rate, {percent / 100}) AS p{percent}" for percent in (10, 25, 50, 75, 90))}
FROM rated
GROUP BY ALL
"""

PRICE_M2_HISTOGRAM = f"""
WITH {rated("market")},
bins AS (
    SELECT range::INT AS bin_from, if(range = 30000, 'inf'::DOUBLE, range + 500) AS bin_to FROM range(0, 30001, 500)
)
SELECT market_label, bin_from, count(*) FILTER (rate >= bin_from AND rate < bin_to) AS offers,
       count(*) FILTER (rate < bin_to) / count(*) AS cumulative_share
FROM rated, bins
GROUP BY ALL
"""

TOP_CITIES_PER_REGION = f"""
WITH {rated("location", "date")},
cities AS (
    SELECT region, year, city, list(rate ORDER BY rate)[(count(*) + 1) // 2] AS median_m2, count(*) AS offers
    FROM rated GROUP BY ALL HAVING offers >= 5
)
SELECT region, year,
       row_number() OVER (PARTITION BY region, year ORDER BY median_m2 DESC, offers DESC, city)::INT AS place,
       city, median_m2, offers
FROM cities
QUALIFY place <= 5
"""

CLIPPED_REGION_PRICES = f"""
WITH RECURSIVE {rated("location")},
survivors (region, rate, round, before) AS (
    SELECT region, rate, 0, 0::BIGINT FROM rated
    UNION ALL
    SELECT region, rate, round + 1, count(*) OVER peers FROM survivors
    WINDOW peers AS (PARTITION BY region)
    QUALIFY count(*) OVER peers <> before
        AND abs(ln(rate) - avg(ln(rate)) OVER peers) <= 3 * stddev_pop(ln(rate)) OVER peers + 1e-12
)
SELECT DISTINCT ON (region) region, max(count(*)) OVER (PARTITION BY region) AS offers, count(*) AS kept,
       round AS rounds, avg(rate) AS avg_price_m2, min(rate) AS min_m2, max(rate) AS max_m2
FROM survivors
GROUP BY region, round
ORDER BY kept, round
"""

LIKE_FOR_LIKE_PREMIUMS = f"""
WITH {rated("offer", "market", "date", "location", "property")},
sided AS (
    SELECT *, 'market' AS comparison, market_label = 'primary' AS a, market_label = 'aftermarket' AS b FROM rated
    UNION ALL SELECT *, 'seller', offer_type = 'agency', offer_type = 'private' FROM rated
),
compared AS (
    SELECT comparison, region, year, median(rate) FILTER (a) / median(rate) FILTER (b) AS ratio,
           least(count(*) FILTER (a), count(*) FILTER (b)) AS n
    FROM sided GROUP BY comparison, region, year, city, area_code HAVING n > 0
)
SELECT comparison, region, year, count(*) AS cells, sum(n)::BIGINT AS weight,
       exp(weighted_avg(ln(ratio), n)) AS premium
FROM compared
GROUP BY comparison, region, year
"""

PRICE_TREND_BY_REGION = f"""
WITH {_REGIONAL_MEDIANS}
SELECT region, m.year, m.month, m.offers, m.median_m2,
       m.median_m2 / max(e.median_m2) FILTER (e.period = m.period - 1) AS vs_last_month,
       m.median_m2 / max(e.median_m2) FILTER (e.period = m.period - 12) AS vs_last_year,
       avg(e.median_m2) FILTER (e.period >= m.period - 2) AS moving_m2,
       (sum(e.offers) FILTER (e.year = m.year))::BIGINT AS offers_to_date
FROM monthly m JOIN monthly e USING (region)
WHERE e.period <= m.period
GROUP BY region, m.year, m.month, m.offers, m.median_m2
"""

MIX_ADJUSTED_PRICE_INDEX = f"""
WITH {rated("market", "date", "location", "property")},
base AS (
    SELECT region, market_label, rooms_category, count(*) AS n, median(rate) AS base_rate
    FROM rated WHERE year = 2020 GROUP BY ALL
),
monthly AS (SELECT region, market_label, rooms_category, year, month, median(rate) AS rate FROM rated GROUP BY ALL)
SELECT year, month, count(n) AS strata, 100 * sum(n * rate) / sum(n * base_rate) AS price_index,
       coalesce(sum(n) / (SELECT sum(n) FROM base), 0) AS coverage
FROM monthly LEFT JOIN base USING (region, market_label, rooms_category)
GROUP BY year, month
"""

REGIONAL_PRICE_FORECAST = f"""
WITH {_REGIONAL_MEDIANS},
lines AS (
    SELECT region, regr_slope(ln(median_m2), period) AS slope, regr_intercept(ln(median_m2), period) AS intercept
    FROM rated JOIN monthly USING (region, year, month) GROUP BY region HAVING count(DISTINCT period) >= 6
),
coming AS (SELECT max(period) + unnest([1, 2, 3]) AS period FROM monthly)
SELECT region, (period - 1) // 12 * 100 + (period - 1) % 12 + 1 AS year_month,
       exp(intercept + slope * period) AS forecast_m2, exp(slope) AS monthly_factor
FROM lines, coming
"""

OFFERS_PER_CAPITA = """
SELECT region, city, year, max(population) AS population, count(price) AS offers,
       if(max(population) > 0, 1000 * offers / max(population), NULL) AS per_thousand,
       offers / nullif(sum(offers) OVER (PARTITION BY region, year), 0) AS region_share
FROM (SELECT * FROM dim_location, dim_date) LEFT JOIN fact_offer_snapshot USING (location_key, date_key)
GROUP BY region, city, year
"""

PRICE_BY_DISTANCE_TO_CAPITAL = f"""
WITH {rated()},
nearest AS (
    SELECT DISTINCT ON (t.location_key) t.location_key, c.city AS capital, {distance_km_sql("t", "c")} AS km
    FROM dim_location t, dim_location c WHERE c.status_code IN (1, 2) ORDER BY km, c.location_key
)
SELECT capital, least(10 * floor(km / 10), 100)::INT AS from_km, count(DISTINCT location_key) AS locations,
       count(*) AS offers, median(rate) AS median_m2
FROM rated JOIN nearest USING (location_key)
GROUP BY ALL
"""

TOWN_AGGLOMERATIONS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.location_key, b.location_key AS neighbour
    FROM dim_location a JOIN dim_location b ON b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
    WHERE {distance_km_sql("a", "b")} <= 10
),
reached (origin, location_key) AS (
    SELECT location_key, location_key FROM dim_location
    UNION SELECT origin, neighbour FROM reached JOIN links USING (location_key) WHERE neighbour > origin
),
members AS (SELECT location_key, min(origin) AS agglomeration FROM reached GROUP BY ALL),
totals AS (
    SELECT agglomeration, count(DISTINCT location_key) AS locations, count(price) AS offers,
           avg(price / area) FILTER (price > 0 AND area > 0) AS avg_price_m2
    FROM members LEFT JOIN fact_offer_snapshot USING (location_key) GROUP BY ALL
)
SELECT location_key, totals.* FROM members JOIN totals USING (agglomeration)
"""

LISTING_SPELLS = f"""
WITH {_MONTHLY_LISTINGS},
runs AS (
    SELECT *, period - row_number() OVER flat AS run, price < lag(price) OVER flat AS is_lower
    FROM monthly WINDOW flat AS (PARTITION BY listing ORDER BY period)
)
SELECT min(row_id) AS first_row_id, min(year * 100 + month_no) AS first_month, count(*)::INT AS months,
       first(price ORDER BY period) AS first_price, last(price ORDER BY period) AS last_price,
       len([cut FOR cut IN list(is_lower ORDER BY period)[2:] IF cut])::INT AS price_cuts
FROM runs
GROUP BY listing, run
"""

MONTHLY_LISTING_FLOW = f"""
WITH {_MONTHLY_LISTINGS}
SELECT m.voivodeship, m.year, m.month_no AS month, count(*) AS listings,
       count(*) - count(earlier.period) AS appeared, count(*) - count(later.period) AS leaving,
       count(*) FILTER (m.price < earlier.price) AS cheaper, count(*) FILTER (m.price > earlier.price) AS dearer
FROM monthly m
LEFT JOIN monthly earlier ON earlier.listing IS NOT DISTINCT FROM m.listing AND earlier.period = m.period - 1
LEFT JOIN monthly later ON later.listing IS NOT DISTINCT FROM m.listing AND later.period = m.period + 1
GROUP BY ALL
"""

NEAR_DUPLICATE_OFFERS = f"""
WITH RECURSIVE {CLEANED_CTE},
offers AS (
    SELECT row_id, price,
           dense_rank() OVER (ORDER BY city_name, voivodeship, year, month, floor, rooms, clean_area) AS flat
    FROM cleaned WHERE price > 0 AND area > 0
),
reached (origin, row_id, flat, price) AS (
    SELECT row_id, row_id, flat, price FROM offers
    UNION SELECT origin, o.row_id, flat, o.price FROM reached r JOIN offers o USING (flat)
    WHERE 100 * greatest(r.price, o.price) <= 103 * least(r.price, o.price)
),
members AS (SELECT row_id, price, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT row_id, group_id, count(*) OVER chain AS group_size, min(price) OVER chain AS lowest_price
FROM members
WINDOW chain AS (PARTITION BY group_id)
QUALIFY group_size > 1
"""

PRICE_OUTLIERS = f"""
WITH {CLEANED_CTE},
offers AS (SELECT *, price / clean_area AS price_m2 FROM cleaned WHERE price > 0 AND area > 0),
markets AS (
    SELECT city_name, voivodeship, market, median(price_m2) AS median_m2, mad(price_m2) AS spread
    FROM offers GROUP BY ALL HAVING count(*) >= 10 AND spread > 0
)
SELECT row_id, price_m2, median_m2, (price_m2 - median_m2) / spread AS score
FROM offers JOIN markets USING (city_name, voivodeship, market)
WHERE abs(score) > 6
"""

COMPARABLE_OFFER_VALUATION = f"""
WITH {LISTING_OBSERVATIONS},
offers AS (SELECT * FROM sightings WHERE area > 0),
closest AS (
    SELECT o.row_id, c.row_id AS other, o.clean_area, c.price / c.clean_area AS rate,
           row_number() OVER (PARTITION BY o.row_id ORDER BY abs(c.clean_area - o.clean_area), c.row_id DESC) AS place
    FROM offers o JOIN offers c USING (city_name, voivodeship, market, rooms)
    WHERE c.period = o.period - 1 AND c.price > 0
    QUALIFY place <= 5
)
SELECT row_id, count(other)::INT AS comparables, arg_min(other, place) AS nearest_row_id,
       min(closest.clean_area) * median(rate) AS estimate
FROM offers LEFT JOIN closest USING (row_id)
GROUP BY row_id
"""
