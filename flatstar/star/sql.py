"""Independent DuckDB SQL implementations of the star schema jobs, used as references in the tests.

Surrogate key assignment is unspecified, so the `_MEMBERS` queries omit newly generated keys.
"""


def build_cleaned_offers_cte(staging_table: str = "staged_offers") -> str:
    """Build the `cleaned` CTE, which adds cleaned areas, categories and month numbers to `staging_table`."""
    return f"""
    cleaned AS (
        SELECT *, if(area > 1500, floor(area + 0.5) / 100, area) AS clean_area,
               if(area IS NULL, NULL, least(greatest(floor(clean_area / 10), 1), 10))::INT AS area_code,
               if(rooms < 4, rooms::VARCHAR, '4+') AS rooms_category,
               if(month SIMILAR TO '[A-Za-z]+', month(try_strptime(month, ['%B', '%b'])), NULL)::INT AS month_no
        FROM {staging_table}
    )"""


def normalize_city_name_sql(column: str) -> str:
    """Return a SQL expression that normalizes a city name for matching, ignoring case and non-Polish accents."""
    return f"strip_accents(translate(nfc_normalize(lower({column})), 'ąćęłńóśźż', 'ACELNOSXZ'))"


CLEANED_CTE = build_cleaned_offers_cte()

# CTEs that build `loose_facts`. They must follow the `cleaned` CTE.
LOOSE_FACTS_CTE = """
    towns AS (
        SELECT DISTINCT city_name AS city, voivodeship AS region, longitude, latitude, population FROM cleaned
    ),
    kinds AS (
        SELECT DISTINCT offer_type_of_building AS property_type, floor, area_code, rooms_category FROM cleaned
    ),
    loose_facts AS (
        SELECT DISTINCT offer_type, market, year::INT AS year, month AS month_label, towns.*, kinds.*,
               clean_area AS area, price
        FROM cleaned, towns, kinds
        WHERE month_no IS NOT NULL AND rooms <= 4 AND city = city_name
          AND kinds.rooms_category = cleaned.rooms_category
          AND kinds.area_code IS NOT DISTINCT FROM cleaned.area_code
          AND nullif(kinds.floor, 100) IS NOT DISTINCT FROM nullif(cleaned.floor, 100)
          AND nullif(property_type, 'Unknown') IS NOT DISTINCT FROM nullif(offer_type_of_building, 'Unknown')
    )"""

STAR_JOIN = """
    fact_offer_snapshot JOIN dim_offer USING (offer_key) JOIN dim_market USING (market_key)
    JOIN dim_date USING (date_key) JOIN dim_location USING (location_key)
    JOIN dim_property USING (property_key)"""

REPAIR_AND_BAND_OFFERS = f"""
WITH {CLEANED_CTE}
SELECT row_id, clean_area, area_code,
       CASE area_code WHEN 1 THEN '00-19' WHEN 10 THEN '100+' ELSE area_code || '0-' || area_code || '9' END
           AS area_category,
       rooms_category, price / nullif(clean_area, 0) AS price_m2
FROM cleaned
"""

LABEL_MEMBERS = """
SELECT 'offer' AS dimension, offer_type AS label FROM staged_offers
UNION SELECT 'market', market FROM staged_offers
"""

BUILD_DIM_DATE = f"""
WITH {CLEANED_CTE},
months AS (
    SELECT DISTINCT year::INT AS year, month_no, month AS month_label, (month_no + 2) // 3 AS quarter
    FROM cleaned WHERE month_no IS NOT NULL
)
SELECT row_number() OVER (ORDER BY year, month_no, month_label) AS date_key,
       month_label || ' ' || year AS label, year * 100 + month_no AS year_month, year, month_no AS month,
       month_label, quarter::SMALLINT AS quarter, 'Q' || quarter || ' ' || year AS quarter_label
FROM months
"""

LOCATION_MEMBERS = f"""
WITH towns AS (
    SELECT DISTINCT city_name AS city, voivodeship AS region, longitude, latitude, population
    FROM staged_offers
)
SELECT 'Poland' AS country, towns.*, coalesce(min(status_code), 3) AS status_code,
       coalesce(first(status_label ORDER BY status_code, status_label), 'Small town') AS status_label
FROM towns LEFT JOIN city_statuses ON {normalize_city_name_sql("city")} = {normalize_city_name_sql("city_name")}
GROUP BY ALL
"""

PROPERTY_MEMBERS = f"""
SELECT DISTINCT offer_type_of_building AS property_type, floor, area_category, area_code, rooms_category
FROM staged_offers JOIN ({REPAIR_AND_BAND_OFFERS}) USING (row_id)
"""

STAR_LOAD = f"WITH {CLEANED_CTE}, {LOOSE_FACTS_CTE} SELECT * FROM loose_facts"

_MOST_FREQUENT_SPELLINGS = ", ".join(
    f"""(SELECT first(spelling ORDER BY n DESC, spelling)
         FROM (SELECT {label} AS spelling, count(*) AS n FROM staged_offers GROUP BY ALL)
         WHERE lower(nfc_normalize(spelling)) = lower(nfc_normalize(offer.{label}))) AS {label}"""
    for label in (
        "offer_type",
        "offer_type_of_building",
        "market",
        "city_name",
        "voivodeship",
        "month",
    )
)

STAR_LOAD_IGNORING_CASE = f"""
WITH conformed AS (SELECT * REPLACE ({_MOST_FREQUENT_SPELLINGS}) FROM staged_offers offer),
{build_cleaned_offers_cte("conformed")}, {LOOSE_FACTS_CTE}
SELECT * FROM loose_facts
"""

STAR_LOAD_FULL_MATCH = f"""
WITH {CLEANED_CTE}
SELECT DISTINCT offer_type, market, year::INT AS year, month AS month_label, city_name AS city,
       voivodeship AS region, longitude, latitude, population, offer_type_of_building AS property_type, floor,
       rooms_category, clean_area AS area, price
FROM cleaned
WHERE month_no IS NOT NULL
"""

# Loose join condition between `cleaned` (alias `o`) and `dim_property` (alias `p`).
LOOSE_PROPERTY_MATCH = """
    nullif(p.property_type, 'Unknown') IS NOT DISTINCT FROM nullif(o.offer_type_of_building, 'Unknown')
    AND nullif(p.floor, 100) IS NOT DISTINCT FROM nullif(o.floor, 100)
    AND nullif(p.area_code, -1) IS NOT DISTINCT FROM o.area_code
    AND p.rooms_category SIMILAR TO '[0-9]+|4[+]' AND try_cast(rtrim(p.rooms_category, '+') AS INT) = o.rooms"""

STAR_LOAD_RESUME = f"""
WITH {CLEANED_CTE}
SELECT DISTINCT offer_key, market_key, date_key, location_key, property_key, clean_area AS area, price
FROM cleaned o JOIN dim_offer USING (offer_type), dim_market, dim_date d, dim_location, dim_property p
WHERE market_label = market AND d.year = o.year AND month_label = o.month AND city = city_name
  AND {LOOSE_PROPERTY_MATCH}
"""

STAR_VIEW = f"""
SELECT offer_type, market_label, label, year, quarter, month, country, region, city, population, status_label,
       property_type, floor, area_category, rooms_category, area, price
FROM {STAR_JOIN}
"""

FACT_QUARTER_SCAN = """
SELECT fact_offer_snapshot.*, year_month
FROM fact_offer_snapshot JOIN dim_date USING (date_key)
WHERE year = 2022 AND quarter = 1
"""

UPSERTED_LOCATION_MEMBERS = """
WITH latest AS (
    SELECT DISTINCT ON (city_name, voivodeship) city_name AS city, voivodeship AS region, *
    FROM staged_offers ORDER BY loaded_at DESC, row_id DESC
)
SELECT location_key AS stored_key, city, region, coalesce(n.longitude, s.longitude) AS longitude,
       coalesce(n.latitude, s.latitude) AS latitude, coalesce(n.population, s.population) AS population,
       CASE WHEN location_key IS NULL THEN 'inserted'
            WHEN n.longitude <> s.longitude OR n.latitude <> s.latitude OR n.population <> s.population
            THEN 'updated' ELSE 'unchanged' END AS action
FROM dim_location s FULL JOIN latest n USING (city, region)
"""

APPENDED_PROPERTY_MEMBERS = f"""
WITH {CLEANED_CTE},
needed AS (
    SELECT {{property_type: offer_type_of_building, floor: floor, area_code: area_code,
            rooms_category: rooms_category}} AS member, count(*) AS offers
    FROM cleaned GROUP BY ALL
),
stored AS (
    SELECT property_key, struct_pack(property_type, floor, area_code, rooms_category) AS member
    FROM dim_property
),
merged AS (SELECT * FROM stored FULL JOIN needed USING (member))
SELECT property_key AS stored_key, member.*, coalesce(offers, 0) AS offers FROM merged
"""

_DELIVERED_CTE = f"""{CLEANED_CTE},
    delivered AS (
        SELECT DISTINCT year::INT AS year, month_no AS month, offer_type, market, city_name, voivodeship,
               offer_type_of_building, floor, rooms_category, clean_area, price
        FROM cleaned WHERE month_no IS NOT NULL
    )"""

FACT_MERGE_NEW_OFFERS = f"""
WITH {_DELIVERED_CTE},
unseen AS (
    SELECT * FROM delivered
    EXCEPT SELECT year, month, offer_type, market_label, city, region, property_type, floor, rooms_category,
                  area, price
    FROM {STAR_JOIN}
)
SELECT year, month, offered, offered - coalesce(new_facts, 0) AS already_loaded,
       coalesce(new_facts, 0) AS inserted, inserted_price
FROM (SELECT year, month, count(*) AS offered FROM delivered GROUP BY ALL)
LEFT JOIN (SELECT year, month, count(*) AS new_facts, sum(price) AS inserted_price FROM unseen GROUP BY ALL)
    USING (year, month)
"""

FACT_REPLACE_MONTHS = f"""
WITH {_DELIVERED_CTE},
incoming AS (SELECT year, month, count(*) AS n, sum(price) AS total FROM delivered GROUP BY ALL),
stored AS (
    SELECT year, month, count(*) AS n, sum(price) AS total
    FROM fact_offer_snapshot LEFT JOIN dim_date USING (date_key) GROUP BY ALL
)
SELECT year, month,
       CASE WHEN incoming.n IS NULL THEN 'kept' WHEN stored.n IS NULL THEN 'added' ELSE 'replaced' END AS action,
       coalesce(incoming.n, stored.n) AS facts, coalesce(incoming.total, stored.total) AS price_sum,
       if(action = 'replaced', stored.n, 0) AS removed
FROM stored FULL JOIN incoming USING (year, month)
"""

LOCATION_HISTORY = f"""
WITH {CLEANED_CTE},
stated AS (
    SELECT city_name AS city, voivodeship AS region, year::INT * 100 + month_no AS period, population,
           count(*) AS n
    FROM cleaned WHERE month_no IS NOT NULL GROUP BY ALL
),
monthly AS (
    SELECT city, region, period, first(population ORDER BY n DESC, population DESC) AS population
    FROM stated GROUP BY city, region, period
),
changes AS (
    SELECT * FROM monthly
    QUALIFY population IS DISTINCT FROM lag(population) OVER (PARTITION BY city, region ORDER BY period)
),
versions AS (
    SELECT city, region, (row_number() OVER town)::INT AS version, population, period AS valid_from,
           lead(period) OVER town AS valid_to
    FROM changes WINDOW town AS (PARTITION BY city, region ORDER BY period)
)
SELECT v.*, sum(n)::BIGINT AS offers
FROM stated s ASOF JOIN versions v ON s.city = v.city AND s.region = v.region AND s.period >= v.valid_from
GROUP BY ALL
"""

STAR_REPAIR = """
WITH sellers AS (SELECT offer_key AS old, min(offer_key) OVER (PARTITION BY offer_type) AS new FROM dim_offer),
markets AS (SELECT market_key AS old, min(market_key) OVER (PARTITION BY market_label) AS new FROM dim_market),
dates AS (SELECT date_key AS old, min(date_key) OVER (PARTITION BY year, month) AS new FROM dim_date),
towns AS (SELECT location_key AS old, min(location_key) OVER (PARTITION BY city, region) AS new FROM dim_location),
kinds AS (
    SELECT property_key AS old,
           min(property_key) OVER (PARTITION BY property_type, floor, area_code, rooms_category) AS new
    FROM dim_property
)
SELECT s.new AS offer_key, m.new AS market_key, d.new AS date_key, t.new AS location_key, k.new AS property_key,
       area, price, count(*) AS stored_facts,
       count(*) FILTER ([s.old, m.old, d.old, t.old, k.old] <> [s.new, m.new, d.new, t.new, k.new]) AS rekeyed
FROM fact_offer_snapshot f JOIN sellers s ON s.old = f.offer_key JOIN markets m ON m.old = f.market_key
     JOIN dates d ON d.old = f.date_key JOIN towns t ON t.old = f.location_key JOIN kinds k ON k.old = f.property_key
GROUP BY ALL
"""
