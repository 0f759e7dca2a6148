"""DuckDB SQL for the expected results of the star schema jobs. Input tables are exposed as views."""

from pricevault.plans.catalog.expected_sql import LOADED_TABLES
from pricevault.plans.warehouse.expected_sql import (
    CATEGORY_VERSIONS,
    LOCATION_VERSIONS,
    PRODUCT_VERSIONS,
    RATE_VERSIONS,
    build_open_in_run_predicate,
    build_runs_cte,
)
from pricevault.sources.expected_sql import CURRENT_TABLES

_RUNS = build_runs_cte("category", "product", "location")
_VERSIONS = f"{CATEGORY_VERSIONS}, {PRODUCT_VERSIONS}, {LOCATION_VERSIONS}"
_MEASURES = (
    "actual_price, discounted_price, discount_percentage, currency, rate_to_base"
)
_QUOTE_JOIN_CONDITION = (
    "base_currency = 'USD' AND rtrim(target_currency, ' ') = rtrim(currency, ' ')"
)

_CANDIDATES = f"""{_VERSIONS}, {RATE_VERSIONS},
candidates AS (
    SELECT run_id, r.start_date::date AS full_date, p.product_id, product_name, c.category_id, category_name,
           location_id, country, city, {_MEASURES}
    FROM runs JOIN product_versions p ON {build_open_in_run_predicate("p")}
    JOIN category_versions c
      ON c.category_id = p.category_id AND c.start_date = p.category_start_date AND {build_open_in_run_predicate("c")}
    JOIN rate_versions r
      ON r.product_id = p.product_id AND r.product_start_date = p.start_date AND {build_open_in_run_predicate("r")}
    JOIN location_versions l
      ON l.product_id = p.product_id AND l.product_start_date = p.start_date AND {build_open_in_run_predicate("l")}),
appended AS (
    FROM candidates ANTI JOIN pricing_facts USING (full_date, product_id, location_id)
    QUALIFY run_id = min(run_id) OVER (PARTITION BY full_date, product_id, location_id))
"""

_MEMBER_VERSIONS = f"""{_RUNS}, {_VERSIONS},
members(dimension_name, natural_key, member_name, country, city, run_id, end_date) AS (
    SELECT 'category', category_id::varchar, category_name, NULL, NULL, insert_id, end_date
    FROM category_versions
    UNION ALL SELECT 'product', product_id, product_name, NULL, NULL, insert_id, end_date
    FROM product_versions
    UNION ALL SELECT 'location', location_id::varchar, NULL, country, city, insert_id, end_date
    FROM location_versions)
"""

REBUILT_FACTS_WITHOUT_KEYS = f"""
WITH {_RUNS}, {_CANDIDATES}
SELECT * EXCLUDE (run_id) FROM candidates WHERE run_id = (SELECT max(run_id) FROM runs)
"""

OPEN_MEMBERS_WITHOUT_KEYS = f"""
WITH {_MEMBER_VERSIONS} SELECT * EXCLUDE (run_id, end_date) FROM members WHERE end_date IS NULL
"""

FIRST_MEMBERS_WITHOUT_KEYS = f"""
WITH {_MEMBER_VERSIONS}
SELECT * EXCLUDE (end_date) FROM members
QUALIFY run_id = min(run_id) OVER (PARTITION BY dimension_name, natural_key)
"""

DATE_DIMENSION = f"""
WITH {build_runs_cte("category", "product")}, {CATEGORY_VERSIONS}, {PRODUCT_VERSIONS}, {RATE_VERSIONS},
dates AS (
    SELECT full_date, 0 AS run_id FROM pricing_facts
    UNION SELECT start_date::date, insert_id FROM rate_versions)
SELECT row_number() OVER (ORDER BY min(run_id), full_date) AS date_sk, full_date,
       year(full_date)::integer AS year, quarter(full_date)::integer AS quarter,
       month(full_date)::integer AS month, day(full_date)::integer AS day,
       dayofweek(full_date)::integer AS day_of_week
FROM dates GROUP BY full_date
"""

FACTS_APPENDED_NIGHTLY = f"""
WITH {_RUNS}, {_CANDIDATES}
SELECT full_date, product_id, location_id, category_id, {_MEASURES}, run_id FROM appended
"""

NIGHTLY_FACTS_PER_CATEGORY = f"""
WITH {build_runs_cte("category", "user", "product", "review", "location")}, {_CANDIDATES},
names AS (SELECT category_id, arg_min(category_name, extracted_at) AS name FROM category_extracts GROUP BY 1)
SELECT run_id, full_date, category_id, name AS category_name, count(*) AS fact_count,
       count(DISTINCT product_id) AS product_count, avg(actual_price) AS avg_actual_price,
       avg(rate_to_base) AS avg_rate_to_base
FROM appended JOIN names USING (category_id) GROUP BY ALL
"""

FIRST_LOAD_PRICES_PER_CATEGORY = f"""
WITH {LOADED_TABLES}
SELECT category_name, count(*) AS fact_count, count(DISTINCT product_id) AS product_count,
       count(DISTINCT country) AS country_count, avg(actual_price) AS avg_actual_price,
       avg(discount_percentage) AS avg_discount_percentage, avg(rate) AS avg_rate_to_base
FROM products JOIN locations USING (product_id) JOIN staged_rates ON {_QUOTE_JOIN_CONDITION}
WHERE category_name IS NOT NULL GROUP BY category_name
"""

MISSING_FACTS_WITHOUT_KEYS = f"""
WITH {_RUNS},
candidates AS (
    SELECT *, extracted_at::date AS full_date, rate AS rate_to_base
    FROM location_extracts JOIN runs USING (extracted_at)
    JOIN product_extracts USING (product_id, extracted_at)
    JOIN category_extracts USING (category_id, extracted_at)
    JOIN staged_rates ON {_QUOTE_JOIN_CONDITION} AND fetched_at <= extracted_at
    WHERE run_id = 1
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, rate DESC) = 1)
SELECT full_date, product_id, category_id, location_id, {_MEASURES}
FROM candidates ANTI JOIN pricing_facts USING (full_date, product_id, location_id)
"""

PRODUCTS_WITHOUT_FACTS = f"""
WITH {CURRENT_TABLES}
SELECT product_id, currency,
       NOT EXISTS (FROM categories c WHERE c.category_id = p.category_id) AS no_category,
       NOT EXISTS (FROM staged_rates WHERE {_QUOTE_JOIN_CONDITION} AND fetched_at <= p.extracted_at) AS no_rate,
       NOT EXISTS (FROM locations l WHERE l.product_id = p.product_id) AS no_location
FROM products p WHERE no_category OR no_rate OR no_location
"""

REBUILT_HISTORICAL_FACTS = """
WITH stored AS (
    SELECT DISTINCT d.full_date, p.product_id, l.location_id, true AS found FROM star_facts
    JOIN star_dimensions d ON d.table_name = 'dim_date' AND d.member_sk = date_sk
    JOIN star_dimensions p ON p.table_name = 'dim_product' AND p.member_sk = product_sk
    JOIN star_dimensions l ON l.table_name = 'dim_location' AND l.member_sk = location_sk),
candidates AS (
    SELECT r.start_date::date AS full_date, product_id, location_id, category_id, actual_price, discounted_price,
           discount_percentage, currency, rate_to_base, exchange_rates_sk,
           greatest(c.start_date, p.start_date, r.start_date, l.start_date) AS held_from
    FROM product_history p
    JOIN category_history c ON categories_sk = category_sk
    JOIN rate_history r ON r.product_sk = products_sk
    JOIN entity_history l ON l.product_sk = products_sk AND table_name = 'location_history' AND location_id IS NOT NULL
    WHERE held_from < least(c.end_date, p.end_date, r.end_date, l.end_date))
SELECT * EXCLUDE (exchange_rates_sk, found), found IS NOT NULL AS in_stored_star
FROM candidates LEFT JOIN stored USING (full_date, product_id, location_id)
QUALIFY row_number() OVER (PARTITION BY full_date, product_id, location_id
                           ORDER BY held_from, exchange_rates_sk DESC) = 1
"""
