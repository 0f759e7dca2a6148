"""Expected results of the warehouse jobs in DuckDB SQL, with the input tables registered as views.

Versions are derived from all extracts at once (gaps and islands) instead of being merged run by run.
Each island, ``stay`` in the SQL, is a sequence of consecutive runs that contain a key. Within it, a
row whose parents have open versions starts a new version if it differs from the previous such row.
A version is valid until the next version starts or the island ends.
"""


def build_runs_cte(*entities: str) -> str:
    times_sql = " UNION ".join(
        f"SELECT DISTINCT extracted_at FROM {entity}_extracts" for entity in entities
    )
    return f"runs AS (SELECT *, row_number() OVER (ORDER BY extracted_at) AS run_id FROM ({times_sql}))"


def _versions(
    name: str, key: str, tracked_columns: str, source_sql: str, line: str = ""
) -> str:
    return f"""
{name}_stays AS (
    SELECT *, max(run_id) OVER (PARTITION BY {key}, stay) + 1 AS gone_id
    FROM (SELECT *, run_id - row_number() OVER (PARTITION BY {key} ORDER BY run_id) AS stay FROM ({source_sql}))),
{name}_opened AS (
    SELECT *, coalesce(lead(run_id) OVER (PARTITION BY {key}, stay {line} ORDER BY run_id), gone_id)
           AS until_id
    FROM (FROM {name}_stays WHERE usable
          QUALIFY lag(row({tracked_columns})) OVER (PARTITION BY {key}, stay ORDER BY run_id)
                  IS DISTINCT FROM row({tracked_columns}))),
{name} AS MATERIALIZED (
    SELECT v.* EXCLUDE (run_id, extracted_at), v.extracted_at AS start_date, runs.extracted_at AS end_date,
           v.run_id AS insert_id, runs.run_id AS update_id
    FROM {name}_opened v LEFT JOIN runs ON runs.run_id = until_id)"""


def build_open_in_run_predicate(alias: str) -> str:
    return f"{alias}.insert_id <= runs.run_id AND runs.run_id < {alias}.until_id"


_DETAIL_COLUMNS = """discounted_price, actual_price, discount_percentage, rating, rating_count,
              about_product, product_link, currency"""
_VALIDITY_COLUMNS = "start_date, end_date, insert_id, update_id"
_QUOTE_JOIN_CONDITION = (
    "base_currency = 'USD' AND rtrim(target_currency, ' ') = rtrim(e.currency, ' ')"
)

CATEGORY_VERSIONS = _versions(
    "category_versions",
    "category_id",
    "category_name",
    "SELECT *, true AS usable FROM category_extracts JOIN runs USING (extracted_at)",
)
USER_VERSIONS = _versions(
    "user_versions",
    "user_id",
    "user_name",
    "SELECT *, true AS usable FROM user_extracts JOIN runs USING (extracted_at)",
)
PRODUCT_VERSIONS = _versions(
    "product_versions",
    "product_id",
    f"product_name, category_id, category_start_date, {_DETAIL_COLUMNS}",
    f"""SELECT e.*, run_id, c.start_date AS category_start_date, c.start_date IS NOT NULL AS usable
        FROM product_extracts e JOIN runs USING (extracted_at)
        LEFT JOIN category_versions c ON c.category_id = e.category_id AND {build_open_in_run_predicate("c")}""",
)
REVIEW_VERSIONS = _versions(
    "review_versions",
    "review_id",
    "product_id, product_start_date, user_id, user_start_date, review_title, review_content",
    f"""SELECT e.*, run_id, p.start_date AS product_start_date, u.start_date AS user_start_date,
               p.start_date IS NOT NULL AND u.start_date IS NOT NULL AS usable
        FROM review_extracts e JOIN runs USING (extracted_at)
        LEFT JOIN product_versions p ON p.product_id = e.product_id AND {build_open_in_run_predicate("p")}
        LEFT JOIN user_versions u ON u.user_id = e.user_id AND {build_open_in_run_predicate("u")}""",
)
LOCATION_VERSIONS = _versions(
    "location_versions",
    "location_id",
    "product_id, product_start_date, country, city",
    f"""SELECT e.*, run_id, p.start_date AS product_start_date, p.start_date IS NOT NULL AS usable
        FROM location_extracts e JOIN runs USING (extracted_at)
        LEFT JOIN product_versions p ON p.product_id = e.product_id AND {build_open_in_run_predicate("p")}""",
)
RATE_VERSIONS = _versions(
    "rate_versions",
    "product_id",
    "product_start_date, fetched_at, rate_to_base",
    f"""SELECT e.product_id, e.extracted_at, run_id, fetched_at, rate AS rate_to_base,
               p.start_date AS product_start_date, p.start_date IS NOT NULL AS usable
        FROM product_extracts e JOIN runs USING (extracted_at)
        JOIN staged_rates ON {_QUOTE_JOIN_CONDITION} AND fetched_at <= e.extracted_at
        LEFT JOIN product_versions p ON p.product_id = e.product_id AND {build_open_in_run_predicate("p")}
        QUALIFY row_number() OVER (PARTITION BY e.product_id, run_id ORDER BY fetched_at DESC, rate DESC) = 1
    """,
    line=", product_start_date",
)
_PRODUCT_CTES = f"{CATEGORY_VERSIONS}, {PRODUCT_VERSIONS}"
_ENTITY_CTES = f"""{build_runs_cte("category", "user", "product", "review", "location")},
    {_PRODUCT_CTES}, {USER_VERSIONS}, {REVIEW_VERSIONS}, {LOCATION_VERSIONS}"""

CATEGORY_HISTORY = f"""
WITH {build_runs_cte("category")}, {CATEGORY_VERSIONS}
SELECT category_id, category_name, {_VALIDITY_COLUMNS} FROM category_versions
"""

USER_HISTORY_WITHOUT_KEYS = f"""
WITH {build_runs_cte("user")}, {USER_VERSIONS} SELECT user_id, user_name, {_VALIDITY_COLUMNS} FROM user_versions
"""

USER_NAME_INTERVALS = f"SELECT user_id, user_name, start_date, end_date FROM ({USER_HISTORY_WITHOUT_KEYS})"

PRODUCT_HISTORY = f"""
WITH {build_runs_cte("category", "product")}, {_PRODUCT_CTES}
SELECT product_id, product_name, category_id, category_start_date, {_DETAIL_COLUMNS}, {_VALIDITY_COLUMNS}
FROM product_versions
"""

REVIEW_HISTORY = f"""
WITH {build_runs_cte("category", "user", "product", "review")}, {_PRODUCT_CTES}, {USER_VERSIONS}, {REVIEW_VERSIONS}
SELECT review_id, product_id, product_start_date, user_id, user_start_date, review_title, review_content,
       {_VALIDITY_COLUMNS}
FROM review_versions
"""

LOCATION_HISTORY = f"""
WITH {build_runs_cte("category", "product", "location")}, {_PRODUCT_CTES}, {LOCATION_VERSIONS}
SELECT location_id, product_id, product_start_date, country, city, {_VALIDITY_COLUMNS} FROM location_versions
"""

RATE_HISTORY = f"""
WITH {build_runs_cte("category", "product")}, {_PRODUCT_CTES}, {RATE_VERSIONS}
SELECT product_id, product_start_date, fetched_at, rate_to_base, {_VALIDITY_COLUMNS} FROM rate_versions
"""

VERSION_COUNTS_PER_RUN = f"WITH {_ENTITY_CTES}, {RATE_VERSIONS}" + " UNION ALL ".join(
    f"""
    SELECT run_id, extracted_at AS load_time, '{table}' AS table_name,
           (SELECT count(*) FROM {entity}_versions WHERE insert_id = run_id) AS opened_count,
           (SELECT count(*) FROM {entity}_versions WHERE update_id = run_id) AS closed_count,
           (SELECT count(*) FROM {entity}_versions v WHERE {build_open_in_run_predicate("v")}) AS open_count
    FROM runs"""
    for table, entity in (
        ("categories", "category"),
        ("users", "user"),
        ("products", "product"),
        ("reviews", "review"),
        ("locations", "location"),
        ("exchange_rates", "rate"),
    )
)

ROWS_WITHOUT_OPEN_PARENT = f"""
WITH {_ENTITY_CTES}
SELECT extracted_at, 'products' AS table_name, product_id AS natural_key,
       'category' AS missing_parent, category_id::varchar AS parent_id
FROM product_versions_stays WHERE NOT usable
UNION ALL
SELECT extracted_at, 'locations', location_id::varchar, 'product', product_id
FROM location_versions_stays WHERE NOT usable
UNION ALL
SELECT extracted_at, 'reviews', review_id, if(product_start_date IS NULL, 'product', 'user'),
       if(product_start_date IS NULL, product_id, user_id)
FROM review_versions_stays WHERE NOT usable
"""

FULL_LOAD_RATE_VERSIONS = f"""
WITH {build_runs_cte("category", "product")}
SELECT product_id, fetched_at, rate AS rate_to_base, extracted_at AS start_date, 2::bigint AS source_id
FROM product_extracts e JOIN category_extracts USING (category_id, extracted_at)
JOIN runs USING (extracted_at)
JOIN staged_rates ON {_QUOTE_JOIN_CONDITION} AND fetched_at <= extracted_at
WHERE run_id = 1
"""

FULL_LOAD_REVIEWS_WITHOUT_KEYS = f"""
WITH {build_runs_cte("category", "user", "product", "review")}
SELECT review_id, product_id, product_name, user_id, user_name, review_title, review_content,
       extracted_at AS start_date, 1::bigint AS source_id
FROM review_extracts JOIN runs USING (extracted_at)
JOIN product_extracts USING (product_id, extracted_at)
JOIN category_extracts USING (category_id, extracted_at)
JOIN user_extracts USING (user_id, extracted_at)
WHERE run_id = 1
"""

_NEXT_RUN_ID = """(
    SELECT coalesce(max(greatest(insert_id, update_id)), 0) + 1
    FROM (SELECT insert_id, update_id FROM category_history
          UNION ALL SELECT insert_id, update_id FROM product_history))"""
_IS_FIRST_EXTRACT = "extracted_at = (SELECT min(extracted_at) FROM runs)"

FULL_LOAD_COUNTS = f"""
WITH {build_runs_cte("category", "user", "product", "review", "location")},
categories AS (SELECT category_id FROM category_extracts WHERE {_IS_FIRST_EXTRACT}),
users AS (SELECT user_id FROM user_extracts WHERE {_IS_FIRST_EXTRACT}),
products AS (SELECT *, category_id IN (FROM categories) AS loads FROM product_extracts WHERE {_IS_FIRST_EXTRACT}),
loaded AS (SELECT product_id FROM products WHERE loads),
counts(table_name, loaded_rows, source_rows) AS (
    SELECT 'categories', count(*), count(*) FROM categories
    UNION ALL SELECT 'users', count(*), count(*) FROM users
    UNION ALL SELECT 'products', count(*) FILTER (loads), count(*) FROM products
    UNION ALL SELECT 'reviews', count(*) FILTER (product_id IN (FROM loaded) AND user_id IN (FROM users)),
                     count(*) FROM review_extracts WHERE {_IS_FIRST_EXTRACT}
    UNION ALL SELECT 'locations', count(*) FILTER (product_id IN (FROM loaded)), count(*)
              FROM location_extracts WHERE {_IS_FIRST_EXTRACT}
    UNION ALL SELECT 'exchange_rates', count(*), count(*)
              FROM products e JOIN staged_rates ON {_QUOTE_JOIN_CONDITION} AND fetched_at <= extracted_at WHERE loads)
SELECT table_name, loaded_rows, source_rows - loaded_rows AS skipped_rows, {_NEXT_RUN_ID} AS run_id,
       (SELECT min(extracted_at) FROM runs) AS start_date
FROM counts
"""

PRODUCT_CHANGES_WITHOUT_NEW_KEYS = f"""
WITH {build_runs_cte("category", "product")},
open_categories AS (
    FROM category_history WHERE end_date = '9999-12-31'
    QUALIFY categories_sk = max(categories_sk) OVER (PARTITION BY category_id)),
old AS (
    SELECT *, row(product_name, category_sk, {_DETAIL_COLUMNS}) AS tracked
    FROM product_history WHERE end_date = '9999-12-31'
    QUALIFY products_sk = max(products_sk) OVER (PARTITION BY product_id)),
categories AS (
    SELECT category_id, categories_sk, true AS extracted
    FROM category_extracts LEFT JOIN open_categories USING (category_id, category_name) WHERE {_IS_FIRST_EXTRACT}),
new AS (
    SELECT *, row(product_name, categories_sk, {_DETAIL_COLUMNS}) AS tracked
    FROM product_extracts LEFT JOIN categories USING (category_id) WHERE {_IS_FIRST_EXTRACT})
SELECT product_id,
       CASE WHEN new.product_id IS NULL THEN 'deleted' WHEN old.product_id IS NULL THEN 'new'
            ELSE 'changed' END AS change_type,
       products_sk AS closed_sk, old.actual_price AS old_price, new.actual_price AS new_price,
       {_NEXT_RUN_ID} AS run_id
FROM old FULL JOIN new USING (product_id)
WHERE new.product_id IS NULL OR (extracted AND old.tracked IS DISTINCT FROM new.tracked)
"""

EXPIRED_VERSIONS_WITH_REFERENCE_COUNTS = """
WITH versions AS (
    SELECT *, end_date <= TIMESTAMP '2025-02-01' AS expired FROM (
        SELECT table_name, version_sk, end_date, product_sk, user_sk, NULL AS category_sk FROM entity_history
        WHERE table_name IN ('user_history', 'review_history', 'location_history')
        UNION ALL SELECT 'rate_history', exchange_rates_sk, end_date, product_sk, NULL, NULL FROM rate_history
        UNION ALL SELECT 'product_history', products_sk, end_date, NULL, NULL, category_sk FROM product_history
        UNION ALL SELECT 'category_history', categories_sk, end_date, NULL, NULL, NULL FROM category_history)),
from_leaves AS (
    SELECT 'product_history' AS table_name, product_sk AS version_sk FROM versions
    WHERE NOT expired AND table_name <> 'user_history'
    UNION ALL SELECT 'user_history', user_sk FROM versions WHERE NOT expired AND table_name = 'review_history'),
pointers AS (
    SELECT * FROM from_leaves
    UNION ALL SELECT 'category_history', category_sk FROM versions v
    WHERE table_name = 'product_history' AND (NOT expired OR EXISTS (
        SELECT 1 FROM from_leaves p WHERE p.table_name = v.table_name AND p.version_sk = v.version_sk)))
SELECT v.table_name, v.version_sk, count(p.version_sk) AS holder_count, count(p.version_sk) = 0 AS archived
FROM versions v LEFT JOIN pointers p ON p.table_name = v.table_name AND p.version_sk = v.version_sk
WHERE expired GROUP BY v.table_name, v.version_sk
"""
