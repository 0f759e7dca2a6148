"""DuckDB SQL for the expected results of the history jobs, run against views of the input tables."""

_NULLABLE_END_DATE = "nullif(end_date, TIMESTAMP '9999-12-31')"
_LAST_RUN_ID = """(
    SELECT max(greatest(insert_id, update_id))
    FROM (SELECT insert_id, update_id FROM category_history
          UNION ALL SELECT insert_id, update_id FROM product_history))"""

OPEN_PRODUCT_VERSIONS = """
SELECT products_sk, product_id, product_name, category_id, category_name,
       coalesce(c.end_date = '9999-12-31', false) AS category_open, actual_price, currency, p.start_date
FROM product_history p LEFT JOIN category_history c ON categories_sk = category_sk
WHERE p.end_date = '9999-12-31'
"""

CATALOG_AS_OF_TIME = """
SELECT product_id, products_sk, product_name, category_id, category_name,
       discounted_price, actual_price, discount_percentage, currency, p.start_date
FROM product_history p LEFT JOIN category_history c ON categories_sk = category_sk
WHERE p.start_date <= '2025-02-01 01:00:00' AND p.end_date > '2025-02-01 01:00:00'
QUALIFY products_sk = max(products_sk) OVER (PARTITION BY product_id)
"""

ACTIVE_PRODUCTS_PER_DAY = """
WITH days AS (
    SELECT unnest(generate_series(min(start_date)::date, max(start_date)::date, INTERVAL 1 DAY))
           + INTERVAL 12 HOUR AS noon
    FROM product_history)
SELECT noon::date AS full_date, category_id, count(DISTINCT product_id) AS product_count
FROM days JOIN product_history p ON p.start_date <= noon AND p.end_date > noon
JOIN category_history ON categories_sk = category_sk
GROUP BY ALL
"""

NEXT_AVAILABLE_IDS = f"""
SELECT coalesce({_LAST_RUN_ID}, 0) + 1 AS next_run_id,
       (SELECT coalesce(max(categories_sk), 0) + 1 FROM category_history) AS next_categories_sk,
       (SELECT coalesce(max(products_sk), 0) + 1 FROM product_history) AS next_products_sk,
       (SELECT coalesce(max(pricing_sk), 0) + 1 FROM pricing_facts) AS next_pricing_sk
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(old.{name} IS DISTINCT FROM new.{name}, '{name}', NULL)"
    for name in """product_name category_sk discounted_price actual_price discount_percentage rating
                   rating_count about_product product_link currency""".split()
)

CHANGES_PER_RUN = f"""
WITH new AS (
    SELECT *, insert_id AS run_id FROM product_history WHERE insert_id IS NOT NULL
    QUALIFY products_sk = max(products_sk) OVER (PARTITION BY insert_id, product_id)),
old AS (
    SELECT *, update_id AS run_id FROM product_history WHERE update_id IS NOT NULL
    QUALIFY products_sk = max(products_sk) OVER (PARTITION BY update_id, product_id))
SELECT run_id, product_id,
       CASE WHEN old.run_id IS NULL THEN 'insert' WHEN new.run_id IS NULL THEN 'delete' ELSE 'update' END
       AS change_type,
       old.products_sk AS old_sk, new.products_sk AS new_sk,
       old.actual_price AS old_price, new.actual_price AS new_price,
       if(change_type = 'update', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns
FROM old FULL JOIN new USING (run_id, product_id)
"""

HISTORY_AFTER_ROLLBACK = f"""
SELECT products_sk, product_id, actual_price, start_date,
       if(update_id = last_run, NULL, {_NULLABLE_END_DATE}) AS end_date,
       insert_id, nullif(update_id, last_run) AS update_id
FROM (SELECT *, {_LAST_RUN_ID} AS last_run FROM product_history)
WHERE coalesce(insert_id <> last_run, true)
"""

HISTORY_WITHOUT_OVERLAPS = f"""
WITH kept AS (
    FROM product_history WHERE end_date > start_date
    QUALIFY products_sk = max(products_sk) OVER (PARTITION BY product_id, start_date)),
cut AS (
    SELECT * RENAME (end_date AS given_end),
           least(end_date, lead(start_date) OVER (PARTITION BY product_id ORDER BY start_date)) AS end_date
    FROM kept)
SELECT products_sk, product_id, actual_price, start_date, {_NULLABLE_END_DATE} AS end_date,
       cut.end_date <> given_end AS shortened
FROM cut
"""

LIST_PRICE_CHANGES = """
WITH compared AS (
    SELECT products_sk, product_id, start_date AS changed_at,
           lag(actual_price) OVER w AS old_price, actual_price AS new_price,
           lag(currency) OVER w AS old_currency, currency AS new_currency,
           first(start_date) OVER w AS listed_at
    FROM product_history WINDOW w AS (PARTITION BY product_id ORDER BY start_date, products_sk))
SELECT * EXCLUDE (listed_at),
       if(old_currency IS NOT DISTINCT FROM new_currency, new_price / nullif(old_price, 0), NULL)
       AS price_ratio,
       (changed_at::date - coalesce(
           lag(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at, products_sk), listed_at)::date
       )::integer AS days_held
FROM compared
WHERE old_price IS NOT NULL AND (old_price <> new_price OR old_currency IS DISTINCT FROM new_currency)
"""

MONTHLY_TIME_WEIGHTED_PRICES = """
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(start_date)), max(start_date), INTERVAL 1 MONTH))
           AS begins, max(start_date) AS horizon
    FROM product_history),
covered AS (
    SELECT *, (epoch_us(least(end_date, horizon, begins + INTERVAL 1 MONTH))
               - epoch_us(greatest(start_date, begins))) / 1e6 AS seconds
    FROM product_history JOIN months ON begins < end_date)
SELECT product_id, currency, begins::date AS month_start, sum(seconds) AS covered_seconds,
       sum(actual_price * seconds) / sum(seconds) AS avg_actual_price,
       min(actual_price) AS min_price, max(actual_price) AS max_price
FROM covered WHERE seconds > 0 GROUP BY ALL
"""

LOWEST_PRICES_OF_PRIOR_30_DAYS = """
WITH versions AS (SELECT *, coalesce(discounted_price, actual_price) AS selling_price FROM product_history)
SELECT v.products_sk, v.product_id, v.selling_price, count(p.products_sk) AS prior_count,
       min(p.selling_price) AS lowest_prior_price, v.selling_price < min(p.selling_price) AS real_reduction
FROM versions v LEFT JOIN (FROM versions WHERE end_date > start_date) p
  ON p.product_id = v.product_id AND p.currency IS NOT DISTINCT FROM v.currency
 AND p.start_date < v.start_date AND p.end_date > v.start_date - INTERVAL 720 HOUR
GROUP BY 1, 2, 3
"""

REPAIRED_CHILDREN = f"""
WITH kept AS (
    SELECT * REPLACE (coalesce(end_date, TIMESTAMP '9999-12-31') AS end_date) FROM ({HISTORY_WITHOUT_OVERLAPS})),
children AS (
    SELECT table_name, version_sk, product_sk, start_date, end_date,
           table_name <> 'review_history' OR EXISTS (
               SELECT 1 FROM entity_history u
               WHERE u.table_name = 'user_history' AND u.version_sk = e.user_sk) AS has_user
    FROM entity_history e WHERE table_name IN ('review_history', 'location_history')
    UNION ALL SELECT 'rate_history', exchange_rates_sk, product_sk, start_date, end_date, true FROM rate_history),
placed AS (
    SELECT c.*, coalesce(own.products_sk, other.products_sk) AS new_sk,
           least(c.end_date, coalesce(own.end_date, other.end_date)) AS new_end
    FROM children c
    LEFT JOIN kept own ON own.products_sk = c.product_sk
    LEFT JOIN product_history named ON named.products_sk = c.product_sk
    LEFT JOIN kept other
        ON other.product_id = named.product_id AND other.start_date <= c.start_date AND c.start_date < other.end_date),
judged AS (
    SELECT *, CASE WHEN new_sk IS NULL THEN 'no_product' WHEN NOT has_user THEN 'no_user'
                   WHEN new_end <= start_date THEN 'empty' WHEN new_sk <> product_sk THEN 'moved'
                   WHEN new_end <> end_date THEN 'shortened' END AS outcome,
           outcome IN ('moved', 'shortened') AS stays
    FROM placed)
SELECT table_name, version_sk, outcome, if(stays, new_sk, NULL) AS product_sk,
       if(stays, nullif(new_end, TIMESTAMP '9999-12-31'), NULL) AS end_date
FROM judged WHERE outcome IS NOT NULL
"""
