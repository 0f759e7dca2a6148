"""DuckDB SQL for the expected results of the change jobs, run against views of the input tables."""

from pricevault.sources.expected_sql import CURRENT_TABLES

_NEW_PRODUCTS_CTE = """
new_products AS (
    FROM change_requests ANTI JOIN products USING (product_id)
    WHERE change_kind = 'add_product'
      AND product_id IS NOT NULL AND product_name IS NOT NULL AND actual_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY request_id) = 1)
"""

REQUEST_OUTCOMES = f"""
WITH {CURRENT_TABLES}, {_NEW_PRODUCTS_CTE},
new_categories AS (
    SELECT min(request_id) AS request_id FROM change_requests ANTI JOIN categories USING (category_name)
    WHERE change_kind = 'add_category' AND category_name IS NOT NULL GROUP BY category_name),
new_users AS (
    SELECT user_id, min(request_id) AS request_id FROM change_requests ANTI JOIN users USING (user_id)
    WHERE change_kind = 'add_user' AND user_id IS NOT NULL AND user_name IS NOT NULL GROUP BY user_id),
all_products AS (SELECT product_id FROM products UNION ALL SELECT product_id FROM new_products),
all_users AS (SELECT user_id FROM users UNION ALL SELECT user_id FROM new_users),
new_reviews AS (
    FROM change_requests ANTI JOIN reviews USING (review_id)
    WHERE change_kind = 'add_review' AND review_id IS NOT NULL
      AND (product_id IS NULL OR product_id IN (FROM all_products))
      AND (user_id IS NULL OR user_id IN (FROM all_users))
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY request_id) = 1),
for_existing AS (
    FROM change_requests SEMI JOIN all_products USING (product_id)
    WHERE change_kind IN ('add_location', 'set_currency')),
owned AS (
    FROM all_products
    UNION ALL SELECT product_id FROM reviews UNION ALL SELECT product_id FROM new_reviews
    UNION ALL SELECT product_id FROM locations
    UNION ALL SELECT product_id FROM for_existing WHERE change_kind = 'add_location'),
deletes AS (
    SELECT product_id, min(request_id) AS request_id FROM change_requests
    WHERE change_kind = 'delete_product' GROUP BY product_id),
affected AS (
    SELECT request_id, count(*) AS rows_affected FROM (
        SELECT request_id FROM new_categories UNION ALL SELECT request_id FROM new_products
        UNION ALL SELECT request_id FROM new_users UNION ALL SELECT request_id FROM new_reviews
        UNION ALL SELECT request_id FROM for_existing
        UNION ALL SELECT request_id FROM deletes JOIN owned USING (product_id))
    GROUP BY request_id)
SELECT c.request_id, c.change_kind,
       CASE WHEN rows_affected > 0 THEN 'applied'
            WHEN CASE c.change_kind
                WHEN 'add_category' THEN c.category_name IS NULL
                WHEN 'add_product'
                    THEN c.product_id IS NULL OR c.product_name IS NULL OR c.actual_price IS NULL
                WHEN 'add_user' THEN c.user_id IS NULL OR c.user_name IS NULL
                WHEN 'add_review' THEN old.review_id IS NULL AND coalesce(c.request_id < n.request_id, true)
                ELSE c.change_kind NOT IN ('add_location', 'set_currency', 'delete_product') END
            THEN 'rejected' ELSE 'ignored' END AS outcome,
       coalesce(rows_affected, 0) AS rows_affected
FROM change_requests c
LEFT JOIN affected a ON a.request_id = c.request_id
LEFT JOIN reviews old ON old.review_id = c.review_id
LEFT JOIN new_reviews n ON n.review_id = c.review_id
"""

PRODUCTS_AFTER_CHANGES = f"""
WITH {CURRENT_TABLES}, {_NEW_PRODUCTS_CTE},
names AS (
    SELECT category_name FROM categories
    UNION SELECT category_name FROM change_requests WHERE change_kind = 'add_category'),
grown AS (
    FROM products LEFT JOIN (SELECT category_id, category_name FROM categories) USING (category_id)
    UNION ALL BY NAME
    SELECT * REPLACE (if(category_name IN (FROM names), category_name, NULL) AS category_name)
    FROM new_products),
currencies AS (
    SELECT product_id, currency, request_id FROM change_requests WHERE change_kind = 'set_currency'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY request_id DESC) = 1)
SELECT product_id, product_name, category_name, discounted_price, actual_price, discount_percentage,
       rating, rating_count, about_product, product_link,
       if(c.request_id IS NULL, g.currency, c.currency) AS currency
FROM grown g LEFT JOIN currencies c USING (product_id)
ANTI JOIN (SELECT product_id FROM change_requests WHERE change_kind = 'delete_product') USING (product_id)
"""

ROWS_REMOVED_BY_CASCADE = f"""
WITH {CURRENT_TABLES}
FROM (SELECT 'products' AS table_name, product_id AS natural_key, product_id FROM products
      UNION ALL SELECT 'reviews', review_id, product_id FROM reviews
      UNION ALL SELECT 'locations', location_id::varchar, product_id FROM locations)
WHERE product_id IN (SELECT product_id FROM change_requests WHERE change_kind = 'delete_product')
"""
