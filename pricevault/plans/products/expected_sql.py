"""DuckDB SQL for the expected results of the product analytics, run against views of the input tables."""

from pricevault.sources.expected_sql import CURRENT_TABLES

PRODUCT_PROFILES = f"""
WITH {CURRENT_TABLES}
SELECT product_id, rating, reviewed.*, offered.*
FROM products p,
LATERAL (SELECT count(*) AS review_count, count(DISTINCT user_id) AS reviewer_count,
                avg(length(review_content)) AS avg_content_length
         FROM reviews r WHERE r.product_id = p.product_id) reviewed,
LATERAL (SELECT count(*) AS location_count, count(DISTINCT country) AS country_count
         FROM locations l WHERE l.product_id = p.product_id) offered
"""
