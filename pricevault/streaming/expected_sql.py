"""DuckDB SQL for the expected final results of the streaming jobs, with the input tables as views."""

from pricevault.plans.catalog.expected_sql import LOADED_TABLES
from pricevault.plans.rates.expected_sql import FEED_QUOTES
from pricevault.plans.reports.expected_sql import REPORT_ROWS
from pricevault.plans.warehouse.expected_sql import (
    CATEGORY_VERSIONS,
    PRODUCT_VERSIONS,
    build_runs_cte,
)

STAGED_FEED = f"WITH {FEED_QUOTES} SELECT fetched_at, base_currency, target_currency, rate FROM feed_quotes"

LATEST_RATE_PER_PAIR = f"""
WITH {FEED_QUOTES}
SELECT base_currency, target_currency, response_id, fetched_at, rate FROM feed_quotes
QUALIFY row_number() OVER (
    PARTITION BY base_currency, target_currency ORDER BY fetched_at DESC, response_id DESC) = 1
"""

HOURLY_RATE_BARS = f"""
WITH {FEED_QUOTES}
SELECT base_currency, target_currency, date_trunc('hour', fetched_at) AS hour_start, count(*) AS quote_count,
       first(rate ORDER BY fetched_at, response_id) AS open_rate, max(rate) AS high_rate,
       min(rate) AS low_rate, last(rate ORDER BY fetched_at, response_id) AS close_rate
FROM (SELECT DISTINCT * FROM feed_quotes) GROUP BY ALL
"""

USERS_WITH_ADDITIONS = f"""
WITH {LOADED_TABLES},
known AS (SELECT user_id, user_name FROM user_extracts QUALIFY extracted_at = max(extracted_at) OVER ())
FROM users ANTI JOIN known USING (user_id) UNION ALL BY NAME FROM known
"""

STREAMED_PRODUCT_HISTORY = f"""
WITH {build_runs_cte("product")}, {CATEGORY_VERSIONS}, {PRODUCT_VERSIONS}
SELECT product_id, product_name, category_id, discounted_price, actual_price, discount_percentage, currency,
       start_date, end_date, insert_id, update_id
FROM product_versions
"""

PRICE_ALERTS = """
WITH compared AS (
    SELECT product_id, extracted_at, lag(actual_price) OVER w AS old_price, actual_price AS new_price,
           lag(currency) OVER w AS old_currency, currency AS new_currency
    FROM product_extracts WINDOW w AS (PARTITION BY product_id ORDER BY extracted_at)
    QUALIFY row_number() OVER w > 1)
SELECT product_id, extracted_at,
       CASE WHEN old_currency IS DISTINCT FROM new_currency THEN 'currency'
            WHEN new_price > old_price THEN 'rise' ELSE 'drop' END AS reason,
       old_price, new_price, old_currency, new_currency
FROM compared
WHERE old_currency IS DISTINCT FROM new_currency
   OR (new_price <> old_price AND 10 * abs(new_price - old_price) >= abs(old_price))
"""

TOTALS_BY_DATE_CATEGORY_AND_COUNTRY = f"""
WITH {REPORT_ROWS}
SELECT full_date, category_name, country, count(*) AS row_count, avg(actual_price) AS avg_actual_price,
       avg(discount_percentage) AS avg_discount_percentage, avg(rate_to_base) AS avg_rate_to_base
FROM report_rows GROUP BY ALL
"""
