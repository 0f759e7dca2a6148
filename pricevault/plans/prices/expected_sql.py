"""DuckDB SQL for the expected results of the price analytics, run against views of the input tables."""

from pricevault.plans.rates.expected_sql import CURRENT_RATES

_USD_FACTS = """(SELECT *, actual_price / rate_to_base AS usd_price FROM pricing_facts
                 WHERE actual_price > 0 AND rate_to_base > 0)"""

TOP_DISCOUNTS = """
WITH products AS (
    SELECT full_date, category_id, product_id, max(discount_percentage) AS discount_percentage,
           count(DISTINCT location_id) AS location_count
    FROM pricing_facts WHERE category_id IS NOT NULL AND discount_percentage IS NOT NULL GROUP BY ALL)
SELECT full_date, category_id,
       (row_number() OVER (PARTITION BY full_date, category_id ORDER BY discount_percentage DESC, product_id)
       )::integer AS discount_rank,
       product_id, discount_percentage, location_count
FROM products QUALIFY discount_rank <= 10
"""

FACTS_AT_CURRENT_RATES = f"""
WITH {CURRENT_RATES}
SELECT full_date, code AS currency, count(*) AS fact_count, rate AS current_rate,
       avg(actual_price / rate_to_base) AS avg_usd_then, avg(actual_price / rate) AS avg_usd_now
FROM pricing_facts JOIN current_rates ON code = rtrim(currency, ' ')
WHERE actual_price IS NOT NULL AND rate_to_base > 0 GROUP BY ALL
"""

PRICE_FORECASTS = f"""
WITH observed AS (
    SELECT product_id, full_date - DATE '2000-01-01' AS day, ln(avg(usd_price)) AS y
    FROM {_USD_FACTS} GROUP BY ALL),
lines AS (
    SELECT product_id, count(*) AS date_count, if(count(*) > 1, regr_slope(y, day), 0) AS slope,
           if(count(*) > 1, regr_intercept(y, day), avg(y)) AS intercept,
           (SELECT max(full_date) + 30 FROM pricing_facts) AS forecast_date
    FROM observed GROUP BY product_id)
SELECT product_id, date_count, exp(slope) AS daily_factor, forecast_date,
       exp(intercept + slope * (forecast_date - DATE '2000-01-01')) AS forecast_usd_price
FROM lines
"""

CHAINED_CATEGORY_INDEX = f"""
WITH prices AS (
    SELECT category_id, full_date, product_id, avg(usd_price) AS price,
           dense_rank() OVER (PARTITION BY category_id ORDER BY full_date) AS step
    FROM {_USD_FACTS} WHERE category_id IS NOT NULL GROUP BY category_id, full_date, product_id),
links AS (
    SELECT a.category_id, a.full_date, count(b.price) AS matched_products,
           coalesce(geomean(a.price / b.price), 1) AS link_ratio
    FROM prices a LEFT JOIN prices b
      ON b.category_id = a.category_id AND b.product_id = a.product_id AND b.step = a.step - 1
    GROUP BY ALL)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY category_id ORDER BY full_date) AS price_index
FROM links
"""
