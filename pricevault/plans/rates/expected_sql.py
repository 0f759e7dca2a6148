"""DuckDB SQL for the expected results of the rate jobs, run against views of the input tables."""

from pricevault.sources.expected_sql import CURRENT_TABLES

FEED_QUOTES = """
answers AS MATERIALIZED (
    SELECT row_number() OVER () AS delivery, response_id, fetched_at,
           if(json_valid(response_json), response_json, NULL)::json AS answer
    FROM rate_responses),
entries AS (
    SELECT delivery, response_id, fetched_at, answer ->> 'base_code' AS base_currency,
           entry.key AS target_currency,
           if(entry.type IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
              try_cast(entry.value::varchar AS decimal(18,8)), NULL) AS rate
    FROM answers, json_each(answer, '$.conversion_rates') entry
    WHERE (answer ->> 'result') = 'success' AND json_type(answer, '$.base_code') = 'VARCHAR'
      AND json_type(answer, '$.conversion_rates') = 'OBJECT'),
feed_quotes AS (
    SELECT * EXCLUDE (delivery) FROM entries
    QUALIFY bool_and(rate IS NOT NULL AND length(base_currency) <= 3 AND length(target_currency) <= 3)
            OVER (PARTITION BY delivery))
"""

CURRENT_RATES = """
current_rates AS (
    SELECT rtrim(target_currency, ' ') AS code, rate FROM staged_rates
    WHERE base_currency = 'USD' AND rate > 0
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, rate DESC) = 1)
"""

STAGING_AFTER_APPEND = f"""
WITH {FEED_QUOTES}
FROM staged_rates UNION ALL SELECT fetched_at, base_currency, target_currency, rate FROM feed_quotes
"""

QUOTE_OUTLIERS = f"""
WITH {FEED_QUOTES},
quotes AS (SELECT DISTINCT *, fetched_at::date AS day FROM feed_quotes),
sorted AS (
    SELECT base_currency, target_currency, day, list(rate ORDER BY rate) AS rates FROM quotes GROUP BY ALL),
medians AS (
    SELECT *, (rates[(len(rates) + 1) // 2]::decimal(28,8) + rates[len(rates) // 2 + 1]) * 0.5 AS middle
    FROM sorted)
SELECT response_id, base_currency, target_currency, fetched_at, rate, middle::double AS day_median
FROM quotes JOIN medians USING (base_currency, target_currency, day)
WHERE rate > 1.2 * middle OR rate < 0.8 * middle
"""

PRODUCTS_AT_LATEST_RATE = f"""
WITH {CURRENT_TABLES}
SELECT product_id, currency, actual_price, fetched_at, rate AS rate_to_base,
       if(rate > 0, actual_price / rate, NULL) AS usd_price
FROM products JOIN staged_rates
  ON base_currency = 'USD' AND rtrim(target_currency, ' ') = rtrim(currency, ' ')
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY fetched_at DESC, rate DESC) = 1
"""

VERSIONS_WITH_RATE_AS_OF_START = """
SELECT products_sk, product_id, fetched_at, rate AS rate_to_base,
       actual_price / rate AS usd_price, discounted_price / rate AS usd_discounted_price
FROM product_history LEFT JOIN (FROM staged_rates WHERE base_currency = 'USD' AND rate > 0)
  ON rtrim(target_currency, ' ') = rtrim(currency, ' ') AND fetched_at <= start_date
QUALIFY row_number() OVER (PARTITION BY products_sk ORDER BY fetched_at DESC, rate DESC) = 1
"""

FORWARD_FILLED_DAILY_RATES = """
WITH quotes AS (
    SELECT rtrim(target_currency, ' ') AS target_currency, fetched_at, rate FROM staged_rates
    WHERE base_currency = 'USD' AND rate > 0),
days AS (
    SELECT unnest(generate_series(min(fetched_at)::date, max(fetched_at)::date, INTERVAL 1 DAY))::date
           AS full_date
    FROM quotes)
SELECT target_currency, full_date, fetched_at, rate, (full_date - fetched_at::date)::integer AS age_days
FROM days JOIN quotes ON fetched_at::date <= full_date
QUALIFY row_number() OVER (PARTITION BY target_currency, full_date ORDER BY fetched_at DESC, rate DESC) = 1
"""

PRODUCTS_BY_SHORTEST_ROUTE = f"""
WITH RECURSIVE {CURRENT_TABLES},
steps AS (
    SELECT rtrim(base_currency, ' ') AS base, rtrim(target_currency, ' ') AS target, rate
    FROM staged_rates WHERE rate > 0
    QUALIFY row_number() OVER (PARTITION BY base, target ORDER BY fetched_at DESC, rate DESC) = 1),
walks(code, route, value) AS (
    SELECT 'USD', ['USD'], 1::double
    UNION ALL
    SELECT target, list_append(route, target), value * rate FROM walks JOIN steps ON base = code
    WHERE NOT list_contains(route, target)),
routes AS (FROM walks QUALIFY row_number() OVER (PARTITION BY code ORDER BY len(route), route) = 1)
SELECT product_id, array_to_string(route, '>') AS route_text, value AS rate_to_base,
       actual_price / value AS usd_price
FROM products LEFT JOIN routes ON code = rtrim(currency, ' ')
"""
