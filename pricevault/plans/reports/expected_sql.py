"""DuckDB SQL for the expected results of the dashboard's saved views. Input tables are exposed as views."""


def _build_earliest_labels_sql(entity: str, label_columns: str) -> str:
    return f"""(SELECT {entity}_id, {label_columns} FROM {entity}_extracts
                QUALIFY extracted_at = min(extracted_at) OVER (PARTITION BY {entity}_id)) USING ({entity}_id)"""


def _build_rounded_mean_sql(column: str, decimals: int) -> str:
    scaled_sum = f"(sum({column}) * 100000000)::hugeint"
    divisor = f"count({column})::hugeint * {10 ** (8 - decimals)}"
    return f"((sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {divisor}) // (2 * {divisor})))::bigint * {0.1**decimals:.{decimals}f})"


REPORT_ROWS = f"""
report_rows AS (
    FROM pricing_facts
    JOIN {_build_earliest_labels_sql("product", "product_name")}
    JOIN {_build_earliest_labels_sql("category", "category_name")}
    JOIN {_build_earliest_labels_sql("location", "country, city")})
"""
_WINTER_FILTER = "full_date BETWEEN '2025-01-01' AND '2025-03-01'"
_WATCHED_PRODUCTS_FILTER = (
    "product_name IN ('Braided Cord', 'Night Lamp', 'Spare Filter')"
)

DASHBOARD_FIGURES = f"""
WITH {REPORT_ROWS}, shown AS (FROM report_rows WHERE {_WINTER_FILTER} AND {_WATCHED_PRODUCTS_FILTER})
SELECT 'trend' AS panel, product_name AS label, full_date, avg(actual_price) AS figure FROM shown GROUP BY ALL
UNION ALL SELECT 'by_category', category_name, NULL, avg(actual_price) FROM shown GROUP BY category_name
UNION ALL SELECT 'by_country', country, NULL, avg(actual_price) FROM shown
          WHERE country IS NOT NULL GROUP BY country
UNION ALL SELECT 'total_rows', NULL, NULL, count(*) FROM report_rows
UNION ALL SELECT 'shown_rows', NULL, NULL, count(*) FROM shown
UNION ALL SELECT 'avg_actual_price', NULL, NULL, avg(actual_price) FROM shown
UNION ALL SELECT 'avg_discount_percentage', NULL, NULL, avg(discount_percentage) FROM shown
UNION ALL SELECT 'avg_rate_to_base', NULL, NULL, avg(rate_to_base) FROM shown
UNION ALL SELECT 'country_count', NULL, NULL, count(DISTINCT country) FROM shown
"""

FILTERED_REPORT_ROWS = f"""
WITH {REPORT_ROWS}
SELECT pricing_sk, full_date, category_name, product_name, country, city,
       actual_price, discounted_price, discount_percentage, currency, rate_to_base
FROM report_rows
WHERE {_WINTER_FILTER} AND category_name IN ('Cables&Plugs', 'Audio', 'Garden&Patio', 'Café&Tea')
  AND country IN ('Avenor', 'Brelland', 'Fjörnau')
"""

KPI_CARDS = f"WITH {REPORT_ROWS}" + " UNION ALL ".join(
    f"""
    SELECT '{selection}' AS selection, count(*) AS shown_rows,
           (SELECT count(*) FROM report_rows) AS total_rows, count(DISTINCT country) AS country_count,
           avg(actual_price) AS avg_actual_price, avg(discount_percentage) AS avg_discount_percentage,
           avg(rate_to_base) AS avg_rate_to_base,
           '$' || {_build_rounded_mean_sql("actual_price", 2)} AS price_text,
           {_build_rounded_mean_sql("discount_percentage", 1)} || '%' AS discount_text,
           {_build_rounded_mean_sql("rate_to_base", 4)}::varchar AS rate_text
    FROM report_rows WHERE {condition}"""
    for selection, condition in (
        ("all", "true"),
        ("cities", "city IN ('Dabriper', 'Pezutaeø', 'Lubrisk Bay')"),
        ("old", "year(full_date) = 2020"),
    )
)

_RANKED_MEAN_PRICE = f"""
WITH {REPORT_ROWS}
SELECT {{0}}, count(*) AS row_count, avg(actual_price) AS avg_actual_price,
       row_number() OVER (ORDER BY avg_actual_price DESC NULLS LAST, {{0}}) AS price_rank
FROM report_rows WHERE {{0}} IS NOT NULL GROUP BY {{0}}
"""
MEAN_PRICE_BY_CATEGORY = _RANKED_MEAN_PRICE.format("category_name")
MEAN_PRICE_BY_COUNTRY = _RANKED_MEAN_PRICE.format("country")

WATCHED_PRICE_TREND = f"""
WITH {REPORT_ROWS}
SELECT full_date, avg(actual_price) FILTER (product_name = 'Braided Cord') AS braided_cord,
       avg(actual_price) FILTER (product_name = 'Night Lamp') AS night_lamp,
       avg(actual_price) FILTER (product_name = 'Spare Filter') AS spare_filter
FROM report_rows WHERE {_WATCHED_PRODUCTS_FILTER} AND actual_price IS NOT NULL GROUP BY full_date
"""

FILTER_OPTIONS = f"""
WITH {REPORT_ROWS},
options(filter_name, option_text) AS (
    SELECT 'category', category_name FROM report_rows UNION SELECT 'product', product_name FROM report_rows
    UNION SELECT 'country', country FROM report_rows UNION SELECT 'city', city FROM report_rows),
today AS (SELECT make_timestamp(epoch_us(now()))::date)
SELECT filter_name, row_number() OVER (PARTITION BY filter_name ORDER BY option_text) AS option_no,
       option_text
FROM options WHERE option_text IS NOT NULL
UNION ALL SELECT 'min_date', 1, coalesce(min(full_date), (FROM today))::varchar FROM report_rows
UNION ALL SELECT 'max_date', 1, coalesce(max(full_date), (FROM today))::varchar FROM report_rows
"""

USD_PRICE_CUBE = f"""
WITH {REPORT_ROWS}
SELECT grouping(month_start, category_name, country)::integer AS group_level,
       month_start, category_name, country,
       count(*) AS row_count, count(DISTINCT product_id) AS product_count,
       avg(actual_price / rate_to_base) FILTER (rate_to_base > 0) AS avg_usd_price,
       avg(discount_percentage) AS avg_discount_percentage
FROM (SELECT *, date_trunc('month', full_date)::date AS month_start FROM report_rows)
GROUP BY CUBE (month_start, category_name, country) HAVING count(*) > 0
"""
