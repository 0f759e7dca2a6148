"""DuckDB SQL for the expected results of the quality checks, run against views of the input tables."""

from pricevault.schemas import EXTRACTS_BY_TABLE, Table

DUPLICATE_KEY_VALUES = """
WITH keyed(check_name, key_time, key_a, key_b) AS (
    SELECT 'category_name', extracted_at, category_name, NULL FROM category_extracts
    UNION ALL SELECT 'product_version', start_date, product_id, NULL FROM product_history
    UNION ALL SELECT 'staged_rate', fetched_at, base_currency, target_currency FROM staged_rates
    UNION ALL SELECT 'fact_grain', full_date::timestamp, product_id, location_id::varchar
              FROM pricing_facts WHERE location_id IS NOT NULL)
SELECT *, count(*) AS row_count FROM keyed GROUP BY ALL HAVING row_count > 1
"""

_SAME_EXTRACT = "p.extracted_at = c.extracted_at"

ORPHAN_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, {column}::varchar AS missing_value,
           count(*) AS row_count
    FROM {child} c
    WHERE {column} IS NOT NULL AND NOT EXISTS (FROM {parent} p WHERE p.{key} = c.{column} AND {scope})
    GROUP BY {column}"""
    for child, column, parent, key, scope in (
        (
            "product_extracts",
            "category_id",
            "category_extracts",
            "category_id",
            _SAME_EXTRACT,
        ),
        (
            "review_extracts",
            "product_id",
            "product_extracts",
            "product_id",
            _SAME_EXTRACT,
        ),
        ("review_extracts", "user_id", "user_extracts", "user_id", _SAME_EXTRACT),
        (
            "location_extracts",
            "product_id",
            "product_extracts",
            "product_id",
            _SAME_EXTRACT,
        ),
        ("pricing_facts", "product_id", "product_extracts", "product_id", "true"),
        ("pricing_facts", "category_id", "category_extracts", "category_id", "true"),
        ("pricing_facts", "location_id", "location_extracts", "location_id", "true"),
        ("product_history", "category_sk", "category_history", "categories_sk", "true"),
    )
)

KEYS_WITH_MULTIPLE_OPEN_VERSIONS = """
WITH versions(table_name, natural_key, sk, end_date) AS (
    SELECT 'category_history', category_id::varchar, categories_sk, end_date FROM category_history
    UNION ALL SELECT 'product_history', product_id, products_sk, end_date FROM product_history)
SELECT table_name, natural_key, count(*) AS open_count, min(sk) AS first_sk, max(sk) AS last_sk
FROM versions WHERE end_date = '9999-12-31' GROUP BY ALL HAVING open_count > 1
"""

INVALID_VERSION_INTERVALS = """
WITH ordered AS (
    SELECT *, (SELECT max(end_date) FROM product_history b
               WHERE b.product_id = a.product_id AND b.end_date > b.start_date
                 AND (b.start_date, b.products_sk) < (a.start_date, a.products_sk)) AS reached
    FROM product_history a WHERE end_date > start_date)
SELECT products_sk, if(start_date < reached, 'overlap', 'gap') AS problem, product_id
FROM ordered WHERE start_date <> reached
UNION ALL SELECT products_sk, 'empty', product_id FROM product_history WHERE end_date <= start_date
UNION ALL SELECT products_sk, 'no_insert_id', product_id FROM product_history WHERE insert_id IS NULL
UNION ALL SELECT products_sk, 'bad_update_id', product_id FROM product_history
          WHERE if(end_date = '9999-12-31', update_id IS NOT NULL, update_id IS NULL)
"""

INCONSISTENT_PRICES = " UNION ALL ".join(
    f"""
    SELECT product_id, '{check_name}' AS problem, discounted_price, actual_price, discount_percentage
    FROM product_extracts
    WHERE extracted_at = (SELECT max(extracted_at) FROM product_extracts) AND ({condition})"""
    for check_name, condition in (
        ("price_not_positive", "actual_price <= 0"),
        ("dearer", "discounted_price > actual_price"),
        ("percentage_range", "discount_percentage < 0 OR discount_percentage > 100"),
        ("half_given", "(discounted_price IS NULL) <> (discount_percentage IS NULL)"),
        (
            "mismatch",
            """actual_price > 0 AND 100 * discounted_price NOT BETWEEN
               (99 - discount_percentage) * actual_price AND (101 - discount_percentage) * actual_price""",
        ),
    )
)


def _build_diff_sql(extracts: Table) -> str:
    key, *value_columns, _ = extracts.names
    changed_sql = ", ".join(
        f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
        for name in value_columns
    )
    first, latest = (
        f"(FROM {extracts.name} QUALIFY extracted_at = {agg_func}(extracted_at) OVER ())"
        for agg_func in ("min", "max")
    )
    return f"""
    SELECT '{extracts.name}' AS table_name, {key}::varchar AS natural_key,
           CASE WHEN a.{key} IS NULL THEN 'new' WHEN b.{key} IS NULL THEN 'gone' ELSE 'changed' END
           AS change_type,
           if(change_type = 'changed', concat_ws(',', {changed_sql}), NULL) AS changed_columns
    FROM {first} a FULL JOIN {latest} b USING ({key})
    WHERE changed_columns IS DISTINCT FROM ''"""


FIRST_TO_LATEST_DIFFERENCES = " UNION ALL ".join(
    map(_build_diff_sql, EXTRACTS_BY_TABLE.values())
)

FACT_HISTORY_MISMATCHES = """
WITH matched AS (
    SELECT f, h FROM (SELECT *, full_date + TIME '23:59:59.999999' AS instant FROM pricing_facts) f
    LEFT JOIN product_history h
      ON h.product_id = f.product_id AND start_date <= instant AND end_date > instant
    QUALIFY row_number() OVER (PARTITION BY pricing_sk ORDER BY products_sk DESC) = 1)
SELECT f.pricing_sk, f.product_id, f.full_date,
       if(h.products_sk IS NULL, 'no_version', 'differs') AS problem,
       f.actual_price AS fact_price, h.products_sk, h.actual_price AS version_price
FROM matched
WHERE h.products_sk IS NULL OR f.actual_price IS DISTINCT FROM h.actual_price
   OR f.discounted_price IS DISTINCT FROM h.discounted_price OR f.currency IS DISTINCT FROM h.currency
   OR f.discount_percentage IS DISTINCT FROM h.discount_percentage
"""

FACTS_LOADED_PER_DATE = """
WITH firsts AS (SELECT category_id, min(full_date) AS since FROM pricing_facts GROUP BY category_id),
counts AS (
    SELECT c.category_id, d.full_date,
           (SELECT count(*) FROM pricing_facts f
            WHERE f.category_id IS NOT DISTINCT FROM c.category_id AND f.full_date = d.full_date) AS fact_count
    FROM firsts c JOIN (SELECT DISTINCT full_date FROM pricing_facts) d ON d.full_date >= since)
SELECT category_id, full_date, fact_count,
       lag(fact_count) OVER (PARTITION BY category_id ORDER BY full_date) AS previous_count,
       coalesce(5 * fact_count < 4 * previous_count, false) AS suspect
FROM counts
"""

FACT_RATE_STAGING_MISMATCHES = """
WITH traced AS (
    SELECT *, (SELECT min(fetched_at) FROM staged_rates
               WHERE base_currency = 'USD' AND rtrim(target_currency, ' ') = rtrim(currency, ' ')
                 AND rate = rate_to_base) AS first_quoted
    FROM pricing_facts WHERE rate_to_base IS NOT NULL)
SELECT full_date, rtrim(currency, ' ') AS currency, rate_to_base, count(*) AS fact_count, first_quoted
FROM traced WHERE coalesce(first_quoted >= full_date + 1, true) GROUP BY ALL
"""

LABELS_CHANGED_SINCE_FIRST_EXTRACT = " UNION ALL ".join(
    f"""
    SELECT '{label}' AS label_name, {entity}_id::varchar AS natural_key,
           first({label} ORDER BY extracted_at) AS shown_label, last({label} ORDER BY extracted_at) AS latest_label,
           (SELECT count(*) FROM pricing_facts f WHERE f.{entity}_id = e.{entity}_id) AS fact_count
    FROM {entity}_extracts e GROUP BY {entity}_id HAVING shown_label IS DISTINCT FROM latest_label"""
    for entity, label in (
        ("category", "category_name"),
        ("product", "product_name"),
        ("location", "country"),
        ("location", "city"),
    )
)
