"""DuckDB reference queries for the catalog jobs, run against views of the input tables."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"


def _trim_sql(expr: str) -> str:
    return f"nullif(regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), '')"


def _truncate_sql(column: str, max_length: int = 255) -> str:
    return f"nullif(left({column}, {max_length}), '') AS {column}"


LOADED_TABLES = f"""
cleaned AS (
    SELECT line_no, {_truncate_sql("product_id")}, {_truncate_sql("product_name")}, {_truncate_sql("user_id")}, {_truncate_sql("user_name")},
           {_truncate_sql("review_id")}, {_truncate_sql("review_title")}, {_truncate_sql("currency", 10)},
           {_truncate_sql("country", 100)}, {_truncate_sql("city", 100)},
           nullif(about_product, '') AS about_product, nullif(product_link, '') AS product_link,
           nullif(review_content, '') AS review_content,
           left({_trim_sql("split_part(category, '|', 1)")}, 255) AS category_name,
           {_trim_sql("regexp_replace(discounted_price, '[₹,]', '', 'g')")} AS discounted_text,
           {_trim_sql("regexp_replace(actual_price, '[₹,]', '', 'g')")} AS actual_text,
           {_trim_sql("replace(discount_percentage, '%', '')")} AS percentage_text,
           {_trim_sql("rating")} AS rating_text,
           {_trim_sql("replace(rating_count, ',', '')")} AS count_text
    FROM catalog_lines),
typed AS (
    SELECT *,
           regexp_full_match(discounted_text, '{_NUMBER_PATTERN}') AS discounted_ok,
           regexp_full_match(actual_text, '{_NUMBER_PATTERN}') AS actual_ok,
           regexp_full_match(percentage_text, '{_NUMBER_PATTERN}') AS percentage_ok,
           regexp_full_match(rating_text, '{_NUMBER_PATTERN}') AS rating_ok,
           regexp_full_match(count_text, '[0-9]+') AS count_ok,
           if(discounted_ok, try_cast(discounted_text AS decimal(10,2)), NULL) AS discounted_price,
           if(actual_ok, try_cast(actual_text AS decimal(10,2)), NULL) AS actual_price,
           if(percentage_ok, try_cast(percentage_text AS decimal(5,2)), NULL) AS discount_percentage,
           if(rating_ok, try_cast(rating_text AS decimal(3,2)), NULL) AS rating,
           if(count_ok, try_cast(count_text AS integer), NULL) AS rating_count
    FROM cleaned),
faults AS (
    SELECT line_no, unnest(finding) FROM (
        SELECT line_no, unnest([
            {{'field_name': 'product_id', 'reason': if(t.product_id IS NULL, 'missing', NULL),
              'raw_value': r.product_id}},
            ('product_name', if(t.product_name IS NULL, 'missing', NULL), r.product_name),
            ('discounted_price', CASE WHEN NOT discounted_ok THEN 'unreadable'
                WHEN discounted_ok AND t.discounted_price IS NULL THEN 'overflow' END, r.discounted_price),
            ('actual_price', CASE WHEN actual_text IS NULL THEN 'missing' WHEN NOT actual_ok THEN 'unreadable'
                WHEN t.actual_price IS NULL THEN 'overflow' END, r.actual_price),
            ('discount_percentage', CASE WHEN NOT percentage_ok THEN 'unreadable'
                WHEN percentage_ok AND t.discount_percentage IS NULL THEN 'overflow' END,
                r.discount_percentage),
            ('rating', if(rating_ok AND t.rating IS NULL, 'overflow', NULL), r.rating),
            ('rating_count', if(count_ok AND t.rating_count IS NULL, 'overflow', NULL), r.rating_count)
        ]) AS finding
        FROM typed t JOIN catalog_lines r USING (line_no))
    WHERE finding.reason IS NOT NULL),
categories AS (
    SELECT row_number() OVER (ORDER BY min(line_no)) AS category_id, category_name,
           min(line_no) AS first_line_no
    FROM typed WHERE category_name IS NOT NULL GROUP BY category_name),
products AS (
    SELECT product_id, product_name, category_name, discounted_price, actual_price, discount_percentage,
           rating, rating_count, about_product, product_link, currency
    FROM typed ANTI JOIN faults USING (line_no)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1),
users AS (
    SELECT user_id, user_name, line_no FROM typed WHERE user_id IS NOT NULL AND user_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no) = 1),
reviews AS (
    SELECT review_id, product_id, user_id, review_title, review_content
    FROM typed SEMI JOIN products USING (product_id) SEMI JOIN users USING (user_id)
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no) = 1),
locations AS (
    SELECT row_number() OVER (ORDER BY min(line_no)) AS location_id, product_id, country, city
    FROM typed SEMI JOIN products USING (product_id) GROUP BY product_id, country, city)
"""

CATEGORIES_IN_FIRST_SEEN_ORDER = f"WITH {LOADED_TABLES} SELECT * FROM categories"
FIRST_VALID_PRODUCTS = f"WITH {LOADED_TABLES} SELECT * FROM products"
FIRST_NAMED_USERS = f"WITH {LOADED_TABLES} SELECT user_id, user_name FROM users"
REVIEWS_WITH_LOADED_PARENTS = f"WITH {LOADED_TABLES} SELECT * FROM reviews"
LOCATIONS_IN_FIRST_SEEN_ORDER = f"WITH {LOADED_TABLES} SELECT * FROM locations"

QUARANTINED_FIELDS = f"""
WITH {LOADED_TABLES},
reviewing AS (
    SELECT * FROM typed WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND user_id IS NOT NULL)
SELECT line_no, field_name, reason, nullif(raw_value, '') AS raw_value FROM faults
UNION ALL
SELECT line_no, 'product_id', 'unknown_parent', r.product_id
FROM reviewing ANTI JOIN products USING (product_id) JOIN catalog_lines r USING (line_no)
UNION ALL
SELECT t.line_no, 'user_id', 'unknown_parent', r.user_id
FROM reviewing t ANTI JOIN users USING (user_id) JOIN catalog_lines r ON r.line_no = t.line_no
"""

LOADED_PRODUCT_SUMMARY = f"""
WITH {LOADED_TABLES}
SELECT product_id, category_id, category_name, actual_price,
       (SELECT count(*) FROM reviews r WHERE r.product_id = p.product_id) AS review_count,
       (SELECT count(DISTINCT user_id) FROM reviews r WHERE r.product_id = p.product_id) AS reviewer_count,
       (SELECT count(*) FROM locations l WHERE l.product_id = p.product_id) AS location_count
FROM products p LEFT JOIN categories USING (category_name)
"""

REQUIRED_VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS line_count,
               count(*) FILTER ({column} IS NULL) AS null_count, count(*) FILTER ({column} = '') AS empty_count,
               count(*) FILTER (length({column}) > {max_length}) AS too_long_count, max(length({column})) AS max_length
        FROM catalog_lines"""
    for columns, max_length in (
        ("product_id product_name user_id user_name review_id review_title", 255),
        ("country city", 100),
        ("currency", 10),
        ("actual_price", "NULL"),
    )
    for column in columns.split()
)

CONFLICTING_KEYS = """
WITH lines AS (SELECT line_no, nullif(COLUMNS(* EXCLUDE (line_no)), '') FROM catalog_lines),
keyed AS (
    SELECT 'product_id' AS key_name, product_id AS id, line_no,
           [product_name, category, discounted_price, actual_price, currency] AS fields FROM lines
    UNION ALL SELECT 'user_id', user_id, line_no, [user_name] FROM lines
    UNION ALL SELECT 'review_id', review_id, line_no, [product_id, user_id, review_title, review_content]
    FROM lines)
SELECT key_name, left(id, 255) AS key_value, count(DISTINCT fields) AS variant_count,
       count(*) AS line_count, min(line_no) AS first_line_no
FROM keyed WHERE id IS NOT NULL GROUP BY ALL HAVING variant_count > 1
"""

CATEGORY_PATH_COUNTS = f"""
WITH split AS (
    SELECT nullif(product_id, '') AS product_id,
           [{_trim_sql("piece")} FOR piece IN string_split(category, '|')] AS pieces
    FROM catalog_lines),
levels AS (SELECT *, generate_subscripts(pieces, 1) AS depth FROM split)
SELECT array_to_string(pieces[:depth], '|') AS category_path, depth::integer AS path_depth,
       count(*) AS line_count, count(DISTINCT product_id) AS product_count
FROM levels WHERE list_count(pieces[:depth]) = depth GROUP BY ALL
"""
