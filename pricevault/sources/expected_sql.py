"""DuckDB CTEs that select each operational table's latest extract, used to compute expected job results."""

CURRENT_TABLES = ",\n".join(
    f"{table} AS (FROM {extract_table} WHERE extracted_at = (SELECT max(extracted_at) FROM {extract_table}))"
    for table, extract_table in (
        ("categories", "category_extracts"),
        ("users", "user_extracts"),
        ("products", "product_extracts"),
        ("reviews", "review_extracts"),
        ("locations", "location_extracts"),
    )
)
