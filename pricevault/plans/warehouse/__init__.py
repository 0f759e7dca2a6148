"""The SCD Type 2 warehouse: six history tables, populated by full loads or nightly incremental merges."""
