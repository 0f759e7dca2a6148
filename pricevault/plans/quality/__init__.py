"""Data quality checks that report violations of constraints Parquet does not enforce."""
