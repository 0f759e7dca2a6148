"""A pricing warehouse on Spark: catalog ingestion, SCD Type 2 history, a star schema and reports."""

__version__ = "0.2.0"
