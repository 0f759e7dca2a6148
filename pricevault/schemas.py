"""Schema definitions for the input, operational, staging, history and star schema tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

ID = "bigint"
COUNT = "bigint"
TEXT = "string"
PRICE = "decimal(10,2)"
PERCENTAGE = "decimal(5,2)"
RATING = "decimal(3,2)"
RATE = "decimal(18,8)"
TIME = "timestamp_ntz"

# Maximum length, in code points, of each length-limited column in the operational tables.
TEXT_LIMITS = {
    "category_name": 255,
    "product_id": 255,
    "product_name": 255,
    "user_id": 255,
    "user_name": 255,
    "review_id": 255,
    "review_title": 255,
    "country": 100,
    "city": 100,
    "currency": 10,
}
FREE_TEXT_COLUMNS = ("about_product", "product_link", "review_content")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, columns and Spark types. The key column, if any, comes first."""

    name: str
    columns: Mapping[str, str]
    partitioned_by: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return list(self.columns)

    @property
    def key(self) -> str:
        return self.names[0]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select this table's columns cast to their declared types, followed by ``extra_exprs``."""
        cast_exprs = [
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        ]
        return df.selectExpr(*cast_exprs, *extra_exprs)

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        )
        return spark.sql(f"SELECT {null_exprs} WHERE false")


_PRICE_FIELDS = {
    "discounted_price": PRICE,
    "actual_price": PRICE,
    "discount_percentage": PERCENTAGE,
}
_PRODUCT_DETAIL_FIELDS = {
    **_PRICE_FIELDS,
    "rating": RATING,
    "rating_count": "int",
    "about_product": TEXT,
    "product_link": TEXT,
    "currency": TEXT,
}
_REVIEW_TEXT_FIELDS = {"review_title": TEXT, "review_content": TEXT}
_LOCATION_FIELDS = {"country": TEXT, "city": TEXT}
_MEASURE_FIELDS = {
    "actual_price": PRICE,
    "discounted_price": PRICE,
    "discount_percentage": PERCENTAGE,
    "currency": TEXT,
    "rate_to_base": RATE,
}
_VALIDITY_FIELDS = {
    "start_date": TIME,
    "end_date": TIME,
    "source_id": ID,
    "insert_id": ID,
    "update_id": ID,
}

MEASURE_COLUMNS = list(_MEASURE_FIELDS)
VALIDITY_COLUMNS = list(_VALIDITY_FIELDS)

# Files and feeds

RAW_CATALOG_LINES = Table(
    "raw_catalog_lines",
    {
        "line_no": ID,
        "product_id": TEXT,
        "product_name": TEXT,
        "category": TEXT,
        "discounted_price": TEXT,
        "actual_price": TEXT,
        "discount_percentage": TEXT,
        "rating": TEXT,
        "rating_count": TEXT,
        "about_product": TEXT,
        "user_id": TEXT,
        "user_name": TEXT,
        "review_id": TEXT,
        **_REVIEW_TEXT_FIELDS,
        "product_link": TEXT,
    },
)
CATALOG_LINES = Table(
    "catalog_lines", {**RAW_CATALOG_LINES.columns, "currency": TEXT, **_LOCATION_FIELDS}
)
RATE_RESPONSES = Table(
    "rate_responses", {"response_id": ID, "fetched_at": TIME, "response_json": TEXT}
)
STAGED_RATES = Table(
    "staged_rates",
    {"fetched_at": TIME, "base_currency": TEXT, "target_currency": TEXT, "rate": RATE},
)

# Operational tables and their nightly extracts

CATEGORIES = Table("categories", {"category_id": ID, "category_name": TEXT})
USERS = Table("users", {"user_id": TEXT, "user_name": TEXT})
PRODUCTS = Table(
    "products",
    {
        "product_id": TEXT,
        "product_name": TEXT,
        "category_id": ID,
        **_PRODUCT_DETAIL_FIELDS,
    },
)
REVIEWS = Table(
    "reviews",
    {"review_id": TEXT, "product_id": TEXT, "user_id": TEXT, **_REVIEW_TEXT_FIELDS},
)
LOCATIONS = Table(
    "locations", {"location_id": ID, "product_id": TEXT, **_LOCATION_FIELDS}
)

CATEGORY_EXTRACTS = Table(
    "category_extracts", {**CATEGORIES.columns, "extracted_at": TIME}
)
USER_EXTRACTS = Table("user_extracts", {**USERS.columns, "extracted_at": TIME})
PRODUCT_EXTRACTS = Table("product_extracts", {**PRODUCTS.columns, "extracted_at": TIME})
REVIEW_EXTRACTS = Table("review_extracts", {**REVIEWS.columns, "extracted_at": TIME})
LOCATION_EXTRACTS = Table(
    "location_extracts", {**LOCATIONS.columns, "extracted_at": TIME}
)

EXTRACTS_BY_TABLE = {
    CATEGORIES: CATEGORY_EXTRACTS,
    USERS: USER_EXTRACTS,
    PRODUCTS: PRODUCT_EXTRACTS,
    REVIEWS: REVIEW_EXTRACTS,
    LOCATIONS: LOCATION_EXTRACTS,
}
OPERATIONAL_TABLES = tuple(EXTRACTS_BY_TABLE)

CHANGE_REQUESTS = Table(
    "change_requests",
    {
        "request_id": ID,
        "change_kind": TEXT,
        "product_id": TEXT,
        "category_name": TEXT,
        "product_name": TEXT,
        **_PRODUCT_DETAIL_FIELDS,
        **USERS.columns,
        "review_id": TEXT,
        **_REVIEW_TEXT_FIELDS,
        **_LOCATION_FIELDS,
    },
)

# SCD Type 2 history: a version is valid from start_date (inclusive) to end_date (exclusive)

CATEGORY_HISTORY = Table(
    "category_history", {"categories_sk": ID, **CATEGORIES.columns, **_VALIDITY_FIELDS}
)
USER_HISTORY = Table(
    "user_history", {"users_sk": ID, **USERS.columns, **_VALIDITY_FIELDS}
)
PRODUCT_HISTORY = Table(
    "product_history",
    {
        "products_sk": ID,
        "product_id": TEXT,
        "product_name": TEXT,
        "category_sk": ID,
        **_PRODUCT_DETAIL_FIELDS,
        **_VALIDITY_FIELDS,
    },
)
REVIEW_HISTORY = Table(
    "review_history",
    {
        "reviews_sk": ID,
        "review_id": TEXT,
        "product_sk": ID,
        "user_sk": ID,
        **_REVIEW_TEXT_FIELDS,
        **_VALIDITY_FIELDS,
    },
)
LOCATION_HISTORY = Table(
    "location_history",
    {
        "locations_sk": ID,
        "location_id": ID,
        "product_sk": ID,
        **_LOCATION_FIELDS,
        **_VALIDITY_FIELDS,
    },
)
RATE_HISTORY = Table(
    "rate_history",
    {
        "exchange_rates_sk": ID,
        "product_id": TEXT,
        "product_sk": ID,
        "fetched_at": TIME,
        "rate_to_base": RATE,
        **_VALIDITY_FIELDS,
    },
)

# Star schema: run_id is the warehouse run after which a row was added

DIM_DATE = Table(
    "dim_date",
    {
        "date_sk": ID,
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "day": "int",
        "day_of_week": "int",
        "run_id": ID,
    },
)
DIM_CATEGORY = Table(
    "dim_category", {"category_sk": ID, **CATEGORIES.columns, "run_id": ID}
)
DIM_PRODUCT = Table(
    "dim_product",
    {"product_sk": ID, "product_id": TEXT, "product_name": TEXT, "run_id": ID},
)
DIM_LOCATION = Table(
    "dim_location",
    {"location_sk": ID, "location_id": ID, **_LOCATION_FIELDS, "run_id": ID},
)
FACT_PRICING = Table(
    "fact_pricing",
    {
        "pricing_sk": ID,
        "date_sk": ID,
        "product_sk": ID,
        "category_sk": ID,
        "location_sk": ID,
        **_MEASURE_FIELDS,
        "run_id": ID,
    },
    partitioned_by=("date_sk",),
)
PRICING_FACTS = Table(
    "pricing_facts",
    {
        "pricing_sk": ID,
        "full_date": "date",
        "product_id": TEXT,
        "category_id": ID,
        "location_id": ID,
        **_MEASURE_FIELDS,
    },
)

# Legacy inputs: history and star schema tables from earlier runs

ENTITY_HISTORY = Table(
    "entity_history",
    {
        "version_sk": ID,
        "table_name": TEXT,
        **USERS.columns,
        "review_id": TEXT,
        "product_sk": ID,
        "user_sk": ID,
        **_REVIEW_TEXT_FIELDS,
        "location_id": ID,
        **_LOCATION_FIELDS,
        **_VALIDITY_FIELDS,
    },
)
LEGACY_RATE_HISTORY = Table(
    "rate_history",
    {
        "exchange_rates_sk": ID,
        "product_sk": ID,
        "fetched_at": TIME,
        "rate_to_base": RATE,
        **_VALIDITY_FIELDS,
    },
)
STAR_DIMENSIONS = Table(
    "star_dimensions",
    {
        "member_sk": ID,
        "table_name": TEXT,
        **{name: DIM_DATE.columns[name] for name in DIM_DATE.names[1:-1]},
        **CATEGORIES.columns,
        "product_id": TEXT,
        "product_name": TEXT,
        "location_id": ID,
        **_LOCATION_FIELDS,
    },
)
STAR_FACTS = Table(
    "star_facts", {name: FACT_PRICING.columns[name] for name in FACT_PRICING.names[:-1]}
)
