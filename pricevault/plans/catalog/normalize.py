"""Normalise the flat catalog file into five tables and a quarantine table.

Duplicate keys are resolved by keeping the valid line with the lowest ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.functions.numbers import (
    COUNT_FORMAT,
    MONEY_FORMAT,
    PERCENTAGE_FORMAT,
    RATING_FORMAT,
)
from pricevault.functions.text import clean_text_field, top_category
from pricevault.operators.joins import measured, prepare_lookup_table
from pricevault.operators.keys import number_rows
from pricevault.operators.rows import first_per_key, union_all
from pricevault.operators.sizing import fits_broadcast
from pricevault.operators.skew import HotKeys
from pricevault.schemas import CATALOG_LINES, ID, PRODUCTS, REVIEWS, TEXT, USERS, Table

QUARANTINE = Table(
    "quarantine", {"line_no": ID, "field_name": TEXT, "reason": TEXT, "raw_value": TEXT}
)

# Product columns with the category name in place of its id, which has not been assigned yet.
NAMED_PRODUCT_COLUMNS = [
    "category_name" if name == "category_id" else name for name in PRODUCTS.names
]

_NUMBER_FORMATS = {
    "discounted_price": MONEY_FORMAT,
    "actual_price": MONEY_FORMAT,
    "discount_percentage": PERCENTAGE_FORMAT,
    "rating": RATING_FORMAT,
    "rating_count": COUNT_FORMAT,
}
_NULL_IF_UNPARSEABLE = ("rating", "rating_count")
_TEXT_FIELDS = [
    name
    for name in CATALOG_LINES.names
    if name not in ("line_no", "category", *_NUMBER_FORMATS)
]
_REVIEW_FOREIGN_KEYS = ("product_id", "user_id")
_HAS_REVIEW_KEYS = (
    "review_id IS NOT NULL AND product_id IS NOT NULL AND user_id IS NOT NULL"
)


def _number_error_sql(name: str) -> str:
    blank_error = "'missing'" if name == "actual_price" else "NULL"
    parse_error = "NULL" if name in _NULL_IF_UNPARSEABLE else "'unreadable'"
    return f"""CASE WHEN {name} IS NOT NULL THEN NULL
                    WHEN {name}_is_number THEN 'overflow'
                    WHEN {name}_text <> '' THEN {parse_error}
                    ELSE {blank_error} END"""


_FIELD_ERROR_EXPRS = {
    **{
        name: f"IF({name} IS NULL, 'missing', NULL)"
        for name in ("product_id", "product_name")
    },
    **{name: _number_error_sql(name) for name in _NUMBER_FORMATS},
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Clean and cast every field, and flag validation errors that prevent a line's product from loading.

    Besides the cleaned fields, each row has ``<field>_fault`` and ``raw_<field>`` for the quarantine table,
    and ``sound_line_no``: the line number if the line is valid, otherwise null.
    """
    cleaned = lines.select(
        "line_no",
        *[clean_text_field(name).alias(name) for name in _TEXT_FIELDS],
        top_category("category").alias("category_name"),
        *[
            fmt.clean(name).alias(f"{name}_text")
            for name, fmt in _NUMBER_FORMATS.items()
        ],
        *[
            F.expr(f"IF({name} = '', NULL, {name}) AS raw_{name}")
            for name in (*_FIELD_ERROR_EXPRS, "user_id")
        ],
    )
    typed = cleaned.withColumns(
        {
            f"{name}_is_number": fmt.is_number(f"{name}_text")
            for name, fmt in _NUMBER_FORMATS.items()
        }
    ).selectExpr(
        "*",
        *[
            f"IF({name}_is_number, try_cast({name}_text AS {fmt.sql_type}), NULL) AS {name}"
            for name, fmt in _NUMBER_FORMATS.items()
        ],
    )
    validated = typed.selectExpr(
        "*", *[f"{expr} AS {name}_fault" for name, expr in _FIELD_ERROR_EXPRS.items()]
    )
    error_columns = [f"{name}_fault" for name in _FIELD_ERROR_EXPRS]
    return validated.selectExpr(
        "line_no",
        f"IF(coalesce({', '.join(error_columns)}) IS NULL, line_no, NULL) AS sound_line_no",
        *_TEXT_FIELDS,
        "category_name",
        *_NUMBER_FORMATS,
        *error_columns,
        *[f"raw_{name}" for name in (*_FIELD_ERROR_EXPRS, "user_id")],
    )


def categories(parsed: DataFrame) -> DataFrame:
    """Return the distinct top-level categories of all lines, with ids assigned in first-seen order."""
    first_seen = parsed.groupBy("category_name").agg(
        F.min("line_no").alias("first_line_no")
    )
    numbered = number_rows(
        first_seen.filter("category_name IS NOT NULL"), "category_id", "first_line_no"
    )
    return numbered.select("category_id", "category_name", "first_line_no")


def products(parsed: DataFrame) -> DataFrame:
    """Return each product from its first valid line, with its category name.

    The aggregate already skips invalid lines. Filtering beforehand would parse every number twice.
    """
    first = F.min_by(F.struct(*NAMED_PRODUCT_COLUMNS[1:]), "sound_line_no").alias(
        "first"
    )
    return (
        parsed.groupBy("product_id")
        .agg(first)
        .filter("first IS NOT NULL")
        .select("product_id", "first.*")
    )


def filter_valid_user_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that have both a user id and a user name."""
    return parsed.filter("user_id IS NOT NULL AND user_name IS NOT NULL").select(
        *USERS.names, "line_no"
    )


def users(parsed: DataFrame) -> DataFrame:
    """Deduplicate users by id, keeping the first non-null name."""
    return first_per_key(
        filter_valid_user_lines(parsed), ["user_id"], ["line_no"]
    ).drop("line_no")


def loaded_product_ids(parsed: DataFrame) -> DataFrame:
    """Return the keys of ``products`` without reading the long text fields."""
    first_valid_lines = parsed.groupBy("product_id").agg(
        F.min("sound_line_no").alias("first")
    )
    return prepare_lookup_table(
        first_valid_lines.filter("first IS NOT NULL").select("product_id")
    )


def unloaded_parents(parsed: DataFrame) -> DataFrame:
    """Return ``field_name`` and ``parent_id`` for each product or user referenced by a review but not loaded."""
    stack_args = "'product_id', product_id, sound_line_no IS NOT NULL, 'user_id', user_id, user_name IS NOT NULL"
    refs = parsed.selectExpr(
        f"{_HAS_REVIEW_KEYS} AS reviewed",
        f"stack(2, {stack_args}) AS (field_name, parent_id, loads)",
    )
    parents = refs.groupBy("field_name", "parent_id").agg(
        F.expr("max(reviewed) AND NOT max(loads) AS missing")
    )
    return measured(parents.filter("missing").drop("missing"))


def _missing_parent_ids(missing_parents: DataFrame, key: str) -> DataFrame:
    return missing_parents.filter(f"field_name = '{key}'").selectExpr(
        f"parent_id AS {key}"
    )


def _find_orphan_reviews(parsed: DataFrame, missing_parents: DataFrame) -> DataFrame:
    """Return quarantine rows for reviews whose product or user was not loaded. The joins carry no review text."""
    review_lines = parsed.filter(_HAS_REVIEW_KEYS)
    error_dfs = []
    for key in _REVIEW_FOREIGN_KEYS:
        hot_keys = (
            HotKeys()
            if fits_broadcast(missing_parents)
            else HotKeys.of(review_lines, key)
        )
        orphans = hot_keys.join(
            review_lines,
            _missing_parent_ids(missing_parents, key),
            key,
            "line_no",
            "left_semi",
        )
        errors = orphans.selectExpr(
            "line_no", f"'{key}'", "'unknown_parent'", f"raw_{key}"
        )
        error_dfs.append(errors.toDF(*QUARANTINE.names))
    return union_all(error_dfs)


def reviews(parsed: DataFrame, missing_parents: DataFrame) -> DataFrame:
    """Deduplicate reviews by id, keeping the first line whose product and user were both loaded.

    Missing parents are usually few, so a broadcast anti-join filters lines during the scan. If there are too many
    to broadcast, orphan lines are found by id alone. Either way, no text is shuffled by product or user.
    """
    valid = parsed.filter(_HAS_REVIEW_KEYS).select(*REVIEWS.names, "line_no")
    if fits_broadcast(missing_parents):
        for key in _REVIEW_FOREIGN_KEYS:
            valid = valid.join(
                _missing_parent_ids(missing_parents, key), key, "left_anti"
            )
    else:
        valid = valid.join(
            measured(_find_orphan_reviews(parsed, missing_parents).select("line_no")),
            "line_no",
            "left_anti",
        )
    return first_per_key(valid, ["review_id"], ["line_no"]).select(*REVIEWS.names)


def locations(parsed: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Return the distinct locations of each loaded product, with ids assigned in first-seen order."""
    first_seen = parsed.groupBy("product_id", "country", "city").agg(
        F.min("line_no").alias("first_line_no")
    )
    numbered = number_rows(
        first_seen.join(product_ids, "product_id", "left_semi"),
        "location_id",
        "first_line_no",
    )
    return numbered.select("location_id", "product_id", "country", "city")


def quarantine(parsed: DataFrame, missing_parents: DataFrame) -> DataFrame:
    """Return one row per field that prevents a product or review from loading, with the reason."""
    stack_args = ", ".join(
        f"'{name}', {name}_fault, raw_{name}" for name in _FIELD_ERROR_EXPRS
    )
    field_errors = parsed.selectExpr(
        "line_no",
        f"stack({len(_FIELD_ERROR_EXPRS)}, {stack_args}) AS (field_name, reason, raw_value)",
    ).filter("reason IS NOT NULL")
    return field_errors.union(_find_orphan_reviews(parsed, missing_parents))
