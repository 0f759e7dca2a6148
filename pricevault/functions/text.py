"""Column expressions for cleaning text fields."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricevault.schemas import FREE_TEXT_COLUMNS, TEXT_LIMITS

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def trim_white_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. The built-in ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_text_field(col_name: str) -> Column:
    """Clean a source field for the operational tables: convert empty to null and truncate to the column limit.

    The byte length is checked first because it is cheap and lets almost every value skip truncation.
    """
    max_length = TEXT_LIMITS.get(col_name)
    truncate_sql = (
        f"WHEN octet_length({col_name}) > {max_length} THEN left({col_name}, {max_length})"
        if max_length
        else ""
    )
    return F.expr(f"CASE {truncate_sql} WHEN {col_name} <> '' THEN {col_name} END")


def top_category(path: Column | str) -> Column:
    """Return the first level of a ``Top|Sub|Leaf`` path, or null if it is blank."""
    top_level = trim_white_space(F.substring_index(path, "|", 1))
    return null_if_empty(F.substring(top_level, 1, TEXT_LIMITS["category_name"]))


def category_levels(path: Column | str) -> Column:
    """Split a category path into trimmed levels, stopping before the first blank one."""
    levels = F.array_append(F.transform(F.split(path, r"\|"), trim_white_space), "")
    return F.slice(levels, 1, F.array_position(levels, "").cast("int") - 1)


def comparison_struct_sql(col_names: Iterable[str]) -> str:
    """Build a SQL struct expression for columns that are shuffled only for comparison.

    Long free text is replaced by its SHA-256 digest, prefixed with a byte that cannot start valid UTF-8.
    """

    def build_field_sql(name: str) -> str:
        if name not in FREE_TEXT_COLUMNS:
            return name
        return f"IF(octet_length({name}) > 128, X'FF' || unhex(sha2({name}, 256)), binary({name})) AS {name}"

    return f"struct({', '.join(map(build_field_sql, col_names))})"


def changed_columns(old_col: str, new_col: str, field_names: Iterable[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two struct columns."""
    diff_sql = ", ".join(
        f"IF({old_col}.{name} <=> {new_col}.{name}, NULL, '{name}')"
        for name in field_names
    )
    return F.expr(f"concat_ws(',', {diff_sql})")
