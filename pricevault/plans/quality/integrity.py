"""Key and not-null constraints for the stored operational, staging, warehouse and star schema tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault import schemas
from pricevault.functions.times import IS_OPEN
from pricevault.operators.rows import union_all
from pricevault.plans.quality import constraints
from pricevault.plans.star.dimensions import DIMENSIONS, DIMENSION_SOURCES
from pricevault.plans.warehouse.entities import ENTITIES, Entity
from pricevault.schemas import Table


@dataclass(frozen=True)
class TableConstraints:
    """Integrity constraints for a table. If ``keyed``, its first column is a unique, non-null primary key."""

    required: Sequence[str] = ()
    unique: Sequence[str] = ()
    parents: Mapping[str, Table] = field(default_factory=dict)
    single_open: str | None = None
    keyed: bool = True


_NOT_NULL_COLUMNS = (
    "category_name",
    "user_name",
    "product_name",
    "actual_price",
    "fetched_at",
    "rate_to_base",
)


def _get_required_columns(table: Table) -> list[str]:
    return [name for name in table.names if name in _NOT_NULL_COLUMNS]


def _build_history_constraints(entity: Entity) -> TableConstraints:
    """Build history table constraints. Rates are keyed by product version and allow multiple open versions by design."""
    parents = {f"{parent.noun}_sk": parent.history for parent in entity.parents}
    required = [
        *parents,
        *_get_required_columns(entity.history),
        "start_date",
        "end_date",
        "source_id",
    ]
    if entity.scope:
        return TableConstraints(required, parents=parents)
    return TableConstraints(
        [entity.tracking.key, *required],
        parents=parents,
        single_open=entity.tracking.key,
    )


TABLE_CONSTRAINTS = {
    schemas.CATEGORIES: TableConstraints(["category_name"], unique=["category_name"]),
    schemas.USERS: TableConstraints(["user_name"]),
    schemas.PRODUCTS: TableConstraints(
        ["product_name", "actual_price"], parents={"category_id": schemas.CATEGORIES}
    ),
    schemas.REVIEWS: TableConstraints(
        parents={"product_id": schemas.PRODUCTS, "user_id": schemas.USERS}
    ),
    schemas.LOCATIONS: TableConstraints(parents={"product_id": schemas.PRODUCTS}),
    schemas.STAGED_RATES: TableConstraints(schemas.STAGED_RATES.names, keyed=False),
    **{entity.history: _build_history_constraints(entity) for entity in ENTITIES},
    **{
        table: TableConstraints(
            [table.names[1], *_get_required_columns(table)], unique=table.names[1:2]
        )
        for table in DIMENSION_SOURCES
    },
    schemas.DIM_DATE: TableConstraints(
        schemas.DIM_DATE.names[1:-1], unique=["full_date"]
    ),
    schemas.FACT_PRICING: TableConstraints(
        ["date_sk", "product_sk"], parents={table.key: table for table in DIMENSIONS}
    ),
}


def evaluate_constraints(
    tables: Mapping[Table, DataFrame], single_open: bool = False
) -> DataFrame:
    """Return the ``row_count`` and ``violation_count`` for each ``table_name``, ``rule`` and ``column_name``.

    The rules are not_null, primary_key, unique, foreign_key and, optionally, single_open.
    """
    check_results = union_all(
        check_df.withColumn("table_name", F.lit(table.name))
        for table in tables
        for check_df in _build_constraint_checks(table, tables, single_open)
    )
    totals = [F.sum(name).alias(name) for name in ("row_count", "violation_count")]
    return check_results.groupBy("table_name", "rule", "column_name").agg(*totals)


def find_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the ``table_name``, ``rule``, ``column_name`` and ``violation_count`` of each violated constraint."""
    return (
        evaluate_constraints(tables, single_open=True)
        .filter("violation_count > 0")
        .drop("row_count")
    )


def _build_constraint_checks(
    table: Table, tables: Mapping[Table, DataFrame], single_open: bool
) -> Iterator[DataFrame]:
    """Yield a single-pass summary (one row per rule, including null counts), then the other rules' violation counts."""
    df = tables[table]
    rules = TABLE_CONSTRAINTS[table]
    primary_key = [table.key] * rules.keyed
    violations = {
        **{
            ("primary_key", name): constraints.find_duplicate_keys(df, [name])
            for name in primary_key
        },
        **{
            ("unique", name): constraints.find_duplicate_keys(df, [name])
            for name in rules.unique
        },
        **{
            ("foreign_key", name): constraints.find_orphan_keys(
                df, name, tables[parent], parent.key
            )
            for name, parent in rules.parents.items()
        },
    }
    if single_open and rules.single_open:
        violations["single_open", rules.single_open] = constraints.find_duplicate_keys(
            df.filter(IS_OPEN), [rules.single_open]
        )

    count_exprs = dict.fromkeys(violations, "0L")
    count_exprs |= {
        ("not_null", name): f"count(*) - count({name})"
        for name in (*primary_key, *rules.required)
    }
    stack_rows = [
        f"'{rule}', '{name}', count(*), {count_sql}"
        for (rule, name), count_sql in count_exprs.items()
    ]
    yield df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (rule, column_name, row_count, violation_count)"
    )
    for (rule, name), violation_df in violations.items():
        yield violation_df.selectExpr(
            f"'{rule}' AS rule",
            f"'{name}' AS column_name",
            "row_count AS violation_count",
        )
