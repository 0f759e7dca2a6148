"""Dashboard panels. Means ignore nulls and apply no currency conversion unless marked as USD."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.functions.money import convert_to_usd, format_mean
from pricevault.functions.times import utc_now
from pricevault.operators.keys import number_rows
from pricevault.operators.rows import union_all
from pricevault.plans.reports.measures import (
    MEASURE_SCALES,
    TOTAL_COLUMNS,
    build_rollup_aggregates,
    mean,
)
from pricevault.plans.reports.source import DETAIL_COLUMNS, ReportSource, Selection
from pricevault.session import run_concurrently
from pricevault.sources.scratch import materialize

_FILTER_LABELS = {
    "category": "category_name",
    "product": "product_name",
    "country": "country",
    "city": "city",
}


def get_detail_rows(source: ReportSource, selection: Selection) -> DataFrame:
    return source.narrowed(DETAIL_COLUMNS, selection).rows().select(*DETAIL_COLUMNS)


def build_kpi_cards(
    source: ReportSource, selections: Mapping[str, Selection]
) -> DataFrame:
    """Compute KPI values and display text for each named selection in a single pass over the facts."""
    label_columns = sorted(
        {"country"}.union(*(selection.lists for selection in selections.values()))
    )
    date_flags = {
        f"in_range_{i}": selection.date_condition()
        for i, selection in enumerate(selections.values())
    }
    match_flags = {
        f"shown_{i}": F.col(f"in_range_{i}") & selection.label_condition()
        for i, selection in enumerate(selections.values())
    }
    totals = (
        source.narrowed(label_columns)
        .with_fact_columns(**date_flags)
        .totals(*label_columns, *date_flags)
        .withColumns(match_flags)
    )
    card_structs = [
        F.struct(
            F.lit(name).alias("selection"),
            F.expr("coalesce(sum(row_count), 0) AS total_rows"),
            F.expr(
                f"count(DISTINCT country) FILTER (WHERE shown_{i}) AS country_count"
            ),
            *[
                F.expr(f"sum({column}) FILTER (WHERE shown_{i}) AS {column}")
                for column in TOTAL_COLUMNS
            ],
        )
        for i, name in enumerate(selections)
    ]

    def format_measure(name: str, decimals: int) -> Column:
        return format_mean(f"{name}_total", f"{name}_count", decimals)

    return (
        totals.agg(F.array(*card_structs).alias("cards"))
        .selectExpr("inline(cards)")
        .select(
            "selection",
            F.expr("coalesce(row_count, 0) AS shown_rows"),
            "total_rows",
            "country_count",
            *map(mean, MEASURE_SCALES),
            F.concat(F.lit("$"), format_measure("actual_price", 2)).alias("price_text"),
            F.concat(format_measure("discount_percentage", 1), F.lit("%")).alias(
                "discount_text"
            ),
            format_measure("rate_to_base", 4).alias("rate_text"),
        )
    )


def compute_mean_price_by(
    source: ReportSource, label_column: str, selection: Selection = Selection()
) -> DataFrame:
    """Return bar chart data: the mean list price per non-null label, ranked in descending order."""
    totals = (
        source.narrowed([label_column], selection)
        .totals(label_column)
        .filter(f"{label_column} IS NOT NULL")
    )
    mean_prices = totals.select(label_column, "row_count", mean("actual_price"))
    return number_rows(
        mean_prices, "price_rank", F.desc_nulls_last("avg_actual_price"), label_column
    )


def compute_price_trend(source: ReportSource, selection: Selection) -> DataFrame:
    """Return line chart data: the mean list price per date, pivoted on the selected product names."""
    if not selection.products:
        raise ValueError("select at least one product to see its price trend")
    daily_totals = source.narrowed(["product_name"], selection).totals(
        "full_date", "product_name"
    )
    mean_prices = daily_totals.filter("actual_price_count > 0").select(
        "full_date", "product_name", mean("actual_price")
    )
    return (
        mean_prices.groupBy("full_date")
        .pivot("product_name", list(selection.products))
        .max("avg_actual_price")
    )


def filter_options(source: ReportSource) -> DataFrame:
    """Return the sidebar options: each filter's distinct values, numbered in sort order, and the date bounds.

    Product names are high-cardinality (one per product), so row numbers come from a distributed sort.
    """
    label_columns = list(_FILTER_LABELS.values())
    stack_args = ", ".join(
        f"'{name}', {column}" for name, column in _FILTER_LABELS.items()
    )
    options = (
        source.narrowed(label_columns)
        .totals(
            *label_columns,
            min_date=("min", F.col("full_date")),
            max_date=("max", F.col("full_date")),
        )
        .selectExpr(
            f"stack({len(_FILTER_LABELS)}, {stack_args}) AS (filter_name, option_text)",
            "min_date",
            "max_date",
        )
        .filter("option_text IS NOT NULL")
        .groupBy("filter_name", "option_text")
        .agg(F.min("min_date").alias("min_date"), F.max("max_date").alias("max_date"))
    )
    options = number_rows(options, "position", "filter_name", "option_text")
    # One row per filter, so this is safe to broadcast.
    offsets = options.groupBy("filter_name").agg(F.min("position").alias("start"))
    numbered_options = options.join(F.broadcast(offsets), "filter_name").selectExpr(
        "filter_name", "position - start + 1 AS option_no", "option_text"
    )
    today = f"DATE '{utc_now().date()}'"
    date_bounds = options.selectExpr(
        f"string(coalesce(min(min_date), {today})) AS first",
        f"string(coalesce(max(max_date), {today})) AS last",
    )
    return numbered_options.union(
        date_bounds.selectExpr("stack(2, 'min_date', 1L, first, 'max_date', 1L, last)")
    )


def dashboard(
    source: ReportSource, selection: Selection = Selection(), trend_of_all: bool = False
) -> DataFrame:
    """Return all dashboard metrics in long format: ``panel``, ``label``, ``full_date`` and ``figure``.

    All filtered panels share a single aggregation. The trend is included only if products are selected
    or ``trend_of_all`` is set.
    """
    group_columns = ["category_name", "country"]
    chart_exprs = [
        "'by_category', category_name, CAST(NULL AS date)",
        "'by_country', country, NULL",
    ]
    if selection.products or trend_of_all:
        group_columns += ["product_name", "full_date"]
        chart_exprs.append("'trend', product_name, full_date")
    chart_totals = materialize(
        source.narrowed(group_columns, selection)
        .totals(*group_columns)
        .selectExpr(
            f"stack({len(chart_exprs)}, {', '.join(chart_exprs)}) AS (panel, label, full_date)",
            *TOTAL_COLUMNS,
        )
        .groupBy("panel", "label", "full_date")
        .agg(*build_rollup_aggregates())
    )
    chart_rows = chart_totals.filter("label IS NOT NULL").select(
        "panel", "label", "full_date", mean("actual_price").alias("figure")
    )

    # Each selected row belongs to exactly one country group (including null), so these sum to the grand totals.
    grand_totals = chart_totals.filter("panel = 'by_country'").agg(
        *build_rollup_aggregates(), F.expr("double(count(label)) AS country_count")
    )
    kpis = grand_totals.select(
        F.expr("coalesce(row_count, 0D) AS shown_rows"),
        *map(mean, MEASURE_SCALES),
        "country_count",
    )
    unfiltered_totals = (
        grand_totals if selection == Selection() else source.narrowed([]).totals()
    )
    total_rows = unfiltered_totals.selectExpr(
        "'total_rows' AS panel", "coalesce(row_count, 0D) AS figure"
    )
    return union_all(
        [chart_rows, kpis.unpivot([], None, "panel", "figure"), total_rows]
    )


def build_dashboard_page(
    source: ReportSource, selection: Selection = Selection(), trend_of_all: bool = False
) -> DataFrame:
    """Return the ``dashboard`` plus the numbered sidebar panels ``min_date``, ``max_date`` and ``<filter>_option``."""
    jobs = [
        partial(dashboard, source, selection, trend_of_all),
        partial(filter_options, source),
    ]
    metrics, options = run_concurrently(source.facts.sparkSession, jobs)
    panel_expr = (
        "IF(filter_name LIKE '%date', filter_name, filter_name || '_option') AS panel"
    )
    return union_all(
        [
            metrics,
            options.selectExpr(
                panel_expr, "option_text AS label", "double(option_no) AS figure"
            ),
        ]
    )


def build_usd_cube(source: ReportSource) -> DataFrame:
    """Aggregate USD prices and discounts over every grouping set of month, category and country.

    ``group_level`` is a bitmask of the rolled-up columns: 4 for month, 2 for category and 1 for country.
    The cube expands its input eightfold, so facts are pre-aggregated per product first.
    """
    group_columns = ["month_start", "category_name", "country"]
    usd_price = convert_to_usd("actual_price")
    return (
        source.narrowed(group_columns)
        .with_fact_columns(month_start=F.trunc("full_date", "month"))
        .totals(
            *group_columns,
            "product_id",
            usd_total=("sum", usd_price),
            usd_count=("sum", usd_price.isNotNull().cast("int")),
        )
        .cube(*group_columns)
        .agg(
            F.grouping_id().cast("int").alias("group_level"),
            *build_rollup_aggregates(),
            F.count_distinct("product_id").alias("product_count"),
            F.expr("try_divide(sum(usd_total), sum(usd_count)) AS avg_usd_price"),
        )
        .select(
            "group_level",
            *group_columns,
            "row_count",
            "product_count",
            "avg_usd_price",
            mean("discount_percentage"),
        )
    )
