"""Price indexes that control for changes in the product mix."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.operators.components import connected_components
from pricevault.plans.prices.summaries import log_prices
from pricevault.sources.scratch import materialize

_TOLERANCE = 1e-12


def compute_chained_category_index(facts: DataFrame) -> DataFrame:
    """Compute a chained index per category; each link is the geometric mean of matched products' price ratios.

    Log price changes are first aggregated per pair of dates. The pair that starts on the category's
    previous date is then selected from this aggregate, whose size is bounded by the number of date
    pairs per category, so the prices are scanned only once.
    """
    product_window = "OVER (PARTITION BY category_id, product_id ORDER BY full_date)"
    category_window = "OVER (PARTITION BY category_id ORDER BY full_date)"
    log_price_changes = (
        log_prices(facts.filter("category_id IS NOT NULL"), "category_id")
        .selectExpr(
            "category_id",
            "full_date",
            f"lag(full_date) {product_window} AS since",
            f"log_price - lag(log_price) {product_window} AS step",
        )
        .groupBy("category_id", "full_date", "since")
        .agg(F.count("step").alias("products"), F.avg("step").alias("step"))
    )
    return (
        log_price_changes.groupBy("category_id", "full_date")
        .agg(F.expr("max(struct(since, products, step)) AS nearest"))
        .selectExpr(
            "*",
            f"IF(nearest.since = lag(full_date) {category_window}, nearest, NULL) AS link",
        )
        .selectExpr(
            "category_id",
            "full_date",
            "coalesce(link.products, 0) AS matched_products",
            "exp(coalesce(link.step, 0)) AS link_ratio",
            f"100 * exp(sum(coalesce(link.step, 0)) {category_window}) AS price_index",
        )
    )


def compute_fixed_effects_index(facts: DataFrame) -> DataFrame:
    """Fit log price = product effect + date effect by least squares and return the index (first date = 100).

    Subtracting each product's mean removes the product effects and leaves one equation per date.
    The system is solved with matrix-free conjugate gradient: each iteration sends one value per
    date to the executors and aggregates one sum per date. The index is null for dates that are not
    connected to the first date through shared products.
    """
    # Each product has one row per date here, so the number of dates bounds its window partition and collected list.
    demeaned_prices = log_prices(facts).selectExpr(
        "product_id",
        "unix_date(full_date) AS day",
        "log_price - avg(log_price) OVER (PARTITION BY product_id) AS excess",
    )
    observations = F.expr("sort_array(collect_list(struct(day, excess))) AS seen")
    product_series = materialize(
        demeaned_prices.groupBy("product_id").agg(observations).select("seen")
    )
    daily_totals = (
        product_series.selectExpr("inline(seen)")
        .groupBy("day")
        .agg(F.count("*").alias("products"), F.sum("excess").alias("excess"))
        .toArrow()
        .sort_by("day")
    )
    days, counts, demeaned_sums = (
        daily_totals[name].to_numpy() for name in ("day", "products", "excess")
    )

    date_patterns = materialize(
        product_series.groupBy(F.expr("seen.day AS days")).count()
    )
    is_connected = _find_dates_connected_to_first(date_patterns, days)
    is_estimated = is_connected & (np.arange(len(days)) > 0)
    effects = _solve_conjugate_gradient(
        lambda x: is_estimated * _sum_demeaned_effects(date_patterns, days, x),
        is_estimated * demeaned_sums,
        counts,
    )
    index = pa.table(
        {
            "full_date": pa.array(days, pa.int32()).cast(pa.date32()),
            "product_count": pa.array(counts, pa.int64()),
            "price_index": pa.array(
                100 * np.exp(effects), pa.float64(), mask=~is_connected
            ),
        }
    )
    return facts.sparkSession.createDataFrame(index)


def _find_dates_connected_to_first(
    date_patterns: DataFrame, days: np.ndarray
) -> np.ndarray:
    edges = date_patterns.selectExpr("days[0] AS a", "explode(days) AS b").distinct()
    component_by_day = dict(connected_components(edges).collect())
    labels = np.array(
        [component_by_day.get(day, day) for day in days.tolist()], np.int64
    )
    return labels == labels[:1]


def _sum_demeaned_effects(
    date_patterns: DataFrame, days: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """Demean the given date effects within each product and sum the results per date."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(days))
        for batch in batches:
            lengths = batch["days"].value_lengths().to_numpy()
            row_indices = np.repeat(np.arange(len(lengths)), lengths)
            day_indices = np.searchsorted(days, batch["days"].flatten().to_numpy())
            demeaned = (
                effects[day_indices]
                - (np.bincount(row_indices, effects[day_indices]) / lengths)[
                    row_indices
                ]
            )
            totals += np.bincount(
                day_indices,
                demeaned * batch["count"].to_numpy()[row_indices],
                len(days),
            )
        yield pa.record_batch({"place": np.arange(len(days)), "excess": totals})

    daily_totals = (
        date_patterns.mapInArrow(sum_partition, "place bigint, excess double")
        .groupBy("place")
        .sum("excess")
    )
    return daily_totals.toArrow().sort_by("place")[1].to_numpy()


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` with preconditioned conjugate gradient, iterating until convergence.

    The operator must be positive definite. ``diagonal`` approximates its diagonal and is used as
    a Jacobi preconditioner.
    """
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > _TOLERANCE**2 * initial_error:
        matvec_direction = matvec(direction)
        step_size = error / (direction @ matvec_direction)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_direction
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution
