"""Star schema loads over a data directory's extracts. Each builds its own warehouse and star in scratch space."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.functions.times import utc_now
from pricevault.operators.rows import union_all
from pricevault.operators.skew import HotKeys
from pricevault.plans.catalog.queries import landed_catalog
from pricevault.plans.reports.measures import (
    MEASURE_SCALES,
    build_rollup_aggregates,
    mean,
    build_total_aggregates,
)
from pricevault.plans.reports.panels import build_dashboard_page
from pricevault.plans.reports.source import ReportSource
from pricevault.plans.star import facts, load
from pricevault.plans.star.dimensions import DIMENSIONS, DIMENSION_SOURCES
from pricevault.plans.star.past import (
    HISTORICAL_FACTS,
    get_loaded_grain,
    rebuild_historical_star,
)
from pricevault.plans.star.runner import (
    Home,
    load_in_full,
    run_life_cycle,
    run_nightly,
    run_initial_load,
    migrate_legacy_tables,
)
from pricevault.plans.warehouse.entities import (
    CATEGORY,
    ENTITIES,
    LOCATION,
    PRODUCT,
    RATE,
)
from pricevault.plans.warehouse.load import merge_run_by_run
from pricevault.plans.warehouse.queries import build_merged_warehouse
from pricevault.plans.warehouse.state import Warehouse
from pricevault.schemas import (
    CATEGORIES,
    CHANGE_REQUESTS,
    DIM_CATEGORY,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_PRICING,
    LOCATIONS,
    MEASURE_COLUMNS,
    PRICING_FACTS,
    PRODUCTS,
    STAGED_RATES,
    STAR_FACTS,
    Table,
)
from pricevault.session import run_concurrently
from pricevault.sources.inherited import read_legacy_tables
from pricevault.sources.scratch import new_scratch_path
from pricevault.sources.store import Snapshot, TableStore
from pricevault.sources.tables import (
    read_current,
    read_extracts,
    read_first_extract,
    read_present_extract,
    read_table,
)

_FACT_OUTPUT_COLUMNS = [*facts.NATURAL_GRAIN, "category_id", *MEASURE_COLUMNS]
_KPI_NAMES = [
    "total_rows",
    "country_count",
    *(f"avg_{name}" for name in MEASURE_SCALES),
]
_COMPARED_PANELS = [*_KPI_NAMES, "by_category", "by_country", "trend", "city_option"]


def _join_dimensions(df: DataFrame, star: Snapshot, *dimensions: Table) -> DataFrame:
    """Join dimensions on their surrogate keys. Only the product join has both hot keys and a large dimension."""
    joined = df
    for dimension in dimensions:
        members = star.read(dimension).drop("run_id")
        hot_keys = (
            HotKeys.before_join(df, members, dimension.key)
            if dimension is DIM_PRODUCT
            else HotKeys()
        )
        joined = hot_keys.join(joined, members, dimension.key, df.columns[0])
    return joined


def _read_dimension_members(star: Snapshot) -> DataFrame:
    label_columns = {
        DIM_CATEGORY: ["category_name AS member_name"],
        DIM_PRODUCT: ["product_name AS member_name"],
        DIM_LOCATION: ["country", "city"],
    }
    members = union_all(
        star.read(dimension).selectExpr(
            f"'{entity.noun}' AS dimension_name",
            f"{dimension.key} AS member_sk",
            f"string({entity.tracking.key}) AS natural_key",
            *label_columns[dimension],
            "run_id",
        )
        for dimension, entity in DIMENSION_SOURCES.items()
    )
    return members.selectExpr("* EXCEPT (run_id)", "run_id")


def star_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema after the last run and return its facts joined to its dimensions."""
    warehouse = build_merged_warehouse(
        spark, data_dir, CATEGORY, PRODUCT, LOCATION, RATE
    )
    star = load.rebuild_star(
        spark, warehouse.store.root.path, new_scratch_path(spark, "star")
    )
    labels = [
        "product_id",
        "product_name",
        "category_id",
        "category_name",
        "location_id",
        "country",
        "city",
    ]
    return _join_dimensions(star.read(FACT_PRICING), star, *DIMENSIONS).select(
        "pricing_sk", "full_date", *labels, *MEASURE_COLUMNS
    )


def star_full_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category, product and location dimensions from the versions open after the last run."""
    warehouse = build_merged_warehouse(spark, data_dir, CATEGORY, PRODUCT, LOCATION)
    return _read_dimension_members(
        load.load_dimensions_incrementally(
            warehouse, new_scratch_path(spark, "star"), DIMENSION_SOURCES
        )
    ).drop("run_id")


def star_incremental_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category, product and location dimensions, loaded incrementally after each run."""
    home = Home(new_scratch_path(spark, "home"))
    extracts = read_extracts(spark, data_dir, CATEGORIES, PRODUCTS, LOCATIONS)
    for warehouse in merge_run_by_run(spark, extracts, home.warehouse):
        load.load_dimensions_incrementally(warehouse, home.star, DIMENSION_SOURCES)
    return _read_dimension_members(TableStore(spark, home.star).snapshot())


def star_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, seeded from the existing facts and extended with each run's rate dates."""
    home = Home(new_scratch_path(spark, "home"))
    star = load.add_calendar_dates(
        read_table(spark, data_dir, PRICING_FACTS), home.star
    )
    extracts = read_extracts(spark, data_dir, CATEGORIES, PRODUCTS, STAGED_RATES)
    for warehouse in merge_run_by_run(spark, extracts, home.warehouse):
        star = load.load_dimensions_incrementally(warehouse, home.star, [DIM_DATE])
    return star.read(DIM_DATE).drop("run_id")


def star_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema incrementally after each run and return the newly appended facts."""
    star = run_nightly(
        spark,
        read_extracts(spark, data_dir, CATEGORIES, PRODUCTS, LOCATIONS, STAGED_RATES),
        Home(new_scratch_path(spark, "home")),
        earlier_facts=read_table(spark, data_dir, PRICING_FACTS),
    )
    return _join_dimensions(star.read(FACT_PRICING), star, *DIMENSIONS).select(
        *_FACT_OUTPUT_COLUMNS, "run_id"
    )


def star_after_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts after a full load of the first extract and a nightly run for each later one.

    Older quotes stay open after a full load, so a location added later gets one fact for each.
    """
    extracts = read_extracts(
        spark, data_dir, CATEGORIES, PRODUCTS, LOCATIONS, STAGED_RATES
    )
    home = Home(new_scratch_path(spark, "home"))
    if extracts:
        load_in_full(extracts[0], home)
    star = run_nightly(spark, extracts[1:], home)
    return _join_dimensions(star.read(FACT_PRICING), star, *DIMENSIONS).select(
        *_FACT_OUTPUT_COLUMNS, "run_id"
    )


def change_batch_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard metrics after a full load, and again after the change batch and a nightly run."""
    extract = read_present_extract(spark, data_dir)
    requests = read_table(spark, data_dir, CHANGE_REQUESTS)
    snapshots = run_life_cycle(
        extract,
        requests,
        Home(new_scratch_path(spark, "home")),
        extract.load_time + timedelta(1),
    )

    def build_page(star: Snapshot) -> DataFrame:
        panels = build_dashboard_page(ReportSource.from_star(star), trend_of_all=True)
        compared_panels = panels.filter(F.col("panel").isin(_COMPARED_PANELS))
        return compared_panels.selectExpr(f"{star.state['run_id']}L AS run_id", "*")

    return union_all(
        run_concurrently(spark, [partial(build_page, star) for star in snapshots])
    )


def take_over_stored_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy history and star tables, load all extracts, and count the added and closed rows."""
    home = Home(new_scratch_path(spark, "home"))
    histories = [entity.history for entity in ENTITIES]
    migrate_legacy_tables(
        spark, read_legacy_tables(spark, data_dir, *histories, *load.STAR_TABLES), home
    )
    last_legacy_run_id = Warehouse.at(spark, home.warehouse).last_run_id
    star = run_nightly(
        spark,
        read_extracts(spark, data_dir, *(entity.source for entity in ENTITIES)),
        home,
    )
    warehouse = Warehouse.at(spark, home.warehouse)

    def select_changes(
        df: DataFrame, table: Table, key: str, *change_exprs: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            f"string({key}) AS natural_key",
            *change_exprs,
        )

    unpivot_expr = (
        "stack(2, insert_id, 1, 0, update_id, 0, 1) AS (run_id, added, closed)"
    )
    per_product = (
        star.read(FACT_PRICING)
        .filter("run_id IS NOT NULL")
        .groupBy("run_id", "product_sk")
        .count()
    )
    changes = [
        *(
            select_changes(
                warehouse.history(entity),
                entity.history,
                entity.tracking.key,
                unpivot_expr,
            )
            for entity in ENTITIES
        ),
        *(
            select_changes(
                star.read(table), table, table.names[1], "run_id", "1 AS added"
            )
            for table in DIMENSIONS
        ),
        select_changes(
            _join_dimensions(per_product, star, DIM_PRODUCT),
            STAR_FACTS,
            "product_id",
            "run_id",
            "count AS added",
        ),
    ]
    grouped = (
        union_all(changes)
        .filter(f"run_id > {last_legacy_run_id}")
        .groupBy("run_id", "table_name", "natural_key")
    )
    return grouped.agg(
        F.sum("added").alias("added_rows"),
        F.expr("coalesce(sum(closed), 0) AS closed_rows"),
    )


def rebuild_star_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from the full history and flag the facts that also exist in the legacy star."""
    histories = (entity.history for entity in (CATEGORY, PRODUCT, LOCATION, RATE))
    star = rebuild_historical_star(
        read_legacy_tables(spark, data_dir, *histories), new_scratch_path(spark, "star")
    )
    legacy_keys = get_loaded_grain(
        read_legacy_tables(spark, data_dir, *load.STAR_TABLES)
    ).withColumn("stored", F.lit(True))
    joined = _join_dimensions(star.read(HISTORICAL_FACTS), star, *DIMENSIONS).join(
        legacy_keys, facts.NATURAL_GRAIN, "left"
    )
    return joined.selectExpr(
        *_FACT_OUTPUT_COLUMNS, "held_from", "stored IS NOT NULL AS in_stored_star"
    )


def nightly_run_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interruption and a rerun of the nightly load, then summarize the stored star schema.

    The second run is interrupted after its products are merged and then restarted, and the last
    run is repeated after it has finished. Neither should affect the result.
    """
    extracts = read_extracts(spark, data_dir, *(entity.source for entity in ENTITIES))
    home = Home(new_scratch_path(spark, "home"))
    run_load = partial(
        run_nightly,
        spark,
        home=home,
        earlier_facts=read_table(spark, data_dir, PRICING_FACTS),
    )
    if len(extracts) > 1:
        run_load(extracts[:2], stop_after=PRODUCT)
    run_load(extracts)
    star = run_load(extracts[-1:])

    grouped = star.read(FACT_PRICING).groupBy("run_id", "date_sk", "category_sk")
    totals = grouped.agg(
        *build_total_aggregates(), F.count_distinct("product_sk").alias("product_count")
    )
    return _join_dimensions(totals, star, DIM_DATE, DIM_CATEGORY).select(
        "run_id",
        "full_date",
        "category_id",
        "category_name",
        F.col("row_count").alias("fact_count"),
        "product_count",
        mean("actual_price"),
        mean("rate_to_base"),
    )


def catalog_file_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load from the catalog file to the star schema, then report prices by category."""
    staged_rates = read_table(spark, data_dir, STAGED_RATES)
    load_time = staged_rates.agg(F.max("fetched_at")).first()[0] or utc_now()
    star = run_initial_load(
        landed_catalog(spark, data_dir),
        staged_rates,
        Home(new_scratch_path(spark, "home")),
        load_time,
    )

    per_location = (
        star.read(FACT_PRICING)
        .groupBy("category_sk", "product_sk", "location_sk")
        .agg(*build_total_aggregates())
    )
    return (
        _join_dimensions(per_location, star, DIM_CATEGORY, DIM_LOCATION)
        .groupBy("category_name")
        .agg(
            *build_rollup_aggregates(),
            F.count_distinct("product_sk").alias("product_count"),
            F.count_distinct("country").alias("country_count"),
        )
        .select(
            "category_name",
            F.col("row_count").alias("fact_count"),
            "product_count",
            "country_count",
            mean("actual_price"),
            mean("discount_percentage"),
            mean("rate_to_base"),
        )
    )


def append_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the missing facts for the first extract's partially loaded date."""
    extract = read_first_extract(
        spark, data_dir, CATEGORIES, PRODUCTS, LOCATIONS, STAGED_RATES
    )
    loaded_facts = read_table(spark, data_dir, PRICING_FACTS)
    return load.append_missing_facts(
        extract, loaded_facts, new_scratch_path(spark, "facts")
    ).read(PRICING_FACTS)


def star_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current products that would produce no facts because a category, rate or location is missing."""
    current_tables = read_current(
        spark, data_dir, PRODUCTS, CATEGORIES, LOCATIONS
    ).values()
    return facts.find_coverage_gaps(
        *current_tables, read_table(spark, data_dir, STAGED_RATES)
    )
