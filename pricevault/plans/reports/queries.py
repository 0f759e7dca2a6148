"""The dashboard's saved views over the ``pricing_facts`` table in a data directory."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricevault.plans.reports import panels
from pricevault.plans.reports.preview import sample_per_category
from pricevault.plans.reports.source import ReportSource, Selection
from pricevault.schemas import PRICING_FACTS
from pricevault.sources.tables import read_table

WINTER_FILTER = Selection(date(2025, 1, 1), date(2025, 3, 1))
WATCHED_PRODUCTS = ("Braided Cord", "Night Lamp", "Spare Filter")
WATCHED_CATEGORIES = ("Cables&Plugs", "Audio", "Garden&Patio", "Café&Tea")
WATCHED_COUNTRIES = ("Avenor", "Brelland", "Fjörnau")
WATCHED_CITIES = ("Dabriper", "Pezutaeø", "Lubrisk Bay")


def price_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dashboard panels for the watched products in the winter date range."""
    return panels.dashboard(
        ReportSource.from_tables(spark, data_dir),
        replace(WINTER_FILTER, products=WATCHED_PRODUCTS),
    )


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts with dimension labels for the watched categories and countries in the winter date range."""
    selection = replace(
        WINTER_FILTER, categories=WATCHED_CATEGORIES, countries=WATCHED_COUNTRIES
    )
    return panels.get_detail_rows(ReportSource.from_tables(spark, data_dir), selection)


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPI cards for all report rows, the watched cities and the year 2020."""
    selections = {
        "all": Selection(),
        "cities": Selection(cities=WATCHED_CITIES),
        "old": Selection(date(2020, 1, 1), date(2020, 12, 31)),
    }
    return panels.build_kpi_cards(ReportSource.from_tables(spark, data_dir), selections)


def report_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean list price per category, ranked in descending order."""
    return panels.compute_mean_price_by(
        ReportSource.from_tables(spark, data_dir), "category_name"
    )


def report_price_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean list price per country, ranked in descending order."""
    return panels.compute_mean_price_by(
        ReportSource.from_tables(spark, data_dir), "country"
    )


def report_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean list price, with one column per watched product."""
    trend = panels.compute_price_trend(
        ReportSource.from_tables(spark, data_dir), Selection(products=WATCHED_PRODUCTS)
    )
    return trend.toDF(*[name.lower().replace(" ", "_") for name in trend.columns])


def report_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date bounds and sorted filter values for the sidebar."""
    return panels.filter_options(ReportSource.from_tables(spark, data_dir))


def usd_price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return USD prices and discounts by month, category and country, with all subtotals."""
    return panels.build_usd_cube(ReportSource.from_tables(spark, data_dir))


def sampled_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 200 facts per category."""
    return sample_per_category(read_table(spark, data_dir, PRICING_FACTS)).select(
        "category_id",
        "sample_no",
        "group_rows",
        "pricing_sk",
        "full_date",
        "product_id",
        "location_id",
        "actual_price",
        "currency",
    )
