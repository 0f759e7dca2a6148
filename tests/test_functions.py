from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricevault.functions import money, text, times
from pricevault.plans.catalog.normalize import parse_lines
from pricevault.schemas import CATALOG_LINES, TEXT, TIME, Table
from tests.support import create_df


def evaluate(spark, column, inputs, data_type=TEXT, name="raw"):
    df = create_df(
        spark, Table("inputs", {name: data_type}), [(value,) for value in inputs]
    )
    return dict(df.select(F.col(name).alias("given"), column).collect())


def parsed(spark, field, inputs):
    inputs = list(inputs)
    lines_df = create_df(
        spark,
        CATALOG_LINES,
        [{"line_no": line_no, field: raw} for line_no, raw in enumerate(inputs)],
    )
    return {
        inputs[line_no]: value
        for line_no, value in parse_lines(lines_df).select("line_no", field).collect()
    }


@pytest.mark.parametrize(
    "field, cases",
    [
        (
            "actual_price",
            {
                "₹1,099": "1099",
                "₹ 1,49,900": "149900",
                "\xa0.5\t": "0.5",
                "1.005": "1.01",
                "-1.005": "-1.01",
            },
        ),
        ("discount_percentage", {"64%": "64", " 12 % ": "12", "33.335": "33.34"}),
        ("rating", {" 4.2 ": "4.2", "9.994": "9.99"}),
        ("rating_count", {"24,269": "24269", "007": "7", "2147483647": "2147483647"}),
    ],
)
def test_numeric_fields_parse_to_exact_values(spark, field, cases):
    assert parsed(spark, field, cases) == {
        raw: Decimal(value) for raw, value in cases.items()
    }


@pytest.mark.parametrize(
    "field, cases",
    [
        (
            "actual_price",
            [None, "", "₹", "$5", "1e3", "1.2.3", "1 0", "٣", "99999999.995"],
        ),
        ("discount_percentage", ["%", "1,0", "1000%"]),
        ("rating", ["nan", "12f", "4.2d", "4,5", "|", "12"]),
        ("rating_count", ["7.0", "-1", "2k", "2147483648"]),
    ],
)
def test_blank_malformed_and_overflowing_numbers_parse_to_null(spark, field, cases):
    assert parsed(spark, field, cases) == dict.fromkeys(cases)


def test_text_is_truncated_by_code_points_without_trimming(spark):
    cases = {"": None, None: None, " a ": " a ", "\U0001f600" * 11: "\U0001f600" * 10}
    assert (
        evaluate(spark, text.clean_text_field("currency"), cases, name="currency")
        == cases
    )


def test_top_category(spark):
    cases = {
        "A|B": "A",
        " A\xa0|B": "A",
        "A": "A",
        "|B": None,
        "": None,
        None: None,
        "x" * 300: "x" * 255,
    }
    assert evaluate(spark, text.top_category("raw"), cases) == cases


def test_category_levels_stop_at_first_blank(spark):
    cases = {"A| B |C": ["A", "B", "C"], "A| |C": ["A"], "|B": [], None: None}
    assert evaluate(spark, text.category_levels("raw"), cases) == cases


def test_week_starts_on_sunday(spark):
    cases = {date(2025, 3, 30): 0, date(2025, 4, 5): 6}
    assert (
        evaluate(spark, times.calendar_parts("raw")["day_of_week"], cases, "date")
        == cases
    )


def test_timestamps_in_dst_gap_are_preserved(spark):
    dst_gap_time = datetime(2025, 3, 30, 1, 30, 0, 7)
    assert evaluate(spark, times.hour_start("raw"), [dst_gap_time], TIME) == {
        dst_gap_time: datetime(2025, 3, 30, 1)
    }
    assert (
        spark.sql(f"SELECT {times.time_sql(dst_gap_time)}").first()[0] == dst_gap_time
    )


@pytest.mark.parametrize(
    "total, count, places, shown",
    [
        ("2.01", 2, 2, "1.01"),
        ("-2.01", 2, 2, "-1.01"),
        ("2469", 2, 2, "1234.50"),
        ("4999999.99", 10**9, 2, "0.00"),
        ("0.87", 1, 4, "0.8700"),
        ("0", 0, 1, None),
    ],
)
def test_format_mean_rounds_half_up(spark, total, count, places, shown):
    totals_df = spark.sql(
        f"SELECT CAST({total} AS decimal(38,8)) AS total, {count}L AS n"
    )
    assert totals_df.select(money.format_mean("total", "n", places)).first()[0] == shown
