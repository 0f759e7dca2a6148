import json
import os
from datetime import UTC, datetime
from decimal import Decimal

import pyarrow.csv
import pyarrow.parquet
import pytest

from pricevault.cli import main, discover_queries
from pricevault.plans.star.runner import Home
from pricevault.plans.warehouse.state import Warehouse
from pricevault.schemas import CHANGE_REQUESTS, RAW_CATALOG_LINES, STAGED_RATES
from pricevault.sources.store import TableStore
from tests.support import create_arrow_table, assert_same_rows, collect_rows

# Synthetic exchange rate API response.
RATE_RESPONSE_BODY = json.dumps(
    {
        "result": "success",
        "base_code": "USD",
        "conversion_rates": {"USD": 1, "EUR": 0.5},
    }
)


def run(*args):
    return main([str(arg) for arg in args])


def test_end_to_end_from_raw_csv_through_change_batch_to_dashboard(
    spark, tmp_path, capsys
):
    home = tmp_path / "home"
    lines = [
        {
            "product_id": name,
            "product_name": name,
            "category": "Home|Light",
            "actual_price": price,
        }
        | {"user_id": "u", "user_name": "Sam", "review_id": f"on {name}"}
        for name, price in (("Lamp", "₹1,000"), ("Cord", "20"), ("Plug", "3"))
    ]
    pyarrow.csv.write_csv(
        create_arrow_table(RAW_CATALOG_LINES, lines).drop_columns("line_no"),
        tmp_path / "raw.csv",
    )
    (tmp_path / "answer.json").write_text(RATE_RESPONSE_BODY)
    os.utime(
        tmp_path / "answer.json", (0, datetime(2025, 3, 1, tzinfo=UTC).timestamp())
    )
    new_product = {
        "product_id": "Kite",
        "product_name": "Kite",
        "category_name": "Toys",
        "actual_price": 7,
    }
    requests = [
        {"request_id": 1, "change_kind": "delete_product", "product_id": "Plug"},
        {
            "request_id": 2,
            "change_kind": "set_currency",
            "product_id": "Cord",
            "currency": "EUR",
        },
        {
            "request_id": 3,
            "change_kind": "add_location",
            "product_id": "Kite",
            "country": "UK",
        },
        {
            "request_id": 4,
            "change_kind": "add_product",
            "currency": "USD",
            **new_product,
        },
        {"request_id": 5, "change_kind": "add_category", "category_name": "Toys"},
    ]
    pyarrow.parquet.write_table(
        create_arrow_table(CHANGE_REQUESTS, requests), tmp_path / "requests.parquet"
    )

    run("enrich", tmp_path / "raw.csv", tmp_path / "enriched")
    run("ingest", tmp_path / "enriched", "--home", home)
    run("stage-rates", tmp_path / "answer.json", "--home", home)
    run("full-load", "--load-time", "2025-03-03T01:00", "--home", home)
    run("rebuild-star", "--home", home)
    run("apply-changes", tmp_path / "requests.parquet", "--home", home)
    run("nightly", "--load-time", "2025-03-04T01:00", "--home", home)
    run("dashboard", "--view", "rows", "--output", tmp_path / "rows", "--home", home)

    second_run_df = (
        Warehouse.at(spark, Home(home).warehouse).run_summary().filter("run_id = 2")
    )
    assert {
        name: counts
        for name, *counts in collect_rows(
            second_run_df, "table_name", "opened_count", "closed_count"
        )
    } == {
        "categories": [1, 0],
        "users": [0, 0],
        "products": [2, 2],
        "reviews": [1, 2],
        "locations": [2, 2],
        "exchange_rates": [2, 1],
    }
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rows")).selectExpr(
            "day(full_date)", "product_name", "rate_to_base"
        ),
        [
            *((3, name, Decimal(1)) for name in ("Lamp", "Cord", "Plug")),
            (4, "Cord", Decimal("0.5")),
            (4, "Kite", Decimal(1)),
        ],
    )
    deleted_products_sql = "SELECT 'gone: ' || product_name FROM dim_product ANTI JOIN products USING (product_id)"
    run("sql", deleted_products_sql, "--home", home)
    assert "gone: Plug" in capsys.readouterr().out
    assert run("check", "--home", home) == 0
    assert "all rules hold" in capsys.readouterr().out


def test_scheduled_stream_processes_each_file_once(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for name in ("monday.json", "tuesday.json"):
        (tmp_path / "landing" / name).write_text(RATE_RESPONSE_BODY)
        run(
            "stream",
            "stage-rates",
            tmp_path / "landing",
            tmp_path / "staging",
            "--json",
        )
    assert (
        TableStore(spark, tmp_path / "staging").snapshot().read(STAGED_RATES).count()
        == 4
    )


def test_nightly_fails_on_uninitialized_home(spark, tmp_path):
    with pytest.raises(SystemExit, match="run ingest first"):
        run("nightly", "--home", tmp_path)


def test_named_query_writes_output(spark, empty_dir, tmp_path):
    run("query", "next_run_id", empty_dir, "--output", tmp_path / "result")
    assert collect_rows(spark.read.parquet(str(tmp_path / "result"))) == [(1, 1, 1, 1)]


def test_all_named_queries_have_docstrings():
    assert all(query.__doc__ for query in discover_queries().values())
