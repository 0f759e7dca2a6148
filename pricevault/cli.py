"""Run the jobs of the pricing warehouse from the command line."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from pricevault import plans, schemas
from pricevault.functions.times import utc_now
from pricevault.plans.catalog.enrich import write_enriched
from pricevault.plans.catalog.load import load_catalog
from pricevault.plans.catalog.normalize import QUARANTINE
from pricevault.plans.changes.batch import OUTCOMES, apply_changes
from pricevault.plans.quality.integrity import find_violations
from pricevault.plans.rates.staging import REJECTED_RESPONSES, stage_responses
from pricevault.plans.reports import panels
from pricevault.plans.reports.source import ReportSource, Selection
from pricevault.plans.star.load import STAR_TABLES, rebuild_star
from pricevault.plans.star.past import rebuild_historical_star
from pricevault.plans.star.runner import Home, run_nightly, migrate_legacy_tables
from pricevault.plans.warehouse.archive import archive_versions
from pricevault.plans.warehouse.entities import ENTITIES
from pricevault.plans.warehouse.load import full_load
from pricevault.plans.warehouse.state import Warehouse
from pricevault.plans.warehouse.table_load import LoadOptions
from pricevault.session import build_session
from pricevault.sources.catalog_csv import read_exported_csv
from pricevault.sources.inherited import read_legacy_tables
from pricevault.sources.rate_feed import read_response_files
from pricevault.sources.store import TableStore
from pricevault.sources.tables import Extract, build_extract, read_extracts
from pricevault.streaming import catalog, rates
from pricevault.streaming.landing import read_landing

# The streaming jobs that need nothing but a landing folder, with the table that lands there.
STREAMS = {
    "stage-rates": (schemas.RATE_RESPONSES, rates.stage_rates),
    "latest-rates": (schemas.RATE_RESPONSES, rates.keep_latest_rates),
    "hourly-bars": (schemas.RATE_RESPONSES, rates.keep_hourly_bars),
    "users": (schemas.CATALOG_LINES, catalog.grow_users),
    "price-alerts": (schemas.PRODUCT_EXTRACTS, catalog.alert_on_prices),
}
_MAX_DISPLAY_ROWS = 50


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the ``queries`` modules that take just a session and a data folder."""
    packages = [
        *(f"plans.{package.name}" for package in iter_modules(plans.__path__)),
        "streaming",
    ]
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(
            import_module(f"pricevault.{package}.queries"), inspect.isfunction
        )
        if function.__module__.endswith(".queries") and not name.startswith("_")
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _show_or_write(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=60)


def _read_current_extract(
    spark: SparkSession, home: Home, load_time: datetime | None
) -> Extract:
    operational = TableStore(spark, home.operational).snapshot()
    if not operational.version:
        raise SystemExit(f"{home.operational} holds no tables: run ingest first")
    staged = TableStore(spark, home.staging).snapshot().read(schemas.STAGED_RATES)
    return build_extract(operational, staged, load_time or utc_now())


def _open_warehouse(spark: SparkSession, home: Home) -> Warehouse:
    warehouse = Warehouse.at(spark, home.warehouse)
    if not warehouse.snapshot.version:
        raise SystemExit(
            f"{home.warehouse} holds no warehouse: run full-load or nightly first"
        )
    return warehouse


def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Add a currency, a country and a city to a raw catalog CSV."""
    write_enriched(
        read_exported_csv(spark, args.csv, schemas.RAW_CATALOG_LINES),
        args.output,
        args.seed,
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Replace the operational tables with a catalog CSV, and count what was quarantined."""
    loaded = load_catalog(read_exported_csv(spark, args.csv), args.home.operational)
    _show_or_write(loaded.read(QUARANTINE).groupBy("field_name", "reason").count())


def _stage_rates(spark: SparkSession, args: Namespace) -> None:
    """Append JSON answers of the rate service, one per file, to the staging table."""
    staged = stage_responses(
        read_response_files(spark, args.answers), args.home.staging
    )
    _show_or_write(staged.read(REJECTED_RESPONSES).groupBy("rejection").count())


def _apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Apply a Parquet table of change requests to the operational tables."""
    tables = _read_current_extract(spark, args.home, None).tables
    requests = spark.read.schema(schemas.CHANGE_REQUESTS.ddl).parquet(args.requests)
    outcomes = apply_changes(tables, requests, args.home.operational).read(OUTCOMES)
    _show_or_write(outcomes.groupBy("change_kind", "outcome").count())


def _full_load(spark: SparkSession, args: Namespace) -> None:
    """Replace all history with first versions of the operational tables."""
    extract = _read_current_extract(spark, args.home, args.load_time)
    options = LoadOptions(every_quote=not args.latest_quote_only)
    _show_or_write(
        full_load(spark, extract, args.home.warehouse, options).run_summary()
    )


def _rebuild_star(spark: SparkSession, args: Namespace) -> None:
    """Replace the star with the warehouse's open versions, or with those of all dates."""
    _open_warehouse(spark, args.home)
    if args.all_dates:
        rebuild_historical_star(args.home.tables(spark), args.home.star)
    else:
        rebuild_star(spark, args.home.warehouse, args.home.star)


def _take_over(spark: SparkSession, args: Namespace) -> None:
    """Start an installation from the histories and the star in a data folder."""
    tables = read_legacy_tables(
        spark, args.data, *(entity.history for entity in ENTITIES), *STAR_TABLES
    )
    migrate_legacy_tables(spark, tables, args.home)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move versions that ended by a cutoff to the archive, unless a remaining one points to them."""
    archive_versions(_open_warehouse(spark, args.home), args.cutoff)


def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Merge into the warehouse, then grow the star. A run that was stopped is resumed."""
    if args.extracts:
        extracts = read_extracts(
            spark, args.extracts, *(entity.source for entity in ENTITIES)
        )
    else:
        warehouse = Warehouse.at(spark, args.home.warehouse)
        load_time = (
            warehouse.runs[-1].load_time if warehouse.pending else args.load_time
        )
        extracts = [_read_current_extract(spark, args.home, load_time)]
    run_nightly(
        spark,
        extracts,
        args.home,
        LoadOptions(close_superseded_rates=args.close_superseded_rates),
    )


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the dashboard's figures, its underlying rows or its filter options."""
    source = ReportSource.from_star(TableStore(spark, args.home.star).snapshot())
    selection = Selection(
        args.first_date,
        args.last_date,
        args.category,
        args.product,
        args.country,
        args.city,
    )
    views = {
        "figures": lambda: panels.dashboard(source, selection).orderBy(
            "panel", "label", "full_date"
        ),
        "rows": lambda: panels.get_detail_rows(source, selection),
        "options": lambda: panels.filter_options(source),
    }
    _show_or_write(views[args.view](), args.output)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement, with every stored table as a view of its name."""
    for table, rows in args.home.tables(spark).items():
        rows.createOrReplaceTempView(table.name)
    _show_or_write(spark.sql(args.statement), args.output)


def _check(spark: SparkSession, args: Namespace) -> int:
    """Check the keys and required values of all stored tables. Exits with 1 if any is broken."""
    broken = find_violations(args.home.tables(spark)).collect()
    print(
        "\n".join("{}: {} {}: {} rows".format(*rule) for rule in sorted(broken))
        or "all rules hold"
    )
    return int(bool(broken))


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders that no stored table uses any more."""
    for store_dir in (
        args.home.operational,
        args.home.staging,
        args.home.warehouse,
        args.home.star,
    ):
        for folder in TableStore(spark, store_dir).snapshot().superseded_folders():
            print(folder)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the files in a landing folder that it hasn't seen yet."""
    table, job = STREAMS[args.job]
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    if args.json and table is not schemas.RATE_RESPONSES:
        raise SystemExit("only the rate jobs read JSON answers")
    if args.json:
        stream = read_response_files(spark, args.landing, streaming=True)
    else:
        stream = read_landing(spark, args.landing, table, args.batch_bytes)
    job(stream, args.store).trigger(**trigger).start().awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of input tables."""
    _show_or_write(discover_queries()[args.name](spark, args.data), args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pricevault", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, at_home: bool = True) -> Callable:
        name = run.__name__.strip("_").replace("_", "-")
        arguments = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        arguments.set_defaults(run=run)
        if at_home:
            arguments.add_argument(
                "--home",
                type=Home,
                required=True,
                help="the folder of the installation",
            )
        return arguments.add_argument

    add = command(_enrich, at_home=False)
    add("csv")
    add("output", help="a new folder for the enriched CSV files")
    add("--seed", type=int, default=0)
    command(_ingest)("csv")
    command(_stage_rates)("answers")
    command(_apply_changes)("requests")
    add = command(_full_load)
    add("--load-time", type=datetime.fromisoformat, help="in UTC; now by default")
    add(
        "--latest-quote-only",
        action="store_true",
        help="one rate version per product, not one per staged quote",
    )
    command(_rebuild_star)(
        "--all-dates", action="store_true", help="from closed versions too"
    )
    command(_take_over)("data")
    command(_archive)("cutoff", type=datetime.fromisoformat, help="in UTC")
    add = command(_nightly)
    add("--load-time", type=datetime.fromisoformat, help="in UTC; now by default")
    add(
        "--close-superseded-rates",
        action="store_true",
        help="close the rates of replaced product versions",
    )
    add(
        "--extracts",
        help="merge the extracts of this data folder instead of the operational tables",
    )
    add = command(_dashboard)
    add("--view", choices=("figures", "rows", "options"), default="figures")
    add("--first-date", type=date.fromisoformat)
    add("--last-date", type=date.fromisoformat)
    for label in ("category", "product", "country", "city"):
        add(
            f"--{label}", action="append", default=[], help="may be given several times"
        )
    add("--output", help="write all rows to this new Parquet folder")
    add = command(_sql)
    add("statement")
    add("--output", help="write all rows to this new Parquet folder")
    command(_check)
    command(_superseded)
    add = command(_stream, at_home=False)
    add("job", choices=STREAMS)
    add("landing")
    add("store")
    add(
        "--json",
        action="store_true",
        help="the files are answers of the rate service, not Parquet",
    )
    add(
        "--batch-bytes",
        type=int,
        help="take a backlog of Parquet files in batches of about this size",
    )
    add("--every", help="keep running with this interval, such as '1 minute'")
    add = command(_query, at_home=False)
    add(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    add("data")
    add("--output", help="write all rows to this new Parquet folder")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("pricevault").setLevel(logging.INFO)
    return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
