"""Load a single SCD Type 2 history table for one run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.functions.times import IS_OPEN
from pricevault.operators.keys import number_rows, number_stored_rows, unique_key
from pricevault.operators.sizing import avoid_broadcast_unless_tiny
from pricevault.operators.skew import HotKeys
from pricevault.operators.versions import (
    CLOSED,
    OPENED,
    SKIPPED,
    LoadRun,
    build_initial_versions,
    merge_versions,
)
from pricevault.plans.rates.quotes import (
    get_latest_quotes,
    get_usd_quotes,
    join_all_quotes,
    join_quotes,
)
from pricevault.plans.warehouse.backlog import BACKLOG, Backlog
from pricevault.plans.warehouse.entities import PRODUCT, RATE, Entity
from pricevault.plans.warehouse.state import LoadedTable
from pricevault.schemas import PRODUCTS, Table
from pricevault.sources.store import TableStore
from pricevault.sources.tables import Extract

# Compact a table when the folders read per run or the ratio of closed to open versions exceeds its limit.
_MAX_FOLDERS = 60
_MAX_CLOSED_PER_OPEN = 3


@dataclass(frozen=True)
class LoadOptions:
    """Options that control how history is maintained.

    ``gap_free_keys``: assign consecutive surrogate keys, at the cost of a second pass over the new versions.
    By default, keys are assigned during the write and have gaps. New keys always exceed all existing ones.

    ``every_quote``: on a full load, create a rate version for each product and every staged USD
    quote of its currency, rather than only the latest quote.

    ``close_superseded_rates``: on a merge, close the rates of superseded product versions.
    Otherwise they accumulate among the open versions that every run reads.
    """

    gap_free_keys: bool = False
    every_quote: bool = True
    close_superseded_rates: bool = False


def source_rows(entity: Entity, extract: Extract) -> DataFrame:
    """Return an entity's source rows. For rates, return each quoted product with its latest quote."""
    source_df = extract.tables[entity.source]
    if entity is not RATE:
        return entity.source.conform(source_df)
    products_df = extract.tables[PRODUCTS].select("product_id", "currency")
    return join_quotes(
        products_df, get_latest_quotes(get_usd_quotes(source_df, extract.load_time))
    )


def with_parent_keys(
    source_df: DataFrame, parents: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Look up the surrogate key of each parent's current version, handling skewed join keys."""
    df = source_df
    for parent, current_df in parents.items():
        join_key = f"{parent.noun}_id"
        keys_df = avoid_broadcast_unless_tiny(
            current_df.selectExpr(join_key, f"{parent.history.key} AS {parent.noun}_sk")
        )
        df = HotKeys.before_join(source_df, keys_df, join_key).join(
            df, keys_df, join_key, source_df.columns[0], "left"
        )
    return with_missing_parent(df, list(parents))


def with_missing_parent(df: DataFrame, parents: Sequence[Entity]) -> DataFrame:
    """Add ``missing_parent`` and ``parent_id`` for the first parent whose surrogate key is null."""
    missing_parent_sql = parent_id_sql = "CAST(NULL AS string)"
    for parent in reversed(parents):
        missing_parent_sql = (
            f"IF({parent.noun}_sk IS NULL, '{parent.noun}', {missing_parent_sql})"
        )
        parent_id_sql = (
            f"IF({parent.noun}_sk IS NULL, string({parent.noun}_id), {parent_id_sql})"
        )
    return df.selectExpr(
        "*", f"{missing_parent_sql} AS missing_parent", f"{parent_id_sql} AS parent_id"
    )


def load_table(
    store: TableStore,
    entity: Entity,
    source_df: DataFrame,
    run: LoadRun,
    previous: LoadedTable,
    parents: Mapping[Entity, LoadedTable],
    options: LoadOptions,
) -> LoadedTable:
    """Merge the source into a table's open versions, writing only the changes.

    Parent lookups and change detection exclude large text columns. These are joined back from the source
    for new versions, so text is shuffled at most once and stored text is never read. An initial load
    with at most one parent achieves this in a single pass.
    """
    keyed_df = with_parent_keys(
        entity.with_digest(source_df),
        {
            parent: loaded.open_versions(store, parent)
            for parent, loaded in parents.items()
        },
    )
    tracking = entity.narrow_tracking
    changes_table = entity.merged
    deferred_cols = entity.texts
    if not previous.current and len(parents) <= 1:
        tracking = replace(tracking, values=[*tracking.values, *entity.texts])
        deferred_cols = []
        changes_table = Table(
            changes_table.name, {**entity.current.columns, **changes_table.columns}
        )
    if previous.current:
        current_df = previous.open_versions(store, entity)
        changes_df = merge_versions(
            current_df, keyed_df, tracking, run, options.close_superseded_rates
        )
    else:
        changes_df = build_initial_versions(keyed_df, tracking, run)

    sk_col = entity.history.key
    is_opened = f"part = '{OPENED}'"
    if not options.gap_free_keys:
        changes_df = changes_df.withColumn(
            sk_col, F.coalesce(sk_col, unique_key(previous.last_key))
        )
    count_exprs = {
        "opened": f"count_if({is_opened})",
        "closed": f"count_if(part = '{CLOSED}')",
    }
    written = store.write(
        changes_table,
        changes_df,
        split_by="outcome",
        top=f"max(IF({is_opened}, {sk_col}, NULL))",
        **count_exprs,
    )
    opened_folders = written.part(OPENED)
    opened_count = written.measured["opened"]
    if opened_folders and (deferred_cols or options.gap_free_keys):
        versions_df = store.read(changes_table, opened_folders)
        if options.gap_free_keys:
            versions_df = number_stored_rows(
                versions_df.drop(sk_col), sk_col, previous.last_key
            )
        if deferred_cols:
            versions_df = source_df.select(tracking.key, *deferred_cols).join(
                versions_df, tracking.key
            )
        opened_folders = store.write(entity.current, versions_df).folders

    loaded = LoadedTable(
        last_key=written.measured["top"] or previous.last_key + opened_count,
        current=previous.current + opened_folders,
        closings=previous.closings + written.part(CLOSED),
        stored_rows=previous.stored_rows + opened_count,
        closed_rows=previous.closed_rows + written.measured["closed"],
        backlog=previous.backlog,
        skipped=written.part(SKIPPED),
    )
    if previous.backlog and previous.backlog.written and written.part(CLOSED):
        loaded = _promote_from_backlog(
            store, loaded, store.read(entity.history, written.part(CLOSED))
        )
    too_many_folders = len(loaded.current) + len(loaded.closings) > _MAX_FOLDERS
    too_many_closed = loaded.closed_rows > _MAX_CLOSED_PER_OPEN * (
        loaded.stored_rows - loaded.closed_rows
    )
    return (
        compact_table(store, entity, loaded)
        if too_many_folders or too_many_closed
        else loaded
    )


def _promote_from_backlog(
    store: TableStore, rates: LoadedTable, closed_df: DataFrame
) -> LoadedTable:
    promoted = rates.backlog.promote(store, closed_df, rates.open_versions(store, RATE))
    if not promoted.measured["count"]:
        return rates
    return replace(
        rates,
        current=rates.current + promoted.folders,
        stored_rows=rates.stored_rows + promoted.measured["count"],
        backlog=replace(
            rates.backlog, promoted=rates.backlog.promoted + promoted.folders
        ),
    )


def rewrite_table(
    store: TableStore,
    entity: Entity,
    versions_df: DataFrame,
    current_predicate: str = IS_OPEN,
) -> tuple[LoadedTable, int | None]:
    """Write complete versions with no separate closing records. Return the table and its maximum run ID."""
    written = store.write(
        entity.current,
        entity.with_digest(versions_df),
        split_by=f"IF({current_predicate}, 'current', 'past')",
        top=f"coalesce(max({entity.history.key}), 0)",
        count="count_if(part = 'current')",
        last_run_id="max(greatest(insert_id, update_id))",
    )
    metrics = written.measured
    loaded = LoadedTable(
        metrics["top"],
        written.part("current"),
        stored_rows=metrics["count"],
        past=written.part("past"),
    )
    return loaded, metrics["last_run_id"]


def compact_table(
    store: TableStore, entity: Entity, loaded: LoadedTable
) -> LoadedTable:
    """Move closed versions out of ``current`` and compact the open versions into one folder."""
    compacted, _ = rewrite_table(store, entity, loaded.recent_versions(store, entity))
    return replace(
        compacted,
        last_key=loaded.last_key,
        backlog=loaded.backlog,
        skipped=loaded.skipped,
    )


def add_backlog(
    store: TableStore,
    rates: LoadedTable,
    products: LoadedTable,
    staged_df: DataFrame,
    run: LoadRun,
    options: LoadOptions,
) -> LoadedTable:
    """Open a rate version for each product in a full load and each non-latest quote, including duplicates."""
    sk_col = BACKLOG.key
    quotes_df = get_usd_quotes(staged_df, run.load_time)
    products_df = products.open_versions(store, PRODUCT).withColumnRenamed(
        "products_sk", "product_sk"
    )
    older_rates_df = join_all_quotes(
        products_df, quotes_df.exceptAll(get_latest_quotes(quotes_df))
    )
    versions_df = build_initial_versions(
        with_missing_parent(older_rates_df, ()), RATE.tracking, run
    ).drop(sk_col)
    if options.gap_free_keys:
        versions_df = number_rows(versions_df, sk_col, after=rates.last_key)
    else:
        versions_df = versions_df.withColumn(sk_col, unique_key(rates.last_key))
    written = store.write(
        BACKLOG, versions_df, last_key=f"greatest(max({sk_col}), {rates.last_key})"
    )
    return replace(
        rates, last_key=written.measured["last_key"], backlog=Backlog(written.folders)
    )


def import_history_table(
    store: TableStore, entity: Entity, history_df: DataFrame
) -> tuple[LoadedTable, int | None]:
    """Import an external history table and return it with its maximum run ID.

    For each business key, only the open version with the highest surrogate key becomes current. All
    other versions, including those with a null business key, are stored unchanged in ``past``.
    """
    sk_col = entity.history.key
    business_key_cols = entity.tracking.line
    open_df = history_df.filter(IS_OPEN)
    latest_df = (
        open_df.dropna(subset=business_key_cols)
        .groupBy(*business_key_cols)
        .agg(F.max(sk_col).alias(sk_col))
    )
    flagged_df = open_df.join(
        avoid_broadcast_unless_tiny(latest_df.selectExpr(sk_col, "true AS is_current")),
        sk_col,
        "left",
    )
    versions_df = flagged_df.unionByName(
        history_df.filter(f"NOT {IS_OPEN}"), allowMissingColumns=True
    )
    return rewrite_table(store, entity, versions_df, "is_current")
