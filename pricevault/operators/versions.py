"""SCD Type 2 merge: determine which versions a load run opens or closes and which source rows it skips."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from pricevault.functions.times import OPEN_END, time_sql

CLOSED = "closed"
OPENED = "opened"
SKIPPED = "skipped"

_STORED = "stored"


@dataclass(frozen=True)
class LoadRun:
    """A single warehouse load. Its ID and timestamp are recorded on every version it opens or closes."""

    run_id: int
    load_time: datetime


@dataclass(frozen=True)
class ScdSpec:
    """The keys and tracked columns of an SCD Type 2 history table.

    ``key`` is the natural key, and a change in any of ``values`` opens a new version. With a
    ``scope`` column, a key has one version history per scope value: a source row is compared only
    within its own scope, and versions in other scopes stay open as long as the key is in the source.
    If a history has several open versions, a run considers only the one with the greatest values.
    """

    surrogate_key: str
    key: str
    values: Sequence[str]
    source_id: int
    scope: str | None = None

    @property
    def line(self) -> list[str]:
        return [self.key, self.scope] if self.scope else [self.key]


def build_initial_versions(
    source_df: DataFrame, spec: ScdSpec, run: LoadRun
) -> DataFrame:
    """Return the result of merging into an empty history table, which requires no shuffle.

    ``source_df`` must have the tracked columns plus ``missing_parent`` and ``parent_id``, which are
    null unless the row lacks an open parent version. Opened versions have no surrogate key yet.
    """
    return source_df.selectExpr(
        f"CAST(NULL AS bigint) AS {spec.surrogate_key}",
        *spec.line,
        *spec.values,
        f"{time_sql(run.load_time)} AS start_date",
        f"{OPEN_END} AS end_date",
        f"{spec.source_id}L AS source_id",
        f"{run.run_id}L AS insert_id",
        "CAST(NULL AS bigint) AS update_id",
        "missing_parent",
        "parent_id",
        f"IF(missing_parent IS NULL, '{OPENED}', '{SKIPPED}') AS outcome",
    )


def merge_versions(
    open_versions_df: DataFrame,
    source_df: DataFrame,
    spec: ScdSpec,
    run: LoadRun,
    close_other_scopes: bool = False,
) -> DataFrame:
    """Merge a full source snapshot, with one row per key, into the open versions.

    Only changes are returned: open versions with ``outcome`` set to closed, and source rows marked
    as opened or skipped. A skipped row leaves its key's version open. Comparisons are null-safe.
    ``close_other_scopes`` also closes versions in scopes that have no matching source row.

    Both sides are shuffled once on the key and sorted so that each source row immediately precedes
    the version it is compared with. The comparison then needs only ``lag`` and ``lead``.
    """
    metadata_cols = [
        spec.surrogate_key,
        "start_date",
        "source_id",
        "insert_id",
        "update_id",
    ]
    common_exprs = [
        *spec.line,
        f"struct({', '.join(spec.values)}) AS tracked",
        *metadata_cols,
    ]
    incoming_df = build_initial_versions(source_df, spec, run).selectExpr(
        *common_exprs, "outcome AS side", "missing_parent", "parent_id"
    )
    combined_df = incoming_df.union(
        open_versions_df.selectExpr(*common_exprs, f"'{_STORED}'", "NULL", "NULL")
    )

    order_sql = f"side = '{_STORED}'"
    in_source_sql = "false"
    if spec.scope:
        order_sql += f", tracked DESC, {spec.surrogate_key} DESC"
    if spec.scope and not close_other_scopes:
        in_source_sql = f"max(side <> '{_STORED}') OVER (PARTITION BY {spec.key})"
    window_sql = f"OVER (PARTITION BY {', '.join(spec.line)} ORDER BY {order_sql})"
    outcome_sql = f"""
        CASE WHEN side = '{SKIPPED}' THEN '{SKIPPED}'
             WHEN side = '{OPENED}' THEN IF(tracked <=> tracked_after, NULL, '{OPENED}')
             WHEN side_before IS NULL AND NOT in_source THEN '{CLOSED}'
             WHEN side_before = '{OPENED}' AND tracked <> tracked_before THEN '{CLOSED}' END"""
    return (
        combined_df.selectExpr("*", f"{in_source_sql} AS in_source")
        .selectExpr(
            "*",
            f"lag(side) {window_sql} AS side_before",
            f"lag(tracked) {window_sql} AS tracked_before",
            f"lead(tracked) {window_sql} AS tracked_after",
        )
        .selectExpr("*", f"{outcome_sql} AS outcome")
        .filter("outcome IS NOT NULL")
        .selectExpr(
            spec.surrogate_key,
            *spec.line,
            "tracked.*",
            "start_date",
            f"IF(outcome = '{CLOSED}', {time_sql(run.load_time)}, {OPEN_END}) AS end_date",
            "source_id",
            "insert_id",
            f"IF(outcome = '{CLOSED}', {run.run_id}, update_id) AS update_id",
            "missing_parent",
            "parent_id",
            "outcome",
        )
    )
