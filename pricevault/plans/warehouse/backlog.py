"""Older quotes from a full load: rate versions that are open but excluded from incremental merges."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.operators.joins import prepare_lookup_table
from pricevault.operators.rows import last_per_key
from pricevault.schemas import RATE_HISTORY, Table
from pricevault.sources.store import Snapshot, TableStore, Written

BACKLOG = Table("exchange_rates_backlog", RATE_HISTORY.columns)
PROMOTED = Table("exchange_rates_promoted", RATE_HISTORY.columns)

_QUOTE_COLUMNS = ["fetched_at", "rate_to_base"]


@dataclass(frozen=True)
class Backlog:
    """The data folders of the backlog and of the versions ``promoted`` out of it.

    A full load opens a version for every staged quote, but an incremental run compares and closes
    only the latest per product version. The older versions are far more numerous, so they are
    written once and never rewritten. One is promoted to current when no newer version remains open.
    """

    written: list[str] = field(default_factory=list)
    promoted: list[str] = field(default_factory=list)

    @classmethod
    def of(cls, snapshot: Snapshot) -> Backlog:
        return cls(snapshot.folders(BACKLOG), snapshot.folders(PROMOTED))

    @property
    def tables(self) -> dict[Table, list[str]]:
        return {BACKLOG: self.written, PROMOTED: self.promoted}

    def read(self, store: TableStore) -> DataFrame:
        """Return the backlog versions that have not been promoted."""
        return store.read(BACKLOG, self.written).join(
            store.read(PROMOTED, self.promoted), BACKLOG.key, "left_anti"
        )

    def promote(
        self, store: TableStore, closed: DataFrame, current: DataFrame
    ) -> Written:
        """Promote the latest backlog version for each ``product_sk`` whose rate was closed with no newer one open."""
        quote_exprs = ["product_sk", f"struct({', '.join(_QUOTE_COLUMNS)}) AS quote"]
        is_superseded = F.expr(
            "closed.product_sk = current.product_sk AND closed.quote <= current.quote"
        )
        keys_to_promote = (
            closed.selectExpr(*quote_exprs)
            .alias("closed")
            .join(
                current.selectExpr(*quote_exprs).alias("current"),
                is_superseded,
                "left_anti",
            )
            .select("product_sk")
        )
        candidates = (
            store.read(BACKLOG, self.written)
            .join(prepare_lookup_table(keys_to_promote), "product_sk", "left_semi")
            .join(store.read(PROMOTED, self.promoted), BACKLOG.key, "left_anti")
        )
        return store.write(
            PROMOTED,
            last_per_key(candidates, ["product_sk"], [*_QUOTE_COLUMNS, BACKLOG.key]),
            count="count(*)",
        )
