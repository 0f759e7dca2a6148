"""The warehouse's six SCD Type 2 entities and their parent-child dependencies."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from pricevault import schemas
from pricevault.operators.versions import ScdSpec
from pricevault.schemas import (
    FREE_TEXT_COLUMNS,
    ID,
    TEXT,
    TIME,
    VALIDITY_COLUMNS,
    Table,
)

# Values of source_id.
OPERATIONAL_DB_SOURCE_ID = 1
RATE_STAGING_SOURCE_ID = 2

_LARGE_TEXT_COLUMNS = (*FREE_TEXT_COLUMNS, "product_name", "review_title")


@dataclass(frozen=True, eq=False)
class Entity:
    """A history table and its source. ``noun`` prefixes child foreign keys: ``<noun>_id``, ``<noun>_sk``.

    It is stored as four tables, to which a run only appends. ``current`` holds versions as they were
    inserted, and ``closings`` records which have since been closed. Periodic compaction moves closed
    versions to ``past``, which runs never read. ``skipped`` holds source rows with a missing parent.
    After a full load, rates have additional open versions in a ``Backlog``.
    """

    name: str
    noun: str
    history: Table
    source: Table
    parents: tuple[Entity, ...] = ()
    source_id: int = OPERATIONAL_DB_SOURCE_ID
    scope: str | None = None

    @cached_property
    def tracking(self) -> ScdSpec:
        surrogate_key, natural_key, *other_columns = self.history.names
        tracked_columns = [
            name
            for name in other_columns
            if name not in (self.scope, *VALIDITY_COLUMNS)
        ]
        return ScdSpec(
            surrogate_key, natural_key, tracked_columns, self.source_id, self.scope
        )

    @cached_property
    def texts(self) -> list[str]:
        """The large text columns. A merge compares their ``text_digest`` to avoid shuffling them."""
        return [name for name in self.tracking.values if name in _LARGE_TEXT_COLUMNS]

    @cached_property
    def narrow_tracking(self) -> ScdSpec:
        narrow_columns = [
            name for name in self.tracking.values if name not in self.texts
        ]
        return replace(self.tracking, values=[*narrow_columns, *self._digest])

    @cached_property
    def _digest(self) -> dict[str, str]:
        return {"text_digest": "binary"} if self.texts else {}

    def with_digest(self, df: DataFrame) -> DataFrame:
        """Hash any large text columns into ``text_digest``. JSON preserves column boundaries and null vs. empty."""
        digest = f"unhex(sha2(to_json(struct({', '.join(self.texts)}), map('ignoreNullFields', 'false')), 256))"
        return df.selectExpr("*", f"{digest} AS text_digest") if self.texts else df

    @cached_property
    def current(self) -> Table:
        return Table(f"{self.name}_current", {**self.history.columns, **self._digest})

    @cached_property
    def closings(self) -> Table:
        return Table(
            f"{self.name}_closings",
            {self.history.key: ID, "end_date": TIME, "update_id": ID},
        )

    @cached_property
    def archive(self) -> Table:
        return Table(f"{self.name}_archive", self.history.columns)

    @cached_property
    def past(self) -> Table:
        return Table(f"{self.name}_past", self.history.columns)

    @cached_property
    def skipped(self) -> Table:
        return Table(f"{self.name}_skipped", self.merged.columns)

    @cached_property
    def merged(self) -> Table:
        """The schema of a run's change set, which excludes the large text columns."""
        columns = {
            name: data_type
            for name, data_type in self.current.columns.items()
            if name not in self.texts
        }
        return Table(self.name, {**columns, "missing_parent": TEXT, "parent_id": TEXT})

    @property
    def children(self) -> list[Entity]:
        return [entity for entity in ENTITIES if self in entity.parents]


CATEGORY = Entity(
    "categories", "category", schemas.CATEGORY_HISTORY, schemas.CATEGORIES
)
USER = Entity("users", "user", schemas.USER_HISTORY, schemas.USERS)
PRODUCT = Entity(
    "products", "product", schemas.PRODUCT_HISTORY, schemas.PRODUCTS, (CATEGORY,)
)
REVIEW = Entity(
    "reviews", "review", schemas.REVIEW_HISTORY, schemas.REVIEWS, (PRODUCT, USER)
)
LOCATION = Entity(
    "locations", "location", schemas.LOCATION_HISTORY, schemas.LOCATIONS, (PRODUCT,)
)
# A rate is scoped to one product version. The rate of a superseded version stays open as long as
# the product is quoted; the star load excludes it by joining only open product versions.
RATE = Entity(
    "exchange_rates",
    "rate",
    schemas.RATE_HISTORY,
    schemas.STAGED_RATES,
    (PRODUCT,),
    RATE_STAGING_SOURCE_ID,
    "product_sk",
)

# Dependency order: parents come before their children.
ENTITIES = (CATEGORY, USER, PRODUCT, REVIEW, LOCATION, RATE)
