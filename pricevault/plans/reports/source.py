"""Report inputs: facts joined to their dimension labels and filtered by a selection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.operators.joins import prepare_lookup_table
from pricevault.operators.rows import first_per_key
from pricevault.operators.sizing import fits_broadcast
from pricevault.operators.skew import HotKeys
from pricevault.plans.reports.measures import (
    build_rollup_aggregates,
    build_total_aggregates,
)
from pricevault.schemas import (
    CATEGORY_EXTRACTS,
    DIM_CATEGORY,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_PRICING,
    LOCATION_EXTRACTS,
    MEASURE_COLUMNS,
    PRICING_FACTS,
    PRODUCT_EXTRACTS,
)
from pricevault.session import run_concurrently
from pricevault.sources.store import Snapshot
from pricevault.sources.tables import read_table

# Maps each dimension's join key to its label columns.
LABEL_COLUMNS = {
    "product_id": ["product_name"],
    "category_id": ["category_name"],
    "location_id": ["country", "city"],
}
DETAIL_COLUMNS = [
    "pricing_sk",
    "full_date",
    "category_name",
    "product_name",
    "country",
    "city",
    *MEASURE_COLUMNS,
]


@dataclass(frozen=True)
class Selection:
    """Dashboard filters, combined with AND. Date bounds are inclusive and empty filters are ignored."""

    first_date: date | None = None
    last_date: date | None = None
    categories: Sequence[str] = ()
    products: Sequence[str] = ()
    countries: Sequence[str] = ()
    cities: Sequence[str] = ()

    @property
    def lists(self) -> dict[str, Sequence[str]]:
        """The selected values for each label column with an active filter."""
        values_by_column = {
            "category_name": self.categories,
            "product_name": self.products,
            "country": self.countries,
            "city": self.cities,
        }
        return {column: values for column, values in values_by_column.items() if values}

    def date_condition(self) -> Column:
        bounds = {">=": self.first_date, "<=": self.last_date}
        return F.expr(
            " AND ".join(
                f"full_date {op} DATE '{bound}'"
                for op, bound in bounds.items()
                if bound
            )
            or "true"
        )

    def label_condition(self, label_columns: Sequence[str] | None = None) -> Column:
        """Build the predicate for the given label columns (all by default). Nulls never match an active filter."""
        condition = F.lit(True)
        for column, values in self.lists.items():
            if label_columns is None or column in label_columns:
                condition &= F.col(column).isin(list(values))
        return condition


@dataclass(frozen=True)
class ReportSource:
    """Facts plus one dimension per ``LABEL_COLUMNS`` entry, each with a unique join key as its first column.

    A report row is a fact that matches all three dimensions. Input files are resolved when the source
    is created, so all results computed from it reflect the same snapshot.
    """

    facts: DataFrame
    dimensions: Sequence[DataFrame]

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> ReportSource:
        """Read ``pricing_facts`` from a data directory. As in the star schema, each ID keeps its earliest labels."""
        dimensions = []
        for table in (PRODUCT_EXTRACTS, CATEGORY_EXTRACTS, LOCATION_EXTRACTS):
            labels = read_table(spark, data_dir, table).select(
                table.key, *LABEL_COLUMNS[table.key], "extracted_at"
            )
            dimensions.append(
                first_per_key(labels, [table.key], ["extracted_at"]).drop(
                    "extracted_at"
                )
            )
        return cls(read_table(spark, data_dir, PRICING_FACTS), dimensions)

    @classmethod
    def from_star(cls, snapshot: Snapshot) -> ReportSource:
        """Read a star schema snapshot, using its surrogate keys as the ID columns."""
        tables_by_id = {
            table.names[1]: table for table in (DIM_PRODUCT, DIM_CATEGORY, DIM_LOCATION)
        }
        facts = snapshot.read(FACT_PRICING).join(
            snapshot.read(DIM_DATE).drop("run_id"), "date_sk"
        )
        return cls(
            facts.withColumnsRenamed(
                {table.key: name for name, table in tables_by_id.items()}
            ),
            [
                snapshot.read(table).selectExpr(
                    f"{table.key} AS {name}", *LABEL_COLUMNS[name]
                )
                for name, table in tables_by_id.items()
            ],
        )

    def narrowed(
        self, label_columns: Sequence[str], selection: Selection = Selection()
    ) -> ReportSource:
        """Apply the filters and prune unused label columns before any join.

        Filtered dimensions are joined first, starting with those that can be broadcast, to avoid
        shuffling facts that the filters exclude.
        """

        def prepare_dimension(
            dimension: DataFrame,
        ) -> tuple[tuple[bool, bool], DataFrame]:
            join_key, *attributes = dimension.columns
            lookup = prepare_lookup_table(
                dimension.filter(selection.label_condition(attributes)).select(
                    join_key, *sorted({*attributes} & {*label_columns})
                )
            )
            return (
                selection.lists.keys().isdisjoint(attributes),
                not fits_broadcast(lookup),
            ), lookup

        ranked_dimensions = run_concurrently(
            self.facts.sparkSession,
            [partial(prepare_dimension, dimension) for dimension in self.dimensions],
        )
        dimensions = [
            dimension for _, dimension in sorted(ranked_dimensions, key=itemgetter(0))
        ]
        return ReportSource(self.facts.filter(selection.date_condition()), dimensions)

    def rows(self) -> DataFrame:
        """Return the report rows, one per matching fact."""
        return self._labelled(self.facts)

    def totals(
        self, *group_columns: str, **extra_measures: tuple[str, Column]
    ) -> DataFrame:
        """Aggregate report rows by label and fact columns. ``extra_measures`` adds sum, min or max aggregates.

        If a dimension is too large to broadcast, facts are pre-aggregated by their dimension keys, unless
        grouping by date. These keys repeat daily, so this greatly reduces the input to the shuffle joins.
        """
        facts = self.facts.withColumns(
            {name: value for name, (_, value) in extra_measures.items()}
        )
        extra_aggregates = [
            F.expr(f"{aggregate}({name}) AS {name}")
            for name, (aggregate, _) in extra_measures.items()
        ]
        if "full_date" in group_columns or all(map(fits_broadcast, self.dimensions)):
            return (
                self._labelled(facts)
                .groupBy(*group_columns)
                .agg(*build_total_aggregates(), *extra_aggregates)
            )
        keys = dict.fromkeys(
            [*LABEL_COLUMNS, *(name for name in group_columns if name in facts.columns)]
        )
        partial_totals = facts.groupBy(*keys).agg(
            *build_total_aggregates(), *extra_aggregates
        )
        return (
            self._labelled(partial_totals)
            .groupBy(*group_columns)
            .agg(*build_rollup_aggregates(), *extra_aggregates)
        )

    def with_fact_columns(self, **columns: Column) -> ReportSource:
        return ReportSource(self.facts.withColumns(columns), self.dimensions)

    def _labelled(self, df: DataFrame) -> DataFrame:
        """Join the dimension labels, salting hot product and category keys by location.

        A location has one fact per day, so location keys are never skewed.
        """
        for dimension in self.dimensions:
            join_key = dimension.columns[0]
            hot_keys = (
                HotKeys()
                if join_key == "location_id"
                else HotKeys.before_join(self.facts, dimension, join_key)
            )
            df = hot_keys.join(df, dimension, join_key, "location_id")
        return df
