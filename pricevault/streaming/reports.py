"""Incrementally update the dashboard totals as facts are appended."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pricevault.plans.reports.measures import (
    MEASURE_SCALES,
    TOTAL_COLUMNS,
    build_rollup_aggregates,
    mean,
)
from pricevault.plans.reports.source import LABEL_COLUMNS, ReportSource
from pricevault.schemas import TEXT, Table
from pricevault.sources.store import Snapshot
from pricevault.streaming.sinks import Folders, batch_commit_writer, merge_summary

_KEYS = {"full_date": "date", "category_name": TEXT, "country": TEXT}

REPORT_TOTALS = Table("report_totals", {**_KEYS, **TOTAL_COLUMNS})


def maintain_report_totals(
    facts: DataFrame, dimensions: Sequence[DataFrame], store_dir: str
) -> DataStreamWriter:
    """Merge each batch of facts into exact totals per date, category and country.

    ``dimensions`` come from a ``ReportSource``. They are joined inside each micro-batch rather than
    upstream of a stateful aggregation, which would disable skew join handling for hot product keys.
    """

    def update_totals(snapshot: Snapshot, batch: DataFrame) -> Folders:
        partial_df = ReportSource(batch, dimensions).totals(*_KEYS)
        return {
            REPORT_TOTALS: merge_summary(
                snapshot,
                REPORT_TOTALS,
                partial_df,
                list(_KEYS),
                "full_date",
                build_rollup_aggregates(),
            )
        }

    return batch_commit_writer(
        facts.select("full_date", *LABEL_COLUMNS, *MEASURE_SCALES),
        store_dir,
        update_totals,
    )


def read_report_totals(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(REPORT_TOTALS).select(
        *_KEYS, "row_count", *map(mean, MEASURE_SCALES)
    )
