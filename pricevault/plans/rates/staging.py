"""Append rate service responses to the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricevault.schemas import ID, STAGED_RATES, TEXT, TIME, Table
from pricevault.sources.rate_feed import parse_responses
from pricevault.sources.store import Snapshot, TableStore

REJECTED_RESPONSES = Table(
    "rejected_responses", {"response_id": ID, "fetched_at": TIME, "rejection": TEXT}
)

_QUOTES_AND_REJECTS = Table(
    STAGED_RATES.name, {**STAGED_RATES.columns, **REJECTED_RESPONSES.columns}
)


def stage_responses(responses: DataFrame, staging_dir: str) -> Snapshot:
    """Append accepted rates and record rejected responses with their reason, in a single commit.

    Rows are not deduplicated. Both tables are written from a single pass over the JSON.
    """
    store = TableStore(responses.sparkSession, staging_dir)
    snapshot = store.snapshot()
    parsed_rows = parse_responses(responses).selectExpr(
        "* EXCEPT (rates)",
        "explode_outer(IF(rejection IS NULL, rates, NULL)) AS (target_currency, rate)",
    )
    write_result = store.write(
        _QUOTES_AND_REJECTS,
        parsed_rows.filter("rejection IS NOT NULL OR rate IS NOT NULL"),
        split_by="IF(rejection IS NULL, 'accepted', 'rejected')",
    )
    return snapshot.commit(
        append={
            STAGED_RATES: write_result.part("accepted"),
            REJECTED_RESPONSES: write_result.part("rejected"),
        }
    )
