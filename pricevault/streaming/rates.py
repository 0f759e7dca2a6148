"""Streaming jobs over exchange rate service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pricevault.functions.times import hour_start
from pricevault.operators.mutations import deduplicate_inserts
from pricevault.operators.rows import last_per_key
from pricevault.schemas import COUNT, ID, RATE, STAGED_RATES, TEXT, TIME, Table
from pricevault.sources.rate_feed import explode_accepted_quotes, parse_responses
from pricevault.sources.scratch import materialize
from pricevault.sources.store import Snapshot
from pricevault.streaming.sinks import (
    Folders,
    append_and_compact,
    batch_commit_writer,
    merge_summary,
)

_PAIR = {"base_currency": TEXT, "target_currency": TEXT}
_QUOTE = f"struct<fetched_at: {TIME}, response_id: {ID}, rate: {RATE}>"

LATEST_RATES = Table(
    "latest_rates", {**_PAIR, "response_id": ID, "fetched_at": TIME, "rate": RATE}
)
COUNTED_RESPONSES = Table("counted_responses", {"response_id": ID})
HOURLY_BARS = Table(
    "hourly_bars",
    {
        **_PAIR,
        "hour_start": TIME,
        "quote_count": COUNT,
        "opening": _QUOTE,
        "high_rate": RATE,
        "low_rate": RATE,
        "closing": _QUOTE,
    },
)


def stage_rates(responses: DataFrame, staging_dir: str) -> DataStreamWriter:
    """Append the rates from every accepted response to the staging table, including redeliveries."""

    def append_quotes(snapshot: Snapshot, quotes_df: DataFrame) -> Folders:
        return {
            STAGED_RATES: append_and_compact(
                snapshot,
                STAGED_RATES,
                snapshot.store.write(STAGED_RATES, quotes_df).folders,
            )
        }

    return batch_commit_writer(
        explode_accepted_quotes(parse_responses(responses)), staging_dir, append_quotes
    )


def keep_latest_rates(responses: DataFrame, store_dir: str) -> DataStreamWriter:
    """Maintain the latest quote per currency pair. A late-arriving response never overwrites a newer one.

    The stored table is the only state. A streaming aggregation would checkpoint a state store per
    shuffle partition on every batch, for only a few hundred pairs.
    """

    def upsert_latest_rates(snapshot: Snapshot, quotes_df: DataFrame) -> Folders:
        combined_df = snapshot.read(LATEST_RATES).unionByName(quotes_df)
        latest_df = last_per_key(
            combined_df, list(_PAIR), ["fetched_at", "response_id"]
        )
        return {LATEST_RATES: snapshot.store.write(LATEST_RATES, latest_df).folders}

    return batch_commit_writer(
        explode_accepted_quotes(parse_responses(responses)),
        store_dir,
        upsert_latest_rates,
    )


def keep_hourly_bars(responses: DataFrame, store_dir: str) -> DataStreamWriter:
    """Maintain an OHLC bar per currency pair and fetch hour. Late responses update existing bars.

    Processed response ids are stored with the bars, so each counts once however late it is
    redelivered. Streaming deduplication would keep the ids in memory indefinitely and shuffle all
    duplicates of a response to one task. A batch reads only the stored ids within its own id range.
    """
    group_keys = [*_PAIR, "hour_start"]
    agg_exprs = [
        F.sum("quote_count").alias("quote_count"),
        F.min("opening").alias("opening"),
        F.max("high_rate").alias("high_rate"),
        F.min("low_rate").alias("low_rate"),
        F.max("closing").alias("closing"),
    ]

    def update_bars(snapshot: Snapshot, batch: DataFrame) -> Folders:
        min_id, max_id = batch.agg(F.min("response_id"), F.max("response_id")).first()
        processed_ids_df = snapshot.read(COUNTED_RESPONSES).filter(
            F.col("response_id").between(min_id, max_id)
        )
        new_responses_df = materialize(
            deduplicate_inserts(batch, processed_ids_df, "response_id", "fetched_at")
        )
        write_result = snapshot.store.write(COUNTED_RESPONSES, new_responses_df)
        partial_df = (
            _quotes_to_bars(explode_accepted_quotes(parse_responses(new_responses_df)))
            .groupBy(*group_keys)
            .agg(*agg_exprs)
        )
        return {
            COUNTED_RESPONSES: append_and_compact(
                snapshot, COUNTED_RESPONSES, write_result.folders
            ),
            HOURLY_BARS: merge_summary(
                snapshot, HOURLY_BARS, partial_df, group_keys, "hour_start", agg_exprs
            ),
        }

    return batch_commit_writer(responses, store_dir, update_bars)


def _quotes_to_bars(quotes_df: DataFrame) -> DataFrame:
    quote = F.struct("fetched_at", "response_id", "rate")
    return quotes_df.withColumns(
        {
            "hour_start": hour_start("fetched_at"),
            "quote_count": F.lit(1),
            "opening": quote,
            "high_rate": F.col("rate"),
            "low_rate": F.col("rate"),
            "closing": quote,
        }
    )


def read_hourly_bars(stored: Snapshot) -> DataFrame:
    return stored.read(HOURLY_BARS).selectExpr(
        *_PAIR,
        "hour_start",
        "quote_count",
        "opening.rate AS open_rate",
        "high_rate",
        "low_rate",
        "closing.rate AS close_rate",
    )
