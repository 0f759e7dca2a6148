"""Detect outliers in the rate feed by comparing quotes with their daily median."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.operators.joins import lookup_join
from pricevault.operators.median import middle_values
from pricevault.sources.rate_feed import explode_accepted_quotes, parse_responses
from pricevault.sources.scratch import materialize

_PAIR_AND_DAY = ["base_currency", "target_currency", "quoted_on"]


def find_spikes(responses: DataFrame, tolerance: Decimal = Decimal("0.2")) -> DataFrame:
    """Return quotes whose relative deviation from their currency pair's daily median exceeds ``tolerance``.

    Redelivered responses are deduplicated. The comparison uses decimal arithmetic, so a quote exactly
    at the threshold is not flagged.
    """
    quotes = explode_accepted_quotes(parse_responses(responses.distinct()))
    quotes = materialize(quotes.withColumn("quoted_on", F.expr("date(fetched_at)")))
    medians = middle_values(quotes, _PAIR_AND_DAY, "rate").selectExpr(
        *_PAIR_AND_DAY, "(lower_middle + upper_middle) * 0.5 AS median"
    )
    return (
        lookup_join(quotes, medians, _PAIR_AND_DAY)
        .filter(f"rate > median * {1 + tolerance} OR rate < median * {1 - tolerance}")
        .selectExpr(
            "response_id",
            "base_currency",
            "target_currency",
            "fetched_at",
            "rate",
            "double(median) AS day_median",
        )
    )
