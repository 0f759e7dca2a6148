"""Derive cross rates for currencies without a direct USD quote by chaining other quotes."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from pricevault.functions.money import BASE_CURRENCY, currency_code
from pricevault.operators.rows import first_per_key, last_per_key
from pricevault.sources.scratch import materialize, materialize_measured


def find_shortest_routes_from_usd(staged_rates: DataFrame) -> DataFrame:
    """Return the shortest ``route`` from USD to each ``currency_code`` and the resulting ``rate_to_base``.

    Each edge is a currency pair at its latest positive rate. Ties in route length are broken lexicographically.
    Runs a breadth-first search with one join per level, until no new currency is reached.
    """
    pairs = staged_rates.filter("rate > 0").select(
        currency_code("base_currency").alias("currency_code"),
        currency_code("target_currency").alias("target"),
        "fetched_at",
        "rate",
    )
    edges = materialize(
        last_per_key(pairs, ["currency_code", "target"], ["fetched_at", "rate"])
    )
    origin = staged_rates.sparkSession.sql(
        f"VALUES ('{BASE_CURRENCY}', array('{BASE_CURRENCY}'), 1D) AS origin(currency_code, route, rate_to_base)"
    )
    direct_routes = edges.filter(f"currency_code = '{BASE_CURRENCY}'").selectExpr(
        "target", "array(currency_code, target)", "double(rate)"
    )
    routes = origin.union(direct_routes)
    for route_length in count(2):
        extended_routes = (
            routes.filter(f"size(route) = {route_length}")
            .join(edges, "currency_code")
            .selectExpr(
                "target", "array_append(route, target)", "rate_to_base * double(rate)"
            )
        )
        shortest_routes = first_per_key(
            routes.union(extended_routes), ["currency_code"], ["size(route)", "route"]
        )
        routes, metrics = materialize_measured(
            shortest_routes, longest="max(size(route))"
        )
        if metrics["longest"] <= route_length:
            return routes
