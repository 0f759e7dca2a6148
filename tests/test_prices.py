import math
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import numpy as np
import pytest

from pricevault.plans.prices import indexes, queries
from pricevault.schemas import PRICING_FACTS
from tests.support import assert_same_rows, create_df, read_data


def group_usd_prices(data_dir, *group_cols):
    groups = defaultdict(list)
    for fact in read_data(data_dir, PRICING_FACTS):
        price = float(fact["actual_price"] or 0)
        rate = float(fact["rate_to_base"] or 0)
        if price > 0 and rate > 0:
            groups[tuple(fact[column] for column in group_cols)].append(price / rate)
    return groups


def test_price_index_matches_least_squares_with_product_and_date_fixed_effects(
    spark, data_dir
):
    observations = group_usd_prices(data_dir, "product_id", "full_date")
    product_counts = Counter(day for _, day in observations)
    dates = sorted(product_counts)
    column_indices = {
        effect: n
        for n, effect in enumerate([*dates, *{product for product, _ in observations}])
    }
    design_matrix = np.zeros((len(observations), len(column_indices)))
    for row, effects in enumerate(observations):
        design_matrix[row, [column_indices[effect] for effect in effects]] = 1
    coefficients = np.linalg.lstsq(
        design_matrix[:, 1:],
        [math.log(fmean(prices)) for prices in observations.values()],
    )[0]
    expected = [
        (day, product_counts[day], 100 * math.exp(effect))
        for day, effect in zip(dates, [0, *coefficients])
    ]
    assert_same_rows(queries.product_date_price_index(spark, data_dir), expected)


def test_price_index_covers_only_dates_connected_to_base_date_by_shared_products(spark):
    prices = [
        ("a", 1, 10),
        ("a", 5, 20),
        ("b", 5, 8),
        ("b", 2, 12),
        ("c", 3, 1),
        ("c", 4, 2),
    ]
    facts = [
        {
            "product_id": p,
            "full_date": date(2025, 1, d),
            "actual_price": v,
            "rate_to_base": 1,
        }
        for p, d, v in prices
    ]
    index_df = indexes.compute_fixed_effects_index(
        create_df(spark, PRICING_FACTS, facts)
    )
    assert_same_rows(
        index_df.selectExpr("day(full_date)", "price_index"),
        [(1, 100.0), (2, 300.0), (3, None), (4, None), (5, 200.0)],
    )
