import logging
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricevault.operators.skew import HOT_GROUP_SETTING
from pricevault.plans.products import expected_sql, queries
from pricevault.plans.products.categorize import predict_categories
from pricevault.plans.products.segments import cluster_products
from pricevault.schemas import PRODUCT_EXTRACTS, PRODUCTS, REVIEW_EXTRACTS, STAGED_RATES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    read_data,
    read_latest_rows,
    collect_rows,
)


def read_rated_products(data_dir):
    """Return the current products that have a rating and a positive USD price."""
    quotes = sorted(
        read_data(data_dir, STAGED_RATES),
        key=lambda quote: (quote["fetched_at"], quote["rate"]),
    )
    rates = {
        q["target_currency"].rstrip(" "): q["rate"]
        for q in quotes
        if q["base_currency"] == "USD" and q["rate"] > 0
    }
    return [
        {**product, "usd_price": float(product["actual_price"] / rates[currency])}
        for product in read_latest_rows(data_dir, PRODUCTS)
        if (currency := (product["currency"] or "").rstrip(" ")) in rates
        and product["actual_price"] > 0
        and product["rating"] is not None
    ]


def test_product_review_summary_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.product_review_summary(spark, data_dir),
        data_dir,
        expected_sql.PRODUCT_PROFILES,
    )


def test_approx_distinct_reviewers_is_within_five_percent(spark, data_dir):
    categories = {
        (p["product_id"], p["extracted_at"]): p["category_id"]
        for p in read_data(data_dir, PRODUCT_EXTRACTS)
    }
    users_by_group = defaultdict(list)
    for review in read_data(data_dir, REVIEW_EXTRACTS):
        category = categories.get((review["product_id"], review["extracted_at"]))
        if category is not None and review["user_id"] is not None:
            for extracted_at in (review["extracted_at"], None):
                users_by_group[category, extracted_at].append(review["user_id"])
    for category, extracted_at, count, estimate in collect_rows(
        queries.approx_distinct_reviewers(spark, data_dir)
    ):
        users = users_by_group.pop((category, extracted_at))
        assert count == len(users) and abs(estimate - len(set(users))) <= max(
            2, 0.05 * len(set(users))
        )
    assert not users_by_group


def test_relisted_product_groups_match_sequential_set_merging(
    spark, data_dir, configure
):
    configure({HOT_GROUP_SETTING: "2"})
    groups = []
    for product in read_latest_rows(data_dir, PRODUCTS):
        name, link = (
            product["product_name"].strip(" ").encode().lower(),
            (product["product_link"] or "").split("?")[0],
        )
        ids, match_keys = {product["product_id"]}, {
            key for key in (("name", name), ("link", link)) if key[1]
        }
        for matched_group in [group for group in groups if group[1] & match_keys]:
            groups.remove(matched_group)
            ids, match_keys = ids | matched_group[0], match_keys | matched_group[1]
        groups.append((ids, match_keys))
    expected = [
        (product_id, min(ids), len(ids)) for ids, _ in groups for product_id in ids
    ]
    assert_same_rows(queries.relisted_product_groups(spark, data_dir), expected)


def test_discount_model_matches_per_category_ridge_regression(spark, data_dir):
    products_by_category = defaultdict(list)
    expected = []
    for product in read_rated_products(data_dir):
        if product["category_id"] is not None:
            products_by_category[product["category_id"]].append(product)

    def build_features(product):
        return [1, math.log(product["usd_price"]), float(product["rating"])]

    for category, products in products_by_category.items():
        if training_rows := [
            product
            for product in products
            if product["discount_percentage"] is not None
        ]:
            design_matrix = [*map(build_features, training_rows), [0, 1, 0], [0, 0, 1]]
            coefficients = np.linalg.lstsq(
                design_matrix,
                [*(float(p["discount_percentage"]) for p in training_rows), 0, 0],
            )[0]
            expected += [
                (
                    p["product_id"],
                    category,
                    p["usd_price"],
                    p["discount_percentage"],
                    len(training_rows),
                    coefficients @ build_features(p),
                )
                for p in products
            ]
    assert_same_rows(queries.fit_discount_model(spark, data_dir), expected)


class TestCategoryModel:
    def test_held_out_accuracy_beats_majority_class_baseline_and_is_reported(
        self, spark, sample_dir, caplog
    ):
        with caplog.at_level(logging.INFO, "pricevault"):
            rows = collect_rows(queries.predict_missing_category(spark, sample_dir))
        true_labels = {
            p["product_id"]: p["category_id"]
            for p in read_latest_rows(sample_dir, PRODUCTS)
        }
        label_counts = Counter(
            label for label in true_labels.values() if label is not None
        )
        true_positives = Counter(
            label for _, label, predicted in rows if label == predicted
        )
        assert sorted(row[:2] for row in rows) == sorted(true_labels.items())
        assert {row[2] for row in rows} <= label_counts.keys()
        assert (
            true_positives.total() / label_counts.total()
            >= max(label_counts.values()) / label_counts.total() + 0.2
        )
        assert (
            f"held-out accuracy: {true_positives.total() / label_counts.total():.3f}"
            in caplog.text
        )

        predicted_counts = Counter(
            predicted for _, label, predicted in rows if label is not None
        )
        assert_same_rows(
            queries.category_model_accuracy(spark, sample_dir),
            [
                (
                    c,
                    n,
                    predicted_counts[c],
                    true_positives[c],
                    (
                        true_positives[c] / predicted_counts[c]
                        if predicted_counts[c]
                        else None
                    ),
                    true_positives[c] / n,
                )
                for c, n in label_counts.items()
            ],
        )

    @pytest.mark.parametrize("own_label", [None, 1, 2, 99])
    def test_own_label_does_not_leak_into_prediction(self, spark, own_label):
        training_rows = [
            ("a", "LAMP", 1),
            ("b", "cord", 2),
            ("c", "plug", 2),
            ("d", "wire", 2),
            ("e", "fuse", 2),
        ]
        test_rows = [("worded", "lamp unheard", own_label), ("wordless", "", own_label)]
        predictions_df = predict_categories(
            create_df(spark, PRODUCTS, training_rows + test_rows)
        )
        predicted = dict(
            collect_rows(predictions_df, "product_id", "predicted_category_id")
        )
        assert (predicted["worded"], predicted["wordless"]) == (1, 2)


class TestSegments:
    def test_segments_are_compact_ordered_by_price_and_deterministic(
        self, spark, sample_dir, configure
    ):
        segments_df = queries.price_segments(spark, sample_dir)
        products = read_rated_products(sample_dir)
        segment_by_product = dict(collect_rows(segments_df, "product_id", "segment_no"))
        assert_same_rows(
            segments_df.drop("segment_no"),
            [(p["product_id"], p["usd_price"]) for p in products],
        )

        points = np.array(
            [
                [math.log(p["usd_price"]), p["discount_percentage"] or 0, p["rating"]]
                for p in products
            ],
            float,
        )
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        segments = np.array(
            [segment_by_product[product["product_id"]] - 1 for product in products]
        )
        assert set(segments) == set(range(5))
        centroids = np.array([points[segments == n].mean(axis=0) for n in range(5)])
        assert list(centroids[:, 0]) == sorted(centroids[:, 0])
        assert (
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
        ).mean() >= 0.95
        assert ((points - centroids[segments]) ** 2).sum() <= 0.55 * (points**2).sum()

        configure({"spark.sql.files.maxRecordsPerFile": "37"})
        assert (
            dict(
                collect_rows(
                    queries.price_segments(spark, sample_dir),
                    "product_id",
                    "segment_no",
                )
            )
            == segment_by_product
        )

    @pytest.mark.parametrize("count", [0, 1, 6])
    def test_identical_points_share_a_segment_on_small_inputs(self, spark, count):
        products_df = spark.range(count).selectExpr(
            "id AS product_id",
            "1D + id % 2 AS usd_price",
            "double(NULL) AS discount_percentage",
            "4.5 AS rating",
        )
        assert_same_rows(
            cluster_products(products_df),
            [(n, 1.0 + n % 2, 1 + n % 2) for n in range(count)],
        )
