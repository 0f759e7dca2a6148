import re
from collections import defaultdict
from random import Random
from statistics import median_high, median_low

import pytest
from pyspark.sql import functions as F

from pricevault.operators.asof import as_of_join
from pricevault.operators.components import connected_components
from pricevault.operators.joins import lookup_join
from pricevault.operators.keys import number_rows
from pricevault.operators.median import middle_values
from pricevault.operators.mutations import deduplicate_inserts, apply_updates
from pricevault.operators.rows import first_per_key, last_per_key
from pricevault.operators.running import OrderedGroups, agg_following, agg_preceding
from pricevault.operators.skew import HOT_GROUP_SETTING, skew_join
from pricevault.schemas import ID, TEXT, Table
from tests.support import assert_same_rows, create_df, get_executed_plan, collect_rows

READINGS = Table("readings", {"key": TEXT, "time": ID, "value": ID})
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(params=["no hot groups", "hot groups"])
def readings(request, configure):
    """Return rows skewed towards one key and the null key, with and without hot-group handling."""
    if request.param == "hot groups":
        configure({HOT_GROUP_SETTING: "40", **NO_COALESCE_CONF})
    rng = Random(1)
    keys = [*["hot"] * 8, *[None] * 4, *"abcdefgh"]
    return [
        (rng.choice(keys), time, rng.choice([None, *range(25)]))
        for time in rng.sample(range(900), 400)
    ]


def test_running_aggregates_match_per_group_scan(spark, readings):
    df = create_df(spark, READINGS, readings)
    aggregates = {
        "total": agg_preceding("sum", "value"),
        "greatest": agg_preceding("max", "value"),
        "least": agg_following("min", "value"),
    }
    df = OrderedGroups(df, "key").running(df, ["time"], **aggregates)

    def compute_expected_row(key, time, value):
        preceding = [
            v for k, t, v in readings if k == key and t < time and v is not None
        ]
        following = [
            v for k, t, v in readings if k == key and t > time and v is not None
        ]
        total = sum(preceding) if preceding else None
        return (
            key,
            time,
            value,
            total,
            max(preceding, default=None),
            min(following, default=None),
        )

    assert_same_rows(df, [compute_expected_row(*reading) for reading in readings])


def test_middle_values_match_exact_low_and_high_medians(spark, readings):
    values_by_key = defaultdict(list)
    for key, _, value in readings:
        if value is not None:
            values_by_key[key].append(value)
    expected = [
        (key, median_low(values), median_high(values))
        for key, values in values_by_key.items()
    ]
    assert_same_rows(
        middle_values(create_df(spark, READINGS, readings), ["key"], "value"), expected
    )


def test_as_of_join_matches_latest_event_and_breaks_ties_by_max_value(spark, readings):
    events = [
        (key, time // 20, value)
        for key, time, value in readings[:300]
        if key and value is not None
    ]
    left_rows = [(key, time // 20, time) for key, time, _ in readings]

    def compute_expected_row(key, time, row_id):
        candidates = [(t, value) for k, t, value in events if k == key and t <= time]
        return key, time, row_id, *max(candidates, default=(None, None))

    events_df = create_df(spark, READINGS, events).toDF("key", "since", "reading")
    joined_df = as_of_join(
        create_df(spark, READINGS, left_rows),
        events_df,
        "key",
        "time",
        ["since", "reading"],
    )
    assert_same_rows(joined_df, [compute_expected_row(*row) for row in left_rows])


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    df = create_df(
        spark, READINGS, [("a", 2, 5), ("a", 1, None), ("a", 3, None), (None, 1, 7)]
    )
    assert_same_rows(
        first_per_key(df, ["key"], ["time"]), [("a", 1, None), (None, 1, 7)]
    )
    assert_same_rows(
        last_per_key(df, ["key"], ["time"]), [("a", 3, None), (None, 1, 7)]
    )


def test_apply_updates_uses_latest_update_even_if_null(spark):
    target_df = create_df(spark, READINGS, [("a", 0, 1), ("b", 0, 2)]).drop("time")
    updates_df = create_df(
        spark, READINGS, [("a", 2, None), ("a", 1, 9), ("unknown", 1, 9)]
    )
    assert_same_rows(
        apply_updates(target_df, updates_df, "key", "time"), [("a", None), ("b", 2)]
    )


def test_small_insert_batch_does_not_shuffle_large_target(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    target_df = spark.range(100_000).selectExpr("string(id) AS key")
    inserts_df = deduplicate_inserts(
        create_df(spark, READINGS, [("7", 1, 1), ("new", 3, 2), ("new", 2, 3)]),
        target_df,
        "key",
        "time",
    )
    assert collect_rows(inserts_df) == [("new", 2, 3)]
    assert re.search(r"BroadcastHashJoin .* LeftSemi", get_executed_plan(inserts_df))


@pytest.mark.parametrize("count", [0, 1, 1000])
def test_row_numbers_follow_sort_order_across_partitions_and_files(
    spark, configure, count
):
    configure({**NO_COALESCE_CONF, "spark.sql.files.maxRecordsPerFile": "50"})
    numbered_df = number_rows(
        spark.range(count, numPartitions=5), "number", F.desc("id"), after=10
    )
    assert_same_rows(numbered_df, [(n, 10 + count - n) for n in range(count)])
    assert collect_rows(numbered_df.filter("id = 0")) == [(0, 10 + count)][:count]


def test_connected_components_on_long_chain_star_and_random_graphs(spark, configure):
    configure({HOT_GROUP_SETTING: "50"})
    rng = Random(2)
    edges = [(n, n + 1) for n in range(150)] + [(1000, n) for n in range(900, 1100)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(160)
    ]
    expected = []
    for edge in ({a, b} for a, b in edges if a != b):
        overlapping = [component for component in expected if component & edge]
        expected = [component for component in expected if not component & edge] + [
            edge.union(*overlapping)
        ]

    components_df = connected_components(
        create_df(spark, Table("edges", {"a": ID, "b": ID}), edges)
    )
    actual = collect_rows(
        components_df.groupBy("component").agg(F.sort_array(F.collect_list("node")))
    )
    assert sorted(nodes for _, nodes in actual) == sorted(map(sorted, expected))


def test_lookup_join_splits_skewed_partition_when_broadcast_is_disabled(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 > 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            HOT_GROUP_SETTING: "99",
        }
    )
    skewed_df = spark.range(900).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 50, 7)) AS key", "id"
    )
    lookup_df = spark.range(60).selectExpr("id % 30 AS key", "id AS value")
    joined_df = skew_join(skewed_df, lookup_df, "key", "id", how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    hot_key_partitions = {
        partition_id
        for key, partition_id in collect_rows(
            joined_df.selectExpr("key", "spark_partition_id()")
        )
        if key == 0
    }
    assert len(hot_key_partitions) >= 4 or how == "left_anti"
