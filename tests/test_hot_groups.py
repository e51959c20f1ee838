"""Tests that skew-aware operators spread hot keys across tasks and match their naive equivalents."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit, spark_partition_id

from shardwright.operators import ordering
from shardwright.operators.components import connected_components
from shardwright.operators.lookup import Lookup
from shardwright.operators.skew import salted_join
from tests.comparison import explain_plan, rows


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, half of which have key 0."""
    return spark.range(3000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 50) AS key", "pmod(hash(id), 100) AS amount"
    )


def test_running_sums_and_previous_values_match_window_functions(skewed):
    window = Window.partitionBy("key").orderBy("id")
    totals_df = ordering.running_sums(skewed, ["key"], ["id"], {"total": col("amount")})
    assert rows(totals_df, "id", "total") == rows(
        skewed.select("id", F.sum("amount").over(window))
    )
    lagged_df = ordering.with_previous_value(skewed, ["key"], "id", "previous")
    assert rows(lagged_df, "id", "previous") == rows(
        skewed.select("id", lag("id").over(window))
    )


def test_running_sum_accumulates_across_partitions(skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = ordering.running_sums(
        skewed, ["key"], [desc("id")], {"place": lit(1)}
    )
    hot_key_rows = [
        row
        for row in rows(numbered_df, "key", "place", "id", "spark_partition_id()")
        if row[0] == 0
    ]
    assert [row[1:3] for row in hot_key_rows] == list(enumerate(range(2998, -1, -2), 1))
    assert len({row[3] for row in hot_key_rows}) > 1


def test_group_totals_match_window_sum_without_partition_skew(skewed, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    totals_df = ordering.with_group_totals(skewed, ["key"], "id", F.sum, total="amount")
    assert rows(totals_df, "id", "total") == rows(
        skewed.select("id", F.sum("amount").over(Window.partitionBy("key")))
    )
    assert max(rows(totals_df.groupBy(spark_partition_id()).count(), "count")) < (750,)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_matches_regular_join(table, skewed, either_join, how):
    lookup_df = table(
        [(0, "a"), (0, "b"), (7, "c"), (None, "d"), (999, "e")],
        "key bigint, label string",
    )
    joined_df = Lookup(lookup_df).join(skewed, ["key"], salt_by="id", how=how)
    assert ("SortMergeJoin" in explain_plan(joined_df)) == (either_join == "shuffled")
    assert rows(joined_df) == rows(skewed.join(lookup_df, ["key"], how))


def test_salted_join_splits_only_hot_keys_in_proportion_to_row_count(
    spark, skewed, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "40")
    joined_df = salted_join(
        skewed, spark.range(50).selectExpr("int(id) AS key"), ["key"], salt_by="id"
    )
    partitions_per_key = Counter(
        key for key, _ in set(rows(joined_df, "key", "spark_partition_id()"))
    )
    assert 10 < partitions_per_key.pop(0) <= 20 and set(
        partitions_per_key.values()
    ) == {1}


def test_connected_components_on_chain_star_and_random_graphs(table):
    rng = random.Random(2)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(399, leaf) for leaf in range(100, 399)],
        (500, 500),
        (None, 501),
    ]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]

    component_by_node = defaultdict(set)
    for edge in edges:
        if None not in edge:
            merged = {*edge, *component_by_node[edge[0]], *component_by_node[edge[1]]}
            component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        rows(connected_components(table(edges, "a int, b int")), "node", "root")
        == expected
    )
