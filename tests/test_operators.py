"""Test skew-resistant operators against plain Spark or Python reference implementations."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import asc, col, desc, lit, spark_partition_id, when

from atlasmill.operators import graph
from atlasmill.operators.asof import as_of_join
from atlasmill.operators.compare import changed_keys
from atlasmill.operators.frames import create_local_dataframe
from atlasmill.operators.joins import join_many_to_many, join_skewed
from atlasmill.operators.ordering import SortedRows, top_per_group
from atlasmill.sources.scratch import materialize
from tests.support import (
    to_multiset,
    hours_after_start,
    max_partition_fraction,
    get_physical_plan,
    list_scratch_tables,
)


def make_skewed_df(spark, num_rows, hot_key):
    """Build a DataFrame in which every other row is an exact duplicate with the hot key."""
    is_hot = col("id") % 2 == 0
    key = when(is_hot, hot_key).otherwise(col("id"))
    return spark.range(num_rows, numPartitions=32).select(
        key.alias("key"), is_hot.alias("is_hot")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [6, -6, None])
def test_skewed_join_matches_plain_join_with_balanced_partitions(
    spark, as_if_large, how, hot_key
):
    left_df = make_skewed_df(spark, 60_000, hot_key)
    right_df = spark.range(30_000).select(
        col("id").cast("int").alias("key"), col("id") % 7
    )
    joined_df = join_skewed(left_df, right_df, ["key"], how)
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("hot_key", [7, -6, None])
def test_hot_key_deduplication_preserves_distinct_rows(spark, as_if_large, hot_key):
    left_df = make_skewed_df(spark, 6_000, hot_key)
    right_df = spark.range(3_000).select(
        col("id").cast("int").alias("key"), col("id") % 7
    )
    joined_df = join_skewed(left_df, right_df, ["key"], "left", merge_hot_copies=True)
    assert to_multiset(joined_df) == to_multiset(
        left_df.distinct().join(right_df, "key", "left")
    )


def test_small_table_is_broadcast_without_salting(spark):
    joined_df = join_skewed(
        make_skewed_df(spark, 10**9, 6), spark.range(9).toDF("key"), ["key"]
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "_lane" not in get_physical_plan(joined_df)


def test_duplicates_from_single_partition_are_redistributed(spark, as_if_large):
    left_df = make_skewed_df(spark, 60_000, 6).coalesce(1)
    assert (
        max_partition_fraction(
            join_skewed(left_df, spark.range(9).toDF("key"), ["key"], "left")
        )
        < 0.3
    )


def test_partition_assignment_is_independent_of_input_order(spark, as_if_large):
    def get_partition_assignments(sort_order):
        df = spark.range(5_000).select(
            lit(6).alias("key"), (col("id") % 900).alias("value")
        )
        left_df = materialize(df.coalesce(1).sortWithinPartitions(sort_order("value")))
        joined_df = join_skewed(left_df, spark.range(9).toDF("key"), ["key"])
        return to_multiset(joined_df.withColumn("partition", spark_partition_id()))

    assert get_partition_assignments(asc) == get_partition_assignments(desc)


@pytest.mark.parametrize("hot_key", [6, -6, None])
@pytest.mark.parametrize("hot_table", range(3))
def test_many_to_many_join_splits_hot_key_in_any_table(
    spark, as_if_large, hot_table, hot_key
):
    keys = [(key,) for key in (6, 6, None, *range(-1, 2_000, 2))]
    tables = [
        create_local_dataframe(spark, keys, "key int").withColumn(f"x{n}", lit(n))
        for n in range(2)
    ]
    tables.insert(hot_table, make_skewed_df(spark, 60_000, hot_key))
    joined_df = join_many_to_many(tables[0], tables[1:], "key")
    expected_df = (
        tables[0].join(tables[1], "key", "left").join(tables[2], "key", "left")
    )
    assert to_multiset(joined_df) == to_multiset(expected_df)
    assert max_partition_fraction(joined_df) < 0.3


def test_many_to_many_join_splits_key_skewed_by_fan_out(spark, as_if_large):
    tables = [
        spark.range(40).select(lit(6).alias("key"), col("id").alias(x)) for x in "abc"
    ]
    joined_df = join_many_to_many(tables[0], tables[1:], "key")
    assert joined_df.distinct().count() == joined_df.count() == 40**3
    assert max_partition_fraction(joined_df) < 0.3


def test_changed_keys_is_null_safe_and_ignores_duplicates(spark):
    old_rows = [
        (1, "a"),
        (1, "a"),
        (2, None),
        (3, "c"),
        (3, "d"),
        (4, None),
        (None, "e"),
    ]
    new_rows = [(1, "a"), (2, None), (3, "c"), (4, ""), (5, "f")]
    input_dfs = (
        create_local_dataframe(spark, rows, "key int, value string")
        for rows in (old_rows, new_rows)
    )
    changes_df = changed_keys(*input_dfs, ["key"])
    assert dict(changes_df.collect()) == {
        3: "updated",
        4: "updated",
        5: "inserted",
        None: "deleted",
    }


def test_row_numbers_and_running_totals_span_partitions(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (n, rng.choice(["a", "a", "b", None]), rng.randrange(4)) for n in range(3000)
    ]
    shuffled_df = create_local_dataframe(
        spark, rng.sample(rows, len(rows)), "n int, kind string, weight int"
    )
    sorted_rows = SortedRows(shuffled_df.orderBy("n"), ["kind"])
    group_positions = [
        sum(other[1] == kind for other in rows[:n]) for n, kind, _ in rows
    ]
    totals = accumulate((weight for *_, weight in rows), initial=0)

    numbered_df = sorted_rows.numbered_within("overall", "within")
    assert to_multiset(numbered_df) == to_multiset(
        [(*row, row[0], group_positions[row[0]]) for row in rows]
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    running_totals_df = sorted_rows.with_total_before("weight", "total")
    assert to_multiset(running_totals_df) == to_multiset(
        [(*row, next(totals)) for row in rows]
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(make_skewed_df(spark, 1000, 6), "is_hot", ["key"], 3)
    assert "row_number(), 3, Partial" in get_physical_plan(top_df)


def test_as_of_join(spark):
    timeline = [
        (hours_after_start(5), 1),
        (hours_after_start(6), 2),
        (hours_after_start(6), 3),
        (hours_after_start(500), 4),
        (hours_after_start(-9e5), 0),
    ]
    timestamps = [
        hours_after_start(hours)
        for hours in (-1e6, -1, 4.9, 5, 6, 7, 30, 499, 500, 1e6)
    ]
    joined_df = as_of_join(
        create_local_dataframe(spark, [(ts,) for ts in timestamps], "at timestamp"),
        "at",
        create_local_dataframe(spark, timeline, "since timestamp, entry int"),
        "since",
    )
    expected = [
        (
            ts,
            *max((entry for entry in timeline if entry[0] <= ts), default=(None, None)),
        )
        for ts in timestamps
    ]
    assert to_multiset(joined_df) == to_multiset(expected)


def make_random_memberships(seed, chain_length):
    """Return a start node and groups: a shuffled chain, one large group and small random ones."""
    rng = random.Random(seed)
    nodes = rng.sample(range(1000), 1000)
    groups = [nodes[n : n + 2] for n in range(chain_length)] + [nodes[chain_length:500]]
    groups += [rng.sample(nodes[500:], rng.choice([1, 2, 3])) for _ in range(200)]
    return nodes[0], groups


def make_memberships_df(spark, groups):
    rows = [(group_id, node) for group_id, group in enumerate(groups) for node in group]
    return create_local_dataframe(spark, rows, "group int, node int")


def distances_from(start, groups):
    distances, hops = {start: 0}, 0
    while (
        frontier := {
            node for group in groups if distances.keys() & group for node in group
        }
        - distances.keys()
    ):
        hops += 1
        distances |= dict.fromkeys(frontier, hops)
    return distances


def test_connected_components_on_long_chain(spark):
    _, groups = make_random_memberships(seed=1, chain_length=300)
    expected = {}
    for node in sorted({node for group in groups for node in group}):
        if node not in expected:
            expected |= dict.fromkeys(distances_from(node, groups), node)
    scratch_before = list_scratch_tables(spark)
    components_df = graph.connected_components(make_memberships_df(spark, groups))
    assert to_multiset(components_df) == to_multiset(
        [pair for pair in expected.items() if pair[0] != pair[1]]
    )
    assert len(list_scratch_tables(spark) - scratch_before) == 1


def test_hop_counts_on_long_chain(spark):
    start, groups = make_random_memberships(seed=2, chain_length=32)
    start_nodes_df = create_local_dataframe(spark, [(start,)], "node int")
    scratch_before = list_scratch_tables(spark)
    hops_df = graph.hop_counts(make_memberships_df(spark, groups), start_nodes_df)
    assert to_multiset(hops_df) == to_multiset(
        list(distances_from(start, groups).items())
    )
    assert len(list_scratch_tables(spark) - scratch_before) == 1
