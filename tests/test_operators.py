"""Compare operators against brute-force results, with and without broadcast joins and hot keys."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from assaylake.operators import graphs
from assaylake.operators.intervals import top_as_of_each_date
from assaylake.operators.joins import lookup_join
from assaylake.operators.ordered import OrderedGroups
from assaylake.operators.quantiles import exact_quantiles
from assaylake.operators.skew import HotKeyDetector, row_salt
from assaylake.sources.scratch import materialize, stage
from assaylake.sources.tables import literal_table
from tests.support import sort_rows, get_executed_plan, rows_of

SKEWED_KEYS = [*["hot"] * 12, *[None] * 4, *"abcdefghijklmnop"]


def create_edges_df(spark, edges):
    return literal_table(spark, list(edges), "source int, target int")


@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_join_does_not_drop_or_duplicate_rows(either_spark, null_safe):
    names_by_key = {"hot": 1, None: 2, "a": 3, "unused": 4}
    df = literal_table(either_spark, [(key,) for key in SKEWED_KEYS], "key string")
    lookup_table = stage(
        literal_table(either_spark, list(names_by_key.items()), "key string, name int")
    )
    expected = [
        (key, names_by_key.get(key) if key or null_safe else None)
        for key in SKEWED_KEYS
    ]

    def run_join(how):
        return rows_of(lookup_join(df, lookup_table, ["key"], how, null_safe=null_safe))

    assert run_join("left") == sort_rows(expected)
    assert run_join("left_anti") == sort_rows(
        (key,) for key, name in expected if not name
    )


def test_lookup_join_broadcasts_only_within_threshold(spark, spark_as_if_huge):
    def get_join_plan(session):
        df = literal_table(session, [(key,) for key in SKEWED_KEYS], "key string")
        return get_executed_plan(lookup_join(df, stage(df.distinct()), ["key"]))

    assert "BroadcastHashJoin" in get_join_plan(spark)
    over_threshold_plan = get_join_plan(spark_as_if_huge)
    assert "Broadcast" not in over_threshold_plan and "_salt" in over_threshold_plan


def test_hot_key_in_single_partition_is_salted_and_joins_across_key_types(
    spark_as_if_huge,
):
    df = spark_as_if_huge.range(0, 4000, 1, 1).withColumn(
        "key", (F.col("id") % 2).cast("int")
    )
    lookup_table = stage(spark_as_if_huge.range(2).toDF("key"))
    salts_df = df.select(HotKeyDetector(df, ["key"]).salt(row_salt(df)).alias("salt"))
    assert (
        max(count for _, count in salts_df.groupBy("salt").count().collect()) < 4000 / 8
    )
    assert lookup_join(df, lookup_table, ["key"]).count() == 4000


def test_only_frequent_keys_are_hot(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 != 0, F.col("id")).alias("key")
    )
    assert rows_of(df.where(HotKeyDetector(df, ["key"]).matches).distinct()) == [
        (None,)
    ]


def test_ordered_groups_match_sorted_lists(either_spark):
    rng = random.Random(1)
    rows = [(rng.choice(SKEWED_KEYS), rng.randrange(9)) for _ in range(90)] + [
        ("hot", 4)
    ] * 60
    df = literal_table(either_spark, rows, "key string, value int")
    actual_df = (
        OrderedGroups.of(df, ["key"], [F.asc("value")]).annotate(carry=["value"]).frame
    )
    expected = []
    for key in set(SKEWED_KEYS):
        values = [
            None,
            *sorted(value for row_key, value in rows if row_key == key),
            None,
        ]
        count = len(values) - 2
        expected += [
            (key, n, count, *values[n - 1 : n + 2]) for n in range(1, count + 1)
        ]
    columns = (
        "key",
        "position",
        "group_total",
        "previous.value",
        "value",
        "following.value",
    )
    assert rows_of(actual_df, *columns) == sort_rows(expected)


def test_group_of_duplicate_rows_is_distributed_across_tasks(spark):
    duplicates_df = spark.range(0, 80_000, 1, 8).select(
        F.lit("hot").alias("key"), F.lit(1).alias("value")
    )
    groups = OrderedGroups.of(stage(duplicates_df).frame, ["key"], [F.asc("value")])
    assert (
        max(count for _, count in groups.frame.groupBy("_slice").count().collect())
        <= 40_000
    )


def test_exact_quantiles_match_nearest_rank_method(either_spark):
    rng = random.Random(2)
    values = [None, 0, 0, -5, -(10**15), *range(10**12, 10**12 + 20), *range(-3, 40)]
    rows = [
        (rng.choice(SKEWED_KEYS), rng.choice(values), rng.randint(1, 4))
        for _ in range(400)
    ]
    df = literal_table(
        either_spark, [*rows, ("void", None, 1)], "key string, v bigint, n int"
    )
    quantiles = {
        "low": Fraction(1, 100),
        "third": Fraction(1, 3),
        "high": Fraction(4, 5),
        "all": 1,
    }
    groups = defaultdict(list)
    for key, value, weight in rows:
        if value is not None:
            groups[key] += [value] * weight
    expected = [
        (
            key,
            *(sorted(group)[math.ceil(q * len(group)) - 1] for q in quantiles.values()),
        )
        for key, group in groups.items()
    ]
    assert rows_of(
        exact_quantiles(df, ["key"], "v", quantiles, weight="n")
    ) == sort_rows(expected)


def test_top_as_of_each_date_matches_per_date_scan(spark):
    rng = random.Random(3)
    rows = [(date.min, None, -1), (date.max, None, 500), (date.min, date.max, 150.5)]
    for score in range(200):
        start = date(2023, 1, 1) + timedelta(rng.randrange(90))
        end = start + timedelta(rng.choice([1, 1, 2, 3, 17, 64]))
        rows.append((start, None if score % 40 == 0 else end, score))
    df = literal_table(spark, rows, "since date, until date, score double")
    actual_df = top_as_of_each_date(df, "since", "until", [F.desc("score")], 3)
    expected = []
    for day in {start for start, _, _ in rows}:
        active_scores = [
            score
            for start, end, score in rows
            if start <= day and (not end or day < end)
        ]
        expected += [
            (day, *ranked)
            for ranked in enumerate(sorted(active_scores)[:-4:-1], start=1)
        ]
    assert rows_of(actual_df, "as_of_date", "rank_no", "score") == sort_rows(expected)


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(4).sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((n, 700) for n in range(701, 800)),
        (900, 900),
    ]
    components = defaultdict(list)
    for row in graphs.connected_components(create_edges_df(spark, edges * 2)).collect():
        components[row.component].append(row.node)
    assert sorted(map(sorted, components.values())) == [
        [*range(600)],
        [*range(700, 800)],
        [900],
    ]


def test_nearest_origins_match_bfs_from_each_origin(spark):
    rng = random.Random(5)
    edges = [(n, n + step) for n in range(30) for step in (1, 2)]
    edges += [(n, rng.randrange(n)) for n in range(1, 32)] + [(50, 3), (60, 61)]
    origins = [0, 1, 70]
    nearest = {}
    for origin in origins:
        hops, visited, frontier = 0, set(), {origin}
        while frontier:
            nearest |= {
                node: min(nearest.get(node, (99, 0)), (hops, origin))
                for node in frontier
            }
            visited |= frontier
            hops, frontier = (
                hops + 1,
                {dst for src, dst in edges if src in frontier} - visited,
            )
    origins_df = literal_table(spark, [(origin,) for origin in origins * 2], "node int")
    actual_df = graphs.find_nearest_origins(create_edges_df(spark, edges), origins_df)
    assert rows_of(actual_df, "node", "hops", "origin") == sorted(
        (n, *entry) for n, entry in nearest.items()
    )


def test_propagation_matches_reference_despite_executor_data_loss(
    either_spark, monkeypatch
):
    def materialize_and_drop_executor_data(df):
        materialized = materialize(df)
        java_context = either_spark.sparkContext._jsc
        spark_env = java_context.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(java_context.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return materialized

    monkeypatch.setattr(graphs, "materialize", materialize_and_drop_executor_data)
    rng = random.Random(6)
    initial_values = {node: rng.uniform(0, 100) for node in range(30)}
    edges = {(rng.choice([0, rng.randrange(30)]), rng.randrange(25)) for _ in range(80)}
    predecessors = {
        node: [src for src, dst in edges if dst == node] for node in initial_values
    }
    values = initial_values
    for _ in range(6):
        means = {
            n: sum(values[s] for s in sources) / len(sources)
            for n, sources in predecessors.items()
            if sources
        }
        values = {
            node: 0.3 * initial_values[node]
            + 0.7 * means.get(node, initial_values[node])
            for node in initial_values
        }
    nodes_df = literal_table(
        either_spark, list(initial_values.items()), "node int, own double"
    )
    actual_df = graphs.propagate(
        create_edges_df(either_spark, edges), nodes_df, own_share=0.3, steps=6
    )
    assert dict(actual_df.select("node", "value").collect()) == pytest.approx(values)
