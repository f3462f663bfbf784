"""Tests comparing the generic skew-resistant operators with naive reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cambist.operators.generic import graphs
from cambist.operators.generic.graphs import connected_components, shortest_path_forest
from cambist.operators.generic.joins import splittable_join
from cambist.operators.generic.percentiles import exact_percentiles
from cambist.operators.generic.ranges import count_in_ranges
from cambist.operators.generic.sessions import with_session_start
from cambist.operators.generic.spacing import throttle_timestamps
from cambist.session import setting
from tests.builders import START, at, make_df
from tests.compare import assert_same_rows, collect_sorted_rows

EVENTS_SCHEMA = "key string, ts timestamp"


@pytest.fixture
def events() -> list[tuple]:
    """Return events for a hot key, a sparse key, and a key whose timestamps span the Unix epoch."""
    rng = random.Random(5)
    key_specs = [
        ("busy", 600, 0),
        ("sparse", 40, 0),
        ("early", 100, -START.timestamp()),
    ]
    return [
        (key, at(offset_s + 10 * rng.randint(-200, 200) + rng.choice([0, 0, 1e-6])))
        for key, count, offset_s in key_specs
        for _ in range(count)
    ]


def test_sessions_split_only_when_gap_exceeds_timeout(spark, events):
    expected = []
    for key, ts in sorted(events):
        same_session = expected and expected[-1][0] == key
        same_session = same_session and (ts - expected[-1][1]).total_seconds() <= 60
        expected.append((key, ts, expected[-1][2] if same_session else ts))
    actual = with_session_start(
        make_df(spark, EVENTS_SCHEMA, events), ["key"], "ts", 60
    )
    assert_same_rows(collect_sorted_rows(actual), expected)


def test_count_in_ranges_uses_inclusive_bounds(spark, events):
    rng = random.Random(6)
    ranges = {("unknown", at(0), at(60)), ("sparse", at(1), at(2))}
    for key, ts in rng.sample(events, 200):
        ranges.add(
            (key, *sorted([ts, ts + (at(rng.choice([0, -10, 55, 900])) - START)]))
        )
    expected = []
    for key, start, end in ranges:
        in_range = [
            ts for event_key, ts in events if event_key == key and start <= ts <= end
        ]
        stats = (
            len(in_range),
            min(in_range, default=None),
            max(in_range, default=None),
        )
        expected.append((key, start, end, *stats))

    ranges_df = make_df(
        spark, "key string, range_start timestamp, range_end timestamp", list(ranges)
    )
    actual = count_in_ranges(ranges_df, make_df(spark, EVENTS_SCHEMA, events), ["key"])
    assert_same_rows(collect_sorted_rows(actual), expected)


@pytest.mark.parametrize("max_in_memory", [5, 4096])
def test_throttling_matches_for_array_and_pointer_jumping_paths(
    spark, events, max_in_memory
):
    expected = []
    for key, ts in sorted(events):
        if (
            not expected
            or expected[-1][0] != key
            or (ts - expected[-1][1]).total_seconds() >= 100
        ):
            expected.append((key, ts))
    events_df = make_df(spark, EVENTS_SCHEMA, list(set(events)))
    assert_same_rows(
        collect_sorted_rows(
            throttle_timestamps(events_df, ["key"], 100, max_in_memory)
        ),
        expected,
    )


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(8)
    groups = {
        "single": [7],
        "hundred": list(range(100)),
        "wide": [rng.randint(-(10**8), 10**8) for _ in range(999)],
        "lumpy": [rng.choice([-1, 0, 2**20 - 1, 2**20]) for _ in range(200)],
    }
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    counts = [
        (key, *entry)
        for key, values in groups.items()
        for entry in Counter(values).items()
    ]
    histogram = make_df(spark, "key string, value bigint, count bigint", counts)
    expected = [
        (
            key,
            *(
                sorted(values)[(len(values) * p + 99) // 100 - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            exact_percentiles(histogram, ["key"], "value", percentiles)
        ),
        expected,
    )


def test_connected_components_handles_long_chains_hubs_and_self_loops(spark):
    rng = random.Random(9)
    shuffled = rng.sample(range(300), 300)
    edges_by_graph = {
        "ordered chain": [(node, node + 1) for node in range(300)],
        "shuffled chain": list(zip(shuffled, shuffled[1:])),
        "hub and loop": [(50, node) for node in range(100)] + [(200, 200)],
        "random": [(rng.randrange(200), rng.randrange(200)) for _ in range(130)],
    }
    expected = []
    for name, edges in edges_by_graph.items():
        components = {node: {node} for edge in edges for node in edge}
        for a, b in edges:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
        expected += [
            (name, node, min(component)) for node, component in components.items()
        ]

    rows = [(name, *edge) for name, edges in edges_by_graph.items() for edge in edges]
    actual = connected_components(
        make_df(spark, "graph string, a int, b int", rows), ["graph"]
    )
    assert_same_rows(collect_sorted_rows(actual), expected)


def test_shortest_path_forest_uses_top_ranked_root_and_breaks_ties_lexicographically(
    spark,
):
    edges = ["ac", "ab", "bd", "cd", "de", "xy"]
    directed_edges = [
        tuple(endpoints) for edge in edges for endpoints in (edge, edge[::-1])
    ]
    forest = shortest_path_forest(
        make_df(spark, "node string, neighbour string", directed_edges),
        make_df(
            spark, "node string, rank int, path string", [("a", 1, "a"), ("e", 2, "e")]
        ),
        scope=[],
        extend={"path": F.concat("path", "neighbour")},
    )
    assert collect_sorted_rows(forest, "node", "hops", "via", "path") == [
        ("a", 0, None, "a"),
        ("b", 1, "a", "ab"),
        ("c", 1, "a", "ac"),
        ("d", 2, "b", "abd"),
        ("e", 3, "d", "abde"),
    ]


def test_shortest_path_forest_prunes_edges_to_visited_nodes_at_each_hop(
    spark, monkeypatch
):
    edges = [(0, leaf) for leaf in range(1, 100)] + [(99, 100), (100, 101)]
    edges_df = make_df(
        spark, "node int, neighbour int", edges + [edge[::-1] for edge in edges]
    )
    materialized = []

    def materialize_spy(df, materialize=graphs.materialize):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    forest = shortest_path_forest(
        edges_df, make_df(spark, "node int, rank int", [(0, 0)]), [], {}
    )
    assert forest.count() == 102
    assert [
        table.count() for table in materialized if "neighbour" in table.columns
    ] == [3, 1, 0]


def test_splittable_join_triggers_aqe_skew_handling_unlike_plain_join(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(30_000, numPartitions=8).select(
        key.alias("key"), F.rand(1).alias("value")
    )
    key_counts = df.groupBy("key").count()

    def uses_skew_join(joined) -> bool:
        assert len(joined.collect()) == 30_000
        return "skew=true" in joined._jdf.queryExecution().executedPlan().toString()

    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.shuffle.partitions", "64"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k"),
    ):
        assert uses_skew_join(splittable_join(df, key_counts, ["key"]))
        assert not uses_skew_join(df.join(key_counts, "key"))
