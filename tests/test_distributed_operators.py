"""Test the skew-handling operators against brute-force results on multi-partition data."""

import random
import statistics
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from knockwatch.functions.times import floor_div
from knockwatch.operators import components, intervals, ranking, windows
from tests.builders import frame, timestamp_at, sort_rows, rows_of

POINTS_SCHEMA = "id int, key string, time bigint, value bigint"


@pytest.fixture(scope="module")
def points():
    rng = random.Random(6)
    keys = ["hot"] * 5 + ["", "cold", None]
    return [
        (
            point_id,
            rng.choice(keys),
            rng.randrange(-90, 90),
            rng.choice([None, *range(-9, 9)]),
        )
        for point_id in range(400)
    ]


def get_values_in_range(points, key, since=-999, until=999):
    matching_points = (
        point for point in points if point[1] == key and since <= point[2] <= until
    )
    return [value for *_, value in matching_points if value is not None]


@pytest.mark.parametrize(("reach", "width"), [(0, 1), (9, 10), (10, 10), (25, 7)])
def test_trailing_sums(scattered, points, reach, width):
    df = frame(scattered, points, POINTS_SCHEMA)
    sums_df = windows.with_trailing_sums(
        df, ["key"], "time", reach, width, {"sum": "value"}
    )
    assert rows_of(sums_df, "id", "sum") == [
        (point_id, sum(get_values_in_range(points, key, time - reach, time)))
        for point_id, key, time, _ in points
    ]


def test_running_sums_and_maxima(scattered, points):
    args = (
        frame(scattered, points, POINTS_SCHEMA),
        ["key"],
        ["time"],
        floor_div(F.col("time"), 13),
    )
    window_values = {
        point_id: get_values_in_range(points, key, until=time)
        for point_id, key, time, _ in points
    }
    assert rows_of(
        windows.with_running_sum(*args, "value"), "id", "running", "overall"
    ) == [
        (point_id, sum(window_values[point_id]), sum(get_values_in_range(points, key)))
        for point_id, key, *_ in points
    ]
    expected_maxima = [
        (point_id, max(values, default=None))
        for point_id, values in window_values.items()
    ]
    with patch.object(windows, "_BLOCKS_PER_TIER", 3):
        for num_tiers in (1, 2):
            maxima_df = windows.with_running_max(*args, "value", num_tiers)
            assert rows_of(maxima_df, "id", "running") == expected_maxima


def test_hot_key_is_split_across_partitions(scattered):
    df = scattered.range(1000).selectExpr("'hot' AS key", "id AS time", "1 AS value")
    sums_df = windows.with_trailing_sums(df, ["key"], "time", 3, 20, {"sum": "value"})
    partition_sizes_df = (
        sums_df.filter("sum > 0").groupBy(F.spark_partition_id()).count()
    )
    assert max(count for _, count in partition_sizes_df.collect()) < 500


def test_merge_intervals_handles_nested_interval(scattered):
    rows = [
        ("a", 0, 100),
        ("a", 10, 20),
        ("a", 105, 110),
        ("a", 116, 116),
        ("b", 104, 104),
    ]
    df = frame(scattered, rows, "key string, since int, until int")
    merged_df = windows.merge_intervals(
        df, ["key"], "since", "until", 5, parts=F.count("*")
    )
    assert rows_of(merged_df) == [
        ("a", 0, 110, 3),
        ("a", 116, 116, 1),
        ("b", 104, 104, 1),
    ]


@pytest.mark.parametrize("size", [0, 1, 400])
def test_all_rows_are_ranked_across_partitions(scattered, points, size):
    ranked_df = ranking.add_global_rank(
        frame(scattered, points[:size], POINTS_SCHEMA), [F.desc("time"), "id"]
    )
    sorted_points = sorted(points[:size], key=lambda point: (-point[2], point[0]))
    assert rows_of(ranked_df) == [
        (rank, *point) for rank, point in enumerate(sorted_points, 1)
    ]


def test_exact_medians_and_percentiles(scattered):
    rng = random.Random(7)
    choices = [0.0, -0.0, 1e300, -1e-300, *[rng.uniform(-50, 50) for _ in range(80)]]
    groups = {size: sorted(rng.choices(choices, k=size)) for size in (1, 2, 3, 20, 501)}
    rows = [(size, value) for size, values in groups.items() for value in values]
    counts_df = ranking.compute_cumulative_counts(
        frame(scattered, rows, "size int, v double"), ["size"], "v"
    )
    p95 = ranking.value_at("v", ranking.nearest_rank_index(95, F.col("overall")))
    assert rows_of(counts_df.groupBy("size").agg(ranking.median("v"), p95)) == [
        (size, statistics.median(group), group[95 * size // 100])
        for size, group in groups.items()
    ]


def test_interval_joins_and_counts(scattered):
    rng = random.Random(8)

    def random_timestamp():
        return timestamp_at(rng.randrange(-9000, 9000, 450))

    interval_rows = [
        (i, i % 2, random_timestamp(), random_timestamp()) for i in range(40)
    ]
    interval_rows += [
        (40, 2, timestamp_at(0), timestamp_at(7000 * 365 * 86400)),
        (41, 2, timestamp_at(0), timestamp_at(0.001)),
    ]
    probe_rows = [(i, i % 3, random_timestamp()) for i in range(150)]
    expected_pairs = [
        (probe_id, interval_id)
        for probe_id, key, timestamp in probe_rows
        for interval_id, interval_key, since, until in interval_rows
        if key == interval_key and since <= timestamp < until
    ]
    join_inputs = (
        frame(scattered, probe_rows, "probe int, key int, at timestamp"),
        frame(
            scattered,
            interval_rows,
            "span int, key int, since timestamp, until timestamp",
        ),
    )
    index = intervals.IntervalIndex(join_inputs[1], "key")
    assert rows_of(index.join(join_inputs[0]), "probe", "span") == expected_pairs
    assert rows_of(
        intervals.with_active_count(*join_inputs, "key"), "probe", "active"
    ) == [
        (probe_id, sum(pair[0] == probe_id for pair in expected_pairs))
        for probe_id, *_ in probe_rows
    ]


def test_explode_range_emits_every_value_of_long_range(spark):
    ranges_df = frame(spark, [(-5, 9000), (3, 2)], "first bigint, last bigint")
    exploded_df = intervals.explode_range(ranges_df, "n", F.col("first"), F.col("last"))
    assert rows_of(exploded_df, "n") == [(n,) for n in range(-5, 9001)]


def test_multi_decade_range_is_split_across_partitions(spark):
    hours_df = intervals.explode_range(spark.range(1), "n", F.lit(0), F.lit(490_000))
    partition_sizes_df = hours_df.groupBy(F.spark_partition_id()).count()
    assert max(count for _, count in partition_sizes_df.collect()) < 300_000


def test_preaggregated_interval_join_size_is_independent_of_point_density(spark):
    bound_exprs = (
        "timestamp_seconds(id % 50) AS since",
        "timestamp_seconds(100 + id div 10) AS until",
    )
    index = intervals.IntervalIndex(
        spark.range(1000).selectExpr("0 AS key", *bound_exprs), "key"
    )
    join_stats = []
    for points_per_second in (1, 200):
        timestamp_expr = f"timestamp_millis(id * 1000 div {points_per_second}) AS at"
        points_df = spark.range(200 * points_per_second).selectExpr(
            "0 AS key", "'m' AS metric", timestamp_expr
        )
        joined_df = index.join(
            index.reduce(points_df, "metric", F.count("*").alias("points"))
        )
        join_stats.append(
            joined_df.selectExpr(
                "count(*)", f"sum(points) / {points_per_second}"
            ).first()
        )
    assert join_stats[0] == join_stats[1] and join_stats[0][1] == 125_000


@pytest.mark.parametrize("local_contraction", [True, False])
def test_connected_components_of_path_star_and_random_graphs(
    scattered, monkeypatch, local_contraction
):
    if not local_contraction:
        monkeypatch.setattr(components, "_contracted_locally", lambda edges: edges)
    rng = random.Random(9)
    nodes = [f"n{i}" for i in rng.sample(range(9999), 500)] + ["", "ä", "🔑", "\uffff"]
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *[(nodes[200], leaf) for leaf in nodes[201:300]],
    ]
    edges += [tuple(rng.sample(nodes[300:], 2)) for _ in range(130)] + [
        (nodes[-1], nodes[-2])
    ] * 2
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))

    edges_df = frame(scattered, edges, "a string, b string").repartition(5)
    expected = sort_rows(
        (node, min(component)) for node, component in component_by_node.items()
    )
    assert rows_of(components.connected_components(edges_df)) == expected
