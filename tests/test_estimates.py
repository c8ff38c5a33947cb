"""Test sketches against exact results, and models against held-out data or injected patterns."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from knockwatch.operators import scaling, sketches
from knockwatch.plans import models
from knockwatch.queries import estimates
from knockwatch.queries.shared_sql import (
    STATUS_COUNTS_SQL,
    HISTORY_FAILURE_CTES,
    STREAM_FAILURE_CTES,
)
from knockwatch.queries.snapshot import HELD_OUT_FROM
from knockwatch.schemas import TABLE_SCHEMAS
from knockwatch.sources.tables import load
from tests.builders import EPOCH, event, frame, timestamp_at, rows_of
from tests.comparison import assert_same_table, connect_duckdb


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir, query):
    return {
        key: values for key, *values in connect_duckdb(data_dir).sql(query).fetchall()
    }


def index_by_key(df):
    rows = df.collect()
    assert len({key for key, *_ in rows}) == len(rows)
    return {key: values for key, *values in rows}


def assert_heavy_hitters(estimated_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {
        source for source, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimated_counts)
    for source, (estimate,) in estimated_counts.items():
        assert exact_counts[source] >= 0.004 * total
        assert abs(estimate - exact_counts[source]) <= 0.001 * total


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    expected = exact(
        data_dir,
        f"""WITH {HISTORY_FAILURE_CTES}
        SELECT coalesce(day, 'all'), count(*), count(DISTINCT source_ip), count(DISTINCT user_name)
        FROM (SELECT *, left(producer_ts, 10) AS day FROM failures)
        GROUP BY ROLLUP (day) HAVING count(*) > 0""",
    )
    estimated = index_by_key(estimates.approx_distinct_attackers(spark, data_dir))
    assert estimated.keys() == expected.keys()
    for period, (failure_count, *distinct_counts) in estimated.items():
        assert failure_count == expected[period][0]
        assert distinct_counts == pytest.approx(expected[period][1:], rel=0.02)


def test_daily_sketches_merge_without_double_counting_sources(spark, tmp_path):
    def update_sketches(second, sources):
        events = [event(second, str(source), user=None) for source in sources]
        return models.estimate_distinct(
            frame(spark, events, TABLE_SCHEMAS["auth_events"]), str(tmp_path)
        )

    update_sketches(-1, range(40_000))
    update_sketches(0, range(5))
    estimated = index_by_key(update_sketches(0, range(20_000, 60_000)).table)
    assert estimated["all"] == [80_000, pytest.approx(60_000, rel=0.02), 0]


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    expected = exact(
        data_dir,
        f"""WITH {STREAM_FAILURE_CTES}
        SELECT shard, list_sort(list((epoch_us(handled_at) - ms * 1000) / 1000))
        FROM failures GROUP BY shard""",
    )
    estimated = index_by_key(estimates.approx_record_lag_percentiles(spark, data_dir))
    assert estimated.keys() == expected.keys()
    for shard, (count, *quantiles, max_lag) in estimated.items():
        (lags,) = expected[shard]
        assert (count, max_lag) == (len(lags), lags[-1])
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count) + 1, count)
            assert lags[min_rank - 1] <= lag <= lags[max_rank - 1]


def test_heavy_hitters(spark, data_dir):
    failures_sql = "SELECT source_ip FROM auth_events WHERE status = 'failed'"
    exact_counts = Counter(
        source for (source,) in connect_duckdb(data_dir).sql(failures_sql).fetchall()
    )
    assert_heavy_hitters(
        index_by_key(estimates.approx_heavy_sources(spark, data_dir)), exact_counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(scattered):
    sources = ["third"] * 66_000 + ["on the line"] * 1000 + ["just under"] * 799
    sources += map(str, range(200_000 - len(sources)))
    random.Random(12).shuffle(sources)
    df = frame(scattered, zip(sources), "source_ip string").repartition(7)
    heavy_hitters_df = sketches.find_heavy_hitters(
        df.withColumn("status", F.lit("failed"))
    )
    assert_heavy_hitters(index_by_key(heavy_hitters_df), Counter(sources))


def test_scores_rank_held_out_attackers_above_benign_sources(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    events_df, verdicts_df = (
        load(spark, data_dir, name) for name in ("auth_events", "source_verdicts")
    )
    result = models.score_sources(events_df, verdicts_df, HELD_OUT_FROM)
    held_out_pdf = (
        result.table.where("held_out").join(verdicts_df, "source_ip").toPandas()
    )
    attacker_scores = held_out_pdf.score[held_out_pdf.verdict == "attacker"].to_numpy()[
        :, None
    ]
    benign_scores = held_out_pdf.score[held_out_pdf.verdict == "benign"].to_numpy()
    auc = np.mean(
        (attacker_scores > benign_scores) + (attacker_scores == benign_scores) / 2
    )
    assert auc >= 0.9
    assert result.report["area_under_roc"] == pytest.approx(auc, abs=0.002)


def test_held_out_verdicts_do_not_influence_scores(spark, sample_dir):
    events_df = load(spark, sample_dir, "auth_events")
    verdicts_df = load(spark, sample_dir, "source_verdicts")
    train_verdicts_df = verdicts_df.where(F.col("reviewed_at") < F.lit(HELD_OUT_FROM))
    scores_with_held_out, scores_without_held_out = (
        dict(
            models.score_sources(events_df, labels_df, HELD_OUT_FROM)
            .table.drop("held_out")
            .collect()
        )
        for labels_df in (verdicts_df, train_verdicts_df)
    )
    assert scores_with_held_out == pytest.approx(scores_without_held_out, abs=1e-9)


def test_every_source_gets_a_score(spark, data_dir):
    scores = index_by_key(estimates.score_source_reputation(spark, data_dir))
    assert (
        scores.keys()
        == exact(data_dir, "SELECT DISTINCT source_ip FROM auth_events").keys()
    )
    assert all(
        0 <= score <= 1 and held_out in (True, False)
        for score, held_out in scores.values()
    )


def test_single_class_training_data_yields_neutral_scores(spark):
    events_df = frame(
        spark, [event(0, "a"), event(0, "b", "accepted")], TABLE_SCHEMAS["auth_events"]
    )
    verdicts_df = frame(
        spark, [("a", "attacker", timestamp_at(0))], TABLE_SCHEMAS["source_verdicts"]
    )
    result = models.score_sources(events_df, verdicts_df, HELD_OUT_FROM)
    assert rows_of(result.table) == [("a", 0.5, False), ("b", 0.5, False)]
    assert result.report["area_under_roc"] is None


def test_behaviour_clusters_are_compact_and_converged(spark, data_dir):
    counts = exact(
        data_dir,
        f"SELECT source_ip, {STATUS_COUNTS_SQL}, count(DISTINCT user_name) FROM auth_events GROUP BY ALL",
    )
    assignments = index_by_key(estimates.group_source_behaviour(spark, data_dir))
    assert assignments.keys() == counts.keys()
    if counts:
        features = np.log1p(list(counts.values()))
        labels = np.array([assignments[source][0] for source in counts])
        assert set(labels) == set(range(5))
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(features)), labels]
        assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9) >= 0.98
        assert (
            assigned_sq_distances.sum()
            <= 0.35 * ((features - features.mean(axis=0)) ** 2).sum()
        )


@pytest.mark.parametrize("kinds", [1, 5, 6])
def test_cluster_count_is_min_of_k_and_distinct_behaviours(spark, kinds):
    events = [
        event(0, f"{count}") for count in range(1, kinds + 1) for _ in range(count)
    ]
    events += [event(0, f"1 {duplicate_id}") for duplicate_id in range(500)]
    result = models.group_sources(frame(spark, events, TABLE_SCHEMAS["auth_events"]))
    assert [group["group_no"] for group in result.report["groups"]] == list(
        range(min(kinds, 5))
    )
    assert (
        len({group for source, group in result.table.collect() if source[0] == "1"})
        == 1
    )


def test_amdahl_fit_recovers_parameters_and_returns_null_for_undefined_fraction(spark):
    runs = [(1, nodes, 10 + 30 / nodes) for nodes in (1, 3, 5)]
    runs += [(2, 1, 0.0), (2, 3, 12.0), (2, 3, 35.125), (3, 2, 1.0), (3, 2, 9.0)]
    runs_df = frame(
        spark, runs, "cluster_id int, labelled_nodes int, elapsed_seconds double"
    )
    valid_df = runs_df.selectExpr(
        "*", "true AS stable", "true AS label_correct", "false AS warmup"
    )
    assert rows_of(scaling.fit_amdahls_law(valid_df)) == [
        pytest.approx((1, 3, 10, 30, 0.25)),
        pytest.approx((2, 3, 35.34375, -35.34375, None)),
    ]


def test_flags_injected_bursts_but_not_daily_seasonality(spark):
    rng, day = random.Random(13), 86400
    events = [event(rng.uniform(0, 10 * day), host="busy") for _ in range(9000)]
    nightly_seconds = [
        night * day + 7200 + second
        for night in range(10)
        for second in range(0, 3600, 6)
    ]
    events += [event(second, host="backup") for second in nightly_seconds]
    injected_bursts = [("backup", 4 * day + 43200), ("busy", 6 * day + 7200)]
    events += [
        event(second, host=host) for host, second in injected_bursts for _ in range(50)
    ]
    scores_df = models.score_host_rates(
        frame(spark, events, TABLE_SCHEMAS["auth_events"])
    ).table
    assert (
        rows_of(scores_df.where("anomalous"), "host", F.col("window_start") - EPOCH)
        == injected_bursts
    )


def test_baselines_are_independent_per_host_and_handle_new_hosts(spark):
    def compute_scores(events):
        return models.score_host_rates(
            frame(spark, events, TABLE_SCHEMAS["auth_events"])
        ).table

    day = 86400
    old_host_events = [event(second, host="old") for second in range(0, 10 * day, 200)]
    new_host_events = [
        event(second, host="late") for second in range(8 * day + 45_600, 10 * day, 15)
    ]
    scores_df = compute_scores(
        [*old_host_events, *new_host_events, event(-EPOCH, host="stray")]
    )
    assert_same_table(
        scores_df.where("host = 'old'").toArrow(),
        compute_scores(old_host_events).toArrow(),
    )
    assert scores_df.where("anomalous").isEmpty()
