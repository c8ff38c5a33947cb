"""Check exact-result queries against DuckDB reference SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from knockwatch.plans.landing import LandingError
from knockwatch.queries.catalog import discover_queries
from knockwatch.sources.scratch import stage
from tests.comparison import assert_same_table, expected_table, get_reference_sql

CASES = [
    (folder, name)
    for folder in ("sample_dir", "odd_dir", "empty_dir")
    for name in discover_queries()
    if get_reference_sql(name)
    and (folder, name) != ("empty_dir", "smoke_check_landing")
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan
    return df


@pytest.fixture(scope="module")
def checked_writes(spark):
    """Check the physical plan of every write, since most jobs do their main work in writes."""
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "write", property(lambda df: get_writer(assert_scalable(df)))
        )
        yield


@pytest.fixture(scope="module")
def results(request, spark, checked_writes):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""

    def run_query(name, data_dir):
        return assert_scalable(discover_queries()[name](spark, data_dir)).toArrow()

    selected_cases = [
        (item.callspec.params["folder"], item.callspec.params["name"])
        for item in request.session.items
        if item.function is test_query_equals_its_statement
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for folder, name in selected_cases:
        with suppress(pytest.skip.Exception):
            futures[folder, name] = pool.submit(
                run_query, name, request.getfixturevalue(folder)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("folder", "name"), CASES)
def test_query_equals_its_statement(request, results, folder, name):
    expected = expected_table(name, request.getfixturevalue(folder))
    assert_same_table(results[folder, name].result(), expected)


def test_plan_check_detects_cross_join_in_staged_write(spark, checked_writes):
    with pytest.raises(AssertionError, match="NestedLoop"):
        stage(spark.range(2).crossJoin(spark.range(2).toDF("other")), "hidden")


def test_smoke_check_rejects_empty_landing_zone(spark, empty_dir):
    with pytest.raises(LandingError):
        discover_queries()["smoke_check_landing"](spark, empty_dir)


def test_all_reference_queries_return_rows_on_edge_case_data(odd_dir):
    query_names = {name for _, name in CASES}
    assert not [
        name for name in query_names if not expected_table(name, odd_dir).num_rows
    ]
