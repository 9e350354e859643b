"""Check that every query matches its SQL definition exactly and uses scalable query plans.

The queries for each dataset run concurrently in one Spark session. This is faster and verifies
that they don't interfere with each other.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from starmart.queries import discover_queries, sql_definitions
from starmart.session import session_settings
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    run_named_sql,
    recorded_plans,
)

QUERIES = discover_queries()
DATA_SETS = {"small_data": {}, "awkward_data": CLUSTER_LIKE_CONF, "empty_data": {}}


class QueryRuns(NamedTuple):
    data_set: str
    data_dir: str
    outcomes: dict
    plans: list


@pytest.fixture(scope="module", params=DATA_SETS)
def runs(request, spark):
    data_dir = request.getfixturevalue(request.param)
    tests = [item for item in request.session.items if item.module is request.module]
    names = {item.callspec.params.get("name") for item in tests}
    selected = [name for name in QUERIES if name in names or None in names]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with session_settings(spark, DATA_SETS[request.param]), recorded_plans(
        spark
    ) as plans:
        with ThreadPoolExecutor(max_workers=4) as pool:
            futures = {name: pool.submit(run_query, name) for name in selected}
    return QueryRuns(request.param, data_dir, futures, plans)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_result(runs, name):
    actual = runs.outcomes[name].result()
    if runs.data_set == "awkward_data":
        assert actual.num_rows > 0
    if name in sql_definitions():
        expected = run_named_sql(name, runs.data_dir)
        assert actual.column_names == expected.column_names
        assert actual.schema.types == expected.schema.types
        assert_same_rows(actual, expected)
    elif runs.data_set == "empty_data":
        assert actual.num_rows == 0


def test_plans_avoid_cross_joins_python_udfs_and_unpartitioned_windows(runs):
    assert len(runs.plans) > len(QUERIES)
    for plan in runs.plans:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan
        )
        assert not re.search(
            r"windowspecdefinition\(([^,]* (ASC|DESC) |specifiedwindow)", plan
        )
