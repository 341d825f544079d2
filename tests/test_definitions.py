"""Compare each query that has a SQL definition against it on the sample, messy and empty extracts."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_matches_definition,
    refusing_unscalable_plans,
)
from tillhouse.definitions import get_sql_definition
from tillhouse.queries import all_queries
from tillhouse.runtime import overridden

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_sql_definition(query)
}


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def source(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def comparisons(request, spark, source) -> Iterator[dict[str, Future[int]]]:
    """Run the selected queries concurrently, since a single small query leaves most cores idle."""
    source_dir = request.getfixturevalue(source)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    names = [params["name"] for params in selected_params if params["source"] == source]
    spark_conf = CLUSTER_LIKE_CONF if source == "messy" else {}
    with overridden(spark, spark_conf), refusing_unscalable_plans(), ThreadPoolExecutor(
        5
    ) as pool:
        yield {
            name: pool.submit(
                assert_matches_definition, spark, QUERIES_WITH_SQL[name], source_dir
            )
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(comparisons, source, name):
    row_count = comparisons[name].result()
    assert row_count > 0 or source == "empty"
