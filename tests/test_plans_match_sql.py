"""Check each predefined query that has reference SQL against DuckDB's result for that SQL."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from cambist.plans import all_plans
from tests.compare import assert_matches_sql

PLANS = all_plans()
SQL = {
    name: sql
    for name, plan in PLANS.items()
    if (sql := getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir):
    """Run the selected comparisons concurrently, as on small tables each mostly waits for Spark."""
    data_dirs = {"sample": os.path.join(data_root, "sf0.001"), "awkward": awkward_dir}

    def compare_with_sql(query_name: str, dataset: str) -> None:
        assert_matches_sql(
            PLANS[query_name](spark, data_dirs[dataset]),
            SQL[query_name],
            data_dirs[dataset],
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
