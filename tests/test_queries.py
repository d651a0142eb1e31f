"""Check every catalog query against its brute-force reference and, if available, its SQL version."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import duckdb
import pytest

from ganttry.plans import (
    boards_sql,
    documents_sql,
    register_sql,
    schedules_sql,
    services_sql,
    words_sql,
)
from ganttry.plans.catalog import QUERIES
from ganttry.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import assert_same_rows, collect_dicts

for module in pkgutil.iter_modules(brute_force.__path__):
    importlib.import_module(f"{brute_force.__name__}.{module.name}")

SQL = {
    name: getattr(module, name.upper())
    for module in (
        boards_sql,
        documents_sql,
        register_sql,
        schedules_sql,
        services_sql,
        words_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}

load_reference_tables = cache(brute_force.Tables)


@pytest.fixture(scope="module", params=["odd_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a future per selected query, run concurrently since no single query uses all cores."""
    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    selected_queries = dict.fromkeys(
        params["query"] for params in test_params if "query" in params
    )

    def run_query(name):
        return collect_dicts(QUERIES[name](spark, folder))

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_brute_force(results, folder, query):
    result = results[query].result()
    tables = load_reference_tables(folder)
    assert result
    if query in brute_force.RESULT_VALIDATORS:
        brute_force.RESULT_VALIDATORS[query](tables, result)
    else:
        assert_same_rows(result, brute_force.EXACT_REFERENCES[query](tables))


@pytest.mark.parametrize("query", SQL)
def test_query_matches_sql(results, folder, query):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        relation = conn.sql(SQL[query])
        expected = [dict(zip(relation.columns, row)) for row in relation.fetchall()]
    assert_same_rows(results[query].result(), expected)
