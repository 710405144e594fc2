"""Check that each query with a reference statement in its package's ``sql`` module returns exactly the same rows."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_same_rows, connect_duckdb


def _iter_sql_statements():
    for package in (
        "warehouse",
        "streaming",
        "medallion",
        "modelled",
        "quality",
        "plans",
    ):
        queries, sql = (
            import_module(f"orderloom.{package}.{module}")
            for module in ("queries", "sql")
        )
        for name, query in vars(queries).items():
            if getattr(query, "__module__", None) == queries.__name__ and hasattr(
                sql, name.upper()
            ):
                yield query, getattr(sql, name.upper())


SQL_STATEMENTS = dict(_iter_sql_statements())


@pytest.fixture(
    scope="module", params=["sample", "awkward_without_broadcasts", "empty"]
)
def results(request, spark, data_root, odd_dir, empty_dir):
    """Run the selected queries on one dataset. They run concurrently because they mostly block on Spark."""
    session = spark.newSession()
    data_dir = {"sample": f"{data_root}/sf0.001", "empty": empty_dir}.get(
        request.param, odd_dir
    )
    if data_dir == odd_dir:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return data_dir, {
            query: pool.submit(_fetch, query, session, data_dir)
            for query in dict.fromkeys(selected)
        }


def _fetch(query, session, data_dir):
    return query(session, data_dir).toArrow()


@pytest.mark.parametrize("query", SQL_STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, query):
    data_dir, futures = results
    assert_same_rows(
        futures[query].result(), connect_duckdb(data_dir), SQL_STATEMENTS[query]
    )
