"""Check that every query matches its reference SQL, if any, and has a scalable physical plan."""

import re
from importlib import import_module

import pytest

from stockcast.queries import available_queries
from tests.support.compare import assert_matches_sql


def get_reference_sql(query) -> str | None:
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = [
    query for query in available_queries().values() if get_reference_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), get_reference_sql(query), tables)


@pytest.fixture(scope="module", params=available_queries())
def on_empty_tables(request, spark, empty_tables):
    return request.param, available_queries()[request.param](spark, empty_tables)


def test_query_plan_has_no_cartesian_product_or_global_window(on_empty_tables, capsys):
    _, result_df = on_empty_tables
    result_df.explain()
    plan = capsys.readouterr().out
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Window .*\n(.*\n){1,3}.*Exchange SinglePartition", plan)


def test_query_accepts_empty_tables(on_empty_tables):
    name, result_df = on_empty_tables
    calendar_row_count = 72 if name == "revenue_outlook" else 0
    assert len(result_df.collect()) == calendar_row_count
