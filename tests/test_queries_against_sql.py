"""Tests that every query with a reference SQL implementation returns the same result as DuckDB."""

import importlib

import pytest

from tests.compare import assert_matches_sql


def iter_queries_with_sql():
    for package in ("catalog", "paintings", "faces", "retrieval", "video", "plans"):
        queries, sql = (
            importlib.import_module(f"artloom.{package}.{module}")
            for module in ("queries", "sql")
        )
        for name, query in vars(queries).items():
            if (
                getattr(query, "__module__", None) == queries.__name__
                and name[0] != "_"
                and hasattr(sql, name.upper())
            ):
                yield pytest.param(query, getattr(sql, name.upper()), id=name)


@pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), folder, sql)
