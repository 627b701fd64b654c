"""Every query that has expected-result SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import importlib

import pytest

from paylake.plans.sql import oracle_queries
from tests.conftest import data_dir
from tests.sql_compare import duck_rows, normalized

MODULES = ["paylake.plans.metrics", "paylake.plans.reports", "paylake.plans.checks",
           "paylake.plans.accounts",
           "paylake.plans.refresh", "paylake.plans.retrieval", "paylake.streaming.jobs"]


def query_function(name):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


SQL = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_expected_sql(spark, name, folder):
    root = data_dir() / folder
    if not root.exists():
        root = data_dir().parent / folder
    cols, expected = duck_rows(SQL[name], root)
    df = query_function(name)(spark, str(root))
    assert df.columns == cols
    got = normalized([tuple(r) for r in df.collect()])
    assert got == normalized(expected)
