"""Every batch report equals its plain-SQL statement, on generated and on odd tables."""

from __future__ import annotations

import pytest

from tidemark import reports, sql
from tidemark.streaming import replay

from .compare import diff, duck_rows

NAMES = sql.available()


def job(name):
    """The report of that name, or the replayed streaming job when it is one."""
    fn = getattr(replay, name, None)
    if fn is not None and fn.__module__ == replay.__name__:
        return fn
    return getattr(reports, name)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_on_odd_tables(spark, odd_dir, name):
    got = job(name)(spark, odd_dir).collect()
    want = duck_rows(odd_dir, sql.statement(name))
    problem = diff(got, want)
    assert not problem, problem


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_on_small_tables(spark, small_dir, name):
    got = job(name)(spark, small_dir).collect()
    want = duck_rows(small_dir, sql.statement(name))
    problem = diff(got, want)
    assert not problem, problem
