"""Every job that has a DuckDB statement of its result is compared with it, row for row."""

from __future__ import annotations

import pytest

from roamlens.plans import jobs
from roamlens.plans import sql as checks
from tests.conftest import assert_same_rows, duck

NAMES = checks.names()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, sf001, name):
    expected = duck(sf001).sql(checks.load(name)).df()
    actual = getattr(jobs, name)(spark, sf001)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement_on_odd_rows(spark, odd, name):
    expected = duck(odd).sql(checks.load(name)).df()
    actual = getattr(jobs, name)(spark, odd)
    assert_same_rows(actual, expected)
