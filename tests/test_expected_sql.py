"""Every query with expected-result SQL returns the same rows as that SQL.

The comparison runs on the smallest tables and on the odd copy, which holds
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from strata import jobs
from strata.plans.expected_sql import available, expected_sql
from tests.compare import assert_same
from tests.conftest import duck_for

# Columns no SQL text can predict: the load time of a run.
_VOLATILE = ("dwh_create_date",)


@pytest.fixture(scope="module")
def duck_small(small_dir):
    return duck_for(small_dir)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("name", available())
def test_matches_expected_sql_small(spark, small_dir, duck_small, name):
    job = getattr(jobs, name)
    assert_same(job(spark, small_dir), duck_small, expected_sql(name), drop=_VOLATILE)


@pytest.mark.parametrize("name", available())
def test_matches_expected_sql_odd(spark, odd_dir, duck_odd, name):
    job = getattr(jobs, name)
    assert_same(job(spark, odd_dir), duck_odd, expected_sql(name), drop=_VOLATILE)
