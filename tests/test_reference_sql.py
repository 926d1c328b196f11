"""Every job with reference SQL returns exactly the rows the SQL states, on a real load."""

import pytest

from cdmforge import jobs
from cdmforge.plans.reference_sql import REFERENCE_SQL

from .compare import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, con, REFERENCE_SQL[name])
