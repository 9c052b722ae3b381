"""Each job with reference SQL must return exactly what the SQL returns."""

import pytest

from citycams.sqlref import reference_sql
from tests.oracle import assert_matches_sql
from tests.jobs import JOBS_WITH_SQL


@pytest.mark.parametrize("name", sorted(JOBS_WITH_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    df = JOBS_WITH_SQL[name](spark, root)
    assert_matches_sql(df, reference_sql(name), root)
