"""Every job with expected-result SQL returns the same rows as that SQL (DuckDB)."""

import pytest

from marketlens.operators.sql import available, job_sql
from marketlens.plans import jobs
from tests.helpers import assert_same, data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", available())
def test_job_matches_job_sql(spark, job, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, job)(spark, folder), job_sql(job), folder)
