"""Each job with a SQL statement of its result is compared with DuckDB running
that statement over the same tables, on several sizes and on the odd-rows copy."""

import os

import pytest

from tests.compare import assert_same, register_views
from tests.conftest import DATA_DIR
from tickwise.plans import result_sql, result_sql_names
from tickwise.plans.catalog import JOBS

FOLDERS = [f for f in ("odd", "sf0.001", "sf0.01") if os.path.isdir(os.path.join(DATA_DIR, f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", result_sql_names())
def test_job_matches_sql(spark, duck, name, folder):
    path = os.path.join(DATA_DIR, folder)
    register_views(duck, path)
    job = JOBS[name]
    assert_same(job.run(spark, path), duck, result_sql(name), list(job.key))
