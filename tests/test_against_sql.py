"""Every job with a SQL statement returns the same rows as DuckDB on that statement."""

import os

import pytest

from quasimask import jobs, sql
from tests.compare import assert_same
from tests.conftest import data_dir

JOBS = {name: getattr(jobs, name) for name in sql.names()}
# The odd tables hold nulls, repeated rows and repeated keys; more folders can be listed.
FOLDERS = os.environ.get("TEST_SQL_FOLDERS", "odd").split(",")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, folder):
    path = os.path.join(data_dir(), folder)
    if not os.path.exists(path):
        pytest.skip(f"no {folder} tables")
    assert_same(JOBS[name](spark, path), path, sql.load(name), name)
