"""Each cleaning rule on made-up values, and the release over cleaned records."""

import os

import pytest

from quasimask import jobs
from tests.conftest import data_dir


def test_cleaned_release_has_one_row_for_each_case(spark):
    folder = os.path.join(data_dir(), "odd")
    released = jobs.cleaned_local_release(spark, folder).collect()
    cases = jobs.records(spark, folder).select("case_id").distinct().count()
    assert len(released) == len({r.case_id for r in released}) == cases
    assert min(r.class_size for r in released) >= 4 and min(r.distinct_sensitive for r in released) >= 3
