"""Every query with reference SQL gives the same rows in Spark and in DuckDB."""

import os

import pytest

from formweave.plans import jobs
from formweave.plans.reference_sql import BY_QUERY
from formweave.streaming import pages as stream_pages

from tests.compare import assert_same

FOLDERS = [os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), os.path.join(os.environ["TEST_DATA_DIR"], "odd")]


def job_for(name):
    if name == "stream_extract_pages":
        return stream_pages.stream_extract_pages_job
    return getattr(jobs, f"{name}_job")


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, name, folder):
    assert_same(job_for(name)(spark, folder), folder, BY_QUERY[name])
