"""Every job with a reference SQL statement returns the same rows as DuckDB running it."""

import os

import pytest

from playrank import jobs
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck

PAIRS = sorted(name[: -len("_SQL")].lower() for name in dir(jobs)
               if name.endswith("_SQL") and name != "PREPARED_PLAY_ROWS_CTE")


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", PAIRS)
def test_job_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    got = getattr(jobs, name)(spark, data_dir)
    expected = duck(data_dir, getattr(jobs, name.upper() + "_SQL"))
    assert_same_rows(got, expected)
