"""Every job with a DuckDB statement returns exactly that statement's rows."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, duck
from voltaic.plans import jobs
from voltaic.plans.duckdb_sql import STATEMENTS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_dir, folder, name):
    sf = os.path.join(data_dir, folder)
    expected = duck(sf).execute(STATEMENTS[name]).df()
    assert_same_rows(getattr(jobs, name)(spark, sf), expected, f"{name}@{folder}")
