"""The checked jobs on a small copy of the tables full of nulls, repeated rows and keys."""

import os

import pytest

from stagedoor import jobs
from tests.oracle import assert_same
from tests.test_analytics import CASES as ANALYTICS
from tests.test_integrity_booking import CASES as INTEGRITY
from tests.test_reports import CASES as REPORTS

CASES = [(n, s, o) for n, s, o in REPORTS] + [(n, s, False) for n, s in INTEGRITY] + list(ANALYTICS)


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, name, sql, ordered):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same(df, odd_dir, sql.format(as_of_date="2025-06-01"), ordered=ordered)
