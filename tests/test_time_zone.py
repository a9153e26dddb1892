"""Results over wall-clock timestamps do not depend on the session time zone."""

import os

import pytest

from stagedoor import jobs
from stagedoor.operators.sessions import STREAM_CLIENT_SESSIONS_SQL
from stagedoor.plans import demand
from stagedoor.streaming import feed
from tests.oracle import assert_same

CASES = [
    ("booking_lead_time", demand.BOOKING_LEAD_TIME_SQL, False),
    ("out_of_order_requests", demand.OUT_OF_ORDER_REQUESTS_SQL, False),
    ("request_cohort_retention", demand.REQUEST_COHORT_RETENTION_SQL, False),
    ("stream_requests_hourly", feed.STREAM_REQUESTS_HOURLY_SQL, True),
    ("stream_show_demand_sliding", feed.STREAM_SHOW_DEMAND_SLIDING_SQL, True),
    ("stream_client_sessions", STREAM_CLIENT_SESSIONS_SQL, True),
]


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name,sql,writes", CASES, ids=[c[0] for c in CASES])
def test_same_result_in_another_zone(new_york, sf001, scratch_dir, name, sql, writes):
    kwargs = {"out": os.path.join(scratch_dir, "out")} if writes else {}
    df = getattr(jobs, name)(new_york, sf001, **kwargs)
    assert assert_same(df, sf001, sql) > 0
