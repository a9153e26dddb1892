import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stagedoor import jobs
from stagedoor.model import SCHEMAS
from stagedoor.operators.booking import register_clients
from stagedoor.plans.revenue import read_ticket_facts, ticket_facts, write_ticket_facts
from stagedoor.sources.tables import read_venue
from tests.seed_fixture import write_seed


@pytest.fixture(scope="module")
def seed(spark):
    import tempfile

    return write_seed(spark, tempfile.mkdtemp(prefix="stagedoor-seed-"))


def test_signup_limits(spark):
    # Sign-up requests made up for the test: only the one aged 200 is valid.
    rows = [(1, "Ann", "Lee", 200, "a@dune.test"), (2, "Bob", "Lee", 256, "b@dune.test"),
            (3, "Cy", "Lee", -1, "c@dune.test"), (4, "x" * 21, "Lee", 30, "d@dune.test"),
            (5, "Di", "Lee", 30, None), (6, "Ed", "", 40, "e@dune.test"), (7, None, None, None, None)]
    got = {r.request_seq: (r.status, r.reason, r.client_id) for r in
           register_clients(spark.createDataFrame(rows, SCHEMAS["registrations"]), 31).collect()}
    assert got == {1: ("accepted", None, 32), 2: ("rejected", "age_out_of_range", None),
                   3: ("rejected", "age_out_of_range", None), 4: ("rejected", "name_too_long", None),
                   5: ("rejected", "email_null", None), 6: ("accepted", None, 33),
                   7: ("rejected", "name_null", None)}


def test_booking_by_name_can_fail_before_any_write(spark, seed, scratch_dir):
    # One valid request and one from an unknown buyer (made up for the test).
    requests = [(1, "Ana", "Reed", "ana@reef.test", "Tide", dt.date(2030, 5, 2), 4),
                (2, "Nobody", "Here", "x@dune.test", "Tide", dt.date(2030, 5, 2), 2)]
    spark.createDataFrame(requests, SCHEMAS["booking_requests"]).coalesce(1).write.parquet(
        os.path.join(seed, "booking_requests.parquet"))
    out = os.path.join(scratch_dir, "strict")
    with pytest.raises(ValueError, match="client_not_found"):
        jobs.book_tickets_by_name(spark, seed, out=out, on_error="raise")
    assert not os.path.exists(os.path.join(out, "tickets"))
    kept = {r.request_seq: (r.status, r.reason, r.ticket_id) for r in
            jobs.book_tickets_by_name(spark, seed, out=os.path.join(scratch_dir, "lenient")).collect()}
    assert kept == {1: ("accepted", None, 6), 2: ("rejected", "client_not_found", None)}
    assert spark.read.parquet(os.path.join(scratch_dir, "lenient", "logs")).count() == 2


def test_fact_table_rerun_replaces_only_its_months(spark, seed, scratch_dir):
    out = os.path.join(scratch_dir, "facts")
    facts = ticket_facts(read_venue(spark, seed))
    write_ticket_facts(facts, out)
    before = read_ticket_facts(spark, out).count()
    may = facts.where(F.month("show_date") == 5).withColumn("client_credentials", F.lit("rerun"))
    write_ticket_facts(may, out)
    after = read_ticket_facts(spark, out)
    assert after.count() == before
    assert after.where(F.month("show_date") == 12).where(F.col("client_credentials") == "rerun").count() == 0
    assert after.where(F.month("show_date") == 5).where(F.col("client_credentials") != "rerun").count() == 0
