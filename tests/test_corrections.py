"""Rebooking a closed hall, erasing clients, suggestions for failed look-ups, and syncing a copy."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stagedoor import jobs
from stagedoor.model import SCHEMAS, STORED_TABLES
from stagedoor.operators.erasure import ERASE_CLIENTS_SQL
from stagedoor.operators.near_text import near_texts, plain_text
from stagedoor.plans.rebooking import REBOOKED_COUNTS_SQL
from stagedoor.plans.suggestions import LOOKUP_SUGGESTIONS_SQL
from tests.oracle import assert_same
from tests.seed_fixture import seed_rows, write_seed


@pytest.mark.parametrize("name, sql", [("erase_clients", ERASE_CLIENTS_SQL), ("lookup_suggestions", LOOKUP_SUGGESTIONS_SQL)])
def test_jobs_equal_sql(spark, sf001, name, sql):
    assert assert_same(getattr(jobs, name)(spark, sf001), sf001, sql) > 0


def test_closed_hall_is_rebooked_without_selling_a_seat_twice(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "rebooked")
    report = jobs.rebook_closed_hall(spark, sf001, out=out).cache()
    assert assert_same(report.drop("new_show_id", "new_seat_id"), sf001, REBOOKED_COUNTS_SQL.replace("{as_of_date}", "2025-06-01")) > 0
    read = lambda name: spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
    moved = report.where("outcome = 'moved'").select("ticket_id", F.col("new_show_id").alias("show_id"), F.col("new_seat_id").alias("seat_id"))
    assert moved.select("show_id", "seat_id").distinct().count() == moved.count() > 0
    assert moved.join(read("tickets"), ["show_id", "seat_id"]).count() == 0
    assert moved.join(read("shows"), "show_id").join(read("seats"), ["seat_id", "hall_id"]).where("hall_id <> 13 AND show_date > '2025-06-01'").count() == moved.count()
    after = spark.read.parquet(os.path.join(out, "tickets.parquet"))
    refunded = report.where("outcome = 'refunded'").select("ticket_id")
    assert after.distinct().count() == read("tickets").distinct().count() - refunded.count()
    assert after.join(moved, ["ticket_id", "show_id", "seat_id"]).select("ticket_id").distinct().count() == moved.count()


def test_first_tickets_move_and_the_rest_are_refunded(spark, scratch_dir):
    rows = seed_rows()
    rows["tickets"] += [(6, 2, 1, 4), (6, 2, 1, 4), (7, 99, 1, None), (8, 4, 1, 1), (9, 2, 4, 3)]
    rows["ticket_sales"] = [(8, dt.datetime(2029, 1, 5))]
    rows["row_prices"] = [(1, 2, Decimal("21.00"), dt.datetime(2029, 1, 5)), (2, 2, Decimal("22.00"), dt.datetime(2029, 1, 6))]
    folder = write_seed(spark, os.path.join(scratch_dir, "venue"), rows)
    found = {r.ticket_id: (r.outcome, r.new_show_id, r.new_seat_id, r.refund) for r in
             jobs.rebook_closed_hall(spark, folder, hall_id=1, as_of="2030-01-01 00:00:00", out=os.path.join(scratch_dir, "out")).collect()}
    refund = lambda price: ("refunded", None, None, price and Decimal(price))
    assert found == {1: ("moved", 2, 6, None), 2: ("moved", 2, 7, None), 6: refund("40.00"), 7: refund(None), 8: refund("21.00"), 9: refund("40.00")}


def test_erased_people_are_gone_but_keep_their_tickets(spark, scratch_dir):
    rows = seed_rows()
    # Made-up people: Ana Reed under several spellings, a relative with her email, and a client without a surname.
    rows["patrons"] += [(5, "ÁNA", "Re ed", None, "ana@reef.test "), (6, "Tom", "Reed", 20, "ana@reef.test"), (7, "Ana", None, 30, "ana@reef.test"), (7, "Ana", None, 30, "ana@reef.test")]
    rows["registrations"] = [(1, "ana", "reed", 17, "ANA@reef.test"), (2, "Ana", "Reed", 17, None)]
    rows["booking_requests"] = [(1, "Ana", "Reed", "ana@reef.test", "Tide", dt.date(2030, 5, 2), 1), (2, "Bo", "Lind", "bo@reef.test", None, dt.date(2030, 5, 2), None)]
    folder, out = write_seed(spark, os.path.join(scratch_dir, "venue"), rows), os.path.join(scratch_dir, "erased")
    listed = spark.createDataFrame([(5,), (7,), (1,), (5,), (99,)], "client_id long")
    erased = sorted(map(tuple, jobs.erase_clients(spark, folder, listed, out).collect()))
    assert erased == [("booking_requests", 1, 1), ("patrons", 1, 1), ("patrons", 5, 1), ("patrons", 7, 7), ("registrations", 1, 1)]
    read = lambda name: {tuple(r) for r in spark.read.parquet(os.path.join(out, f"{name}.parquet")).collect()}
    gone = lambda i: (i, "erased", "erased", 255, f"erased-client-{i}")
    assert read("patrons") == {gone(1), gone(5), gone(7), *rows["patrons"][1:4], rows["patrons"][5]}
    assert read("registrations") == {(1, "erased", "erased", 255, "erased-sign-up-1"), rows["registrations"][1]}
    assert read("booking_requests") == {(1, "erased", "erased", "erased-booking-1", *rows["booking_requests"][0][4:]), rows["booking_requests"][1]}


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_no_pair_of_near_texts_is_missed(spark, max_edits):
    rng = random.Random(max_edits)
    texts = {"", "a", "ab", "ba"} | {"".join(rng.choices("abc", k=rng.randint(0, 9))) for _ in range(250)}
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {tuple(r) for r in near_texts(frame, frame, max_edits).collect()}
    other = frame.withColumnRenamed("text", "near_text")
    every = frame.crossJoin(other).where(F.levenshtein("text", "near_text") <= max_edits)
    assert found == {tuple(r) for r in every.collect()}


def test_keys_of_near_texts_are_not_broadcast(spark, capsys):
    frame = spark.createDataFrame([("mitamcor",), ("mitamkor",)], "text string")
    near_texts(frame, frame, 2).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_accents_and_case_are_no_edits(spark):
    row = spark.createDataFrame([("ÉCOLE  Ñu éß",)], "t string").select(plain_text("t")).first()
    assert row[0] == "ecole  nu eß"


def test_synced_copy_equals_the_export(spark, scratch_dir):
    old, new = seed_rows(), seed_rows()
    new["shows"][0] = (1, "tide", *new["shows"][0][2:7], None, 1)
    new["patrons"] = new["patrons"][1:] + [(9, None, None, None, None)] * 2
    new["tickets"] = []
    paths = [write_seed(spark, os.path.join(scratch_dir, name), rows) for name, rows in (("old", old), ("new", new))]
    out = os.path.join(scratch_dir, "out")
    changes = sorted(map(tuple, jobs.sync_venue_tables(spark, *paths, out).collect()))
    assert changes == [("patrons", 1, "deleted", []), ("patrons", 9, "inserted", []), ("shows", 1, "updated", ["breaks", "show_name"]),
                       *(("tickets", i, "deleted", []) for i in range(1, 6))]
    for name in STORED_TABLES:
        assert {tuple(r) for r in spark.read.schema(SCHEMAS[name]).parquet(os.path.join(out, f"{name}.parquet")).collect()} == set(new[name])
    assert jobs.sync_venue_tables(spark, out, paths[1], os.path.join(scratch_dir, "again")).collect() == []
