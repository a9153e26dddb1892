"""Golden results on the small seed venue, after one sign-up and one booking by name."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stagedoor import jobs
from stagedoor.model import SCHEMAS
from stagedoor.operators.booking import audit_log, book_by_name, register_clients
from stagedoor.sources.tables import read_venue
from tests.seed_fixture import seed_rows, write_seed

AS_OF = "2030-01-01 00:00:00"


@pytest.fixture(scope="module")
def seed(spark):
    """The venue after Eli Park (client 5) signed up and booked seat 2 for the first Tide (ticket 6)."""
    folder = tempfile.mkdtemp(prefix="stagedoor-seed-")
    rows = seed_rows()
    write_seed(spark, folder, rows)
    signup = spark.createDataFrame([(1, "Eli", "Park", 22, "eli@dune.test")], SCHEMAS["registrations"])
    client = register_clients(signup, 4).first()
    assert (client.status, client.client_id) == ("accepted", 5)
    rows["patrons"].append((5, "Eli", "Park", 22, "eli@dune.test"))
    write_seed(spark, folder, rows)
    request = spark.createDataFrame([(1, "Eli", "Park", "eli@dune.test", "Tide", dt.date(2030, 5, 2), 2)],
                                    SCHEMAS["booking_requests"])
    booked = book_by_name(request, read_venue(spark, folder), 5).first()
    assert (booked.status, booked.ticket_id, booked.show_id, booked.seat_id) == ("accepted", 6, 1, 2)
    rows["tickets"].append((6, 2, 1, 5))
    return write_seed(spark, folder, rows)


def test_upcoming_show_capacity(spark, seed):
    got = [(r[0], str(r[1]), r[2], r[3]) for r in jobs.upcoming_show_capacity(spark, seed, as_of=AS_OF).collect()]
    assert got[0] == ("Tide", "2030-05-09", "Loft", 3)
    assert sorted(got[1:]) == [("Quill", "2030-06-01", "Harbour", 4), ("Tide", "2030-05-02", "Harbour", 4)]


def test_seat_price_list(spark, seed):
    df = jobs.seat_price_list(spark, seed)
    assert df.count() == 7
    assert df.agg(F.sum("seat_price")).first()[0] == Decimal("220.00")  # 2 x 40 + 2 x 25 + 3 x 30


def test_upcoming_ticket_details(spark, seed):
    assert jobs.upcoming_ticket_details(spark, seed, as_of=AS_OF).count() == 4  # tickets 1, 2, 3, 6


def test_seat_occupancy(spark, seed):
    rows = jobs.seat_occupancy(spark, seed, as_of=AS_OF).collect()
    # Seat 4 was sold for a past performance only and is left out.
    assert sorted(r.assigned_ticket_id for r in rows if r.assigned_ticket_id is not None) == [1, 2, 3, 6]
    assert sorted((r.hall_name, r.seat_nr) for r in rows if r.assigned_ticket_id is None) == [("Loft", 2), ("Loft", 3)]


def test_tickets_per_show_and_income(spark, seed):
    assert {r.show_name: r.tickets_bought for r in jobs.tickets_per_show(spark, seed).collect()} == {
        "Tide": 4, "Ember": 2, "Quill": 1}  # an unsold performance counts as one
    assert [(r.show_name, r.income) for r in jobs.show_income(spark, seed, lo=0, hi=200).collect()] == [
        ("Tide", Decimal("135.00")), ("Ember", Decimal("65.00"))]  # 40 + 25 + 30 + 40; 25 + 40
    assert [r.show_name for r in jobs.show_income(spark, seed, lo=65, hi=134).collect()] == ["Ember"]


def test_clients_reports(spark, seed):
    per_client = jobs.tickets_per_client(spark, seed).collect()
    assert [(r.client_credentials, r.all_tickets_count) for r in per_client] == [
        ("Ana Reed", 2), ("Bo Lind", 2), ("Cy Moss", 1), ("Eli Park", 1)]
    spend = [(r.client_credentials, r.money_spent) for r in jobs.client_spend(spark, seed).collect()]
    assert spend == [("Ana Reed", Decimal("70.00")), ("Bo Lind", Decimal("65.00")), ("Eli Park", Decimal("40.00")),
                     ("Cy Moss", Decimal("25.00"))]
    assert {r.age: r.people_amount for r in jobs.young_clients_by_age(spark, seed).collect()} == {17: 2}
    assert [tuple(r) for r in jobs.email_domain_counts(spark, seed, suffix="dune.test").collect()] == [(3, "dune.test")]


def test_tickets_for_show_snapshot(spark, seed):
    listed = jobs.tickets_for_show(spark, seed, "TÍDE", "2030-05-02")
    assert sorted(r.tID for r in listed.collect()) == [1, 2, 6]
    assert listed.agg(F.sum("seat_price")).first()[0] == Decimal("105.00")
    assert spark.table("tickets_for_show").count() == 3


def test_audit_log_over_all_tickets(spark, seed):
    v = read_venue(spark, seed)
    outcomes = v.tickets.select(F.col("ticket_id").alias("request_seq"), F.lit(None).cast("string").alias("reason"))
    logs = audit_log(outcomes, "2030-01-01 12:00:00.75").orderBy("log_id").collect()
    assert [r.log_id for r in logs] == list(range(1, 13))
    assert [r.action for r in logs[:2]] == ["Attempt to add new ticket.", "New ticket added."]
    assert str(logs[0].action_time) == "2030-01-01 12:00:00"


def test_cascade_delete_hall(spark, seed, scratch_dir):
    out = os.path.join(scratch_dir, "after")
    jobs.cascade_delete(spark, seed, "halls", [2], out=out)
    counts = {n: spark.read.parquet(os.path.join(out, n)).count() for n in ["halls", "shows", "seats", "tickets",
                                                                           "seat_rows"]}
    assert counts == {"halls": 1, "shows": 3, "seats": 4, "tickets": 5, "seat_rows": 3}


def test_cascade_delete_seat_row(spark, seed, scratch_dir):
    deleted = jobs.cascade_delete(spark, seed, "seat_rows", [1], out=os.path.join(scratch_dir, "x"))
    got = {(r.table_name, r.id) for r in deleted.collect()}
    assert got == {("seat_rows", 1), ("seats", 1), ("seats", 2), ("tickets", 1), ("tickets", 5), ("tickets", 6)}


def test_cascade_update(spark, seed, scratch_dir):
    assert jobs.cascade_update(spark, seed, "halls", {2: 1}, out=os.path.join(scratch_dir, "y")).count() == 0
    changes = jobs.cascade_update(spark, seed, "halls", {2: 20}, out=os.path.join(scratch_dir, "z")).collect()
    assert sorted((r.table_name, r.id) for r in changes) == [("halls", 20), ("seats", 5), ("seats", 6), ("seats", 7), ("shows", 2)]
    assert jobs.cascade_update(spark, seed, "halls", {1: 1}, out=os.path.join(scratch_dir, "w")).count() == 0  # nothing changes


def test_snapshot_ignores_later_sales(spark, seed, scratch_dir):
    import shutil

    copy = os.path.join(scratch_dir, "venue")
    shutil.copytree(seed, copy)
    first = jobs.tickets_for_show(spark, copy, "Tide", "2030-05-02", snapshot_name="tide_list")
    assert first.count() == 3
    # Sell seat 4 for the same performance after the snapshot was taken.
    spark.createDataFrame([(7, 4, 1, 4)], SCHEMAS["tickets"]).write.mode("append").parquet(
        os.path.join(copy, "tickets.parquet"))
    assert spark.table("tide_list").count() == 3
    assert jobs.tickets_for_show(spark, copy, "Tide", "2030-05-02", snapshot_name="tide_list").count() == 4
    assert spark.table("tide_list").count() == 4


def test_loaded_tables_are_registered(spark, seed, scratch_dir):
    jobs.load_venue_tables(spark, seed, out=os.path.join(scratch_dir, "db"), database="venue_seed")
    assert spark.table("venue_seed.tickets").count() == 6
    assert spark.sql("SELECT count(*) FROM venue_seed.seats JOIN venue_seed.halls USING (hall_id)").first()[0] == 7


def test_batches_into_one_store_keep_ids_and_seats_apart(spark, seed, scratch_dir):
    """Made-up requests: seat 3 of the last show is asked for again in the second batch."""
    import shutil

    copy, out = os.path.join(scratch_dir, "venue"), os.path.join(scratch_dir, "booked")
    shutil.copytree(seed, copy)
    for batch in ([(1, 1, 4, 3), (2, 2, 4, 4)], [(3, 3, 4, 3), (4, 3, 4, 1)]):
        rows = [(*r, dt.datetime(2030, 1, 1)) for r in batch]
        write_seed(spark, copy, {"ticket_requests": rows})
        jobs.book_tickets_by_id(spark, copy, out=out)
        write_seed(spark, copy, {"registrations": [(batch[0][0], "Flo", "Dunn", 40, "flo@dune.test")]})
        jobs.register_clients(spark, copy, out=out)
    tickets = [tuple(r) for r in spark.read.parquet(os.path.join(out, "tickets")).orderBy("ticket_id").collect()]
    assert [t[:3] for t in tickets] == [(7, 3, 4), (8, 4, 4), (9, 1, 4)]
    assert sorted(r.log_id for r in spark.read.parquet(os.path.join(out, "logs")).collect()) == [1, 2, 3, 4, 5, 6]
    assert sorted(r.client_id for r in spark.read.parquet(os.path.join(out, "patrons")).collect()) == [6, 7]
