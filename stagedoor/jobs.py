"""Runnable jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls.  Each reads the Parquet tables
under ``folder`` (one ``<table>.parquet`` per table), runs one plan and returns
its DataFrame; jobs that write take an output location and default to a new
folder below the session's shared checkpoint folder.

Reporting jobs are pinned to :data:`DEFAULT_AS_OF` unless ``as_of`` is given,
so that a rerun over the same tables gives the same result; pass
``as_of=None`` to report as of the current time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagedoor.model import Venue
from stagedoor.plans import reports
from stagedoor.sources.tables import read_table, read_venue

#: Reporting instant used when a job is not given one.
DEFAULT_AS_OF = "2025-06-01 00:00:00"

#: Performance whose title and date the per-show ticket list uses when none is given.
DEFAULT_LIST_SHOW_ID = 1


def _show_key(spark: SparkSession, folder: str, show_id: int) -> tuple[str, object]:
    row = (read_table(spark, folder, "shows").where(F.col("show_id") == show_id)
           .select("show_name", "show_date").first())
    if row is None:
        raise ValueError(f"no performance with show_id {show_id}")
    return row.show_name, row.show_date


# ---------------------------------------------------------------- reports

def upcoming_show_capacity(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.upcoming_show_capacity(read_venue(spark, folder), as_of)


def seat_price_list(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seat_price_list(read_venue(spark, folder))


def upcoming_ticket_details(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.upcoming_ticket_details(read_venue(spark, folder), as_of)


def seat_occupancy(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.seat_occupancy(read_venue(spark, folder), as_of)


def tickets_per_show(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tickets_per_show(read_venue(spark, folder))


def tickets_per_client(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tickets_per_client(read_venue(spark, folder))


def young_clients_by_age(spark: SparkSession, folder: str, max_age: int = 18) -> DataFrame:
    return reports.young_clients_by_age(read_venue(spark, folder), max_age)


def client_spend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_spend(read_venue(spark, folder))


def show_income(spark: SparkSession, folder: str, lo=100, hi=10000) -> DataFrame:
    return reports.show_income(read_venue(spark, folder), lo, hi)


def email_domain_counts(spark: SparkSession, folder: str, suffix: str = "poczta.test") -> DataFrame:
    return reports.email_domain_counts(read_venue(spark, folder), suffix)


def tickets_for_show(spark: SparkSession, folder: str, show_name: str | None = None, show_date=None,
                     like_show_id: int = DEFAULT_LIST_SHOW_ID, snapshot_name: str = "tickets_for_show") -> DataFrame:
    """List the tickets of the performances with a title and date, kept as a snapshot.

    Without ``show_name``/``show_date`` the title and date of performance
    ``like_show_id`` are used.  The result is checkpointed (so later bookings
    do not change it) and registered as the temporary view ``snapshot_name``,
    replacing an earlier snapshot of that name.
    """
    from stagedoor.sources.store import snapshot

    if show_name is None or show_date is None:
        show_name, show_date = _show_key(spark, folder, like_show_id)
    listed = reports.tickets_for_show(read_venue(spark, folder), show_name, show_date)
    return snapshot(listed, snapshot_name)


# ---------------------------------------------------------------- loading and integrity

def _out(spark: SparkSession, out: str | None, purpose: str) -> str:
    from stagedoor.session import scratch_location

    return out or scratch_location(spark, purpose)


def load_venue_tables(spark: SparkSession, folder: str, out: str | None = None,
                      database: str | None = None) -> DataFrame:
    """Load, validate and quarantine the six stored tables; see :mod:`stagedoor.sources.load`."""
    from stagedoor.sources.load import load_venue_tables as load

    return load(spark, folder, _out(spark, out, "venue-load"), database)


def validate_columns(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.operators.integrity import validate_columns as run

    return run(read_venue(spark, folder))


def duplicate_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.operators.integrity import duplicate_primary_keys as run

    return run(read_venue(spark, folder))


def orphan_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.operators.integrity import orphan_foreign_keys as run

    return run(read_venue(spark, folder))


def _write_venue(v, out: str) -> None:
    import os

    from stagedoor.sources.store import write_table

    for name, df in v.tables().items():
        write_table(df, os.path.join(out, name))


def cascade_delete(spark: SparkSession, folder: str, table_name: str = "halls", keys=(13,),
                   out: str | None = None) -> DataFrame:
    """Delete ``keys`` from ``table_name`` and every row referring to them.

    The remaining six tables are written to ``out`` (a new location, never the
    input); the deleted rows are written to ``out/deleted`` and returned as
    (table_name, id).
    """
    import os

    from stagedoor.operators.integrity import cascade_delete as run
    from stagedoor.sources.store import write_table

    out = _out(spark, out, "cascade-delete")
    deleted, remaining = run(read_venue(spark, folder), table_name, keys)
    write_table(deleted, os.path.join(out, "deleted"))
    _write_venue(remaining, out)
    return spark.read.parquet(os.path.join(out, "deleted"))


def cascade_update(spark: SparkSession, folder: str, table_name: str = "halls", mapping=None,
                   out: str | None = None, on_collision: str = "report") -> DataFrame:
    """Change primary keys of ``table_name`` and every reference to them.

    ``mapping`` maps old to new keys (default: hall 13 becomes hall 1013).  The
    updated tables are written to ``out``.  A colliding change is refused as a
    whole: with ``on_collision="raise"`` it raises
    :class:`~stagedoor.operators.integrity.KeyCollision`; otherwise the refusal
    naming the colliding keys is written to ``out/refusal`` and no rows are
    returned.
    """
    import os

    from stagedoor.operators.integrity import KeyCollision, cascade_update as run
    from stagedoor.sources.store import write_table

    out = _out(spark, out, "cascade-update")
    mapping = dict(mapping or {13: 1013})
    schema = "table_name string, id bigint, column_name string, old_value bigint, new_value bigint"
    try:
        changes, updated = run(read_venue(spark, folder), table_name, mapping)
    except KeyCollision as refusal:
        if on_collision == "raise":
            raise
        spark.createDataFrame([(refusal.table, k, str(refusal)) for k in refusal.keys],
                              "table_name string, colliding_key bigint, message string") \
            .write.mode("errorifexists").json(os.path.join(out, "refusal"))
        return spark.createDataFrame([], schema)
    write_table(changes, os.path.join(out, "changes"))
    _write_venue(updated, out)
    return spark.read.parquet(os.path.join(out, "changes"))


# ---------------------------------------------------------------- ids, sign-ups and bookings

def assign_ids(spark: SparkSession, folder: str, last_id: int | None = None) -> DataFrame:
    """Number all sign-up requests in request_seq order above the last client id."""
    from stagedoor.operators.ids import assign_ids as number, max_id

    if last_id is None:
        last_id = max_id(read_table(spark, folder, "patrons"), "client_id")
    requests = read_table(spark, folder, "registrations").select("request_seq")
    return number(requests, ["request_seq"], last_id, "new_id")


def register_clients(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Register all sign-up requests; accepted ones become clients with new ids.

    Appends accepted clients to ``out/patrons``, keeps rejected requests in
    ``out/rejected_registrations`` and records the last client id.
    """
    import os

    from stagedoor.operators.booking import register_clients as judge
    from stagedoor.operators.ids import max_id
    from stagedoor.sources.store import last_issued_id, record_last_id, write_table

    out = _out(spark, out, "registrations")
    last = max(max_id(read_table(spark, folder, "patrons"), "client_id"), last_issued_id(spark, out, "patrons") or 0)
    outcomes = judge(read_table(spark, folder, "registrations"), last)
    accepted = outcomes.where(F.col("status") == "accepted")
    write_table(accepted.select("client_id", "name", "surname", F.col("age").cast("smallint").alias("age"), "email"),
                os.path.join(out, "patrons"), mode="append")
    write_table(outcomes.where(F.col("status") == "rejected").drop("client_id"),
                os.path.join(out, "rejected_registrations"), mode="append")
    new_last = accepted.agg(F.max("client_id")).first()[0]
    record_last_id(spark, out, "patrons", new_last if new_last is not None else last)
    return outcomes.select("request_seq", "status", "reason", "client_id")


def _with_booked(spark: SparkSession, v: Venue, out: str) -> Venue:
    """The venue with the tickets that earlier batches have booked into ``out``."""
    import os

    from stagedoor.sources.store import read_or_none

    booked = read_or_none(spark, os.path.join(out, "tickets"))
    return v if booked is None else Venue(**{**v.tables(), "tickets": v.tickets.unionByName(booked)})


def _write_booking(spark: SparkSession, out: str, outcomes: DataFrame, last_ticket: int, as_of,
                   rejected_name: str) -> None:
    import os

    from stagedoor.operators.booking import audit_log
    from stagedoor.sources.store import last_issued_id, record_last_id, write_table

    accepted = outcomes.where(F.col("status") == "accepted")
    write_table(accepted.select("ticket_id", "seat_id", "show_id", "client_id"),
                os.path.join(out, "tickets"), mode="append")
    last_log = last_issued_id(spark, out, "logs") or 0
    logs = audit_log(outcomes, as_of, include_rejected=False, last_log_id=last_log)
    write_table(logs, os.path.join(out, "logs"), mode="append")
    write_table(outcomes.where(F.col("status") == "rejected"), os.path.join(out, rejected_name), mode="append")
    new_last = accepted.agg(F.max("ticket_id")).first()[0]
    record_last_id(spark, out, "tickets", new_last if new_last is not None else last_ticket)
    record_last_id(spark, out, "logs", last_log + 2 * accepted.count())


def book_tickets_by_id(spark: SparkSession, folder: str, out: str | None = None, as_of=None) -> DataFrame:
    """Run the double-booking guard over all id-based requests as one batch.

    Appends accepted tickets and two audit rows per ticket under ``out``, keeps
    refused requests with their reason and records the last ticket id.
    """
    from stagedoor.operators.booking import book_by_id
    from stagedoor.operators.ids import max_id
    from stagedoor.sources.store import last_issued_id

    out = _out(spark, out, "bookings-by-id")
    v = _with_booked(spark, read_venue(spark, folder), out)
    last = max(max_id(v.tickets, "ticket_id"), last_issued_id(spark, out, "tickets") or 0)
    # Pinned, since the batch is judged by the tickets that it then adds to.
    outcomes = book_by_id(read_table(spark, folder, "ticket_requests"), v, last).checkpoint()
    _write_booking(spark, out, outcomes, last, as_of, "rejected_ticket_requests")
    return outcomes.select("request_seq", "status", "reason", "ticket_id")


def resolve_natural_keys(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.operators.booking import resolve_natural_keys as resolve

    return resolve(read_table(spark, folder, "booking_requests"), read_venue(spark, folder))


def book_tickets_by_name(spark: SparkSession, folder: str, out: str | None = None, as_of=None,
                         on_error: str = "keep") -> DataFrame:
    """Book by-name requests: look up buyer, performance and seat, then guard.

    With ``on_error="raise"`` the batch fails before any write when a request
    is refused; otherwise refused requests are kept with their reason.
    """
    from stagedoor.operators.booking import book_by_name
    from stagedoor.operators.ids import max_id
    from stagedoor.sources.store import last_issued_id

    out = _out(spark, out, "bookings-by-name")
    v = _with_booked(spark, read_venue(spark, folder), out)
    last = max(max_id(v.tickets, "ticket_id"), last_issued_id(spark, out, "tickets") or 0)
    # Pinned, since the batch is judged by the tickets that it then adds to.
    outcomes = book_by_name(read_table(spark, folder, "booking_requests"), v, last).checkpoint()
    if on_error == "raise":
        refused = outcomes.where(F.col("status") == "rejected").groupBy("reason").count().orderBy("reason").collect()
        if refused:
            raise ValueError(f"booking batch refused; requests by reason: {dict(map(tuple, refused))}")
    _write_booking(spark, out, outcomes, last, as_of, "rejected_booking_requests")
    return outcomes


def audit_log_for_outcomes(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, include_rejected: bool = False,
                           last_log_id: int = 0, out: str | None = None) -> DataFrame:
    """Audit trail of the id-based booking batch, appended to ``out/logs``; log ids go on from earlier batches."""
    import os

    from stagedoor.operators.booking import audit_log, book_by_id
    from stagedoor.operators.ids import max_id
    from stagedoor.sources.store import last_issued_id, record_last_id, write_table

    out = _out(spark, out, "audit-log")
    v = read_venue(spark, folder)
    outcomes = book_by_id(read_table(spark, folder, "ticket_requests"), v, max_id(v.tickets, "ticket_id"))
    last_log_id = max(last_log_id, last_issued_id(spark, out, "logs") or 0)
    logs = audit_log(outcomes, as_of, include_rejected, last_log_id).checkpoint()
    write_table(logs, os.path.join(out, "logs"), mode="append")
    record_last_id(spark, out, "logs", last_log_id + logs.count())
    return logs


def box_office_run(spark: SparkSession, folder: str, out: str | None = None, as_of=None) -> DataFrame:
    """Sign-ups, bookings by name and bookings by id, one after another, over the lasting store ``out``.

    Each step sees the clients and tickets that the steps before added.  Repeated with
    the same ``out``, it finishes what a stopped run left undone and adds nothing twice.
    Returns step, request_seq, status, reason and the id issued.
    """
    from stagedoor.operators.box_office import BoxOffice
    from stagedoor.operators.ids import max_id
    from stagedoor.sources.runs import RunStore

    last_log = max_id(read_table(spark, folder, "logs"), "log_id")
    office = BoxOffice(read_venue(spark, folder), RunStore(spark, _out(spark, out, "box-office")), last_log, as_of)
    signed = office.register("sign-ups", read_table(spark, folder, "registrations"))
    named = office.book_by_name("bookings by name", read_table(spark, folder, "booking_requests"))
    return signed.unionByName(named).unionByName(office.book_by_id("bookings by id", read_table(spark, folder, "ticket_requests")))


# ---------------------------------------------------------------- streams

def stream_bookings(spark: SparkSession, folder: str, out: str | None = None, source: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Book the id-based request feed as a stream until the available files are read.

    ``source`` defaults to the ``ticket_requests`` table in ``folder``; the
    guard reads the stored tables of ``folder``.  Returns the outcomes.
    """
    from stagedoor.sources.tables import stream_path
    from stagedoor.streaming.bookings import booking_outcomes, request_stream, start_booking_stream

    out = _out(spark, out, "booking-stream")
    stream = request_stream(spark, source or stream_path(folder, "ticket_requests"), max_files_per_trigger)
    query = start_booking_stream(stream, read_venue(spark, folder), out)
    query.awaitTermination()
    return booking_outcomes(spark, out)


def compact_stream_tables(spark: SparkSession, folder: str, out: str | None = None, source: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Book the request feed as :func:`stream_bookings` does, then merge what its micro-batches stored; return the tickets sold."""
    from stagedoor.streaming.bookings import merged_tickets

    out = _out(spark, out, "booking-stream")
    stream_bookings(spark, folder, out, source, max_files_per_trigger)
    return merged_tickets(spark, out)


# ---------------------------------------------------------------- data quality

def double_booked_seats(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.quality import double_booked_seats as run

    return run(read_venue(spark, folder))


def wrong_hall_tickets(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.quality import wrong_hall_tickets as run

    return run(read_venue(spark, folder))


def namesake_clients(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.quality import namesake_clients as run

    return run(read_venue(spark, folder))


def shared_email_clients(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.quality import shared_email_clients as run

    return run(read_venue(spark, folder))


def ambiguous_show_keys(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.quality import ambiguous_show_keys as run

    return run(read_venue(spark, folder))


def title_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.quality import title_spelling_variants as run

    return run(read_venue(spark, folder))


def seat_count_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.quality import seat_count_mismatches as run

    return run(read_venue(spark, folder))


def unsold_performances(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.quality import unsold_performances as run

    return run(read_venue(spark, folder))


def hall_schedule_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.quality import hall_schedule_conflicts as run

    return run(read_venue(spark, folder))


def duplicate_registration_candidates(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.quality import duplicate_registration_candidates as run

    return run(read_venue(spark, folder), read_table(spark, folder, "registrations"))


# ---------------------------------------------------------------- occupancy

def show_occupancy_rate(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.occupancy import show_occupancy_rate as run

    return run(read_venue(spark, folder))


def hall_utilization_by_month(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.occupancy import hall_utilization_by_month as run

    return run(read_venue(spark, folder))


def weekday_slot_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.occupancy import weekday_slot_occupancy as run

    return run(read_venue(spark, folder))


def price_tier_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.occupancy import price_tier_occupancy as run

    return run(read_venue(spark, folder))


def sold_out_performances(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.occupancy import sold_out_performances as run

    return run(read_venue(spark, folder))


def free_seats_per_show(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from stagedoor.plans.occupancy import free_seats_per_show as run

    return run(read_venue(spark, folder), as_of)


def free_seat_blocks(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, min_size: int = 2) -> DataFrame:
    from stagedoor.plans.occupancy import free_seat_blocks as run

    return run(read_venue(spark, folder), as_of, min_size)


def show_demand_vs_capacity(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.occupancy import show_demand_vs_capacity as run

    return run(read_venue(spark, folder), read_table(spark, folder, "ticket_requests"))


def seat_sell_through(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.occupancy import seat_sell_through as run

    return run(read_venue(spark, folder))


def hall_layout_summary(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.occupancy import hall_layout_summary as run

    return run(read_venue(spark, folder))


# ---------------------------------------------------------------- revenue

def revenue_by_show_date(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.revenue import revenue_by_show_date as run

    return run(read_venue(spark, folder))


def revenue_by_hall(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.revenue import revenue_by_hall as run

    return run(read_venue(spark, folder))


def cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.revenue import cumulative_revenue as run

    return run(read_venue(spark, folder))


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.revenue import revenue_rollup as run

    return run(read_venue(spark, folder))


def monthly_title_rank(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    from stagedoor.plans.revenue import monthly_title_rank as run

    return run(read_venue(spark, folder), k)


def top_clients_by_spend(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    from stagedoor.plans.revenue import top_clients_by_spend as run

    return run(read_venue(spark, folder), k)


def ticket_fact_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the flat ticket facts partitioned by year and month; return them."""
    from stagedoor.plans.revenue import read_ticket_facts, ticket_facts, write_ticket_facts

    out = _out(spark, out, "ticket-facts")
    write_ticket_facts(ticket_facts(read_venue(spark, folder)), out)
    return read_ticket_facts(spark, out)


# ---------------------------------------------------------------- request feed

def booking_rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.demand import booking_rejection_summary as run

    return run(read_venue(spark, folder), read_table(spark, folder, "ticket_requests"))


def client_request_success(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.demand import client_request_success as run

    return run(read_venue(spark, folder), read_table(spark, folder, "ticket_requests"))


def booking_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.demand import booking_lead_time as run

    return run(read_venue(spark, folder), read_table(spark, folder, "ticket_requests"))


def out_of_order_requests(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.demand import out_of_order_requests as run

    return run(read_table(spark, folder, "ticket_requests"))


def seat_contention(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.demand import seat_contention as run

    return run(read_table(spark, folder, "ticket_requests"))


def request_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.demand import request_cohort_retention as run

    return run(read_table(spark, folder, "ticket_requests"))


# ---------------------------------------------------------------- buyers and titles

def client_ticket_history(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.clients import client_ticket_history as run

    return run(read_venue(spark, folder))


def repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.clients import repeat_buyers as run

    return run(read_venue(spark, folder))


def buyer_age_profile_by_title(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.clients import buyer_age_profile_by_title as run

    return run(read_venue(spark, folder))


def performance_length_by_title(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.clients import performance_length_by_title as run

    return run(read_venue(spark, folder))


def report_suite_run(spark: SparkSession, folder: str, out: str | None = None, as_of=DEFAULT_AS_OF,
                     show_name: str | None = None, show_date=None,
                     like_show_id: int = DEFAULT_LIST_SHOW_ID) -> DataFrame:
    """Run the ten reports and the per-show ticket list at one ``as_of``.

    Each result is written as its own table under ``out``; returns
    (report_name, rows).
    """
    from stagedoor.plans.suite import run_suite

    if show_name is None or show_date is None:
        show_name, show_date = _show_key(spark, folder, like_show_id)
    return run_suite(spark, read_venue(spark, folder), _out(spark, out, "report-suite"), as_of, show_name, show_date)


def _feed_job(spark: SparkSession, folder: str, out: str | None, source: str | None,
              max_files_per_trigger: int | None, handler_cls, purpose: str) -> str:
    from stagedoor.sources.tables import stream_path
    from stagedoor.streaming.bookings import request_stream
    from stagedoor.streaming.feed import run_feed_stream

    out = _out(spark, out, purpose)
    stream = request_stream(spark, source or stream_path(folder, "ticket_requests"), max_files_per_trigger)
    run_feed_stream(spark, stream, handler_cls(out), out)
    return out


def stream_dedup_requests(spark: SparkSession, folder: str, out: str | None = None, source: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the request feed into a clean copy holding each request once."""
    import os

    from stagedoor.streaming.feed import FEED_COLUMNS, DedupFeed, read_result

    out = _feed_job(spark, folder, out, source, max_files_per_trigger, DedupFeed, "feed-dedup")
    return read_result(spark, os.path.join(out, "requests"), FEED_COLUMNS)


def stream_requests_hourly(spark: SparkSession, folder: str, out: str | None = None, source: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream hourly request and client counts, updating hours when late rows arrive."""
    import os

    from stagedoor.streaming.feed import HourlyCounts, read_result

    out = _feed_job(spark, folder, out, source, max_files_per_trigger, HourlyCounts, "feed-hourly")
    return read_result(spark, os.path.join(out, "hourly"), ["window_start", "window_end", "requests", "clients"], "window_start")


def stream_show_demand_sliding(spark: SparkSession, folder: str, out: str | None = None, source: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream per-performance demand over sliding one-hour windows."""
    import os

    from stagedoor.streaming.feed import SlidingDemand, read_result

    out = _feed_job(spark, folder, out, source, max_files_per_trigger, SlidingDemand, "feed-sliding")
    return read_result(spark, os.path.join(out, "sliding"), ["show_id", "window_start", "requests"], "window_start")


def stream_client_sessions(spark: SparkSession, folder: str, out: str | None = None, source: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream booking sessions per client (30 minutes of silence closes a session)."""
    import os

    from stagedoor.streaming.feed import ClientSessions, read_result

    out = _feed_job(spark, folder, out, source, max_files_per_trigger, ClientSessions, "feed-sessions")
    return read_result(spark, os.path.join(out, "sessions"),
                       ["client_id", "session_start", "session_end", "requests", "shows"], "client_id")


# ---------------------------------------------------------------- prices, waiting lists, recommendations, audit

def ticket_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Income per performance at the prices in force when tickets were sold, beside today's."""
    from stagedoor.plans.pricing import ticket_price_history as run

    return run(read_venue(spark, folder), read_table(spark, folder, "ticket_sales"), read_table(spark, folder, "row_prices"))


def title_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each title, the ``k`` others that most of its buyers also bought."""
    from stagedoor.plans.recommendations import title_recommendations as run

    return run(read_venue(spark, folder), k)


def waitlist_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Free seats for the id-based requests that were refused because their seat was taken."""
    from stagedoor.operators.booking import book_by_id
    from stagedoor.plans.waitlist import waitlist_offers as run

    v = read_venue(spark, folder)
    return run(v, book_by_id(read_table(spark, folder, "ticket_requests"), v, 0).drop("ticket_id"))


def merge_duplicate_clients(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge clients stored several times; write ``patrons.parquet`` and ``tickets.parquet`` without them to ``out``.

    Returns the removed clients, whom their tickets went to, and how many.
    """
    from stagedoor.operators.merging import merge_duplicate_clients as run
    from stagedoor.sources.store import write_table
    from stagedoor.sources.tables import table_path

    out = _out(spark, out, "merged-clients")
    merged, v = run(read_venue(spark, folder))
    for name in ("patrons", "tickets"):
        write_table(v.table(name), table_path(out, name))
    return merged


def audit_log_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the stored audit log that break its rules."""
    from stagedoor.plans.audit import audit_log_integrity as run

    return run(read_table(spark, folder, "logs"))


def audit_trail_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds in which tickets sold and audit log disagree."""
    from stagedoor.plans.audit import audit_trail_gaps as run

    return run(read_venue(spark, folder), read_table(spark, folder, "ticket_sales"), read_table(spark, folder, "logs"))


def price_change_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How fast seats sold at each price that their row has had."""
    from stagedoor.plans.pricing import price_change_effect as run

    return run(read_venue(spark, folder), read_table(spark, folder, "ticket_sales"), read_table(spark, folder, "row_prices"))


def clashing_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Clients holding tickets for performances that overlap in time."""
    from stagedoor.plans.conflicts import clashing_tickets as run

    return run(read_venue(spark, folder))


def hall_path_disagreement(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tickets for seats of another hall than their performance's, by the report that they affect."""
    from stagedoor.plans.conflicts import hall_path_disagreement as run

    return run(read_venue(spark, folder), as_of)


def rebook_closed_hall(spark: SparkSession, folder: str, hall_id: int = 13, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Move the upcoming tickets of a closed hall to free seats of the same titles, refund the rest; write ``tickets.parquet`` to ``out``."""
    from stagedoor.plans.rebooking import rebook_closed_hall as run
    from stagedoor.sources.store import write_table
    from stagedoor.sources.tables import table_path

    out = _out(spark, out, "rebooked-tickets")
    report, tickets = run(read_venue(spark, folder), read_table(spark, folder, "ticket_sales"), read_table(spark, folder, "row_prices"), hall_id, as_of)
    write_table(tickets, table_path(out, "tickets"))
    return report


def erase_clients(spark: SparkSession, folder: str, listed: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Erase the personal data of the clients in ``listed`` (``client_id``); write the three tables that held it to ``out``.

    Without a list, a trial run erases every client whose id is divisible by 50.  Returns the erased rows.
    """
    from stagedoor.operators.erasure import PERSONAL, erase_clients as run
    from stagedoor.sources.store import write_table
    from stagedoor.sources.tables import table_path

    out = _out(spark, out, "erased-clients")
    tables = {name: read_table(spark, folder, name) for name in PERSONAL}
    if listed is None:
        listed = tables["patrons"].where("client_id % 50 = 0").select("client_id")
    erased, cleaned = run(tables, listed)
    for name, table in cleaned.items():
        write_table(table, table_path(out, name))
    return erased


def lookup_suggestions(spark: SparkSession, folder: str, max_edits: int = 2) -> DataFrame:
    """Clients and performances that by-name requests without a match probably meant."""
    from stagedoor.plans.suggestions import lookup_suggestions as run

    return run(read_table(spark, folder, "booking_requests"), read_venue(spark, folder), max_edits)


def sync_venue_tables(spark: SparkSession, folder: str, export_folder: str, out: str | None = None) -> DataFrame:
    """Rows by which the export in ``export_folder`` differs from the stored copy in ``folder``; the updated copy goes to ``out``."""
    from stagedoor.operators.syncing import sync_venue

    return sync_venue(read_venue(spark, folder), read_venue(spark, export_folder), _out(spark, out, "synced-venue"))


def import_programme(spark: SparkSession, folder: str, lines: DataFrame, out: str | None = None, season: str = "programme") -> DataFrame:
    """Add a programme given as text to the performances; the lasting store ``out`` takes them and the lines set aside."""
    from stagedoor.operators.programme import import_programme as run
    from stagedoor.sources.runs import RunStore

    return run(lines, read_table(spark, folder, "shows"), RunStore(spark, _out(spark, out, "programme")), season)


def exact_text_report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the reports that would fall apart if text were compared exactly."""
    from stagedoor.plans.spellings import exact_text_report_changes as run

    return run(read_venue(spark, folder))


# ---------------------------------------------------------------- sketches and clusters

def approx_distinct_buyers_per_title(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.sketches import approx_distinct_buyers_per_title as run

    return run(read_venue(spark, folder))


def approx_daily_distinct_requesters(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.sketches import approx_daily_distinct_requesters as run

    return run(read_table(spark, folder, "ticket_requests"))


def approx_price_quantiles_by_hall(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.sketches import approx_price_quantiles_by_hall as run

    return run(read_venue(spark, folder))


def heavy_hitter_shows(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    from stagedoor.plans.sketches import heavy_hitter_shows as run

    return run(read_table(spark, folder, "ticket_requests"), share)


def client_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from stagedoor.plans.identity import client_identity_clusters as run

    return run(read_venue(spark, folder))


# ---------------------------------------------------------------- predictions

def sellout_prediction(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Chance that each upcoming performance sells out."""
    from stagedoor.plans.forecasting import sellout_prediction as run

    return run(read_venue(spark, folder), as_of)


def client_segments(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Behavioural segments of buyers."""
    from stagedoor.plans.forecasting import client_segments as run

    return run(read_venue(spark, folder), k)


def title_demand_forecast(spark: SparkSession, folder: str, cutoff=DEFAULT_AS_OF) -> DataFrame:
    """Tickets expected per title and month after ``cutoff``."""
    from stagedoor.plans.forecasting import title_demand_forecast as run

    return run(read_venue(spark, folder), cutoff)
