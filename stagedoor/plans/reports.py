"""The ten venue reports and the per-performance ticket list.

Each report is a function of a :class:`~stagedoor.model.Venue` and its
parameters, returning a DataFrame; nothing runs until the caller acts on it.
Titles, names, hall names and email domains are grouped ignoring case and
accents (not blanks) and shown by their smallest spelling; pass
``collation="UTF8_BINARY"`` to tell every spelling apart.  Ties in ordered
reports are broken by the group label so that the order is total.

Quirks of the reports are deliberate and kept:

* ``seat_occupancy`` applies its date filter after the outer joins, so a seat
  sold only for past performances is absent and a seat sold for several
  upcoming performances repeats.
* ``tickets_per_show`` counts an unsold performance as one ticket.
* Groups are labels, not ids: performances sharing a title, and clients sharing
  a full name, merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.functions.text import CI_AI, email_domain, folded, full_name
from stagedoor.functions.time import clock, upcoming
from stagedoor.model import Venue
from stagedoor.plans.common import hall_capacity, label_groups, priced_seats, show_earnings

DEC15 = "decimal(15,2)"


def upcoming_show_capacity(v: Venue, as_of, collation: str = CI_AI) -> DataFrame:
    """Seats offered per upcoming title, date and hall, smallest first.

    A performance is upcoming when its date at midnight is later than
    ``as_of``.  Each contributes its hall's seat count, so two performances of
    one title in one hall on one day count the hall twice.
    """
    shows = v.shows.where(upcoming("show_date", as_of)).select("show_name", "show_date", "hall_id")
    offered = (
        shows.join(v.halls.select("hall_id", "hall_name"), "hall_id")
        .join(hall_capacity(v), "hall_id")
    )
    grouped = label_groups(offered, ["show_name", "hall_name"], ["show_date"],
                           [F.sum("capacity").alias("seat_count")], collation)
    return (
        grouped.select("show_name", "show_date", "hall_name", F.col("seat_count").cast("bigint"))
        .orderBy("seat_count", "show_name", "show_date", "hall_name")
    )


def seat_price_list(v: Venue) -> DataFrame:
    """Every seat whose row and hall exist, with row number, price and hall name."""
    return (
        v.seats.select("seat_number", "row_id", "hall_id")
        .join(v.seat_rows.select("row_id", "row_nr", "seat_price"), "row_id")
        .join(v.halls.select("hall_id", "hall_name"), "hall_id")
        .select(F.col("seat_number").alias("seat_nr"), "row_nr", "seat_price", "hall_name")
    )


def upcoming_ticket_details(v: Venue, as_of) -> DataFrame:
    """One row per ticket of an upcoming performance, with buyer, times, seat and row.

    The ticket's client, show, seat and the seat's row must exist; the seat
    need not lie in the show's hall.
    """
    shows = v.shows.where(upcoming("show_date", as_of)).select(
        "show_id", "show_name", "show_date", "beginning", "ending", "breaks")
    clients = v.patron_rows(full_name().alias("client_credentials"))
    upcoming_tickets = (v.tickets.select("ticket_id", "show_id", "seat_id", "client_id")
                        .join(shows.select("show_id"), "show_id", "left_semi"))
    return (
        v.without_copies(upcoming_tickets)
        .join(shows, "show_id")
        .join(priced_seats(v).select("seat_id", "seat_number", "row_nr"), "seat_id")
        .join(clients, "client_id")
        .select("client_credentials", "show_name", "show_date",
                clock("beginning").alias("beginning"), clock("ending").alias("ending"),
                "breaks", "seat_number", F.col("row_nr").alias("rows_number"))
    )


def seat_occupancy(v: Venue, as_of) -> DataFrame:
    """Seats with their tickets for upcoming performances, plus every seat never sold.

    Equivalent to pairing each seat with all of its tickets (outer join) and
    keeping a pair when its ticket is for an upcoming performance or when the
    seat has no ticket at all.  Written as a union of those two cases so that
    the ticket table is filtered by date before it meets the seats and the
    never-sold test runs on distinct seat ids only.
    """
    shows = v.shows.where(upcoming("show_date", as_of)).select("show_id")
    seats = v.seats.select("seat_id", "seat_number", "row_id", "hall_id")
    upcoming_tickets = v.tickets.select("ticket_id", "seat_id", "show_id").join(shows, "show_id", "left_semi")
    upcoming_pairs = (
        v.without_copies(upcoming_tickets)
        .join(seats, "seat_id")
        .select("seat_number", "row_id", "hall_id", F.col("ticket_id").alias("assigned_ticket_id"))
    )
    ever_sold = v.tickets.select("seat_id").distinct()
    never_sold = (
        seats.join(ever_sold, "seat_id", "left_anti")
        .select("seat_number", "row_id", "hall_id", F.lit(None).cast("bigint").alias("assigned_ticket_id"))
    )
    return (
        upcoming_pairs.unionByName(never_sold)
        .join(v.seat_rows.select("row_id", "row_nr"), "row_id", "left")
        .join(v.halls.select("hall_id", "hall_name"), "hall_id", "left")
        .select(F.col("seat_number").alias("seat_nr"), "row_nr", "hall_name", "assigned_ticket_id")
    )


def tickets_per_show(v: Venue, collation: str = CI_AI) -> DataFrame:
    """All-time tickets per title, where an unsold performance counts as one."""
    per_show = v.ticket_rows("show_id").groupBy("show_id").agg(F.count(F.lit(1)).alias("n"))
    counted = (
        v.shows.select("show_id", "show_name")
        .join(per_show, "show_id", "left")
        .select("show_name", F.coalesce("n", F.lit(1)).alias("n"))
    )
    grouped = label_groups(counted, ["show_name"], [], [F.sum("n").alias("tickets_bought")], collation)
    return grouped.select("show_name", F.col("tickets_bought").cast("bigint"))


def _per_client_name(per_client: DataFrame, v: Venue, measure: str, out: str, collation: str) -> DataFrame:
    """Join per-client sums to the buyers' full names and merge namesakes."""
    clients = v.patron_rows(full_name().alias("client_credentials"))
    named = per_client.join(clients, "client_id")
    return label_groups(named, ["client_credentials"], [], [F.sum(measure).alias(out)], collation)


def tickets_per_client(v: Venue, collation: str = CI_AI) -> DataFrame:
    """Tickets per buyer full name, most first; buyers without tickets are absent."""
    per_client = (
        v.ticket_rows("client_id").where(F.col("client_id").isNotNull())
        .groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
    )
    grouped = _per_client_name(per_client, v, "n", "all_tickets_count", collation)
    return (
        grouped.select(F.col("all_tickets_count").cast("bigint"), "client_credentials")
        .orderBy(F.desc("all_tickets_count"), F.asc_nulls_last("client_credentials"))
    )


def young_clients_by_age(v: Venue, max_age: int = 18) -> DataFrame:
    """Clients per age for ages up to and including ``max_age``."""
    return (
        v.patron_rows("age").where(F.col("age") <= max_age)
        .groupBy("age").agg(F.count(F.lit(1)).alias("people_amount"))
        .select("people_amount", "age")
    )


def client_spend(v: Venue, collation: str = CI_AI) -> DataFrame:
    """Money spent per buyer full name, from seat-row prices, most first.

    The performance is not consulted, so wrong-hall and double-booked tickets
    count.
    """
    per_client = (
        v.ticket_rows("client_id", "seat_id")
        .where(F.col("client_id").isNotNull())
        .join(priced_seats(v).select("seat_id", "seat_price"), "seat_id")
        .groupBy("client_id").agg(F.sum("seat_price").alias("spent"))
    )
    grouped = _per_client_name(per_client, v, "spent", "money_spent", collation)
    return (
        grouped.select(F.col("money_spent").cast(DEC15), "client_credentials")
        .orderBy(F.desc("money_spent"), F.asc_nulls_last("client_credentials"))
    )


def show_income(v: Venue, lo=100, hi=10000, collation: str = CI_AI) -> DataFrame:
    """Ticket income per title within the inclusive band [lo, hi], highest first.

    Only tickets whose seat lies in the performance's hall earn.
    """
    grouped = label_groups(show_earnings(v), ["show_name"], [], [F.sum("revenue").alias("income")], collation)
    return (
        grouped.where(F.col("income").between(F.lit(lo), F.lit(hi)))
        .select(F.col("income").cast(DEC15), "show_name")
        .orderBy(F.desc("income"), "show_name")
    )


def email_domain_counts(v: Venue, suffix: str = "poczta.test", collation: str = CI_AI) -> DataFrame:
    """Clients per email domain, for domains ending in ``suffix`` (case ignored).

    The suffix need not start at a dot, so ``mail.<suffix>`` and
    ``not<suffix>`` are groups of their own.
    """
    spellings = (v.patron_rows(email_domain("email").alias("email_address"))
                 .where(F.col("email_address").isNotNull())
                 .groupBy("email_address").agg(F.count(F.lit(1)).alias("_n")))
    grouped = label_groups(spellings, ["email_address"], [], [F.sum("_n").cast("bigint").alias("people_amount")],
                           collation)
    return (
        grouped.where(F.lower("email_address").endswith(suffix.lower()))
        .select("people_amount", "email_address")
    )


def tickets_for_show(v: Venue, show_name: str, show_date, collation: str = CI_AI) -> DataFrame:
    """Tickets of every performance with the given title and date.

    The title matches ignoring case and accents; several performances may
    match.  A ticket is listed only when its show's hall, its client, its seat
    and the seat's row exist and the seat lies in the show's hall.
    """
    if isinstance(show_date, str):
        show_date = dt.date.fromisoformat(show_date)
    shows = (
        v.shows.where((folded("show_name", collation) == F.lit(show_name)) & (F.col("show_date") == F.lit(show_date)))
        .select("show_id", "show_name", "show_date", "beginning", "ending", "hall_id")
        .join(v.halls.select("hall_id", "hall_name"), "hall_id")
    )
    clients = v.patron_rows(full_name().alias("client_credentials"))
    seats = priced_seats(v).select("seat_id", "seat_number", "seat_hall_id", "row_nr", "seat_price")
    listed = (v.tickets.select("ticket_id", "show_id", "seat_id", "client_id")
              .join(shows.select("show_id"), "show_id", "left_semi"))
    return (
        v.without_copies(listed)
        .join(shows, "show_id")
        .join(seats, "seat_id")
        .where(F.col("seat_hall_id") == F.col("hall_id"))
        .join(clients, "client_id")
        .select(F.col("ticket_id").alias("tID"), "show_name", "show_date",
                clock("beginning").alias("beginning"), clock("ending").alias("ending"),
                "hall_name", "client_credentials", F.col("seat_number").alias("seat_nr"),
                F.col("row_nr").alias("rows_number"), "seat_price")
    )


# DuckDB statements computing the same reports over views named like the
# tables, used to check the plans.  ``{as_of_date}`` is the date of as_of;
# text folding uses lower(strip_accents(..)).
UPCOMING_SHOW_CAPACITY_SQL = """
WITH cap AS (SELECT hall_id, count(*) AS capacity FROM seats GROUP BY hall_id)
SELECT min(s.show_name) AS show_name, s.show_date, min(h.hall_name) AS hall_name,
       CAST(sum(c.capacity) AS BIGINT) AS seat_count
FROM shows s JOIN halls h ON s.hall_id = h.hall_id JOIN cap c ON c.hall_id = s.hall_id
WHERE s.show_date > DATE '{as_of_date}'
GROUP BY lower(strip_accents(s.show_name)), s.show_date, lower(strip_accents(h.hall_name))
ORDER BY seat_count, show_name, show_date, hall_name
"""

SEAT_PRICE_LIST_SQL = """
SELECT s.seat_number AS seat_nr, r.row_nr, r.seat_price, h.hall_name
FROM seats s JOIN seat_rows r ON s.row_id = r.row_id JOIN halls h ON s.hall_id = h.hall_id
"""

UPCOMING_TICKET_DETAILS_SQL = """
WITH t AS (SELECT DISTINCT * FROM tickets), p AS (SELECT DISTINCT * FROM patrons)
SELECT p.name || ' ' || p.surname AS client_credentials, s.show_name, s.show_date,
       printf('%02d:%02d:%02d', s.beginning // 3600, (s.beginning % 3600) // 60, s.beginning % 60) AS beginning,
       printf('%02d:%02d:%02d', s.ending // 3600, (s.ending % 3600) // 60, s.ending % 60) AS ending,
       s.breaks, se.seat_number, r.row_nr AS rows_number
FROM t JOIN shows s ON t.show_id = s.show_id JOIN seats se ON t.seat_id = se.seat_id
JOIN seat_rows r ON se.row_id = r.row_id JOIN p ON t.client_id = p.client_id
WHERE s.show_date > DATE '{as_of_date}'
"""

SEAT_OCCUPANCY_SQL = """
WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT se.seat_number AS seat_nr, r.row_nr, h.hall_name, t.ticket_id AS assigned_ticket_id
FROM seats se LEFT JOIN t ON se.seat_id = t.seat_id
LEFT JOIN shows s ON t.show_id = s.show_id
LEFT JOIN seat_rows r ON se.row_id = r.row_id
LEFT JOIN halls h ON se.hall_id = h.hall_id
WHERE t.ticket_id IS NULL OR s.show_date > DATE '{as_of_date}'
"""

TICKETS_PER_SHOW_SQL = """
WITH n AS (SELECT show_id, count(DISTINCT ticket_id) AS n FROM tickets GROUP BY show_id)
SELECT min(s.show_name) AS show_name, CAST(sum(coalesce(n.n, 1)) AS BIGINT) AS tickets_bought
FROM shows s LEFT JOIN n ON s.show_id = n.show_id
GROUP BY lower(strip_accents(s.show_name))
"""

TICKETS_PER_CLIENT_SQL = """
WITH t AS (SELECT DISTINCT * FROM tickets), p AS (SELECT DISTINCT * FROM patrons),
named AS (SELECT p.name || ' ' || p.surname AS cc FROM t JOIN p ON t.client_id = p.client_id)
SELECT CAST(count(*) AS BIGINT) AS all_tickets_count, min(cc) AS client_credentials
FROM named GROUP BY lower(strip_accents(cc))
ORDER BY all_tickets_count DESC, client_credentials ASC NULLS LAST
"""

YOUNG_CLIENTS_BY_AGE_SQL = """
SELECT CAST(count(DISTINCT client_id) AS BIGINT) AS people_amount, age
FROM patrons WHERE age <= 18 GROUP BY age
"""

CLIENT_SPEND_SQL = """
WITH t AS (SELECT DISTINCT * FROM tickets), p AS (SELECT DISTINCT * FROM patrons),
named AS (
  SELECT p.name || ' ' || p.surname AS cc, r.seat_price
  FROM t JOIN p ON t.client_id = p.client_id JOIN seats se ON t.seat_id = se.seat_id
  JOIN seat_rows r ON se.row_id = r.row_id)
SELECT CAST(sum(seat_price) AS DECIMAL(15,2)) AS money_spent, min(cc) AS client_credentials
FROM named GROUP BY lower(strip_accents(cc))
ORDER BY money_spent DESC, client_credentials ASC NULLS LAST
"""

SHOW_INCOME_SQL = """
WITH t AS (SELECT DISTINCT * FROM tickets),
earned AS (
  SELECT s.show_name, r.seat_price
  FROM t JOIN shows s ON t.show_id = s.show_id JOIN seats se ON t.seat_id = se.seat_id AND se.hall_id = s.hall_id
  JOIN seat_rows r ON se.row_id = r.row_id)
SELECT * FROM (
  SELECT CAST(sum(seat_price) AS DECIMAL(15,2)) AS income, min(show_name) AS show_name
  FROM earned GROUP BY lower(strip_accents(show_name)))
WHERE income BETWEEN 100 AND 10000
ORDER BY income DESC, show_name
"""

EMAIL_DOMAIN_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT client_id, split_part(email, '@', -1) AS dom FROM patrons WHERE email IS NOT NULL)
SELECT * FROM (
  SELECT CAST(count(*) AS BIGINT) AS people_amount, min(dom) AS email_address
  FROM d GROUP BY lower(strip_accents(dom)))
WHERE lower(email_address) LIKE '%poczta.test'
"""

TICKETS_FOR_SHOW_SQL = """
WITH t AS (SELECT DISTINCT * FROM tickets), p AS (SELECT DISTINCT * FROM patrons),
pick AS (SELECT show_name AS n, show_date AS d FROM shows WHERE show_id = 1)
SELECT t.ticket_id AS tID, s.show_name, s.show_date,
       printf('%02d:%02d:%02d', s.beginning // 3600, (s.beginning % 3600) // 60, s.beginning % 60) AS beginning,
       printf('%02d:%02d:%02d', s.ending // 3600, (s.ending % 3600) // 60, s.ending % 60) AS ending,
       h.hall_name, p.name || ' ' || p.surname AS client_credentials, se.seat_number AS seat_nr,
       r.row_nr AS rows_number, r.seat_price
FROM t JOIN shows s ON t.show_id = s.show_id
JOIN pick ON lower(strip_accents(s.show_name)) = lower(strip_accents(pick.n)) AND s.show_date = pick.d
JOIN halls h ON s.hall_id = h.hall_id JOIN p ON t.client_id = p.client_id
JOIN seats se ON t.seat_id = se.seat_id AND se.hall_id = s.hall_id JOIN seat_rows r ON se.row_id = r.row_id
"""
