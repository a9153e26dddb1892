"""Data-quality reports: double bookings, wrong halls, namesakes, ambiguous keys.

These find the defects that the name-based reports and bookings silently merge
or refuse, so that they can be repaired at the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.functions.text import folded, full_name
from stagedoor.model import Venue


def double_booked_seats(v: Venue) -> DataFrame:
    """(show_id, seat_id) pairs sold under two or more ticket ids.

    Counts are taken with a partial aggregation first; only the few doubly
    sold pairs are joined back to list their ticket ids.
    """
    tickets = v.ticket_rows("show_id", "seat_id")
    doubled = (tickets.groupBy("show_id", "seat_id")
               .agg(F.count(F.lit(1)).alias("ticket_count"), F.min("ticket_id").alias("first_ticket_id"))
               .where(F.col("ticket_count") >= 2))
    ids = (tickets.join(doubled.select("show_id", "seat_id"), ["show_id", "seat_id"], "left_semi")
           .groupBy("show_id", "seat_id").agg(F.sort_array(F.collect_list("ticket_id")).alias("ticket_ids")))
    return doubled.join(ids, ["show_id", "seat_id"]).select(
        "show_id", "seat_id", "ticket_count", "first_ticket_id", "ticket_ids")


def wrong_hall_tickets(v: Venue) -> DataFrame:
    """Tickets whose seat lies in another hall than their performance."""
    return (
        v.ticket_rows("show_id", "seat_id")
        .join(v.shows.select("show_id", F.col("hall_id").alias("show_hall_id")), "show_id")
        .join(v.seats.select("seat_id", F.col("hall_id").alias("seat_hall_id")), "seat_id")
        .where(F.col("show_hall_id") != F.col("seat_hall_id"))
        .select("ticket_id", "show_id", "seat_id", "show_hall_id", "seat_hall_id")
    )


def _shared(df: DataFrame, text: str, out: str) -> DataFrame:
    """Groups of ``text`` (case and accents ignored) held by several client ids."""
    return (
        df.groupBy(folded(text).alias("_k"))
        .agg(F.min(text).alias(out), F.count(F.lit(1)).alias("client_count"),
             F.sort_array(F.collect_list("client_id")).alias("client_ids"))
        .where(F.col("client_count") >= 2)
        .select(out, "client_count", "client_ids")
    )


def namesake_clients(v: Venue) -> DataFrame:
    """Full names shared by several client ids."""
    named = v.patron_rows(full_name().alias("_name")).where(F.col("_name").isNotNull())
    return _shared(named, "_name", "client_credentials")


def shared_email_clients(v: Venue) -> DataFrame:
    """Email addresses used by several client ids."""
    mails = v.patron_rows("email").where(F.col("email").isNotNull())
    return _shared(mails.withColumnRenamed("email", "_mail"), "_mail", "email")


def ambiguous_show_keys(v: Venue) -> DataFrame:
    """Title and date pairs matching several performances."""
    return (
        v.shows.groupBy(folded("show_name").alias("_k"), "show_date")
        .agg(F.min("show_name").alias("show_name"), F.count(F.lit(1)).alias("show_count"),
             F.sort_array(F.collect_list("show_id")).alias("show_ids"))
        .where(F.col("show_count") >= 2)
        .select("show_name", "show_date", "show_count", "show_ids")
    )


def title_spelling_variants(v: Venue) -> DataFrame:
    """Titles stored under several spellings differing only in case or accents."""
    return (
        v.shows.groupBy(folded("show_name").alias("_k"))
        .agg(F.min("show_name").alias("show_name"), F.sort_array(F.collect_set("show_name")).alias("spellings"),
             F.count(F.lit(1)).alias("performances"))
        .where(F.size("spellings") >= 2)
        .select("show_name", "spellings", "performances")
    )


def seat_count_mismatches(v: Venue) -> DataFrame:
    """Seat rows whose stored seat count differs from the seats pointing at them."""
    counted = v.seats.groupBy("row_id").agg(F.count(F.lit(1)).alias("counted_seats"))
    return (
        v.seat_rows.select("row_id", "seats_count")
        .join(counted, "row_id", "left")
        .select("row_id", "seats_count", F.coalesce("counted_seats", F.lit(0)).alias("counted_seats"))
        .where(F.col("seats_count") != F.col("counted_seats"))
    )


def unsold_performances(v: Venue) -> DataFrame:
    """Performances that no ticket refers to."""
    return (v.shows.join(v.tickets.select("show_id"), "show_id", "left_anti")
            .select("show_id", "show_name", "show_date", "hall_id"))


SLOT_SECONDS = 3600


def hall_schedule_conflicts(v: Venue) -> DataFrame:
    """Pairs of performances in one hall on one date whose time spans overlap.

    A performance occupies [beginning, end) of its date, where end passes
    midnight when ``ending < beginning``.  Rather than pairing every two
    performances of a hall and date, each performance is spread over the
    hour slots its span touches and performances meet only within a shared
    slot; each overlapping pair is kept in the one slot holding the start of
    its overlap, so it is reported once.
    """
    spans = v.shows.select(
        "show_id", "hall_id", "show_date", F.col("beginning").alias("b"),
        F.when(F.col("ending") < F.col("beginning"), F.col("ending") + 86400).otherwise(F.col("ending")).alias("e"),
    ).where(F.col("e") > F.col("b"))
    slotted = spans.withColumn(
        "slot", F.explode(F.sequence(F.floor(F.col("b") / SLOT_SECONDS), F.floor((F.col("e") - 1) / SLOT_SECONDS))))
    a, b = slotted.alias("a"), slotted.alias("b")
    start = F.greatest(F.col("a.b"), F.col("b.b"))
    overlap = F.least(F.col("a.e"), F.col("b.e")) - start
    return (
        a.join(b, (F.col("a.hall_id") == F.col("b.hall_id")) & (F.col("a.show_date") == F.col("b.show_date"))
               & (F.col("a.slot") == F.col("b.slot")) & (F.col("a.show_id") < F.col("b.show_id")))
        .where((overlap >= 1) & (F.col("a.slot") == F.floor(start / SLOT_SECONDS)))
        .select(F.col("a.hall_id").alias("hall_id"), F.col("a.show_date").alias("show_date"),
                F.col("a.show_id").alias("show_id_a"), F.col("b.show_id").alias("show_id_b"),
                overlap.cast("int").alias("overlap_seconds"))
    )


def duplicate_registration_candidates(v: Venue, registrations: DataFrame) -> DataFrame:
    """Sign-ups by people already registered as clients or who signed up earlier.

    Identity is (name, surname, email) ignoring case and accents; a request
    with a null part matches nothing.
    """
    keys = ["name", "surname", "email"]
    complete = F.col("name").isNotNull() & F.col("surname").isNotNull() & F.col("email").isNotNull()
    regs = registrations.select("request_seq", *[folded(c).alias(f"_k_{c}") for c in keys]).where(
        F.col("_k_name").isNotNull() & F.col("_k_surname").isNotNull() & F.col("_k_email").isNotNull())
    known = (v.patron_rows(*keys).where(complete)
             .groupBy(*[folded(c).alias(f"_k_{c}") for c in keys])
             .agg(F.min("client_id").alias("matched_client_id")))
    firsts = regs.groupBy(*[f"_k_{c}" for c in keys]).agg(F.min("request_seq").alias("_first"))
    on = [f"_k_{c}" for c in keys]
    joined = regs.join(known, on, "left").join(firsts, on, "left")
    first = F.when(F.col("_first") < F.col("request_seq"), F.col("_first"))
    return (joined.select("request_seq", "matched_client_id", first.alias("first_request_seq"))
            .where(F.col("matched_client_id").isNotNull() | F.col("first_request_seq").isNotNull()))



DOUBLE_BOOKED_SEATS_SQL = """
WITH t AS (SELECT DISTINCT ticket_id, show_id, seat_id FROM tickets)
SELECT show_id, seat_id, count(*) AS ticket_count, min(ticket_id) AS first_ticket_id,
       list_sort(list(ticket_id)) AS ticket_ids
FROM t GROUP BY show_id, seat_id HAVING count(*) >= 2
"""

WRONG_HALL_TICKETS_SQL = """
SELECT DISTINCT t.ticket_id, t.show_id, t.seat_id, s.hall_id AS show_hall_id, se.hall_id AS seat_hall_id
FROM tickets t JOIN shows s ON t.show_id = s.show_id JOIN seats se ON t.seat_id = se.seat_id
WHERE s.hall_id <> se.hall_id
"""

NAMESAKE_CLIENTS_SQL = """
WITH p AS (SELECT DISTINCT client_id, name || ' ' || surname AS n FROM patrons WHERE name IS NOT NULL AND surname IS NOT NULL)
SELECT min(n) AS client_credentials, count(*) AS client_count, list_sort(list(client_id)) AS client_ids
FROM p GROUP BY lower(strip_accents(n)) HAVING count(*) >= 2
"""

SHARED_EMAIL_CLIENTS_SQL = """
WITH p AS (SELECT DISTINCT client_id, email FROM patrons WHERE email IS NOT NULL)
SELECT min(email) AS email, count(*) AS client_count, list_sort(list(client_id)) AS client_ids
FROM p GROUP BY lower(strip_accents(email)) HAVING count(*) >= 2
"""

AMBIGUOUS_SHOW_KEYS_SQL = """
SELECT min(show_name) AS show_name, show_date, count(*) AS show_count, list_sort(list(show_id)) AS show_ids
FROM shows GROUP BY lower(strip_accents(show_name)), show_date HAVING count(*) >= 2
"""

TITLE_SPELLING_VARIANTS_SQL = """
SELECT min(show_name) AS show_name, list_sort(list(DISTINCT show_name)) AS spellings, count(*) AS performances
FROM shows GROUP BY lower(strip_accents(show_name)) HAVING count(DISTINCT show_name) >= 2
"""

SEAT_COUNT_MISMATCHES_SQL = """
WITH c AS (SELECT row_id, count(*) AS n FROM seats GROUP BY row_id)
SELECT r.row_id, r.seats_count, coalesce(c.n, 0) AS counted_seats
FROM seat_rows r LEFT JOIN c ON r.row_id = c.row_id WHERE r.seats_count <> coalesce(c.n, 0)
"""

UNSOLD_PERFORMANCES_SQL = """
SELECT show_id, show_name, show_date, hall_id FROM shows
WHERE show_id NOT IN (SELECT show_id FROM tickets)
"""

HALL_SCHEDULE_CONFLICTS_SQL = """
WITH s AS (SELECT show_id, hall_id, show_date, beginning AS b,
                  CASE WHEN ending < beginning THEN ending + 86400 ELSE ending END AS e FROM shows)
SELECT a.hall_id, a.show_date, a.show_id AS show_id_a, b.show_id AS show_id_b,
       CAST(least(a.e, b.e) - greatest(a.b, b.b) AS INTEGER) AS overlap_seconds
FROM s a JOIN s b ON a.hall_id = b.hall_id AND a.show_date = b.show_date AND a.show_id < b.show_id
WHERE least(a.e, b.e) - greatest(a.b, b.b) >= 1
"""

DUPLICATE_REGISTRATION_CANDIDATES_SQL = """
WITH r AS (SELECT request_seq, lower(strip_accents(name)) AS n, lower(strip_accents(surname)) AS s,
                  lower(strip_accents(email)) AS m FROM registrations
           WHERE name IS NOT NULL AND surname IS NOT NULL AND email IS NOT NULL),
p AS (SELECT lower(strip_accents(name)) AS n, lower(strip_accents(surname)) AS s, lower(strip_accents(email)) AS m,
             min(client_id) AS cid FROM patrons
      WHERE name IS NOT NULL AND surname IS NOT NULL AND email IS NOT NULL GROUP BY 1, 2, 3),
x AS (
  SELECT r.request_seq, p.cid AS matched_client_id,
         (SELECT min(r2.request_seq) FROM r r2 WHERE r2.n = r.n AND r2.s = r.s AND r2.m = r.m
            AND r2.request_seq < r.request_seq) AS first_request_seq
  FROM r LEFT JOIN p ON r.n = p.n AND r.s = p.s AND r.m = p.m)
SELECT * FROM x WHERE matched_client_id IS NOT NULL OR first_request_seq IS NOT NULL
"""
