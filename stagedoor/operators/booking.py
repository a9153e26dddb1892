"""Booking: natural-key lookups, the double-booking guard, ids and the audit trail.

Requests are tables, not calls: a batch of requests ordered by ``request_seq``
is judged at once, with the outcome each request would get if the requests were
applied one at a time in that order.

The guard never shuffles all tickets to one place and never pairs requests with
each other.  A request passes when its (show_id, seat_id) pair is not already
sold and it has the smallest ``request_seq`` among the still-valid requests for
that pair; the smallest is found with a grouped ``min``, whose map-side partial
aggregation keeps a hot performance (a gala drawing a tenth of all requests)
from landing on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagedoor.functions.text import CI_AI, folded
from stagedoor.functions.time import parse_as_of
from stagedoor.model import Venue
from stagedoor.operators.ids import assign_ids
from stagedoor.session import ensure_checkpoint_dir

# Audit-log messages, as the booking system writes them.
LOG_ATTEMPT = "Attempt to add new ticket."
LOG_FAILURE = "Ticket addition failed due to seat occupancy error."
LOG_SUCCESS = "New ticket added."

PAIR = ["show_id", "seat_id"]


def _status(reason: Column) -> Column:
    return F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))


def id_lookup_failures(requests: DataFrame, v: Venue) -> DataFrame:
    """Add ``reason`` for requests whose client, show or seat id is unknown.

    First failure wins: client_not_found (null or not in patrons),
    show_not_found, seat_not_found (null or not in seats).  ``requests`` holds
    each request once; repeated patron rows are settled after the joins, where
    Spark can split a hot client or performance.
    """
    clients = v.patrons.select("client_id", F.lit(True).alias("_client_ok"))
    shows = v.shows.select("show_id", F.lit(True).alias("_show_ok"))
    seats = v.seats.select("seat_id", F.lit(True).alias("_seat_ok"))
    checked = (requests.join(clients, "client_id", "left")
               .join(shows, "show_id", "left")
               .join(seats, "seat_id", "left"))
    reason = (F.when(F.col("_client_ok").isNull(), F.lit("client_not_found"))
              .when(F.col("_show_ok").isNull(), F.lit("show_not_found"))
              .when(F.col("_seat_ok").isNull(), F.lit("seat_not_found")))
    return v.without_copies(checked.select(*requests.columns, reason.alias("reason")))


def guard_seats(candidates: DataFrame, sold: DataFrame) -> DataFrame:
    """Apply the double-booking guard.

    ``candidates`` holds request_seq, show_id, seat_id and ``reason`` (null
    when the request passed its lookups); ``sold`` holds the (show_id, seat_id)
    pairs already sold, repeats allowed.  A valid request is refused with
    ``seat_occupied`` when its pair is sold or an earlier valid request takes
    it.  Returns ``candidates`` with the updated reason.

    Only the first valid request of each pair is held against the sold pairs.
    The candidates feed two branches of the plan, so they are materialized once
    in the shared checkpoint folder rather than recomputed (scan,
    de-duplication and lookups) for each branch.
    """
    ensure_checkpoint_dir(candidates.sparkSession)
    candidates = candidates.checkpoint(eager=True)
    first = (candidates.where(F.col("reason").isNull())
             .groupBy(*PAIR).agg(F.min("request_seq").alias("request_seq")))
    winners = first.join(sold.select(*PAIR), PAIR, "left_anti").select("request_seq", F.lit(True).alias("_won"))
    judged = candidates.join(winners, "request_seq", "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("_won").isNull(), F.lit("seat_occupied")))
    return judged.select(*[c for c in candidates.columns if c != "reason"], reason.alias("reason"))


def issue_ids(outcomes: DataFrame, last_id, id_col: str) -> DataFrame:
    """Give accepted outcomes ids last_id+1, ... in request_seq order; null for the rest.

    The outcomes are materialized once; only the accepted ones are then sorted and numbered.
    """
    ensure_checkpoint_dir(outcomes.sparkSession)
    outcomes = outcomes.checkpoint(eager=True)
    accepted = assign_ids(outcomes.where(F.col("reason").isNull()), ["request_seq"], last_id, id_col)
    refused = outcomes.where(F.col("reason").isNotNull())
    return accepted.unionByName(refused.withColumn(id_col, F.lit(None).cast("bigint")))


def book_by_id(requests: DataFrame, v: Venue, last_ticket_id) -> DataFrame:
    """Judge id-based requests and issue ticket ids to the winners.

    ``requests``: request_seq, client_id, show_id, seat_id (rows repeating a
    request_seq are one request).  Returns one row per request: request_seq,
    client_id, show_id, seat_id, status, reason, ticket_id.
    """
    unique = requests.select("request_seq", "client_id", "show_id", "seat_id").dropDuplicates(["request_seq"])
    judged = guard_seats(id_lookup_failures(unique, v), v.tickets)
    issued = issue_ids(judged, last_ticket_id, "ticket_id")
    return issued.select("request_seq", "client_id", "show_id", "seat_id",
                         _status(F.col("reason")).alias("status"), "reason", "ticket_id")


def resolve_natural_keys(requests: DataFrame, v: Venue, collation: str = CI_AI) -> DataFrame:
    """Resolve by-name requests to client, show and seat ids with match counts.

    Text compares under ``collation``, by default ignoring case and accents (not
    blanks); a null matches nothing.  Each lookup gives the number of distinct
    matching ids and the smallest of them.  The seat is looked up in the hall of the resolved show.
    Dimensions are grouped by their match keys first, so each request meets
    at most one row per lookup.
    """
    people = v.patron_rows("name", "surname", "email").where(
        F.col("name").isNotNull() & F.col("surname").isNotNull() & F.col("email").isNotNull())
    client_keys = people.groupBy(
        *[folded(c, collation).alias(f"_k_{c}") for c in ("name", "surname", "email")],
    ).agg(F.count(F.lit(1)).alias("client_matches"), F.min("client_id").alias("client_id"))
    titles = v.shows.groupBy(folded("show_name", collation).alias("_k_title"), F.col("show_date").alias("_k_date"))
    show_keys = titles.agg(F.count(F.lit(1)).alias("show_matches"), F.min("show_id").alias("show_id"))
    show_halls = v.shows.select(F.col("show_id").alias("_r_show"), F.col("hall_id").alias("_hall"))
    seat_keys = v.seats.groupBy(F.col("hall_id").alias("_s_hall"), F.col("seat_number").cast("int").alias("_s_nr")).agg(
        F.count(F.lit(1)).alias("seat_matches"), F.min("seat_id").alias("seat_id"))

    r = requests
    resolved = (
        r.join(client_keys, (folded(r.client_name, collation) == client_keys._k_name)
               & (folded(r.client_surname, collation) == client_keys._k_surname)
               & (folded(r.client_email, collation) == client_keys._k_email), "left")
        .join(show_keys, (folded(r.show_name, collation) == show_keys._k_title)
              & (r.show_date == show_keys._k_date), "left")
        .join(show_halls, F.col("show_id") == show_halls._r_show, "left")
        .join(seat_keys, (F.col("_hall") == seat_keys._s_hall) & (r.seat_number == seat_keys._s_nr), "left")
    )
    zero = F.lit(0).cast("bigint")
    return resolved.select(
        "request_seq",
        "client_id", F.coalesce("client_matches", zero).alias("client_matches"),
        "show_id", F.coalesce("show_matches", zero).alias("show_matches"),
        "seat_id", F.coalesce("seat_matches", zero).alias("seat_matches"),
    )


def book_by_name(requests: DataFrame, v: Venue, last_ticket_id) -> DataFrame:
    """Judge by-name requests: lookups, then the guard, then ticket ids.

    First failure wins: client_not_found / client_ambiguous,
    show_not_found / show_ambiguous, seat_not_found / seat_ambiguous,
    seat_occupied.  Returns request_seq, status, reason, ticket_id, client_id,
    show_id, seat_id; an id is null unless exactly one row matched.
    """
    keys = resolve_natural_keys(requests, v)

    def one(n: str) -> Column:
        return (F.when(F.col(f"{n}_matches") == 0, F.lit(f"{n}_not_found"))
                .when(F.col(f"{n}_matches") > 1, F.lit(f"{n}_ambiguous")))

    reason = F.coalesce(one("client"), one("show"), one("seat"))
    candidates = keys.select(
        "request_seq",
        *[F.when(F.col(f"{n}_matches") == 1, F.col(f"{n}_id")).alias(f"{n}_id") for n in ("client", "show", "seat")],
        reason.alias("reason"),
    )
    judged = guard_seats(candidates, v.tickets)
    issued = issue_ids(judged, last_ticket_id, "ticket_id")
    return issued.select("request_seq", _status(F.col("reason")).alias("status"), "reason", "ticket_id",
                         "client_id", "show_id", "seat_id")


# Order of the sign-up checks; the first failure is reported.
REGISTRATION_RULES = (
    ("name", 20), ("surname", 30), ("age", None), ("email", 40),
)


def registration_failure() -> Column:
    """Reason a sign-up request is invalid, or null."""
    reason = None
    for column, limit in REGISTRATION_RULES:
        c = F.col(column)
        for cond, text in (
            (c.isNull(), f"{column}_null"),
            (F.length(c) > limit if limit else ~c.between(0, 255),
             f"{column}_too_long" if limit else f"{column}_out_of_range"),
        ):
            reason = F.when(cond, F.lit(text)) if reason is None else reason.when(cond, F.lit(text))
    return reason


def register_clients(requests: DataFrame, last_client_id) -> DataFrame:
    """Judge sign-up requests and give accepted ones client ids in request_seq order.

    There is no duplicate check.  Returns request_seq, name, surname, age,
    email, status, reason, client_id.
    """
    judged = requests.select("request_seq", "name", "surname", "age", "email",
                             registration_failure().alias("reason"))
    issued = issue_ids(judged, last_client_id, "client_id")
    return issued.select("request_seq", "name", "surname", "age", "email",
                         _status(F.col("reason")).alias("status"), "reason", "client_id")


def audit_log(outcomes: DataFrame, as_of, include_rejected: bool = False, last_log_id=0) -> DataFrame:
    """Audit-log rows for judged requests, in request_seq order.

    Each accepted request logs an attempt then a success.  With
    ``include_rejected`` each ``seat_occupied`` refusal logs an attempt then a
    failure; other refusals log nothing.  ``log_id`` continues from
    ``last_log_id`` without gaps; ``action_time`` is ``as_of`` cut to seconds.
    """
    accepted = F.col("reason").isNull()
    keep = accepted | (F.col("reason") == "seat_occupied") if include_rejected else accepted
    emitting = outcomes.where(keep).select("request_seq", accepted.alias("_ok"))
    numbered = assign_ids(emitting, ["request_seq"], 0, "_n")
    second = F.when(F.col("_ok"), F.lit(LOG_SUCCESS)).otherwise(F.lit(LOG_FAILURE))
    stamp = F.lit(parse_as_of(as_of).isoformat(sep=" ")).cast("timestamp_ntz")
    return (
        numbered.select("_n", F.posexplode(F.array(F.lit(LOG_ATTEMPT), second)).alias("_pos", "action"))
        .select((F.lit(int(last_log_id or 0)) + (F.col("_n") - 1) * 2 + F.col("_pos") + 1).cast("bigint").alias("log_id"),
                "action", stamp.alias("action_time"))
    )


# DuckDB statements stating the same results over views named like the tables.
BOOK_TICKETS_BY_ID_SQL = """
WITH r AS (SELECT DISTINCT request_seq, client_id, show_id, seat_id FROM ticket_requests),
j AS (
  SELECT r.*, CASE
    WHEN r.client_id IS NULL OR r.client_id NOT IN (SELECT client_id FROM patrons) THEN 'client_not_found'
    WHEN r.show_id NOT IN (SELECT show_id FROM shows) THEN 'show_not_found'
    WHEN r.seat_id IS NULL OR r.seat_id NOT IN (SELECT seat_id FROM seats) THEN 'seat_not_found' END AS reason
  FROM r),
fresh AS (
  SELECT * FROM j WHERE reason IS NULL
  AND NOT EXISTS (SELECT 1 FROM tickets t WHERE t.show_id = j.show_id AND t.seat_id = j.seat_id)),
win AS (SELECT min(request_seq) AS request_seq FROM fresh GROUP BY show_id, seat_id),
o AS (
  SELECT j.request_seq, coalesce(j.reason, CASE WHEN w.request_seq IS NULL THEN 'seat_occupied' END) AS reason
  FROM j LEFT JOIN win w ON j.request_seq = w.request_seq)
SELECT request_seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
  CASE WHEN reason IS NULL THEN (SELECT max(ticket_id) FROM tickets)
       + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_seq) END AS ticket_id
FROM o
"""

AUDIT_LOG_SQL = """
WITH o AS (""" + BOOK_TICKETS_BY_ID_SQL + """),
n AS (SELECT row_number() OVER (ORDER BY request_seq) AS k FROM o WHERE status = 'accepted')
SELECT CAST(2 * (k - 1) + p AS BIGINT) AS log_id,
       CASE WHEN p = 1 THEN 'Attempt to add new ticket.' ELSE 'New ticket added.' END AS action,
       CAST(TIMESTAMP '{as_of}' AS TIMESTAMP) AS action_time
FROM n, (SELECT 1 AS p UNION ALL SELECT 2)
"""

RESOLVE_NATURAL_KEYS_SQL = """
WITH p AS (SELECT DISTINCT client_id, name, surname, email FROM patrons
           WHERE name IS NOT NULL AND surname IS NOT NULL AND email IS NOT NULL),
c AS (
  SELECT b.request_seq, min(p.client_id) AS client_id, count(p.client_id) AS client_matches
  FROM booking_requests b LEFT JOIN p
    ON lower(strip_accents(b.client_name)) = lower(strip_accents(p.name))
   AND lower(strip_accents(b.client_surname)) = lower(strip_accents(p.surname))
   AND lower(strip_accents(b.client_email)) = lower(strip_accents(p.email))
  GROUP BY b.request_seq),
s AS (
  SELECT b.request_seq, b.seat_number, min(s.show_id) AS show_id, count(s.show_id) AS show_matches
  FROM booking_requests b LEFT JOIN shows s
    ON lower(strip_accents(b.show_name)) = lower(strip_accents(s.show_name)) AND b.show_date = s.show_date
  GROUP BY b.request_seq, b.seat_number),
st AS (
  SELECT s.request_seq, min(se.seat_id) AS seat_id, count(se.seat_id) AS seat_matches
  FROM s LEFT JOIN shows sh ON s.show_id = sh.show_id
  LEFT JOIN seats se ON se.hall_id = sh.hall_id AND se.seat_number = s.seat_number
  GROUP BY s.request_seq)
SELECT c.request_seq, c.client_id, c.client_matches, s.show_id, s.show_matches, st.seat_id, st.seat_matches
FROM c JOIN s USING (request_seq) JOIN st USING (request_seq)
"""

BOOK_TICKETS_BY_NAME_SQL = """
WITH k AS (""" + RESOLVE_NATURAL_KEYS_SQL + """),
j AS (
  SELECT request_seq,
    CASE WHEN client_matches = 1 THEN client_id END AS client_id,
    CASE WHEN show_matches = 1 THEN show_id END AS show_id,
    CASE WHEN seat_matches = 1 THEN seat_id END AS seat_id,
    CASE WHEN client_matches = 0 THEN 'client_not_found' WHEN client_matches > 1 THEN 'client_ambiguous'
         WHEN show_matches = 0 THEN 'show_not_found' WHEN show_matches > 1 THEN 'show_ambiguous'
         WHEN seat_matches = 0 THEN 'seat_not_found' WHEN seat_matches > 1 THEN 'seat_ambiguous' END AS reason
  FROM k),
fresh AS (
  SELECT * FROM j WHERE reason IS NULL
  AND NOT EXISTS (SELECT 1 FROM tickets t WHERE t.show_id = j.show_id AND t.seat_id = j.seat_id)),
win AS (SELECT min(request_seq) AS request_seq FROM fresh GROUP BY show_id, seat_id),
o AS (
  SELECT j.*, coalesce(j.reason, CASE WHEN w.request_seq IS NULL THEN 'seat_occupied' END) AS final_reason
  FROM j LEFT JOIN win w ON j.request_seq = w.request_seq)
SELECT request_seq, CASE WHEN final_reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
  final_reason AS reason,
  CASE WHEN final_reason IS NULL THEN (SELECT max(ticket_id) FROM tickets)
       + row_number() OVER (PARTITION BY final_reason IS NULL ORDER BY request_seq) END AS ticket_id,
  client_id, show_id, seat_id
FROM o
"""

REGISTER_CLIENTS_SQL = """
WITH j AS (
  SELECT request_seq, CASE
    WHEN name IS NULL THEN 'name_null' WHEN length(name) > 20 THEN 'name_too_long'
    WHEN surname IS NULL THEN 'surname_null' WHEN length(surname) > 30 THEN 'surname_too_long'
    WHEN age IS NULL THEN 'age_null' WHEN age NOT BETWEEN 0 AND 255 THEN 'age_out_of_range'
    WHEN email IS NULL THEN 'email_null' WHEN length(email) > 40 THEN 'email_too_long' END AS reason
  FROM registrations)
SELECT request_seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
  CASE WHEN reason IS NULL THEN (SELECT max(client_id) FROM patrons)
       + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_seq) END AS client_id
FROM j
"""

ASSIGN_IDS_SQL = """
SELECT request_seq, (SELECT max(client_id) FROM patrons) + row_number() OVER (ORDER BY request_seq) AS new_id
FROM registrations
"""
