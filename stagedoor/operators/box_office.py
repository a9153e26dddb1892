"""One lasting box office: sign-ups and bookings that see what earlier runs did.

A run judges one table of requests against the venue's tables and everything that finished
runs have added to them, and adds its own clients, tickets and audit-log rows.  Runs are named.
Repeating a finished run gives its outcomes again and adds nothing; a run that stopped
before its end is done anew (see :mod:`stagedoor.sources.runs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.model import Venue
from stagedoor.operators.booking import (BOOK_TICKETS_BY_ID_SQL, BOOK_TICKETS_BY_NAME_SQL, REGISTER_CLIENTS_SQL, audit_log, book_by_id,
                                         book_by_name, register_clients)
from stagedoor.operators.ids import max_id
from stagedoor.sources.runs import RunStore


class BoxOffice:
    """Runs over ``store``, which starts as the tables of ``venue`` and the log's last id."""

    def __init__(self, venue: Venue, store: RunStore, last_log_id: int = 0, as_of=None) -> None:
        self.base, self.store, self.as_of = venue, store, as_of
        self.first_ids = {"patrons": max_id(venue.patrons, "client_id"), "tickets": max_id(venue.tickets, "ticket_id"), "logs": last_log_id}

    def venue(self) -> Venue:
        """The venue's tables with all that finished runs added."""
        now = self.base
        for table in ("patrons", "tickets"):
            added = self.store.read(table)
            if added is not None:
                now = now.with_table(table, now.table(table).unionByName(added))
        return now

    def _run(self, run: str, step: str, table: str, id_col: str, requests: DataFrame, judge) -> DataFrame:
        if not self.store.finished(run):
            judged = self.store.read(step)
            if judged is not None:  # a request that an earlier run has answered isn't asked again
                requests = requests.join(judged.select("request_seq"), "request_seq", "left_anti")
            attempt = self.store.attempt()
            last = self.store.last_id(table, self.first_ids[table])
            outcomes = self.store.write(step, attempt, judge(requests, last))
            accepted = outcomes.where("status = 'accepted'")
            last_ids = {table: max(last, max_id(accepted, id_col))}
            if table == "patrons":
                self.store.write("patrons", attempt, accepted.select("client_id", "name", "surname", F.col("age").cast("smallint").alias("age"), "email"))
            else:
                self.store.write("tickets", attempt, accepted.select("ticket_id", "seat_id", "show_id", "client_id"))
                last_log = self.store.last_id("logs", self.first_ids["logs"])
                self.store.write("logs", attempt, audit_log(outcomes, self.as_of, last_log_id=last_log))
                last_ids["logs"] = last_log + 2 * (last_ids[table] - last)
            self.store.finish(run, attempt, last_ids)
        return self.store.read(step, run).select(
            F.lit(step).alias("step"), "request_seq", "status", "reason", F.col(id_col).alias("new_id"))

    def register(self, run: str, requests: DataFrame) -> DataFrame:
        """Sign-ups: step, request_seq, status, reason and new_id, as all runs give them."""
        return self._run(run, "clients", "patrons", "client_id", requests, register_clients)

    def book_by_name(self, run: str, requests: DataFrame) -> DataFrame:
        return self._run(run, "by_name", "tickets", "ticket_id", requests, lambda r, last: book_by_name(r, self.venue(), last))

    def book_by_id(self, run: str, requests: DataFrame) -> DataFrame:
        return self._run(run, "by_id", "tickets", "ticket_id", requests, lambda r, last: book_by_id(r, self.venue(), last))


# Each step reads the tables as the steps before left them.
BOX_OFFICE_RUN_SQL = f"""
WITH signed AS ({REGISTER_CLIENTS_SQL}),
patrons AS (
  SELECT client_id, name, surname, age, email FROM main.patrons
  UNION ALL SELECT s.client_id, r.name, r.surname, r.age, r.email
  FROM signed s JOIN registrations r USING (request_seq) WHERE s.status = 'accepted'),
named AS ({BOOK_TICKETS_BY_NAME_SQL}),
tickets AS (
  SELECT ticket_id, seat_id, show_id, client_id FROM main.tickets
  UNION ALL SELECT ticket_id, seat_id, show_id, client_id FROM named WHERE status = 'accepted'),
numbered AS ({BOOK_TICKETS_BY_ID_SQL})
SELECT 'clients' AS step, request_seq, status, reason, client_id AS new_id FROM signed
UNION ALL SELECT 'by_name', request_seq, status, reason, ticket_id FROM named
UNION ALL SELECT 'by_id', request_seq, status, reason, ticket_id FROM numbered
"""
