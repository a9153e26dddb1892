"""Merging clients that are stored several times, and redirecting what refers to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.functions.text import folded
from stagedoor.model import Venue
from stagedoor.session import ensure_checkpoint_dir

IDENTITY = ("name", "surname", "email")


def duplicate_clients(v: Venue) -> DataFrame:
    """``client_id`` and ``kept_client_id`` of clients that repeat one of a smaller id.

    Name, surname and email must all be equal, ignoring case and accents; a null matches nothing.
    """
    people = v.patron_rows(*IDENTITY).dropna()
    keyed = people.select("client_id", *(folded(c).alias(c) for c in IDENTITY))
    repeated = keyed.groupBy(*IDENTITY).agg(F.min("client_id").alias("kept_client_id"), F.max("client_id").alias("last")).where("kept_client_id < last")
    return keyed.join(repeated, list(IDENTITY)).where("client_id > kept_client_id").select("client_id", "kept_client_id")


def merge_duplicate_clients(v: Venue) -> tuple[DataFrame, Venue]:
    """The removed clients with the tickets that each had, and the venue without them.

    Their tickets go to the clients kept.  The old and new ids stay a table, so there may be any number.
    """
    ensure_checkpoint_dir(v.patrons.sparkSession)
    redirects = duplicate_clients(v).checkpoint()
    moved = (v.without_copies(v.tickets.join(redirects, "client_id", "left_semi").select("ticket_id", "client_id"))
             .groupBy("client_id").agg(F.count("*").alias("tickets_moved")))
    merged = redirects.join(moved, "client_id", "left").select("client_id", "kept_client_id", F.coalesce("tickets_moved", F.lit(0)).alias("tickets_moved"))
    tickets = v.tickets.join(redirects, "client_id", "left").withColumn("client_id", F.coalesce("kept_client_id", "client_id"))
    kept = v.with_table("patrons", v.patrons.join(redirects, "client_id", "left_anti").select(v.patrons.columns))
    return merged, kept.with_table("tickets", tickets.select(v.tickets.columns))


MERGE_DUPLICATE_CLIENTS_SQL = """
WITH p AS (SELECT client_id, min(client_id) OVER (PARTITION BY lower(strip_accents(name)), lower(strip_accents(surname)), lower(strip_accents(email))) AS kept
           FROM (SELECT DISTINCT client_id, name, surname, email FROM patrons)
           WHERE name IS NOT NULL AND surname IS NOT NULL AND email IS NOT NULL)
SELECT client_id, kept AS kept_client_id, (SELECT count(DISTINCT ticket_id) FROM tickets t WHERE t.client_id = p.client_id) AS tickets_moved
FROM p WHERE client_id > kept
"""
