"""Buyer and title profiles: ticket histories, repeat buyers, ages, running times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.model import Venue
from stagedoor.plans.common import label_groups, titled_shows


def _held_tickets(v: Venue) -> DataFrame:
    """Distinct tickets whose client is a patron and whose show exists."""
    return (v.ticket_rows("show_id", "client_id")
            .join(v.patrons.select("client_id"), "client_id", "left_semi")
            .join(v.shows.select("show_id"), "show_id", "left_semi"))


def client_ticket_history(v: Venue) -> DataFrame:
    """Per buyer: tickets, first and last performance date, and the performances held."""
    return (
        _held_tickets(v).join(v.shows.select("show_id", "show_date"), "show_id")
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("tickets"), F.min("show_date").alias("first_show_date"),
             F.max("show_date").alias("last_show_date"), F.sort_array(F.collect_set("show_id")).alias("show_ids"))
    )


def repeat_buyers(v: Venue) -> DataFrame:
    """Clients holding tickets for at least two different titles.

    Tickets are first counted per (client, performance), so the hot
    box-office account is reduced map-side before titles are attached.
    """
    per_show = _held_tickets(v).groupBy("client_id", "show_id").agg(F.count(F.lit(1)).alias("_n"))
    per_title = (per_show.join(titled_shows(v).select("show_id", "title_id"), "show_id")
                 .groupBy("client_id", "title_id").agg(F.sum("_n").alias("_n")))
    return (per_title.groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("titles"), F.sum("_n").cast("bigint").alias("tickets"))
            .where(F.col("titles") >= 2))


def buyer_age_profile_by_title(v: Venue) -> DataFrame:
    """Distinct buyers of each title and their ages (mean, range, minors)."""
    titles = titled_shows(v)
    pairs = (v.tickets.select("show_id", "client_id").where(F.col("client_id").isNotNull()).distinct()
             .join(titles.select("show_id", "title_id", "spelling"), "show_id"))
    buyers = (pairs.groupBy("title_id", "client_id").agg(F.min("spelling").alias("spelling"))
              .join(v.patron_rows("age").where(F.col("age").isNotNull()), "client_id"))
    return (buyers.groupBy("title_id")
            .agg(F.min("spelling").alias("spelling"), F.count(F.lit(1)).alias("buyers"),
                 F.avg("age").alias("avg_age"), F.min("age").alias("min_age"), F.max("age").alias("max_age"),
                 F.count_if(F.col("age") <= 18).alias("minors"))
            .join(titles.select("title_id", "spelling", "show_name").distinct(), ["title_id", "spelling"])
            .select("show_name", "buyers", "avg_age", "min_age", "max_age", "minors"))


def performance_length_by_title(v: Venue) -> DataFrame:
    """Running time in minutes and intermissions per title."""
    minutes = (F.col("ending") - F.col("beginning")) / 60 + F.when(F.col("ending") < F.col("beginning"), 1440).otherwise(0)
    timed = v.shows.select("show_name", minutes.cast("double").alias("_m"), "breaks")
    return label_groups(timed, ["show_name"], [], [
        F.count(F.lit(1)).alias("performances"), F.avg("_m").alias("avg_minutes"), F.min("_m").alias("min_minutes"),
        F.max("_m").alias("max_minutes"), F.avg("breaks").alias("avg_breaks")])


_HELD_SQL = """
WITH t AS (SELECT DISTINCT ticket_id, show_id, client_id FROM tickets
           WHERE client_id IN (SELECT client_id FROM patrons) AND show_id IN (SELECT show_id FROM shows))
"""

CLIENT_TICKET_HISTORY_SQL = _HELD_SQL + """
SELECT t.client_id, count(*) AS tickets, min(s.show_date) AS first_show_date, max(s.show_date) AS last_show_date,
       list_sort(list(DISTINCT t.show_id)) AS show_ids
FROM t JOIN shows s ON t.show_id = s.show_id GROUP BY t.client_id
"""

REPEAT_BUYERS_SQL = _HELD_SQL + """
SELECT t.client_id, count(DISTINCT lower(strip_accents(s.show_name))) AS titles, count(*) AS tickets
FROM t JOIN shows s ON t.show_id = s.show_id GROUP BY t.client_id
HAVING count(DISTINCT lower(strip_accents(s.show_name))) >= 2
"""

BUYER_AGE_PROFILE_BY_TITLE_SQL = """
WITH b AS (SELECT DISTINCT lower(strip_accents(s.show_name)) AS k, s.show_name, t.client_id
           FROM tickets t JOIN shows s ON t.show_id = s.show_id WHERE t.client_id IS NOT NULL),
g AS (SELECT k, client_id, min(show_name) AS show_name FROM b GROUP BY k, client_id),
a AS (SELECT g.*, p.age FROM g JOIN (SELECT DISTINCT client_id, age FROM patrons WHERE age IS NOT NULL) p
        ON g.client_id = p.client_id)
SELECT min(show_name) AS show_name, count(*) AS buyers, avg(age) AS avg_age, min(age) AS min_age, max(age) AS max_age,
       count(*) FILTER (WHERE age <= 18) AS minors
FROM a GROUP BY k
"""

PERFORMANCE_LENGTH_BY_TITLE_SQL = """
WITH m AS (SELECT show_name, breaks,
                  (ending - beginning) / 60 + CASE WHEN ending < beginning THEN 1440 ELSE 0 END AS mins FROM shows)
SELECT min(show_name) AS show_name, count(*) AS performances, avg(mins) AS avg_minutes,
       CAST(min(mins) AS DOUBLE) AS min_minutes, CAST(max(mins) AS DOUBLE) AS max_minutes, avg(breaks) AS avg_breaks
FROM m GROUP BY lower(strip_accents(show_name))
"""
