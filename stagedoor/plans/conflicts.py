"""Tickets that contradict themselves or each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagedoor.functions.time import upcoming
from stagedoor.model import Venue

DAY = 86_400


def clashing_tickets(v: Venue) -> DataFrame:
    """Clients holding tickets for performances that overlap in time by a second or more.

    client_id, performances held, how many of them clash, and the tickets for these.  A client's performances are
    compared day by day, each on every day that it touches, so that an account holding very many is
    spread over its days.
    """
    held = (v.ticket_rows("client_id", "show_id").where("client_id is not null")
            .groupBy("client_id", "show_id").agg(F.count("*").alias("tickets")))
    midnight = F.unix_date("show_date").cast("long") * DAY
    overnight = F.when(F.col("ending") < F.col("beginning"), DAY).otherwise(0)
    shows = v.shows.select("show_id", (midnight + F.col("beginning")).alias("start"), (midnight + F.col("ending") + overnight).alias("end"))
    last = F.greatest(F.col("start"), F.col("end") - 1)
    days = held.join(shows, "show_id").withColumn("day", F.explode(F.sequence(F.floor(F.col("start") / DAY), F.floor(last / DAY))))
    order = Window.partitionBy("client_id", "day").orderBy("start", "show_id")
    lasts = F.col("end") > F.col("start")  # a performance without length overlaps nothing
    reached = F.max(F.when(lasts, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begun = F.min(F.when(lasts, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    clash = lasts & (F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(begun < F.col("end"), F.lit(False)))
    shown = days.withColumn("clash", clash).groupBy("client_id", "show_id").agg(F.max("clash").alias("clash"), F.first("tickets").alias("tickets"))
    return shown.groupBy("client_id").agg(
        F.count("*").alias("performances"), F.count(F.when(F.col("clash"), 1)).alias("clashing"),
        F.coalesce(F.sum(F.when(F.col("clash"), F.col("tickets"))), F.lit(0)).alias("clashing_tickets")).where("clashing > 0")


def hall_path_disagreement(v: Venue, as_of) -> DataFrame:
    """Tickets whose performance and seat are in different halls, by the report that they affect.

    ``hall_path`` says what the report does with them: ``none`` counts them, ``seat`` lists them under the
    seat's hall, ``both`` leaves them out.
    """
    shows = v.shows.select("show_id", "show_date", F.col("hall_id").alias("show_hall_id"))
    seats = v.seats.select("seat_id", "row_id", F.col("hall_id").alias("seat_hall_id"))
    apart = v.tickets.join(seats, "seat_id").join(shows, "show_id").where("show_hall_id != seat_hall_id")
    known = lambda table, key, name: v.table(table).select(F.col(key), F.lit(True).alias(name))
    met = v.without_copies(apart.join(known("patrons", "client_id", "buyer"), "client_id", "left").join(known("seat_rows", "row_id", "priced"), "row_id", "left")
                           .join(known("halls", "hall_id", "hall"), F.col("show_hall_id") == F.col("hall_id"), "left")
                           .select("ticket_id", "show_hall_id", "seat_hall_id", "show_date", "buyer", "priced", "hall"))
    buyer, priced, later = F.col("buyer").isNotNull(), F.col("priced").isNotNull(), upcoming("show_date", as_of)
    reports = {
        ("tickets_per_show", "none"): F.lit(True), ("tickets_per_client", "none"): buyer, ("client_spend", "none"): buyer & priced,
        ("upcoming_ticket_details", "none"): buyer & priced & later, ("seat_occupancy", "seat"): later,
        ("show_income", "both"): priced, ("tickets_for_show", "both"): buyer & priced & F.col("hall").isNotNull(),
    }
    affected = F.array_compact(F.array(*(
        F.when(met_by, F.struct(F.lit(name).alias("report_name"), F.lit(path).alias("hall_path"))) for (name, path), met_by in reports.items())))
    return (met.select("show_hall_id", "seat_hall_id", F.explode(affected).alias("report")).groupBy("report", "show_hall_id", "seat_hall_id")
            .agg(F.count("*").alias("tickets")).select("report.report_name", "show_hall_id", "seat_hall_id", "report.hall_path", "tickets"))


CLASHING_TICKETS_SQL = """
WITH s AS (SELECT show_id, epoch(show_date) + beginning AS a, epoch(show_date) + ending + CASE WHEN ending < beginning THEN 86400 ELSE 0 END AS z FROM shows),
h AS (SELECT client_id, show_id, count(DISTINCT ticket_id) AS n, any_value(a) AS a, any_value(z) AS z
      FROM tickets JOIN s USING (show_id) WHERE client_id IS NOT NULL GROUP BY ALL),
c AS (SELECT client_id, show_id, n, EXISTS (SELECT 1 FROM h o WHERE o.client_id = h.client_id AND o.show_id <> h.show_id
                                            AND least(o.z, h.z) - greatest(o.a, h.a) >= 1) AS clash FROM h)
SELECT client_id, count(*) AS performances, count(*) FILTER (clash) AS clashing, CAST(sum(n) FILTER (clash) AS BIGINT) AS clashing_tickets
FROM c GROUP BY client_id HAVING count(*) FILTER (clash) > 0
"""

HALL_PATH_DISAGREEMENT_SQL = """
WITH t AS (
  SELECT DISTINCT ticket_id, p.hall_id AS show_hall_id, s.hall_id AS seat_hall_id, client_id IN (SELECT client_id FROM patrons) AS buyer,
         s.row_id IN (SELECT row_id FROM seat_rows) AS priced, p.show_date > TIMESTAMP '{as_of}' AS later, p.hall_id IN (SELECT hall_id FROM halls) AS hall
  FROM tickets JOIN shows p USING (show_id) JOIN seats s USING (seat_id) WHERE p.hall_id <> s.hall_id),
r AS (
  SELECT 'tickets_per_show' AS report_name, 'none' AS hall_path, * FROM t
  UNION ALL SELECT 'tickets_per_client', 'none', * FROM t WHERE buyer
  UNION ALL SELECT 'client_spend', 'none', * FROM t WHERE buyer AND priced
  UNION ALL SELECT 'upcoming_ticket_details', 'none', * FROM t WHERE buyer AND priced AND later
  UNION ALL SELECT 'seat_occupancy', 'seat', * FROM t WHERE later
  UNION ALL SELECT 'show_income', 'both', * FROM t WHERE priced
  UNION ALL SELECT 'tickets_for_show', 'both', * FROM t WHERE buyer AND priced AND hall)
SELECT report_name, show_hall_id, seat_hall_id, hall_path, count(*) AS tickets FROM r GROUP BY ALL
"""
