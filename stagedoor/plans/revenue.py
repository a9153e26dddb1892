"""Revenue reports and the flat ticket fact table.

Income comes from the seat row's price (tickets store no price).  A ticket
earns when its show, its seat (in the show's hall) and the seat's row exist;
repeated ticket rows count once and double bookings count each.  Sums are
exact decimals.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagedoor.functions.text import folded, full_name
from stagedoor.functions.time import month_start
from stagedoor.model import Venue
from stagedoor.plans.common import priced_seats, show_earnings
from stagedoor.sources.store import replace_partitions

DEC15 = "decimal(15,2)"


def revenue_by_show_date(v: Venue) -> DataFrame:
    """Earning tickets and income per performance date."""
    return (show_earnings(v).groupBy("show_date")
            .agg(F.sum("tickets").cast("bigint").alias("tickets"), F.sum("revenue").cast(DEC15).alias("revenue")))


def revenue_by_hall(v: Venue) -> DataFrame:
    """Earning tickets and income per hall; halls without sales show zeros."""
    per_hall = show_earnings(v).groupBy("hall_id").agg(
        F.sum("tickets").alias("_t"), F.sum("revenue").alias("_r"))
    return v.halls.join(per_hall, "hall_id", "left").select(
        "hall_id", "hall_name", F.coalesce("_t", F.lit(0)).cast("bigint").alias("tickets"),
        F.coalesce("_r", F.lit(0)).cast(DEC15).alias("revenue"))


def cumulative_revenue(v: Venue) -> DataFrame:
    """Income per performance date and its running total over dates.

    The running total is a window over the per-date sums, one row per calendar
    day, so its single ordered partition stays small whatever the ticket volume.
    """
    daily = revenue_by_show_date(v).select("show_date", "revenue")
    running = Window.orderBy("show_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("show_date", "revenue",
                        F.sum("revenue").over(running).cast("decimal(25,2)").alias("cumulative_revenue"))


def revenue_rollup(v: Venue) -> DataFrame:
    """Income per hall and month, per hall, and in total, in one result."""
    earned = show_earnings(v).select("hall_id", month_start("show_date").alias("month"), "tickets", "revenue")
    level = (F.when(F.grouping_id() == 0, F.lit("hall_month"))
             .when(F.grouping_id() == 1, F.lit("hall")).otherwise(F.lit("total")))
    return (earned.rollup("hall_id", "month")
            .agg(level.alias("level"), F.sum("tickets").cast("bigint").alias("tickets"),
                 F.sum("revenue").cast(DEC15).alias("revenue"))
            .select("level", "hall_id", "month", "tickets", "revenue"))


def monthly_title_rank(v: Venue, k: int = 10) -> DataFrame:
    """The ``k`` highest-earning titles of each month of performance."""
    per_title = (
        show_earnings(v)
        .groupBy(month_start("show_date").alias("month"), folded("show_name").alias("_k"))
        .agg(F.min("show_name").alias("show_name"), F.sum("revenue").cast(DEC15).alias("revenue"))
        .drop("_k")
    )
    order = Window.partitionBy("month").orderBy(F.desc("revenue"), F.asc("show_name"))
    return (per_title.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k).select("month", "rank", "show_name", "revenue"))


def top_clients_by_spend(v: Venue, k: int = 100) -> DataFrame:
    """The ``k`` client ids that spent most, with their ticket counts.

    Every partition keeps its own best ``k`` before the merge, so only
    ``k`` rows per partition travel.
    """
    clients = v.patrons.select("client_id")
    per_client = (
        v.ticket_rows("client_id", "seat_id")
        .join(clients, "client_id", "left_semi")
        .join(priced_seats(v).select("seat_id", "seat_price"), "seat_id")
        .groupBy("client_id").agg(F.count(F.lit(1)).alias("tickets"),
                                  F.sum("seat_price").cast(DEC15).alias("money_spent"))
    )
    best = per_client.orderBy(F.desc("money_spent"), F.asc("client_id")).limit(k)
    order = Window.orderBy(F.desc("money_spent"), F.asc("client_id"))
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "client_id", "tickets", "money_spent")


def ticket_facts(v: Venue) -> DataFrame:
    """One flat row per ticket with its performance, hall, seat, row, price and buyer."""
    clients = v.patron_rows(full_name().alias("client_credentials"))
    shows = v.shows.select("show_id", "show_name", "show_date", "hall_id")
    return (
        v.ticket_rows("show_id", "seat_id", "client_id")
        .join(shows, "show_id")
        .join(priced_seats(v).select("seat_id", "seat_number", "seat_hall_id", "row_nr", "seat_price"), "seat_id")
        .join(v.halls.select("hall_id", "hall_name"), "hall_id", "left")
        .join(clients, "client_id", "left")
        .select("ticket_id", "show_id", "show_name", "show_date", "hall_id", "hall_name", "seat_id", "seat_number",
                "row_nr", "seat_price", "client_id", "client_credentials",
                (F.col("seat_hall_id") != F.col("hall_id")).alias("wrong_hall"))
    )


def write_ticket_facts(facts: DataFrame, location: str) -> None:
    """Write facts partitioned by year and month of performance.

    Only the partitions present in ``facts`` are replaced, so a rerun for some
    months leaves the others in place.
    """
    dated = facts.withColumn("year", F.year("show_date")).withColumn("month", F.month("show_date"))
    replace_partitions(dated, location, ["year", "month"])


def read_ticket_facts(spark, location: str) -> DataFrame:
    return spark.read.parquet(os.path.join(location)).drop("year", "month")


_EARNED_SQL = """
WITH t AS (SELECT DISTINCT * FROM tickets),
earned AS (
  SELECT s.show_id, s.show_name, s.show_date, s.hall_id, r.seat_price
  FROM t JOIN shows s ON t.show_id = s.show_id JOIN seats se ON t.seat_id = se.seat_id AND se.hall_id = s.hall_id
  JOIN seat_rows r ON se.row_id = r.row_id)
"""

REVENUE_BY_SHOW_DATE_SQL = _EARNED_SQL + """
SELECT show_date, count(*) AS tickets, CAST(sum(seat_price) AS DECIMAL(15,2)) AS revenue FROM earned GROUP BY show_date
"""

REVENUE_BY_HALL_SQL = _EARNED_SQL + """
SELECT h.hall_id, h.hall_name, count(e.seat_price) AS tickets,
       CAST(coalesce(sum(e.seat_price), 0) AS DECIMAL(15,2)) AS revenue
FROM halls h LEFT JOIN earned e ON e.hall_id = h.hall_id GROUP BY h.hall_id, h.hall_name
"""

CUMULATIVE_REVENUE_SQL = _EARNED_SQL + """
SELECT show_date, revenue, CAST(sum(revenue) OVER (ORDER BY show_date) AS DECIMAL(25,2)) AS cumulative_revenue
FROM (SELECT show_date, CAST(sum(seat_price) AS DECIMAL(15,2)) AS revenue FROM earned GROUP BY show_date)
"""

REVENUE_ROLLUP_SQL = _EARNED_SQL + """
SELECT CASE WHEN grouping(hall_id, m) = 0 THEN 'hall_month' WHEN grouping(hall_id, m) = 1 THEN 'hall' ELSE 'total' END
         AS level, hall_id, m AS month, count(*) AS tickets, CAST(sum(seat_price) AS DECIMAL(15,2)) AS revenue
FROM (SELECT hall_id, CAST(date_trunc('month', show_date) AS DATE) AS m, seat_price FROM earned)
GROUP BY ROLLUP (hall_id, m)
"""

MONTHLY_TITLE_RANK_SQL = _EARNED_SQL + """
SELECT month, rank, show_name, revenue FROM (
  SELECT month, show_name, revenue,
         CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, show_name) AS INTEGER) AS rank
  FROM (SELECT CAST(date_trunc('month', show_date) AS DATE) AS month, min(show_name) AS show_name,
               CAST(sum(seat_price) AS DECIMAL(15,2)) AS revenue
        FROM earned GROUP BY 1, lower(strip_accents(show_name))))
WHERE rank <= 10
"""

TOP_CLIENTS_BY_SPEND_SQL = """
WITH t AS (SELECT DISTINCT * FROM tickets),
pc AS (SELECT t.client_id, count(*) AS tickets, CAST(sum(r.seat_price) AS DECIMAL(15,2)) AS money_spent
       FROM t JOIN seats se ON t.seat_id = se.seat_id JOIN seat_rows r ON se.row_id = r.row_id
       WHERE t.client_id IN (SELECT client_id FROM patrons) GROUP BY t.client_id)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY money_spent DESC, client_id) AS INTEGER) AS rank, client_id, tickets, money_spent
  FROM pc) WHERE rank <= 100 ORDER BY rank
"""

TICKET_FACT_TABLE_SQL = """
WITH t AS (SELECT DISTINCT * FROM tickets), p AS (SELECT DISTINCT * FROM patrons)
SELECT t.ticket_id, s.show_id, s.show_name, s.show_date, s.hall_id, h.hall_name, se.seat_id, se.seat_number,
       r.row_nr, r.seat_price, t.client_id, p.name || ' ' || p.surname AS client_credentials,
       se.hall_id <> s.hall_id AS wrong_hall
FROM t JOIN shows s ON t.show_id = s.show_id JOIN seats se ON t.seat_id = se.seat_id
JOIN seat_rows r ON se.row_id = r.row_id LEFT JOIN halls h ON s.hall_id = h.hall_id
LEFT JOIN p ON t.client_id = p.client_id
"""
