"""Prices over time: income at the prices of the time, and what repricing did to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagedoor.functions.time import micros_between
from stagedoor.model import Venue
from stagedoor.operators.as_of import join_as_of


def ticket_price_history(v: Venue, sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Per performance: tickets, income at the prices of their time of sale and at today's.

    Counts tickets for seats of the performance's own hall.  A ticket without a time of sale, or sold before
    its row's first recorded price, counts at today's price and in ``without_history``.
    """
    seats = v.seats.join(v.seat_rows.select("row_id", F.col("seat_price").alias("price_now")), "row_id")
    located = (v.ticket_rows("seat_id", "show_id")
               .join(seats.select("seat_id", "row_id", "price_now", F.col("hall_id").alias("seat_hall")), "seat_id")
               .join(v.shows.select("show_id", "hall_id"), "show_id").where("hall_id = seat_hall"))
    sold = located.join(sales, "ticket_id", "left").select("show_id", "row_id", "price_now", "sold_at")
    # Tickets of one performance, row and second are one event.
    events = sold.groupBy("show_id", "row_id", "price_now", "sold_at").agg(F.count("*").alias("tickets"))
    priced = join_as_of(events, prices, "row_id", "sold_at", "valid_from", "price_id", "seat_price")
    total = lambda price: F.sum((F.col("tickets") * price).cast("decimal(15,2)")).cast("decimal(15,2)")
    return priced.groupBy("show_id").agg(
        F.sum("tickets").alias("tickets"),
        F.sum(F.when(F.col("seat_price").isNull(), F.col("tickets")).otherwise(0)).alias("without_history"),
        total(F.coalesce("seat_price", "price_now")).alias("income_at_sale"),
        total(F.col("price_now")).alias("income_now"))


def price_change_effect(v: Venue, sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Tickets sold per day at each price that a seat row has had, beside the price before.

    Covers the time from the first sale to the last.  Of prices that start together the last
    recorded one holds; tickets without a time of sale count nowhere.
    """
    sold = (v.ticket_rows("seat_id").join(v.seats.select("seat_id", "row_id"), "seat_id").join(sales, "ticket_id")
            .groupBy("row_id", "sold_at").agg(F.count("*").alias("tickets")))
    counts = join_as_of(sold, prices, "row_id", "sold_at", "valid_from", "price_id", "price_id").groupBy("price_id").agg(F.sum("tickets").alias("tickets"))
    first, last = sales.agg(F.min("sold_at").cast("string"), F.max("sold_at").cast("string")).first()
    start, end = (F.lit(time).cast("timestamp_ntz") for time in (first, last))
    by_time = Window.partitionBy("row_id").orderBy("valid_from")
    held = (prices.groupBy("row_id", "valid_from").agg(F.max("price_id").alias("price_id"), F.max_by("seat_price", "price_id").alias("seat_price"))
            .withColumn("until", F.lead("valid_from").over(by_time))
            .where((F.col("valid_from") <= end) & (F.col("until").isNull() | (F.col("until") > start)))
            .withColumn("days", micros_between(F.greatest("valid_from", start), F.least("until", end)) / 86_400_000_000))
    counted = held.join(counts, "price_id", "left").withColumn("tickets", F.coalesce("tickets", F.lit(0)))
    rated = counted.withColumn("tickets_per_day", F.when(F.col("days") > 0, F.col("tickets") / F.col("days")))
    return rated.select(
        "price_id", "row_id", "seat_price", "days", "tickets", (F.col("tickets") * F.col("seat_price")).cast("decimal(15,2)").alias("income"),
        "tickets_per_day", F.lag("seat_price").over(by_time).alias("previous_price"), F.lag("tickets_per_day").over(by_time).alias("previous_per_day"))


PRICE_CHANGE_EFFECT_SQL = """
WITH b AS (SELECT min(sold_at) AS lo, max(sold_at) AS hi FROM ticket_sales),
p AS (SELECT * FROM row_prices QUALIFY row_number() OVER (PARTITION BY row_id, valid_from ORDER BY price_id DESC) = 1),
h AS (SELECT *, lead(valid_from) OVER (PARTITION BY row_id ORDER BY valid_from) AS until FROM p),
e AS (SELECT h.*, (epoch_us(least(until, hi)) - epoch_us(greatest(valid_from, lo))) / 86400e6 AS days
      FROM h, b WHERE valid_from <= hi AND (until IS NULL OR until > lo)),
t AS (SELECT DISTINCT ticket_id, row_id, sold_at FROM tickets JOIN seats USING (seat_id) JOIN ticket_sales USING (ticket_id)),
c AS (SELECT price_id, e.row_id, seat_price, valid_from, days, count(ticket_id) AS tickets
      FROM e LEFT JOIN t ON t.row_id = e.row_id AND sold_at >= valid_from AND (until IS NULL OR sold_at < until) GROUP BY ALL),
r AS (SELECT *, CASE WHEN days > 0 THEN tickets / days END AS per_day FROM c)
SELECT price_id, row_id, seat_price, days, tickets, CAST(tickets * seat_price AS DECIMAL(15,2)) AS income, per_day AS tickets_per_day,
       lag(seat_price) OVER w AS previous_price, lag(per_day) OVER w AS previous_per_day
FROM r WINDOW w AS (PARTITION BY row_id ORDER BY valid_from)
"""

TICKET_PRICE_HISTORY_SQL = """
WITH t AS (
  SELECT DISTINCT t.ticket_id, t.show_id, s.row_id, r.seat_price AS price_now
  FROM tickets t JOIN shows p USING (show_id) JOIN seats s ON s.seat_id = t.seat_id AND s.hall_id = p.hall_id
  JOIN seat_rows r USING (row_id)),
c AS (
  SELECT t.*, (SELECT h.seat_price FROM row_prices h WHERE h.row_id = t.row_id AND h.valid_from <= q.sold_at
               ORDER BY h.valid_from DESC, h.price_id DESC LIMIT 1) AS price_then
  FROM t LEFT JOIN ticket_sales q USING (ticket_id))
SELECT show_id, count(*) AS tickets, count(*) FILTER (price_then IS NULL) AS without_history,
       CAST(sum(coalesce(price_then, price_now)) AS DECIMAL(15,2)) AS income_at_sale, CAST(sum(price_now) AS DECIMAL(15,2)) AS income_now
FROM c GROUP BY show_id
"""
