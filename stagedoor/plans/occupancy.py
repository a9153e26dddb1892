"""Capacity and occupancy: per performance, hall, month, time slot and row position.

Capacity is counted from the seats table (a hall's capacity is its number of
seats); a seat is sold for a performance when some ticket carries that show and
seat.  Per-performance sales are computed once from distinct (show, seat) pairs
and rolled up, so no report multiplies performances by seats except where the
seat list itself is the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagedoor.functions.time import month_start, upcoming
from stagedoor.model import Venue
from stagedoor.plans.common import hall_capacity, show_sales, sold_pairs


def _ratio(num: str, den: str) -> F.Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def show_occupancy_rate(v: Venue) -> DataFrame:
    """Capacity, seats sold and occupancy of every performance whose hall has seats."""
    return show_sales(v).select("show_id", "capacity", "sold", _ratio("sold", "capacity").alias("occupancy"))


def hall_utilization_by_month(v: Venue) -> DataFrame:
    """Seats offered and sold per hall and calendar month of performance."""
    return (
        show_sales(v).groupBy("hall_id", month_start("show_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("performances"), F.sum("capacity").alias("seats_offered"),
             F.sum("sold").alias("seats_sold"))
        .select("hall_id", "month", "performances", "seats_offered", "seats_sold",
                _ratio("seats_sold", "seats_offered").alias("utilization"))
    )


def weekday_slot_occupancy(v: Venue) -> DataFrame:
    """Occupancy by weekday (1 Monday .. 7 Sunday) and starting hour."""
    weekday = ((F.dayofweek("show_date") + 5) % 7 + 1).cast("int")
    return (
        show_sales(v).groupBy(weekday.alias("weekday"), F.floor(F.col("beginning") / 3600).cast("int").alias("start_hour"))
        .agg(F.count(F.lit(1)).alias("performances"), F.sum("capacity").alias("seats_offered"),
             F.sum("sold").alias("seats_sold"))
        .select("weekday", "start_hour", "performances", "seats_offered", "seats_sold",
                _ratio("seats_sold", "seats_offered").alias("occupancy"))
    )


def price_tier_occupancy(v: Venue) -> DataFrame:
    """Occupancy by row number across all halls and performances.

    Seats offered per row number are counted as (performances in a hall) x
    (seats of that hall in rows with that number), without listing pairs.
    """
    seats = v.seats.select("seat_id", "hall_id", "row_id").join(v.seat_rows.select("row_id", "row_nr"), "row_id")
    per_hall = v.shows.groupBy("hall_id").agg(F.count(F.lit(1)).alias("_shows"))
    offered = (
        seats.groupBy("hall_id", "row_nr").agg(F.count(F.lit(1)).alias("_seats"))
        .join(per_hall, "hall_id")
        .groupBy("row_nr").agg(F.sum(F.col("_seats") * F.col("_shows")).alias("seats_offered"))
    )
    sold = (
        sold_pairs(v)
        .join(v.shows.select("show_id", "hall_id"), "show_id")
        .join(seats, ["seat_id", "hall_id"])
        .groupBy("row_nr").agg(F.count(F.lit(1)).alias("seats_sold"))
    )
    return (
        offered.join(sold, "row_nr", "left")
        .select("row_nr", "seats_offered", F.coalesce("seats_sold", F.lit(0)).cast("bigint").alias("seats_sold"))
        .select("row_nr", "seats_offered", "seats_sold", _ratio("seats_sold", "seats_offered").alias("occupancy"))
    )


def sold_out_performances(v: Venue) -> DataFrame:
    """Performances with every seat of their hall sold."""
    return (show_sales(v).where(F.col("sold") == F.col("capacity"))
            .select("show_id", "show_name", "show_date", "hall_id", "capacity"))


def _free_seats(v: Venue, as_of) -> DataFrame:
    """show_id, show_date, row_id, seat_number of each free seat of an upcoming performance."""
    shows = v.shows.where(upcoming("show_date", as_of)).select("show_id", "show_date", "hall_id")
    offered = shows.join(v.seats.select("seat_id", "seat_number", "row_id", "hall_id"), "hall_id")
    return offered.join(sold_pairs(v), ["show_id", "seat_id"], "left_anti")


def free_seats_per_show(v: Venue, as_of) -> DataFrame:
    """Free seats of each upcoming performance whose hall has seats, with their numbers."""
    shows = (v.shows.where(upcoming("show_date", as_of)).select("show_id", "show_date", "hall_id")
             .join(hall_capacity(v), "hall_id"))
    free = (_free_seats(v, as_of).groupBy("show_id")
            .agg(F.count(F.lit(1)).alias("free_seats"), F.sort_array(F.collect_list("seat_number")).alias("_numbers")))
    empty = F.array().cast("array<smallint>")
    return shows.join(free, "show_id", "left").select(
        "show_id", "show_date", "capacity", F.coalesce("free_seats", F.lit(0)).cast("bigint").alias("free_seats"),
        F.coalesce("_numbers", empty).alias("free_seat_numbers"))


def free_seat_blocks(v: Venue, as_of, min_size: int = 2) -> DataFrame:
    """Runs of consecutive free seat numbers within one row of an upcoming performance.

    Gaps and islands: within a (performance, row), seat number minus its dense
    rank is constant along a run of consecutive numbers.
    """
    free = _free_seats(v, as_of)
    rank = F.dense_rank().over(Window.partitionBy("show_id", "row_id").orderBy("seat_number"))
    runs = (free.withColumn("_run", F.col("seat_number") - rank)
            .groupBy("show_id", "row_id", "_run")
            .agg(F.min("seat_number").alias("first_seat_number"), F.max("seat_number").alias("last_seat_number")))
    size = (F.col("last_seat_number") - F.col("first_seat_number") + 1).cast("int")
    return (runs.select("show_id", "row_id", "first_seat_number", "last_seat_number", size.alias("block_size"))
            .where(F.col("block_size") >= min_size))


def show_demand_vs_capacity(v: Venue, requests: DataFrame) -> DataFrame:
    """Requests per performance against its capacity.

    ``requests`` is the id-based request feed; a redelivered request counts once.
    """
    unique = requests.select("request_seq", "show_id", "seat_id").dropDuplicates(["request_seq"])
    per_show = unique.groupBy("show_id").agg(F.count(F.lit(1)).alias("requests"))
    shows = v.shows.select("show_id", "hall_id")
    asked = (
        unique.where(F.col("seat_id").isNotNull()).select("show_id", "seat_id").distinct()
        .join(v.seats.select("seat_id", "hall_id"), "seat_id")
        .join(shows, ["show_id", "hall_id"])
        .groupBy("show_id").agg(F.count(F.lit(1)).alias("seats_requested"))
    )
    return (
        shows.join(per_show, "show_id")
        .join(hall_capacity(v), "hall_id", "left")
        .join(asked, "show_id", "left")
        .select("show_id", "requests", F.coalesce("seats_requested", F.lit(0)).cast("bigint").alias("seats_requested"),
                F.coalesce("capacity", F.lit(0)).cast("bigint").alias("capacity"))
        .withColumn("demand_ratio", _ratio("requests", "capacity").cast("double"))
    )


def seat_sell_through(v: Venue) -> DataFrame:
    """How often each seat is sold across the performances of its hall.

    One row per seat whose hall has performances: seat_id, hall_id, row_id,
    seat_number, performances (shows in the seat's hall), times_sold (those
    performances with a ticket on the seat; repeats and double bookings count
    once) and sell_through = times_sold / performances.  Sales are counted from
    distinct (show, seat) pairs, never by pairing seats with performances.
    """
    per_hall = v.shows.groupBy("hall_id").agg(F.count(F.lit(1)).alias("performances"))
    sold = (sold_pairs(v)
            .join(v.shows.select("show_id", "hall_id"), "show_id")
            .join(v.seats.select("seat_id", "hall_id"), ["seat_id", "hall_id"])
            .groupBy("seat_id").agg(F.count(F.lit(1)).alias("times_sold")))
    return (v.seats.select("seat_id", "hall_id", "row_id", "seat_number")
            .join(per_hall, "hall_id")
            .join(sold, "seat_id", "left")
            .select("seat_id", "hall_id", "row_id", "seat_number", "performances",
                    F.coalesce("times_sold", F.lit(0)).cast("bigint").alias("times_sold"))
            .withColumn("sell_through", F.col("times_sold") / F.col("performances")))


def hall_layout_summary(v: Venue) -> DataFrame:
    """Rows used, capacity, highest seat number and price range of each hall."""
    seats = v.seats.select("hall_id", "row_id", "seat_number").join(
        v.seat_rows.select("row_id", "seat_price"), "row_id", "left")
    stats = seats.groupBy("hall_id").agg(
        F.countDistinct("row_id").alias("seat_rows_used"), F.count(F.lit(1)).alias("capacity"),
        F.max("seat_number").alias("max_seat_number"), F.min("seat_price").alias("min_price"),
        F.max("seat_price").alias("max_price"))
    zero = F.lit(0).cast("bigint")
    return v.halls.join(stats, "hall_id", "left").select(
        "hall_id", "hall_name", F.coalesce("seat_rows_used", zero).alias("seat_rows_used"),
        F.coalesce("capacity", zero).alias("capacity"), "max_seat_number", "min_price", "max_price")


_SALES_SQL = """
WITH cap AS (SELECT hall_id, count(*) AS capacity FROM seats GROUP BY hall_id),
sp AS (SELECT DISTINCT show_id, seat_id FROM tickets),
sold AS (SELECT sp.show_id, se.hall_id, count(*) AS sold FROM sp JOIN seats se ON sp.seat_id = se.seat_id
         GROUP BY sp.show_id, se.hall_id),
sales AS (SELECT s.show_id, s.show_name, s.show_date, s.beginning, s.hall_id, c.capacity,
                 coalesce(sold.sold, 0) AS sold
          FROM shows s JOIN cap c ON s.hall_id = c.hall_id
          LEFT JOIN sold ON sold.show_id = s.show_id AND sold.hall_id = s.hall_id)
"""

SHOW_OCCUPANCY_RATE_SQL = _SALES_SQL + """
SELECT show_id, capacity, sold, sold / capacity AS occupancy FROM sales
"""

HALL_UTILIZATION_BY_MONTH_SQL = _SALES_SQL + """
SELECT hall_id, CAST(date_trunc('month', show_date) AS DATE) AS month, count(*) AS performances,
       CAST(sum(capacity) AS BIGINT) AS seats_offered, CAST(sum(sold) AS BIGINT) AS seats_sold,
       sum(sold) / sum(capacity) AS utilization
FROM sales GROUP BY 1, 2
"""

WEEKDAY_SLOT_OCCUPANCY_SQL = _SALES_SQL + """
SELECT CAST(isodow(show_date) AS INTEGER) AS weekday, CAST(beginning // 3600 AS INTEGER) AS start_hour,
       count(*) AS performances, CAST(sum(capacity) AS BIGINT) AS seats_offered,
       CAST(sum(sold) AS BIGINT) AS seats_sold, sum(sold) / sum(capacity) AS occupancy
FROM sales GROUP BY 1, 2
"""

SOLD_OUT_PERFORMANCES_SQL = _SALES_SQL + """
SELECT show_id, show_name, show_date, hall_id, capacity FROM sales WHERE sold = capacity
"""

PRICE_TIER_OCCUPANCY_SQL = """
WITH offered AS (
  SELECT r.row_nr, count(*) AS n FROM shows s JOIN seats se ON se.hall_id = s.hall_id
  JOIN seat_rows r ON se.row_id = r.row_id GROUP BY r.row_nr),
sold AS (
  SELECT r.row_nr, count(*) AS n FROM (SELECT DISTINCT show_id, seat_id FROM tickets) t
  JOIN shows s ON t.show_id = s.show_id JOIN seats se ON t.seat_id = se.seat_id AND se.hall_id = s.hall_id
  JOIN seat_rows r ON se.row_id = r.row_id GROUP BY r.row_nr)
SELECT o.row_nr, o.n AS seats_offered, coalesce(sold.n, 0) AS seats_sold, coalesce(sold.n, 0) / o.n AS occupancy
FROM offered o LEFT JOIN sold ON o.row_nr = sold.row_nr
"""

FREE_SEATS_PER_SHOW_SQL = """
WITH up AS (SELECT s.show_id, s.show_date, s.hall_id FROM shows s
            WHERE s.show_date > DATE '{as_of_date}' AND s.hall_id IN (SELECT hall_id FROM seats)),
free AS (SELECT up.show_id, se.seat_number FROM up JOIN seats se ON se.hall_id = up.hall_id
         WHERE NOT EXISTS (SELECT 1 FROM tickets t WHERE t.show_id = up.show_id AND t.seat_id = se.seat_id))
SELECT up.show_id, up.show_date, (SELECT count(*) FROM seats se WHERE se.hall_id = up.hall_id) AS capacity,
       (SELECT count(*) FROM free f WHERE f.show_id = up.show_id) AS free_seats,
       coalesce((SELECT list_sort(list(f.seat_number)) FROM free f WHERE f.show_id = up.show_id), []) AS free_seat_numbers
FROM up
"""

FREE_SEAT_BLOCKS_SQL = """
WITH up AS (SELECT show_id, hall_id FROM shows WHERE show_date > DATE '{as_of_date}'),
free AS (SELECT up.show_id, se.row_id, se.seat_number FROM up JOIN seats se ON se.hall_id = up.hall_id
         WHERE NOT EXISTS (SELECT 1 FROM tickets t WHERE t.show_id = up.show_id AND t.seat_id = se.seat_id)),
g AS (SELECT *, seat_number - dense_rank() OVER (PARTITION BY show_id, row_id ORDER BY seat_number) AS grp FROM free)
SELECT show_id, row_id, min(seat_number) AS first_seat_number, max(seat_number) AS last_seat_number,
       CAST(max(seat_number) - min(seat_number) + 1 AS INTEGER) AS block_size
FROM g GROUP BY show_id, row_id, grp HAVING max(seat_number) - min(seat_number) + 1 >= 2
"""

SHOW_DEMAND_VS_CAPACITY_SQL = """
WITH r AS (SELECT DISTINCT request_seq, show_id, seat_id FROM ticket_requests),
cap AS (SELECT hall_id, count(*) AS capacity FROM seats GROUP BY hall_id),
per AS (SELECT show_id, count(*) AS requests FROM r GROUP BY show_id),
asked AS (SELECT x.show_id, count(*) AS n FROM (SELECT DISTINCT show_id, seat_id FROM r WHERE seat_id IS NOT NULL) x
          JOIN seats se ON x.seat_id = se.seat_id JOIN shows s ON s.show_id = x.show_id AND s.hall_id = se.hall_id
          GROUP BY x.show_id)
SELECT s.show_id, per.requests, coalesce(asked.n, 0) AS seats_requested, coalesce(cap.capacity, 0) AS capacity,
       CASE WHEN coalesce(cap.capacity, 0) > 0 THEN per.requests / cap.capacity END AS demand_ratio
FROM shows s JOIN per ON s.show_id = per.show_id LEFT JOIN cap ON cap.hall_id = s.hall_id
LEFT JOIN asked ON asked.show_id = s.show_id
"""

HALL_LAYOUT_SUMMARY_SQL = """
WITH st AS (SELECT se.hall_id, count(DISTINCT se.row_id) AS rows_used, count(*) AS capacity,
                   max(se.seat_number) AS max_seat_number, min(r.seat_price) AS min_price, max(r.seat_price) AS max_price
            FROM seats se LEFT JOIN seat_rows r ON se.row_id = r.row_id GROUP BY se.hall_id)
SELECT h.hall_id, h.hall_name, coalesce(st.rows_used, 0) AS seat_rows_used, coalesce(st.capacity, 0) AS capacity,
       st.max_seat_number, st.min_price, st.max_price
FROM halls h LEFT JOIN st ON h.hall_id = st.hall_id
"""

SEAT_SELL_THROUGH_SQL = """
WITH per_hall AS (SELECT hall_id, count(*) AS performances FROM shows GROUP BY hall_id),
sold AS (SELECT se.seat_id, count(*) AS n FROM (SELECT DISTINCT show_id, seat_id FROM tickets) t
         JOIN shows s ON t.show_id = s.show_id JOIN seats se ON t.seat_id = se.seat_id AND se.hall_id = s.hall_id
         GROUP BY se.seat_id)
SELECT se.seat_id, se.hall_id, se.row_id, se.seat_number, p.performances, coalesce(sold.n, 0) AS times_sold,
       coalesce(sold.n, 0) / p.performances AS sell_through
FROM seats se JOIN per_hall p ON se.hall_id = p.hall_id LEFT JOIN sold ON sold.seat_id = se.seat_id
"""
