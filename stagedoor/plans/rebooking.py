"""Moving the ticket holders of a closed hall to other performances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.functions.time import upcoming
from stagedoor.model import Venue
from stagedoor.operators.as_of import join_as_of
from stagedoor.operators.booking import PAIR
from stagedoor.operators.ids import number_within
from stagedoor.plans.common import titled_shows


def prices_paid(v: Venue, tickets: DataFrame, sales: DataFrame, prices: DataFrame) -> DataFrame:
    """``tickets`` (with ``ticket_id`` and ``seat_id``) and the ``price`` at which each was sold.

    That is the price of the seat's row at the time of sale, or today's where no such price or time is
    recorded; null if the seat or its row no longer exists.
    """
    rows = v.seats.join(v.seat_rows.select("row_id", F.col("seat_price").alias("_price_now")), "row_id").select("seat_id", "row_id", "_price_now")
    sold = tickets.join(rows, "seat_id", "left").join(sales.select("ticket_id", "sold_at"), "ticket_id", "left")
    priced = join_as_of(sold, prices, "row_id", "sold_at", "valid_from", "price_id", "seat_price")
    return priced.select(*tickets.columns, F.coalesce("seat_price", "_price_now").alias("price"))


def rebook_closed_hall(v: Venue, sales: DataFrame, prices: DataFrame, hall_id: int, as_of) -> tuple[DataFrame, DataFrame]:
    """What becomes of each ticket for an upcoming performance in ``hall_id``, and the tickets afterwards.

    The earliest tickets of a title move to the free seats of its upcoming performances in other
    halls, the next performance first; when those have run out, the price paid is refunded.  Titles are
    compared ignoring case and accents.  Tickets and seats of a title are numbered across tasks and
    matched by number, so a popular title fills no single task.
    """
    coming = titled_shows(v).where(upcoming("show_date", as_of)).select("show_id", "title_id", "show_date", "hall_id")
    closed, open_ = coming.where(F.col("hall_id") == hall_id), coming.where(F.col("hall_id") != hall_id)
    affected = v.without_copies(v.tickets.join(closed.select("show_id", "title_id"), "show_id").select("ticket_id", "client_id", "show_id", "seat_id", "title_id"))
    queue = number_within(affected, "title_id", "ticket_id", "_turn")
    free = (open_.join(queue.select("title_id").distinct(), "title_id", "left_semi").join(v.seats.select("seat_id", "hall_id"), "hall_id")
            .join(v.tickets.select(*PAIR), PAIR, "left_anti")
            .select("title_id", F.struct("show_date", "show_id", "seat_id").alias("free_seat")))
    places = number_within(free, "title_id", "free_seat", "_turn").select(
        "title_id", "_turn", F.col("free_seat.show_id").alias("new_show_id"), F.col("free_seat.seat_id").alias("new_seat_id"))
    settled = queue.join(places, ["title_id", "_turn"], "left").drop("title_id", "_turn").checkpoint()

    refunds = prices_paid(v, settled.where("new_show_id IS NULL"), sales, prices).withColumn("outcome", F.lit("refunded"))
    moves = settled.where("new_show_id IS NOT NULL").withColumns({"price": F.lit(None).cast("decimal(5,2)"), "outcome": F.lit("moved")})
    report = moves.unionByName(refunds).select("ticket_id", "client_id", "show_id", "outcome", "new_show_id", "new_seat_id", F.col("price").alias("refund"))

    fate = settled.select("ticket_id", F.lit(True).alias("_affected"), "new_show_id", "new_seat_id")
    after = (v.tickets.join(fate, "ticket_id", "left").where("_affected IS NULL OR new_show_id IS NOT NULL")
             .withColumns({"show_id": F.coalesce("new_show_id", "show_id"), "seat_id": F.coalesce("new_seat_id", "seat_id")}))
    return report, after.select(v.tickets.columns)


REBOOKED_COUNTS_SQL = """
WITH c AS (SELECT *, lower(strip_accents(show_name)) AS title FROM shows WHERE show_date > DATE '{as_of_date}'),
a AS (SELECT DISTINCT ticket_id, client_id, show_id, seat_id, title FROM tickets JOIN c USING (show_id) WHERE hall_id = 13),
f AS (SELECT title, count(*) AS free FROM c JOIN seats USING (hall_id)
      WHERE hall_id <> 13 AND (show_id, seat_id) NOT IN (SELECT show_id, seat_id FROM tickets) GROUP BY title),
o AS (SELECT a.*, row_number() OVER (PARTITION BY title ORDER BY ticket_id) <= coalesce(free, 0) AS moved FROM a LEFT JOIN f USING (title))
SELECT ticket_id, client_id, show_id, CASE WHEN moved THEN 'moved' ELSE 'refunded' END AS outcome,
  CASE WHEN NOT moved THEN (
    SELECT coalesce((SELECT p.seat_price FROM row_prices p JOIN ticket_sales q ON q.ticket_id = o.ticket_id AND p.valid_from <= q.sold_at
                     WHERE p.row_id = s.row_id ORDER BY p.valid_from DESC, p.price_id DESC LIMIT 1), r.seat_price)
    FROM seats s JOIN seat_rows r USING (row_id) WHERE s.seat_id = o.seat_id) END AS refund
FROM o
"""
