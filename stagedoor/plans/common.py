"""Building blocks shared by the reports.

Large inputs (tickets, requests) are reduced by integer keys before they meet
the text columns of the dimensions: a report over titles first sums tickets per
``show_id`` (map-side partial aggregation absorbs hot performances), then joins
the much smaller per-show result to ``shows`` and groups by the folded title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagedoor.functions.text import CI_AI, folded
from stagedoor.model import Venue


def priced_seats(v: Venue) -> DataFrame:
    """Seats whose row exists, with the row's number and price.

    seat_id, seat_number, row_id, seat_hall_id, row_nr, seat_price.
    """
    return (
        v.seats.select("seat_id", "seat_number", "row_id", F.col("hall_id").alias("seat_hall_id"))
        .join(v.seat_rows.select("row_id", "row_nr", "seat_price"), "row_id")
    )


def hall_capacity(v: Venue) -> DataFrame:
    """hall_id, capacity: halls that have seats, with their seat count."""
    return v.seats.groupBy("hall_id").agg(F.count(F.lit(1)).alias("capacity"))


def show_earnings(v: Venue) -> DataFrame:
    """Per performance, its earning tickets and their income.

    A ticket earns its seat row's price when its show exists, its seat exists
    and lies in the show's hall, and the seat's row exists.  Repeated ticket
    rows count once; double bookings count each.  Tickets are summed per
    (show_id, seat hall) before meeting ``shows``, so the join sees one row per
    performance rather than one per ticket.

    show_id, show_name, show_date, hall_id, tickets, revenue (decimal(15,2)).
    """
    per_show = (
        v.ticket_rows("show_id", "seat_id")
        .join(priced_seats(v).select("seat_id", "seat_hall_id", "seat_price"), "seat_id")
        .groupBy("show_id", "seat_hall_id")
        .agg(F.count(F.lit(1)).alias("tickets"), F.sum("seat_price").alias("revenue"))
    )
    return (
        v.shows.select("show_id", "show_name", "show_date", "hall_id")
        .join(per_show, "show_id")
        .where(F.col("hall_id") == F.col("seat_hall_id"))
        .drop("seat_hall_id")
    )


def titled_shows(v: Venue) -> DataFrame:
    """Performances with ``title_id`` and ``spelling``, integers that stand for their titles.

    Titles equal ignoring case and accents share a ``title_id``; ``spelling``
    numbers the ways a title is written, smallest first.  Tickets and requests
    are grouped by these numbers, so that only performances are compared as text.
    """
    title = Window.partitionBy(folded("show_name"))
    return v.shows.select("*", F.min("show_id").over(title).alias("title_id"),
                          F.dense_rank().over(title.orderBy("show_name")).alias("spelling"))


def label_groups(df: DataFrame, text_cols: list[str], other_keys: list[str], aggs: list[Column],
                 collation: str = CI_AI) -> DataFrame:
    """Group by ``text_cols`` under ``collation`` plus ``other_keys``.

    The default ignores case and accents; ``UTF8_BINARY`` tells every spelling
    apart and is faster.  Each text column is replaced by the smallest spelling
    of its group.
    """
    keys = [folded(c, collation).alias(f"_k_{c}") for c in text_cols] + [F.col(k) for k in other_keys]
    labels = [F.min(c).alias(c) for c in text_cols]
    grouped = df.groupBy(*keys).agg(*labels, *aggs)
    return grouped.drop(*[f"_k_{c}" for c in text_cols])


def sold_pairs(v: Venue) -> DataFrame:
    """Distinct (show_id, seat_id) pairs held by some ticket row."""
    return v.tickets.select("show_id", "seat_id").distinct()


def show_sales(v: Venue) -> DataFrame:
    """Per performance whose hall has seats: capacity and seats sold.

    Sold counts the distinct seats of the show's own hall among its tickets;
    repeats and double bookings count once, seats of other halls not at all.

    show_id, show_name, show_date, beginning, hall_id, capacity, sold.
    """
    hall_seats = v.seats.select("seat_id", F.col("hall_id").alias("seat_hall_id"))
    sold = (
        sold_pairs(v)
        .join(hall_seats, "seat_id")
        .groupBy("show_id", "seat_hall_id")
        .agg(F.count(F.lit(1)).alias("sold"))
    )
    shows = v.shows.select("show_id", "show_name", "show_date", "beginning", "hall_id")
    return (
        shows.join(hall_capacity(v), "hall_id")
        .join(sold, (shows.show_id == sold.show_id) & (shows.hall_id == sold.seat_hall_id), "left")
        .select(shows.show_id, "show_name", "show_date", "beginning", shows.hall_id, "capacity",
                F.coalesce(sold.sold, F.lit(0)).alias("sold"))
    )
