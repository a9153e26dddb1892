"""Second chances for requests whose seat was taken."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.model import Venue
from stagedoor.operators.booking import BOOK_TICKETS_BY_ID_SQL, PAIR
from stagedoor.operators.ids import number_within


def waitlist_offers(v: Venue, outcomes: DataFrame) -> DataFrame:
    """Offers a free seat of the same performance to requests refused as ``seat_occupied``, first come, first served.

    ``outcomes`` are judged requests, as :func:`~stagedoor.operators.booking.book_by_id` returns them.  The
    n-th waiting request of a performance gets its n-th free seat by ``seat_id``; when seats have run out, ``offered_seat_id`` is null.
    """
    waiting = outcomes.where("reason = 'seat_occupied'").select("request_seq", "client_id", "show_id")
    wanted = v.shows.join(waiting.select("show_id").distinct(), "show_id", "left_semi").select("show_id", "hall_id")
    taken = v.tickets.select(*PAIR).unionByName(outcomes.where("status = 'accepted'").select(*PAIR))
    free = wanted.join(v.seats.select("seat_id", "hall_id"), "hall_id").join(taken, PAIR, "left_anti")
    # No performance has more free seats than its hall has seats.
    offers = free.groupBy("show_id").agg(F.sort_array(F.collect_list(F.struct("seat_id"))).alias("free_seats"))
    queue = number_within(waiting, "show_id", "request_seq", "wait_rank", offers)
    offered = F.get("free_seats", F.col("wait_rank") - 1)["seat_id"]
    return queue.select("request_seq", "client_id", "show_id", "wait_rank", offered.alias("offered_seat_id"))


WAITLIST_OFFERS_SQL = f"""
WITH o AS ({BOOK_TICKETS_BY_ID_SQL}), r AS (SELECT DISTINCT request_seq, client_id, show_id, seat_id FROM ticket_requests),
w AS (SELECT request_seq, client_id, show_id, row_number() OVER (PARTITION BY show_id ORDER BY request_seq) AS wait_rank
      FROM o JOIN r USING (request_seq) WHERE reason = 'seat_occupied'),
taken AS (SELECT show_id, seat_id FROM tickets UNION SELECT show_id, seat_id FROM o JOIN r USING (request_seq) WHERE status = 'accepted'),
f AS (SELECT show_id, seat_id, row_number() OVER (PARTITION BY show_id ORDER BY seat_id) AS wait_rank
      FROM shows JOIN seats USING (hall_id) WHERE (show_id, seat_id) NOT IN (SELECT show_id, seat_id FROM taken))
SELECT request_seq, client_id, show_id, wait_rank, f.seat_id AS offered_seat_id FROM w LEFT JOIN f USING (show_id, wait_rank)
"""
