"""Sessions: bursts of a client's requests separated by a minimum silence.

A client's requests sorted by time form one session until the gap to the
previous request reaches ``gap_seconds``.  To keep one very active client (say,
the box office during a sale opening) from landing on a single task, sessions
are first cut within each (client, hour), where the rows are ordered.  Then one
row per client and hour tells how many sessions began before it, and whether its
first one goes on from an earlier hour, which numbers the sessions of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagedoor.functions.time import from_wall_micros, slot_number, wall_micros

#: Length of the slices in which sessions are first cut.
SLICE_SECONDS = 3600


def sessionize(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of ``requests`` (request_seq, client_id, show_id, requested_at).

    Rows with a null client are left out; a request_seq counts once.  Returns
    client_id, session_start, session_end, requests, shows.
    """
    return sessions_of(requests.where(F.col("client_id").isNotNull()).dropDuplicates(["request_seq"]), gap_seconds)


def sessions_of(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """:func:`sessionize` for rows that hold each request once and all have a client."""
    gap = gap_seconds * 1_000_000
    rows = requests.select("client_id", "show_id", slot_number("requested_at", SLICE_SECONDS).alias("_slice"), wall_micros("requested_at").alias("_t"))
    by_slice = Window.partitionBy("client_id", "_slice").orderBy("_t")
    opens = F.coalesce((F.col("_t") - F.lag("_t").over(by_slice)) >= gap, F.lit(True))
    local = rows.withColumn("_local", F.sum(opens.cast("int")).over(by_slice))
    slices = local.groupBy("client_id", "_slice").agg(F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.max("_local").alias("_n"))
    by_client = Window.partitionBy("client_id").orderBy("_slice")
    goes_on = F.coalesce((F.col("_start") - F.lag("_end").over(by_client)) < gap, F.lit(False))
    begun = slices.withColumn("_new", F.col("_n") - goes_on.cast("int"))
    begun = begun.select("client_id", "_slice", (F.sum("_new").over(by_client) - F.col("_n")).alias("_before"))
    return (
        local.join(begun, ["client_id", "_slice"])
        .groupBy("client_id", (F.col("_before") + F.col("_local")).alias("_session"))
        .agg(F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.count(F.lit(1)).alias("requests"), F.countDistinct("show_id").alias("shows"))
        .select("client_id", from_wall_micros(F.col("_start")).alias("session_start"), from_wall_micros(F.col("_end")).alias("session_end"), "requests", "shows")
    )


STREAM_CLIENT_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT request_seq, client_id, show_id, requested_at FROM ticket_requests
           WHERE client_id IS NOT NULL),
f AS (SELECT *, CASE WHEN epoch_us(requested_at) - epoch_us(lag(requested_at) OVER w) < 1800000000
                     THEN 0 ELSE 1 END AS opens
      FROM r WINDOW w AS (PARTITION BY client_id ORDER BY requested_at, request_seq)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY client_id ORDER BY requested_at, request_seq) AS sid FROM f)
SELECT client_id, min(requested_at) AS session_start, max(requested_at) AS session_end,
       count(*) AS requests, count(DISTINCT show_id) AS shows
FROM s GROUP BY client_id, sid
"""
