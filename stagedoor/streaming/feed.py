"""Streaming views of the request feed: clean copy, hourly and sliding counts, sessions.

Every stream first removes redeliveries: micro-batch ``N`` keeps the rows whose
``request_seq`` no batch before ``N`` kept, and writes them into partition
``batch_id=N``.  It then recomputes only what these rows can change (the hours, windows
or clients that they belong to) from the stored requests and writes that into
partition ``batch_id=N`` of the result.  The newest batch that wrote an hour, window or
client holds all of its rows (``newest``); older ones are superseded.  Late rows therefore
count wherever they belong however late they arrive, and a replayed micro-batch
rewrites the same partitions with the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stagedoor.functions.time import slot_number, slot_start
from stagedoor.operators.sessions import sessions_of
from stagedoor.sources.store import read_or_none, write_table

TIME_COLUMNS = ("requested_at", "window_start", "window_end", "session_start", "session_end")
FEED_COLUMNS = ["request_seq", "client_id", "show_id", "seat_id", "requested_at"]


def keep_new_requests(batch: DataFrame, batch_id: int, target: str) -> DataFrame | None:
    """Write the batch's first-seen requests to ``target``; return them, or None for an empty batch."""
    spark = batch.sparkSession
    lowest = batch.agg(F.min("request_seq")).first()[0]
    if lowest is None:
        return None
    rows = batch.select(*FEED_COLUMNS).dropDuplicates(["request_seq"])
    earlier = read_or_none(spark, target)
    if earlier is not None:
        seen = earlier.where((F.col("batch_id") < batch_id) & (F.col("request_seq") >= lowest)).select("request_seq")
        rows = rows.join(seen, "request_seq", "left_anti")
    _write_batch(rows, batch_id, target)
    return spark.read.parquet(target).where(F.col("batch_id") == batch_id)


def _write_batch(rows: DataFrame, batch_id: int, target: str) -> None:
    """Write ``rows``, which Spark has just shuffled into parts of a fair size, as the micro-batch's partition."""
    write_table(rows, os.path.join(target, f"batch_id={batch_id}"), mode="overwrite")


def newest(result: DataFrame, key: str) -> DataFrame:
    """The rows that the last micro-batch to write each ``key`` wrote for it."""
    first, final = result.agg(F.min("batch_id"), F.max("batch_id")).first()
    if first == final:
        return result
    last = result.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    return result.join(last, [key, "batch_id"], "left_semi")


def _start(source: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class DedupFeed:
    """Clean copy of the feed, one row per request_seq."""

    def __init__(self, out: str):
        self.target = os.path.join(out, "requests")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        keep_new_requests(batch, batch_id, self.target)


def _slots(rows: DataFrame, seconds: int) -> DataFrame:
    """Numbers of the time slots that ``rows`` fall in; rows without a time have none."""
    return rows.where("requested_at IS NOT NULL").select(slot_number("requested_at", seconds).alias("slot")).distinct()


def _moved(slots: DataFrame, steps: range) -> DataFrame:
    """Slots that lie ``steps`` slots after one of the given."""
    return slots.select(F.explode(F.array(*[F.col("slot") + k for k in steps])).alias("slot")).distinct()


def requests_in(feed: str, slots: DataFrame, seconds: int) -> DataFrame:
    """Stored requests of the given slots; files of other times are skipped by their statistics."""
    span = slots.agg(slot_start(F.min("slot"), seconds), slot_start(F.max("slot") + 1, seconds)).first()
    low, high = (F.lit(None if t is None else str(t)).cast("timestamp_ntz") for t in span)
    near = slots.sparkSession.read.parquet(feed).where((F.col("requested_at") >= low) & (F.col("requested_at") < high))
    return in_slots(near.withColumn("slot", slot_number("requested_at", seconds)), slots)


def in_slots(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """``rows`` of the given slots.

    However many requests there are, a year has no more than 35,040 quarter hours, so the
    slots are broadcast and the rows stay where they are.
    """
    return rows.join(F.broadcast(slots), "slot", "left_semi")


class HourlyCounts:
    """Requests and distinct clients per hour of request time; recounts the hours a batch has requests of."""

    def __init__(self, out: str):
        self.feed = os.path.join(out, "requests")
        self.result = os.path.join(out, "hourly")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = keep_new_requests(batch, batch_id, self.feed)
        if fresh is not None:
            _write_batch(hourly_counts(requests_in(self.feed, _slots(fresh, 3600), 3600)), batch_id, self.result)


def hourly_counts(rows: DataFrame) -> DataFrame:
    """window_start, window_end, requests, clients per whole hour of requested_at; ``rows`` holds each request once."""
    return (rows.groupBy(slot_number("requested_at", 3600).alias("_hour"))
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("client_id").alias("clients"))
            .select(slot_start("_hour", 3600).alias("window_start"), slot_start(F.col("_hour") + 1, 3600).alias("window_end"), "requests", "clients"))


WINDOW_SECONDS = 3600
SLIDE_SECONDS = 900


def sliding_demand(rows: DataFrame) -> DataFrame:
    """show_id, slot, requests over one-hour windows starting every 15 minutes; ``slot`` numbers the window's first quarter hour.

    ``rows`` holds each request once.  Requests are first counted per performance and
    quarter hour.  These counts, few for any one performance, are sorted by performance and
    time.  Each window is then summed up at its first quarter hour that has requests, so that
    a task holds the counts of one performance and never all of its windows.
    """
    slots = rows.groupBy("show_id", slot_number("requested_at", SLIDE_SECONDS).alias("_slot")).agg(F.count(F.lit(1)).alias("_n"))
    in_order = Window.partitionBy("show_id").orderBy("_slot")
    steps = WINDOW_SECONDS // SLIDE_SECONDS
    sums = F.array(*[F.sum("_n").over(in_order.rangeBetween(0, k)) for k in range(steps)])
    return (slots.select("show_id", "_slot", F.lag("_slot").over(in_order).alias("_previous"), sums.alias("_sums"))
            .select("show_id", "_slot", "_previous", F.posexplode("_sums").alias("_k", "requests"))
            .withColumn("slot", F.col("_slot") + F.col("_k") - (steps - 1))
            .where("_previous IS NULL OR slot > _previous").select("show_id", "slot", "requests"))


class SlidingDemand:
    """Requests per performance over sliding windows; recounts the windows a batch has requests of."""

    def __init__(self, out: str):
        self.feed = os.path.join(out, "requests")
        self.result = os.path.join(out, "sliding")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = keep_new_requests(batch, batch_id, self.feed)
        if fresh is None:
            return
        slots = WINDOW_SECONDS // SLIDE_SECONDS
        windows = _moved(_slots(fresh, SLIDE_SECONDS), range(1 - slots, 1))
        counted = sliding_demand(requests_in(self.feed, _moved(windows, range(slots)), SLIDE_SECONDS))
        # The outer slots also count towards windows that lack some of their requests here.
        whole = in_slots(counted, windows)
        _write_batch(whole.select("show_id", slot_start("slot", SLIDE_SECONDS).alias("window_start"), "requests"), batch_id, self.result)


class ClientSessions:
    """Sessions per client, recomputed for the clients a batch has requests of."""

    def __init__(self, out: str, gap_seconds: int = 1800):
        self.feed = os.path.join(out, "requests")
        self.result = os.path.join(out, "sessions")
        self.gap = gap_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = keep_new_requests(batch.where("client_id IS NOT NULL"), batch_id, self.feed)
        if fresh is None:
            return
        others = batch.sparkSession.read.parquet(self.feed).where(F.col("batch_id") != batch_id)
        theirs = fresh.unionByName(others.join(fresh.select("client_id").distinct(), "client_id", "left_semi"))
        _write_batch(sessions_of(theirs, self.gap), batch_id, self.result)


def run_feed_stream(spark: SparkSession, source: DataFrame, handler, out: str, available_now: bool = True) -> None:
    query = _start(source, handler, os.path.join(out, "_checkpoint"), available_now)
    query.awaitTermination()


def read_result(spark: SparkSession, location: str, columns: list[str], key: str | None = None) -> DataFrame:
    """A stream's result; ``key`` is what a micro-batch rewrites as a whole, if it rewrites anything.

    Before the first request it is empty.
    """
    df = read_or_none(spark, location)
    if df is None:
        kinds = {name: "timestamp_ntz" if name in TIME_COLUMNS else "bigint" for name in columns}
        return spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in kinds.items()))
    return (newest(df, key) if key else df).select(*columns)


# DuckDB statements stating the final results over the whole feed.
STREAM_DEDUP_REQUESTS_SQL = """
SELECT DISTINCT request_seq, client_id, show_id, seat_id, requested_at FROM ticket_requests
"""

STREAM_REQUESTS_HOURLY_SQL = """
WITH r AS (SELECT DISTINCT * FROM ticket_requests)
SELECT date_trunc('hour', requested_at) AS window_start, date_trunc('hour', requested_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS requests, count(DISTINCT client_id) AS clients
FROM r GROUP BY 1, 2
"""

STREAM_SHOW_DEMAND_SLIDING_SQL = """
WITH r AS (SELECT DISTINCT request_seq, show_id, requested_at FROM ticket_requests),
w AS (SELECT show_id, request_seq,
             to_timestamp(floor(epoch_us(requested_at) / 1e6 / 900) * 900 - k * 900)::TIMESTAMP AS window_start
      FROM r, (SELECT unnest([0, 1, 2, 3]) AS k))
SELECT show_id, window_start, count(*) AS requests FROM w GROUP BY show_id, window_start
"""
