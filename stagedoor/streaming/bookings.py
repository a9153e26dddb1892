"""Booking from a stream of id-based requests.

Each micro-batch is judged with the same guard as a batch booking, against the
stored tickets plus every ticket sold by earlier micro-batches, so a seat sold
in one micro-batch stays sold.  The ticket table itself is the guard's state:
no in-memory state store grows with the number of seats sold.

Replays and restarts are safe because micro-batch ``N`` only reads what batches
before ``N`` wrote, and writes its outcomes, tickets, audit rows and last ids
into partitions ``batch_id=N`` that a replay of ``N`` overwrites as a whole.
Partitions of finished micro-batches are merged now and then (see
:mod:`stagedoor.streaming.pieces`); a replay of a merged one does nothing.  The
output folder and the stream's checkpoint therefore belong together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stagedoor.model import SCHEMAS, Venue
from stagedoor.operators.booking import BOOK_TICKETS_BY_ID_SQL, audit_log, guard_seats, id_lookup_failures, issue_ids
from stagedoor.operators.ids import max_id
from stagedoor.sources.store import read_or_none, replace_partitions
from stagedoor.streaming.pieces import StoredPieces

#: Micro-batches whose pieces are merged at a time.
MERGE_EVERY = 50

REQUEST_COLUMNS = ["request_seq", "client_id", "show_id", "seat_id"]


class StreamBooker:
    """The ``foreachBatch`` function of the booking stream."""

    def __init__(self, venue: Venue, out: str, as_of=None, merge_every: int = MERGE_EVERY):
        self.venue = venue
        self.out = out
        self.as_of = as_of
        self.merge_every = merge_every
        self.base_last_ticket = max_id(venue.tickets, "ticket_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        requests = batch.select(*REQUEST_COLUMNS).dropDuplicates(["request_seq"])
        lowest = requests.agg(F.min("request_seq")).first()[0]
        if lowest is None:
            return
        stored = StoredPieces(spark, self.out)
        if batch_id <= stored.merged_through:
            return
        if batch_id - 1 - stored.merged_through >= self.merge_every:
            stored = stored.merge(batch_id, self.merge_every)
        # Requests judged before are redeliveries; only values >= the batch's
        # lowest can match, which lets Parquet statistics skip old files.
        seen = stored.read("outcomes", batch_id).where(F.col("request_seq") >= lowest)
        requests = requests.join(seen.select("request_seq"), "request_seq", "left_anti")
        sold = self.venue.tickets.select("show_id", "seat_id").unionByName(stored.read("tickets", batch_id).select("show_id", "seat_id"))
        last_ticket, last_log = stored.last_ids(batch_id)
        last_ticket = max(last_ticket, self.base_last_ticket)

        judged = guard_seats(id_lookup_failures(requests, self.venue), sold)
        outcomes = issue_ids(judged, last_ticket, "ticket_id").select(
            *REQUEST_COLUMNS,
            F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"),
            "reason", "ticket_id", F.lit(batch_id).alias("batch_id"))
        replace_partitions(outcomes, os.path.join(self.out, "outcomes"), ["batch_id"])

        outcomes = read_or_none(spark, os.path.join(self.out, "outcomes", f"batch_id={batch_id}"))
        if outcomes is None:  # nothing but redeliveries
            return
        outcomes = outcomes.withColumn("batch_id", F.lit(batch_id))
        accepted = outcomes.where(F.col("status") == "accepted")
        replace_partitions(accepted.select("ticket_id", "seat_id", "show_id", "client_id", "batch_id"),
                           os.path.join(self.out, "tickets"), ["batch_id"])
        logs = audit_log(outcomes, self.as_of, include_rejected=False, last_log_id=last_log)
        replace_partitions(logs.withColumn("batch_id", F.lit(batch_id)), os.path.join(self.out, "logs"), ["batch_id"])
        counts = accepted.agg(F.max("ticket_id"), F.count(F.lit(1))).first()
        marks = spark.createDataFrame(
            [(max(last_ticket, counts[0] or 0), last_log + 2 * counts[1], batch_id)],
            "last_ticket_id bigint, last_log_id bigint, batch_id bigint")
        replace_partitions(marks, os.path.join(self.out, "last_ids"), ["batch_id"])


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Id-based requests read as a stream from Parquet files, in file order."""
    reader = spark.readStream.schema(SCHEMAS["ticket_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_booking_stream(requests: DataFrame, venue: Venue, out: str, checkpoint: str | None = None,
                         as_of=None, available_now: bool = True, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Start booking ``requests`` (a streaming DataFrame) into ``out``."""
    writer = (requests.writeStream.foreachBatch(StreamBooker(venue, out, as_of, merge_every))
              .option("checkpointLocation", checkpoint or os.path.join(out, "_checkpoint")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def booking_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """Outcomes written so far: request_seq, status, reason, ticket_id."""
    stored = StoredPieces(spark, out)
    return stored.read("outcomes", stored.finished() + 1).select("request_seq", "status", "reason", "ticket_id")


def merged_tickets(spark: SparkSession, out: str, fan_in: int = MERGE_EVERY) -> DataFrame:
    """Merge all that finished micro-batches stored; return the tickets sold with the requests they answer.

    Don't call this while a stream is booking into ``out``, which merges on its own.
    """
    stored = StoredPieces(spark, out)
    last = stored.finished()
    if last > stored.merged_through:
        stored = stored.merge(last + 1, fan_in)
    return stored.read("outcomes", last + 1).where("status = 'accepted'").select("ticket_id", "request_seq", "client_id", "show_id", "seat_id")


MERGED_TICKETS_SQL = f"""
SELECT o.ticket_id, o.request_seq, r.client_id, r.show_id, r.seat_id
FROM ({BOOK_TICKETS_BY_ID_SQL}) o JOIN (SELECT DISTINCT request_seq, client_id, show_id, seat_id FROM ticket_requests) r USING (request_seq)
WHERE o.status = 'accepted'
"""
