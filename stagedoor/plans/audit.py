"""Checks of the audit log: against its own rules, and against the tickets sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagedoor.model import Venue
from stagedoor.operators.booking import LOG_ATTEMPT, LOG_FAILURE, LOG_SUCCESS
from stagedoor.operators.ids import assign_ids

#: Neighbouring log rows that are compared in one task.
SLICE_ROWS = 100_000


def audit_log_integrity(logs: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``log_id`` and ``problem`` of every log row that breaks a rule of a log written by one writer.

    Rows are numbered by ``log_id`` and compared with their neighbours in slices; the row at a
    slice's edge is also sent to the slice beside it.
    """
    place = lambda step: F.floor((F.col("place") + step) / slice_rows)
    numbered = assign_ids(logs.dropDuplicates(["log_id"]), ["log_id"], 0, "place")
    dealt = numbered.withColumn("slice", F.explode(F.array_distinct(F.array(place(0), place(-1), place(1)))))
    along = Window.partitionBy("slice").orderBy("place")
    beside = dealt.select("log_id", "action", "action_time", (F.col("slice") == place(0)).alias("own"), F.lag("action").over(along).alias("before"),
                          F.lead("action").over(along).alias("after"), F.lag("action_time").over(along).alias("time_before"))
    outcome = lambda column: F.coalesce(F.col(column).isin(LOG_SUCCESS, LOG_FAILURE), F.lit(False))
    attempt = lambda column: F.coalesce(F.col(column) == LOG_ATTEMPT, F.lit(False))
    rules = {
        "null_action": F.col("action").isNull(),
        "null_time": F.col("action_time").isNull(),
        "unknown_action": F.col("action").isNotNull() & ~outcome("action") & ~attempt("action"),
        "no_attempt": outcome("action") & ~attempt("before"),
        "no_outcome": attempt("action") & ~outcome("after"),
        "time_goes_back": F.col("action_time") < F.col("time_before"),
    }
    broken = F.array_compact(F.array(*(F.when(rule, F.lit(name)) for name, rule in rules.items())))
    return beside.where("own").select("log_id", F.explode(broken).alias("problem"))


def audit_trail_gaps(v: Venue, sales: DataFrame, logs: DataFrame) -> DataFrame:
    """Seconds in which the log doesn't hold an attempt and a success per ticket sold, and an attempt per refusal.

    Tickets without a time of sale and log rows without a time are compared as one more group.
    """
    one = F.lit(1)
    sold = v.ticket_rows().join(sales, "ticket_id", "left").select(F.col("sold_at").alias("action_time"), "ticket_id", F.lit(None).cast("string").alias("action"))
    written = logs.dropDuplicates(["log_id"]).select("action_time", F.lit(None).cast("bigint").alias("ticket_id"), "action")
    count = lambda message: F.count(F.when(F.col("action") == message, one))
    seconds = sold.unionByName(written).groupBy("action_time").agg(
        F.count("ticket_id").alias("tickets"), F.min("ticket_id").alias("first_ticket_id"), F.max("ticket_id").alias("last_ticket_id"),
        count(LOG_ATTEMPT).alias("attempts"), count(LOG_SUCCESS).alias("successes"), count(LOG_FAILURE).alias("failures"))
    return seconds.where("successes != tickets or attempts != tickets + failures")


AUDIT_LOG_INTEGRITY_SQL = """
WITH l AS (SELECT DISTINCT * FROM logs),
n AS (SELECT *, lag(action) OVER w AS before, lead(action) OVER w AS after, lag(action_time) OVER w AS time_before FROM l WINDOW w AS (ORDER BY log_id)),
m AS (SELECT *, coalesce(action = 'Attempt to add new ticket.', false) AS attempt, coalesce(before = 'Attempt to add new ticket.', false) AS attempt_before,
        coalesce(action IN ('New ticket added.', 'Ticket addition failed due to seat occupancy error.'), false) AS outcome,
        coalesce(after IN ('New ticket added.', 'Ticket addition failed due to seat occupancy error.'), false) AS outcome_after FROM n)
SELECT log_id, 'null_action' AS problem FROM m WHERE action IS NULL
UNION ALL SELECT log_id, 'null_time' FROM m WHERE action_time IS NULL
UNION ALL SELECT log_id, 'unknown_action' FROM m WHERE action IS NOT NULL AND NOT attempt AND NOT outcome
UNION ALL SELECT log_id, 'no_attempt' FROM m WHERE outcome AND NOT attempt_before
UNION ALL SELECT log_id, 'no_outcome' FROM m WHERE attempt AND NOT outcome_after
UNION ALL SELECT log_id, 'time_goes_back' FROM m WHERE action_time < time_before
"""

AUDIT_TRAIL_GAPS_SQL = """
WITH t AS (SELECT sold_at AS at, count(*) AS tickets, min(ticket_id) AS low, max(ticket_id) AS high
           FROM (SELECT DISTINCT ticket_id FROM tickets) LEFT JOIN ticket_sales USING (ticket_id) GROUP BY sold_at),
l AS (SELECT action_time AS at, count(*) FILTER (action = 'Attempt to add new ticket.') AS attempts,
        count(*) FILTER (action = 'New ticket added.') AS successes,
        count(*) FILTER (action = 'Ticket addition failed due to seat occupancy error.') AS failures
      FROM (SELECT DISTINCT * FROM logs) GROUP BY action_time),
b AS (SELECT coalesce(t.at, l.at) AS action_time, coalesce(tickets, 0) AS tickets, low AS first_ticket_id, high AS last_ticket_id,
        coalesce(attempts, 0) AS attempts, coalesce(successes, 0) AS successes, coalesce(failures, 0) AS failures
      FROM t FULL JOIN l ON t.at IS NOT DISTINCT FROM l.at)
SELECT * FROM b WHERE successes <> tickets OR attempts <> tickets + failures
"""
