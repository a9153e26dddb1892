"""Request-feed analytics: guard outcomes, lead times, lateness, contention, cohorts.

The feed may redeliver a request (same ``request_seq``, identical values); every
report counts a request once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagedoor.functions.time import micros_between, month_start
from stagedoor.model import Venue
from stagedoor.operators.booking import guard_seats, id_lookup_failures
from stagedoor.operators.ids import range_blocks
from stagedoor.plans.common import label_groups

REASONS = ("client_not_found", "show_not_found", "seat_not_found", "seat_occupied")


def unique_requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["request_seq"])


def guard_outcomes(v: Venue, requests: DataFrame) -> DataFrame:
    """Each distinct request with the guard's ``reason`` (null when accepted); no ids issued."""
    unique = unique_requests(requests).select("request_seq", "client_id", "show_id", "seat_id")
    return guard_seats(id_lookup_failures(unique, v), v.tickets)


def booking_rejection_summary(v: Venue, requests: DataFrame) -> DataFrame:
    """Per requested performance: requests, accepted, and refusals by reason."""
    counts = [F.count(F.lit(1)).alias("requests"), F.count_if(F.col("reason").isNull()).alias("accepted")]
    counts += [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    return guard_outcomes(v, requests).groupBy("show_id").agg(*counts)


def client_request_success(v: Venue, requests: DataFrame) -> DataFrame:
    """Per requesting client: requests, accepted and the success rate."""
    return (
        guard_outcomes(v, requests).where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("reason").isNull()).alias("accepted"))
        .withColumn("success_rate", F.col("accepted") / F.col("requests"))
    )


def booking_lead_time(v: Venue, requests: DataFrame) -> DataFrame:
    """How many days before the performance's midnight requests are sent, per title."""
    micros = micros_between("requested_at", F.col("show_date").cast("timestamp_ntz"))
    lead = (
        unique_requests(requests).select("show_id", "requested_at")
        .join(v.shows.select("show_id", "show_date"), "show_id")
        .select("show_id", (micros / 86_400_000_000).alias("lead"))
    )
    per_show = lead.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("lead").alias("timed"), F.sum("lead").alias("total"),
        F.min("lead").alias("least"), F.max("lead").alias("most"))
    return label_groups(per_show.join(v.shows.select("show_id", "show_name"), "show_id"), ["show_name"], [], [
        F.sum("n").cast("bigint").alias("requests"), F.try_divide(F.sum("total"), F.sum("timed")).alias("avg_lead_days"),
        F.min("least").alias("min_lead_days"), F.max("most").alias("max_lead_days")])


def out_of_order_requests(requests: DataFrame) -> DataFrame:
    """Requests sent before some request that arrived earlier, with the delay.

    The latest ``requested_at`` among all earlier requests is a running maximum
    in arrival order.  It is computed without a global window: the feed is cut
    into ordered blocks, each block takes a running maximum of its own and the
    maximum of all preceding blocks (one value per block) is broadcast back.
    """
    unique = unique_requests(requests).select("request_seq", "requested_at")
    blocks = range_blocks(unique, ["request_seq"])
    inside = Window.partitionBy("_part").orderBy("request_seq").rowsBetween(Window.unboundedPreceding, -1)
    local = blocks.withColumn("_local_max", F.max("requested_at").over(inside))
    previous = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocks.groupBy("_part").agg(F.max("requested_at").alias("_block_max"))
               .select("_part", F.max("_block_max").over(previous).alias("_before")))
    latest = F.greatest("_local_max", "_before")
    late_by = micros_between(F.col("requested_at"), latest) / 1e6
    return (local.join(F.broadcast(carried), "_part")
            .where(latest > F.col("requested_at"))
            .select("request_seq", "requested_at", late_by.alias("lateness_seconds")))


def seat_contention(requests: DataFrame) -> DataFrame:
    """Seats of a performance asked for by two or more requests."""
    return (
        unique_requests(requests).where(F.col("seat_id").isNotNull())
        .groupBy("show_id", "seat_id")
        .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("client_id").alias("clients"),
             F.min("request_seq").alias("first_request_seq"), F.min("requested_at").alias("first_requested_at"))
        .where(F.col("requests") >= 2)
    )


def request_cohort_retention(requests: DataFrame) -> DataFrame:
    """Clients by month of first request, and how many are active in each later month."""
    active = (requests.where(F.col("client_id").isNotNull())
              .select("client_id", month_start("requested_at").alias("activity_month")).distinct())
    cohorts = active.groupBy("client_id").agg(F.min("activity_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = ((F.year("activity_month") - F.year("cohort_month")) * 12
              + F.month("activity_month") - F.month("cohort_month")).cast("int")
    return (
        active.join(cohorts, "client_id")
        .groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_clients"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "activity_month", months.alias("months_since"), "active_clients", "cohort_size")
    )


_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT request_seq, client_id, show_id, seat_id FROM ticket_requests),
j AS (
  SELECT r.*, CASE
    WHEN r.client_id IS NULL OR r.client_id NOT IN (SELECT client_id FROM patrons) THEN 'client_not_found'
    WHEN r.show_id NOT IN (SELECT show_id FROM shows) THEN 'show_not_found'
    WHEN r.seat_id IS NULL OR r.seat_id NOT IN (SELECT seat_id FROM seats) THEN 'seat_not_found' END AS reason
  FROM r),
fresh AS (
  SELECT * FROM j WHERE reason IS NULL
  AND NOT EXISTS (SELECT 1 FROM tickets t WHERE t.show_id = j.show_id AND t.seat_id = j.seat_id)),
win AS (SELECT min(request_seq) AS request_seq FROM fresh GROUP BY show_id, seat_id),
o AS (
  SELECT j.request_seq, j.client_id, j.show_id,
         coalesce(j.reason, CASE WHEN w.request_seq IS NULL THEN 'seat_occupied' END) AS reason
  FROM j LEFT JOIN win w ON j.request_seq = w.request_seq)
"""

BOOKING_REJECTION_SUMMARY_SQL = _OUTCOMES_SQL + """
SELECT show_id, count(*) AS requests, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason = 'client_not_found') AS client_not_found,
       count(*) FILTER (WHERE reason = 'show_not_found') AS show_not_found,
       count(*) FILTER (WHERE reason = 'seat_not_found') AS seat_not_found,
       count(*) FILTER (WHERE reason = 'seat_occupied') AS seat_occupied
FROM o GROUP BY show_id
"""

CLIENT_REQUEST_SUCCESS_SQL = _OUTCOMES_SQL + """
SELECT client_id, count(*) AS requests, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NULL) / count(*) AS success_rate
FROM o WHERE client_id IS NOT NULL GROUP BY client_id
"""

BOOKING_LEAD_TIME_SQL = """
WITH r AS (SELECT DISTINCT request_seq, show_id, requested_at FROM ticket_requests),
l AS (SELECT s.show_name, (epoch_us(CAST(s.show_date AS TIMESTAMP)) - epoch_us(r.requested_at)) / 86400000000 AS lead
      FROM r JOIN shows s ON r.show_id = s.show_id)
SELECT min(show_name) AS show_name, count(*) AS requests, avg(lead) AS avg_lead_days,
       min(lead) AS min_lead_days, max(lead) AS max_lead_days
FROM l GROUP BY lower(strip_accents(show_name))
"""

OUT_OF_ORDER_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT request_seq, requested_at FROM ticket_requests),
m AS (SELECT request_seq, requested_at,
             max(requested_at) OVER (ORDER BY request_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM r)
SELECT request_seq, requested_at, (epoch_us(before) - epoch_us(requested_at)) / 1e6 AS lateness_seconds
FROM m WHERE before > requested_at
"""

SEAT_CONTENTION_SQL = """
WITH r AS (SELECT DISTINCT * FROM ticket_requests WHERE seat_id IS NOT NULL)
SELECT show_id, seat_id, count(*) AS requests, count(DISTINCT client_id) AS clients,
       min(request_seq) AS first_request_seq, min(requested_at) AS first_requested_at
FROM r GROUP BY show_id, seat_id HAVING count(*) >= 2
"""

REQUEST_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT client_id, CAST(date_trunc('month', requested_at) AS DATE) AS m
           FROM ticket_requests WHERE client_id IS NOT NULL),
c AS (SELECT client_id, min(m) AS cohort FROM a GROUP BY client_id),
sz AS (SELECT cohort, count(*) AS n FROM c GROUP BY cohort)
SELECT c.cohort AS cohort_month, a.m AS activity_month,
       CAST(date_diff('month', c.cohort, a.m) AS INTEGER) AS months_since,
       count(*) AS active_clients, any_value(sz.n) AS cohort_size
FROM a JOIN c ON a.client_id = c.client_id JOIN sz ON sz.cohort = c.cohort
GROUP BY c.cohort, a.m
"""
