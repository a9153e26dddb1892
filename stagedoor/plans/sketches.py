"""Approximate and sketch-based summaries.

Distinct counts use HyperLogLog sketches, which merge: buyers are sketched per
performance (map-side, so a hot performance is reduced where its rows are) and
the per-performance sketches are unioned per title.  Quantiles and heavy
hitters are computed from small exact histograms where the value domain allows
it, which is both exact and cheaper than a sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagedoor.functions.text import folded
from stagedoor.model import Venue
from stagedoor.plans.common import priced_seats
from stagedoor.session import ensure_checkpoint_dir

#: HLL precision: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14


def approx_distinct_buyers_per_title(v: Venue) -> DataFrame:
    """Estimated distinct buyers per title (case and accents ignored)."""
    per_show = (v.tickets.where(F.col("client_id").isNotNull())
                .groupBy("show_id").agg(F.hll_sketch_agg("client_id", HLL_LG_K).alias("_sketch")))
    per_title = (per_show.join(v.shows.select("show_id", "show_name"), "show_id")
                 .groupBy(folded("show_name").alias("_k"))
                 .agg(F.min("show_name").alias("show_name"), F.hll_union_agg("_sketch").alias("_sketch")))
    return per_title.select("show_name", F.hll_sketch_estimate("_sketch").cast("double").alias("buyers_estimate"))


def approx_daily_distinct_requesters(requests: DataFrame) -> DataFrame:
    """Estimated distinct clients sending requests per day of request time."""
    return (requests.where(F.col("client_id").isNotNull())
            .groupBy(F.to_date("requested_at").alias("day"))
            .agg(F.hll_sketch_agg("client_id", HLL_LG_K).alias("_sketch"))
            .select("day", F.hll_sketch_estimate("_sketch").cast("double").alias("clients_estimate")))


def approx_price_quantiles_by_hall(v: Venue) -> DataFrame:
    """Median and 90th percentile of prices paid per hall, with the exact ticket count.

    Prices come from the seat-row table, so each hall has few distinct prices:
    tickets are counted per (hall, price) and the quantiles are read off the
    cumulative counts.  The result is exact (and so within any tolerance).
    """
    per_show_price = (
        v.ticket_rows("show_id", "seat_id")
        .join(priced_seats(v).select("seat_id", "seat_hall_id", "seat_price"), "seat_id")
        .groupBy("show_id", "seat_hall_id", "seat_price").agg(F.count(F.lit(1)).alias("_n"))
    )
    histogram = (
        per_show_price.join(v.shows.select("show_id", "hall_id"), "show_id")
        .where(F.col("hall_id") == F.col("seat_hall_id"))
        .groupBy("hall_id", "seat_price").agg(F.sum("_n").alias("_n"))
    )
    upto = Window.partitionBy("hall_id").orderBy("seat_price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("hall_id")
    ranked = histogram.select("hall_id", "seat_price", F.sum("_n").over(upto).alias("_cum"),
                              F.sum("_n").over(whole).alias("tickets"))

    def quantile(q: float, name: str) -> F.Column:
        return F.min(F.when(F.col("_cum") >= F.ceil(F.col("tickets") * q), F.col("seat_price"))).alias(name)

    return ranked.groupBy("hall_id").agg(F.first("tickets").cast("bigint").alias("tickets"),
                                         quantile(0.5, "p50"), quantile(0.9, "p90"))


def heavy_hitter_shows(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Performances drawing at least ``share`` of all distinct requests.

    Requests are counted exactly per performance (a partial aggregation whose
    output has one row per performance), which satisfies any error bound.
    """
    unique = requests.select("request_seq", "show_id").dropDuplicates(["request_seq"])
    ensure_checkpoint_dir(requests.sparkSession)
    # Pinned, so that the total doesn't read the feed a second time.
    per_show = unique.groupBy("show_id").agg(F.count(F.lit(1)).alias("requests_estimate")).checkpoint()
    total = per_show.agg(F.sum("requests_estimate")).first()[0] or 0
    return per_show.where(F.col("requests_estimate") >= F.lit(share * total))
