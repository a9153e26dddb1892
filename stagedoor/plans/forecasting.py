"""Predictive jobs: sell-out chances, buyer segments and title demand.

Features are built with DataFrame aggregations and windows over per-title and
per-hall daily summaries (one row per title and date, not per ticket), and
models are fitted with Spark ML, whose training passes are distributed
aggregations.  History used for a performance only covers earlier dates, and
nothing after the cut-off date is used for training.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagedoor.functions.text import folded
from stagedoor.functions.time import as_of_date, month_start
from stagedoor.model import Venue
from stagedoor.plans.common import priced_seats, show_sales, titled_shows
from stagedoor.session import ensure_checkpoint_dir

#: Weight (in performances) of the overall rate when smoothing a title's or hall's rate.
PRIOR_WEIGHT = 5.0


def _earlier(labelled: DataFrame, keys: list[str], cutoff: dt.date, name: str) -> DataFrame:
    """Per ``keys`` and date: performances (``{name}_n``) and sell-outs (``{name}_s``) on earlier dates.

    Performances after ``cutoff`` are not counted, so every later date sees the history up to it.
    """
    known = F.col("show_date") <= F.lit(cutoff)
    days = labelled.groupBy(*keys, "show_date").agg(
        F.count_if(known).alias("_n"), F.sum(F.when(known, F.col("label")).otherwise(0.0)).alias("_s"))
    before = Window.partitionBy(*keys).orderBy("show_date").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(*keys, "show_date", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(f"{name}_n"),
                       F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias(f"{name}_s"))


def sellout_features(v: Venue, as_of) -> DataFrame:
    """Labelled performances with what was known before their date.

    show_id, show_date, label, title_rate (the title's sell-out rate on earlier
    dates, smoothed toward the rate of all titles on earlier dates) and
    title_share (the title's part of all earlier performances).
    """
    ensure_checkpoint_dir(v.shows.sparkSession)
    labelled = (
        show_sales(v).join(titled_shows(v).select("show_id", "title_id"), "show_id")
        .select("show_id", "title_id", "show_date", (F.col("sold") == F.col("capacity")).cast("double").alias("label"))
        .checkpoint()
    )
    cutoff = as_of_date(as_of)
    overall = (F.col("all_s") + 1) / (F.col("all_n") + PRIOR_WEIGHT)
    return (
        labelled.join(_earlier(labelled, ["title_id"], cutoff, "title"), ["title_id", "show_date"])
        .join(_earlier(labelled, [], cutoff, "all"), "show_date")
        .select("show_id", "show_date", "label",
                ((F.col("title_s") + PRIOR_WEIGHT * overall) / (F.col("title_n") + PRIOR_WEIGHT)).alias("title_rate"),
                (F.col("title_n") / (F.col("all_n") + PRIOR_WEIGHT)).alias("title_share"))
    )


#: Features of the sell-out model.
FEATURES = ["title_rate", "title_share"]


def sellout_prediction(v: Venue, as_of) -> DataFrame:
    """Chance that each upcoming performance sells out, from a logistic model.

    Trained on performances dated up to ``as_of`` whose hall has seats.
    Features are the title's sell-out history and how often it was played, both
    before each performance.
    """
    cutoff = as_of_date(as_of)
    feats = sellout_features(v, as_of)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ]).fit(feats.where(F.col("show_date") <= F.lit(cutoff)))
    upcoming = feats.where(F.col("show_date") > F.lit(cutoff))
    return model.transform(upcoming).select(
        "show_id", vector_to_array("probability")[1].alias("sellout_probability"))


def buyer_profiles(v: Venue) -> DataFrame:
    """Per buyer: age, tickets, spend, titles, halls and loyalty to the favourite hall and title."""
    tickets = (v.ticket_rows("client_id", "show_id", "seat_id").where(F.col("client_id").isNotNull())
               .join(titled_shows(v).select("show_id", "title_id", "hall_id"), "show_id")
               .join(priced_seats(v).select("seat_id", "seat_price"), "seat_id"))
    per_hall = tickets.groupBy("client_id", "hall_id").agg(F.count(F.lit(1)).alias("_n"))
    per_title = tickets.groupBy("client_id", "title_id").agg(F.count(F.lit(1)).alias("_n"))
    hall_stats = per_hall.groupBy("client_id").agg(F.count(F.lit(1)).alias("halls"), F.max("_n").alias("_top_hall"))
    title_stats = per_title.groupBy("client_id").agg(F.count(F.lit(1)).alias("titles"), F.max("_n").alias("_top_title"))
    spend = tickets.groupBy("client_id").agg(F.count(F.lit(1)).alias("tickets"),
                                             F.sum("seat_price").cast("double").alias("money_spent"))
    people = v.patron_rows("age")
    return (spend.join(people, "client_id").join(hall_stats, "client_id").join(title_stats, "client_id")
            .select("client_id", "age", "tickets", "money_spent", "titles", "halls",
                    (F.col("_top_hall") / F.col("tickets")).alias("top_hall_share"),
                    (F.col("_top_title") / F.col("tickets")).alias("top_title_share")))


SEGMENT_FEATURES = ["age_filled", "log_tickets", "log_spend", "titles", "halls", "top_hall_share", "top_title_share"]


def client_segments(v: Venue, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster buyers into ``k`` behavioural segments with k-means on scaled features.

    Missing or implausible ages (above 120) are replaced by the buyers' mean age.
    Returns client_id, segment and the profile used.
    """
    ensure_checkpoint_dir(v.shows.sparkSession)
    profiles = buyer_profiles(v).checkpoint()
    mean_age = profiles.where(F.col("age").between(0, 120)).agg(F.avg("age")).first()[0] or 0.0
    prepared = profiles.select(
        "*", F.when(F.col("age").between(0, 120), F.col("age")).otherwise(F.lit(mean_age)).cast("double").alias("age_filled"),
        F.log1p("tickets").alias("log_tickets"), F.log1p("money_spent").alias("log_spend"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ]).fit(prepared)
    return model.transform(prepared).select(
        "client_id", "segment", "age", "tickets", "money_spent", "titles", "halls", "top_hall_share", "top_title_share")


def title_demand_forecast(v: Venue, cutoff, half_life_days: float = 365.0) -> DataFrame:
    """Forecast tickets per title and month of performance for months after ``cutoff``.

    Each scheduled performance after the cut-off is expected to fill its hall
    at its title's occupancy before the cut-off, where a performance counts half as
    much for every ``half_life_days`` it lies back, smoothed toward the overall occupancy; forecasts are summed per title and
    month.  Tickets already sold for those performances are shown alongside.
    """
    cut = as_of_date(cutoff)
    sales = show_sales(v).withColumn("_title", folded("show_name"))
    share = F.pow(F.lit(0.5), F.datediff(F.lit(cut), "show_date") / half_life_days)
    past = sales.where(F.col("show_date") <= F.lit(cut)).select("_title", *[(F.col(c) * share).alias(c) for c in ("sold", "capacity")])
    overall = past.agg(F.sum("sold") / F.sum("capacity")).first()[0] or 0.0
    weight = PRIOR_WEIGHT * 100.0
    rates = past.groupBy("_title").agg(
        ((F.sum("sold") + F.lit(weight * overall)) / (F.sum("capacity") + F.lit(weight))).alias("_rate"))
    future = sales.where(F.col("show_date") > F.lit(cut)).join(rates, "_title", "left")
    expected = F.col("capacity") * F.coalesce("_rate", F.lit(overall))
    return (future.groupBy("_title", month_start("show_date").alias("month"))
            .agg(F.min("show_name").alias("show_name"), F.count(F.lit(1)).alias("performances"),
                 F.sum(expected).alias("forecast_tickets"), F.sum("sold").alias("tickets_sold_so_far"))
            .select("show_name", "month", "performances", "forecast_tickets", "tickets_sold_so_far"))
