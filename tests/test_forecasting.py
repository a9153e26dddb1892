from pyspark.sql import functions as F

from stagedoor import jobs
from stagedoor.plans.common import show_sales
from stagedoor.plans.forecasting import sellout_features
from stagedoor.sources.tables import read_venue

AS_OF_DATE = "2025-06-01"


def _labels(spark, folder):
    sales = show_sales(read_venue(spark, folder))
    return sales.select("show_id", "show_date", (F.col("sold") == F.col("capacity")).cast("double").alias("label"))


def test_sellout_prediction_beats_base_rate(spark, sf001):
    pred = jobs.sellout_prediction(spark, sf001)
    labels = _labels(spark, sf001)
    base = labels.where(F.col("show_date") <= AS_OF_DATE).agg(F.avg("label")).first()[0]
    scored = pred.join(labels, "show_id")
    upcoming = labels.where(F.col("show_date") > AS_OF_DATE).count()
    assert scored.count() == pred.count() == upcoming > 0
    row = scored.agg(F.avg((F.col("sellout_probability") - F.col("label")) ** 2).alias("mse"),
                     F.avg((F.lit(base) - F.col("label")) ** 2).alias("base_mse"),
                     F.min("sellout_probability").alias("lo"), F.max("sellout_probability").alias("hi")).first()
    assert 0.0 <= row.lo <= row.hi <= 1.0
    assert row.mse < row.base_mse


def test_client_segments_cover_every_buyer(spark, sf001):
    seg = jobs.client_segments(spark, sf001)
    assert seg.count() == seg.select("client_id").distinct().count() > 0
    assert seg.select("segment").distinct().count() > 1


def test_title_demand_forecast_is_close_to_sales(spark, sf001):
    fc = jobs.title_demand_forecast(spark, sf001)
    row = fc.agg(F.sum("forecast_tickets").alias("f"), F.sum("tickets_sold_so_far").alias("s")).first()
    assert fc.count() > 0 and row.f > 0
    assert 0.5 * row.s <= row.f <= 2.0 * row.s


def test_sellout_features_do_not_change_with_later_performances(spark, sf0001):
    v = read_venue(spark, sf0001)
    day = "2024-12-01"
    early = v.with_table("shows", v.shows.where(F.col("show_date") <= day))
    full = {r.show_id: r for r in sellout_features(v, AS_OF_DATE).where(F.col("show_date") <= day).collect()}
    alone = {r.show_id: r for r in sellout_features(early, AS_OF_DATE).collect()}
    assert full == alone and full
