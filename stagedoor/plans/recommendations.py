"""Titles that share buyers.

Every buyer's titles are paired with each other, half of each pair once.  A buyer of very many titles (a
box-office account has nearly all) would fill one task with pairs, so one side of their titles is
dealt to blocks of ``BLOCK_TITLES`` and the other side goes to every block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagedoor.model import Venue
from stagedoor.plans.common import titled_shows
from stagedoor.session import ensure_checkpoint_dir

BLOCK_TITLES = 500


def common_buyers(bought: DataFrame, block_titles: int = BLOCK_TITLES) -> DataFrame:
    """``title_id``, ``other_id``, ``common_buyers`` for all pairs with some, seen from both titles.

    ``bought`` holds each client_id and title_id once.
    """
    blocks = F.ceil(F.count("*") / block_titles).cast("int")
    buyers = bought.groupBy("client_id").agg(blocks.alias("blocks"), F.count("*").alias("titles")).where("titles > 1").drop("titles")
    held = bought.join(buyers, "client_id")
    dealt = held.select("client_id", "title_id", F.pmod(F.xxhash64("title_id"), F.col("blocks")).cast("int").alias("block"))
    others = held.select("client_id", F.col("title_id").alias("other_id"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    half = (dealt.join(others, ["client_id", "block"]).where("title_id < other_id")
            .groupBy("title_id", "other_id").agg(F.count("*").alias("common_buyers")))
    # Both directions of a counted pair, without counting it again.
    both = F.explode(F.array(F.struct("title_id", "other_id"), F.struct(F.col("other_id").alias("title_id"), F.col("title_id").alias("other_id"))))
    return half.select(both.alias("pair"), "common_buyers").select("pair.*", "common_buyers")


def title_recommendations(v: Venue, k: int = 10) -> DataFrame:
    """For each title the ``k`` others that most of its buyers also bought, with the share of its buyers.

    Titles compare ignoring case and accents and show their smallest spelling, by which ties are settled.
    """
    ensure_checkpoint_dir(v.tickets.sparkSession)
    titles = titled_shows(v)
    names = titles.groupBy("title_id").agg(F.min("show_name").alias("show_name"))
    bought = (v.tickets.where("client_id is not null").select("client_id", "show_id").join(titles.select("show_id", "title_id"), "show_id")
              .select("client_id", "title_id").distinct().checkpoint())
    buyers = bought.groupBy("title_id").agg(F.count("*").alias("buyers"))
    others = names.select(F.col("title_id").alias("other_id"), F.col("show_name").alias("also_bought"))
    best = Window.partitionBy("title_id").orderBy(F.desc("common_buyers"), "also_bought")
    ranked = common_buyers(bought).join(others, "other_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(names, "title_id").join(buyers, "title_id").select(
        "show_name", "rank", "also_bought", "common_buyers", (F.col("common_buyers") / F.col("buyers")).alias("share"))


TITLE_RECOMMENDATIONS_SQL = """
WITH s AS (SELECT show_id, show_name, lower(strip_accents(show_name)) AS k FROM shows),
n AS (SELECT k, min(show_name) AS name FROM s GROUP BY k),
b AS (SELECT DISTINCT client_id, k FROM tickets JOIN s USING (show_id) WHERE client_id IS NOT NULL),
c AS (SELECT a.k, o.k AS other, count(*) AS common FROM b a JOIN b o ON a.client_id = o.client_id AND a.k <> o.k GROUP BY ALL),
r AS (SELECT c.k, x.name AS also_bought, common, row_number() OVER (PARTITION BY c.k ORDER BY common DESC, x.name) AS rank
      FROM c JOIN n x ON x.k = c.other)
SELECT n.name AS show_name, CAST(rank AS INTEGER) AS rank, also_bought, common AS common_buyers,
       common / (SELECT count(*) FROM b WHERE b.k = r.k) AS share
FROM r JOIN n USING (k) WHERE rank <= 10
"""
