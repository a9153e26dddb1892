"""Suggestions for bookings by name whose client or performance wasn't found."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.model import Venue
from stagedoor.operators.booking import RESOLVE_NATURAL_KEYS_SQL, resolve_natural_keys
from stagedoor.operators.merging import IDENTITY
from stagedoor.operators.near_text import near_texts, plain_text
from stagedoor.session import ensure_checkpoint_dir

#: Stands between the fields of a person in one text; typed names don't hold it.
BETWEEN = "\x1f"


def _nearest(candidates: DataFrame, wanted: list[str]) -> DataFrame:
    """Per ``wanted``: the smallest id at the least ``distance``, and how many ids are as near."""
    level = candidates.groupBy(*wanted, "distance").agg(F.min("first_id").alias("suggested_id"), F.sum("ids").alias("candidates"))
    return level.groupBy(*wanted).agg(F.min(F.struct("distance", "suggested_id", "candidates")).alias("_best")).select(*wanted, "_best.*")


def _similar_clients(lost: DataFrame, v: Venue, max_edits: int) -> DataFrame:
    joined = lambda columns: F.concat_ws(BETWEEN, *(plain_text(c) for c in columns))
    requests = lost.select("request_seq", *(f"client_{c}" for c in IDENTITY)).dropna()
    requests = requests.select("request_seq", joined([f"client_{c}" for c in IDENTITY]).alias("text"))
    people = (v.patron_rows(*IDENTITY).dropna().groupBy(joined(IDENTITY).alias("near_text"))
              .agg(F.min("client_id").alias("first_id"), F.countDistinct("client_id").alias("ids")))
    near = near_texts(requests.select("text").distinct(), people.select(F.col("near_text").alias("text")), max_edits)
    field = lambda text, i: F.split(text, BETWEEN)[i]
    apart = reduce(lambda a, b: a + b, (F.levenshtein(field("text", i), field("near_text", i)) for i in range(len(IDENTITY))))
    close = near.withColumn("distance", apart).where(F.col("distance") <= max_edits).join(people, "near_text")
    return requests.join(_nearest(close, ["text"]), "text").withColumn("lookup", F.lit("client"))


def _similar_shows(lost: DataFrame, v: Venue, max_edits: int) -> DataFrame:
    requests = lost.select("request_seq", "show_name", "show_date").dropna().select("request_seq", plain_text("show_name").alias("text"), "show_date")
    shows = (v.shows.select("show_id", "show_name", "show_date").dropna().groupBy(plain_text("show_name").alias("near_text"), F.col("show_date").alias("near_date"))
             .agg(F.min("show_id").alias("first_id"), F.count("*").alias("ids")))
    near = near_texts(requests.select("text").distinct(), shows.select(F.col("near_text").alias("text")).distinct(), max_edits)
    titles = near.withColumn("_edits", F.levenshtein("text", "near_text"))
    # Edits that the title leaves over may be days.
    days = F.explode(F.sequence(F.col("_edits") - max_edits, max_edits - F.col("_edits"))).alias("_days")
    dated = requests.select("text", "show_date").distinct().join(titles, "text").select("text", "show_date", "near_text", "_edits", days)
    close = (dated.withColumns({"near_date": F.date_add("show_date", F.col("_days")), "distance": F.col("_edits") + F.abs("_days")})
             .join(shows, ["near_text", "near_date"]))
    return requests.join(_nearest(close, ["text", "show_date"]), ["text", "show_date"]).withColumn("lookup", F.lit("show"))


def lookup_suggestions(requests: DataFrame, v: Venue, max_edits: int = 2) -> DataFrame:
    """The stored client or performance that a by-name request without a match probably meant.

    Counts edits of name, surname and email together, or of the title plus days between the dates, and suggests the
    nearest within ``max_edits``.  Requests and stored rows with a null in these fields take no part.
    """
    keys = resolve_natural_keys(requests, v).select("request_seq", "client_matches", "show_matches").where("client_matches = 0 OR show_matches = 0")
    ensure_checkpoint_dir(requests.sparkSession)
    # Kept once: both searches read it several times.
    lost = requests.join(keys.hint("merge"), "request_seq").checkpoint()
    found = _similar_clients(lost.where("client_matches = 0"), v, max_edits).select("request_seq", "lookup", "suggested_id", "distance", "candidates")
    return found.unionByName(_similar_shows(lost.where("show_matches = 0"), v, max_edits).select(found.columns))


LOOKUP_SUGGESTIONS_SQL = f"""
WITH k AS ({RESOLVE_NATURAL_KEYS_SQL}), b AS (SELECT * FROM booking_requests JOIN k USING (request_seq)),
e AS (
  SELECT request_seq, 'client' AS lookup, p.client_id AS id,
    levenshtein(lower(strip_accents(client_name)), lower(strip_accents(name))) + levenshtein(lower(strip_accents(client_surname)), lower(strip_accents(surname)))
    + levenshtein(lower(strip_accents(client_email)), lower(strip_accents(email))) AS distance
  FROM b, (SELECT DISTINCT client_id, name, surname, email FROM patrons) p WHERE client_matches = 0
  UNION ALL
  SELECT request_seq, 'show', s.show_id, levenshtein(lower(strip_accents(b.show_name)), lower(strip_accents(s.show_name))) + abs(b.show_date - s.show_date)
  FROM b, shows s WHERE show_matches = 0 AND abs(b.show_date - s.show_date) <= 2)
SELECT request_seq, lookup, min(id) AS suggested_id, CAST(distance AS INT) AS distance, count(*) AS candidates
FROM e WHERE distance <= 2 GROUP BY request_seq, lookup, distance QUALIFY distance = min(distance) OVER (PARTITION BY request_seq, lookup)
"""
