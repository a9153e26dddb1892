"""Importing a season's programme that came as text.

A programme is typed by people: dates read ``YYYY-MM-DD``, times ``HH:MM`` or ``HH:MM:SS``, and a
time still open may read ``TBA``.  Lines that can be read become performances with new ids.  The
others are set aside with their text and the reason, to be mended and imported under another name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagedoor.functions.time import seconds_of_day
from stagedoor.model import SCHEMAS
from stagedoor.operators.ids import assign_ids, max_id
from stagedoor.sources.runs import RunStore

_TYPED = ("show_date", "beginning", "ending")


def typed_date(text: Column | str) -> Column:
    """The date spelled ``YYYY-MM-DD``; null for other text or a day that the calendar lacks."""
    text = F.trim(text)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))


def typed_time(text: Column | str) -> Column:
    """Seconds since midnight of ``HH:MM`` or ``HH:MM:SS``; null for other text, numbers included."""
    text = F.trim(text)
    return F.when(text.contains(":"), seconds_of_day(text))


def read_lines(lines: DataFrame) -> DataFrame:
    """Programme lines with their typed values read, ``status`` and ``reason``.

    The text as typed stays in ``show_date_text``, ``beginning_text`` and ``ending_text``.  A value
    that is missing or can't be read is null and its line rejected: ``bad_date`` or, if the date is
    right, ``bad_time``.
    """
    read = lines.withColumnsRenamed({name: f"{name}_text" for name in _TYPED}).withColumns({
        "show_date": typed_date("show_date_text"),
        "beginning": typed_time("beginning_text"),
        "ending": typed_time("ending_text"),
    })
    reason = (F.when(F.col("show_date").isNull(), "bad_date")
              .when(F.col("beginning").isNull() | F.col("ending").isNull(), "bad_time"))
    return read.withColumn("reason", reason).withColumn("status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))


def import_programme(lines: DataFrame, shows: DataFrame, store: RunStore, season: str) -> DataFrame:
    """Add the readable ``lines`` to the performances in ``store``, which go on from ``shows``.

    ``lines`` has a ``line_id`` of its own per line and the columns of ``shows`` but its id.  New ids
    follow the last one issued, without gaps, in order of ``line_id``.  The store's ``shows`` holds the
    new performances, its ``programme_lines`` every line with text and outcome.  Importing a ``season``
    again gives its outcomes again and adds nothing.
    """
    if not store.finished(season):
        judged = read_lines(lines)
        last = store.last_id("shows", max_id(shows, "show_id"))
        accepted = assign_ids(judged.where("status = 'accepted'"), ["line_id"], last, "show_id")
        rejected = judged.where("status = 'rejected'").withColumn("show_id", F.lit(None).cast("long"))
        attempt = store.attempt()
        outcomes = store.write("programme_lines", attempt, accepted.unionByName(rejected))
        performances = outcomes.where("status = 'accepted'")
        store.write("shows", attempt, performances.select([F.col(f.name).cast(f.dataType) for f in SCHEMAS["shows"].fields]))
        store.finish(season, attempt, {"shows": max(last, max_id(performances, "show_id"))})
    return store.read("programme_lines", season).select("line_id", "status", "reason", "show_id", *_TYPED)
