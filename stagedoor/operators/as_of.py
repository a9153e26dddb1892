"""As-of join: for each event, the state that held at its time.

States hold from their start until the next one of their key.  Both sides are dealt to calendar
months: a state to each month that it held in, an event to its own.  An event then meets only the few
states of its key and month, however long the history is, and a key with many events is spread over its months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month(time: str) -> Column:
    return F.year(time) * 12 + F.month(time)


def join_as_of(events: DataFrame, states: DataFrame, key: str, time: str, start: str, tie: str, value: str) -> DataFrame:
    """``events`` with the ``value`` of the latest state of their ``key`` that started not later than ``time``.

    Of states that start together the one with the largest ``tie`` holds.  Events without a time
    or without such a state get null.
    """
    latest = states.groupBy(key, start).agg(F.max_by(value, tie).alias(value))
    until = latest.withColumn("_until", F.lead(start).over(Window.partitionBy(key).orderBy(start)))
    last = events.agg(F.max(time).cast("string")).first()[0]
    held = (until.where(F.col(start) <= F.lit(last).cast("timestamp_ntz")).withColumn("_end", F.least("_until", F.lit(last).cast("timestamp_ntz")))
            .select(F.col(key).alias("_key"), F.col(start).alias("_start"), "_until", value,
                    F.explode(F.sequence(_month(start), _month("_end"))).alias("_month")))
    met = ((events[key] == held["_key"]) & (_month(time) == held["_month"]) & (events[time] >= held["_start"])
           & (held["_until"].isNull() | (events[time] < held["_until"])))
    return events.join(held, met, "left").select(*(events[c] for c in events.columns), held[value])
