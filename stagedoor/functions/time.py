"""Time expressions: the reporting instant, upcoming performances, clock times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_as_of(as_of: str | dt.datetime | dt.date | None) -> dt.datetime:
    """The reporting instant, cut to whole seconds; ``None`` means now (UTC wall clock)."""
    if as_of is None:
        value = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    elif isinstance(as_of, dt.datetime):
        value = as_of
    elif isinstance(as_of, dt.date):
        value = dt.datetime.combine(as_of, dt.time())
    else:
        value = dt.datetime.fromisoformat(str(as_of))
    return value.replace(microsecond=0, tzinfo=None)


def as_of_date(as_of: str | dt.datetime | dt.date | None) -> dt.date:
    return parse_as_of(as_of).date()


def upcoming(show_date: Column | str, as_of) -> Column:
    """True when the performance date, taken at midnight, is later than ``as_of``.

    Midnight of ``d`` is later than ``t`` exactly when ``d`` is after the date
    of ``t`` (a show on ``t``'s own date has begun at midnight), so the test is
    a plain date comparison that Parquet filters can use.
    """
    show_date = F.col(show_date) if isinstance(show_date, str) else show_date
    return show_date > F.lit(as_of_date(as_of))


def not_upcoming(show_date: Column | str, as_of) -> Column:
    show_date = F.col(show_date) if isinstance(show_date, str) else show_date
    return show_date <= F.lit(as_of_date(as_of))


def clock(seconds: Column | str) -> Column:
    """Seconds since midnight as ``HH:MM:SS``."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60)


def seconds_of_day(text: Column) -> Column:
    """Seconds since midnight of ``HH:MM`` or ``HH:MM:SS`` text or of a number of seconds; null for other text."""
    parts = F.split(text, ":")
    seconds = (F.try_element_at(parts, F.lit(1)).try_cast("int") * 3600
               + F.try_element_at(parts, F.lit(2)).try_cast("int") * 60
               + F.coalesce(F.try_element_at(parts, F.lit(3)).try_cast("int"), F.lit(0)))
    spelled = text.rlike(r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$")
    return F.when(spelled, seconds).otherwise(text.try_cast("int"))


def month_start(day: Column | str) -> Column:
    """First day of the month of ``day``."""
    day = F.col(day) if isinstance(day, str) else day
    return F.trunc(day, "month")


_EPOCH_DATE = dt.date(1970, 1, 1)
_DAY = 86_400_000_000


def wall_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ, read off its fields.

    Built from the date, hour, minute and second fields, so the session time
    zone never enters: Spark's own timestamp arithmetic resolves wall times
    that fall into a daylight-saving gap of the session zone.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(ts), F.lit(_EPOCH_DATE)).cast("long")
    minutes = (F.hour(ts) * 60 + F.minute(ts)).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return days * _DAY + minutes * 60_000_000 + (seconds * 1_000_000).cast("long")


def from_wall_micros(micros: Column) -> Column:
    """TIMESTAMP_NTZ for microseconds since 1970-01-01 00:00:00 (inverse of :func:`wall_micros`)."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + micros * F.expr("INTERVAL '0.000001' SECOND")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` on the wall clock (no time zone involved)."""
    return wall_micros(end) - wall_micros(start)


def slot_number(ts: Column | str, seconds: int) -> Column:
    """Number of the ``seconds``-long slot holding ``ts``, counted from 1970-01-01 00:00:00."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(ts), F.lit(_EPOCH_DATE)).cast("long")
    return F.floor((days * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)) / seconds)


def slot_start(slot: Column | str, seconds: int) -> Column:
    """When a slot of :func:`slot_number` starts, as TIMESTAMP_NTZ."""
    slot = F.col(slot) if isinstance(slot, str) else slot
    return from_wall_micros(slot * (seconds * 1_000_000))


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long slot (aligned to 1970-01-01) holding ``ts``, as TIMESTAMP_NTZ."""
    return slot_start(slot_number(ts, seconds), seconds)


def shift_time(ts: Column | str, seconds: Column | int) -> Column:
    """``ts`` moved by ``seconds`` on the wall clock."""
    amount = F.lit(seconds) if isinstance(seconds, int) else seconds
    return from_wall_micros(wall_micros(ts) + amount.cast("long") * 1_000_000)
