"""Calendar buckets for zone-less UTC timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: str | Column) -> Column:
    return F.to_date(_col(ts))


def week_start(ts: str | Column) -> Column:
    """The Monday of the ISO week containing the timestamp, as a date."""
    return F.date_trunc("week", _col(ts)).cast("date")


def month_start(ts: str | Column) -> Column:
    return F.trunc(F.to_date(_col(ts)), "month")


def ntz_literal(value: dt.datetime | str) -> Column:
    """A zone-less timestamp literal, the same whatever the session zone.

    Python ``datetime`` literals pass through the local and the session time
    zones on their way to a zone-less value; going through text does not.
    """
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def ntz_to_instant(ts: str | Column) -> Column:
    """Read a zone-less UTC wall-clock value as an instant (TIMESTAMP).

    The value goes through its text with an explicit UTC offset: Spark's
    timestamp arithmetic would otherwise shift wall-clock times that fall in
    a daylight-saving gap of the session zone.
    """
    return F.concat(_col(ts).cast("string"), F.lit("Z")).cast("timestamp")


def instant_to_ntz(ts: str | Column) -> Column:
    """The UTC wall-clock value of an instant, as a zone-less timestamp.

    Built from the epoch day (a DATE, which has no zone) and the time of
    day, because timestamp arithmetic follows the session zone's clock
    changes even on zone-less values.
    """
    micros = F.unix_micros(_col(ts))
    day_micros = F.lit(86_400_000_000)
    days = F.floor(micros / day_micros).cast("int")
    in_day = micros - days.cast("bigint") * day_micros
    date = F.date_add(F.lit("1970-01-01").cast("date"), days)
    hours = F.floor(in_day / F.lit(3_600_000_000)).cast("int")
    minutes = F.floor((in_day % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int")
    seconds = ((in_day % F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), hours, minutes, seconds)


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    """Microseconds from ``earlier`` to ``later``, on the zone-less values
    (independent of the session time zone and its daylight-saving shifts)."""
    return F.unix_micros(ntz_to_instant(later)) - F.unix_micros(ntz_to_instant(earlier))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Elapsed hours between two timestamps, with microsecond precision."""
    return micros_between(later, earlier) / F.lit(3_600_000_000.0)
