"""Batch stamps: the ``YYYYMMDD_HHMMSS`` UTC time in a landed file's key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Eight digits, an underscore and six digits: the batch stamp inside a key.
STAMP_PATTERN = r"[0-9]{8}_[0-9]{6}"
# The stamp's layout as a Spark datetime pattern.
STAMP_FORMAT = "yyyyMMdd_HHmmss"
# Landing prefix of top-tracks batches.
TOP_TRACKS_PREFIX = "top-tracks"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_batch_stamp(path: str | Column) -> Column:
    """The first stamp-shaped run in a key, or NULL when there is none."""
    return F.regexp_substr(_col(path), F.lit(STAMP_PATTERN))


def parse_batch_stamp(stamp: str | Column) -> Column:
    """Read a stamp as a zone-less timestamp; NULL if it is no real time.

    The ``try_`` parse screens out impossible stamps (month 13) so they give
    NULL instead of failing the query under ANSI mode; valid ones are then
    parsed straight to a zone-less value, independent of the session zone.
    """
    c = _col(stamp)
    fmt = F.lit(STAMP_FORMAT)
    return F.when(F.try_to_timestamp(c, fmt).isNotNull(), F.to_timestamp_ntz(c, fmt))


def format_batch_stamp(ts: str | Column) -> Column:
    """Write a timestamp as ``yyyyMMdd_HHmmss`` (whole seconds)."""
    return F.date_format(_col(ts), STAMP_FORMAT)


def batch_key(ts: str | Column, prefix: str = TOP_TRACKS_PREFIX) -> Column:
    """The dated landing key ``prefix/YYYY/MM/DD/prefix_STAMP.parquet``."""
    t = _col(ts)
    return F.concat(
        F.lit(f"{prefix}/"),
        F.date_format(t, "yyyy"),
        F.lit("/"),
        F.date_format(t, "MM"),
        F.lit("/"),
        F.date_format(t, "dd"),
        F.lit(f"/{prefix}_"),
        format_batch_stamp(t),
        F.lit(".parquet"),
    )
