"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they run inside the
JVM under whole-stage code generation; none calls back into Python.
"""

from playlake.functions.documents import (
    artist_names,
    is_json_object,
    parse_feature_document,
    parse_top_tracks_document,
    whole_number,
)
from playlake.functions.numbers import ms_to_seconds, parse_decimal_text
from playlake.functions.stamps import (
    STAMP_FORMAT,
    STAMP_PATTERN,
    batch_key,
    extract_batch_stamp,
    format_batch_stamp,
    parse_batch_stamp,
)
from playlake.functions.calendar import day_of, hours_between, month_start, week_start

__all__ = [
    "STAMP_FORMAT",
    "STAMP_PATTERN",
    "artist_names",
    "batch_key",
    "day_of",
    "extract_batch_stamp",
    "format_batch_stamp",
    "hours_between",
    "is_json_object",
    "month_start",
    "ms_to_seconds",
    "parse_batch_stamp",
    "parse_decimal_text",
    "parse_feature_document",
    "parse_top_tracks_document",
    "week_start",
    "whole_number",
]
