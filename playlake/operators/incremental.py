"""Incremental enrichment: the high-water mark and the pairs past it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.calendar import ntz_literal


def high_water_mark(features: DataFrame) -> DataFrame:
    """One row: the greatest non-null ``loaded_at`` (NULL for an empty table)."""
    return features.agg(F.max("loaded_at").alias("high_water_mark"))


def mark_scalar(features: DataFrame) -> Column:
    """The mark as a scalar subquery, evaluated once per query."""
    return features.agg(F.max("loaded_at")).scalar()


def distinct_track_loads(tracks: DataFrame) -> DataFrame:
    """Distinct ``(track_id, loaded_at)`` pairs; NULLs are values."""
    return tracks.select("track_id", "loaded_at").distinct()


def read_mark(features: DataFrame):
    """The mark as a value, read once (one small aggregate job)."""
    return features.agg(F.max("loaded_at")).first()[0]


def after_mark(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Track rows strictly newer than the mark; every row when it is NULL.

    The mark is read first and bound as a literal, like a query parameter,
    so the comparison reaches the Parquet scan as a pushed filter (and prunes
    load-date partitions of a partitioned raw table).  Reading it once also
    fixes the mark for the rest of the job, even if the feature table is
    appended to meanwhile.
    """
    mark = read_mark(features)
    if mark is None:
        return tracks
    return tracks.where(F.col("loaded_at") > ntz_literal(mark))


def pending_track_loads(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Pairs loaded after the mark: these still await feature lookups.

    A track enriched in an older snapshot is pending again in a newer one; a
    late snapshot stamped at or before the mark is never pending.
    """
    return distinct_track_loads(after_mark(tracks, features))
