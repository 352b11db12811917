"""Incremental enrichment state: the feature high-water mark and the
track snapshots that still await feature lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.operators import incremental
from playlake.sources.tables import read_table


def feature_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """One row: the latest ``loaded_at`` of the raw feature table."""
    return incremental.high_water_mark(read_table(spark, root, "audio_features"))


FEATURE_HIGH_WATER_MARK_SQL = """
select max(loaded_at) as high_water_mark from audio_features
"""


def distinct_track_loads(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (track, snapshot) pairs of the raw top-tracks table."""
    return incremental.distinct_track_loads(read_table(spark, root, "top_tracks"))


DISTINCT_TRACK_LOADS_SQL = """
select distinct track_id, loaded_at from top_tracks
"""


def pending_track_loads(spark: SparkSession, root: str) -> DataFrame:
    """Track snapshots loaded strictly after the feature high-water mark."""
    return incremental.pending_track_loads(
        read_table(spark, root, "top_tracks"), read_table(spark, root, "audio_features")
    )


PENDING_TRACK_LOADS_SQL = """
select distinct track_id, loaded_at from top_tracks
where (select max(loaded_at) from audio_features) is null
   or loaded_at > (select max(loaded_at) from audio_features)
"""
