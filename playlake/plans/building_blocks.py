"""Single-step queries: one building block applied to the given tables.

Each function exposes one operator of the pipeline on its own (a scan, a
projection, a parser, a stamp function, a sink), so it can be run, timed and
checked in isolation from the jobs that compose it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.documents import parse_top_tracks_document, whole_number
from playlake.functions.numbers import ms_to_seconds
from playlake.lake import Lake
from playlake.operators import incremental
from playlake.operators import responses as resp
from playlake.operators.stage import is_parquet_key, with_stamp
from playlake.plans import ingest, models
from playlake.session import new_workspace
from playlake.sources.catalog import register_tables, source_table
from playlake.sources.tables import read_table
from playlake.streaming.stage_loader import read_stage

RAW_TABLES = ["top_tracks", "audio_features"]


def scan_source_table(spark: SparkSession, root: str) -> DataFrame:
    """Register the raw tables under logical names and scan one by name."""
    database = f"raw_{uuid.uuid4().hex[:10]}"
    register_tables(spark, root, database, RAW_TABLES)
    return source_table(spark, database, "top_tracks")


SCAN_SOURCE_TABLE_SQL = """
select track_name, track_id, artists_name, popularity, loaded_at, listener_id from top_tracks
"""


def sink_dated_batches(spark: SparkSession, root: str) -> DataFrame:
    """Land each successful response as a dated Parquet batch, then read
    the landed records back with their keys."""
    workspace = new_workspace(spark, "landing")
    ingest.land_responses(spark, read_table(spark, root, "top_track_responses"), f"{workspace}/stage")
    landed = read_stage(spark, f"{workspace}/stage", streaming=False)
    return landed.select("listener_id", "artists_name", "track_name", "track_id", "popularity", "file_path")


def sink_materialized_profile(spark: SparkSession, root: str) -> DataFrame:
    """Store the snapshot profile as a table of the intermediate layer."""
    lake = Lake(spark, new_workspace(spark, "models"))
    return models.build_snapshot_profile(
        lake, read_table(spark, root, "top_tracks"), read_table(spark, root, "audio_features")
    )


def typed_stage_columns(spark: SparkSession, root: str) -> DataFrame:
    """The four staged fields by name, typed: three texts and a whole number."""
    staged = read_table(spark, root, "staged_top_tracks").where(is_parquet_key("file_path"))
    return staged.select(
        F.col("track_name").cast("string"),
        F.col("track_id").cast("string"),
        F.col("artists_name").cast("string"),
        whole_number("popularity").alias("popularity"),
    )


TYPED_STAGE_COLUMNS_SQL = """
select track_name, track_id, artists_name, cast(round(popularity) as bigint) as popularity
from staged_top_tracks where ends_with(file_path, '.parquet')
"""


def rows_after_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Raw top-track rows strictly newer than the feature high-water mark."""
    return incremental.after_mark(read_table(spark, root, "top_tracks"), read_table(spark, root, "audio_features"))


ROWS_AFTER_HIGH_WATER_MARK_SQL = """
select track_name, track_id, artists_name, popularity, loaded_at, listener_id from top_tracks
where (select max(loaded_at) from audio_features) is null or loaded_at > (select max(loaded_at) from audio_features)
"""


def parsed_response_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct response's body parsed into its items (NULL when the
    body is not a JSON object with an items array)."""
    responses = read_table(spark, root, "top_track_responses").dropDuplicates(["response_id"])
    doc = parse_top_tracks_document("body")
    return responses.select(
        "response_id",
        "listener_id",
        doc["items"].alias("items"),
        F.coalesce(F.size(doc["items"]), F.lit(-1)).alias("item_count"),
    )


def joined_artist_names(spark: SparkSession, root: str) -> DataFrame:
    """Per item of each successful response: its artists joined by ', '."""
    items = resp.flatten_items(resp.successful_responses(read_table(spark, root, "top_track_responses")))
    return items.select("response_id", "item_rank", "artists_name")


JOINED_ARTIST_NAMES_SQL = """
with f as (""" + ingest.FLATTEN_TRACK_ITEMS_SQL + """)
select response_id, item_rank, artists_name from f
"""


def batch_stamps(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct staged key with the stamp found in it (NULL if none)."""
    staged = with_stamp(read_table(spark, root, "staged_top_tracks").select("file_path").distinct())
    return staged.select("file_path", "batch_stamp")


BATCH_STAMPS_SQL = """
select distinct file_path, nullif(regexp_extract(file_path, '[0-9]{8}_[0-9]{6}'), '') as batch_stamp
from staged_top_tracks
"""


def batch_stamp_times(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct staged key's stamp read as UTC wall-clock time."""
    staged = with_stamp(read_table(spark, root, "staged_top_tracks").select("file_path").distinct())
    return staged.select("file_path", "batch_stamp", F.col("stamp_loaded_at").alias("loaded_at"))


BATCH_STAMP_TIMES_SQL = """
select distinct file_path, nullif(regexp_extract(file_path, '[0-9]{8}_[0-9]{6}'), '') as batch_stamp,
       try_strptime(nullif(regexp_extract(file_path, '[0-9]{8}_[0-9]{6}'), ''), '%Y%m%d_%H%M%S') as loaded_at
from staged_top_tracks
"""


def feature_durations_in_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Each raw feature row's duration converted to seconds, unrounded."""
    features = read_table(spark, root, "audio_features")
    return features.select("track_id", "loaded_at", ms_to_seconds("duration_ms").alias("duration_seconds"))


FEATURE_DURATIONS_IN_SECONDS_SQL = """
select track_id, loaded_at, duration_ms / 1000.0 as duration_seconds from audio_features
"""
