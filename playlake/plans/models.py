"""Warehouse models: staging projections, enriched rows and audio profiles.

The flagship is the snapshot audio profile: for every snapshot time of the
raw top-tracks table, the mean popularity and audio features of its tracks,
where a track counts once per stored feature row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlake.functions.calendar import week_start
from playlake.lake import Lake
from playlake.operators import profiles
from playlake.operators.features import latest_feature_rows_with_ties
from playlake.schemas import AUDIO_FEATURES
from playlake.session import new_workspace
from playlake.sources.tables import read_table

STG_TOP_TRACKS_COLUMNS = ["track_id", "track_name", "artists_name", "popularity", "loaded_at", "listener_id"]


# ---------------------------------------------------------------- staging

def stage_top_tracks(tracks: DataFrame) -> DataFrame:
    """Staging model of the raw top tracks: a projection, nothing dropped."""
    return tracks.select(*STG_TOP_TRACKS_COLUMNS)


def stage_audio_features(features: DataFrame) -> DataFrame:
    """Staging model of raw features: the 15 known columns, bound by name."""
    return features.select(*AUDIO_FEATURES.fieldNames())


def stg_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Staging projection of the raw top-tracks table, stored and read back."""
    lake = Lake(spark, new_workspace(spark, "staging"))
    return lake.replace_atomically(stage_top_tracks(read_table(spark, root, "top_tracks")), "staging", "stg_top_tracks")


def stg_audio_features(spark: SparkSession, root: str) -> DataFrame:
    """Staging projection of the raw feature table, stored and read back."""
    lake = Lake(spark, new_workspace(spark, "staging"))
    staged = stage_audio_features(read_table(spark, root, "audio_features"))
    return lake.replace_atomically(staged, "staging", "stg_audio_features")


def build_staging(lake: Lake, tracks: DataFrame, features: DataFrame) -> dict[str, DataFrame]:
    """Rebuild both staging tables (each replaced whole on every run)."""
    return {
        "stg_top_tracks": lake.replace_atomically(stage_top_tracks(tracks), "staging", "stg_top_tracks"),
        "stg_audio_features": lake.replace_atomically(
            stage_audio_features(features), "staging", "stg_audio_features"
        ),
    }


STG_TOP_TRACKS_SQL = """
select track_id, track_name, artists_name, popularity, loaded_at, listener_id from top_tracks
"""

STG_AUDIO_FEATURES_SQL = """
select track_id, danceability, energy, key, loudness, mode, speechiness, acousticness,
       instrumentalness, liveness, valence, tempo, duration_ms, time_signature, loaded_at
from audio_features
"""


# ---------------------------------------------------------------- enriched rows

def join_tracks_features(spark: SparkSession, root: str) -> DataFrame:
    """Every raw top-tracks row with the features of each of its feature rows."""
    return profiles.join_tracks_features(read_table(spark, root, "top_tracks"), read_table(spark, root, "audio_features"))


TRACKS_JOINED_TO_FEATURES_SQL = """
select t.listener_id, t.track_id, t.popularity, t.loaded_at,
       f.danceability, f.energy, f.key, f.loudness, f.mode, f.speechiness, f.acousticness,
       f.instrumentalness, f.liveness, f.valence, f.tempo, f.duration_ms, f.time_signature
from top_tracks t left join audio_features f on t.track_id = f.track_id
"""


# ---------------------------------------------------------------- profiles

def snapshot_profile(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Mean popularity and audio features of each snapshot (``loaded_at``).

    Listeners sharing a ``loaded_at`` form one snapshot, NULL is a group, and
    there is no calendar bucketing.
    """
    return profiles.audio_profile(tracks, features, ["loaded_at"])


def snapshot_audio_profile(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: mean popularity and audio features of every snapshot, stored
    as a table of the intermediate layer and read back."""
    lake = Lake(spark, new_workspace(spark, "profile"))
    return build_snapshot_profile(lake, read_table(spark, root, "top_tracks"), read_table(spark, root, "audio_features"))


def build_snapshot_profile(lake: Lake, tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Replace the profile table of the intermediate layer with a fresh build."""
    return lake.replace_atomically(snapshot_profile(tracks, features), "inter", "snapshot_audio_profile")


SNAPSHOT_AUDIO_PROFILE_SQL = """
select t.loaded_at,
       avg(t.popularity) as avg_popularity,
       avg(f.danceability) as avg_danceability,
       avg(f.energy) as avg_energy,
       avg(f.loudness) as avg_loudness,
       avg(f.speechiness) as avg_speechiness,
       avg(f.tempo) as avg_tempo,
       avg(f.liveness) as avg_liveness,
       avg(f.duration_ms) / 1000.0 as avg_duration_seconds
from top_tracks t left join audio_features f on t.track_id = f.track_id
group by t.loaded_at
"""


def listener_profile(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """The snapshot profile per listener as well as snapshot time."""
    sums = profiles.profile_sums(tracks, features, ["listener_id", "loaded_at"])
    return sums.select(
        "listener_id", "loaded_at", F.col("_rows").cast("bigint").alias("track_rows"), *profiles.profile_columns()
    )


def listener_snapshot_profile(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot audio profile per listener and snapshot time."""
    return listener_profile(read_table(spark, root, "top_tracks"), read_table(spark, root, "audio_features"))


LISTENER_SNAPSHOT_PROFILE_SQL = """
select t.listener_id, t.loaded_at, count(*) as track_rows,
       avg(t.popularity) as avg_popularity,
       avg(f.danceability) as avg_danceability,
       avg(f.energy) as avg_energy,
       avg(f.loudness) as avg_loudness,
       avg(f.speechiness) as avg_speechiness,
       avg(f.tempo) as avg_tempo,
       avg(f.liveness) as avg_liveness,
       avg(f.duration_ms) / 1000.0 as avg_duration_seconds
from top_tracks t left join audio_features f on t.track_id = f.track_id
group by t.listener_id, t.loaded_at
"""


def weekly_profile(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Weekly profile per listener: sums per snapshot, rolled up per week.

    Rolling additive sums up from the snapshot grain counts the week's
    snapshots as rows, with no distinct aggregate.
    """
    known = tracks.where(F.col("listener_id").isNotNull() & F.col("loaded_at").isNotNull())
    per_snapshot = profiles.profile_sums(known, features, ["listener_id", "loaded_at"])
    weekly = profiles.rollup_sums(
        per_snapshot.withColumn("week_start", week_start("loaded_at")),
        ["listener_id", "week_start"],
        extra=[F.count(F.lit(1)).alias("snapshots")],
    )
    return weekly.select("listener_id", "week_start", "snapshots", *profiles.profile_columns())


def weekly_listener_profile(spark: SparkSession, root: str) -> DataFrame:
    """Audio profile per listener and calendar week, rolled up from snapshots."""
    return weekly_profile(read_table(spark, root, "top_tracks"), read_table(spark, root, "audio_features"))


WEEKLY_LISTENER_PROFILE_SQL = """
select t.listener_id, cast(date_trunc('week', t.loaded_at) as date) as week_start,
       count(distinct t.loaded_at) as snapshots,
       avg(t.popularity) as avg_popularity,
       avg(f.danceability) as avg_danceability,
       avg(f.energy) as avg_energy,
       avg(f.loudness) as avg_loudness,
       avg(f.speechiness) as avg_speechiness,
       avg(f.tempo) as avg_tempo,
       avg(f.liveness) as avg_liveness,
       avg(f.duration_ms) / 1000.0 as avg_duration_seconds
from top_tracks t left join audio_features f on t.track_id = f.track_id
where t.listener_id is not null and t.loaded_at is not null
group by 1, 2
"""


def profile_drift(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Change of each listener's mean energy, danceability and tempo
    from one snapshot to the next."""
    known = tracks.where(F.col("listener_id").isNotNull() & F.col("loaded_at").isNotNull())
    sums = profiles.profile_sums(
        known, features, ["listener_id", "loaded_at"], measures=["energy", "danceability", "tempo"], with_popularity=False
    )
    means = sums.select(
        "listener_id",
        "loaded_at",
        profiles.mean_of("energy").alias("e"),
        profiles.mean_of("danceability").alias("d"),
        profiles.mean_of("tempo").alias("t"),
    )
    w = Window.partitionBy("listener_id").orderBy("loaded_at")
    lagged = means.select(
        "*",
        F.lag("loaded_at").over(w).alias("prev_loaded_at"),
        F.lag("e").over(w).alias("pe"),
        F.lag("d").over(w).alias("pd"),
        F.lag("t").over(w).alias("pt"),
    )
    return lagged.where(F.col("prev_loaded_at").isNotNull()).select(
        "listener_id",
        "loaded_at",
        "prev_loaded_at",
        (F.col("e") - F.col("pe")).alias("delta_energy"),
        (F.col("d") - F.col("pd")).alias("delta_danceability"),
        (F.col("t") - F.col("pt")).alias("delta_tempo"),
    )


def listener_profile_drift(spark: SparkSession, root: str) -> DataFrame:
    """Change of each listener's mean energy, danceability and tempo between snapshots."""
    return profile_drift(read_table(spark, root, "top_tracks"), read_table(spark, root, "audio_features"))


LISTENER_PROFILE_DRIFT_SQL = """
with m as (
  select t.listener_id, t.loaded_at, avg(f.energy) e, avg(f.danceability) d, avg(f.tempo) tp
  from top_tracks t left join audio_features f on t.track_id = f.track_id
  where t.listener_id is not null and t.loaded_at is not null
  group by 1, 2
), l as (
  select *, lag(loaded_at) over (partition by listener_id order by loaded_at) prev_loaded_at,
         lag(e) over (partition by listener_id order by loaded_at) pe,
         lag(d) over (partition by listener_id order by loaded_at) pd,
         lag(tp) over (partition by listener_id order by loaded_at) pt
  from m
)
select listener_id, loaded_at, prev_loaded_at, e - pe as delta_energy, d - pd as delta_danceability,
       tp - pt as delta_tempo
from l where prev_loaded_at is not null
"""


def latest_features_profile(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Snapshot profile counting each track with its newest feature rows only."""
    return profiles.audio_profile(tracks, latest_feature_rows_with_ties(features), ["loaded_at"])


def snapshot_profile_latest_features(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot profile using only each track's newest feature rows."""
    return latest_features_profile(read_table(spark, root, "top_tracks"), read_table(spark, root, "audio_features"))


SNAPSHOT_PROFILE_LATEST_FEATURES_SQL = """
with d as (select distinct * from audio_features where track_id is not null),
m as (select track_id, max(loaded_at) mx from d group by track_id),
f as (select d.* from d join m on d.track_id = m.track_id and d.loaded_at is not distinct from m.mx)
select t.loaded_at,
       avg(t.popularity) as avg_popularity,
       avg(f.danceability) as avg_danceability,
       avg(f.energy) as avg_energy,
       avg(f.loudness) as avg_loudness,
       avg(f.speechiness) as avg_speechiness,
       avg(f.tempo) as avg_tempo,
       avg(f.liveness) as avg_liveness,
       avg(f.duration_ms) / 1000.0 as avg_duration_seconds
from top_tracks t left join f on t.track_id = f.track_id
group by t.loaded_at
"""


def feature_coverage(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Share of each snapshot's track rows whose track has any feature row.

    The feature side is reduced to distinct track ids first, so the join
    cannot fan out; a semi-join flag is carried as a column.
    """
    known = features.where(F.col("track_id").isNotNull()).select("track_id").distinct().withColumn("_hit", F.lit(1))
    flagged = tracks.select("loaded_at", "track_id").join(known, on="track_id", how="left")
    agg = flagged.groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("track_rows"), F.count("_hit").alias("matched_rows")
    )
    return agg.select("loaded_at", "track_rows", "matched_rows", (F.col("matched_rows") / F.col("track_rows")).alias("coverage"))


def feature_coverage_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Share of each snapshot's track rows whose track has any feature row."""
    return feature_coverage(read_table(spark, root, "top_tracks"), read_table(spark, root, "audio_features"))


FEATURE_COVERAGE_BY_SNAPSHOT_SQL = """
with k as (select distinct track_id from audio_features where track_id is not null)
select t.loaded_at, count(*) as track_rows, count(k.track_id) as matched_rows,
       count(k.track_id) * 1.0 / count(*) as coverage
from top_tracks t left join k on t.track_id = k.track_id
group by t.loaded_at
"""
