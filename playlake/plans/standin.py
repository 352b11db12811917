"""Stand-in music tables derived from the shared order, part and event tables.

Useful where only the generic benchmark tables exist: each ship date of an
order line becomes a snapshot of tracks, parts become tracks with audio
features, and click events become plays.  The feature values use
power-of-two divisors so sums are exact in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators import incremental, ranking
from playlake.plans import models
from playlake.sources.tables import read_table


def track_id_of(k: str | Column) -> Column:
    """``trk`` followed by the key zero-padded to six digits."""
    c = F.col(k) if isinstance(k, str) else k
    number = c.cast("string")
    return F.concat(F.lit("trk"), F.lpad(number, F.greatest(F.length(number), F.lit(6)), F.lit("0")))


def standin_tracks(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    lines = lineitem.select("l_partkey", "l_quantity", "l_shipdate")
    parts = part.select(F.col("p_partkey").alias("l_partkey"), "p_name", "p_brand", "p_type")
    joined = lines.join(parts, on="l_partkey")
    return joined.select(
        F.col("p_name").alias("track_name"),
        track_id_of("l_partkey").alias("track_id"),
        F.concat_ws(", ", "p_brand", "p_type").alias("artists_name"),
        (F.col("l_quantity") * 2).cast("bigint").alias("popularity"),
        F.col("l_shipdate").cast("timestamp_ntz").alias("loaded_at"),
        F.lit(None).cast("bigint").alias("listener_id"),
    )


def standin_features(part: DataFrame) -> DataFrame:
    k = F.col("p_partkey")
    size = F.col("p_size")
    base = part.select("p_partkey", "p_size")
    first = base.where(k % 10 != 0).withColumn("loaded_at", F.lit("2001-01-01 00:00:00").cast("timestamp_ntz"))
    second = base.where(k % 50 == 1).withColumn("loaded_at", F.lit("2001-06-01 00:00:00").cast("timestamp_ntz"))
    rows = first.unionByName(second)
    return rows.select(
        track_id_of(k).alias("track_id"),
        ((k % 64) / 64).cast("double").alias("danceability"),
        (size / 64).cast("double").alias("energy"),
        (k % 12).cast("int").alias("key"),
        (-(k % 240) / 4).cast("double").alias("loudness"),
        (k % 2).cast("int").alias("mode"),
        ((k % 16) / 64).cast("double").alias("speechiness"),
        ((k % 32) / 32).cast("double").alias("acousticness"),
        ((k % 8) / 8).cast("double").alias("instrumentalness"),
        ((k * 7 % 128) / 128).cast("double").alias("liveness"),
        ((k * 3 % 64) / 64).cast("double").alias("valence"),
        F.when(k % 17 != 0, 60 + (k % 560) / 4).cast("double").alias("tempo"),
        (120000 + size * 3000 + k % 1000).cast("bigint").alias("duration_ms"),
        (3 + k % 3).cast("int").alias("time_signature"),
        "loaded_at",
    )


def standin_plays(events: DataFrame) -> DataFrame:
    k = F.get_json_object("props", "$.k")
    return events.select(
        F.col("user_id").alias("listener_id"),
        F.when(k.isNotNull(), track_id_of(k)).alias("track_id"),
        F.col("ts").cast("timestamp_ntz").alias("played_at"),
    )


def snapshot_audio_profile_standin(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot audio profile on the stand-in music tables."""
    tracks = standin_tracks(read_table(spark, root, "lineitem"), read_table(spark, root, "part"))
    return models.snapshot_profile(tracks, standin_features(read_table(spark, root, "part")))


def pending_track_loads_standin(spark: SparkSession, root: str) -> DataFrame:
    """Pending enrichment pairs on the stand-in music tables."""
    tracks = standin_tracks(read_table(spark, root, "lineitem"), read_table(spark, root, "part"))
    return incremental.pending_track_loads(tracks, standin_features(read_table(spark, root, "part")))


def listener_top_tracks_standin(spark: SparkSession, root: str) -> DataFrame:
    """Top 25 tracks per listener over 28 days on the stand-in play log."""
    plays = standin_plays(read_table(spark, root, "events"))
    as_of = F.lit("2024-01-31 00:00:00").cast("timestamp_ntz")
    window = plays.where(
        F.col("track_id").isNotNull()
        & (F.col("played_at") >= as_of - F.expr("INTERVAL 28 DAYS"))
        & (F.col("played_at") < as_of)
    )
    return ranking.count_top_k(window, ["listener_id"], "track_id", 25)


_STANDIN_CTES = """
with tracks as (
  select concat('trk', lpad(cast(l_partkey as varchar), cast(greatest(6, length(cast(l_partkey as varchar))) as integer), '0')) as track_id,
         cast(l_quantity * 2 as bigint) as popularity, cast(l_shipdate as timestamp) as loaded_at
  from lineitem join part on l_partkey = p_partkey
), fbase as (
  select p_partkey k, p_size, timestamp '2001-01-01 00:00:00' loaded_at from part where p_partkey % 10 <> 0
  union all
  select p_partkey k, p_size, timestamp '2001-06-01 00:00:00' loaded_at from part where p_partkey % 50 = 1
), features as (
  select concat('trk', lpad(cast(k as varchar), cast(greatest(6, length(cast(k as varchar))) as integer), '0')) as track_id,
         (k % 64) / 64 as danceability, p_size / 64 as energy, -(k % 240) / 4 as loudness,
         (k % 16) / 64 as speechiness, (k * 7 % 128) / 128 as liveness,
         case when k % 17 <> 0 then 60 + (k % 560) / 4 end as tempo,
         120000 + p_size * 3000 + k % 1000 as duration_ms, loaded_at
  from fbase
)
"""

SNAPSHOT_AUDIO_PROFILE_STANDIN_SQL = _STANDIN_CTES + """
select t.loaded_at,
       avg(t.popularity) as avg_popularity,
       avg(f.danceability) as avg_danceability,
       avg(f.energy) as avg_energy,
       avg(f.loudness) as avg_loudness,
       avg(f.speechiness) as avg_speechiness,
       avg(f.tempo) as avg_tempo,
       avg(f.liveness) as avg_liveness,
       avg(f.duration_ms) / 1000.0 as avg_duration_seconds
from tracks t left join features f on t.track_id = f.track_id
group by t.loaded_at
"""

PENDING_TRACK_LOADS_STANDIN_SQL = _STANDIN_CTES + """
select distinct track_id, loaded_at from tracks
where (select max(loaded_at) from features) is null
   or loaded_at > (select max(loaded_at) from features)
"""

LISTENER_TOP_TRACKS_STANDIN_SQL = """
with plays as (
  select user_id as listener_id,
         case when json_extract_string(props, '$.k') is not null
              then concat('trk', lpad(json_extract_string(props, '$.k'), cast(greatest(6, length(json_extract_string(props, '$.k'))) as integer), '0')) end as track_id,
         ts as played_at
  from events
), c as (
  select listener_id, track_id, count(*) as play_count from plays
  where track_id is not null and played_at >= timestamp '2024-01-31 00:00:00' - interval 28 days
    and played_at < timestamp '2024-01-31 00:00:00'
  group by 1, 2
), r as (
  select *, row_number() over (partition by listener_id order by play_count desc, track_id) as rank from c
)
select listener_id, cast(rank as integer) as rank, track_id, play_count from r where rank <= 25
"""
