"""Reports over the play log: activity, retention, sessions, tastes, charts.

Aggregations that join plays to a per-track or per-listener table first
count plays per key on the map side, so a hit track or a very active
listener turns into a handful of partial rows before any shuffle or join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlake.functions.calendar import day_of, hours_between, month_start, ntz_literal, week_start
from playlake.lake import Lake
from playlake.operators import ranking, sessions
from playlake.operators.features import latest_feature_row
from playlake.schemas import PLAYS
from playlake.session import new_workspace
from playlake.sources.tables import read_table

PLAY_COLUMNS = PLAYS.fieldNames()
# Default as-of time of the ranked reports (callers pass their own).
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)
# Range lengths, in days, of the short, medium and long top-track ranges.
SHORT_TERM_DAYS = 28
MEDIUM_TERM_DAYS = 182
LONG_TERM_DAYS = 365


def _plays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "plays")


# ---------------------------------------------------------------- activity

def daily_activity(plays: DataFrame) -> DataFrame:
    return (
        plays.groupBy(day_of("played_at").alias("day"))
        .agg(F.countDistinct("listener_id").alias("listeners"), F.count(F.lit(1)).alias("plays"))
    )


def daily_active_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listeners and plays per day of play (event time)."""
    return daily_activity(_plays(spark, root))


DAILY_ACTIVE_LISTENERS_SQL = """
select cast(played_at as date) as day, count(distinct listener_id) as listeners, count(*) as plays
from plays group by 1
"""


def daily_listening_time(plays: DataFrame) -> DataFrame:
    return plays.groupBy("listener_id", day_of("played_at").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum(F.coalesce(F.col("ms_played"), F.lit(0))).cast("bigint").alias("listened_ms"),
        F.countDistinct("track_id").alias("distinct_tracks"),
    )


def listener_daily_listening_time(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listening time and distinct tracks per listener and day."""
    return daily_listening_time(_plays(spark, root))


LISTENER_DAILY_LISTENING_TIME_SQL = """
select listener_id, cast(played_at as date) as day, count(*) as plays,
       cast(sum(coalesce(ms_played, 0)) as bigint) as listened_ms, count(distinct track_id) as distinct_tracks
from plays group by 1, 2
"""


def retention_cohorts(plays: DataFrame) -> DataFrame:
    """Of the listeners first seen in a week, how many play in each later week."""
    active = plays.select("listener_id", week_start("played_at").alias("week")).distinct()
    first = Window.partitionBy("listener_id")
    with_cohort = active.withColumn("cohort_week", F.min("week").over(first))
    offsets = with_cohort.select(
        "listener_id", "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    counts = offsets.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_listeners"))
    sizes = counts.where(F.col("week_offset") == 0).select("cohort_week", F.col("active_listeners").alias("cohort_size"))
    joined = counts.join(sizes, on="cohort_week")
    return joined.select(
        "cohort_week",
        "week_offset",
        "active_listeners",
        "cohort_size",
        (F.col("active_listeners") / F.col("cohort_size")).alias("retention"),
    )


def weekly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Share of each weekly cohort of new listeners active in each later week."""
    return retention_cohorts(_plays(spark, root))


WEEKLY_RETENTION_COHORTS_SQL = """
with a as (select distinct listener_id, cast(date_trunc('week', played_at) as date) as week from plays),
c as (select listener_id, min(week) as cohort_week from a group by 1),
o as (select c.cohort_week, cast(datediff('day', c.cohort_week, a.week) / 7 as integer) as week_offset, a.listener_id
      from a join c using (listener_id)),
s as (select cohort_week, count(*) as cohort_size from c group by 1)
select o.cohort_week, o.week_offset, count(*) as active_listeners, s.cohort_size,
       count(*) * 1.0 / s.cohort_size as retention
from o join s using (cohort_week) group by o.cohort_week, o.week_offset, s.cohort_size
"""


def monthly_product_activity(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    """Listeners, plays and time per subscription product and month.

    Plays are first reduced to one row per listener and month, which is then
    joined to the listener table (one row per listener).
    """
    per_listener = plays.groupBy("listener_id", month_start("played_at").alias("month")).agg(
        F.count(F.lit(1)).alias("_plays"), F.sum(F.coalesce(F.col("ms_played"), F.lit(0))).alias("_ms")
    )
    people = listeners.select("listener_id", F.coalesce(F.col("product"), F.lit("unknown")).alias("product"))
    joined = per_listener.join(people, on="listener_id")
    return joined.groupBy("product", "month").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.sum("_plays").cast("bigint").alias("plays"),
        F.sum("_ms").cast("bigint").alias("listened_ms"),
    )


def product_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Listeners, plays and listening time per subscription product and month."""
    return monthly_product_activity(_plays(spark, root), read_table(spark, root, "listeners"))


PRODUCT_MONTHLY_ACTIVITY_SQL = """
select coalesce(l.product, 'unknown') as product, cast(date_trunc('month', p.played_at) as date) as month,
       count(distinct p.listener_id) as listeners, count(*) as plays,
       cast(sum(coalesce(p.ms_played, 0)) as bigint) as listened_ms
from plays p join listeners l on p.listener_id = l.listener_id
group by 1, 2
"""


# ---------------------------------------------------------------- data quality

def repeated_plays(plays: DataFrame) -> DataFrame:
    counted = plays.groupBy(*PLAY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def duplicate_play_events(spark: SparkSession, root: str) -> DataFrame:
    """Play rows delivered more than once, with their number of copies."""
    return repeated_plays(_plays(spark, root))


DUPLICATE_PLAY_EVENTS_SQL = """
select listener_id, track_id, played_at, ms_played, client, received_at, count(*) as copies
from plays group by all having count(*) > 1
"""


def late_plays(plays: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    delay = hours_between("received_at", "played_at")
    return plays.where(delay > max_delay_hours).select(
        "listener_id", "track_id", "played_at", "received_at", delay.alias("delay_hours")
    )


def late_play_events(spark: SparkSession, root: str) -> DataFrame:
    """Plays that arrived more than a day after they happened."""
    return late_plays(_plays(spark, root))


LATE_PLAY_EVENTS_SQL = """
select listener_id, track_id, played_at, received_at,
       (epoch_us(received_at) - epoch_us(played_at)) / 3600000000.0 as delay_hours
from plays where (epoch_us(received_at) - epoch_us(played_at)) / 3600000000.0 > 24
"""


def distinct_plays(plays: DataFrame) -> DataFrame:
    """One row per distinct play row (all six columns; NULL equals NULL)."""
    return plays.select(*PLAY_COLUMNS).distinct()


def write_clean_plays(lake: Lake, plays: DataFrame) -> DataFrame:
    """Replace the clean play table, partitioned by play date."""
    clean = distinct_plays(plays).withColumn("play_date", day_of("played_at"))
    written = lake.replace_atomically(clean, "clean", "plays", partition_by=["play_date"])
    return written.select(*PLAY_COLUMNS)


def dedupe_plays(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean play table (partitioned by play date) in a fresh lake
    and return its rows."""
    lake = Lake(spark, new_workspace(spark, "clean-plays"))
    return write_clean_plays(lake, _plays(spark, root))


DEDUPE_PLAYS_SQL = """
select distinct listener_id, track_id, played_at, ms_played, client, received_at from plays
"""


# ---------------------------------------------------------------- sessions

def listening_sessions_of(plays: DataFrame, gap_minutes: int = 30) -> DataFrame:
    return sessions.sessionize(plays.select(*PLAY_COLUMNS), gap_minutes=gap_minutes, dedupe=True)


def listening_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions split by more than 30 minutes without a play."""
    return listening_sessions_of(_plays(spark, root))


LISTENING_SESSIONS_SQL = """
with d as (select distinct * from plays),
g as (
  select *, case when lag(played_at) over w is null
                   or epoch_us(played_at) - epoch_us(lag(played_at) over w) > 1800000000 then 1 else 0 end as nw
  from d window w as (partition by listener_id order by played_at)
),
s as (select *, sum(nw) over (partition by listener_id order by played_at rows unbounded preceding) as sid from g)
select listener_id, min(played_at) as session_start, max(played_at) as session_end, count(*) as plays,
       count(distinct track_id) as distinct_tracks, cast(sum(coalesce(ms_played, 0)) as bigint) as listened_ms
from s group by listener_id, sid
"""


# ---------------------------------------------------------------- tastes

def _play_counts(plays: DataFrame, *keys) -> DataFrame:
    return plays.where(F.col("track_id").isNotNull()).groupBy(*keys, "track_id").agg(F.count(F.lit(1)).alias("_n"))


def _weighted_mean(feature: str):
    value = F.col(feature)
    num = F.sum(value * F.col("_n"))
    den = F.sum(F.when(value.isNotNull(), F.col("_n")))
    return F.when(den > 0, num / den)


def taste_profile(plays: DataFrame, features: DataFrame) -> DataFrame:
    """Play-weighted mean features per listener, from each track's latest row."""
    latest = latest_feature_row(features).select("track_id", "energy", "danceability", "valence", "tempo")
    counts = _play_counts(plays, "listener_id").join(latest, on="track_id")
    return counts.groupBy("listener_id").agg(
        F.sum("_n").cast("bigint").alias("matched_plays"),
        _weighted_mean("energy").alias("avg_energy"),
        _weighted_mean("danceability").alias("avg_danceability"),
        _weighted_mean("valence").alias("avg_valence"),
        _weighted_mean("tempo").alias("avg_tempo"),
    )


def listener_taste_profile(spark: SparkSession, root: str) -> DataFrame:
    """Play-weighted mean audio features of everything each listener played."""
    return taste_profile(_plays(spark, root), read_table(spark, root, "audio_features"))


_LATEST_FEATURES_CTE = """
latest as (
  select * from (
    select *, row_number() over (partition by track_id order by loaded_at desc nulls last,
        danceability desc nulls last, energy desc nulls last, key desc nulls last, loudness desc nulls last,
        mode desc nulls last, speechiness desc nulls last, acousticness desc nulls last,
        instrumentalness desc nulls last, liveness desc nulls last, valence desc nulls last,
        tempo desc nulls last, duration_ms desc nulls last, time_signature desc nulls last) as rn
    from audio_features where track_id is not null
  ) where rn = 1
)
"""

LISTENER_TASTE_PROFILE_SQL = "with " + _LATEST_FEATURES_CTE + """
select p.listener_id, count(*) as matched_plays, avg(f.energy) as avg_energy,
       avg(f.danceability) as avg_danceability, avg(f.valence) as avg_valence, avg(f.tempo) as avg_tempo
from plays p join latest f on p.track_id = f.track_id
group by 1
"""


def hourly_mood(plays: DataFrame, features: DataFrame) -> DataFrame:
    """Plays, matched plays and mean energy/valence per hour of day."""
    hour = F.hour("played_at").alias("hour")
    totals = plays.groupBy(hour).agg(F.count(F.lit(1)).alias("plays"))
    latest = latest_feature_row(features).select("track_id", "energy", "valence")
    counts = _play_counts(plays, hour).join(latest, on="track_id")
    matched = counts.groupBy("hour").agg(
        F.sum("_n").cast("bigint").alias("matched_plays"),
        _weighted_mean("energy").alias("avg_energy"),
        _weighted_mean("valence").alias("avg_valence"),
    )
    joined = totals.join(matched, on="hour", how="left")
    return joined.select(
        F.col("hour").cast("int").alias("hour"),
        "plays",
        F.coalesce(F.col("matched_plays"), F.lit(0)).cast("bigint").alias("matched_plays"),
        "avg_energy",
        "avg_valence",
    )


def hourly_listening_profile(spark: SparkSession, root: str) -> DataFrame:
    """Plays and mean energy and valence of listening by hour of day."""
    return hourly_mood(_plays(spark, root), read_table(spark, root, "audio_features"))


HOURLY_LISTENING_PROFILE_SQL = "with " + _LATEST_FEATURES_CTE + """
select cast(hour(p.played_at) as integer) as hour, count(*) as plays, count(f.track_id) as matched_plays,
       avg(f.energy) as avg_energy, avg(f.valence) as avg_valence
from plays p left join latest f on p.track_id = f.track_id
group by 1
"""


def skip_rates(plays: DataFrame, skip_ms: int = 30_000) -> DataFrame:
    rows = plays.where(F.col("track_id").isNotNull() & F.col("ms_played").isNotNull())
    agg = rows.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(F.col("ms_played") < skip_ms, 1)).alias("skips"),
    )
    return agg.select("track_id", "plays", "skips", (F.col("skips") / F.col("plays")).alias("skip_rate"))


def track_skip_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each track's plays stopped within the first 30 seconds."""
    return skip_rates(_plays(spark, root))


TRACK_SKIP_RATE_SQL = """
select track_id, count(*) as plays, count(*) filter (where ms_played < 30000) as skips,
       count(*) filter (where ms_played < 30000) * 1.0 / count(*) as skip_rate
from plays where track_id is not null and ms_played is not null group by 1
"""


# ---------------------------------------------------------------- rankings

def country_chart(plays: DataFrame, listeners: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` tracks by plays per listener country ('gb' and 'GB' agree)."""
    per_listener = _play_counts(plays, "listener_id")
    country = F.upper(F.trim(F.col("country")))
    people = listeners.select(
        "listener_id",
        F.when(country.isNull() | (country == ""), F.lit("UNKNOWN")).otherwise(country).alias("country"),
    )
    counts = per_listener.join(people, on="listener_id").groupBy("country", "track_id").agg(
        F.sum("_n").cast("bigint").alias("play_count")
    )
    return ranking.top_k(counts, ["country"], "play_count", "track_id", k).select(
        "country", "rank", "track_id", "play_count"
    )


def country_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Top ten tracks by plays in each listener country."""
    return country_chart(_plays(spark, root), read_table(spark, root, "listeners"))


COUNTRY_TOP_TRACKS_SQL = """
with c as (
  select case when upper(trim(l.country)) is null or upper(trim(l.country)) = '' then 'UNKNOWN'
              else upper(trim(l.country)) end as country, p.track_id, count(*) as play_count
  from plays p join listeners l on p.listener_id = l.listener_id
  where p.track_id is not null group by 1, 2
), r as (select *, row_number() over (partition by country order by play_count desc, track_id) as rank from c)
select country, cast(rank as integer) as rank, track_id, play_count from r where rank <= 10
"""


def top_tracks_in_range(plays: DataFrame, as_of: dt.datetime, days: int, k: int = 25) -> DataFrame:
    """Each listener's top ``k`` tracks by plays in ``[as_of - days, as_of)``."""
    end = ntz_literal(as_of)
    start = ntz_literal(as_of - dt.timedelta(days=days))
    rows = plays.where(F.col("track_id").isNotNull() & (F.col("played_at") >= start) & (F.col("played_at") < end))
    return ranking.count_top_k(rows, ["listener_id"], "track_id", k)


def listener_top_tracks_short_term(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each listener's top 25 tracks by plays over the 28 days before ``as_of``."""
    return top_tracks_in_range(_plays(spark, root), as_of, SHORT_TERM_DAYS)


def listener_top_tracks_medium_term(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each listener's top 25 tracks by plays over the 182 days before ``as_of``."""
    return top_tracks_in_range(_plays(spark, root), as_of, MEDIUM_TERM_DAYS)


def listener_top_tracks_long_term(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each listener's top 25 tracks by plays over the 365 days before ``as_of``."""
    return top_tracks_in_range(_plays(spark, root), as_of, LONG_TERM_DAYS)


def _top_tracks_sql(days: int) -> str:
    return f"""
with c as (
  select listener_id, track_id, count(*) as play_count from plays
  where track_id is not null and played_at >= timestamp '2025-01-01 00:00:00' - interval {days} days
    and played_at < timestamp '2025-01-01 00:00:00'
  group by 1, 2
), r as (select *, row_number() over (partition by listener_id order by play_count desc, track_id) as rank from c)
select listener_id, cast(rank as integer) as rank, track_id, play_count from r where rank <= 25
"""


LISTENER_TOP_TRACKS_SHORT_TERM_SQL = _top_tracks_sql(SHORT_TERM_DAYS)
LISTENER_TOP_TRACKS_MEDIUM_TERM_SQL = _top_tracks_sql(MEDIUM_TERM_DAYS)
LISTENER_TOP_TRACKS_LONG_TERM_SQL = _top_tracks_sql(LONG_TERM_DAYS)


def track_genres(csv_rows: DataFrame) -> DataFrame:
    """One genre per track of the fallback file: the most common trimmed,
    lower-cased, non-empty genre among its distinct rows; ties by name."""
    tid = F.trim(F.col("track_id"))
    genre = F.lower(F.trim(F.col("genre")))
    rows = (
        csv_rows.where(tid != F.lit("track_id"))
        .select(tid.alias("track_id"), genre.alias("genre"), *[c for c in csv_rows.columns if c not in ("track_id", "genre")])
        .distinct()
        .where(F.col("genre").isNotNull() & (F.col("genre") != ""))
    )
    counts = rows.groupBy("track_id", "genre").agg(F.count(F.lit(1)).alias("_n"))
    return ranking.top_k(counts, ["track_id"], "_n", "genre", 1).select("track_id", "genre")


def genre_mix(plays: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """Each listener's plays per genre and their share of the listener's plays."""
    per_track = _play_counts(plays, "listener_id")
    genres = track_genres(csv_rows)
    tagged = per_track.join(genres, on="track_id", how="left").select(
        "listener_id", F.coalesce(F.col("genre"), F.lit("unknown")).alias("genre"), "_n"
    )
    counts = tagged.groupBy("listener_id", "genre").agg(F.sum("_n").cast("bigint").alias("plays"))
    totals = counts.groupBy("listener_id").agg(F.sum("plays").alias("_total"))
    return counts.join(totals, on="listener_id").select(
        "listener_id", "genre", "plays", (F.col("plays") / F.col("_total")).alias("share")
    )


def listener_genre_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each listener's plays per genre, genres from the fallback file."""
    return genre_mix(_plays(spark, root), read_table(spark, root, "feature_csv"))


LISTENER_GENRE_MIX_SQL = """
with rows as (
  select distinct trim(track_id) as track_id, lower(trim(genre)) as genre, track_name, artists, popularity, tempo,
         energy, danceability, loudness, valence, acousticness, instrumentalness, liveness, speechiness, key, mode,
         duration_ms, time_signature
  from feature_csv where trim(track_id) <> 'track_id'
), g as (
  select track_id, genre, count(*) as n from rows where genre is not null and genre <> '' group by 1, 2
), best as (
  select track_id, genre from (
    select *, row_number() over (partition by track_id order by n desc, genre) as rk from g) where rk = 1
), c as (
  select p.listener_id, coalesce(b.genre, 'unknown') as genre, count(*) as plays
  from plays p left join best b on p.track_id = b.track_id
  where p.track_id is not null group by 1, 2
)
select listener_id, genre, plays, plays * 1.0 / sum(plays) over (partition by listener_id) as share from c
"""
