"""Reports over the loaded top-track snapshots and fetched top lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlake.functions.calendar import day_of, ntz_literal
from playlake.lake import Lake
from playlake.operators import ranking
from playlake.operators import responses as resp
from playlake.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)


def _tracks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "top_tracks")


def _known(tracks: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return tracks.where(cond)


# ---------------------------------------------------------------- snapshots

def record_counts(tracks: DataFrame) -> DataFrame:
    return tracks.groupBy("listener_id", "loaded_at").agg(F.count(F.lit(1)).alias("record_count"))


def snapshot_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (listener, snapshot) of the raw table; NULLs form groups."""
    return record_counts(_tracks(spark, root))


SNAPSHOT_RECORD_COUNTS_SQL = """
select listener_id, loaded_at, count(*) as record_count from top_tracks group by 1, 2
"""


def daily_chart(tracks: DataFrame, k: int = 50) -> DataFrame:
    """Per day, the tracks found in the most listeners' top lists."""
    rows = _known(tracks, "track_id", "listener_id", "loaded_at")
    pairs = rows.select(day_of("loaded_at").alias("day"), "track_id", "listener_id").distinct()
    counts = pairs.groupBy("day", "track_id").agg(F.count(F.lit(1)).alias("listeners"))
    return ranking.top_k(counts, ["day"], "listeners", "track_id", k).select("day", "rank", "track_id", "listeners")


def global_top_tracks_chart(spark: SparkSession, root: str) -> DataFrame:
    """Daily chart of the 50 tracks found in the most listeners' top lists."""
    return daily_chart(_tracks(spark, root))


GLOBAL_TOP_TRACKS_CHART_SQL = """
with c as (
  select cast(loaded_at as date) as day, track_id, count(distinct listener_id) as listeners
  from top_tracks where track_id is not null and listener_id is not null and loaded_at is not null
  group by 1, 2
), r as (select *, row_number() over (partition by day order by listeners desc, track_id) as rank from c)
select day, cast(rank as integer) as rank, track_id, listeners from r where rank <= 50
"""


def daily_popularity(tracks: DataFrame) -> DataFrame:
    rows = _known(tracks, "track_id", "loaded_at")
    return rows.groupBy("track_id", day_of("loaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("popularity").alias("avg_popularity"),
        F.min("popularity").alias("min_popularity"),
        F.max("popularity").alias("max_popularity"),
    )


def daily_track_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Observations and popularity statistics of each track per day of loading."""
    return daily_popularity(_tracks(spark, root))


DAILY_TRACK_POPULARITY_SQL = """
select track_id, cast(loaded_at as date) as day, count(*) as observations, avg(popularity) as avg_popularity,
       min(popularity) as min_popularity, max(popularity) as max_popularity
from top_tracks where track_id is not null and loaded_at is not null group by 1, 2
"""


def first_seen(tracks: DataFrame) -> DataFrame:
    """First and last snapshot of each track, its snapshots and listeners."""
    rows = _known(tracks, "track_id", "loaded_at").select("track_id", "listener_id", "loaded_at").distinct()
    return rows.groupBy("track_id").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count(F.lit(1)).alias("snapshots"),
        F.countDistinct("listener_id").alias("listeners"),
    )


def track_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last snapshot of each track, with snapshot and listener counts."""
    return first_seen(_tracks(spark, root))


TRACK_FIRST_SEEN_SQL = """
with d as (select distinct track_id, listener_id, loaded_at from top_tracks
           where track_id is not null and loaded_at is not null)
select track_id, min(loaded_at) as first_loaded_at, max(loaded_at) as last_loaded_at, count(*) as snapshots,
       count(distinct listener_id) as listeners
from d group by 1
"""


def cooccurring_pairs(tracks: DataFrame, min_snapshots: int = 5) -> DataFrame:
    """Pairs of tracks found together in at least ``min_snapshots`` snapshots.

    A pair can only reach the threshold if each of its tracks is in that many
    snapshots, so rarer tracks are dropped before the pairs are formed.  The
    self-join is on the snapshot key; adaptive execution splits a snapshot
    that is far larger than the rest across tasks.
    """
    member = _known(tracks, "track_id", "listener_id", "loaded_at").select("listener_id", "loaded_at", "track_id").distinct()
    frequent = member.groupBy("track_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_snapshots)
    kept = member.join(frequent.select("track_id"), on="track_id", how="left_semi")
    a = kept.select("listener_id", "loaded_at", F.col("track_id").alias("track_a"))
    b = kept.select("listener_id", "loaded_at", F.col("track_id").alias("track_b"))
    pairs = a.join(b, on=["listener_id", "loaded_at"]).where(F.col("track_a") < F.col("track_b"))
    counts = pairs.groupBy("track_a", "track_b").agg(F.count(F.lit(1)).alias("snapshots"))
    return counts.where(F.col("snapshots") >= min_snapshots)


def track_cooccurrence_in_top_lists(spark: SparkSession, root: str) -> DataFrame:
    """Track pairs found together in at least five listener snapshots."""
    return cooccurring_pairs(_tracks(spark, root))


TRACK_COOCCURRENCE_IN_TOP_LISTS_SQL = """
with m as (select distinct listener_id, loaded_at, track_id from top_tracks
           where track_id is not null and listener_id is not null and loaded_at is not null)
select a.track_id as track_a, b.track_id as track_b, count(*) as snapshots
from m a join m b on a.listener_id = b.listener_id and a.loaded_at = b.loaded_at and a.track_id < b.track_id
group by 1, 2 having count(*) >= 5
"""


def missing_features(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Tracks with no feature row at all, with their first snapshot."""
    per_track = _known(tracks, "track_id").groupBy("track_id").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.countDistinct("loaded_at").alias("snapshots"),
        F.count(F.lit(1)).alias("track_rows"),
    )
    covered = features.where(F.col("track_id").isNotNull()).select("track_id")
    return per_track.join(covered, on="track_id", how="left_anti")


def tracks_missing_features(spark: SparkSession, root: str) -> DataFrame:
    """Tracks of the raw table with no feature row at all."""
    return missing_features(_tracks(spark, root), read_table(spark, root, "audio_features"))


TRACKS_MISSING_FEATURES_SQL = """
select track_id, min(loaded_at) as first_loaded_at, count(distinct loaded_at) as snapshots, count(*) as track_rows
from top_tracks t
where track_id is not null and not exists (select 1 from audio_features f where f.track_id = t.track_id)
group by 1
"""


def attribute_values(tracks: DataFrame) -> DataFrame:
    """The (name, artists) value of each track at each snapshot time: the
    least pair in binary order when a snapshot disagrees with itself."""
    rows = _known(tracks, "track_id", "track_name", "loaded_at")
    least = F.min(F.struct("track_name", "artists_name")).alias("v")
    return rows.groupBy("track_id", "loaded_at").agg(least)


def attribute_versions(tracks: DataFrame) -> DataFrame:
    """Slowly changing history of each track's name and artist credit.

    A hit track can sit in a huge number of snapshots, so the walk over its
    snapshot times is done in two levels: change points are found inside
    each (track, day), and the first value of a day is compared with the last
    value of the track's previous active day, taken from a per-track window
    over day summaries (one row per active day).  The end of each version is
    the next start in the same day or, for a day's last version, the first
    start of a later day.
    """
    values = attribute_values(tracks).withColumn("_day", day_of("loaded_at"))
    in_day = Window.partitionBy("track_id", "_day").orderBy("loaded_at")
    flagged = values.withColumn("_prev", F.lag("v").over(in_day))
    days = values.groupBy("track_id", "_day").agg(F.max_by("v", "loaded_at").alias("_last"))
    over_days = Window.partitionBy("track_id").orderBy("_day")
    days = days.select("track_id", "_day", F.lag("_last").over(over_days).alias("_prev_day_last"))
    joined = flagged.join(days, on=["track_id", "_day"])
    starts = joined.where(
        (F.col("_prev").isNull() & (F.col("_prev_day_last").isNull() | (F.col("_prev_day_last") != F.col("v"))))
        | (F.col("_prev").isNotNull() & (F.col("_prev") != F.col("v")))
    ).select("track_id", "_day", "loaded_at", "v")
    next_in_day = F.lead("loaded_at").over(Window.partitionBy("track_id", "_day").orderBy("loaded_at"))
    firsts = starts.groupBy("track_id", "_day").agg(F.min("loaded_at").alias("_first"))
    later = Window.partitionBy("track_id").orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    firsts = firsts.select("track_id", "_day", F.first("_first", ignorenulls=True).over(later).alias("_next_day_first"))
    versions = starts.withColumn("_next", next_in_day).join(firsts, on=["track_id", "_day"])
    valid_to = F.coalesce(F.col("_next"), F.col("_next_day_first"))
    return versions.select(
        "track_id",
        F.col("v.track_name").alias("track_name"),
        F.col("v.artists_name").alias("artists_name"),
        F.col("loaded_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def merge_attribute_history(lake: Lake, all_tracks: DataFrame, new_tracks: DataFrame, name: str = "track_attribute_history") -> DataFrame:
    """Merge new snapshots into the attribute history table.

    Tracks seen in ``new_tracks`` get their versions rebuilt from all their
    snapshots (so a changed value closes the current version and opens a
    new one, and a late snapshot lands in the right place); other tracks'
    versions are kept as they are.  The table is replaced atomically.
    """
    touched = new_tracks.where(F.col("track_id").isNotNull()).select("track_id").distinct()
    rebuilt = attribute_versions(all_tracks.join(touched, on="track_id", how="left_semi"))
    if lake.exists("dim", name):
        kept = lake.read("dim", name).join(touched, on="track_id", how="left_anti")
        merged = kept.unionByName(rebuilt)
    else:
        merged = rebuilt
    return lake.replace_atomically(merged.checkpoint(), "dim", name)


def track_attribute_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each track's name and artist credit across snapshots."""
    return attribute_versions(_tracks(spark, root))


TRACK_ATTRIBUTE_VERSIONS_SQL = """
with v as (
  select track_id, loaded_at, min((track_name, artists_name)) as v
  from top_tracks where track_id is not null and track_name is not null and loaded_at is not null
  group by 1, 2
), s as (
  select *, lag(v) over (partition by track_id order by loaded_at) as pv from v
), st as (select * from s where pv is null or pv <> v)
select track_id, v[1] as track_name, v[2] as artists_name, loaded_at as valid_from,
       lead(loaded_at) over (partition by track_id order by loaded_at) as valid_to,
       lead(loaded_at) over (partition by track_id order by loaded_at) is null as is_current
from st
"""


# ---------------------------------------------------------------- fetched lists

def _ok_items(responses: DataFrame) -> DataFrame:
    return resp.flatten_items(resp.successful_responses(responses))


def top_artists(responses: DataFrame, k: int = 10) -> DataFrame:
    """Each listener's ``k`` most credited artists over all fetched lists."""
    items = _ok_items(responses)
    credits = items.select("listener_id", F.explode("artist_list").alias("artist_name")).where(
        F.col("artist_name").isNotNull()
    )
    counts = credits.groupBy("listener_id", "artist_name").agg(F.count(F.lit(1)).alias("appearances"))
    return ranking.top_k(counts, ["listener_id"], "appearances", "artist_name", k).select(
        "listener_id", "rank", "artist_name", "appearances"
    )


def listener_top_artists(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's ten most credited artists over all fetched top lists."""
    return top_artists(read_table(spark, root, "top_track_responses"))


_OK_RESPONSES_CTE = """
r as (select distinct on (response_id) * from top_track_responses order by response_id),
ok as (
  select * from r
  where http_status = 200 and json_valid(body) and json_type(body) = 'OBJECT'
    and json_type(body, '$.items') = 'ARRAY' and json_array_length(body, '$.items') > 0
),
items as (
  select ok.response_id, ok.listener_id, ok.time_range, ok.requested_at, cast(u.i as integer) as item_rank,
         json_extract(ok.body, '$.items[' || (u.i - 1) || ']') as item
  from ok, unnest(range(1, cast(json_array_length(ok.body, '$.items') as bigint) + 1)) as u(i)
)
"""

LISTENER_TOP_ARTISTS_SQL = "with " + _OK_RESPONSES_CTE + """,
credits as (
  select items.listener_id, json_extract_string(item, '$.artists[' || (v.j - 1) || '].name') as artist_name
  from items, unnest(range(1, cast(coalesce(json_array_length(item, '$.artists'), 0) as bigint) + 1)) as v(j)
), c as (
  select listener_id, artist_name, count(*) as appearances from credits where artist_name is not null group by 1, 2
), rk as (select *, row_number() over (partition by listener_id order by appearances desc, artist_name) as rank from c)
select listener_id, cast(rank as integer) as rank, artist_name, appearances from rk where rank <= 10
"""


def chart_movement(responses: DataFrame) -> DataFrame:
    """Rank movement of each track between consecutive lists of a listener
    and time range: new, up, down or same."""
    ok = resp.successful_responses(responses)
    order = Window.partitionBy("listener_id", "time_range").orderBy("requested_at", "response_id")
    seq = ok.select(
        "response_id", "listener_id", "time_range", "requested_at", F.lag("response_id").over(order).alias("prev_id")
    )
    items = resp.flatten_items(ok).where(F.col("track_id").isNotNull())
    best = items.groupBy("response_id", "track_id").agg(F.min("item_rank").alias("rank"))
    current = best.join(seq.where(F.col("prev_id").isNotNull()), on="response_id")
    previous = best.select(F.col("response_id").alias("prev_id"), "track_id", F.col("rank").alias("previous_rank"))
    joined = current.join(previous, on=["prev_id", "track_id"], how="left")
    status = (
        F.when(F.col("previous_rank").isNull(), F.lit("new"))
        .when(F.col("rank") < F.col("previous_rank"), F.lit("up"))
        .when(F.col("rank") > F.col("previous_rank"), F.lit("down"))
        .otherwise(F.lit("same"))
    )
    return joined.select(
        "response_id",
        "listener_id",
        "time_range",
        "requested_at",
        "track_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("previous_rank").cast("int").alias("previous_rank"),
        status.alias("status"),
    )


def snapshot_chart_movement(spark: SparkSession, root: str) -> DataFrame:
    """Rank movement of tracks between a listener's consecutive top lists."""
    return chart_movement(read_table(spark, root, "top_track_responses"))


SNAPSHOT_CHART_MOVEMENT_SQL = "with " + _OK_RESPONSES_CTE + """,
best as (
  select response_id, json_extract_string(item, '$.id') as track_id, min(item_rank) as rank
  from items where json_extract_string(item, '$.id') is not null group by 1, 2
), seq as (
  select response_id, listener_id, time_range, requested_at,
         lag(response_id) over (partition by listener_id, time_range order by requested_at, response_id) as prev_id
  from ok
)
select s.response_id, s.listener_id, s.time_range, s.requested_at, b.track_id, cast(b.rank as integer) as rank,
       cast(p.rank as integer) as previous_rank,
       case when p.rank is null then 'new' when b.rank < p.rank then 'up' when b.rank > p.rank then 'down'
            else 'same' end as status
from seq s join best b on b.response_id = s.response_id
left join best p on p.response_id = s.prev_id and p.track_id = b.track_id
where s.prev_id is not null
"""


def plays_vs_top_list(responses: DataFrame, plays: DataFrame, k: int = 25, days: int = 28) -> DataFrame:
    """How many of a listener's latest short-term list are in the top ``k``
    computed from their own plays over the ``days`` before the fetch."""
    ok = resp.successful_responses(responses).where(F.col("time_range") == "short_term")
    latest = ok.groupBy("listener_id").agg(F.max(F.struct("requested_at", "response_id")).alias("b")).select(
        "listener_id", F.col("b.requested_at").alias("requested_at"), F.col("b.response_id").alias("response_id")
    )
    listed = (
        resp.flatten_items(ok.join(latest.select("response_id"), on="response_id", how="left_semi"))
        .where(F.col("track_id").isNotNull())
        .select("listener_id", "track_id")
        .distinct()
    )
    window = plays.where(F.col("track_id").isNotNull()).join(latest.select("listener_id", "requested_at"), on="listener_id")
    in_range = window.where(
        (F.col("played_at") >= F.col("requested_at") - F.expr(f"INTERVAL {days} DAYS"))
        & (F.col("played_at") < F.col("requested_at"))
    )
    top = ranking.count_top_k(in_range, ["listener_id"], "track_id", k).select("listener_id", "track_id")
    list_size = listed.groupBy("listener_id").agg(F.count(F.lit(1)).alias("list_size"))
    top_size = top.groupBy("listener_id").agg(F.count(F.lit(1)).alias("play_top_size"))
    overlap = listed.join(top, on=["listener_id", "track_id"]).groupBy("listener_id").agg(
        F.count(F.lit(1)).alias("overlap")
    )
    out = latest.join(list_size, "listener_id", "left").join(top_size, "listener_id", "left").join(
        overlap, "listener_id", "left"
    )
    return out.select(
        "listener_id",
        "response_id",
        F.coalesce("list_size", F.lit(0)).cast("int").alias("list_size"),
        F.coalesce("play_top_size", F.lit(0)).cast("int").alias("play_top_size"),
        F.coalesce("overlap", F.lit(0)).cast("int").alias("overlap"),
    )


def listener_plays_vs_top_list_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Overlap of each listener's latest short-term list with the top 25 of their plays."""
    return plays_vs_top_list(read_table(spark, root, "top_track_responses"), read_table(spark, root, "plays"))


LISTENER_PLAYS_VS_TOP_LIST_OVERLAP_SQL = "with " + _OK_RESPONSES_CTE + """,
latest as (
  select listener_id, requested_at, response_id from (
    select *, row_number() over (partition by listener_id order by requested_at desc, response_id desc) as rn
    from ok where time_range = 'short_term') where rn = 1
), listed as (
  select distinct i.listener_id, json_extract_string(i.item, '$.id') as track_id
  from items i join latest l on i.response_id = l.response_id
  where json_extract_string(i.item, '$.id') is not null
), c as (
  select p.listener_id, p.track_id, count(*) as n from plays p join latest l on p.listener_id = l.listener_id
  where p.track_id is not null and p.played_at >= l.requested_at - interval 28 days and p.played_at < l.requested_at
  group by 1, 2
), top as (
  select * from (select *, row_number() over (partition by listener_id order by n desc, track_id) as rk from c)
  where rk <= 25
)
select l.listener_id, l.response_id,
       cast((select count(*) from listed x where x.listener_id = l.listener_id) as integer) as list_size,
       cast((select count(*) from top t where t.listener_id = l.listener_id) as integer) as play_top_size,
       cast((select count(*) from top t join listed x on t.listener_id = x.listener_id and t.track_id = x.track_id
             where t.listener_id = l.listener_id) as integer) as overlap
from latest l
"""


def fetch_gaps(listeners: DataFrame, responses: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Opted-in listeners with no successful fetch in the ``days`` before ``as_of``."""
    end = ntz_literal(as_of)
    start = ntz_literal(as_of - dt.timedelta(days=days))
    parsed = resp.parsed_responses(responses).select("response_id", "listener_id", "requested_at", "status")
    ok = F.col("status") == "ok"
    in_range = (F.col("requested_at") >= start) & (F.col("requested_at") < end)
    per_listener = parsed.groupBy("listener_id").agg(
        F.max(F.when(ok & (F.col("requested_at") < end), F.col("requested_at"))).alias("last_success_at"),
        F.count(F.when(ok & in_range, 1)).alias("_recent_ok"),
        F.count(F.when(~ok & in_range, 1)).alias("failed_fetches"),
    )
    opted = listeners.where(F.col("top_tracks_opt_in")).select("listener_id")
    joined = opted.join(per_listener, on="listener_id", how="left")
    return joined.where(F.coalesce(F.col("_recent_ok"), F.lit(0)) == 0).select(
        "listener_id",
        "last_success_at",
        F.coalesce(F.col("failed_fetches"), F.lit(0)).cast("bigint").alias("failed_fetches"),
    )


def opted_in_fetch_gaps(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Opted-in listeners without a successful top-tracks fetch in the last seven days."""
    return fetch_gaps(read_table(spark, root, "listeners"), read_table(spark, root, "top_track_responses"), as_of)


OPTED_IN_FETCH_GAPS_SQL = """
with r as (select distinct on (response_id) * from top_track_responses order by response_id),
s as (
  select *, coalesce(http_status = 200 and json_valid(body) and json_type(body) = 'OBJECT'
                     and json_type(body, '$.items') = 'ARRAY' and json_array_length(body, '$.items') > 0, false) as ok,
         requested_at >= timestamp '2025-01-01 00:00:00' - interval 7 days
           and requested_at < timestamp '2025-01-01 00:00:00' as in_range
  from r
)
select l.listener_id,
       (select max(requested_at) from s where s.listener_id = l.listener_id and ok
          and requested_at < timestamp '2025-01-01 00:00:00') as last_success_at,
       (select count(*) from s where s.listener_id = l.listener_id and not ok and in_range) as failed_fetches
from listeners l
where l.top_tracks_opt_in and not exists (select 1 from s where s.listener_id = l.listener_id and ok and in_range)
"""


def weekly_artists(responses: DataFrame, k: int = 20) -> DataFrame:
    """Per calendar week of fetching, the artists credited in the most
    listeners' top lists; ties by artist name in binary order."""
    items = _ok_items(responses)
    credits = items.select(
        F.date_trunc("week", "requested_at").cast("date").alias("week_start"),
        "listener_id",
        F.explode("artist_list").alias("artist_name"),
    ).where(F.col("artist_name").isNotNull() & F.col("listener_id").isNotNull())
    pairs = credits.distinct()
    counts = pairs.groupBy("week_start", "artist_name").agg(F.count(F.lit(1)).alias("listeners"))
    return ranking.top_k(counts, ["week_start"], "listeners", "artist_name", k).select(
        "week_start", "rank", "artist_name", "listeners"
    )


def weekly_artist_chart(spark: SparkSession, root: str) -> DataFrame:
    """Weekly chart of the 20 artists found in the most listeners' top lists."""
    return weekly_artists(read_table(spark, root, "top_track_responses"))


WEEKLY_ARTIST_CHART_SQL = "with " + _OK_RESPONSES_CTE + """,
credits as (
  select cast(date_trunc('week', items.requested_at) as date) as week_start, items.listener_id,
         json_extract_string(item, '$.artists[' || (v.j - 1) || '].name') as artist_name
  from items, unnest(range(1, cast(coalesce(json_array_length(item, '$.artists'), 0) as bigint) + 1)) as v(j)
), c as (
  select week_start, artist_name, count(distinct listener_id) as listeners from credits
  where artist_name is not null and listener_id is not null group by 1, 2
), ranked as (select *, row_number() over (partition by week_start order by listeners desc, artist_name) as rank from c)
select week_start, cast(rank as integer) as rank, artist_name, listeners from ranked where rank <= 20
"""
