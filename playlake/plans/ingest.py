"""Daily ingest of top-track responses: flatten, guard, land and load.

The ingest flattens each successful response, lands its items as a Parquet
batch in the stage (one folder per UTC day and batch stamp), then loads the
stage into the raw ``top_tracks`` table with a file stream, so that every
landed file is loaded exactly once however often the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.calendar import ntz_literal
from playlake.functions.stamps import batch_key, format_batch_stamp
from playlake.lake import Lake
from playlake.operators import responses as resp
from playlake.plans import models
from playlake.session import new_workspace
from playlake.sources.tables import read_table
from playlake.streaming import stage_loader


def flattened_items(responses: DataFrame) -> DataFrame:
    """One row per item of every successful response, with its rank."""
    return resp.flatten_items(resp.successful_responses(responses))


def flatten_track_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per ranked item of every successful top-tracks response."""
    items = flattened_items(read_table(spark, root, "top_track_responses"))
    return items.select(
        "response_id", "listener_id", "time_range", "item_rank", "track_id", "track_name", "artists_name", "popularity"
    )


def listener_fetch_status(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct response classified as ok, empty or error."""
    return resp.fetch_status(read_table(spark, root, "top_track_responses"))


def batch_stamp_time(requested_at: str | Column = "requested_at") -> Column:
    """The batch time of a response: its request time to whole seconds."""
    c = F.col(requested_at) if isinstance(requested_at, str) else requested_at
    return F.date_trunc("second", c).cast("timestamp_ntz")


def landed_paths(responses: DataFrame) -> DataFrame:
    ok = resp.successful_responses(responses)
    t = batch_stamp_time()
    return ok.select("response_id", "listener_id", format_batch_stamp(t).alias("batch_stamp"), batch_key(t).alias("batch_key"))


def landed_batch_paths(spark: SparkSession, root: str) -> DataFrame:
    """The dated landing key of each non-empty response."""
    return landed_paths(read_table(spark, root, "top_track_responses"))


def ingest_rows(responses: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Rows the ingest appends: one per item, stamped with the batch time
    (or with ``loaded_at`` when one clock reading is given)."""
    items = flattened_items(responses)
    when = batch_stamp_time() if loaded_at is None else loaded_at.cast("timestamp_ntz")
    return items.select(
        "listener_id", "track_name", "track_id", "artists_name", "popularity", when.alias("loaded_at")
    )


def landing_batches(responses: DataFrame) -> DataFrame:
    """Items in landing shape with their batch partition columns."""
    items = flattened_items(responses)
    t = batch_stamp_time()
    return items.select(
        "response_id",
        "listener_id",
        "artists_name",
        "track_name",
        "track_id",
        F.col("popularity").cast("double").alias("popularity"),
        F.date_format(t, "yyyy").alias("year"),
        F.date_format(t, "MM").alias("month"),
        F.date_format(t, "dd").alias("day"),
        format_batch_stamp(t).alias("batch"),
    )


def land_responses(spark: SparkSession, responses: DataFrame, stage_root: str) -> DataFrame:
    """Land the items of each successful response not landed before.

    Batches go to ``stage_root/top-tracks/year=YYYY/month=MM/day=DD/
    batch=YYYYMMDD_HHMMSS/``.  A response whose id is already in the stage
    is skipped, so a rerun lands nothing twice.  Failed and empty responses
    land nothing.  Returns the landed rows' record count per batch.
    """
    target = f"{stage_root.rstrip('/')}/top-tracks"
    batches = landing_batches(responses)
    # A response lands on the day of its request, so a repeated one is found there.
    day = F.date_format(batch_stamp_time(), "'year='yyyy'/month='MM'/day='dd")
    days = sorted(r[0] for r in responses.select(day).distinct().collect() if r[0])
    if days:
        batches = batches.join(stage_loader.landed_response_ids(spark, target, days), on="response_id", how="left_anti")
    batches = batches.checkpoint()
    if not batches.isEmpty():
        (
            batches.repartition("batch")
            .write.mode("append")
            .partitionBy("year", "month", "day", "batch")
            .parquet(target)
        )
    return batches.groupBy("batch").agg(F.count(F.lit(1)).alias("record_count"))


def run_ingest(
    spark: SparkSession,
    responses: DataFrame,
    lake: Lake,
    stage_root: str,
    clock_time: Column | None = None,
) -> dict[str, DataFrame]:
    """Fetched responses -> landed batches -> rows appended to the raw table.

    With ``clock_time`` the load stamps every row with that one reading
    (the workflow variant) and then rebuilds the staging table of tracks.
    """
    counts = land_responses(spark, responses, stage_root)
    loaded = stage_loader.load_stage_once(
        spark,
        f"{stage_root.rstrip('/')}/top-tracks",
        lake,
        checkpoint=f"{lake.root}/_checkpoints/load_top_tracks",
        clock_time=clock_time,
    )
    out = {"batch_counts": counts, "top_tracks": loaded}
    if clock_time is not None:
        out["stg_top_tracks"] = lake.replace_atomically(models.stage_top_tracks(_tracks_order(loaded)), "staging", "stg_top_tracks")
    return out


def _tracks_order(df: DataFrame) -> DataFrame:
    return df.select("track_name", "track_id", "artists_name", "popularity", "loaded_at", "listener_id")


FLATTEN_TRACK_ITEMS_SQL = """
with r as (
  select distinct on (response_id) * from top_track_responses order by response_id
), ok as (
  select * from r
  where http_status = 200 and json_valid(body) and json_type(body) = 'OBJECT'
    and json_type(body, '$.items') = 'ARRAY' and json_array_length(body, '$.items') > 0
), items as (
  select ok.response_id, ok.listener_id, ok.time_range, ok.requested_at,
         u.i - 1 as idx, json_extract(ok.body, '$.items[' || (u.i - 1) || ']') as item
  from ok, unnest(range(1, cast(json_array_length(ok.body, '$.items') as bigint) + 1)) as u(i)
)
select response_id, listener_id, time_range, cast(idx + 1 as integer) as item_rank,
       json_extract_string(item, '$.id') as track_id,
       json_extract_string(item, '$.name') as track_name,
       coalesce((select string_agg(a, ', ') from (
           select json_extract_string(item, '$.artists[' || (j - 1) || '].name') as a
           from unnest(range(1, cast(coalesce(json_array_length(item, '$.artists'), 0) as bigint) + 1)) as v(j)
           order by j) where a is not null), '') as artists_name,
       cast(round(cast(json_extract(item, '$.popularity') as double)) as bigint) as popularity
from items
"""

LISTENER_FETCH_STATUS_SQL = """
with r as (select distinct on (response_id) * from top_track_responses order by response_id),
c as (
  select *, coalesce(http_status = 200 and json_valid(body) and json_type(body) = 'OBJECT', false) as obj from r
)
select response_id, listener_id, requested_at,
       case when not obj then 'error'
            when coalesce(json_type(body, '$.items') = 'ARRAY' and json_array_length(body, '$.items') > 0, false)
            then 'ok' else 'empty' end as status,
       cast(case when obj and coalesce(json_type(body, '$.items') = 'ARRAY', false)
                 then json_array_length(body, '$.items') else 0 end as integer) as item_count
from c
"""

LANDED_BATCH_PATHS_SQL = """
with r as (select distinct on (response_id) * from top_track_responses order by response_id),
ok as (
  select * from r
  where http_status = 200 and json_valid(body) and json_type(body) = 'OBJECT'
    and json_type(body, '$.items') = 'ARRAY' and json_array_length(body, '$.items') > 0
)
select response_id, listener_id, strftime(date_trunc('second', requested_at), '%Y%m%d_%H%M%S') as batch_stamp,
       'top-tracks/' || strftime(requested_at, '%Y/%m/%d') || '/top-tracks_'
         || strftime(date_trunc('second', requested_at), '%Y%m%d_%H%M%S') || '.parquet' as batch_key
from ok
"""


# The clock reading used when the clock-time ingest is checked against a fixed time.
DEFAULT_RUN_AT = "2025-01-01 00:00:00"


def _ingest_in_new_workspace(spark: SparkSession, root: str, clock_time: Column | None) -> DataFrame:
    workspace = new_workspace(spark, "ingest")
    lake = Lake(spark, f"{workspace}/lake")
    out = run_ingest(spark, read_table(spark, root, "top_track_responses"), lake, f"{workspace}/stage", clock_time)
    return out["top_tracks"].select("listener_id", "track_name", "track_id", "artists_name", "popularity", "loaded_at")


def ingest_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Land and load every successful response once; rows the raw table gained."""
    return _ingest_in_new_workspace(spark, root, None)


def ingest_top_tracks_clock_time(spark: SparkSession, root: str, run_at: str = DEFAULT_RUN_AT) -> DataFrame:
    """The workflow variant: one clock reading for the whole load."""
    return _ingest_in_new_workspace(spark, root, ntz_literal(run_at))


INGEST_TOP_TRACKS_SQL = """
with f as (""" + FLATTEN_TRACK_ITEMS_SQL + """)
select f.listener_id, f.track_name, f.track_id, f.artists_name, f.popularity,
       date_trunc('second', r.requested_at) as loaded_at
from f join (select distinct response_id, requested_at from top_track_responses) r using (response_id)
"""

INGEST_TOP_TRACKS_CLOCK_TIME_SQL = """
with f as (""" + FLATTEN_TRACK_ITEMS_SQL + """)
select listener_id, track_name, track_id, artists_name, popularity, timestamp '2025-01-01 00:00:00' as loaded_at
from f
"""
