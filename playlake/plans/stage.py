"""The landing stage: inventory, validation and bulk loads.

The stage is seen either as files under a root folder (``read_stage``) or
as a table of staged records with their file keys; the operators are the
same for both, so a backfill over files and a report over the table agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.calendar import hours_between, ntz_literal
from playlake.lake import Lake
from playlake.operators import stage
from playlake.session import new_workspace
from playlake.sources.tables import read_table
from playlake.streaming.stage_loader import read_stage

# The clock reading used when a clock-time load is checked against a fixed time.
DEFAULT_RUN_AT = dt.datetime(2025, 1, 1, 0, 0, 0)


def file_inventory(staged: DataFrame) -> DataFrame:
    """One row per staged file: format, stamp, stamp status and record count."""
    stamped = stage.with_stamp(staged)
    return stamped.groupBy("file_path").agg(
        F.first("is_parquet").alias("is_parquet"),
        F.first("batch_stamp").alias("batch_stamp"),
        F.first("stamp_loaded_at").alias("loaded_at"),
        F.first("stamp_status").alias("stamp_status"),
        F.count(F.lit(1)).alias("record_count"),
        F.max("file_modified_at").alias("file_modified_at"),
    )


def stage_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per staged file: format, stamp, stamp status and record count."""
    return file_inventory(read_table(spark, root, "staged_top_tracks"))


STAGE_FILE_INVENTORY_SQL = """
with s as (
  select file_path, file_modified_at,
         regexp_extract(file_path, '[0-9]{8}_[0-9]{6}') as st
  from staged_top_tracks
)
select file_path, any_value(ends_with(file_path, '.parquet')) as is_parquet,
       any_value(nullif(st, '')) as batch_stamp,
       any_value(try_strptime(nullif(st, ''), '%Y%m%d_%H%M%S')) as loaded_at,
       any_value(case when st = '' then 'missing'
                      when try_strptime(st, '%Y%m%d_%H%M%S') is null then 'invalid' else 'ok' end) as stamp_status,
       count(*) as record_count, max(file_modified_at) as file_modified_at
from s group by file_path
"""


def load_staged_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Append the staged rows to the raw table, each at the time its file is
    stamped with; only stamped Parquet files load."""
    lake = Lake(spark, new_workspace(spark, "load"))
    return lake.append(stage.loadable_records(read_table(spark, root, "staged_top_tracks")), "raw", "top_tracks")


LOAD_STAGED_TOP_TRACKS_SQL = """
with s as (
  select *, try_strptime(nullif(regexp_extract(file_path, '[0-9]{8}_[0-9]{6}'), ''), '%Y%m%d_%H%M%S') as ts
  from staged_top_tracks
)
select listener_id, track_name, track_id, artists_name, cast(round(popularity) as bigint) as popularity,
       ts as loaded_at
from s where ends_with(file_path, '.parquet') and ts is not null
"""


def load_staged_ingest_time(spark: SparkSession, root: str, run_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Append the rows of every staged Parquet file to the raw table, all at
    one ``loaded_at``."""
    lake = Lake(spark, new_workspace(spark, "load"))
    rows = stage.loadable_records(read_table(spark, root, "staged_top_tracks"), loaded_at=ntz_literal(run_at))
    return lake.append(rows, "raw", "top_tracks")


LOAD_STAGED_INGEST_TIME_SQL = """
select listener_id, track_name, track_id, artists_name, cast(round(popularity) as bigint) as popularity,
       timestamp '2025-01-01 00:00:00' as loaded_at
from staged_top_tracks where ends_with(file_path, '.parquet')
"""


def load_stage_files(
    spark: SparkSession, stage_root: str, lake: Lake, run_at: dt.datetime | None = None
) -> dict[str, DataFrame]:
    """One-off backfill of the files under ``stage_root`` into a raw table.

    Without ``run_at`` rows take their file's stamp and files without a valid
    stamp are reported instead of loaded; with it every file loads at that
    one time.  Recurring loads use the load-once stream instead.
    """
    files = read_stage(spark, stage_root, streaming=False)
    when = None if run_at is None else ntz_literal(run_at)
    loaded = lake.append(stage.loadable_records(files, loaded_at=when), "raw", "top_tracks_backfill")
    return {"top_tracks": loaded, "rejected_files": stage.rejected_files(files)}


def quarantine_reasons(staged: DataFrame) -> DataFrame:
    """Every staged record with the first reason it cannot load (or NULL)."""
    stamped = stage.with_stamp(staged)
    pop = F.col("popularity")
    reason = (
        stage.rejection_reason(stamped)
        .when(F.col("track_id").isNull(), F.lit("null_track_id"))
        .when(pop.isNotNull() & ((pop != F.floor(pop)) | (pop < 0) | (pop > 100)), F.lit("bad_popularity"))
    )
    return stamped.withColumn("reason", reason)


def quarantined(staged: DataFrame) -> DataFrame:
    rows = quarantine_reasons(staged)
    return rows.where(F.col("reason").isNotNull()).select("file_path", "listener_id", "track_id", "popularity", "reason")


def quarantine_stage_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged records that cannot load, with the first reason."""
    return quarantined(read_table(spark, root, "staged_top_tracks"))


def route_stage_rows(lake: Lake, staged: DataFrame) -> dict[str, DataFrame]:
    """Write quarantined records to a quarantine table and load the rest."""
    rows = quarantine_reasons(staged).select(*staged.columns, "reason").checkpoint()
    bad = rows.where(F.col("reason").isNotNull()).select("file_path", "listener_id", "track_id", "popularity", "reason")
    good = stage.loadable_records(rows.where(F.col("reason").isNull()).drop("reason"))
    return {
        "quarantine": lake.append(bad, "quarantine", "staged_top_tracks"),
        "top_tracks": lake.append(good, "raw", "top_tracks"),
    }


QUARANTINE_STAGE_ROWS_SQL = """
with s as (
  select *, nullif(regexp_extract(file_path, '[0-9]{8}_[0-9]{6}'), '') as st from staged_top_tracks
), r as (
  select file_path, listener_id, track_id, popularity,
    case when not ends_with(file_path, '.parquet') then 'not_parquet'
         when st is null then 'missing_stamp'
         when try_strptime(st, '%Y%m%d_%H%M%S') is null then 'invalid_stamp'
         when track_id is null then 'null_track_id'
         when popularity is not null and (popularity <> floor(popularity) or popularity < 0 or popularity > 100)
           then 'bad_popularity'
    end as reason
  from s
)
select * from r where reason is not null
"""


def late_files(staged: DataFrame, features: DataFrame) -> DataFrame:
    """Staged Parquet files modified over a day after their stamp, and
    whether their stamp is already at or before the enrichment mark."""
    mark = features.agg(F.max("loaded_at")).scalar()
    inv = file_inventory(staged).where(F.col("is_parquet") & F.col("loaded_at").isNotNull())
    delay = hours_between("file_modified_at", "loaded_at")
    late = inv.where(delay > 24)
    return late.select(
        "file_path",
        "loaded_at",
        "file_modified_at",
        delay.alias("delay_hours"),
        F.coalesce(F.col("loaded_at") <= mark, F.lit(False)).alias("before_mark"),
    )


def late_staged_files(spark: SparkSession, root: str) -> DataFrame:
    """Staged files modified over a day after their stamp, and whether the mark passed them."""
    return late_files(read_table(spark, root, "staged_top_tracks"), read_table(spark, root, "audio_features"))


LATE_STAGED_FILES_SQL = """
with f as (
  select file_path, max(file_modified_at) as file_modified_at,
         any_value(try_strptime(nullif(regexp_extract(file_path, '[0-9]{8}_[0-9]{6}'), ''), '%Y%m%d_%H%M%S')) as loaded_at
  from staged_top_tracks where ends_with(file_path, '.parquet') group by file_path
)
select file_path, loaded_at, file_modified_at,
       (epoch_us(file_modified_at) - epoch_us(loaded_at)) / 3600000000.0 as delay_hours,
       coalesce(loaded_at <= (select max(loaded_at) from audio_features), false) as before_mark
from f
where loaded_at is not null and (epoch_us(file_modified_at) - epoch_us(loaded_at)) / 3600000000.0 > 24
"""


def rejected_stage_files(spark: SparkSession, root: str) -> DataFrame:
    """Parquet files a stamp-time load refuses: no stamp or an impossible one."""
    return stage.rejected_files(read_table(spark, root, "staged_top_tracks"))


REJECTED_STAGE_FILES_SQL = """
with s as (
  select file_path, nullif(regexp_extract(file_path, '[0-9]{8}_[0-9]{6}'), '') as st
  from staged_top_tracks where ends_with(file_path, '.parquet')
)
select file_path,
       any_value(case when st is null then 'missing_stamp' else 'invalid_stamp' end) as reason,
       count(*) as records
from s where st is null or try_strptime(st, '%Y%m%d_%H%M%S') is null
group by file_path
"""
