"""Running aggregates and clean tables over the play stream.

The play stream arrives in ``received_at`` order, so late plays (played days
before they arrive) reach old days and old sessions.  None of these jobs
drops them: running counts live in Spark's state store or are merged into a
stored table, and the clean play table is de-duplicated against what is already
stored.  Progress lives in each query's checkpoint; the stored tables make
every micro-batch idempotent, so a replay after a restart changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.functions.calendar import day_of, instant_to_ntz, ntz_to_instant
from playlake.lake import Lake
from playlake.operators.sessions import sessionize
from playlake.schemas import PLAYS
from playlake.session import ensure_checkpoint_dir, list_folders_by_core
from playlake.streaming.merged import MergedTable, append_by_part
from playlake.streaming.responses import ROCKSDB_PROVIDER

PLAY_COLUMNS = PLAYS.fieldNames()
CLEAN_PLAYS = T.StructType(PLAYS.fields + [T.StructField("play_date", T.DateType())])


def play_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The play log as a stream of Parquet files under ``source``."""
    list_folders_by_core(spark)
    reader = spark.readStream.schema(PLAYS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    ensure_checkpoint_dir(stream.sparkSession)
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _is_one_of(column: str, rows: DataFrame) -> Column:
    """A filter for the values that ``column`` has in ``rows``: a few dates per
    batch, which as literals keep a scan to their partitions."""
    values = [value for (value,) in rows.select(column).distinct().collect()]
    known = F.col(column).isin([value for value in values if value is not None])
    return known | F.col(column).isNull() if None in values else known


# ---------------------------------------------------------------- running counts

def run_track_play_counts(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the table ``inter.track_play_counts`` of the lake at ``target``
    current: plays and last play time per track.

    Spark's state store holds the running counts, one row per track; after each
    micro-batch they replace the table.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    lake = Lake(spark, target)
    counts = play_stream(spark, source, max_files_per_trigger).where(F.col("track_id").isNotNull()).groupBy("track_id").agg(
        F.count(F.lit(1)).alias("play_count"), F.max("played_at").alias("last_played_at")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        lake.replace_atomically(batch, "inter", "track_play_counts")

    _run(counts, handle, checkpoint, mode="complete")
    if not lake.exists("inter", "track_play_counts"):
        return spark.createDataFrame([], "track_id string, play_count bigint, last_played_at timestamp_ntz")
    return lake.read("inter", "track_play_counts")


def run_listener_daily_counts(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge each micro-batch's per-listener daily plays into the stored
    table, reading only the days the batch touches."""
    table = MergedTable(spark, target, "listener_id bigint, day date, plays bigint, listened_ms bigint", ["listener_id", "day"], "day")

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("listener_id", day_of("played_at").alias("day")).agg(
            F.count(F.lit(1)).alias("plays"),
            F.sum(F.coalesce(F.col("ms_played"), F.lit(0))).alias("listened_ms"),
        ).checkpoint()
        stored = table.read(_is_one_of("day", partial), before=batch_id)
        same = partial["listener_id"].eqNullSafe(stored["listener_id"]) & partial["day"].eqNullSafe(stored["day"])
        added = [(partial[c] + F.coalesce(stored[c], F.lit(0))).alias(c) for c in ("plays", "listened_ms")]
        table.merge(partial.join(stored, same, "left").select(partial["listener_id"], partial["day"], *added), batch_id)

    _run(play_stream(spark, source, max_files_per_trigger), handle, checkpoint)
    return table.read()


# ---------------------------------------------------------------- clean plays

def _null_safe_match(left: DataFrame, right: DataFrame) -> DataFrame:
    cond = None
    for c in PLAY_COLUMNS:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return left.join(right, on=cond & left["play_date"].eqNullSafe(right["play_date"]), how="left_anti")


def append_first_deliveries(spark: SparkSession, batch: DataFrame, clean_path: str) -> DataFrame:
    """Append the batch's plays not yet in the clean table; return them.

    The anti-join on all six columns (NULL equal to NULL) also covers a
    replay of a batch whose append already committed.  The clean table is
    partitioned by play date, so the lookup reads only the dates in the batch.
    """
    fresh = batch.select(*PLAY_COLUMNS).distinct().withColumn("play_date", day_of("played_at"))
    try:
        stored = spark.read.schema(CLEAN_PLAYS).parquet(clean_path)
    except AnalysisException:
        stored = None
    if stored is not None:
        fresh = _null_safe_match(fresh, stored.where(_is_one_of("play_date", fresh)))
    fresh = fresh.checkpoint()
    append_by_part(fresh, clean_path, "play_date")
    return fresh


def run_dedupe_plays(spark: SparkSession, source: str, clean_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each first delivery of a play to the clean play table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_first_deliveries(spark, batch, clean_path)

    _run(play_stream(spark, source, max_files_per_trigger), handle, checkpoint)
    return spark.read.parquet(clean_path).select(*PLAY_COLUMNS)


# ---------------------------------------------------------------- sessions

SESSION_COLUMNS = ["listener_id", "session_start", "session_end", "plays", "distinct_tracks", "listened_ms"]


def _session_window_update(table: MergedTable, batch: DataFrame, clean_path: str, gap_minutes: int, batch_id: int) -> None:
    """Recompute only the sessions a micro-batch can change.

    For each listener in the batch, ``[lo, hi]`` spans its new plays.  Stored
    sessions ending at or after ``lo - gap`` and starting at or before
    ``hi + gap`` are affected; together with the new plays they bound a
    window whose edges are session boundaries, so sessionizing just the clean
    plays inside it reproduces exactly what a full recompute would give
    there.  Stored sessions are partitioned by the day they end, so only the
    days from ``lo - gap`` on are read.  A session that an earlier play or
    session has taken in stays as a row without plays.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    ranges = batch.groupBy("listener_id").agg(F.min("played_at").alias("_lo"), F.max("played_at").alias("_hi")).checkpoint()
    first_new = ranges.agg(F.min("_lo")).first()[0]
    if first_new is None:
        return
    from_day = (first_new - dt.timedelta(minutes=gap_minutes)).date()
    affected = (
        table.read(F.col("end_day") >= F.lit(from_day), before=batch_id)
        .where("plays > 0")
        .join(ranges, on="listener_id")
        .where((F.col("session_end") >= F.col("_lo") - gap) & (F.col("session_start") <= F.col("_hi") + gap))
        .select(*SESSION_COLUMNS, "end_day")
        .checkpoint()
    )
    bounds = affected.groupBy("listener_id").agg(F.min("session_start").alias("_s0"), F.max("session_end").alias("_e0"))
    windows = ranges.join(bounds, on="listener_id", how="left").select(
        "listener_id",
        F.least(F.col("_lo") - gap, F.coalesce("_s0", F.col("_lo") - gap)).alias("_wlo"),
        F.greatest(F.col("_hi") + gap, F.coalesce("_e0", F.col("_hi") + gap)).alias("_whi"),
    ).checkpoint()
    span = windows.agg(F.min("_wlo"), F.max("_whi")).first()
    plays = (
        batch.sparkSession.read.schema(CLEAN_PLAYS)
        .parquet(clean_path)
        .where((F.col("play_date") >= F.lit(span[0].date())) & (F.col("play_date") <= F.lit(span[1].date())))
        .join(windows, on="listener_id")
        .where((F.col("played_at") >= F.col("_wlo")) & (F.col("played_at") <= F.col("_whi")))
        .select(*PLAY_COLUMNS)
    )
    recomputed = sessionize(plays, gap_minutes=gap_minutes).withColumn("end_day", F.to_date("session_end")).checkpoint()
    taken_in = affected.join(recomputed, on=["listener_id", "session_start"], how="left_anti").withColumn("plays", F.lit(0))
    table.merge(recomputed.unionByName(taken_in), batch_id)


def run_listening_sessions(
    spark: SparkSession,
    source: str,
    clean_path: str,
    sessions_path: str,
    checkpoint: str,
    gap_minutes: int = 30,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Sessionize the play stream, late plays included.

    Each micro-batch adds its first deliveries to the clean play table, then
    merges the sessions its plays can change into the session table (see
    :func:`_session_window_update`).
    """
    table = MergedTable(
        spark, sessions_path,
        "listener_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, plays bigint, "
        "distinct_tracks bigint, listened_ms bigint, end_day date",
        ["listener_id", "session_start"], "end_day",
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_first_deliveries(spark, batch, clean_path)
        _session_window_update(table, batch.select(*PLAY_COLUMNS), clean_path, gap_minutes, batch_id)

    _run(play_stream(spark, source, max_files_per_trigger), handle, checkpoint)
    return table.read().where("plays > 0").select(*SESSION_COLUMNS)


# ---------------------------------------------------------------- event-time windows

def hourly_counts_stream(plays: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly play counts per track in event time.

    A window closes once the greatest ``played_at`` seen passes its end by
    ``lateness``; plays arriving after that are dropped, which keeps the
    state bounded to the open windows.
    """
    counted = (
        plays.where(F.col("track_id").isNotNull())
        .withColumn("event_time", ntz_to_instant("played_at"))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"), "track_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return counted.select(
        instant_to_ntz("window.start").alias("window_start"),
        instant_to_ntz("window.end").alias("window_end"),
        "track_id",
        "plays",
    )


def run_hourly_play_counts(
    spark: SparkSession, source: str, target: str, checkpoint: str, lateness: str = "2 hours", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append each closed hourly window to a Parquet table, exactly once."""
    ensure_checkpoint_dir(spark)
    counts = hourly_counts_stream(play_stream(spark, source, max_files_per_trigger), lateness)
    query = (
        counts.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(target)
