"""Sessionization of a play log with an inactivity gap.

A plain window over each listener's whole history would put a very active
listener (or a bot) in one task.  The plays are instead cut into hourly
buckets per listener; sessions are found inside each bucket, and the
resulting segments (far fewer rows than plays) are stitched across bucket
boundaries by a second, much smaller pass over each listener's segments.
Distinct tracks are counted from distinct (segment, track) pairs so that a
track heard in two segments of one session counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.calendar import micros_between
from playlake.session import ensure_checkpoint_dir


def _gap_exceeded(ts: str, prev: str, gap_seconds: int):
    return micros_between(ts, prev) > F.lit(gap_seconds * 1_000_000)


def sessionize(plays: DataFrame, gap_minutes: int = 30, bucket: str = "hour", dedupe: bool = False) -> DataFrame:
    """One row per session of each listener.

    A session starts at a listener's first play and at every play more than
    ``gap_minutes`` after the previous one.  Columns: ``listener_id``,
    ``session_start``, ``session_end``, ``plays``, ``distinct_tracks``,
    ``listened_ms`` (NULL ``ms_played`` counts as 0).  With ``dedupe`` exact
    repeated rows count once.

    The plays are hash-partitioned once on (listener, bucket); the repeat
    removal, the in-bucket window and the segment aggregation all reuse that
    partitioning, so the play log crosses the network a single time.
    """
    ensure_checkpoint_dir(plays.sparkSession)
    gap = gap_minutes * 60
    spread = plays.withColumn("_bucket", F.date_trunc(bucket, "played_at")).repartition("listener_id", "_bucket")
    if dedupe:
        spread = spread.dropDuplicates()
    rows = spread.select(
        "listener_id",
        "track_id",
        "played_at",
        F.coalesce(F.col("ms_played"), F.lit(0)).alias("ms"),
        "_bucket",
    )
    in_bucket = Window.partitionBy("listener_id", "_bucket").orderBy("played_at")
    flagged = rows.withColumn("_prev", F.lag("played_at").over(in_bucket)).withColumn(
        "_new", F.when(F.col("_prev").isNull() | _gap_exceeded("played_at", "_prev", gap), 1).otherwise(0)
    )
    segmented = flagged.withColumn("_seg", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    seg_keys = ["listener_id", "_bucket", "_seg"]

    # One row per (segment, track): both the segment totals and the distinct
    # track counts derive from this single aggregate of the windowed plays.
    # It is checkpointed to the shared checkpoint folder so the play log is
    # shuffled and windowed once, not once per branch below.
    seg_tracks = segmented.groupBy(*seg_keys, "track_id").agg(
        F.min("played_at").alias("_s"),
        F.max("played_at").alias("_e"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("ms").alias("_m"),
    ).checkpoint()
    segments = seg_tracks.groupBy(*seg_keys).agg(
        F.min("_s").alias("_start"),
        F.max("_e").alias("_end"),
        F.sum("_n").alias("_plays"),
        F.sum("_m").alias("_ms"),
        F.count("track_id").alias("_tracks"),
    )
    by_listener = Window.partitionBy("listener_id").orderBy("_start", "_bucket", "_seg")
    chained = (
        segments.withColumn("_prev_end", F.lag("_end").over(by_listener))
        .withColumn(
            "_new",
            F.when(F.col("_prev_end").isNull() | _gap_exceeded("_start", "_prev_end", gap), 1).otherwise(0),
        )
        .withColumn("_sid", F.sum("_new").over(by_listener.rowsBetween(Window.unboundedPreceding, 0)))
    )
    # A session has few segments, since a bucket cannot hold many silences.
    totals = chained.groupBy("listener_id", "_sid").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_plays").alias("plays"),
        F.sum("_ms").alias("listened_ms"),
        F.sum("_tracks").alias("distinct_tracks"),
        F.collect_list(F.struct("_bucket", "_seg")).alias("_segments"),
    ).checkpoint()

    # Only a session of several segments can count a track twice.
    stitched = totals.where(F.size("_segments") > 1)
    tracks = (
        stitched.select("listener_id", "_sid", F.inline("_segments"))
        .join(seg_tracks.where(F.col("track_id").isNotNull()), on=seg_keys)
        .select("listener_id", "_sid", "track_id")
        .distinct()
        .groupBy("listener_id", "_sid")
        .agg(F.count(F.lit(1)).alias("distinct_tracks"))
    )
    recounted = stitched.drop("distinct_tracks").join(tracks, on=["listener_id", "_sid"], how="left")
    result = totals.where(F.size("_segments") == 1).unionByName(recounted)
    return result.select(
        "listener_id",
        "session_start",
        "session_end",
        F.col("plays").cast("bigint").alias("plays"),
        F.coalesce(F.col("distinct_tracks"), F.lit(0)).cast("bigint").alias("distinct_tracks"),
        F.col("listened_ms").cast("bigint").alias("listened_ms"),
    )
