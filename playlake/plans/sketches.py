"""Approximate reports over the play log and the loaded snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.calendar import day_of
from playlake.operators import sketches
from playlake.sources.tables import read_table

# Misra-Gries counters kept per task; the undercount is below N / 2001.
HEAVY_HITTER_CAPACITY = 2000
# Share of all plays that makes a track a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def distinct_listeners_per_track(plays: DataFrame) -> DataFrame:
    rows = plays.where(F.col("track_id").isNotNull())
    return rows.groupBy("track_id").agg(sketches.approx_distinct("listener_id").alias("approx_listeners"))


def approx_distinct_listeners_per_track(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners of every track, from mergeable sketches."""
    return distinct_listeners_per_track(read_table(spark, root, "plays"))


def daily_distinct_listeners(plays: DataFrame) -> DataFrame:
    return plays.groupBy(day_of("played_at").alias("day")).agg(
        sketches.approx_distinct("listener_id").alias("approx_listeners")
    )


def approx_daily_distinct_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per day of play, from HyperLogLog sketches."""
    return daily_distinct_listeners(read_table(spark, root, "plays"))


def popularity_quantiles(tracks: DataFrame) -> DataFrame:
    rows = tracks.where(F.col("loaded_at").isNotNull() & F.col("popularity").isNotNull())
    q = rows.groupBy("loaded_at").agg(sketches.approx_quantiles("popularity", [0.5, 0.9]).alias("q"))
    return q.select("loaded_at", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))


def approx_popularity_quantiles_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of popularity per snapshot."""
    return popularity_quantiles(read_table(spark, root, "top_tracks"))


def heavy_hitter_tracks(plays: DataFrame, share: float = HEAVY_HITTER_SHARE, capacity: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """Tracks with at least ``share`` of all plays, with estimated counts.

    A Misra-Gries estimate is low by at most ``N / (capacity + 1)``, so
    reporting estimates of at least ``share * N - N / (capacity + 1)`` keeps
    every true heavy hitter while rejecting tracks well below the share.
    """
    rows = plays.where(F.col("track_id").isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    summary = sketches.heavy_hitters(rows, "track_id", capacity)
    slack = 1.0 / (capacity + 1)
    hits = summary.where(F.col("count") >= (F.lit(share) - F.lit(slack)) * total)
    return hits.select(
        F.col("item").alias("track_id"),
        F.col("count").cast("bigint").alias("approx_plays"),
        (F.col("count") / total).alias("share"),
    )


def approx_heavy_hitter_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Tracks with at least 1% of all plays, with Misra-Gries estimated counts."""
    return heavy_hitter_tracks(read_table(spark, root, "plays"))


def daily_listener_sketches(plays: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One HyperLogLog sketch of listener ids per day of play.

    Stored sketches are small (a few KB per day) and mergeable, so coarser
    periods are answered by unioning them instead of re-reading the plays.
    """
    return plays.groupBy(day_of("played_at").alias("day")).agg(
        F.hll_sketch_agg("listener_id", lg_config_k).alias("listener_sketch")
    )


def weekly_listeners_from_sketches(sketches_by_day: DataFrame) -> DataFrame:
    """Estimated distinct listeners per week, by merging the daily sketches."""
    weekly = sketches_by_day.groupBy(F.date_trunc("week", "day").cast("date").alias("week_start")).agg(
        F.hll_union_agg("listener_sketch").alias("_u")
    )
    return weekly.select("week_start", F.hll_sketch_estimate("_u").alias("approx_listeners"))


def weekly_distinct_listeners_from_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per week from merged daily sketches."""
    return weekly_listeners_from_sketches(daily_listener_sketches(read_table(spark, root, "plays")))
