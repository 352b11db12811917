"""Jobs that call the music API from the cluster.

``fetch_listener_top_tracks`` asks the top-tracks endpoint for every
opted-in listener; ``lookup_pending_features`` asks the feature endpoint
once per distinct pending track id and attaches the answers to every
pending snapshot of that track.  Both take a transport (see
``playlake.sources.remote``) so that the same job runs against the live
service, a recorded one, or a test double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators import features as feat
from playlake.operators import incremental
from playlake.schemas import AUDIO_FEATURES
from playlake.sources import remote

# Query parameters of a top-tracks request: range and number of items.
TOP_TRACKS_PARAMS = {"time_range": "short_term", "limit": 25}


def fetch_top_tracks(
    listeners: DataFrame,
    transport: remote.Transport,
    time_range: str = "short_term",
    limit: int = 25,
    partitions: int = 8,
) -> DataFrame:
    """One recorded response per opted-in listener, in the shape of the
    response table (status, body and error per request).  Checkpointed, so
    retried tasks never change what later steps see."""
    opted = listeners.where(F.col("top_tracks_opt_in")).select("listener_id")
    params = {"time_range": time_range, "limit": limit}
    answers = remote.fetch(opted, "listener_id", transport, params=params, partitions=partitions)
    rows = answers.select(
        F.xxhash64("key", "requested_at", F.lit(time_range)).alias("response_id"),
        F.col("key").cast("bigint").alias("listener_id"),
        "requested_at",
        F.lit(time_range).alias("time_range"),
        F.lit(limit).cast("int").alias("request_limit"),
        "http_status",
        "body",
        "error",
    )
    return rows.checkpoint()


def lookup_pending_features(
    tracks: DataFrame,
    features: DataFrame,
    transport: remote.Transport,
    partitions: int = 8,
) -> dict[str, DataFrame]:
    """Look up each distinct pending track id once and attach the features
    to every pending pair; failed lookups are reported, not raised."""
    pending = incremental.pending_track_loads(tracks, features).where(F.col("track_id").isNotNull())
    answers = remote.fetch(pending, "track_id", transport, partitions=partitions)
    recorded = answers.select(
        F.xxhash64("key", "requested_at").alias("request_id"),
        F.col("key").alias("track_id"),
        "requested_at",
        "http_status",
        "body",
        "error",
    ).checkpoint()
    parsed = feat.parsed_lookups(recorded)
    rows = pending.join(feat.latest_lookup_per_track(parsed), on="track_id").select(*AUDIO_FEATURES.fieldNames())
    failed = recorded.join(parsed.select("request_id"), on="request_id", how="left_anti")
    return {"responses": recorded, "features": rows, "failed": failed}
