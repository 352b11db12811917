"""Audio profiles: means over top-track rows joined to their feature rows.

The models define a profile as averages over ``top_tracks LEFT JOIN
audio_features ON track_id``: a track with two feature rows counts twice,
and each mean skips its own NULLs.  Materialising that join multiplies rows
for every repeated feature row.  Instead the feature side is reduced to one
row per track holding its row count and, per feature, a sum and a non-null
count.  A track row then stands for ``max(1, feature_rows)`` joined rows, so

    mean(x) = sum(track_rows * feature_sum) / sum(track_rows * feature_count)
    mean(popularity) = sum(popularity * w) / sum(w * [popularity is not null])

with ``w = max(1, feature_rows)``.  The join carries exactly one right row per
key (no fan-out), and the right side is small enough for Catalyst to
broadcast whenever its measured size allows.  Sums are additive, so profiles
at one grain roll up to a coarser one without re-reading the tracks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.schemas import FEATURE_COLUMNS

# Features averaged by the snapshot profile, in output order.
PROFILE_FEATURES = ["danceability", "energy", "loudness", "speechiness", "tempo", "liveness"]


def join_tracks_features(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Every track row with the features of each feature row of its track.

    A NULL ``track_id`` matches nothing; unmatched rows are kept once with
    NULL features; the feature table's ``loaded_at`` is ignored.
    """
    right = features.select("track_id", *FEATURE_COLUMNS)
    joined = tracks.select("listener_id", "track_id", "popularity", "loaded_at").join(
        right, on="track_id", how="left"
    )
    return joined.select("listener_id", "track_id", "popularity", "loaded_at", *FEATURE_COLUMNS)


def feature_sums(features: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row per non-null track id: row count, and sum/count per measure."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("_feature_rows")]
    for m in measures:
        value = F.col(m).cast("double")
        aggs.append(F.sum(value).alias(f"_fs_{m}"))
        aggs.append(F.count(value).alias(f"_fc_{m}"))
    return features.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(*aggs)


def profile_sums(
    tracks: DataFrame,
    features: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str] = (*PROFILE_FEATURES, "duration_ms"),
    with_popularity: bool = True,
) -> DataFrame:
    """Additive sums of the joined rows per group.

    Columns: the group columns, ``_rows`` (joined rows), and per measure
    ``_s_<m>`` / ``_n_<m>`` (sum and non-null count over joined rows);
    ``popularity`` when asked.
    """
    per_track = feature_sums(features, measures)
    keep = list(dict.fromkeys([*group_cols, "track_id", "popularity"]))
    joined = tracks.select(*keep).join(per_track, on="track_id", how="left")
    weight = F.coalesce(F.col("_feature_rows"), F.lit(1))
    aggs: list[Column] = [F.sum(weight).alias("_rows")]
    if with_popularity:
        pop = F.col("popularity").cast("double")
        aggs.append(F.sum(pop * weight).alias("_s_popularity"))
        aggs.append(F.sum(F.when(pop.isNotNull(), weight)).alias("_n_popularity"))
    for m in measures:
        aggs.append(F.sum(F.col(f"_fs_{m}")).alias(f"_s_{m}"))
        aggs.append(F.sum(F.col(f"_fc_{m}")).alias(f"_n_{m}"))
    return joined.groupBy(*group_cols).agg(*aggs)


def rollup_sums(sums: DataFrame, group_cols: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Re-aggregate profile sums to a coarser grain."""
    value_cols = [c for c in sums.columns if c.startswith(("_s_", "_n_")) or c == "_rows"]
    return sums.groupBy(*group_cols).agg(*extra, *[F.sum(c).alias(c) for c in value_cols])


def mean_of(measure: str) -> Column:
    """Mean of a measure from its sum and count; NULL when nothing counted."""
    n = F.col(f"_n_{measure}")
    return F.when(n > 0, F.col(f"_s_{measure}") / n)


def profile_columns(with_popularity: bool = True) -> list[Column]:
    """The eight averages of a snapshot profile, from profile sums."""
    cols: list[Column] = []
    if with_popularity:
        cols.append(mean_of("popularity").alias("avg_popularity"))
    for m in PROFILE_FEATURES:
        cols.append(mean_of(m).alias(f"avg_{m}"))
    cols.append((mean_of("duration_ms") / F.lit(1000.0)).alias("avg_duration_seconds"))
    return cols


def audio_profile(tracks: DataFrame, features: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Group columns followed by the eight profile averages."""
    sums = profile_sums(tracks, features, group_cols)
    return sums.select(*group_cols, *profile_columns())
