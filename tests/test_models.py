import datetime as dt

import pytest
from pyspark.sql import types as T

from oracle import assert_same_rows
from playlake.lake import Lake
from playlake.plans import models
from playlake.schemas import AUDIO_FEATURES, TOP_TRACKS

CASES = [
    (models.stg_top_tracks, models.STG_TOP_TRACKS_SQL),
    (models.stg_audio_features, models.STG_AUDIO_FEATURES_SQL),
    (models.join_tracks_features, models.TRACKS_JOINED_TO_FEATURES_SQL),
    (models.snapshot_audio_profile, models.SNAPSHOT_AUDIO_PROFILE_SQL),
    (models.listener_snapshot_profile, models.LISTENER_SNAPSHOT_PROFILE_SQL),
    (models.weekly_listener_profile, models.WEEKLY_LISTENER_PROFILE_SQL),
    (models.listener_profile_drift, models.LISTENER_PROFILE_DRIFT_SQL),
    (models.snapshot_profile_latest_features, models.SNAPSHOT_PROFILE_LATEST_FEATURES_SQL),
    (models.feature_coverage_by_snapshot, models.FEATURE_COVERAGE_BY_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_models_match_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(query(spark, root), sql, root)


def day(d: int) -> dt.datetime:
    return dt.datetime(2025, 5, d)


def golden_inputs(spark):
    tracks = spark.createDataFrame(
        [
            (None, "a", "x", 80, day(5), 1),
            (None, "b", "x", 60, day(5), 1),
            (None, "c", "x", 10, day(5), 1),
            (None, "a", "x", 90, day(6), 1),
            (None, "a", "x", 90, day(6), 1),
            (None, "d", "x", 30, day(6), 1),
            (None, "c", "x", 40, day(7), 1),
        ],
        TOP_TRACKS,
    )
    def feat(tid, dance, energy, loud, speech, tempo, live, dur, when):
        return (tid, dance, energy, None, loud, None, speech, None, None, live, None, tempo, dur, None, when)

    features = spark.createDataFrame(
        [
            feat("a", 0.5, 0.75, -4.0, 0.125, 120.0, 0.25, 200000, day(4)),
            feat("b", 0.25, 0.375, -10.0, 0.5, None, 0.625, 170000, day(4)),
            feat("b", 0.75, 0.375, -10.0, 0.5, 100.0, 0.625, 170000, day(5)),
        ],
        AUDIO_FEATURES,
    )
    return tracks, features


def test_snapshot_profile_golden(spark):
    tracks, features = golden_inputs(spark)
    rows = {r["loaded_at"]: r for r in models.snapshot_profile(tracks, features).collect()}
    assert len(rows) == 3
    first = rows[day(5)]
    # track b has two feature rows, so it counts twice: (80 + 60 + 60 + 10) / 4
    assert first["avg_popularity"] == 52.5
    assert first["avg_danceability"] == 0.5
    assert first["avg_tempo"] == 110.0
    assert first["avg_duration_seconds"] == 180.0
    assert rows[day(6)]["avg_popularity"] == 70.0
    assert rows[day(6)]["avg_energy"] == 0.75
    assert rows[day(7)]["avg_popularity"] == 40.0
    assert rows[day(7)]["avg_danceability"] is None


def test_profile_does_not_depend_on_partitioning(spark):
    tracks, features = golden_inputs(spark)
    a = sorted(models.snapshot_profile(tracks.repartition(5), features.repartition(3)).collect())
    b = sorted(models.snapshot_profile(tracks.coalesce(1), features.coalesce(1)).collect())
    assert a == b


def test_profile_table_is_replaced_each_run(spark, scratch_dir):
    tracks, features = golden_inputs(spark)
    lake = Lake(spark, scratch_dir)
    first = models.build_snapshot_profile(lake, tracks, features)
    assert first.count() == 3
    second = models.build_snapshot_profile(lake, tracks.where("loaded_at < '2025-05-07'"), features)
    assert second.count() == 2
    assert lake.read("inter", "snapshot_audio_profile").count() == 2


def test_profile_plan_reads_only_needed_columns(spark, sf001):
    plan = models.snapshot_audio_profile(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "artists_name" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_empty_features_give_null_feature_means(spark):
    tracks, _ = golden_inputs(spark)
    empty = spark.createDataFrame([], AUDIO_FEATURES)
    rows = models.snapshot_profile(tracks, empty).collect()
    assert len(rows) == 3
    assert all(r["avg_energy"] is None for r in rows)
    assert isinstance(models.snapshot_profile(tracks, empty).schema["avg_energy"].dataType, T.DoubleType)
