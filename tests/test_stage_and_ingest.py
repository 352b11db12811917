import datetime as dt

import pytest

from oracle import assert_same_rows
from playlake.plans import increments, ingest, stage, standin

CASES = [
    (increments.feature_high_water_mark, increments.FEATURE_HIGH_WATER_MARK_SQL),
    (increments.distinct_track_loads, increments.DISTINCT_TRACK_LOADS_SQL),
    (increments.pending_track_loads, increments.PENDING_TRACK_LOADS_SQL),
    (ingest.flatten_track_items, ingest.FLATTEN_TRACK_ITEMS_SQL),
    (ingest.listener_fetch_status, ingest.LISTENER_FETCH_STATUS_SQL),
    (ingest.landed_batch_paths, ingest.LANDED_BATCH_PATHS_SQL),
    (stage.stage_file_inventory, stage.STAGE_FILE_INVENTORY_SQL),
    (stage.load_staged_top_tracks, stage.LOAD_STAGED_TOP_TRACKS_SQL),
    (stage.load_staged_ingest_time, stage.LOAD_STAGED_INGEST_TIME_SQL),
    (stage.quarantine_stage_rows, stage.QUARANTINE_STAGE_ROWS_SQL),
    (stage.late_staged_files, stage.LATE_STAGED_FILES_SQL),
    (stage.rejected_stage_files, stage.REJECTED_STAGE_FILES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(query(spark, root), sql, root)


STANDIN = [
    (standin.snapshot_audio_profile_standin, standin.SNAPSHOT_AUDIO_PROFILE_STANDIN_SQL),
    (standin.pending_track_loads_standin, standin.PENDING_TRACK_LOADS_STANDIN_SQL),
    (standin.listener_top_tracks_standin, standin.LISTENER_TOP_TRACKS_STANDIN_SQL),
]


@pytest.mark.parametrize("query,sql", STANDIN, ids=[c[0].__name__ for c in STANDIN])
def test_standin_matches_sql(spark, sf01, query, sql):
    assert_same_rows(query(spark, sf01), sql, sf01)


def test_standin_profile_row_count(spark, sf001):
    assert standin.snapshot_audio_profile_standin(spark, sf001).count() == 2289


def test_number_drift_nulls_only_the_field(spark):
    from playlake.operators import responses as resp
    from playlake.schemas import TOP_TRACK_RESPONSES

    # Made-up response for the test: popularity as a number, a numeric string
    # and an object.
    body = ('{"items": [{"id": "a", "popularity": 72.5, "artists": []}, {"id": "b", "popularity": "10"},'
            ' {"id": "c", "popularity": {"x": 1}, "artists": [{"name": "Z"}]}]}')
    df = spark.createDataFrame([(1, 2, None, "short_term", 25, 200, body, None)], TOP_TRACK_RESPONSES)
    rows = resp.flatten_items(resp.successful_responses(df)).select("track_id", "popularity", "artists_name").collect()
    assert sorted(map(tuple, rows)) == [("a", 73, ""), ("b", 10, ""), ("c", None, "Z")]


def test_quarantine_routing_splits_every_row(spark, odd, scratch_dir):
    from playlake.lake import Lake
    from playlake.sources.tables import read_table

    lake = Lake(spark, scratch_dir)
    staged = read_table(spark, odd, "staged_top_tracks")
    out = stage.route_stage_rows(lake, staged)
    bad, good = out["quarantine"].count(), out["top_tracks"].count()
    assert bad == stage.quarantined(staged).count()
    assert bad + good == staged.count()
    assert out["top_tracks"].where("loaded_at is null or track_id is null").count() == 0
