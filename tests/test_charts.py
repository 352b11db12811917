import pytest

from oracle import assert_same_rows
from playlake.plans import charts

CASES = [
    (charts.snapshot_record_counts, charts.SNAPSHOT_RECORD_COUNTS_SQL),
    (charts.global_top_tracks_chart, charts.GLOBAL_TOP_TRACKS_CHART_SQL),
    (charts.daily_track_popularity, charts.DAILY_TRACK_POPULARITY_SQL),
    (charts.track_first_seen, charts.TRACK_FIRST_SEEN_SQL),
    (charts.track_cooccurrence_in_top_lists, charts.TRACK_COOCCURRENCE_IN_TOP_LISTS_SQL),
    (charts.tracks_missing_features, charts.TRACKS_MISSING_FEATURES_SQL),
    (charts.track_attribute_versions, charts.TRACK_ATTRIBUTE_VERSIONS_SQL),
    (charts.listener_top_artists, charts.LISTENER_TOP_ARTISTS_SQL),
    (charts.snapshot_chart_movement, charts.SNAPSHOT_CHART_MOVEMENT_SQL),
    (charts.listener_plays_vs_top_list_overlap, charts.LISTENER_PLAYS_VS_TOP_LIST_OVERLAP_SQL),
    (charts.opted_in_fetch_gaps, charts.OPTED_IN_FETCH_GAPS_SQL),
    (charts.weekly_artist_chart, charts.WEEKLY_ARTIST_CHART_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(query(spark, root), sql, root)


def test_attribute_history_merge_matches_full_rebuild(spark, sf01, scratch_dir):
    from pyspark.sql import functions as F

    from playlake.lake import Lake
    from playlake.sources.tables import read_table

    tracks = read_table(spark, sf01, "top_tracks")
    early = tracks.where(F.col("loaded_at") < "2024-11-15")
    late = tracks.where(~(F.col("loaded_at") < "2024-11-15") | F.col("loaded_at").isNull())
    lake = Lake(spark, scratch_dir)
    charts.merge_attribute_history(lake, early, early)
    merged = charts.merge_attribute_history(lake, tracks, late)
    want = charts.attribute_versions(tracks)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, want.collect()))


def test_attribute_versions_across_days(spark):
    import datetime as dt

    from playlake.schemas import TOP_TRACKS

    def at(day, hour):
        return dt.datetime(2025, 1, day, hour)

    rows = [
        ("A", "t", "x", 1, at(1, 1), 1),
        ("A", "t", "x", 1, at(1, 5), 2),
        ("B", "t", "x", 1, at(1, 9), 1),
        ("B", "t", "x", 1, at(3, 2), 1),
        ("A", "t", "x", 1, at(3, 4), 1),
        ("A", "t", "x", 1, at(4, 4), 1),
    ]
    got = sorted(tuple(r) for r in charts.attribute_versions(spark.createDataFrame(rows, TOP_TRACKS)).collect())
    assert got == [
        ("t", "A", "x", at(1, 1), at(1, 9), False),
        ("t", "A", "x", at(3, 4), None, True),
        ("t", "B", "x", at(1, 9), at(3, 4), False),
    ]
