import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from playlake.lake import Lake
from playlake.plans import features
from playlake.sources.tables import read_table

CASES = [
    (features.parsed_feature_lookups, features.PARSED_FEATURE_LOOKUPS_SQL),
    (features.enrich_audio_features, features.ENRICH_AUDIO_FEATURES_SQL),
    (features.parse_feature_csv, features.PARSE_FEATURE_CSV_SQL),
    (features.match_csv_features, features.MATCH_CSV_FEATURES_SQL),
    (features.enrich_from_feature_csv, features.ENRICH_FROM_FEATURE_CSV_SQL),
    (features.latest_audio_features, features.LATEST_AUDIO_FEATURES_SQL),
    (features.upsert_csv_features, features.UPSERT_CSV_FEATURES_SQL),
    (features.invalid_audio_features, features.INVALID_AUDIO_FEATURES_SQL),
    (features.conflicting_feature_rows, features.CONFLICTING_FEATURE_ROWS_SQL),
    (features.dedupe_raw_top_tracks, features.DEDUPE_RAW_TOP_TRACKS_SQL),
    (features.csv_conflicting_track_ids, features.CSV_CONFLICTING_TRACK_IDS_SQL),
    (features.csv_uncovered_pending_pairs, features.CSV_UNCOVERED_PENDING_PAIRS_SQL),
    (features.failed_feature_lookups, features.FAILED_FEATURE_LOOKUPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(query(spark, root), sql, root)


def test_enrichment_appends_and_rerun_adds_nothing(spark, sf001, scratch_dir):
    lake = Lake(spark, scratch_dir)
    lake.write(read_table(spark, sf001, "audio_features"), "raw", "audio_features")
    before = lake.read("raw", "audio_features").count()
    tracks = read_table(spark, sf001, "top_tracks")
    lookups = read_table(spark, sf001, "feature_responses")
    appended = features.run_enrichment(lake, tracks, lookups).count()
    assert lake.read("raw", "audio_features").count() == before + appended
    again = features.run_enrichment(lake, tracks, lookups).count()
    assert again == 0
    assert lake.read("raw", "audio_features").count() == before + appended


def test_dimension_merge_is_order_independent(spark, sf001, scratch_dir):
    rows = read_table(spark, sf001, "audio_features")
    old = rows.where(F.col("loaded_at") < "2024-08-01")
    new = rows.where(~(F.col("loaded_at") < "2024-08-01") | F.col("loaded_at").isNull())
    a = Lake(spark, scratch_dir + "/a")
    features.merge_feature_dimension(a, old)
    got_a = features.merge_feature_dimension(a, new)
    b = Lake(spark, scratch_dir + "/b")
    features.merge_feature_dimension(b, new)
    got_b = features.merge_feature_dimension(b, old)
    want = features.latest_audio_features(spark, sf001)
    assert sorted(map(tuple, got_a.collect())) == sorted(map(tuple, want.collect()))
    assert sorted(map(tuple, got_b.collect())) == sorted(map(tuple, want.collect()))


def test_raw_table_dedupe_is_atomic_and_idempotent(spark, sf001, scratch_dir):
    lake = Lake(spark, scratch_dir)
    lake.write(read_table(spark, sf001, "top_tracks"), "raw", "top_tracks")
    once = features.replace_with_distinct(lake).count()
    twice = features.replace_with_distinct(lake).count()
    assert once == twice == read_table(spark, sf001, "top_tracks").distinct().count()


def test_csv_reports(spark, odd):
    csv_rows = read_table(spark, odd, "feature_csv")
    bad = features.unparsable_csv_rows(csv_rows).collect()
    assert all(len(r["bad_fields"]) > 0 for r in bad)
    conflicts = features.conflicting_csv_ids(read_table(spark, odd, "audio_features"), csv_rows)
    assert conflicts.where("csv_versions < 2").count() == 0


def test_csv_enrichment_appends_and_reports_uncovered(spark, sf001, scratch_dir):
    lake = Lake(spark, scratch_dir)
    lake.write(read_table(spark, sf001, "audio_features"), "raw", "audio_features")
    before = lake.read("raw", "audio_features").count()
    tracks = read_table(spark, sf001, "top_tracks")
    csv_rows = read_table(spark, sf001, "feature_csv")
    out = features.run_csv_enrichment(lake, tracks, csv_rows)
    appended, uncovered = out["appended"].count(), out["uncovered"].count()
    assert lake.read("raw", "audio_features").count() == before + appended
    pending = features.incremental.pending_track_loads(tracks, read_table(spark, sf001, "audio_features")).count()
    covered = out["appended"].select("track_id", "loaded_at").distinct().count()
    assert covered + uncovered == pending


def test_csv_upsert_keeps_looked_up_tracks_and_is_idempotent(spark, sf001, scratch_dir):
    lake = Lake(spark, scratch_dir)
    feats = read_table(spark, sf001, "audio_features")
    csv_rows = read_table(spark, sf001, "feature_csv")
    first = features.run_csv_upsert(lake, feats, csv_rows)["dimension"]
    rows1 = sorted(map(tuple, first.collect()), key=str)
    second = features.run_csv_upsert(lake, feats, csv_rows)["dimension"]
    assert sorted(map(tuple, second.collect()), key=str) == rows1
    api = {r["track_id"]: tuple(r) for r in features.latest_audio_features(spark, sf001).collect()}
    for r in second.where("source = 'api'").collect():
        assert tuple(r)[:-1] == api[r["track_id"]]
    assert second.groupBy("track_id").count().where("count > 1").count() == 0
