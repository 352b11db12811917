import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from playlake.lake import Lake
from playlake.plans import facts, features, jobs
from playlake.sources.tables import read_table

CASES = [
    (facts.play_facts, facts.PLAY_FACTS_SQL),
    (facts.track_catalogue, facts.TRACK_CATALOGUE_SQL),
    (jobs.repair_missing_features, features.REPAIR_MISSING_FEATURES_SQL),
    (jobs.catch_up_runs, jobs.CATCH_UP_RUNS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert assert_same_rows(query(spark, root), sql, root) > 0


def test_catalogue_merges_in_any_order(spark, sf01, scratch_dir):
    responses = read_table(spark, sf01, "top_track_responses")
    lake = Lake(spark, scratch_dir)
    for part in (2, 0, 1):
        merged = facts.merge_track_catalogue(lake, responses.where(F.pmod("response_id", F.lit(3)) == part))
    assert_same_rows(merged, facts.TRACK_CATALOGUE_SQL, sf01)


def test_second_repair_adds_nothing(spark, sf01, scratch_dir):
    tables = [read_table(spark, sf01, t) for t in ("top_tracks", "feature_responses", "feature_csv", "audio_features")]
    lake = Lake(spark, scratch_dir)
    assert jobs.run_feature_repair(lake, *tables).count() > 0
    assert jobs.run_feature_repair(lake, *tables).count() == 0


def test_repeated_catch_up_adds_nothing(spark, sf001, scratch_dir):
    lake = Lake(spark, f"{scratch_dir}/lake")
    tables = [read_table(spark, sf001, t) for t in ("top_track_responses", "feature_responses")]

    def stored() -> list[int]:
        jobs.catch_up(spark, lake, f"{scratch_dir}/stage", *tables, jobs.CATCH_UP_RUNS[-2:])
        return [lake.read("raw", name).count() for name in ("top_tracks", "audio_features")]

    assert stored() == stored()


def test_a_hit_with_very_many_snapshots_and_plays(spark):
    """100,000 of each within one week, each play half a second after a snapshot."""
    n, start = 100_000, F.expr("timestamp_ntz'2024-03-04 00:00:00'")
    at = lambda seconds: (start + F.make_dt_interval(secs=seconds)).alias("at")
    ids = spark.range(n)
    tracks = ids.select(F.lit("hit").alias("track_id"), at(F.col("id") * 6).alias("loaded_at"), F.col("id").alias("popularity"))
    plays = ids.select(F.lit("hit").alias("track_id"), at(F.col("id") * 6 + 0.5).alias("played_at"), F.col("id").alias("listener_id"),
                       F.lit(1).cast("long").alias("ms_played"), F.lit("app").alias("client"), at(F.col("id") * 6 + 1).alias("received_at"))
    known = facts.with_known_popularity(plays, tracks)
    assert known.where("popularity = listener_id and popularity_at < played_at").count() == n
