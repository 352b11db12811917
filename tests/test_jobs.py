import datetime as dt
import os

from pyspark.sql import functions as F

from playlake.lake import Lake
from playlake.plans import ingest, jobs, models
from playlake.plans.stage import load_stage_files
from playlake.schemas import TOP_TRACK_RESPONSES
from playlake.sources.tables import read_table
from playlake.streaming import stage_loader


def _responses(spark):
    # Made-up API responses for the test: two good lists in one second, an
    # empty list, an error page and a redelivered copy of the first.
    t = dt.datetime(2025, 5, 6, 13, 5, 9, 250000)
    good1 = '{"items": [{"id": "a", "name": "A", "popularity": 72.5, "artists": [{"name": "X"}, {"name": "Y"}]},' \
            ' {"id": "b", "name": "B", "popularity": 10, "artists": []}]}'
    good2 = '{"items": [{"id": "c", "popularity": 40.0, "artists": [{"name": null}, {"name": "Z"}]}]}'
    rows = [
        (1, 10, t, "short_term", 25, 200, good1, None),
        (1, 10, t, "short_term", 25, 200, good1, None),
        (2, 11, t, "short_term", 25, 200, good2, None),
        (3, 12, t, "short_term", 25, 200, '{"items": []}', None),
        (4, 13, t, "short_term", 25, 503, "<html>down</html>", "503 Server Error"),
    ]
    return spark.createDataFrame(rows, TOP_TRACK_RESPONSES)


def test_ingest_lands_loads_and_reruns_add_nothing(spark, scratch_dir):
    lake = Lake(spark, f"{scratch_dir}/lake")
    responses = _responses(spark)
    out = ingest.run_ingest(spark, responses, lake, f"{scratch_dir}/stage")
    rows = sorted(tuple(r) for r in out["top_tracks"].select(
        "listener_id", "track_name", "track_id", "artists_name", "popularity", "loaded_at").collect())
    stamp = dt.datetime(2025, 5, 6, 13, 5, 9)
    assert rows == [
        (10, "A", "a", "X, Y", 73, stamp),
        (10, "B", "b", "", 10, stamp),
        (11, None, "c", "Z", 40, stamp),
    ]
    assert {r["batch"]: r["record_count"] for r in out["batch_counts"].collect()} == {"20250506_130509": 3}
    day_dir = f"{scratch_dir}/stage/top-tracks/year=2025/month=05/day=06/batch=20250506_130509"
    assert any(name.endswith(".parquet") for name in os.listdir(day_dir))
    again = ingest.run_ingest(spark, responses, lake, f"{scratch_dir}/stage")
    assert again["top_tracks"].count() == 3


def test_clock_time_ingest_shares_one_snapshot(spark, scratch_dir):
    lake = Lake(spark, f"{scratch_dir}/lake")
    run_at = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    out = ingest.run_ingest(spark, _responses(spark), lake, f"{scratch_dir}/stage", clock_time=run_at)
    assert {r[0] for r in out["top_tracks"].select("loaded_at").distinct().collect()} == {dt.datetime(2025, 1, 1)}
    assert out["stg_top_tracks"].count() == 3


def test_stage_stream_loads_each_file_once_and_late_files_keep_their_stamp(spark, scratch_dir):
    stage = f"{scratch_dir}/stage"
    lake = Lake(spark, f"{scratch_dir}/lake")
    schema = "listener_id bigint, artists_name string, track_name string, track_id string, popularity double"
    first = spark.createDataFrame([(1, "X", "A", "a", 72.5)], schema)
    first.coalesce(1).write.parquet(f"{stage}/top-tracks/2025/05/06/top-tracks_20250506_130509.parquet")
    bad = spark.createDataFrame([(1, "X", "B", "b", 1.0)], schema)
    bad.coalesce(1).write.parquet(f"{stage}/top-tracks/2025/13/06/top-tracks_20251306_000000.parquet")
    with open(f"{scratch_dir}/stage/note.txt", "w") as fh:
        fh.write("not data")
    ck = f"{scratch_dir}/ck"
    loaded = stage_loader.load_stage_once(spark, stage, lake, ck)
    assert [tuple(r) for r in loaded.select("track_id", "popularity", "loaded_at").collect()] == [
        ("a", 73, dt.datetime(2025, 5, 6, 13, 5, 9))
    ]
    assert stage_loader.load_stage_once(spark, stage, lake, ck).count() == 1
    late = spark.createDataFrame([(2, "Y", "C", "c", 3.0)], schema)
    late.coalesce(1).write.parquet(f"{stage}/top-tracks/2025/04/01/top-tracks_20250401_000000.parquet")
    after = stage_loader.load_stage_once(spark, stage, lake, ck)
    assert after.count() == 2
    assert after.where("track_id = 'c'").first()["loaded_at"] == dt.datetime(2025, 4, 1)
    rejected = stage_loader.rejected_stage_files(spark, stage).collect()
    assert [r["reason"] for r in rejected] == ["invalid_stamp"]


def test_daily_run_builds_profile(spark, sf001, scratch_dir):
    lake = Lake(spark, f"{scratch_dir}/lake")
    out = jobs.run_daily(
        spark, lake, f"{scratch_dir}/stage",
        read_table(spark, sf001, "top_track_responses"),
        read_table(spark, sf001, "feature_responses"),
        read_table(spark, sf001, "top_tracks"),
        read_table(spark, sf001, "audio_features"),
    )
    profile = out["snapshot_audio_profile"]
    loaded_at = {r[0] for r in profile.select("loaded_at").collect()}
    hist = {r[0] for r in read_table(spark, sf001, "top_tracks").select("loaded_at").distinct().collect()}
    assert hist <= loaded_at
    assert lake.read("staging", "stg_top_tracks").count() == out["stg_top_tracks"].count()


def test_ingest_of_only_failed_responses_lands_nothing(spark, scratch_dir):
    lake = Lake(spark, f"{scratch_dir}/lake")
    failed = _responses(spark).where("http_status <> 200 or response_id = 3")
    counts = ingest.land_responses(spark, failed, f"{scratch_dir}/stage")
    assert counts.count() == 0
    assert not os.path.exists(f"{scratch_dir}/stage/top-tracks")
    out = ingest.run_ingest(spark, failed, lake, f"{scratch_dir}/stage2")
    assert out["batch_counts"].count() == 0


def test_files_of_any_number_type_load_together(spark, scratch_dir):
    """Made-up batches as data frames write them: whole numbers, doubles, ids
    beside missing ones, columns missing or in another order."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    stage, lake, ck = f"{scratch_dir}/stage", Lake(spark, f"{scratch_dir}/lake"), f"{scratch_dir}/ck"
    names = {"track_name": ["n", "n"], "track_id": ["t", "t"], "artists_name": ["a", "a"]}
    frames = [
        {"popularity": pa.array([70, None], pa.int64()), "listener_id": pa.array([1, 2]), **names},
        {**names, "popularity": pa.array([71, 72], pa.int32())},
        {"popularity": pa.array([72.5, float("nan")]), "listener_id": pa.array([3.0, float("nan")]), **names, "extra": ["x", "y"]},
        {"popularity": pa.array([None, None], pa.null()), "listener_id": pa.array([4, 5], pa.int32()), **names},
    ]
    want = {("70", 1), ("None", 2), ("71", None), ("72", None), ("73", 3), ("None", None), ("None", 4), ("None", 5)}
    seen = lambda df: {(str(r.popularity), r.listener_id) for r in df.collect()}

    def land(k):
        folder = f"{stage}/2024/10/0{k + 1}"
        os.makedirs(folder)
        pq.write_table(pa.table(frames[k]), f"{folder}/top-tracks_2024100{k + 1}_120000.parquet")

    for k in (0, 1):
        land(k)
    assert stage_loader.load_stage_once(spark, stage, lake, ck, max_files_per_trigger=1).count() == 4
    for k in (2, 3):
        land(k)
    for _ in range(2):
        loaded = stage_loader.load_stage_once(spark, stage, lake, ck)
        assert loaded.count() == 8 and seen(loaded) == want
    backfill = load_stage_files(spark, stage, Lake(spark, f"{scratch_dir}/other"))["top_tracks"]
    assert backfill.count() == 8 and seen(backfill) == want


def test_landing_reads_the_days_of_its_responses_only(spark, scratch_dir):
    for day in ("year=2024/month=10/day=02", "year=2024/month=10/day=03"):
        spark.createDataFrame([(int(day[-1]),)], "response_id bigint").write.parquet(f"{scratch_dir}/{day}/batch=x")
    ids = lambda *days: {r[0] for r in stage_loader.landed_response_ids(spark, scratch_dir, list(days)).collect()}
    assert ids("year=2024/month=10/day=02", "year=2023/month=01/day=01") == {2}
    assert ids("year=2023/month=01/day=01") == set()
    assert ids("year=2024/month=10/day=02", "year=2024/month=10/day=03") == {2, 3}


def test_each_catch_up_run_takes_only_what_was_fetched_since_the_last(spark, sf001, monkeypatch):
    taken, ingest = [], jobs.ingest.run_ingest

    def counted(spark, responses, *rest):
        taken.append(responses.count())
        return ingest(spark, responses, *rest)

    monkeypatch.setattr(jobs.ingest, "run_ingest", counted)
    jobs.catch_up_runs(spark, sf001, ("2024-07-01 00:00:00", "2024-10-01 00:00:00", "2025-01-01 00:00:00"))
    assert len(taken) == 3 and sum(taken) == read_table(spark, sf001, "top_track_responses").count()
