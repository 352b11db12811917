import datetime as dt
import json
import os

from pyspark.sql import functions as F

from playlake.plans import listening
from playlake.plans import remote as remote_jobs
from playlake.schemas import AUDIO_FEATURES, FEATURE_COLUMNS, PLAYS, TOP_TRACKS
from playlake.streaming import plays as streams
from playlake.streaming import responses as response_streams
from playlake.sources.tables import read_table


def t(minutes: float) -> dt.datetime:
    return dt.datetime(2024, 3, 1, 10, 0) + dt.timedelta(minutes=minutes)


def _write(spark, rows, path):
    spark.createDataFrame(rows, PLAYS).coalesce(1).write.mode("append").parquet(path)


FIRST = [
    (1, "a", t(0), 1000, "web", t(0)),
    (1, "b", t(20), None, "web", t(20)),
    (2, "a", t(5), 30, None, t(6)),
    (2, "a", t(5), 30, None, t(6)),
]
SECOND = [
    (2, "a", t(5), 30, None, t(6)),          # redelivered much later
    (1, "c", t(45), 10, "web", t(3000)),     # late: joins the first session of listener 1
    (3, None, t(100), 5, "ios", t(3001)),
]


def _batch(spark, rows):
    return spark.createDataFrame(rows, PLAYS)


def test_stream_dedupe_and_sessions_survive_restart(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    _write(spark, FIRST, src)
    clean, sessions, ck = f"{scratch_dir}/clean", f"{scratch_dir}/sessions", f"{scratch_dir}/ck"
    streams.run_listening_sessions(spark, src, clean, sessions, ck)
    _write(spark, SECOND, src)
    got = streams.run_listening_sessions(spark, src, clean, sessions, ck)
    got = sorted(tuple(r) for r in got.collect())
    want = sorted(tuple(r) for r in listening.listening_sessions_of(_batch(spark, FIRST + SECOND)).collect())
    assert got == want
    again = streams.run_listening_sessions(spark, src, clean, sessions, ck)
    assert sorted(tuple(r) for r in again.collect()) == want
    clean_rows = spark.read.parquet(clean).select(*PLAYS.fieldNames())
    assert clean_rows.count() == _batch(spark, FIRST + SECOND).distinct().count()


def test_stream_counts_add_up_once(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    _write(spark, FIRST, src)
    streams.run_track_play_counts(spark, src, f"{scratch_dir}/counts", f"{scratch_dir}/ck1")
    streams.run_listener_daily_counts(spark, src, f"{scratch_dir}/daily", f"{scratch_dir}/ck2")
    _write(spark, SECOND, src)
    counts = streams.run_track_play_counts(spark, src, f"{scratch_dir}/counts", f"{scratch_dir}/ck1")
    daily = streams.run_listener_daily_counts(spark, src, f"{scratch_dir}/daily", f"{scratch_dir}/ck2")
    assert sorted(tuple(r) for r in counts.collect()) == [("a", 4, t(5)), ("b", 1, t(20)), ("c", 1, t(45))]
    assert sorted(tuple(r) for r in daily.collect()) == [
        (1, dt.date(2024, 3, 1), 3, 1010),
        (2, dt.date(2024, 3, 1), 3, 90),
        (3, dt.date(2024, 3, 1), 1, 5),
    ]


def _write_chunk(spark, rows, path, order):
    _write(spark, rows, f"{path}/chunk={order}")
    for name in os.listdir(f"{path}/chunk={order}"):
        os.utime(f"{path}/chunk={order}/{name}", (1_000_000 + order * 100, 1_000_000 + order * 100))


def test_watermarked_hourly_counts_drop_very_late_plays(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    _write_chunk(spark, [(1, "a", t(0), 1, "w", t(0)), (1, "a", t(10), 1, "w", t(10))], src, 1)
    _write_chunk(spark, [(1, "b", t(600), 1, "w", t(600))], src, 2)
    _write_chunk(spark, [(1, "b", t(1200), 1, "w", t(1200))], src, 3)
    # Arrives after the 10:00 window has closed (lateness is checked against
    # the watermark reached before the previous micro-batch): dropped.
    _write_chunk(spark, [(1, "a", t(1), 1, "w", t(2000))], src, 4)
    out = streams.run_hourly_play_counts(spark, src, f"{scratch_dir}/hourly", f"{scratch_dir}/ck",
                                         max_files_per_trigger=1)
    rows = {(r["window_start"], r["track_id"]): r["plays"] for r in out.collect()}
    assert rows[(t(0), "a")] == 2


def test_response_stream_counts_each_response_once(spark, scratch_dir):
    # Made-up responses for the test: one list delivered twice, in two files.
    doc = json.dumps({"items": [{"id": "x", "name": "X", "popularity": 1.5, "artists": [{"name": "A"}]}]})
    row = (7, 70, dt.datetime(2025, 1, 2, 3, 4, 5, 600000), "short_term", 25, 200, doc, None)
    schema = read_table.__globals__["DECLARED"]["top_track_responses"]
    spark.createDataFrame([row], schema).write.mode("append").parquet(f"{scratch_dir}/src")
    spark.createDataFrame([row], schema).write.mode("append").parquet(f"{scratch_dir}/src")
    out = response_streams.run_response_ingest(spark, f"{scratch_dir}/src", f"{scratch_dir}/raw", f"{scratch_dir}/ck",
                                               max_files_per_trigger=1)
    assert [tuple(r) for r in out.collect()] == [(70, "X", "x", "A", 2, dt.datetime(2025, 1, 2, 3, 4, 5))]


def test_remote_lookup_drops_failures_and_fans_out_pairs(spark):
    class StubFeatureService:
        """Made-up feature service for the test: 'bad' fails, 'empty' is {}."""

        def __call__(self, key, params, timeout):
            if key == "bad":
                return 500, None, "500 Server Error"
            if key == "empty":
                return 200, "{}", None
            doc = {c: 1 for c in FEATURE_COLUMNS}
            doc["tempo"] = float(len(key))
            return 200, json.dumps(doc), None

    tracks = spark.createDataFrame(
        [(None, k, "x", 1, t(d), 1) for k, d in [("ok", 0), ("ok", 60), ("bad", 0), ("empty", 0)]], TOP_TRACKS
    )
    features = spark.createDataFrame([], AUDIO_FEATURES)
    out = remote_jobs.lookup_pending_features(tracks, features, StubFeatureService(), partitions=2)
    rows = out["features"].collect()
    assert sorted((r["track_id"], r["loaded_at"]) for r in rows) == [("ok", t(0)), ("ok", t(60))]
    assert out["responses"].count() == 3
    assert sorted(r["track_id"] for r in out["failed"].collect()) == ["bad", "empty"]
    assert out["responses"].where(F.col("track_id") == "ok").first()["http_status"] == 200


def test_session_stream_bridges_and_splits_with_late_plays(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    base = [
        (7, "a", t(0), 1, "w", t(0)),
        (7, "b", t(50), 1, "w", t(50)),        # 50 min later: second session
        (7, "c", t(3000), 1, "w", t(3000)),    # two days later: third session
    ]
    late = [
        (7, "d", t(25), 1, "w", t(3100)),      # bridges the first two sessions
        (7, "e", t(-2000), 1, "w", t(3100)),   # far in the past: a session of its own
        (7, "f", t(3030), 1, "w", t(3100)),    # exactly 30 minutes on: extends the third
        (8, "g", t(10), 1, "w", t(3100)),      # a new listener
    ]
    _write_chunk(spark, base, src, 1)
    streams.run_listening_sessions(spark, src, f"{scratch_dir}/clean", f"{scratch_dir}/sessions", f"{scratch_dir}/ck")
    _write_chunk(spark, late, src, 2)
    got = streams.run_listening_sessions(spark, src, f"{scratch_dir}/clean", f"{scratch_dir}/sessions", f"{scratch_dir}/ck")
    want = listening.listening_sessions_of(_batch(spark, base + late))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.where("listener_id = 7").count() == 3


def test_session_that_grows_past_midnight_is_replaced(spark, scratch_dir):
    """Nobody else has a session on the day that the first one ended on."""
    src = f"{scratch_dir}/src"
    first, late = [(7, "a", t(830), 1, "w", t(830))], [(7, "b", t(845), 1, "w", t(900)), (7, "c", t(805), 1, "w", t(901))]
    for order, rows in enumerate((first, late[:1], late[1:]), 1):
        _write_chunk(spark, rows, src, order)
        got = streams.run_listening_sessions(spark, src, f"{scratch_dir}/clean", f"{scratch_dir}/sessions", f"{scratch_dir}/ck")
    assert [tuple(r) for r in got.collect()] == [(7, t(805), t(845), 3, 3, 3)]
    assert t(830).date() < t(845).date()


def test_replayed_batches_count_once(spark, scratch_dir):
    """The last batch runs again when its end was not noted before a stop."""
    src = f"{scratch_dir}/src"
    runs = [
        lambda: streams.run_track_play_counts(spark, src, f"{scratch_dir}/counts", f"{scratch_dir}/ck1"),
        lambda: streams.run_listener_daily_counts(spark, src, f"{scratch_dir}/daily", f"{scratch_dir}/ck2"),
        lambda: streams.run_listening_sessions(spark, src, f"{scratch_dir}/clean", f"{scratch_dir}/sessions", f"{scratch_dir}/ck3"),
    ]
    for order, rows in enumerate((FIRST, SECOND), 1):
        _write_chunk(spark, rows, src, order)
        before = [sorted(map(tuple, run().collect()), key=str) for run in runs]
    for k in (1, 2, 3):
        for name in ("1", ".1.crc"):
            os.remove(f"{scratch_dir}/ck{k}/commits/{name}")
    assert [sorted(map(tuple, run().collect()), key=str) for run in runs] == before
