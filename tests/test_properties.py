import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playlake.functions.stamps import batch_key, extract_batch_stamp, format_batch_stamp, parse_batch_stamp
from playlake.operators import incremental
from playlake.operators import responses as resp
from playlake.plans import models
from playlake.schemas import AUDIO_FEATURES, TOP_TRACK_RESPONSES, TOP_TRACKS
from playlake.sources.tables import read_table

from test_models import day, golden_inputs

instants = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2999, 12, 31))


@settings(max_examples=25, deadline=None)
@given(st.lists(instants, min_size=1, max_size=20))
def test_stamp_round_trip_is_identity_at_whole_seconds(spark, stamps):
    df = spark.createDataFrame([(t,) for t in stamps], "t timestamp_ntz")
    out = df.select(
        "t",
        parse_batch_stamp(format_batch_stamp("t")).alias("back"),
        parse_batch_stamp(extract_batch_stamp(batch_key("t"))).alias("from_key"),
    ).collect()
    for r in out:
        whole = r["t"].replace(microsecond=0)
        assert r["back"] == whole and r["from_key"] == whole


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.integers(0, 100), max_size=6), min_size=1, max_size=8))
def test_flattened_rows_equal_item_count(spark, lists):
    # Response bodies made up for the test, one item per generated popularity.
    rows = []
    for i, pops in enumerate(lists):
        items = ",".join(f'{{"id": "t{j}", "popularity": {p}}}' for j, p in enumerate(pops))
        rows.append((i, 1, dt.datetime(2025, 1, 1), "short_term", 25, 200, f'{{"items": [{items}]}}', None))
    df = spark.createDataFrame(rows, TOP_TRACK_RESPONSES)
    got = resp.flatten_items(resp.successful_responses(df)).count()
    assert got == sum(len(p) for p in lists)


def test_results_do_not_depend_on_partition_count(spark, sf001):
    tracks = read_table(spark, sf001, "top_tracks")
    features = read_table(spark, sf001, "audio_features")
    want = sorted(map(tuple, models.snapshot_profile(tracks.coalesce(1), features.coalesce(1)).collect()))
    for n in (3, 17):
        got = sorted(map(tuple, models.snapshot_profile(tracks.repartition(n), features.repartition(n)).collect()))
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert g[0] == w[0]
            assert all((a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b)) for a, b in zip(g[1:], w[1:]))


def test_golden_pending_pairs(spark):
    tracks, features = golden_inputs(spark)
    # mark at 05-05 (the newest feature row)
    got = sorted(tuple(r) for r in incremental.pending_track_loads(tracks, features).collect())
    assert got == [("a", day(6)), ("c", day(7)), ("d", day(6))]
    empty = spark.createDataFrame([], AUDIO_FEATURES)
    assert incremental.pending_track_loads(tracks, empty).count() == 6


def test_null_mark_keeps_null_snapshots(spark):
    rows = [(None, "a", "x", 1, None, 1), (None, "a", "x", 1, day(5), 1)]
    tracks = spark.createDataFrame(rows, TOP_TRACKS)
    empty = spark.createDataFrame([], AUDIO_FEATURES)
    got = sorted((tuple(r) for r in incremental.pending_track_loads(tracks, empty).collect()), key=str)
    assert got == [("a", None), ("a", day(5))]


def test_mark_reaches_the_scan(spark, sf001):
    pending = incremental.pending_track_loads(read_table(spark, sf001, "top_tracks"), read_table(spark, sf001, "audio_features"))
    plan = pending._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(loaded_at" in plan


def test_hours_between_ignores_session_time_zone(spark):
    from playlake.functions.calendar import hours_between

    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 3, 30))], "a timestamp_ntz, b timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(hours_between("b", "a")).first()[0] == 2.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_stamps_parse_the_same_in_any_session_zone(spark):
    df = spark.createDataFrame([("x/20240310_023000.parquet",), ("x/20241306_000000.parquet",), ("none",)], "k string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(parse_batch_stamp(extract_batch_stamp("k"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2024, 3, 10, 2, 30), None, None]


def test_ranked_reports_and_mark_do_not_depend_on_session_zone(spark, sf001):
    from playlake.plans import listening

    tracks = read_table(spark, sf001, "top_tracks")
    features = read_table(spark, sf001, "audio_features")
    want_top = sorted(map(tuple, listening.listener_top_tracks_short_term(spark, sf001).collect()))
    want_pending = sorted(map(tuple, incremental.pending_track_loads(tracks, features).collect()), key=str)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got_top = sorted(map(tuple, listening.listener_top_tracks_short_term(spark, sf001).collect()))
        got_pending = sorted(map(tuple, incremental.pending_track_loads(tracks, features).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got_top == want_top and got_pending == want_pending


def test_instant_round_trip_ignores_session_zone(spark):
    from playlake.functions.calendar import instant_to_ntz, ntz_to_instant

    t = dt.datetime(2024, 3, 10, 2, 30, 0, 123456)
    df = spark.createDataFrame([(t,)], "t timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        back = df.select(instant_to_ntz(ntz_to_instant("t")).alias("b"), F.unix_micros(ntz_to_instant("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert back[0] == t
    assert back[1] == int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)


def test_intervals_inside_a_daylight_saving_gap(spark):
    from playlake.functions.calendar import hours_between

    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 0, 0), dt.datetime(2024, 3, 10, 2, 30))], "a timestamp_ntz, b timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(hours_between("b", "a")).first()[0] == 2.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
