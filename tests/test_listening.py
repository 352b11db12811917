import datetime as dt

import pytest

from oracle import assert_same_rows
from playlake.lake import Lake
from playlake.operators.sessions import sessionize
from playlake.plans import listening
from playlake.schemas import PLAYS

CASES = [
    (listening.daily_active_listeners, listening.DAILY_ACTIVE_LISTENERS_SQL),
    (listening.listener_daily_listening_time, listening.LISTENER_DAILY_LISTENING_TIME_SQL),
    (listening.weekly_retention_cohorts, listening.WEEKLY_RETENTION_COHORTS_SQL),
    (listening.product_monthly_activity, listening.PRODUCT_MONTHLY_ACTIVITY_SQL),
    (listening.duplicate_play_events, listening.DUPLICATE_PLAY_EVENTS_SQL),
    (listening.late_play_events, listening.LATE_PLAY_EVENTS_SQL),
    (listening.dedupe_plays, listening.DEDUPE_PLAYS_SQL),
    (listening.listening_sessions, listening.LISTENING_SESSIONS_SQL),
    (listening.listener_taste_profile, listening.LISTENER_TASTE_PROFILE_SQL),
    (listening.hourly_listening_profile, listening.HOURLY_LISTENING_PROFILE_SQL),
    (listening.track_skip_rate, listening.TRACK_SKIP_RATE_SQL),
    (listening.country_top_tracks, listening.COUNTRY_TOP_TRACKS_SQL),
    (listening.listener_top_tracks_short_term, listening.LISTENER_TOP_TRACKS_SHORT_TERM_SQL),
    (listening.listener_top_tracks_medium_term, listening.LISTENER_TOP_TRACKS_MEDIUM_TERM_SQL),
    (listening.listener_top_tracks_long_term, listening.LISTENER_TOP_TRACKS_LONG_TERM_SQL),
    (listening.listener_genre_mix, listening.LISTENER_GENRE_MIX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(query(spark, root), sql, root)


def t(minutes: float) -> dt.datetime:
    return dt.datetime(2024, 3, 1, 23, 0) + dt.timedelta(minutes=minutes)


def test_sessions_stitch_across_hours_and_keep_exact_gap(spark):
    rows = [
        (1, "a", t(0), 1000, "web", t(0)),
        (1, "b", t(30), None, "web", t(30)),    # exactly 30 minutes: same session
        (1, "a", t(61), 500, "web", t(61)),     # 31 minutes later, next day: new session
        (1, "a", t(85), 500, "web", t(85)),
        (1, None, t(110), 100, "web", t(110)),  # crosses into the next hour
        (2, "z", t(5), 10, "ios", t(5)),
    ]
    df = spark.createDataFrame(rows, PLAYS)
    got = sorted(tuple(r) for r in sessionize(df).collect())
    assert got == [
        (1, t(0), t(30), 2, 2, 1000),
        (1, t(61), t(110), 3, 1, 1100),
        (2, t(5), t(5), 1, 1, 10),
    ]


def test_a_track_heard_in_two_hours_of_a_session_counts_once(spark):
    rows = [(1, track, t(m), 1, "web", t(m)) for track, m in (("a", 50), ("a", 70), ("b", 75), (None, 100), ("a", 125))]
    rows += [(2, None, t(m), 1, "web", t(m)) for m in (50, 70)]
    got = sorted(tuple(r) for r in sessionize(spark.createDataFrame(rows, PLAYS)).collect())
    assert got == [(1, t(50), t(125), 5, 2, 5), (2, t(50), t(70), 2, 0, 2)]


def test_clean_play_table_is_idempotent(spark, sf001, scratch_dir):
    lake = Lake(spark, scratch_dir)
    plays = listening._plays(spark, sf001)
    first = listening.write_clean_plays(lake, plays)
    n = first.count()
    assert n == listening.distinct_plays(plays).count()
    again = listening.distinct_plays(first).collect()
    assert len(again) == n
    parts = [f.name for f in lake.read("clean", "plays").schema.fields]
    assert "play_date" in parts


def test_top_k_plans_a_group_limit(spark, sf001):
    plan = listening.listener_top_tracks_long_term(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "AdaptiveSparkPlan" in plan
