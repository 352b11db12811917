import math

import pytest
from pyspark.sql import functions as F

from oracle import duckdb_for
from playlake.operators.sketches import heavy_hitters
from playlake.plans import sketches


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_distinct_listeners_per_track_within_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r[0]: r[1] for r in sketches.approx_distinct_listeners_per_track(spark, root).collect()}
    exact = dict(duckdb_for(root).execute(
        "select track_id, count(distinct listener_id) from plays where track_id is not null group by 1").fetchall())
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 10:
            assert got[k] == n, (k, got[k], n)
        else:
            assert abs(got[k] - n) <= 0.1 * n


def test_daily_distinct_listeners_within_bounds(spark, sf01):
    got = {r[0]: r[1] for r in sketches.approx_daily_distinct_listeners(spark, sf01).collect()}
    exact = dict(duckdb_for(sf01).execute(
        "select cast(played_at as date), count(distinct listener_id) from plays group by 1").fetchall())
    assert len(got) == len(exact)
    for k, n in exact.items():
        assert got[k] == n if n <= 10 else abs(got[k] - n) <= 0.05 * n


def test_popularity_quantiles_rank_error(spark, sf01):
    got = {r[0]: (r[1], r[2]) for r in sketches.approx_popularity_quantiles_by_snapshot(spark, sf01).collect()}
    con = duckdb_for(sf01)
    values = {}
    for t, p in con.execute(
        "select loaded_at, popularity from top_tracks where loaded_at is not null and popularity is not null"
    ).fetchall():
        values.setdefault(t, []).append(p)
    assert got.keys() == values.keys()
    for t, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, v in zip((0.5, 0.9), got[t]):
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert v in vals
            assert hi >= q * n - 0.01 * n - 1 and lo <= q * n + 0.01 * n + 1


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_heavy_hitters_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r[0]: r[1] for r in sketches.approx_heavy_hitter_tracks(spark, root).collect()}
    con = duckdb_for(root)
    n = con.execute("select count(*) from plays where track_id is not null").fetchall()[0][0]
    exact = dict(con.execute("select track_id, count(*) from plays where track_id is not null group by 1").fetchall())
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n


def test_misra_gries_merge_error_bound(spark):
    # Skewed stream spread over many partitions: one item holds a third of rows.
    rows = spark.range(0, 30000, numPartitions=12).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 997).cast("string")).alias("k")
    )
    summary = {r[0]: r[1] for r in heavy_hitters(rows, "k", 50).collect()}
    exact = {r[0]: r[1] for r in rows.groupBy("k").count().collect()}
    assert len(summary) <= 50
    for k, est in summary.items():
        assert exact[k] - 30000 / 51 <= est <= exact[k]
    assert math.isclose(summary["hot"], 10000, abs_tol=30000 / 51)


def test_heavy_hitters_with_empty_partitions(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("b",)], "k string").repartition(16)
    got = {r[0]: r[1] for r in heavy_hitters(rows, "k", 10).collect()}
    assert got == {"a": 2, "b": 1}


def test_weekly_listeners_from_merged_daily_sketches(spark, sf01):
    got = {r[0]: r[1] for r in sketches.weekly_distinct_listeners_from_sketches(spark, sf01).collect()}
    exact = dict(duckdb_for(sf01).execute(
        "select cast(date_trunc('week', played_at) as date), count(distinct listener_id) from plays group by 1").fetchall())
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n <= 10 else abs(got[k] - n) <= 0.05 * n
