import json

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from playlake.operators.graph import connected_components, star_edges
from playlake.operators.neighbors import build_leaves, candidates, nearest_neighbours
from playlake.sources.tables import read_table


def test_components_on_a_long_chain(spark):
    n = 200
    edges = spark.range(n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    vertices = spark.range(n).select(F.col("id").alias("vertex"))
    comps = connected_components(vertices, edges).collect()
    assert {r["component"] for r in comps} == {0}


def test_star_edges_link_each_member_once(spark):
    df = spark.createDataFrame([("x", "b"), ("x", "a"), ("x", "c"), ("y", "d")], "g string, m string")
    assert sorted(map(tuple, star_edges(df, "g", "m").collect())) == [("a", "b"), ("a", "c")]


def test_landed_batches_round_trip_to_flattened_items(spark, sf01):
    from playlake.plans import building_blocks, ingest

    landed = building_blocks.sink_dated_batches(spark, sf01).select(
        "listener_id", "track_name", "track_id", "artists_name", F.col("popularity").cast("bigint").alias("popularity")
    )
    items = ingest.flattened_items(read_table(spark, sf01, "top_track_responses")).select(
        "listener_id", "track_name", "track_id", "artists_name", "popularity"
    )
    assert sorted(map(tuple, landed.collect()), key=str) == sorted(map(tuple, items.collect()), key=str)
    keys = {r[0] for r in building_blocks.sink_dated_batches(spark, sf01).select("file_path").distinct().collect()}
    assert all("/batch=" in k and k.endswith(".parquet") for k in keys)


def test_points_that_share_a_value_still_split_into_small_leaves(spark):
    rows = [(str(n), 1.0 if n % 5 < 3 else n / 2000.0, (n * 37 % 1000) / 1e6) for n in range(2000)]
    points = spark.createDataFrame(rows, "id string, x double, y double")
    leaves, _, _ = build_leaves(points, ["x", "y"], leaf_size=128)
    assert leaves.groupBy("_node").count().agg({"count": "max"}).first()[0] <= 256


def test_few_neighbours_leave_the_task_that_compares(spark):
    rows = [(f"{n:04d}", (n * 37 % 1009) / 1009, (n * 101 % 997) / 997, 1) for n in range(4000)]
    points = spark.createDataFrame(rows, "id string, x double, y double, _copy int")
    assert 4000 * 5 <= candidates(points, "id", ["x", "y"], 5, 128).count() <= 4000 * 15


def test_points_at_one_place_are_neighbours_in_order_of_id(spark):
    points = spark.createDataFrame([(f"{n:03d}", float(n % 2)) for n in range(300)], "id string, x double")
    found = {}
    for r in nearest_neighbours(points, "id", ["x"], 3, leaf_size=16).orderBy("id", "rank").collect():
        found.setdefault(r["id"], []).append((r["neighbor_id"], r["distance"]))
    assert len(found) == 300
    assert found["000"] == [("002", 0.0), ("004", 0.0), ("006", 0.0)]
    assert found["299"] == [("001", 0.0), ("003", 0.0), ("005", 0.0)]
