import glob
import os

from pyspark.sql import functions as F

from playlake.lake import Lake
from playlake.streaming.merged import MergedTable
from playlake.streaming.stage_loader import read_stage


def _local(uri: str) -> str:
    return uri[len("file:"):] if uri.startswith("file:") else uri


def test_replace_keeps_the_previous_folder_and_switches_readers(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    first = spark.createDataFrame([(1,), (2,)], "x int")
    lake.replace_atomically(first, "inter", "t")
    old = _local(lake.location("inter", "t"))
    lake.replace_atomically(spark.createDataFrame([(3,)], "x int"), "inter", "t")
    new = _local(lake.location("inter", "t"))
    assert old != new and os.path.isdir(old) and os.path.isdir(new)
    assert [r[0] for r in lake.read("inter", "t").collect()] == [3]
    assert sorted(r[0] for r in spark.read.parquet(old).collect()) == [1, 2]


def test_append_after_replace_goes_to_the_current_folder(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    lake.replace_atomically(spark.createDataFrame([(1,)], "x int"), "raw", "t")
    lake.replace_atomically(spark.createDataFrame([(2,)], "x int"), "raw", "t")
    lake.append(spark.createDataFrame([(3,)], "x int"), "raw", "t")
    assert sorted(r[0] for r in lake.read("raw", "t").collect()) == [2, 3]


def test_tables_outlive_the_session_and_mix_all_kinds_of_writes(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    lake.append(spark.createDataFrame([(1,)], "x int"), "raw", "t", load="a#0")
    lake.replace_atomically(lake.read("raw", "t").distinct(), "raw", "t")
    later = Lake(spark.newSession(), scratch_dir)
    assert later.exists("raw", "t")
    later.append(spark.createDataFrame([(2,)], "x int"), "raw", "t", load="a#1")
    later.append(spark.createDataFrame([(2,)], "x int"), "raw", "t", load="a#1")
    assert sorted(r[0] for r in lake.read("raw", "t").collect()) == [1, 2]


def test_tables_without_rows_keep_their_columns(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    assert not lake.exists("raw", "t") and lake.location("raw", "t") is None
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "x int, part string")
    lake.replace_atomically(rows, "raw", "t", partition_by=["part"])
    assert lake.replace_atomically(rows.limit(0), "raw", "t", partition_by=["part"]).select("x", "part").count() == 0
    assert lake.append(rows, "raw", "t", partition_by=["part"]).select("x", "part").count() == 2


def test_a_table_can_be_replaced_by_its_own_rows(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    lake.append(spark.createDataFrame([(1,), (1,)], "x int"), "raw", "t")
    for _ in range(3):
        lake.replace_atomically(lake.read("raw", "t").selectExpr("x + 1 as x"), "raw", "t")
    assert [r.x for r in lake.read("raw", "t").collect()] == [4, 4]


def test_merged_rows_survive_replayed_batches(spark, scratch_dir):
    table = MergedTable(spark, f"{scratch_dir}/m", "id int, day int, n int", ["id", "day"], "day")
    state = lambda **k: sorted((r.id, r.day, r.n) for r in table.read(**k).collect())
    rows = lambda *r: spark.createDataFrame(r, "id int, day int, n int")
    assert state() == []
    table.merge(rows((1, 1, 10), (2, 1, 20), (2, 2, 5)), 0)
    for _ in range(2):  # written twice, as by a replay
        assert state(before=1) == [(1, 1, 10), (2, 1, 20), (2, 2, 5)]
        table.merge(rows((2, 1, 21)), 1)
    assert state() == [(1, 1, 10), (2, 1, 21), (2, 2, 5)]


def test_merged_reads_list_only_the_partitions_they_need(spark, scratch_dir):
    table = MergedTable(spark, f"{scratch_dir}/m", "id int, day int, n int", ["id", "day"], "day")
    for batch, day in enumerate((1, 2, 3, 2)):
        table.merge(spark.createDataFrame([(7, day, batch)], "id int, day int, n int"), batch)
    late = table.read(F.col("day") >= 2)
    assert sorted((r.day, r.n) for r in late.collect()) == [(2, 3), (3, 2)]
    assert "PartitionFilters: [isnotnull(day" in late._jdf.queryExecution().toString()


def test_a_batch_from_many_tasks_leaves_one_file_in_a_partition(spark, scratch_dir):
    table = MergedTable(spark, f"{scratch_dir}/m", "id int, day int, n int", ["id", "day"], "day")
    table.merge(spark.range(0, 400, 1, 4).selectExpr("int(id) as id", "int(id % 5) as day", "1 as n"), 0)
    assert len(glob.glob(f"{scratch_dir}/m/day=*/*.parquet")) == 5
    assert table.read().count() == 400


def test_a_stage_of_many_folders_is_listed_by_few_tasks(spark, scratch_dir):
    spark.range(100).selectExpr("id", "id as batch").write.partitionBy("batch").parquet(f"{scratch_dir}/stage/day")
    spark.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    context = spark.sparkContext
    context.setJobGroup("listing", "list the stage")
    read_stage(spark, f"{scratch_dir}/stage", streaming=False)
    jobs = [context.statusTracker().getJobInfo(j) for j in context.statusTracker().getJobIdsForGroup("listing")]
    context.setLocalProperty("spark.jobGroup.id", None)
    tasks = [context.statusTracker().getStageInfo(s).numTasks for job in jobs for s in job.stageIds]
    assert tasks and max(tasks) <= context.defaultParallelism
