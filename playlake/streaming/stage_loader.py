"""Load the landing stage into the raw top-tracks table exactly once.

The stage is read as a file stream: Spark's file source records every file
it has processed in the query's checkpoint, and the Parquet file sink commits
each micro-batch through its own metadata log.  Together they make the load
exactly-once across reruns, restarts and files that arrive late: a rerun with
no new files adds nothing, and a late file is loaded under its own stamp.

Files written from loosely typed frames drift: popularity comes as a 32-bit
or 64-bit integer or as a double, listener ids as doubles where one was
missing.  Spark's Parquet reader wants one type for a column in all files, so
the stage is read as a stream of whole files.  Each holds one landed batch and
is decoded with its own types, then bound by name to the declared ones.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.lake import Lake
from playlake.operators import stage
from playlake.schemas import LOADED_TOP_TRACKS
from playlake.session import list_folders_by_core

# Code from this module runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE = "path string, modificationTime timestamp, length bigint, content binary"
# A landed record as the loader gives it, bound by name.
RECORD = {"listener_id": pa.int64(), "artists_name": pa.string(), "track_name": pa.string(), "track_id": pa.string(),
          "popularity": pa.float64()}
STAGE_RECORD = "listener_id bigint, artists_name string, track_name string, track_id string, popularity double"
ROWS = 10_000


def _root_path(stage_root: str) -> str:
    return urlparse(stage_root).path.rstrip("/") + "/"


def relative_key(file_path: Column, stage_root: str) -> Column:
    """The file's key below the stage root (so the root never shadows a stamp)."""
    root = _root_path(stage_root)
    pos = F.locate(root, file_path)
    return F.when(pos > 0, file_path.substr(pos + F.lit(len(root)), F.lit(1 << 20))).otherwise(file_path)


def _as_declared(values: pa.Array, kind: pa.DataType) -> pa.Array:
    """A column of a file in its declared type; not-a-number counts as missing."""
    if pa.types.is_floating(values.type):
        values = pc.if_else(pc.is_nan(values), None, values)
    return values.cast(kind)


def _decoded(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each file with its path and time, columns in any order
    and of any number type; columns that a file lacks are null."""
    for batch in files:
        for path, at, content in zip(*(batch.column(c) for c in ("path", "modificationTime", "content"))):
            for part in pq.ParquetFile(pa.BufferReader(content.as_buffer())).iter_batches(ROWS):
                n, held = part.num_rows, part.schema.names
                columns = [_as_declared(part.column(c), kind) if c in held else pa.nulls(n, kind) for c, kind in RECORD.items()]
                columns += [pa.repeat(path, n), pa.repeat(at, n)]
                yield pa.RecordBatch.from_arrays(columns, [*RECORD, "path", "modificationTime"])


def read_stage(
    spark: SparkSession, stage_root: str, streaming: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Every Parquet file at any depth under the stage root, both key layouts.

    Non-Parquet files are skipped by name.  Columns: the record fields,
    ``file_path`` (key below the root) and ``file_modified_at``.  A task holds
    one file at a time in memory.
    """
    list_folders_by_core(spark)
    reader = spark.readStream if streaming else spark.read
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = (
        reader.format("binaryFile").schema(FILE)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(stage_root)
    )
    records = files.select("path", "modificationTime", "content").mapInArrow(
        _decoded, f"{STAGE_RECORD}, path string, modificationTime timestamp"
    )
    return records.select(
        *RECORD,
        relative_key(F.col("path"), stage_root).alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("file_modified_at"),
    )


def landed_response_ids(spark: SparkSession, stage_root: str, days: list[str]) -> DataFrame:
    """Ids of the responses landed under ``stage_root`` on ``days``, each the
    folder of a day such as ``year=2024/month=10/day=02``.

    Only those folders are listed and read, however long the stage has grown.
    """
    try:
        landed = (
            spark.read.schema("response_id bigint")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .parquet(f"{stage_root}/{{{','.join(days)}}}")
        )
        return landed.select("response_id").distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "response_id bigint")


def _empty_raw(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LOADED_TOP_TRACKS)


def load_stage_once(
    spark: SparkSession,
    stage_root: str,
    lake: Lake,
    checkpoint: str,
    clock_time: Column | None = None,
    max_files_per_trigger: int | None = None,
    table: str = "top_tracks",
) -> DataFrame:
    """Run the load until the stage is drained; return the raw table.

    ``clock_time`` replaces the per-file stamp with one reading for the
    whole run.  Files without a valid stamp are skipped by a stamp-time
    load (see :func:`rejected_stage_files`).
    """
    try:
        stream = read_stage(spark, stage_root, streaming=True, max_files_per_trigger=max_files_per_trigger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # Nothing has ever been landed.
        return lake.read("raw", table) if lake.exists("raw", table) else _empty_raw(spark)
    rows = stage.loadable_records(stream, loaded_at=clock_time)

    def append(batch: DataFrame, batch_id: int) -> None:
        lake.append(batch, "raw", table, load=f"{checkpoint}#{batch_id}")

    query = (
        rows.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not lake.exists("raw", table):
        return _empty_raw(spark)
    return lake.read("raw", table)


def rejected_stage_files(spark: SparkSession, stage_root: str) -> DataFrame:
    """Parquet files of the stage that a stamp-time load refuses, with why."""
    return stage.rejected_files(read_stage(spark, stage_root, streaming=False))
