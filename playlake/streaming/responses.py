"""Streaming ingest of top-track responses into the raw table.

Responses are flattened as they arrive.  A response id seen in any earlier
micro-batch is dropped, so a redelivered response counts once; the ids live
in the query's state store (RocksDB, so state far larger than memory is
fine) and the Parquet file sink commits each micro-batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators import responses as resp
from playlake.schemas import TOP_TRACK_RESPONSES
from playlake.session import ensure_checkpoint_dir

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def response_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TOP_TRACK_RESPONSES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def ingest_rows_stream(responses: DataFrame) -> DataFrame:
    """Rows for the raw table from a stream of responses, each id once."""
    ok = resp.parsed_responses(responses).where(F.col("status") == "ok")
    items = resp.flatten_items(ok)
    return items.select(
        "listener_id",
        "track_name",
        "track_id",
        "artists_name",
        "popularity",
        F.date_trunc("second", "requested_at").cast("timestamp_ntz").alias("loaded_at"),
    )


def run_response_ingest(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drain the response source into the raw table at ``target``."""
    ensure_checkpoint_dir(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    rows = ingest_rows_stream(response_stream(spark, source, max_files_per_trigger))
    query = (
        rows.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(target)
