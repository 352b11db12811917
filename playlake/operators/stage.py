"""Staged landing files: keys, stamps and which records may load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.documents import whole_number
from playlake.functions.stamps import extract_batch_stamp, parse_batch_stamp


def is_parquet_key(path: str | Column) -> Column:
    c = F.col(path) if isinstance(path, str) else path
    return c.endswith(".parquet")


def with_stamp(staged: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add ``is_parquet``, ``batch_stamp``, ``stamp_loaded_at`` and ``stamp_status``."""
    stamp = extract_batch_stamp(path_col)
    parsed = parse_batch_stamp(stamp)
    return staged.select(
        "*",
        is_parquet_key(path_col).alias("is_parquet"),
        stamp.alias("batch_stamp"),
        parsed.alias("stamp_loaded_at"),
        F.when(stamp.isNull(), F.lit("missing"))
        .when(parsed.isNull(), F.lit("invalid"))
        .otherwise(F.lit("ok"))
        .alias("stamp_status"),
    )


def rejection_reason(stamped: DataFrame) -> Column:
    """Why a whole file cannot load by its stamp, or NULL when it can."""
    return (
        F.when(~F.col("is_parquet"), F.lit("not_parquet"))
        .when(F.col("stamp_status") == "missing", F.lit("missing_stamp"))
        .when(F.col("stamp_status") == "invalid", F.lit("invalid_stamp"))
    )


def loadable_records(staged: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Records of Parquet files with a valid stamp, in the raw table's shape.

    With ``loaded_at`` given (one clock reading), every Parquet file loads and
    the stamp is not used.
    """
    stamped = with_stamp(staged)
    if loaded_at is None:
        rows = stamped.where(F.col("is_parquet") & F.col("stamp_loaded_at").isNotNull())
        when = F.col("stamp_loaded_at")
    else:
        rows = stamped.where(F.col("is_parquet"))
        when = loaded_at
    return rows.select(
        "listener_id",
        "track_name",
        "track_id",
        "artists_name",
        whole_number("popularity").alias("popularity"),
        when.cast("timestamp_ntz").alias("loaded_at"),
    )


def rejected_files(staged: DataFrame) -> DataFrame:
    """Parquet files that a stamp-time load refuses, with the reason."""
    stamped = with_stamp(staged).where(F.col("is_parquet"))
    return (
        stamped.where(F.col("stamp_status") != "ok")
        .groupBy("file_path")
        .agg(
            F.first(rejection_reason(stamped)).alias("reason"),
            F.count(F.lit(1)).alias("records"),
        )
    )
