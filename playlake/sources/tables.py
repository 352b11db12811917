"""Named Parquet tables under one root folder (``{root}/{name}.parquet``).

Reads are lazy: Catalyst prunes the columns and pushes the filters that a
job applies later down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake import schemas

# Declared schemas of the tables this package reads, bound by column name.
DECLARED = {
    "top_tracks": schemas.TOP_TRACKS,
    "audio_features": schemas.AUDIO_FEATURES,
    "plays": schemas.PLAYS,
    "listeners": schemas.LISTENERS,
    "top_track_responses": schemas.TOP_TRACK_RESPONSES,
    "feature_responses": schemas.FEATURE_RESPONSES,
    "feature_csv": schemas.FEATURE_CSV,
    "staged_top_tracks": schemas.STAGED_TOP_TRACKS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``.

    Tables with a declared schema come back with exactly those columns, in
    that order and with those types, whatever order the file stores them in.
    """
    df = spark.read.parquet(table_path(root, name))
    declared = DECLARED.get(name)
    if declared is None:
        return df
    return conform(df, declared)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name and cast them to its types.

    A column the input lacks becomes a typed NULL column.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)
