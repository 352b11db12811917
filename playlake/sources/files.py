"""File sources: the fallback feature CSV and JSON-lines records.

Both bind fields by name against a declared schema: a CSV is read with its
header row and then columns are selected by header name (never by position,
which is how Spark binds a CSV read with an explicit schema), and JSON
records take only the declared fields.  Empty input keeps the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playlake.schemas import FEATURE_CSV
from playlake.sources.tables import conform


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """The fallback feature file as text columns bound by header name.

    Fields stay text (typing is ``plans.features.typed_csv``); extra columns
    are dropped and missing ones come back as NULL.
    """
    raw = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("multiLine", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return conform(raw, FEATURE_CSV)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON-lines records with the declared fields, by field name."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
