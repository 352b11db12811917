"""Logical table names for the raw inputs.

Models read their inputs as ``database.table`` rather than by path, so a
deployment can move storage without touching job code.  ``register_tables``
maps names to Parquet locations as external tables in the session catalog
(a Hive metastore on a cluster keeps them across sessions).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from playlake.sources.tables import DECLARED, conform, table_path


def register_tables(spark: SparkSession, root: str, database: str, names: Iterable[str]) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in names:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING parquet LOCATION '{table_path(root, name)}'"
        )


def source_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Scan a registered table by its logical name, with the declared schema."""
    df = spark.table(f"`{database}`.`{name}`")
    declared = DECLARED.get(name)
    return df if declared is None else conform(df, declared)
