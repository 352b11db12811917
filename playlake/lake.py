"""Tables of a pipeline run: raw, staging and model layers on shared storage.

A table is a folder of Parquet files, ``{root}/{layer}/{name}``, partitioned
by when it was last replaced and by load.  Replacing a table writes a new
partition beside the old one, appending adds a load to the newest.  Spark
shows the files of a write only once it has ended, so readers never see half
of one, and a load that is written again takes the place of its first try.
Every session that names the same root sees the same rows.  Earlier
partitions stay until a retention job removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.session import list_folders_by_core

REPLACED, LOAD = "lake_replaced", "lake_load"
# Spark's folder name for the partition of null.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        list_folders_by_core(spark)

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _files(self, folder: str) -> DataFrame | None:
        """Paths of the files under ``folder``, without their content."""
        try:
            listed = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            return listed.select("path")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def location(self, layer: str, name: str) -> str | None:
        """The partition that makes up the table now; None before its first write."""
        folder = self.path(layer, name)
        files = self._files(folder)
        if files is None:
            return None
        newest = files.agg(F.max(F.regexp_extract("path", f"/{REPLACED}=([^/]+)/", 1))).first()[0]
        return newest and f"{folder}/{REPLACED}={newest}"

    def exists(self, layer: str, name: str) -> bool:
        return self.location(layer, name) is not None

    def write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        mode: str = "overwrite",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table with ``df`` (``overwrite``) or add ``df`` to it
        (``append``), and return the table."""
        if mode == "append":
            return self.append(df, layer, name, partition_by)
        return self.replace_atomically(df, layer, name, partition_by)

    def _store(self, df: DataFrame, table: str, load: str, partition_by: Sequence[str]) -> None:
        folder = f"{table}/{LOAD}={sha256(load.encode()).hexdigest()[:24]}"
        before = self._files(folder)
        if before is not None and not before.isEmpty():
            return
        df.write.mode("append").partitionBy(*partition_by).parquet(folder)
        if self._files(folder).isEmpty():
            # Without rows there are no partitions either; one for nulls keeps the columns.
            leaf = "/".join([folder, *[f"{c}={NO_VALUE}" for c in partition_by]])
            df.limit(0).drop(*partition_by).write.mode("append").parquet(leaf)

    def append(
        self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = (), load: str | None = None
    ) -> DataFrame:
        """Add rows to the table (created on first use).

        ``load`` names the write: one that comes again, like a replayed
        micro-batch, adds nothing.
        """
        table = self.location(layer, name) or f"{self.path(layer, name)}/{REPLACED}=0"
        self._store(df, table, load or uuid.uuid4().hex, partition_by)
        return self.read(layer, name)

    def replace_atomically(
        self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` in full, then make it the whole table at once."""
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        self._store(df, f"{self.path(layer, name)}/{REPLACED}={now}", "all", partition_by)
        return self.read(layer, name)

    def read(self, layer: str, name: str) -> DataFrame:
        table = self.location(layer, name)
        if table is None:
            raise ValueError(f"no table {layer}.{name} under {self.root}")
        return self.spark.read.parquet(table).drop(LOAD)
