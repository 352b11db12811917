"""Tables that micro-batches merge rows into.

A batch appends the new state of every row it changes, marked with the batch
id; the current row of a key is the one of its greatest batch.  A batch that
Spark replays after a failure merges with what the batches before it left, so
it appends the same rows again, which changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def append_by_part(rows: DataFrame, path: str, part: str) -> None:
    """Append ``rows`` to the Parquet folder ``path``, partitioned by ``part``.

    The rows of a partition meet in one task, or in a few when they are many.
    Otherwise every task would leave a small file in every partition.
    """
    rows.hint("rebalance", part).write.mode("append").partitionBy(part).parquet(path)


class MergedTable:
    """Rows of ``schema``, one per ``keys``, in a Parquet folder partitioned by
    ``part``: a column that never falls when a row changes, so that a reader of
    late partitions never takes an old state for the current one."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], part: str):
        self.spark, self.path, self.keys, self.part = spark, path, keys, part
        self.schema = T.StructType.fromDDL(schema)

    def read(self, where: Column | None = None, before: int | None = None) -> DataFrame:
        """Current rows whose partition meets ``where``, as the batches before
        ``before`` left them."""
        try:
            rows = self.spark.read.schema(T.StructType([*self.schema, T.StructField("batch", T.LongType())])).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)
        if where is not None:
            rows = rows.where(where)
        if before is not None:
            rows = rows.where(F.col("batch") < before)
        names = self.schema.fieldNames()
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*names), "batch").alias("_row"))
        return newest.select("_row.*")

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Add the new states of changed rows."""
        changed = rows.select(*self.schema.fieldNames(), F.lit(batch_id).cast("long").alias("batch"))
        append_by_part(changed, self.path, self.part)
