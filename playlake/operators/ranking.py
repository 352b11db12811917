"""Top-k per group by a count, ties broken by a key in binary order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    counts: DataFrame,
    partition_cols: Sequence[str],
    score_col: str,
    tie_col: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the ``k`` best rows per partition, numbered from 1.

    Order is ``score`` descending, then ``tie_col`` ascending.  The filter on
    ``row_number`` lets Spark plan a ``WindowGroupLimit``, which trims each
    partition to ``k`` rows before the shuffle.
    """
    w = Window.partitionBy(*partition_cols).orderBy(F.desc(score_col), F.asc(tie_col))
    ranked = counts.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k)


def count_top_k(
    rows: DataFrame,
    partition_cols: Sequence[str],
    item_col: str,
    k: int,
    count_col: str = "play_count",
) -> DataFrame:
    """Count rows per (partition, item) and keep the top ``k`` items.

    The count aggregates partially on the map side, so a hot item or a hot
    partition key costs one row per task before the shuffle.
    """
    counts = rows.groupBy(*partition_cols, item_col).agg(F.count(F.lit(1)).alias(count_col))
    ranked = top_k(counts, partition_cols, count_col, item_col, k)
    return ranked.select(*partition_cols, "rank", item_col, count_col)
