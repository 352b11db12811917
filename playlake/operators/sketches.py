"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's HyperLogLog sketch aggregate (Apache
DataSketches); sketches are mergeable, so per-partition or per-day sketches
can be stored and unioned later instead of recounting.  Heavy hitters use
the mergeable Misra-Gries summary: every task keeps at most ``capacity``
counters over its share of the rows, and the summaries are merged with the
rule of Agarwal et al. ("Mergeable Summaries", PODS 2012), which keeps the
total undercount of any item at most ``N / (capacity + 1)``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct(value: str | Column, lg_config_k: int = 14) -> Column:
    """Estimated number of distinct values (HLL sketch, about 0.8% error at
    ``lg_config_k`` 14, and exact in practice for small counts)."""
    c = F.col(value) if isinstance(value, str) else value
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))


def approx_quantiles(value: str | Column, quantiles: Sequence[float], accuracy: int = 10_000) -> Column:
    """Quantiles whose rank error is at most ``n / accuracy``; values are
    always taken from the data."""
    c = F.col(value) if isinstance(value, str) else value
    return F.percentile_approx(c, list(quantiles), accuracy)


# The Misra-Gries summary runs in Python workers; ship this module's code by
# value so workers need not have the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMMARY = T.StructType([T.StructField("item", T.StringType()), T.StructField("count", T.LongType())])


def _misra_gries(column: str, capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        for batch in batches:
            counts = batch[column].dropna().value_counts()
            for item, n in counts.items():
                counters[item] = counters.get(item, 0) + int(n)
            if len(counters) > capacity:
                ordered = sorted(counters.values(), reverse=True)
                cut = ordered[capacity]
                counters = {k: v - cut for k, v in counters.items() if v > cut}
        if counters:
            yield pd.DataFrame(
                {"item": pd.Series(list(counters.keys()), dtype=object), "count": pd.Series(list(counters.values()), dtype="int64")}
            )

    return summarize


def heavy_hitters(rows: DataFrame, column: str, capacity: int) -> DataFrame:
    """Misra-Gries summary of ``column``: at most ``capacity`` items with
    counts that undercount the true count by at most ``N / (capacity + 1)``.

    Each task summarises its own rows in Arrow batches with bounded memory;
    the per-task summaries (at most ``capacity`` rows each) are summed per
    item and pruned once more by the ``capacity + 1``-th largest sum.
    """
    partial = rows.select(column).mapInPandas(_misra_gries(column, capacity), _SUMMARY)
    summed = partial.groupBy("item").agg(F.sum("count").alias("count"))
    # The (capacity + 1)-th largest merged count, from a bounded top-k.
    top = summed.orderBy(F.desc("count")).limit(capacity + 1)
    cut = top.agg(F.when(F.count(F.lit(1)) > capacity, F.min("count")).otherwise(F.lit(0))).scalar()
    pruned = summed.select("item", (F.col("count") - cut).alias("count"))
    return pruned.where(F.col("count") > 0)
