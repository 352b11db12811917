"""Quality rules: fixed limits on a document's statistics, then robust
multivariate outliers among the documents of its language and source.

The centre and scatter of each group come from the minimum covariance
determinant: starting from the coordinate-wise median, the share of documents
nearest to the centre is kept, mean and covariance are taken over those
alone, and this repeats while the determinant of the covariance falls.
Documents whose Mahalanobis distance from that centre is beyond a quantile of
the chi-square distribution are rejected.  Everything is built-in SQL functions; a group is only ever
summed, never gathered.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.columns import bind, words

SYMBOLS = r"[^#*$%&|<>]+"
# Transformed statistics that make up a document's vector, and the least
# spread each can have: about what chance gives in short texts.  Without it a
# statistic that is zero almost everywhere would make the covariance singular.
FLOORS = {"word_length": 0.06, "symbols": 0.06, "dup_lines": 0.12, "repeats": 0.12}
AXES = list(FLOORS)
PAIRS = list(combinations_with_replacement(range(len(AXES)), 2))


def repeated_words(w: Column, window: int = 8) -> Column:
    """How many of the words ``w`` lie in a run of ``window`` words that
    occurs twice or more."""

    def flagged(keys: Column) -> Column:
        # Sorted by key and place, equal windows are neighbours.
        ordered = F.array_sort(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at"))))

        def starts(o: Column) -> Column:
            twin = lambda m, i: (m["key"] == F.get(o, i - 1)["key"]) | (m["key"] == F.get(o, i + 1)["key"])
            return F.array_sort(F.transform(F.filter(o, lambda m, i: F.coalesce(twin(m, i), F.lit(False))), lambda m: m["at"]))

        def covered(at: Column) -> Column:
            gaps = F.transform(at, lambda a, i: F.least(F.coalesce(F.get(at, i + 1) - a, F.lit(window)), F.lit(window)))
            return F.aggregate(gaps, F.lit(0), lambda s, g: s + g)

        return bind(bind(ordered, starts), covered)

    keys = F.transform(F.sequence(F.lit(1), F.size(w) - window + 1), lambda i: F.xxhash64(F.slice(w, i, window)))
    return F.when(F.size(w) > window, bind(
        keys, lambda k: F.when(F.size(F.array_distinct(k)) < F.size(k), flagged(k)).otherwise(0)
    )).otherwise(0)


def text_statistics(text: Column) -> Column:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a
    text; all 0 for a null one."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(words(whole), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(whole, SYMBOLS, "")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
    ))


def _vector(word_length: Column) -> dict[str, Column]:
    """Transformed statistics.  Each is taken as if the document had 20 usual
    words (8 lines) more.  The mean word length of n words varies by about
    0.5 / sqrt(n); with them that stays below 0.06 for every n.  Repeated
    words come 9 or more at a time, so 60 words go with those: one line that
    stands twice does not condemn a short text."""
    share = lambda count, of: F.asin(F.sqrt(F.least(F.col(count) / of, F.lit(1.0))))
    return {
        "word_length": F.log((F.col("word_chars") + 20 * word_length) / ((F.col("n_words") + 20) * word_length)),
        "symbols": share("n_symbols", F.col("word_chars") + 20 * word_length),
        "dup_lines": share("n_dup_lines", F.col("n_words") / 10 + 8),
        "repeats": share("n_repeat_words", F.col("n_words") + 60),
    }


def _chi_square(x: float, degrees: int) -> float:
    """Share of the chi-square distribution below ``x``; even degrees only."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))


def _chi_square_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square(middle, degrees) < share else (low, middle)
    return high


def _with_factors(groups: DataFrame) -> DataFrame:
    """Add the Cholesky factors ``l_ij`` of ``cov_ij`` and ``log_det``."""
    n = len(AXES)
    for j in range(n):
        inner = sum((F.col(f"l_{j}{k}") ** 2 for k in range(j)), F.lit(0.0))
        groups = groups.withColumn(f"l_{j}{j}", F.sqrt(F.greatest(F.col(f"cov_{j}{j}") - inner, F.lit(1e-12))))
        for i in range(j + 1, n):
            inner = sum((F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}") for k in range(j)), F.lit(0.0))
            groups = groups.withColumn(f"l_{i}{j}", (F.col(f"cov_{j}{i}") - inner) / F.col(f"l_{j}{j}"))
    return groups.withColumn("log_det", 2 * sum((F.log(F.col(f"l_{i}{i}")) for i in range(n)), F.lit(0.0)))


def _squared_distance() -> Column:
    """Squared Mahalanobis distance of the axes from ``m_i`` by the factors."""
    solved: list[Column] = []
    for i, axis in enumerate(AXES):
        inner = sum((F.col(f"l_{i}{k}") * solved[k] for k in range(i)), F.lit(0.0))
        solved.append((F.col(axis) - F.col(f"m_{i}") - inner) / F.col(f"l_{i}{i}"))
    return sum((z * z for z in solved), F.lit(0.0))


def _scatter(rows: DataFrame, core: float) -> DataFrame:
    """Mean ``m_i`` and covariance ``cov_ij`` of each group.

    The nearest ``core`` share of normal data spreads less than all of it;
    the covariance is scaled up by that ratio, and no variance is below its
    floor.
    """
    n = len(AXES)
    scale = core / _chi_square(_chi_square_quantile(core, n), n + 2)
    sums = [F.avg(axis).alias(f"m_{i}") for i, axis in enumerate(AXES)]
    sums += [F.covar_pop(AXES[i], AXES[j]).alias(f"c_{i}{j}") for i, j in PAIRS]
    whole = lambda i, j: F.greatest(scale * F.col(f"c_{i}{j}"), F.lit(FLOORS[AXES[i]] ** 2 if i == j else -math.inf))
    means = rows.groupBy("lang", "source").agg(*sums)
    return _with_factors(means.select("lang", "source", *[f"m_{i}" for i in range(n)],
                                      *[whole(i, j).alias(f"cov_{i}{j}") for i, j in PAIRS]))


def _of_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    g = groups.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = rows["lang"].eqNullSafe(g["_lang"]) & rows["source"].eqNullSafe(g["_source"])
    return rows.join(g, same, "left").drop("_lang", "_source")


def minimum_covariance(rows: DataFrame, core: float = 0.75, tolerance: float = 0.01) -> DataFrame:
    """Centre and Cholesky factors of the ``core`` share of each group of
    ``rows`` with the least covariance determinant.

    A concentration step never raises the determinant by more than the
    error of the approximate quantile that picks the share; the steps end
    when no group's log determinant falls by ``tolerance``.
    """
    middle = [F.percentile_approx(axis, 0.5, 1000).alias(f"m_{i}") for i, axis in enumerate(AXES)]
    spread = [F.lit(FLOORS[AXES[i]] ** 2 if i == j else 0.0).alias(f"cov_{i}{j}") for i, j in PAIRS]
    best = _with_factors(rows.groupBy("lang", "source").agg(*middle, *spread)).withColumn("log_det", F.lit(1e9)).checkpoint()
    while True:
        near = _of_group(rows, best).withColumn("d2", _squared_distance())
        limits = near.groupBy("lang", "source").agg(F.percentile_approx("d2", core, 1000).alias("limit"))
        kept = _of_group(near.select("lang", "source", *AXES, "d2"), limits).where(F.col("d2") <= F.col("limit"))
        stepped = _scatter(kept, core)
        old = best.select("lang", "source", F.col("log_det").alias("old_det"))
        stepped = _of_group(stepped, old).checkpoint()
        falls = F.col("log_det") < F.col("old_det") - tolerance
        if stepped.where(falls).isEmpty():
            return best
        # A group that has settled keeps its better estimate.
        settled = _of_group(best, stepped.select("lang", "source", falls.alias("falls"))).where(~F.col("falls"))
        best = settled.drop("falls").unionByName(stepped.where(falls).select(*best.columns)).checkpoint()


def judge(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    confidence: float = 0.999,
) -> DataFrame:
    """Statistics and verdict of each row of ``docs``.

    ``base_failed``: fewer than 20 words, or over 30% of the words in
    repeated runs.  ``kept``: neither that nor farther from the centre of the
    documents of its language and source that pass the fixed limits than the
    share ``confidence`` of normal data would be.  Null languages and sources form groups of their own; a
    group's only document is its centre and stays.
    """
    counted = docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
        text_statistics(F.col(text_col)).alias("s"),
    ).select("id", "lang", "source", "s.*")
    counted = counted.withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    ).checkpoint()
    lengths = counted.groupBy("lang", "source").agg(
        (F.sum("word_chars") / F.greatest(F.sum("n_words"), F.lit(1))).alias("usual_length")
    )
    usual = F.greatest("usual_length", F.lit(1.0))
    rows = _of_group(counted, lengths).withColumns(_vector(usual)).drop("usual_length").checkpoint()
    centres = minimum_covariance(rows.where(~F.col("base_failed")))
    most_distance = math.sqrt(_chi_square_quantile(confidence, len(AXES)))
    judged = _of_group(rows, centres).withColumn("distance", F.sqrt(_squared_distance()))
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= most_distance)).alias("kept"), "distance",
    )
