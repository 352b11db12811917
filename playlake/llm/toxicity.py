"""Toxicity grades by cumulative-link ordinal regression.

Severity grades are ordered, so one weight per text feature serves all of
them: ``P(grade > k) = sigmoid(w.x - threshold_k)`` with rising thresholds.
Features are words and word beginnings, by how much of the text they make
up; an L1 penalty leaves weights only on the ones that matter.  The model is
fitted in numpy on a bounded sample of labelled documents and scores every
document on the executors.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Code from this module runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LETTERS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5)


def features(text: str | None) -> tuple[dict[str, int], int]:
    """Counts of the text's words and of their first letters (marked by a
    trailing ``*``), and its number of words."""
    found = Counter(LETTERS.findall((text or "").lower()))
    total = sum(found.values())
    counts = dict(found)
    for n in BEGINNINGS:
        for word, count in found.items():
            if len(word) > n:
                start = word[:n] + "*"
                counts[start] = counts.get(start, 0) + count
    return counts, total


def _value(count, total):
    """Feature value: log-scaled percentage of the text's words."""
    return np.log1p(100.0 * count / np.maximum(total, 1))


@dataclass
class OrdinalModel:
    """Weights by feature, and the rising thresholds between grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def exceedance(self, text: str | None) -> np.ndarray:
        """``P(grade > k)`` for each threshold ``k``."""
        counts, total = features(text)
        known = [(self.weights[f], c) for f, c in counts.items() if f in self.weights]
        score = float(sum(w * _value(c, total) for w, c in known))
        return 1.0 / (1.0 + np.exp(np.clip(self.thresholds - score, -50, 50)))


@dataclass
class Encoded:
    """Texts as feature numbers and counts; compact, unlike their words."""

    names: list[str]
    rows: list[tuple[np.ndarray, np.ndarray, int]]

    @staticmethod
    def of(texts: list[str | None]) -> Encoded:
        index: dict[str, int] = {}
        rows = []
        for text in texts:
            counts, total = features(text)
            ids = np.fromiter((index.setdefault(f, len(index)) for f in counts), np.int32, len(counts))
            rows.append((ids, np.fromiter(counts.values(), np.int32, len(counts)), total))
        return Encoded(list(index), rows)

    def spread(self, chosen: np.ndarray) -> np.ndarray:
        """In how many of the chosen texts each feature occurs."""
        held = [ids for (ids, _, _), c in zip(self.rows, chosen) if c]
        return np.bincount(np.concatenate(held), minlength=len(self.names)) if held else np.zeros(len(self.names), int)


def fit_ordinal(texts: Encoded, grades: np.ndarray, least_docs: int = 4, penalty: float = 2e-4, steps: int = 300) -> OrdinalModel:
    """Fit by accelerated proximal gradient steps on the mean log loss.

    Features in fewer than ``least_docs`` texts are left out.  With a single
    grade among the texts there is nothing to learn and no text exceeds it.
    """
    n_cuts, n = int(grades.max(initial=0)), len(grades)
    if n_cuts == 0 or grades.min() == n_cuts:
        return OrdinalModel({}, np.array([50.0]))
    common = np.flatnonzero(texts.spread(np.ones(n, bool)) >= least_docs)
    place = np.full(len(texts.names), -1)
    place[common] = np.arange(len(common))
    doc, col, val = [], [], []
    for d, (ids, counts, total) in enumerate(texts.rows):
        held = place[ids] >= 0
        doc.append(np.full(int(held.sum()), d, np.int32))
        col.append(place[ids[held]].astype(np.int32))
        val.append(_value(counts[held], total))
    doc, col, val = np.concatenate(doc), np.concatenate(col), np.concatenate(val)
    above = (grades[:, None] > np.arange(n_cuts)[None, :]).astype(float)
    rate = np.clip(above.mean(0), 1e-3, 1 - 1e-3)
    cuts = -np.log(rate / (1 - rate))
    # Equal spread for all features, and a step that the steepest direction allows.
    scale = np.sqrt(np.bincount(col, val * val, len(common)) / n) + 1e-3
    val = val / scale[col]
    probe = np.ones(len(common)) / np.sqrt(max(len(common), 1))
    top = 1.0
    for _ in range(15):
        probe = np.bincount(col, val * np.bincount(doc, val * probe[col], n)[doc], len(common)) / n
        top = max(np.linalg.norm(probe), 1e-6)
        probe /= top
    rate_w = 4.0 / (top * n_cuts)
    w = ahead = np.zeros(len(common))
    ahead_cuts, t = cuts, 1.0
    shrink = penalty * rate_w / scale
    for _ in range(steps):
        score = np.bincount(doc, val * ahead[col], n)
        wrong = 1.0 / (1.0 + np.exp(np.clip(ahead_cuts[None, :] - score[:, None], -50, 50))) - above
        slope = np.bincount(col, val * wrong.sum(1)[doc], len(common)) / n
        new = ahead - rate_w * slope
        new = np.sign(new) * np.maximum(np.abs(new) - shrink, 0.0)
        new_cuts = np.maximum.accumulate(ahead_cuts + 2.0 * wrong.mean(0))
        t, last = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead = new + (last - 1) / t * (new - w)
        ahead_cuts = np.maximum.accumulate(new_cuts + (last - 1) / t * (new_cuts - cuts))
        w, cuts = new, new_cuts
    return OrdinalModel({texts.names[common[i]]: float(w[i] / scale[i]) for i in np.flatnonzero(w)}, cuts)


def severity_grades(texts: Encoded, toxic: np.ndarray, levels: int = 3) -> np.ndarray:
    """Grades 0 to ``levels`` from yes/no labels.

    Clean texts are 0.  Toxic texts are graded by how much of them is made of
    words that are at least 20 times as common among toxic texts as among
    clean ones, in equal shares of texts per grade.
    """
    bad, good = texts.spread(toxic == 1), texts.spread(toxic == 0)
    share = (good + 0.5) / max(int((toxic == 0).sum()), 1)
    telling = (bad >= 3) & (bad / max(int(toxic.sum()), 1) > 20 * share)
    density = np.array([counts[telling[ids]].sum() / max(total, 1) for ids, counts, total in texts.rows])
    grades = np.zeros(len(toxic), int)
    of_toxic = density[toxic == 1]
    if len(of_toxic):
        limits = np.quantile(of_toxic, np.arange(1, levels) / levels)
        grades[toxic == 1] = 1 + np.searchsorted(limits, of_toxic, side="left")
    return grades


def train_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    most_rows: int = 6_000, most_chars: int = 12_000_000,
) -> OrdinalModel:
    """Fit on at most ``most_rows`` labelled documents of ``most_chars``
    characters in all, picked by a hash of their id; single texts of over
    eight times the mean that this allows are left out of the fit.

    Null labels and null ids are left out, repeated labels count once.
    """
    marks = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(
        F.max(F.col(label_col).cast("int")).alias("_toxic")
    )
    chosen = marks.orderBy(F.xxhash64("_id", F.lit(5)), "_id").limit(most_rows)
    # At most most_rows ids, so broadcasting them is safe at any size.
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
    sample = texts.where(F.length("_text") <= 8 * most_chars // most_rows).limit(most_rows).toPandas()
    sample = sample.sort_values(["_id", "_text"])
    sample = sample[sample["_text"].str.len().cumsum() <= most_chars] if len(sample) else sample
    texts, toxic = Encoded.of(sample["_text"].tolist()), sample["_toxic"].to_numpy(int)
    return fit_ordinal(texts, severity_grades(texts, toxic))


def score_toxicity(docs: DataFrame, model: OrdinalModel, text_col: str = "text", result_col: str = "toxicity") -> DataFrame:
    """``docs`` with ``result_col``: ``expected_severity`` (the mean grade),
    ``grade`` (the highest grade that is more likely reached than not) and
    ``toxic`` (grade 1 or more).

    Every row stays; null and empty texts score like a text without any
    known word.  A column already called ``result_col`` is replaced.
    """

    @F.pandas_udf("expected_severity double, grade int, toxic boolean")
    def grade(texts: pd.Series) -> pd.DataFrame:
        above = [model.exceedance(t) for t in texts]
        reached = [int((p > 0.5).sum()) for p in above]
        return pd.DataFrame({"expected_severity": [float(p.sum()) for p in above], "grade": reached,
                             "toxic": [g > 0 for g in reached]})

    return docs.withColumn(result_col, grade(F.col(text_col)))
