"""Score documents by masked pseudo-likelihood.

A small window network predicts every word from the words on both sides of
it; a document's score is the sum of the log-probabilities of its words.
Every word has a vector as neighbour and one as target.  To keep a prediction
cheap, words fall into classes of about equal frequency: the network predicts
the class of the hidden word, then the word among those of its class.

The vocabulary comes from a count of all words of all documents.  It grows
with the square root of their number, so that it fits in memory at any size:
the more frequent half are words of their own; all others are dealt over the
other half by hash, and share a vector with the few that fall to the same cell.
Training also covers the whole corpus: in each pass every task fits its own
documents from the shared weights, and each word's vectors are averaged over
the tasks that saw it.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Code from this module runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_TOKENS = 1 << 13
HIDDEN = 16
SIDE = 2
OFFSETS = [k for k in range(-SIDE, SIDE + 1) if k]
BATCH = 1 << 14
# Places computed at a time: their scores stay in the processor's cache.
BLOCK = 1 << 11
WIDTH = 2 * HIDDEN + 1
COLUMNS = [f"w{k}" for k in range(WIDTH)]


def _words(text: str | None) -> list[bytes]:
    """The white-space separated words of ``text``, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


@dataclass
class Vocabulary:
    """Tokens by falling frequency: ``counts`` of each in the corpus and how
    many ``words`` share it.  ``known`` holds the sorted hashes of the words
    that have their own token, ``own`` those tokens; any other word has the
    token of its cell."""

    known: np.ndarray
    own: np.ndarray
    cells: np.ndarray
    counts: np.ndarray
    words: np.ndarray

    def tokens(self, text: str | None) -> np.ndarray:
        hashes = _hashes(_words(text))
        tokens = self.cells[hashes % len(self.cells)]
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            tokens = np.where(self.known[at] == hashes, self.own[at], tokens)
        return tokens

    def grouped(self, texts: pd.Series, most_words: int = 200_000) -> Iterator[list[np.ndarray]]:
        """Tokens of the texts, in lists of about ``most_words`` words."""
        held, n = [], 0
        for text in texts:
            held.append(self.tokens(text))
            n += len(held[-1])
            if n >= most_words:
                yield held
                held, n = [], 0
        if held:
            yield held


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            held.update(_words(text))
            if len(held) > 500_000:
                yield pd.DataFrame({"word": _hashes(list(held)), "n": list(held.values())})
                held.clear()
    yield pd.DataFrame({"word": _hashes(list(held)), "n": np.array(list(held.values()), np.int64)})


def count_vocabulary(docs: DataFrame, text_col: str = "text") -> Vocabulary:
    """The vocabulary of all texts in ``docs``."""
    counts = docs.select(F.col(text_col).alias("text")).mapInPandas(_count_words, "word long, n long")
    counts = counts.groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    half = max(LEAST_TOKENS, 2 * int(total ** 0.5)) // 2
    top = counts.orderBy(F.desc("n"), "word").limit(half).toPandas().sort_values("word")
    dealt = counts.groupBy(F.pmod("word", F.lit(half)).alias("cell")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    known, times = top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    in_cell = np.zeros((2, half), np.int64)
    in_cell[:, dealt["cell"].to_numpy(np.int64)] = dealt[["n", "words"]].to_numpy(np.int64).T
    np.subtract.at(in_cell[0], known % half, times)
    np.subtract.at(in_cell[1], known % half, 1)
    counts = np.concatenate([times, in_cell[0]])
    words = np.concatenate([np.ones(len(known), np.int64), np.maximum(in_cell[1], 1)])
    order = np.argsort(-counts, kind="stable")
    token = np.empty(len(order), np.int64)
    token[order] = np.arange(len(order))
    return Vocabulary(known, token[:len(known)], token[len(known):], counts[order], words[order])


def _blocks(n: int) -> list[slice]:
    return [slice(at, min(at + BLOCK, n)) for at in range(0, n, BLOCK)]


def _powers(hidden: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of the scores of ``vectors`` and their sum in each row;
    scores beyond 60 count as 60, which keeps the sums finite."""
    scores = hidden @ vectors.T
    # Hidden values lie between -1 and 1, so short vectors cannot score more.
    if np.abs(vectors).sum(1).max() > 60:
        np.clip(scores, -60, 60, out=scores)
    np.exp(scores, out=scores)
    return scores, scores @ np.ones(len(vectors), np.float32)


def _slopes(hidden: np.ndarray, vectors: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the loss by ``hidden`` and by ``vectors``: both come from the
    predicted chance of each vector, less 1 for the right one."""
    powers, total = _powers(hidden, vectors)
    powers[np.arange(len(right)), right] -= total
    share = (1 / total)[:, None]
    return (powers @ vectors) * share, powers.T @ (hidden * share)


def _chances(hidden: np.ndarray, vectors: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Predicted chance of the right one of ``vectors``."""
    powers, total = _powers(hidden, vectors)
    return powers[np.arange(len(right)), right] / total


class WindowNetwork:
    """All weights are rows of ``table``: one for each token (vector as
    neighbour, vector as target, bias), one for places outside the text, then
    one for each class (vector, bias), each offset (scale) and the hidden bias."""

    def __init__(self, vocabulary: Vocabulary, table: np.ndarray | None = None):
        self.vocabulary = vocabulary
        smooth = vocabulary.counts + 1.0
        n = self.outside = len(smooth)
        reach = (np.cumsum(smooth) - smooth / 2) / smooth.sum()
        _, self.first, self.classes = np.unique((reach * int(n ** 0.5)).astype(int), return_index=True, return_inverse=True)
        self.classes = self.classes.astype(np.uint16)
        self.ends = np.append(self.first[1:], n)
        k = len(self.first)
        if table is None:
            rng = np.random.default_rng(1)
            table = rng.normal(0, 0.1, (n + 1 + k + len(OFFSETS) + 1, WIDTH)).astype(np.float32)
            held = np.add.reduceat(smooth, self.first)
            table[:n, -1] = np.log(smooth / held[self.classes])
            table[n + 1:n + 1 + k, HIDDEN] = np.log(held / smooth.sum())
            table[n + 1 + k:] *= 10
            table[-1] = 0
        self.table = table

    def parts(self, table: np.ndarray) -> tuple[np.ndarray, ...]:
        """Views of ``table``: neighbours, targets and classes (each with its
        bias last), scales of the offsets, hidden bias."""
        n, k = self.outside, len(self.first)
        return (table[:n + 1, :HIDDEN], table[:n, HIDDEN:], table[n + 1:n + 1 + k, :HIDDEN + 1],
                table[n + 1 + k:-1, :HIDDEN], table[-1, :HIDDEN])

    def _around(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of ``texts`` in a row, and their neighbours."""
        gap = np.full(SIDE, self.outside)
        line = np.concatenate([gap, *[x for t in texts for x in (t, gap)]])
        places = np.flatnonzero(line < self.outside)
        return line[places], np.stack([line[places + k] for k in OFFSETS])

    def _hidden(self, around: np.ndarray) -> np.ndarray:
        """The hidden layer, and a last column of ones that meets the biases."""
        neighbours, *_, scales, bias = self.parts(self.table)
        hidden = np.ones((around.shape[1], HIDDEN + 1), np.float32)
        hidden[:, :-1] = np.tanh(sum((neighbours[tokens] * scale for tokens, scale in zip(around, scales)), bias))
        return hidden

    def _by_class(self, target: np.ndarray) -> Iterator[tuple[int, int, slice]]:
        """First and last token of each class in ``target``, which is in order
        of classes, and where it occurs."""
        classes = self.classes[target]
        cuts = np.flatnonzero(np.diff(classes)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(target)]):
            if end > start:
                c = classes[start]
                yield self.first[c], self.ends[c], slice(start, end)

    def log_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """Sum of the conditional log-probabilities of each text's words."""
        _, targets, classes, *_ = self.parts(self.table)
        target, around = self._around(texts)
        order = np.argsort(self.classes[target], kind="stable")
        target, around = target[order], around[:, order]
        hidden, chance = np.empty((len(target), HIDDEN + 1), np.float32), np.empty(len(target))
        for part in _blocks(len(target)):
            hidden[part] = self._hidden(around[:, part])
            chance[part] = _chances(hidden[part], classes, self.classes[target[part]])
        for a, b, places in self._by_class(target):
            if b - a > 1:
                chance[places] *= _chances(hidden[places], targets[a:b], target[places] - a)
        logs = np.log(chance + 1e-30) - np.log(self.vocabulary.words[target])
        return np.bincount(np.repeat(np.arange(len(texts)), [len(t) for t in texts])[order], logs, len(texts))

    def train(self, texts: list[np.ndarray], memory: np.ndarray, rate: float) -> None:
        """One pass of adaptive gradient steps over ``texts``."""
        neighbours, targets, classes, scales, _ = weights = self.parts(self.table)
        held = self.parts(memory)

        def step(k: int, rows: slice | np.ndarray, slope: np.ndarray) -> None:
            squares = held[k][rows] + slope * slope
            held[k][rows] = squares
            weights[k][rows] -= rate * slope / np.sqrt(squares)

        target, around = self._around(texts)
        for at in range(0, len(target), BATCH):
            part = target[at:at + BATCH]
            order = np.argsort(self.classes[part], kind="stable")
            part, seen = part[order], around[:, at:at + BATCH][:, order]
            hidden, back = np.empty((2, len(part), HIDDEN + 1), np.float32)
            class_slopes = np.zeros_like(classes)
            for rows in _blocks(len(part)):
                hidden[rows] = self._hidden(seen[:, rows])
                back[rows], slope = _slopes(hidden[rows], classes, self.classes[part[rows]])
                class_slopes += slope
            for a, b, places in self._by_class(part):
                if b - a > 1:
                    own, slope = _slopes(hidden[places], targets[a:b], part[places] - a)
                    back[places] += own
                    step(1, slice(a, b), slope)
            step(2, slice(None), class_slopes)
            back = back[:, :-1] * (1 - hidden[:, :-1] ** 2)
            # Small integers sort in linear time.
            order = np.argsort(seen.astype(np.min_scalar_type(self.outside)), axis=None, kind="stable")
            tokens = seen.ravel()[order]
            starts = np.flatnonzero(np.diff(tokens, prepend=-1))
            slopes = (back * scales[:, None]).reshape(-1, HIDDEN)[order]
            scale_slopes = np.stack([np.einsum("ij,ij->j", back, neighbours[t]) for t in seen])
            step(0, tokens[starts], np.add.reduceat(slopes, starts))
            step(3, slice(None), scale_slopes)
            step(4, slice(None), back.sum(0))


def train_network(docs: DataFrame, text_col: str = "text", passes: int = 1, rate: float = 0.1) -> WindowNetwork:
    """Fit the network on every word of every text in ``docs``.

    What reaches the Spark driver has the size of the vocabulary.
    """
    network = WindowNetwork(count_vocabulary(docs, text_col))
    texts = docs.select(F.col(text_col).alias("text"))
    for _ in range(passes):
        shared = docs.sparkSession.sparkContext.broadcast((network.vocabulary, network.table))

        def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            vocabulary, table = shared.value
            own = WindowNetwork(vocabulary, table.copy())
            memory = np.full_like(table, 0.1)
            seen = np.zeros(own.outside, np.int64)
            for batch in batches:
                for group in vocabulary.grouped(batch["text"]):
                    own.train(group, memory, rate)
                    seen += np.bincount(np.concatenate(group), minlength=len(seen))
            if seen.any():
                weight = np.append(seen, np.full(len(table) - len(seen), seen.sum()))
                rows = np.flatnonzero(weight)
                yield pd.DataFrame(own.table[rows], columns=COLUMNS).assign(i=rows, n=weight[rows])

        fitted = texts.mapInPandas(fit, ", ".join(f"{c} float" for c in COLUMNS) + ", i long, n long")
        mean = fitted.groupBy("i").agg(*[(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in COLUMNS]).toPandas()
        table = network.table.copy()
        table[mean["i"].to_numpy(np.int64)] = mean[COLUMNS].to_numpy(np.float32)
        network = WindowNetwork(network.vocabulary, table)
    return network


def score_documents(docs: DataFrame, network: WindowNetwork, text_col: str = "text", result_col: str = "likelihood") -> DataFrame:
    """``docs`` with ``result_col``: ``n_words``, ``log_likelihood`` (the sum
    over all words) and ``per_word`` (its mean).

    Every row stays; null and wordless texts have sum 0 and a null mean.  A
    column already called ``result_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("n_words long, log_likelihood double, per_word double")
    def score(texts: pd.Series) -> pd.DataFrame:
        sizes, sums = [], []
        for group in shared.value.vocabulary.grouped(texts):
            sizes += [len(t) for t in group]
            sums += shared.value.log_likelihoods(group).tolist()
        return pd.DataFrame({"n_words": sizes, "log_likelihood": sums,
                             "per_word": [s / n if n else None for s, n in zip(sums, sizes)]})

    return docs.withColumn(result_col, score(F.col(text_col)))
