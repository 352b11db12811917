"""The word predictor against plain loops, and what it learns."""

import math
import random

import pytest

from playlake.llm import pseudo_likelihood
from playlake.llm.pseudo_likelihood import HIDDEN, OFFSETS

TOPICS = [[f"{part}{topic}" for part in ("red", "old", "big", "odd")] for topic in range(30)]


@pytest.fixture(scope="module")
def network(spark):
    # Made-up texts: the words of a topic are equally rare and always go together.
    draw = random.Random(2)
    texts = [(" ".join(w for _ in range(12) for w in ("the", *draw.choice(TOPICS), "and")),) for _ in range(400)]
    return pseudo_likelihood.train_network(spark.createDataFrame(texts, "text string").repartition(3), passes=4)


def chances(network, text, place):
    """Probability of every token at ``place``, by plain loops."""
    neighbours, targets, classes, scales, hidden_bias = network.parts(network.table.astype(float))
    line = list(network.vocabulary.tokens(text))
    around = [line[place + k] if 0 <= place + k < len(line) else network.outside for k in OFFSETS]
    hidden = [math.tanh(hidden_bias[j] + sum(neighbours[t][j] * s[j] for t, s in zip(around, scales))) for j in range(HIDDEN)]

    def softmax(vectors):
        powers = [math.exp(sum(h * v for h, v in zip([*hidden, 1], vector))) for vector in vectors.tolist()]
        total = sum(powers)
        return [p / total for p in powers]

    out = []
    for chance, a, b in zip(softmax(classes), network.first, network.ends):
        out += [chance * p for p in softmax(targets[a:b])]
    return line[place], out


def test_scores_equal_plain_loops(spark, network):
    text = "the red1 old1 new9 and"
    want = 0.0
    for place in range(5):
        token, every = chances(network, text, place)
        assert sum(every) == pytest.approx(1, abs=1e-6)
        want += math.log(every[token] / network.vocabulary.words[token])
    got = pseudo_likelihood.score_documents(spark.createDataFrame([(text,)], "text string"), network).first().likelihood
    assert got.n_words == 5 and got.log_likelihood == pytest.approx(want, rel=1e-3)


def test_context_tells_equally_rare_words_apart(spark, network):
    draw, pairs = random.Random(3), []
    for _ in range(40):
        a, b = draw.sample(TOPICS, 2)
        pairs.append((" ".join(["the", *a, "and", "the", *b, "and"]),
                      " ".join(["the", a[0], b[1], a[2], a[3], "and", "the", b[0], a[1], b[2], b[3], "and"])))
    rows = [(i, k, text) for i, pair in enumerate(pairs) for k, text in enumerate(pair)]
    scored = pseudo_likelihood.score_documents(spark.createDataFrame(rows, "i int, k int, text string"), network).collect()
    score = {(r.i, r.k): r.likelihood.log_likelihood for r in scored}
    assert sum(score[i, 0] > score[i, 1] + 2 for i in range(40)) >= 38


def test_vocabulary_counts_every_word(spark, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "LEAST_TOKENS", 8)
    texts = ["a a a a b b b c c d d e f g", None, "", "A h"]
    words = pseudo_likelihood.count_vocabulary(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert words.counts.sum() == 16 and len(words.known) == 4 and list(words.counts[:2]) == [5, 3]
    own = [words.tokens(w)[0] for w in "abcd"]
    assert len(set(own)) == 4 and [words.counts[t] for t in own] == [5, 3, 2, 2]
    shared = {words.tokens(w)[0] for w in "efgh"}
    assert not shared & set(own) and sum(words.words[t] for t in shared) == 4 == sum(words.counts[t] for t in shared)
