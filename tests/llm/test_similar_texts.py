"""Groups of texts with nearly the same shingles, against all pairs."""

import random

import pytest

from playlake.llm import jaccard_join


def groups(rows, shingle, percent):
    """``(id, set size, smallest id reached)`` of each row, comparing all pairs."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = lambda g: [i for (i, _), h in zip(rows, group) if h == g and i is not None]
    return sorted(((i, len(s), min(ids(g), default=None)) for (i, _), s, g in zip(rows, sets, group)), key=repr)


def edited(words, draw, most):
    """A copy of ``words`` with up to ``most`` of them exchanged."""
    words = list(words)
    for _ in range(draw.randint(0, most)):
        words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("shingle", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_equals_all_pairs(spark, shingle, percent):
    draw = random.Random(shingle)
    texts = [None, "", " \n", "one two", "ONE  two", "one two three", "Éa b c", "éa b c", "word " * 5000]
    for size in (8, 12, 30, 120, 400):
        base = [f"w{draw.randrange(10**6)}" for _ in range(size)]
        texts += [edited(base, draw, size // 20 + 1) for _ in range(12)]
    rows = list(enumerate(texts)) + [(40, texts[40]), (None, texts[41]), (None, "nowhere else")]
    docs = spark.createDataFrame([(i, t, "s", 1, "k") for i, t in rows], "doc_id long, text string, set string, size int, key string")
    got = jaccard_join.similar_text_groups(docs, shingle=shingle, percent=percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect()), key=repr) == groups(rows, shingle, percent)
    assert jaccard_join.similar_text_groups(docs.limit(0)).count() == 0


def test_large_group_meets_in_few_pairs(spark, monkeypatch):
    """Near copies of one text, which are not all similar to each other."""
    draw = random.Random(9)
    base = [f"w{i}" for i in range(80)]
    rows = [(i, edited(base, draw, 3)) for i in range(250)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(jaccard_join, "PAIRS_A_ROW", 1)
    got = jaccard_join.similar_text_groups(docs, shingle=3, percent=90).collect()
    assert sorted(map(tuple, got), key=repr) == groups(rows, 3, 90)


def test_small_group_is_not_compared_pair_by_pair(spark, monkeypatch):
    """Copies that are all similar meet one of them, not each other."""
    draw = random.Random(4)
    base = [f"w{i}" for i in range(400)]
    rows = [(i, edited(base, draw, 1) + f" end{i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    compared, linked = [], jaccard_join._linked

    def counted(pairs, *rest):
        compared.append(pairs.select("src", "dst").distinct().count())
        return linked(pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_linked", counted)
    got = jaccard_join.similar_text_groups(docs, shingle=3, percent=90).collect()
    assert sorted(map(tuple, got), key=repr) == groups(rows, 3, 90)
    assert sum(compared) < 2 * len(rows)


def test_every_similar_pair_shares_a_key():
    draw = random.Random(2)
    for size in [*range(2, 60), 200, 1000]:
        for percent in (80, 90):
            pool = [draw.getrandbits(64) for _ in range(2 * size)]
            apart = size * (100 - percent) // percent
            gone = draw.randint(0, apart)
            a, b = pool[:size], pool[gone:size] + pool[size:size + apart - gone]
            both, union = len(set(a) & set(b)), len(set(a) | set(b))
            if 100 * both >= percent * union and set(a) != set(b):
                keys = [set(jaccard_join.join_keys(jaccard_join.np.array(sorted(s), "u8"), percent).tolist()) for s in (a, b)]
                assert keys[0] & keys[1], (size, percent, gone)
