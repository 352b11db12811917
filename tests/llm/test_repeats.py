"""Periodic runs against a plain search through all periods."""

from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm import repeats


def runs(words, shortest):
    """``start, length, period`` of every run, trying each period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(shortest, 2 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((a, b - a, p) for (a, b), p in found.items())


def collapsed(words, found):
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


stretch = st.builds(lambda part, times, rest: part * times + rest, st.lists(st.sampled_from("abc"), max_size=6), st.integers(1, 6),
                    st.lists(st.sampled_from("abc"), max_size=6))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.builds(lambda a, b: a + b, stretch, stretch), max_size=4), st.sampled_from([2, 5, 12]))
def test_equals_plain_search(texts, shortest):
    found = repeats.periodic_runs([[w.encode() for w in t] for t in texts], shortest)
    assert found.tolist() == [[k, *r] for k, t in enumerate(texts) for r in runs(t, shortest)]


def test_odd_rows(spark):
    texts = [None, "", " \t", "a " * 30, "x y z " * 5 + "x Y", "no repeats here", "é　b " * 12 + "end", "q r " * 50_000, "a " * 30]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = repeats.find_repeats(docs).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == list(range(len(texts))) and got[0].runs == "x"
    for row, text in zip(got, texts):
        words = (text or "").encode().split()
        want = runs(words, 12) if len(words) < 1000 else [(0, 100_000, 2)]
        assert [tuple(r) for r in row.repeats.runs] == want
        assert row.repeats.collapsed == collapsed([w.decode() for w in words], want)
    assert repeats.find_repeats(docs.limit(0)).count() == 0
