"""Every text operator over whole tables, against plain Python."""

import html
import re

import pytest
from brute_force import components, fingerprint, listed, passages, personal_spans, secret_spans, sha256, statistics, targets

from playlake.llm import queries


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, sf01, odd):
    return sf01 if request.param == "sf0.01" else odd


@pytest.fixture()
def docs(spark, root):
    return {r.doc_id: r for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def test_personal_data(spark, root, docs):
    rows = queries.personal_data(spark, root).collect()
    assert len(rows) == len(docs)
    for r in rows:
        want = personal_spans(docs[r.doc_id].text)
        assert r.base_sha256 == sha256(listed(want)), r
        assert r.spans.startswith(listed(want))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == x for k, _, _ in want) for x in ("email", "ip", "card", "phone")]
        assert want or not r.spans, "documents without personal data stay as they are"


def test_near_duplicates(spark, root, docs):
    rows = queries.near_duplicate_documents(spark, root).collect()
    prints = [(i, fingerprint(d.text)) for i, d in docs.items()]
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == dict(prints)
    assert sorted((r.doc_id, r.component_id) for r in rows) == sorted(components(prints))


def test_source_mix(spark, root, docs):
    rows = queries.source_mix(spark, root).collect()
    sizes, taken = {}, {}
    for r in rows:
        source = docs[r.doc_id].source
        assert r.size == statistics(docs[r.doc_id].text)[0]
        assert 0 <= r.taken <= 2 * r.size
        sizes[source] = sizes.get(source, 0) + r.size
        taken[source] = taken.get(source, 0) + r.taken
    want = targets(sizes)
    for r in rows:
        source = docs[r.doc_id].source
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(want[source])
    for source, words in taken.items():
        assert abs(words - want[source]) <= 64, source
    again = queries.source_mix(spark, root).collect()
    assert sorted(rows) == sorted(again)


def test_secrets(spark, root, docs):
    for r in queries.document_secrets(spark, root).collect():
        want = secret_spans(docs[r.doc_id].text)
        assert r.base_sha256 == sha256(listed(want)), r
        assert set(listed(want).split(",")) <= set(r.spans.split(",")) | {""}
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == x for k, _, _ in want) for x in ("assign", "access", "hex")]


def test_page_texts(spark, root):
    pages = {(r.page_id, r.html): r for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    rows = {r.page_id: r for r in queries.page_texts(spark, root).collect()}
    for (page, source), _ in pages.items():
        article = re.search(r"<article>(.*)</article>", source or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>|<br>", " ", article[1])) if article else []
        want = "\n".join(b for b in (" ".join(html.unescape(x).split()) for x in blocks) if b)
        assert rows[page].text == want
        assert rows[page].n_chars == len(want)


def test_benchmark_passages(spark, root, docs):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    rows = queries.benchmark_passages(spark, root).collect()
    want = sorted(passages([(i, d.text) for i, d in docs.items()], items))
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in rows) == want
    assert all(r.contaminated == (r.n_hit > 0) for r in rows)


def test_quality(spark, root, docs):
    for r in queries.document_quality(spark, root).collect():
        n_words, *others = statistics(docs[r.doc_id].text)
        assert [r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words] == [n_words, *others]
        assert r.base_failed == (n_words < 20 or 100 * others[-1] > 30 * n_words)
        assert not (r.kept and r.base_failed)


def test_archived_pages(spark, root):
    import hashlib

    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{root}/pages.parquet").collect()]
    largest = {}
    for page, body in pages:
        largest[body] = max(page, largest.get(body, page))
    want = []
    for page, body in pages:
        revisit = len(body) >= 1000 and largest[body] != page
        want.append((page, len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response",
                     largest[body] if revisit else None))
    rows = [tuple(r) for r in queries.archived_pages(spark, root).collect()]
    assert sorted(rows, key=repr) == sorted(want, key=repr)


def test_toxicity(spark, sf01):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    rows = {r.doc_id: r for r in queries.document_toxicity(spark, sf01).collect()}
    clean = [rows[i].toxic for i, t in labels.items() if t == 0]
    assert sum(clean) <= 0.01 * len(clean)


def test_likelihoods(spark, sf01):
    rows = queries.document_likelihoods(spark, sf01).collect()
    assert all(r.log_likelihood < 0 for r in rows if r.n_words)
