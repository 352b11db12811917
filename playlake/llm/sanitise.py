"""Find personal data, and the words that give it away.

Addresses and numbers are matched by their shape.  Leaving them out is not
enough when other words reveal them, so the corpus tells how much a word says
about a protected value: how many bits it adds (their pointwise mutual
information), and how many are then still missing to name the value.  Words
beyond the limits are generalised or removed wherever they occur, also in
texts that do not hold the value.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.llm.columns import numbered, replace_spans, text_key

# Code from this module runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ["email", "ip", "card", "phone"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Matches of the next two always begin a run of digits, which keeps long runs cheap.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TERM = re.compile(r"[^\W_]{3,}")
NEAR = 8
# Bits of the filter that picks the words to look up; 8 MB, whatever the corpus.
FILTER_BITS = 1 << 26


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _is_ip(value: str) -> bool:
    parts = (p.lstrip("0") for p in value.split("."))
    return all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts)


def _digits(value: str) -> str:
    return "".join(c for c in value if "0" <= c <= "9")


def personal_data(text: str | None) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the personal data in ``text`` by kind (an
    index into ``KINDS``) and start; code points, end exclusive."""
    if not text:
        return []
    found = [(0, a, b) for a, b in _emails(text)] if "@" in text else []
    found += [(1, m.start(), m.end()) for m in IP.finditer(text) if _is_ip(m[0])]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append((2, m.start(), m.end()))
    if "+" in text:
        found += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _hash(value: str) -> int:
    return xxhash.xxh64_intdigest(value.encode("utf-8", "replace")) - (1 << 63)


def _whole_terms(text: str, start: int, end: int) -> list[re.Match]:
    """Terms between two places of ``text``, without those that go on beyond them."""
    cut_before = start > 0 and text[start - 1].isalnum()
    cut_after = end < len(text) and text[end].isalnum()
    return [m for m in TERM.finditer(text, start, end)
            if not (cut_before and m.start() == start or cut_after and m.end() == end)]


def _near_terms(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """``(entity, term, passage)`` of the ``NEAR`` words on either side of
    each protected value; values themselves are no terms."""
    out = []
    taken = sorted((a, b) for _, a, b in found)
    for kind, start, end in found:
        before = _whole_terms(text, max(0, start - 30 * NEAR), start)[-NEAR:]
        after = _whole_terms(text, end, min(len(text), end + 30 * NEAR))[:NEAR]
        terms = [m[0].lower() for m in before + after if not any(a < m.end() and m.start() < b for a, b in taken)]
        entity = _hash(f"{KINDS[kind]}:{text[start:end].lower()}")
        passage = _hash(" ".join(terms))
        out += [(entity, _hash(t), passage) for t in terms]
    return out


def _terms(text: str | None) -> set[str]:
    return {t.lower() for t in set(TERM.findall(text or ""))}


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: Counter = Counter()

    def rows() -> pd.DataFrame:
        return pd.DataFrame({"term": [_hash(t) for t in held], "docs": list(held.values())})

    for batch in batches:
        for text in batch["text"]:
            held.update(_terms(text))
            if len(held) > 500_000:
                yield rows()
                held.clear()
    yield rows()


def revealing_terms(near: DataFrame, terms: DataFrame, n_texts: int, generalise_at: float, least_bits: float) -> DataFrame:
    """``term, chance`` of the terms that reveal a protected value.

    ``near`` has a row ``row, entity, term, passage`` for each term beside a
    value, ``terms`` the number of texts ``docs`` with each term.  ``chance``
    is the share of a term's texts in which it stands beside the value.  Rare
    words meet rare values by accident the more often the larger the corpus,
    so all their meetings together must tell more than which text is meant.
    """
    pairs = near.groupBy("row", "entity", "term").agg(F.min("passage").alias("passage"))
    pairs = pairs.groupBy("entity", "term").agg(
        F.count(F.lit(1)).alias("both"), F.min("passage").alias("low"), F.max("passage").alias("high")
    ).where(F.col("low") != F.col("high"))
    entities = near.select("row", "entity").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity"))
    chance = F.col("both") / F.col("docs")
    told = pairs.join(entities, "entity").join(terms, "term").select(
        "term", "both", chance.alias("chance"), F.log2(chance * F.lit(float(n_texts)) / F.col("with_entity")).alias("bits"))
    by_accident = F.col("both") * F.col("bits") < F.log2(F.lit(float(max(n_texts, 1))))
    told = told.where((F.col("chance") >= generalise_at) & (F.col("bits") >= least_bits) & ~by_accident)
    return told.groupBy("term").agg(F.max("chance").alias("chance"))


def _term_places(docs: DataFrame, id_col: str, text_col: str, wanted: DataFrame) -> DataFrame:
    """``id, key, term, start, end`` wherever a term of ``wanted`` occurs
    outside personal data, and for the few others that its filter lets through."""
    bit = F.col("term").bitwiseAND(FILTER_BITS - 1)
    one = F.call_function("shiftleft", F.lit(1), bit.bitwiseAND(7).cast("int"))
    held = wanted.groupBy(F.shiftright(bit, 3).alias("at")).agg(F.bit_or(one).alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    bits[held["at"].to_numpy(int)] = held["bits"].to_numpy(np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, known = shared.value, {}

        def passes(term: str) -> bool:
            if term not in known:
                if len(known) > 500_000:
                    known.clear()
                bit = _hash(term) & (FILTER_BITS - 1)
                known[term] = bool(bits[bit >> 3] >> (bit & 7) & 1)
            return known[term]

        for batch in batches:
            places = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                hits = {t: _hash(t) for t in _terms(text) if passes(t)}
                if hits:
                    inside = np.zeros(len(text) + 1, bool)
                    for _, a, b in personal_data(text):
                        inside[a:b] = True
                    places += [(i, hits[t], m.start(), m.end()) for m in TERM.finditer(text)
                               if (t := m[0].lower()) in hits and not inside[m.start():m.end()].any()]
            at, term, start, end = (pa.array(c, pa.int64()) for c in (zip(*places) if places else [[]] * 4))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), batch.column("key").take(at), term, start, end],
                ["id", "key", "term", "start", "end"])

    long = T.LongType()
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType)]
                          + [T.StructField(c, long) for c in ("key", "term", "start", "end")])
    texts = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    return texts.mapInArrow(find, schema)


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    generalise_at: float = 0.5,
    remove_at: float = 0.9,
    least_bits: float = 2.0,
) -> DataFrame:
    """Per row of ``docs``: ``id_col, key, spans``.

    ``spans`` lists ``struct<rank, start, end, kind, mark>`` by kind and
    start.  Kinds are those of ``KINDS``, then ``term`` for every occurrence
    of a word that reveals a value.  A word does if it stands near the value
    in at least ``generalise_at`` of the texts that have the word, and thereby
    tells ``least_bits`` or more about it (a word no rarer without the value
    tells nothing).  Then ``mark`` (what to write instead) names only its
    sort; from ``remove_at`` on it is empty.  One text proves nothing, so a
    word must stand near the value in two texts; copies count as one.  ``key`` is the content key of the text.  Null and
    empty texts have no spans; repeated rows each give a row.
    """

    @F.pandas_udf("base array<array<long>>, near array<array<long>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        base = [personal_data(t) for t in texts]
        near = [_near_terms(t, found) if found else [] for t, found in zip(texts, base)]
        return pd.DataFrame({"base": [list(map(list, b)) for b in base], "near": [list(map(list, n)) for n in near]})

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        text_key(F.col(text_col)).alias("key"), scan(F.col(text_col)).alias("found"),
    ).select("row", "id", "key", "found.*").checkpoint()
    near = rows.select("row", F.explode("near").alias("n")).select(
        "row", *[F.col("n")[i].alias(c) for i, c in enumerate(("entity", "term", "passage"))]
    )
    terms = docs.select(F.col(text_col).alias("text")).mapInPandas(_count_terms, "term long, docs long")
    terms = terms.groupBy("term").agg(F.sum("docs").alias("docs"))
    telling = revealing_terms(near, terms, rows.count(), generalise_at, least_bits).checkpoint()
    added = _term_places(docs, id_col, text_col, telling).join(telling, "term").groupBy(
        F.col("id").alias("in_id"), F.col("key").alias("in_key")
    ).agg(F.collect_set(F.struct(
        F.lit(len(KINDS)).alias("rank"), "start", "end", F.lit("term").alias("kind"),
        F.when(F.col("chance") >= remove_at, "").otherwise("[WORD]").alias("mark"),
    )).alias("added"))
    names = F.array(*map(F.lit, KINDS))
    known = F.transform("base", lambda b: F.struct(
        b[0].cast("int").alias("rank"), b[1].alias("start"), b[2].alias("end"), names[b[0].cast("int")].alias("kind"),
        F.concat(F.lit("["), F.upper(names[b[0].cast("int")]), F.lit("]")).alias("mark"),
    ))
    same = F.col("id").eqNullSafe(F.col("in_id")) & (F.col("key") == F.col("in_key"))
    return rows.join(added, same, "left").select(
        F.col("id").alias(id_col), "key",
        F.array_sort(F.concat(known, F.coalesce("added", F.array()))).alias("spans"),
    )


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and revealing words replaced in the texts."""
    found = find_personal_data(docs, id_col, text_col).select(
        F.col(id_col).alias("_id"), F.col("key").alias("_key"), F.array_sort(F.transform("spans", lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["mark"].alias("mark")))).alias("_spans")
    ).where(F.size("_spans") > 0).dropDuplicates(["_id", "_key"])
    rows, names = numbered(docs)
    text = F.col(names[text_col])
    same = F.col(names[id_col]).eqNullSafe(F.col("_id")) & (text_key(text) == F.col("_key"))
    cleaned = F.when(F.col("_spans").isNull(), text).otherwise(replace_spans(text, F.col("_spans"), lambda s: s["mark"]))
    return rows.join(found, same, "left").select(*[(cleaned if c == text_col else F.col(new)).alias(c) for c, new in names.items()])
