"""Near-duplicate documents by SimHash, found through Golay-code hashing.

Every text gets a 64-bit fingerprint; texts link when few bits differ.  To
find links without comparing all pairs, a fingerprint is cut in two halves.
Of at most three differing bits at most one lies in one of the halves, and
there the first 23 bits are decoded to codewords of the binary Golay code.
Every 23-bit word has one nearest codeword within three bits and up to six
within four, and two words that differ in one bit always meet: the nearest
codeword of one is among those near the other.  The other half is cut into
four blocks, one of which must agree; it narrows the keys.  Pairs that share
a key are verified by counting the bits that differ.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.columns import numbered, text_key
from playlake.operators.graph import connected_components

# Code from this module runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOST_BITS = 3
GOLAY_BITS = 23
# Generator polynomial of the [23, 12] binary Golay code.
GOLAY_GENERATOR = 0b110001110101
CHUNK = 200_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash over the word shingles of ``text``: a bit is set when over half
    of the shingle hashes have it.  Texts without words give 0."""
    # On bytes, lower() changes A-Z only and split() cuts at ASCII white space only.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle + 1)
    ends = (ends[shingle - 1:] if len(words) >= shingle else ends[-1:]) - 1
    ones = np.zeros((8, 256), np.int64)
    for at in range(0, n, CHUNK):
        spans = zip(starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist())
        hashes = [xxhash.xxh64_intdigest(line[a:b], 42) for a, b in spans]
        octets = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
        for k in range(8):
            ones[k] += np.bincount(octets[:, k], minlength=256)
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    return int.from_bytes(np.packbits((2 * (ones @ bits) > n).ravel()).tobytes(), "big")


def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of all 23-bit words' parts by the generator, the error that
    leads to the nearest codeword, and the errors to all within four bits."""
    basis = []
    for i in range(GOLAY_BITS):
        r = 1 << i
        for k in range(GOLAY_BITS - 1, 10, -1):
            if r >> k & 1:
                r ^= GOLAY_GENERATOR << (k - 11)
        basis.append(r)
    nearest = np.zeros(1 << 11, np.int64)
    near: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for places in combinations(range(GOLAY_BITS), weight):
            error = sum(1 << p for p in places)
            rest = 0
            for p in places:
                rest ^= basis[p]
            if weight < 4:
                nearest[rest] = error
            near[rest].append(error)
    # Rows with fewer than six repeat their first.
    table = np.array([(e + e[:1] * 6)[:6] for e in near], np.int64)
    return np.array(basis, np.int64), nearest, table


def _keys(prints: np.ndarray, wide: bool, golay: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of the fingerprints, with the position of each one's print.

    A key names the half, the rule, the block that must agree and its value.
    Rule 0 takes the last nine bits of the half and a codeword near its first
    23; rule 1 takes those 23 bits as they are.  ``wide`` gives all codewords
    within four bits, otherwise only the nearest.
    """
    basis, nearest, near = golay
    at, keys = [], []
    index = np.arange(len(prints))
    halves = ((prints >> np.uint64(32)).astype(np.int64), (prints & np.uint64(0xFFFFFFFF)).astype(np.int64))
    for half, (own, other) in enumerate((halves, halves[::-1])):
        word, tail = own >> 9, own & 0x1FF
        rest = np.zeros_like(word)
        for i, b in enumerate(basis):
            rest ^= np.where(word >> i & 1, b, 0)
        errors = near[rest] if wide else nearest[rest][:, None]
        codewords = (word[:, None] ^ errors) >> 11
        first = np.ones_like(codewords, bool)
        first[:, 1:] = codewords[:, 1:] != codewords[:, :1]
        row, col = np.nonzero(first)
        coded = (tail[row] << 12 | codewords[row, col], index[row], 0)
        for value, who, rule in (coded, (word, index, 1)):
            for block in range(4):
                tag = half << 3 | rule << 2 | block
                keys.append((tag << 8 | other[who] >> (8 * block) & 0xFF) << 23 | value)
                at.append(who)
    return np.concatenate(keys), np.concatenate(at)


def _emit_keys(wide: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        golay = _golay()
        for batch in batches:
            prints = batch["print"].to_numpy(np.int64)
            keys, at = _keys(prints.view(np.uint64), wide, golay)
            yield pd.DataFrame({"key": keys, "print": prints[at]})

    return run


def _only_key(differs: Column) -> Column:
    """The tag of the one key by which a linked pair is reported: the first
    half with at most one differing bit, the rule, the first equal block."""
    high, low = F.shiftrightunsigned(differs, 32), differs.bitwiseAND(F.lit(0xFFFFFFFF))
    first = F.bit_count(high) <= 1
    own, other = F.when(first, high).otherwise(low), F.when(first, low).otherwise(high)
    rule = F.when(own.bitwiseAND(F.lit(0x1FF)) == 0, 0).otherwise(4)
    block = F.lit(3)
    for b in (2, 1, 0):
        block = F.when(F.shiftright(other, 8 * b).bitwiseAND(F.lit(0xFF)) == 0, b).otherwise(block)
    return F.when(first, 0).otherwise(8) + rule + block


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Pairs ``src, dst`` of the distinct fingerprints in ``prints.print``
    that differ in at most three bits, each pair once."""
    one = prints.mapInPandas(_emit_keys(False), "key long, print long").withColumnRenamed("print", "src")
    many = prints.mapInPandas(_emit_keys(True), "key long, print long").withColumnRenamed("print", "dst")
    differs = F.col("src").bitwiseXOR(F.col("dst"))
    return one.join(many, "key").where(
        (F.col("src") < F.col("dst"))
        & (F.bit_count(differs) <= MOST_BITS)
        & (F.shiftright("key", 31) == _only_key(differs))
    ).select("src", "dst")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Per row of ``docs``: ``id_col, key, print, component_id, first_key``.

    Documents whose fingerprints differ in at most three bits are linked and
    a component holds all that links reach.  ``component_id`` is its smallest
    id; ``key`` is the content key of a row's text and ``first_key`` that of
    the component's first row by id and key.  Null, empty and blank texts
    have fingerprint 0 and link like any other; repeated rows each give a
    row; null ids come last.  Copies share a fingerprint, so a group of
    copies of any size counts as one when links are sought.
    """

    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    rows = docs.select(
        F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"), prints_of(F.col(text_col)).alias("print")
    ).checkpoint()
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key")).alias("first")
    distinct = rows.groupBy("print").agg(first).checkpoint()
    links = fingerprint_links(distinct.select("print"))
    labels = connected_components(distinct.select(F.col("print").alias("vertex")), links)
    grouped = distinct.join(labels.withColumnRenamed("vertex", "print"), "print")
    leaders = grouped.groupBy("component").agg(F.min("first").alias("leader"))
    classes = grouped.join(leaders, "component").select("print", "leader")
    return rows.join(classes, "print").select(
        F.col("id").alias(id_col), "key", "print",
        F.col("leader.id").alias("component_id"), F.col("leader.key").alias("first_key"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with one row of each component: the first by id and content."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle)
    leaders = groups.select(F.col("component_id").alias("_id"), F.col("first_key").alias("_key")).distinct()
    rows, names = numbered(docs)
    same = F.col(names[id_col]).eqNullSafe(F.col("_id")) & (text_key(F.col(names[text_col])) == F.col("_key"))
    # Rows that repeat both id and text still share a place; one of them stays.
    kept = rows.join(leaders, same).dropDuplicates(["_id", "_key"])
    return kept.select(*[F.col(new).alias(c) for c, new in names.items()])
