"""Documents that share nearly all their word shingles, by parity sketches.

A set of shingles is sketched by flipping one bit for each of its members.
Members that two sets share flip the same bits, so sketches differ in no more
bits than the sets have members apart.  Linked sets are few members apart:
with one word of sketch more than that, one word at least must agree, and
that word is the join key.  Sizes fall into bands, each with sketches as long
as its largest sets need; linked sets are of like size and meet in the band
of the smaller one.  Pairs that share a key are checked by a second sketch,
then on the shingles themselves.

The result needs only what is connected, so a group of near copies is not
compared pair by pair: one member is compared with all others under its key,
and only members that are still in different components meet each other.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.columns import text_key
from playlake.operators.graph import connected_components

# Code from this module runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHECK_WORDS = 16
# Compare all members left under a key at once when that makes at most so many pairs a row.
PAIRS_A_ROW = 20


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of ``text``, A-Z in
    lower case; a text of fewer words is one shingle, one without words none."""
    # On bytes, lower() changes A-Z only and split() cuts at ASCII white space only.
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    length = min(shingle, len(words))
    joined = np.full(max(len(words) - length + 1, 0) if words else 0, length, np.uint64)
    for k in range(length):
        joined = _mixed(joined + hashes[k:k + len(joined)])
    return np.unique(joined)


def band_edges(largest: int) -> list[int]:
    """Smallest sizes of the bands, each about a quarter above the last."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, edges[-1] * 5 // 4))
    return edges


def _parity(hashes: np.ndarray, words: int) -> np.ndarray:
    """Sketch of ``words`` 64-bit words: one bit flipped for each hash."""
    at = (hashes >> np.uint64(6)) % np.uint64(words) << np.uint64(6) | hashes & np.uint64(63)
    odd = np.bincount(at.astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def join_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set: every other set of at least ``percent`` similarity shares one.

    A band whose linked sets are at most ``d`` members apart has sketches of
    more than ``d + 1`` words.  The spare ones pay for leaving out the words
    with the fewest bits, which say the least about a set: of the words that
    agree, the one with the most bits stays on both sides.
    """
    size = len(hashes)
    edges = band_edges(size)
    keys = [np.empty(0, np.uint64)]
    for band in range(len(edges) - 2, -1, -1):
        if 100 * (edges[band + 1] - 1) < percent * size:
            break
        apart = (edges[band + 1] - 1) * (100 - percent) // percent
        if apart:
            spare = -(-apart // 6)
            sketch = _parity(hashes, apart + 1 + spare)
            kept = np.argsort(np.bitwise_count(sketch), kind="stable")[spare:]
            keys.append(_mixed(_mixed(sketch[kept]) + np.uint64(band << 40) + kept.astype(np.uint64)))
    return np.concatenate(keys)


def _sketched(docs: DataFrame, id_col: str, text_col: str, shingle: int, percent: int) -> DataFrame:
    """``id, key, size, set, check, keys`` per row: ``set`` is a digest of the
    whole set, ``check`` a sketch of fixed length."""

    @F.pandas_udf("size long, set long, check array<long>, keys array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingle_set(text, shingle)
            digest = np.array([xxhash.xxh64_intdigest(found.tobytes())], np.uint64).view(np.int64)[0]
            check = _parity(found >> np.uint64(20), CHECK_WORDS).view(np.int64)
            rows.append((len(found), digest, check, join_keys(found, percent).view(np.int64)))
        return pd.DataFrame(rows, columns=["size", "set", "check", "keys"])

    return docs.select(
        F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"), sketch(F.col(text_col)).alias("found")
    ).select("id", "key", "found.*")


def _end(sets: DataFrame, name: str, *columns: str) -> DataFrame:
    """``sets`` as one end of a pair: each column starts with ``name``."""
    return sets.select(F.col("set").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("size", "check", *columns)])


def _may_link(percent: int) -> Column:
    """Whether the check sketches of ``src`` and ``dst`` allow a link."""
    bits = [F.bit_count(F.col("src_check")[k].bitwiseXOR(F.col("dst_check")[k])) for k in range(CHECK_WORDS)]
    return reduce(add, bits) * (100 + percent) <= (F.col("src_size") + F.col("dst_size")) * (100 - percent)


def _linked(close: DataFrame, sets: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The ``src, dst`` of ``close`` whose sets are similar enough."""
    close = close.select("src", "dst").distinct().checkpoint()
    needed = close.select(F.explode(F.array("src", "dst")).alias("set")).distinct()
    places = sets.join(needed, "set").select("set", F.col("first.id").alias("at_id"), F.col("first.key").alias("at_key"))
    same = F.col("id").eqNullSafe(F.col("at_id")) & (F.col("key") == F.col("at_key"))
    found = texts.join(places, same).dropDuplicates(["set"]).select("set", "text")

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["src_text"], batch["dst_text"]):
                a, b = shingle_set(a, shingle), shingle_set(b, shingle)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.loc[keep, ["src", "dst"]]

    for end in ("src", "dst"):
        close = close.join(found.select(F.col("set").alias(end), F.col("text").alias(f"{end}_text")), end)
    return close.mapInPandas(check, "src long, dst long").checkpoint()


def similar_text_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Per row of ``docs``: ``id_col, n_shingles, component_id``.

    Two texts link when their sets of word shingles have at least ``percent``
    hundredths of their union in common; ``component_id`` is the smallest id
    that links reach.  Null and wordless texts have no shingles and link with
    nothing, not even each other.  Repeated rows each give a row; a null id
    comes after all others.  Sets and shingles are told apart by 64-bit
    hashes.  Only the id and text columns are read, whatever else there is.
    """
    rows = _sketched(docs, id_col, text_col, shingle, percent).checkpoint()
    texts = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "key")
    sets = rows.where(F.col("size") > 0).groupBy("set").agg(
        F.min(first).alias("first"), F.first("size").alias("size"), F.first("check").alias("check")
    ).checkpoint()

    keyed = rows.select("set", F.explode("keys").alias("at"))
    several = keyed.groupBy("at").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low != high")
    members = keyed.join(several.select("at"), "at").distinct().checkpoint()
    vertices, links, labels, before = sets.select(F.col("set").alias("vertex")), None, None, None
    while True:
        grouped = members.withColumn("component", F.col("set"))
        if labels is not None:
            grouped = members.join(labels.withColumnRenamed("vertex", "set"), "set")
        parts = grouped.groupBy("at", "component").agg(F.count(F.lit(1)).alias("n"), F.min("set").alias("low"))
        keys = parts.groupBy("at").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("own"),
                                       F.min(F.struct("low", "component")).alias("hub")).where(F.col("n") * F.col("n") > F.col("own"))
        grouped = grouped.join(keys, "at").checkpoint()
        left = keys.agg(F.sum("n"), F.sum((F.col("n") * F.col("n") - F.col("own")) / 2)).first()
        if not left[0]:
            break
        # Small groups grow with the number of texts too, so one member always meets the others first.
        last = before is not None and (left[1] <= PAIRS_A_ROW * left[0] or 2 * left[1] > before)
        if last:
            # Sketches are compared in the join, which gives only pairs that may link.
            ends = [_end(grouped.join(sets, "set"), e, "at", "component") for e in ("src", "dst")]
            pairs = ends[0].join(ends[1], F.expr("src_at = dst_at and src < dst and src_component != dst_component") & _may_link(percent))
        else:
            pairs = grouped.where(F.col("component") != F.col("hub.component")).select(F.col("hub.low").alias("src"), F.col("set").alias("dst"))
            pairs = pairs.distinct().join(_end(sets, "src"), "src").join(_end(sets, "dst"), "dst").where(_may_link(percent))
        new = _linked(pairs, sets, texts, shingle, percent)
        links = new if links is None else links.unionByName(new)
        labels = connected_components(vertices, links).checkpoint()
        if last:
            break
        # The member that met all others has no more to find under this key.
        members, before = grouped.where(F.col("set") != F.col("hub.low")).select("at", "set"), left[1]

    if labels is None:
        labels = vertices.withColumn("component", F.col("vertex"))
    labelled = sets.join(labels, sets["set"] == labels["vertex"]).select("set", "first", "component")
    leaders = labelled.groupBy("component").agg(F.min("first").alias("leader"))
    places = labelled.join(leaders, "component").select("set", F.col("leader.id").alias("leader"))
    alone = F.col("size") == 0
    return rows.join(places, "set", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(alone, F.col("id")).otherwise(F.col("leader")).alias("component_id"),
    )
