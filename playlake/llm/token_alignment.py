"""How the tokens of two tokenizers line up over a corpus.

Two tokens are linked where they end at the same byte of a text.  Every pair
of ids that is ever linked has a posting list: bitmaps over blocks of
documents, kept as lists of places while few bits are set.  The base bitmap
holds the documents with the pair; further planes hold, bit by bit, how often
beyond the first it is linked there.  Counting bits gives the documents and
links of each pair in the whole corpus, and going through the postings once
more carries these counts back to the documents.
"""

from __future__ import annotations

import hashlib
import re
import sys
from base64 import b64decode
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Code from this module runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A piece ends before white space that follows a word.  Neither tokenizer has
# tokens across such a place, so pieces are tokenized once, not at every use.
PIECE = re.compile(r"\s*\S+(?:[^\S \n\t]\s*\S*)*|\s+")
# How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ACROSS = re.compile(r"\S[ \n\t]")
BLOCK_DOCS = 1 << 16
BLOCK_PIECES = 2_000_000
KNOWN_PIECES = 1_000_000
GROUP_CHARS = 2_000_000
# Bytes of a full bitmap; with more places than half of that, it is the shorter form.
BITMAP = BLOCK_DOCS // 8
FIELDS = {
    "block": pa.int64(), "place": pa.int32(), "id": None, "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(),
    "n_links": pa.int64(), "groups": pa.string(), "a": pa.int32(), "b": pa.int32(), "plane": pa.int32(), "docs": pa.binary(),
}
SPARK_FIELDS = ("block long, place int, id {}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                "a int, b int, plane int, docs binary")


class Aligner:
    """Tokenizes pieces of text with both tokenizers and remembers the result.

    ``index`` numbers the pieces seen; at a piece's number, ``sizes`` holds its
    tokens of both kinds and its links, ``groups`` its groups as text, and
    ``broken`` whether the tokens fail to give its bytes back.  ``links`` has
    the linked ids of all pieces in turn.
    """

    def __init__(self, rank_file: str, sentencepiece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(rank_file, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=sentencepiece_file)
        pieces = [self.b.id_to_piece(i).replace("▁", " ") for i in range(len(self.b))]
        if any(ACROSS.search(p) for p in pieces):
            raise ValueError(f"{sentencepiece_file} has pieces that go on after the end of a word")
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a_bytes[i] = token
        b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.encode() for i, p in enumerate(pieces)]
        self.bytes = a_bytes, b_bytes
        self.lengths = [np.array([len(t) for t in side]) for side in self.bytes]
        # Each id as written before a further token, the other side and the next group.
        ids = range(max(len(a_bytes), len(b_bytes)))
        self.names = np.array([[f"{i}{mark}" for i in ids] for mark in ",|;"], object)
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.groups: list[str] = []
        self.broken: list[bool] = []
        self.sizes = np.zeros((0, 3), np.int64)
        self.links = np.zeros((0, 2), np.int64)

    def learn(self, pieces: list[str]) -> None:
        """Tokenize pieces not seen before."""
        # White space at the end of a text is tokenized unlike that before a word.
        alone = [p for p in pieces if p[-1].isspace()]
        joined = [p for p in pieces if not p[-1].isspace()]
        found = [x for k in range(0, len(joined), 2000) for x in self._tokenized(joined[k:k + 2000])]
        found += [x for p in alone for x in self._tokenized([p])]
        if found:
            self.sizes = np.concatenate([self.sizes, *[sizes for sizes, _ in found]])
            self.links = np.concatenate([self.links, *[links for _, links in found]])

    def _tokenized(self, pieces: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Number ``pieces``; returns their rows of ``sizes`` and ``links``."""
        text = "".join(pieces)
        # The word in front takes the space that this tokenizer puts before a text.
        tokens = self.a.encode_ordinary(text), self.b.encode("x" + text)[1:]
        whole = text.encode("utf-8", "replace")
        if any(b"".join(map(known.__getitem__, side)) != whole for known, side in zip(self.bytes, tokens)):
            if len(pieces) > 1:
                return [x for p in pieces for x in self._tokenized([p])]
            self._number(pieces, [""], True)
            return [(np.zeros((1, 3), np.int64), np.zeros((0, 2), np.int64))]
        ids = [np.array(side) for side in tokens]
        ends = [np.cumsum(size[side]) for size, side in zip(self.lengths, ids)]
        common = np.intersect1d(*ends, assume_unique=True)
        last = np.cumsum([len(p.encode("utf-8", "replace")) for p in pieces])
        counts = [np.bincount(np.searchsorted(last, at), minlength=len(pieces)) for at in (*ends, common)]
        links = np.stack([side[np.searchsorted(at, common)] for side, at in zip(ids, ends)], 1)
        group = [np.searchsorted(common, at) for at in ends]
        # The last token of each side of a group has a mark of its own.
        marks = [mark * np.append(np.diff(side) > 0, True) for mark, side in zip((1, 2), group)]
        order = np.argsort(np.concatenate((2 * group[0], 2 * group[1] + 1)), kind="stable")
        names = np.concatenate([self.names[mark, side] for mark, side in zip(marks, ids)])[order].tolist()
        at = [0, *np.cumsum(counts[0] + counts[1]).tolist()]
        self._number(pieces, ["".join(names[i:j]) for i, j in pairwise(at)], False)
        return [(np.stack(counts, 1), links)]

    def _number(self, pieces: list[str], groups: list[str], broken: bool) -> None:
        for p in pieces:
            self.index[p] = len(self.index)
        self.groups += groups
        self.broken += [broken] * len(pieces)

    def read(self, texts: list[str | None]) -> list[np.ndarray]:
        """The numbers of the pieces of each text, none where tokens do not
        give back its bytes."""
        cut = [PIECE.findall(" " + t) if t else [] for t in texts]
        new = dict.fromkeys(p for p in chain.from_iterable(cut) if p not in self.index)
        self.learn(list(new))
        found = [np.fromiter(map(self.index.__getitem__, pieces), np.int64, len(pieces)) for pieces in cut]
        return [f if not any(map(self.broken.__getitem__, f.tolist())) else f[:0] for f in found]


def _batch(n: int, id_type: pa.DataType, **columns) -> pa.RecordBatch:
    types = FIELDS | {"id": id_type}
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[c], kind) if c in columns else pa.nulls(n, kind) for c, kind in types.items()], list(types)
    )


def _bitmap(places: bytes) -> bytes:
    """Places of a block, two bytes each, as they are or as a full bitmap: the shorter."""
    if len(places) < BITMAP:
        return places
    bits = np.zeros(BLOCK_DOCS, np.uint8)
    bits[np.frombuffer(places, "<u2")] = 1
    return np.packbits(bits).tobytes()


def _places(bitmap: bytes) -> bytes:
    """What :func:`_bitmap` was made from."""
    if len(bitmap) < BITMAP:
        return bitmap
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8))).astype("<u2").tobytes()


def _postings(aligner: Aligner, read: list[np.ndarray]) -> Iterator[dict]:
    """Columns ``a, b, plane, docs`` of a block of documents, given their pieces."""
    pieces, n = np.concatenate(read), len(aligner.index)
    seen, uses = np.unique(np.repeat(np.arange(len(read)), [len(r) for r in read]) * n + pieces, return_counts=True)
    place, pieces = np.divmod(seen, max(n, 1))
    count = aligner.sizes[pieces, 2]
    first = (np.cumsum(aligner.sizes[:, 2]) - aligner.sizes[:, 2])[pieces]
    links = aligner.links[np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)]
    # Token ids below 2^22, places below 2^16.
    code = (links[:, 0] << 22 | links[:, 1]) << 16 | np.repeat(place, count)
    by = np.argsort(code, kind="stable")
    code, uses = code[by], np.repeat(uses, count)[by]
    if not len(code):
        return
    heads = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
    code, beyond = code[heads], np.add.reduceat(uses, heads) - 1
    for plane in range(int(beyond.max()).bit_length() + 1):
        held = code if plane == 0 else code[beyond >> plane - 1 & 1 == 1]
        pairs, at = np.unique(held >> 16, return_index=True)
        data, ends = (held & 0xFFFF).astype("<u2").tobytes(), [*(2 * at).tolist(), 2 * len(held)]
        yield {"a": pairs >> 22, "b": pairs & 0x3FFFFF, "plane": np.full(len(pairs), plane),
               "docs": [_bitmap(data[i:j]) for i, j in pairwise(ends)]}


def _grouped(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts of a batch, in parts of about ``GROUP_CHARS`` characters."""
    texts, at, n = batch.column("text").to_pylist(), 0, 0
    for k, text in enumerate(texts, 1):
        n += len(text or "")
        if n > GROUP_CHARS or k == len(texts):
            yield batch.column("id")[at:k], texts[at:k]
            at, n = k, 0


def _align(rank_file: str, sentencepiece_file: str):
    """Rows of two kinds: one for each document, and the postings of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, held, n, id_type = Aligner(rank_file, sentencepiece_file), [], 0, None
        block = TaskContext.get().partitionId() << 32

        def postings() -> Iterator[pa.RecordBatch]:
            for columns in _postings(aligner, held):
                rows = len(columns["a"])
                yield _batch(rows, id_type, block=np.full(rows, block), **columns)

        for batch in batches:
            id_type = batch.schema.field("id").type
            for ids, texts in _grouped(batch):
                if n > BLOCK_PIECES or len(held) + len(texts) > BLOCK_DOCS:
                    yield from postings()
                    held, n, block = [], 0, block + 1
                    if len(aligner.index) > KNOWN_PIECES:
                        aligner.forget()
                found = aligner.read(texts)
                sums = np.array([aligner.sizes[f].sum(0) for f in found])
                digests = [hashlib.sha256("".join(map(aligner.groups.__getitem__, f.tolist()))[:-1].encode()).hexdigest()
                           if len(f) else "" for f in found]
                yield _batch(
                    len(ids), id_type, block=np.full(len(ids), block), place=len(held) + np.arange(len(ids)), id=ids,
                    n_a=sums[:, 0], n_b=sums[:, 1], n_groups=sums[:, 2], n_links=sums[:, 2], groups=digests,
                )
                held += found
                n += sum(map(len, found))
        if held:
            yield from postings()

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document of each block, the scores of its postings; blocks arrive in order."""
    current, sums = None, np.zeros((BLOCK_DOCS, 2), np.int64)

    def flush() -> pa.RecordBatch:
        at = np.flatnonzero(sums[:, 1])
        out = pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(at), current or 0)), pa.array(at.astype(np.int32)), pa.array(sums[at, 0]), pa.array(sums[at, 1])],
            ["at_block", "at_place", "n_best", "count_sum"],
        )
        sums[:] = 0
        return out

    for batch in batches:
        blocks = batch.column("block").to_numpy()
        plane, links, best = (batch.column(c).to_numpy() for c in ("plane", "links", "best"))
        uses = 1 << np.maximum(plane.astype(np.int64) - 1, 0)
        edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for i, j in pairwise(edges if len(blocks) else []):
            if current is not None and blocks[i] != current:
                yield flush()
            current = blocks[i]
            places = [_places(b) for b in batch.column("docs")[i:j].to_pylist()]
            row = i + np.repeat(np.arange(j - i), [len(p) // 2 for p in places])
            place = np.frombuffer(b"".join(places), "<u2")
            np.add.at(sums[:, 0], place, (uses * best)[row])
            np.add.at(sums[:, 1], place, (uses * links)[row])
    yield flush()


def _set_bits(bitmap: str) -> Column:
    return F.when(F.octet_length(bitmap) < BITMAP, F.octet_length(bitmap) / 2).otherwise(F.bitmap_count(bitmap)).cast("long")


def align_tokens(
    docs: DataFrame, rank_file: str, sentencepiece_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Per document and per pair of ids, how the tokens of two tokenizers meet.

    The first table has a row for each of ``docs``: ``id_col``, ``n_a`` and
    ``n_b`` (tokens), ``n_groups`` (parts between common ends), ``n_links``
    (tokens that end together), ``n_best`` (links to the id that is linked
    most often to their ``b`` in the corpus, ties included), ``count_sum``
    (corpus-wide links of their pairs, summed over links) and ``groups_sha256``
    of the groups written as ``a1,a2|b1;a3|b2,b3``.  The second has ``a, b,
    documents, links, best`` for each pair of ids.

    ``rank_file`` is a byte-level vocabulary as ranks for ``tiktoken``,
    ``sentencepiece_file`` a model for ``sentencepiece``; every worker reads
    both.  A text is tokenized with a space in front and without special
    tokens.  Null and empty texts, and those that the tokens of either side do
    not give back byte by byte, have no tokens: zeros and an empty string.
    Repeated rows and null ids each give a row; only the id and text columns
    are read, whatever else there is.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.mapInArrow(_align(rank_file, sentencepiece_file), SPARK_FIELDS.format(id_type)).checkpoint()
    postings = rows.where(F.col("plane").isNotNull()).select("block", "a", "b", "plane", "docs")
    bits = _set_bits("docs")
    counted = postings.groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, bits).otherwise(0)).alias("documents"),
        F.sum(bits * F.expr("shiftleft(1L, greatest(plane - 1, 0))")).alias("links"),
    )
    most = counted.groupBy("b").agg(F.max("links").alias("most"))
    pairs = counted.join(most, "b").select("a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("best")).checkpoint()
    scored = postings.join(pairs.select("a", "b", "links", F.col("best").cast("long").alias("best")), ["a", "b"]).select(
        "block", "plane", "docs", "links", "best").repartition("block").sortWithinPartitions("block")
    sums = scored.mapInArrow(_add_up, "at_block long, at_place int, n_best long, count_sum long")
    same = (F.col("block") == F.col("at_block")) & (F.col("place") == F.col("at_place"))
    aligned = rows.where(F.col("place").isNotNull()).join(sums, same, "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        F.col("groups").alias("groups_sha256"),
    )
    return aligned, pairs
