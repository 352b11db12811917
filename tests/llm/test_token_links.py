"""Links between two tokenizers, against whole texts tokenized one by one."""

import hashlib
import os
from collections import Counter

import pytest

from playlake.llm import token_alignment

TEXTS = [
    "the cat sat on the mat", "  two  spaces \n\n x", "a\r\nb\r c\td;\r", " ", "\n", "", None, "▁x a",
    "don't 　x\xa0 y <|endoftext|> </s> \x00 \x1c z", "é\U0001f600 ñ\n \n", "x" * 3000, "a b " * 3000, "\r\rfoo \r", "the cat sat on the mat",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    return f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model"


def byte_letters():
    """The letter that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


def ends(tokens, parts):
    """Token and number of tokens so far, by the byte where each ends."""
    found, at = {}, 0
    for k, (token, part) in enumerate(zip(tokens, parts), 1):
        at += len(part)
        found[at] = (token, k)
    return found


def read(text, files):
    """Token ids of both sides and the common ends of a text, or None."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    if not text:
        return None
    whole, known = Tokenizer.from_file(files[0].replace(".tiktoken", ".json")), SentencePieceProcessor(model_file=files[1])
    whole.encode_special_tokens = True
    letters = byte_letters()
    a, b = whole.encode(" " + text, add_special_tokens=False).ids, known.encode(text)
    a_parts = [bytes(letters[c] for c in whole.id_to_token(i)) for i in a]
    b_parts = [bytes([int(known.id_to_piece(i)[3:5], 16)]) if known.is_byte(i) else known.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
        return None
    return a, b, ends(a, a_parts), ends(b, b_parts)


def test_equals_whole_texts(spark, files):
    docs = spark.createDataFrame([(i, t, 7, "g") for i, t in enumerate(TEXTS)] + [(None, "the cat", 7, "g")],
                                 "doc_id long, text string, place int, groups string")
    found = [read(r.text, files) for r in docs.collect()]
    links = [[(f[2][e][0], f[3][e][0]) for e in sorted(f[2].keys() & f[3].keys())] if f else [] for f in found]
    uses = Counter(pair for pairs in links for pair in pairs)
    most = {b: max(n for (_, other), n in uses.items() if other == b) for _, b in uses}

    aligned, pairs = token_alignment.align_tokens(docs, *files)
    assert {(r.a, r.b): (r.links, r.documents, r.best) for r in pairs.collect()} == {
        p: (n, sum(p in own for own in links), n == most[p[1]]) for p, n in uses.items()
    }
    rows = {r.doc_id: r for r in aligned.collect()}
    assert len(rows) == len(found)
    for i, f, own in zip([*range(len(TEXTS)), None], found, links):
        want, digest = (0, 0, 0, 0, 0, 0), ""
        if f:
            a, b, a_ends, b_ends = f
            groups, i_from, j_from = [], 0, 0
            for e in sorted(a_ends.keys() & b_ends.keys()):
                i_to, j_to = a_ends[e][1], b_ends[e][1]
                groups.append(",".join(map(str, a[i_from:i_to])) + "|" + ",".join(map(str, b[j_from:j_to])))
                i_from, j_from = i_to, j_to
            digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
            want = (len(a), len(b), len(groups), len(own), sum(uses[p] == most[p[1]] for p in own), sum(uses[p] for p in own))
        assert tuple(rows[i])[1:] == (*want, digest), TEXTS[i or 0]
    assert token_alignment.align_tokens(docs.limit(0), *files)[0].count() == 0


def test_long_and_short_bitmaps_hold_the_same_places():
    for n in (0, 1, 4095, 4096, 40_000):
        places = token_alignment.np.arange(n, dtype="<u2").tobytes()
        assert token_alignment._places(token_alignment._bitmap(places)) == places
        assert len(token_alignment._bitmap(places)) <= token_alignment.BITMAP
