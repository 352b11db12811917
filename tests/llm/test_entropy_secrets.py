"""Random strings outside the known shapes.  All keys here are made up."""

import math
import random
import re
import string

from brute_force import secret_spans
from pyspark.sql import functions as F

from playlake.llm import secrets

KINDS = [string.ascii_letters + string.digits, string.ascii_letters, string.ascii_lowercase, "0123456789abcdef", string.digits]


def entropy(window):
    shares = [window.count(c) / len(window) for c in set(window)]
    return -sum(p * math.log2(p) for p in shares)


def entropy_spans(text):
    """Every random candidate, less the characters that known shapes cover."""
    covered = {i for _, a, b in secret_spans(text) for i in range(a, b)}
    found = []
    for m in re.finditer(secrets.CANDIDATE, text or ""):
        limit = next(bits for pattern, bits in secrets.CLASS_LIMITS if re.search(pattern, m[0]))
        peak = max(entropy(m[0][i:i + secrets.WINDOW]) for i in range(len(m[0]) - secrets.WINDOW + 1))
        if peak < limit - 1e-9 or any(re.search(p, m[0]) for p in secrets.ALLOWED):
            continue
        free = "".join("-" if i in covered else "x" for i in range(*m.span()))
        for part in re.finditer("x+", free):
            a, b = m.start() + part.start(), m.start() + part.end()
            whole = len(part[0]) == len(m[0])
            if whole or b - a >= secrets.LEAST_REST and re.search("[0-9]", text[a:b]) and re.search("[A-Za-z]", text[a:b]):
                found.append((a, b))
    return found


def test_entropy_spans_equal_a_plain_scan(spark):
    rng = random.Random(5)
    key = lambda: "".join(rng.choices(rng.choice(KINDS), k=rng.randint(4, 50)))
    glue = [" ", " ", "-", "_", "/", "=", " token=", "password: ", " api_key=", "é ", "\n"]
    texts = ["".join(key() + rng.choice(glue) for _ in range(rng.randint(1, 12))) for _ in range(400)]
    texts += [None, "", "x", "aB3" * 2000]
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: [(s.start, s.end) for s in r.secrets if s.kind == "entropy"] for r in rows}
    assert found == {i: entropy_spans(t) for i, t in enumerate(texts)}
    assert sum(map(len, found.values())) > 200


def test_letters_and_the_rest_of_a_covered_key_are_found(spark):
    cleaned = {
        "key QwZtRbXkLmPvNcJdHsGf end": "key [SECRET] end",
        "id 9f86d081884c7d659a2feaa0c55ad015-3bf4f1b2-b0b822cd end": "id [SECRET][SECRET] end",
        "see internationalCommunicationStandards here": "see internationalCommunicationStandards here",
        "at /docs/2024-05-01/annual-report-of-the-committee": "at /docs/2024-05-01/annual-report-of-the-committee",
        "my_long_prefix_of_the_token=abcdef123456": "my_long_prefix_of_the_[SECRET]",
    }
    docs = secrets.find_secrets(spark.createDataFrame([(t,) for t in cleaned], "text string"))
    got = docs.select("text", secrets.redact(F.col("text"), F.col("secrets"))).collect()
    assert dict(map(tuple, got)) == cleaned
