"""Plain-Python versions of what the text operators return."""

import hashlib
import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRETS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def digits(value):
    return [int(c) for c in value if c in "0123456789"]


def luhn(value):
    doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits(value)))]
    return sum(doubled) % 10 == 0


def personal_spans(text):
    passes = {
        "email": lambda v: True,
        "ip": lambda v: all(int(p) <= 255 for p in v.split(".")),
        "card": lambda v: 16 <= len(digits(v)) <= 19 and luhn(v),
        "phone": lambda v: 8 <= len(digits(v)) <= 15,
    }
    return [(k, m.start(), m.end()) for k, p in PERSONAL.items() for m in re.finditer(p, text or "") if passes[k](m[0])]


def secret_spans(text):
    passes = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    order = list(SECRETS)
    found = [(k, m.start(), m.end()) for k, p in SECRETS.items() for m in re.finditer(p, text or "") if passes[k](m)]
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def listed(spans):
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def sha256(value):
    return hashlib.sha256(value.encode()).hexdigest()


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def fingerprint(text, shingle=3):
    words = WORD.findall(ascii_lower(text))
    grams = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """``prints``: (doc_id, fingerprint) pairs; smallest id reachable per id."""
    label = list(range(len(prints)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i][1] ^ prints[j][1]).bit_count() <= 3:
                a, b = root(i), root(j)
                label[max(a, b)] = min(a, b)
    least = {}
    for i, (doc, _) in enumerate(prints):
        least[root(i)] = min(doc, least.get(root(i), doc))
    return [(doc, least[root(i)]) for i, (doc, _) in enumerate(prints)]


def passages(docs, items, window=10):
    """Per document: words, words inside a window of an item, items found."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        w = pattern.findall(ascii_lower(text))
        for i in range(max(1, len(w) - window + 1)) if w else []:
            windows.setdefault(tuple(w[i:i + window]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        w = pattern.findall(ascii_lower(text))
        hit, found = set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        out.append((doc, len(w), len(hit), len(found), sha256(",".join(sorted(map(str, found))))))
    return out


def statistics(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    twice = Counter(runs)
    inside = {j for i, r in enumerate(runs) if twice[r] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def targets(sizes, weights=(5, 2, 1)):
    """``sizes``: source -> words; the words each source should give."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, total, out = set(order), 1.5 * sum(sizes.values()), {}
    while left:
        level = (total - sum(out.values())) / sum(weight[s] for s in left)
        full = {s for s in left if level * weight[s] > 2 * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in left}
        out |= {s: 2.0 * sizes[s] for s in full}
        left -= full
    return out
