"""Find credentials in text: known shapes plus high-entropy strings.

Three known shapes (assignments to names like ``password``, access key ids
and long lower-case hex strings) are matched as they stand.  Beyond them,
every long run of key characters is a candidate.  A window slides over the
candidate and keeps the Shannon entropy of its characters from the counts of
the one that enters and the one that leaves; a candidate whose best window
passes the limit of its character class is reported, unless the allow-list
knows its shape.  Where a known shape covers part of it, the rest is reported.
Everything is built-in SQL functions over one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.columns import bind, matches, replace_spans

ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"

# Kinds in reporting order: pattern, and the test a match must pass.
KNOWN = {
    "assign": (ASSIGNMENT, lambda hit: F.length(F.regexp_extract(hit, ASSIGNMENT, 1)) >= 6),
    "access": (ACCESS_KEY, lambda hit: F.length(hit) >= 20),
    # Runs of hex digits shorter than 24 cannot pass, so the scan asks for 24.
    "hex": (r"[0-9a-f]{24,}+", lambda hit: F.lit(True)),
}

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}+"
# Character classes from narrow to wide, and the bits per character that a
# window of 20 must reach: random hex averages 3.3, random lower-case letters
# 3.7, random base-64 4.1; digits are ids and never count.
CLASS_LIMITS = [
    ("^[0-9_/=+-]+$", 9.0),
    ("^[0-9a-f-]+$|^[0-9A-F-]+$", 3.0),
    ("^[A-Za-z]+$", 3.4),
    ("^[A-Z0-9=]+$", 3.6),
    ("^[a-z0-9_/=+-]+$", 3.8),
    (".", 3.9),
]
# Shapes that look random but are public: UUIDs, alphabets, and names or paths
# made of words and short numbers.  Words keep digits apart, never have a single
# small letter between capitals, nor six consonants in a row.
ALLOWED = [
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"(?i)abcdefghij|0123456789",
    r"^(?!.*(?:[A-Za-z][0-9]|[0-9][A-Za-z]|[0-9]{9}|[A-Z][a-z][A-Z]|(?i:[bcdfghjklmnpqrstvwxz]{6})))",
]
# What a known shape leaves over of a random candidate counts from this length.
LEAST_REST = 8


def peak_entropy(value: Column, width: int = WINDOW) -> Column:
    """The highest entropy, in bits per character, of any ``width`` characters
    of ``value`` in a row; -1 when it is shorter than that.

    With counts c over a window of w characters the entropy is
    ``log2 w - sum(c log2 c) / w``; one step changes two counts.
    """

    def weight(count: Column) -> Column:
        return F.when(count > 0, count * F.log2(count.cast("double"))).otherwise(0.0)

    def count(window: Column, char: Column) -> Column:
        return F.size(window) - F.size(F.array_remove(window, char))

    def slide(chars: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            before = F.slice(chars, F.greatest(i - width, F.lit(0)) + 1, F.least(i, F.lit(width)))
            moved = F.struct(before.alias("before"), chars[i].alias("enters"))

            def update(m: Column) -> Column:
                now = count(m["before"], m["enters"])
                entered = state["sum"] + weight(now + 1) - weight(now)
                leaves = m["before"][0]
                held = count(m["before"], leaves) + F.when(leaves == m["enters"], 1).otherwise(0)
                total = F.when(i < width, entered).otherwise(entered - weight(held) + weight(held - 1))
                return bind(total, lambda s: F.struct(
                    s.alias("sum"),
                    F.when(i < width - 1, state["peak"])
                    .otherwise(F.greatest(state["peak"], F.log2(F.lit(float(width))) - s / width)).alias("peak"),
                ))

            return bind(moved, update)

        start = F.struct(F.lit(0.0).alias("sum"), F.lit(-1.0).alias("peak"))
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, step, lambda s: s["peak"])

    return F.when(F.length(value) >= width, bind(F.split(value, ""), slide)).otherwise(-1.0)


def _entropy_secrets(text: Column, known: Column, allowed: list[str]) -> Column:
    def limit(hit: Column) -> Column:
        chosen = F.when(hit.rlike(CLASS_LIMITS[0][0]), CLASS_LIMITS[0][1])
        for pattern, bits in CLASS_LIMITS[1:]:
            chosen = chosen.when(hit.rlike(pattern), bits)
        return chosen

    def suspicious(m: Column) -> Column:
        public = F.lit(False)
        for pattern in allowed:
            public = public | m["hit"].rlike(pattern)
        return ~public & (peak_entropy(m["hit"]) >= limit(m["hit"]))

    def uncovered(m: Column) -> Column:
        """The parts of a candidate outside the known shapes."""
        over = F.filter(known, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))

        def part(start: Column, end: Column) -> Column:
            rest = m["hit"].substr(start - m["start"] + 1, end - start)
            kept = (end - start >= LEAST_REST) & rest.rlike("[0-9]") & rest.rlike("[A-Za-z]")
            return F.when(kept, F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(none)

        begin = F.struct(m["start"].alias("at"), none.alias("parts"))
        return F.when(F.size(over) == 0, F.array(F.struct(m["start"].alias("start"), m["end"].alias("end")))).otherwise(
            F.aggregate(
                over, begin,
                lambda s, k: F.struct(F.greatest(s["at"], k["end"]).alias("at"), F.concat(s["parts"], part(s["at"], k["start"])).alias("parts")),
                lambda s: F.concat(s["parts"], part(s["at"], m["end"])),
            ))

    none = F.expr("cast(array() as array<struct<start:int,end:int>>)")
    return F.flatten(F.transform(F.filter(matches(text, CANDIDATE), suspicious), uncovered))


def _tagged(found: Column, order: int, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")
    ))


def _known(text: Column, rank: int, kind: str) -> Column:
    pattern, keep = KNOWN[kind]
    return _tagged(F.filter(matches(text, pattern), lambda m: keep(m["hit"])), rank, kind)


def secret_spans(text: Column, allowed: list[str] | None = None) -> Column:
    """Every secret in ``text`` as ``array<struct<start, rank, end, kind>>``,
    by start and then kind.  Null text has none.

    Kinds: ``assign``, ``access`` and ``hex`` are the known shapes;
    ``entropy`` spans are the parts of random strings outside those.  ``allowed`` replaces the
    list of patterns whose matches are public strings.
    """
    whole = F.coalesce(text, F.lit(""))
    known = [_known(whole, rank, kind) for rank, kind in enumerate(KNOWN)]
    return bind(F.array_sort(F.concat(*known)), lambda base: F.array_sort(
        F.concat(base, _tagged(_entropy_secrets(whole, base, ALLOWED if allowed is None else allowed), len(KNOWN), "entropy"))
    ))


def find_secrets(docs: DataFrame, text_col: str = "text", result_col: str = "secrets") -> DataFrame:
    """``docs`` with the secrets of each text in ``result_col``.

    Every row stays, repeated ones too; a column already called
    ``result_col`` is replaced.
    """
    return docs.withColumn(result_col, secret_spans(F.col(text_col)))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span replaced by ``mark``; spans that overlap
    become one."""
    return replace_spans(text, spans, lambda s: F.lit(mark))
