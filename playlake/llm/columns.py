"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as the word rules of this package know it.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The white-space separated words of ``text``; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as
    ``array<struct<start, end, hit>>``; code points, end exclusive.

    The gaps between matches give the offsets: a match starts where the gaps
    and matches before it end.  ``pattern`` must not match the empty string.
    """
    found = F.struct(
        F.split(text, pattern, -1).alias("gaps"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"),
    )
    empty = F.expr("cast(array() as array<struct<start:int,end:int,hit:string>>)")

    def add(seen: Column, pair: Column) -> Column:
        start = F.coalesce(F.try_element_at(seen, F.lit(-1))["end"], F.lit(0)) + F.length(pair["gap"])
        return F.concat(seen, F.array(F.struct(
            start.alias("start"), (start + F.length(pair["hit"])).alias("end"), pair["hit"].alias("hit")
        )))

    def placed(m: Column) -> Column:
        pairs = F.zip_with(m["hits"], F.slice(m["gaps"], F.lit(1), F.size(m["hits"])),
                           lambda hit, gap: F.struct(hit.alias("hit"), gap.alias("gap")))
        return F.aggregate(pairs, empty, add)

    return F.when(F.regexp_like(text, F.lit(pattern)), bind(found, placed)).otherwise(empty)


def numbered(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with columns ``c0, c1, ...`` and the new name of each, so that no
    column of the input clashes with one that an operator adds."""
    names = {c: f"c{i}" for i, c in enumerate(df.columns)}
    return df.toDF(*names.values()), names


def text_key(text: Column) -> Column:
    """A 64-bit content key; null and empty differ."""
    return F.when(text.isNull(), F.lit(0)).otherwise(F.xxhash64(text))


def replace_spans(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """``text`` with each of ``spans`` (by start) replaced by its ``mark``.

    A span that begins inside an earlier one adds no mark of its own.
    """

    def add(state: Column, s: Column) -> Column:
        gap = F.when(s["start"] >= state["at"], F.concat(
            text.substr(state["at"].cast("int") + 1, (s["start"] - state["at"]).cast("int")), mark(s)
        )).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"].cast("long")).alias("at"),
                        F.concat(state["parts"], F.array(gap)).alias("parts"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    replaced = F.aggregate(spans, start, add, lambda s: F.concat(
        F.array_join(s["parts"], ""), text.substr(s["at"].cast("int") + 1, F.length(text))
    ))
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
