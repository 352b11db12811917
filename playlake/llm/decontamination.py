"""Find benchmark passages in documents by a prefix-filtered set join.

Benchmark texts are cut into windows of ``window`` words in a row (a shorter
text is one window).  A document can only hold a window if it holds each of
its words, so one necessary word is enough to join on: the rarest in the
documents.  A joined position fixes where the window would lie; it must fit
into the document, and its words are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.columns import bind, text_key

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    # Plain ASCII text takes the fast path; lower() would also change other letters.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), BETWEEN_WORDS), lambda w: w != "")


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """``window_words, items``: each distinct window and the sorted ids of the
    texts that hold it.  Texts without words give none; null ids are left out
    of ``items``."""

    def cut(w: Column) -> Column:
        last = F.greatest(F.size(w) - window, F.lit(0))
        return F.when(F.size(w) > 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(w, i + 1, F.lit(window))))

    return (
        items.select(F.col(id_col).alias("item"), F.explode(bind(plain_words(F.col(text_col)), cut)).alias("window_words"))
        .groupBy("window_words")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )


def _parts(table: DataFrame, key: str, most_rows: int) -> Iterator[DataFrame]:
    """``table`` in parts of about ``most_rows`` rows by its unique ``key``,
    each small enough to broadcast whatever the size of the whole."""
    n = max(1, -(-table.count() // most_rows))
    for part in range(n):
        yield table.where(F.pmod(F.xxhash64(key), F.lit(n)) == part)


def _and_end(words: str) -> Column:
    return F.concat(F.col(words), F.array(F.lit("")))


def rarest_words(windows: DataFrame, positions: DataFrame, most_rows: int) -> DataFrame:
    """``windows`` with ``token``, the word of the window that the documents
    hold least often (ties: the first by code points), and its ``offset``."""
    vocabulary = windows.select(F.explode("window_words").alias("token")).distinct().checkpoint()
    counted = None
    for part in _parts(vocabulary, "token", most_rows):
        found = positions.join(F.broadcast(part), F.col("word") == F.col("token")).groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
        counted = found if counted is None else counted.unionByName(found)
    uses = vocabulary.join(counted, "token", "left").select("token", F.coalesce("uses", F.lit(0)).alias("uses"))
    placed = windows.select("window_words", "items", F.posexplode("window_words").alias("offset", "token"))
    rarest = F.min(F.struct("uses", "token", "offset")).alias("rarest")
    return placed.join(uses, "token").groupBy("window_words").agg(F.first("items").alias("items"), rarest).select(
        "window_words", "items", F.col("rarest.token").alias("token"), F.col("rarest.offset").alias("offset")
    )


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    most_rows: int = 100_000,
) -> DataFrame:
    """Per row of ``docs``: ``id_col, key, n_words, n_hit, items``.

    ``n_hit`` counts the document's words inside any occurrence of a window
    and ``items`` lists the ids of the texts with an occurring window, in
    order.  Null and wordless documents have no hits; repeated rows each give
    a row.  ``key`` is the content key of the text, which with the id tells
    rows apart.  Windows are broadcast in parts of ``most_rows``, so a large
    benchmark costs more passes over the documents, not more memory.
    """
    listed = docs.select(
        F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"), plain_words(F.col(text_col)).alias("words")
    )
    windows = item_windows(items, item_id_col, item_text_col, window).checkpoint()
    probes = rarest_words(windows, listed.select(F.explode(_and_end("words")).alias("word")), most_rows).checkpoint()

    # The empty word after the last of a text meets a probe of its own, which
    # brings every document through the same scan once.
    end = docs.sparkSession.createDataFrame([("", 0)], "token string, offset int")
    found = None
    begin = F.col("position") - F.col("offset")
    length = F.size("window_words")
    for part in _parts(probes, "window_words", most_rows):
        part = part if found is not None else part.unionByName(end, allowMissingColumns=True)
        met = (
            listed.select("id", "key", "words", F.posexplode(_and_end("words")).alias("position", "word"))
            .join(F.broadcast(part), F.col("word") == F.col("token"))
            .where((F.col("token") == "") | (begin >= 0) & (begin + length <= F.size("words"))
                   & (F.slice("words", F.greatest(begin, F.lit(0)) + 1, length) == F.col("window_words")))
            .select("id", "key", F.size("words").alias("n_words"), (F.col("token") == "").alias("ends"), "items",
                    F.when(F.col("token") != "", F.struct(begin.alias("start"), (begin + length).alias("end"))).alias("at"))
        )
        found = met if found is None else found.unionByName(met)

    covered = F.aggregate(
        F.array_sort("at"), F.struct(F.lit(0).alias("to"), F.lit(0).alias("n")),
        lambda s, w: F.struct(
            F.greatest(s["to"], w["end"]).alias("to"),
            (s["n"] + F.greatest(w["end"] - F.greatest(s["to"], w["start"]), F.lit(0))).alias("n"),
        ),
        lambda s: s["n"],
    )
    per_text = found.groupBy("id", "key").agg(
        F.max("n_words").alias("n_words"), F.count_if("ends").alias("rows"),
        F.collect_set("at").alias("at"), F.collect_set("items").alias("items"),
    )
    return per_text.select(
        F.col("id").alias(id_col), "key", F.col("n_words").cast("long").alias("n_words"), covered.cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row"),
    ).drop("row")
