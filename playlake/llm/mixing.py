"""Mix sources to target weights by Sainte-Lague apportionment.

The mix is dealt in blocks of equally many words.  Each source's word target
is turned into whole blocks by highest quotients (target / 1, / 3, / 5, ...),
then each source's blocks are apportioned the same way to its shards, which
are seeded slices of its documents.  Inside a shard the documents are laid
out in a seeded order and the first blocks are taken, going round a second
time where a source gives more than it holds.  Shards are small however large
their source is, so a source with a third of all documents is spread over
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.columns import numbered, text_key, words


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    max_repeat: float = 2.0,
) -> DataFrame:
    """``sizes`` (``source, source_size``) with the words each source gives.

    Sources in code-point order, null last, take ``weights`` in turn and
    share ``share`` times all words in proportion to them.  No source gives
    more than ``max_repeat`` times its size; what it cannot give goes to the
    others by weight.  Sources that reach their ceiling are the ones with the
    least room per weight, so one running sum in that order finds them all:
    the level (words per weight) of the rest is the highest that any prefix
    of full sources leaves.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    weighed = weighed.withColumn("ceiling", F.col("source_size") * F.lit(float(max_repeat)))
    everything = Window.partitionBy()
    by_room = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(F.col("ceiling"), F.col("level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def apportion(parties: DataFrame, votes: str, seats: str, within: Sequence[str], tie: Sequence[str]) -> DataFrame:
    """Add ``quota``: the seats each party gets by Sainte-Lague.

    ``seats`` names the column with the number of seats of a party's group
    (``within``; empty for one group); ties go by the columns ``tie``.  A
    quota differs from the exact share by less than half the number of
    parties times that share, plus one, so only the quotients around the
    exact share are ranked; those before it are certain.
    """
    group = Window.partitionBy(*within)
    portion = F.coalesce(F.col(votes) / F.nullif(F.sum(votes).over(group), F.lit(0.0)), F.lit(0.0))
    around = (
        parties.withColumn("_portion", portion)
        .withColumn("_whole", F.floor(F.col("_portion") * F.col(seats)))
        .withColumn("_slack", F.ceil(F.count(F.lit(1)).over(group) * F.col("_portion") / 2) + 2)
        .withColumn("_sure", F.greatest(F.col("_whole") - F.col("_slack"), F.lit(0)))
        .withColumn("_given", F.sum("_sure").over(group))
        .withColumn("_seat", F.explode(F.sequence(F.col("_sure"), F.col("_whole") + F.col("_slack"))))
        .withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") + 1))
    )
    place = F.row_number().over(group.orderBy(F.desc("_quotient"), *tie, "_seat"))
    won = ((F.col("_place") <= F.col(seats) - F.col("_given")) & (F.col(votes) > 0)).cast("long")
    return (
        around.withColumn("_place", place)
        .groupBy(*parties.columns)
        .agg((F.first("_sure") + F.sum(won)).alias("quota"))
    )


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    max_repeat: int = 2,
    block_words: int = 32,
    shard_docs: int = 2_000,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``.

    ``size`` counts the words of the text (null and blank text: 0), ``taken``
    the words of it that the mix takes, repeats counted, at most
    ``max_repeat`` times the size.  Every row stays, repeated ones too; docs
    columns with one of these names are replaced.  Reruns give the same mix:
    the order inside a shard hangs on ``seed``, id and text alone.  A source
    whose words are all taken ``max_repeat`` times may end up to one block
    short of its target.
    """
    buckets = 1 << 20
    docs, names = numbered(docs)
    id_col, text_col, source_col = names[id_col], names[text_col], names[source_col]
    spread = F.xxhash64(F.col(id_col), text_key(F.col(text_col)), F.lit(seed))
    sized = docs.withColumns({
        "size": F.size(words(F.col(text_col))).cast("long"),
        "_source": F.col(source_col),
        "_order": spread,
        "_bucket": F.pmod(F.xxhash64(spread), F.lit(buckets)),
    })
    held = sized.groupBy("_source", "_bucket").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")).checkpoint()
    sources = held.groupBy(F.col("_source").alias("source")).agg(
        F.sum("words").alias("source_size"), F.sum("n").alias("n")
    )
    targets = source_targets(sources.select("source", "source_size"), weights, share, float(max_repeat))
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    quotas = apportion(targets.withColumn("blocks", blocks), "target", "blocks", [], [F.col("source").asc_nulls_last()])
    plan = sources.select(F.col("source").alias("_s"), F.least(F.ceil(F.col("n") / shard_docs), F.lit(buckets)).alias("shards"))
    plan = quotas.join(plan, F.col("source").eqNullSafe(F.col("_s"))).select(
        "source", "source_size", "target", F.col("quota").alias("source_blocks"), "shards"
    )
    shard = F.floor(F.col("_bucket") * F.col("shards") / buckets)
    cells = (
        held.join(plan, F.col("_source").eqNullSafe(F.col("source")))
        .groupBy("source", "source_size", "target", "source_blocks", "shards", shard.alias("shard"))
        .agg(F.sum("words").cast("double").alias("shard_size"))
    )
    cells = apportion(cells, "shard_size", "source_blocks", ["source"], ["shard"]).select(
        F.col("source").alias("_cell_source"), F.col("shard").alias("_cell_shard"), F.col("shards").alias("_shards"),
        F.col("source_size").alias("_source_size"), F.col("target").alias("_target"),
        F.col("shard_size").cast("long").alias("_shard_size"), (F.col("quota") * block_words).alias("_quota"),
    ).checkpoint()
    shards_of = cells.groupBy(F.col("_cell_source").alias("_of")).agg(F.first("_shards").alias("_n_shards"))
    if cells.count() <= 100_000:
        cells, shards_of = F.broadcast(cells), F.broadcast(shards_of)
    placed = (
        sized.join(shards_of, F.col("_source").eqNullSafe(F.col("_of")))
        .withColumn("_shard", F.floor(F.col("_bucket") * F.col("_n_shards") / buckets))
        .join(cells, F.col("_source").eqNullSafe(F.col("_cell_source")) & (F.col("_shard") == F.col("_cell_shard")))
    )
    laid = Window.partitionBy("_source", "_shard").orderBy("_order", id_col, "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    begins = F.sum("size").over(laid) - F.col("size")
    rounds = F.floor(F.col("_quota") / F.greatest(F.col("_shard_size"), F.lit(1)))
    rest = F.col("_quota") - rounds * F.col("_shard_size")
    part = F.least(F.greatest(rest - F.col("_begins"), F.lit(0)), F.col("size"))
    taken = F.when(rounds >= max_repeat, F.col("size") * max_repeat).otherwise(rounds * F.col("size") + part)
    kept = [F.col(new).alias(c) for c, new in names.items() if c not in ("size", "source_size", "target", "taken")]
    return placed.withColumn("_begins", begins).select(
        *kept, "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        taken.cast("long").alias("taken"),
    )


def dealt_texts(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per copy that the mix takes; ``copy`` counts from 1 and
    ``taken`` becomes the words of that copy.

    Whole copies keep their text; a copy taken in part ends after its share
    of words, joined by single spaces.  A column already called ``copy`` is
    replaced.
    """
    copies = mixed.where(F.col("taken") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    )
    left = (F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    cut = F.array_join(F.slice(words(F.col(text_col)), F.lit(1), F.greatest(left, F.lit(1))), " ")
    return copies.withColumns({
        text_col: F.when(left >= F.col("size"), F.col(text_col)).otherwise(cut),
        "taken": F.least(left, F.col("size")).cast("long"),
    })
