"""Listeners whose top tracks are most alike, by an exact set-similarity join.

Listeners who share a hit are too many to pair up in rows.  Every task counts
the tracks that its own listeners share with all others, and keeps only the
best matches of each.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators.matching import Best, dealt
from playlake.plans.learning import numbered
from playlake.session import ensure_checkpoint_dir
from playlake.sources.tables import read_table

# Code from this module runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Shared tracks counted at a time.
SHARED = 1 << 22


class _Listeners:
    """Listeners of one task with the best matches found for each so far."""

    def __init__(self, sets: list[pa.RecordBatch], matches: int):
        self.ids, self.sizes, row, track = (np.concatenate(c) for c in zip(*map(_columns, _in_a_row(sets))))
        order = np.argsort(track, kind="stable")
        self.row, self.track = row[order], track[order]
        self.best = Best(len(self.ids), matches)

    def meet(self, others: pa.RecordBatch) -> None:
        ids, sizes, other, track = _columns((0, others))
        start = np.searchsorted(self.track, track)
        uses = np.searchsorted(self.track, track, "right") - start
        # Cut between listeners, where another ``SHARED`` tracks are full.
        part = np.cumsum(np.bincount(other, uses, len(ids))).astype(np.int64) // SHARED
        cuts = np.searchsorted(part[other], np.unique(part))
        for a, b in zip(cuts, [*cuts[1:], len(other)]):
            n = uses[a:b]
            at = np.arange(n.sum()) + np.repeat(start[a:b] - np.cumsum(n) + n, n)
            pairs, shared = np.unique(self.row[at] * len(ids) + np.repeat(other[a:b], n), return_counts=True)
            row, match = np.divmod(pairs, len(ids))
            alike = shared / (self.sizes[row] + sizes[match] - shared)
            good = (alike >= self.best.least(row)) & (self.ids[row] != ids[match])
            # The number of shared tracks travels with the match.
            self.best.add(row[good], (ids[match] << 31 | shared)[good], alike[good])


def _in_a_row(sets: list[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    first = 0
    for batch in sets:
        yield first, batch
        first += batch.num_rows


def _columns(numbered_sets: tuple[int, pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """Listeners and their set sizes, then row and track of each entry."""
    first, sets = numbered_sets
    tracks = sets.column("tracks")
    row = np.repeat(np.arange(first, first + sets.num_rows), tracks.value_lengths().to_numpy())
    return (*(sets.column(c).to_numpy().astype(np.int64) for c in ("id", "size")), row, tracks.flatten().to_numpy().copy())


def taste_matches(tracks: DataFrame, matches: int = 10) -> DataFrame:
    """For every listener the ``matches`` others with the most similar top
    tracks, of those who share any; ties go to the smaller id.

    Similarity is the tracks in both sets over those in either.  Rows without
    listener or track do not count, repeated ones count once.
    """
    ensure_checkpoint_dir(tracks.sparkSession)
    known = tracks.where("listener_id is not null and track_id is not null").select("listener_id", "track_id").distinct().checkpoint()
    listeners = numbered(known.select("listener_id"), "id").checkpoint()
    several = known.groupBy("track_id").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    # A track of one listener counts for the size of the set only.
    sets = known.join(numbered(several.select("track_id"), "track"), "track_id", "left").groupBy("listener_id").agg(
        F.count(F.lit(1)).alias("size"), F.collect_list("track").alias("tracks")
    ).join(listeners, "listener_id").select("id", "size", "tracks").checkpoint()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, group = [], None
        for batch in batches:
            asks = batch.column("place").null_count
            if asks:
                waiting.append(batch.slice(0, asks))
            if asks < batch.num_rows and waiting:
                group = group or _Listeners(waiting, matches)
                group.meet(batch.slice(asks))
        if group is not None:
            row, rank, item, alike = group.best.found()
            columns = [group.ids[row].astype(np.int32), rank.astype(np.int32), (item >> 31).astype(np.int32), item & (1 << 31) - 1, alike]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "rank", "b", "shared_tracks", "similarity"])

    found = dealt(sets, sets).mapInArrow(search, "a int, rank int, b int, shared_tracks long, similarity double")
    a, b = (listeners.select(F.col("id").alias(end), F.col("listener_id").alias(name)) for end, name in (("a", "listener_id"), ("b", "match_id")))
    return found.join(a, "a").join(b, "b").select("listener_id", "rank", "match_id", "shared_tracks", "similarity")


def listener_taste_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten listeners whose top tracks are most like each listener's own."""
    return taste_matches(read_table(spark, root, "top_tracks"))


LISTENER_TASTE_MATCHES_SQL = """
with s as (select distinct listener_id, track_id from top_tracks where listener_id is not null and track_id is not null),
n as (select listener_id, count(*) as n from s group by 1),
p as (
  select a.listener_id, b.listener_id as match_id, count(*) as shared_tracks
  from s a join s b on a.track_id = b.track_id and a.listener_id <> b.listener_id group by 1, 2
), r as (
  select p.*, shared_tracks / (x.n + y.n - shared_tracks)::double as similarity
  from p join n x on x.listener_id = p.listener_id join n y on y.listener_id = p.match_id
)
select listener_id, cast(row_number() over (partition by listener_id order by similarity desc, match_id) as integer) as rank,
       match_id, shared_tracks, similarity
from r qualify rank <= 10
"""
