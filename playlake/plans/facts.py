"""Tables that other reports join against: play facts and the track catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlake.functions.calendar import day_of
from playlake.functions.documents import is_json_object, whole_number
from playlake.lake import Lake
from playlake.operators.features import latest_feature_row
from playlake.plans.listening import PLAY_COLUMNS, distinct_plays
from playlake.schemas import FEATURE_COLUMNS
from playlake.session import new_workspace
from playlake.sources.tables import read_table

FACT_FEATURES = ["energy", "danceability", "valence", "tempo"]


# ---------------------------------------------------------------- play facts

def with_known_popularity(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """``plays`` with the ``popularity`` known when each was played, and
    ``popularity_at``, the time of that snapshot.

    The plays and snapshots of a track and day are sorted into one stream, in
    which the last known value is carried on; the stream begins with what was
    known from earlier days.  So no play meets more than its own row, however
    many snapshots a hit has, and no task holds more than a day of one track.
    """
    complete = F.col("track_id").isNotNull() & F.col("loaded_at").isNotNull() & F.col("popularity").isNotNull()
    snapshots = (
        tracks.where(complete).groupBy("track_id", F.col("loaded_at").alias("popularity_at")).agg(F.max("popularity").alias("popularity"))
        .select("track_id", day_of("popularity_at").alias("day"), F.col("popularity_at").alias("at"),
                F.struct("popularity_at", "popularity").alias("known"))
    )
    played = plays.where(F.col("track_id").isNotNull()).select(
        "track_id", day_of("played_at").alias("day"), F.col("played_at").alias("at"), F.struct(*PLAY_COLUMNS).alias("play")
    )
    days = snapshots.select("track_id", "day", "known").unionByName(played.select("track_id", "day").distinct(), allowMissingColumns=True)
    earlier = Window.partitionBy("track_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.groupBy("track_id", "day").agg(F.max("known").alias("last")).select(
        "track_id", "day", F.last("last", ignorenulls=True).over(earlier).alias("known")
    ).where(F.col("known").isNotNull())
    events = played.unionByName(snapshots, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    # What is carried on has no time and comes first; a snapshot counts for plays of its very moment.
    so_far = Window.partitionBy("track_id", "day").orderBy(F.col("at").asc_nulls_first(), F.col("play").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    known = events.withColumn("known", F.last("known", ignorenulls=True).over(so_far)).where(F.col("play").isNotNull())
    return known.select("play.*", "known.popularity", "known.popularity_at").unionByName(
        plays.where(F.col("track_id").isNull()).select(*PLAY_COLUMNS), allowMissingColumns=True
    )


def build_play_facts(plays: DataFrame, listeners: DataFrame, tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Every distinct play with what was known of its listener and track.

    Popularity is as of the play, so later snapshots never change a fact.
    """
    people = listeners.select(
        "listener_id", F.nullif(F.upper(F.trim("country")), F.lit("")).alias("country"), "product"
    ).dropDuplicates(["listener_id"])
    return (
        with_known_popularity(distinct_plays(plays), tracks)
        .join(latest_feature_row(features).select("track_id", *FACT_FEATURES), "track_id", "left")
        .join(people, "listener_id", "left")
        .select(*PLAY_COLUMNS, "country", "product", "popularity", "popularity_at", *FACT_FEATURES)
    )


def write_play_facts(lake: Lake, facts: DataFrame) -> DataFrame:
    """Replace the stored play facts, partitioned by play date."""
    dated = facts.withColumn("play_date", day_of("played_at")).hint("rebalance", "play_date")
    return lake.replace_atomically(dated, "models", "play_facts", partition_by=["play_date"]).select(*facts.columns)


def play_facts(spark: SparkSession, root: str) -> DataFrame:
    """Every play with its listener's attributes, the track's popularity at
    that moment and its audio features, stored as a table."""
    facts = build_play_facts(*[read_table(spark, root, t) for t in ("plays", "listeners", "top_tracks", "audio_features")])
    return write_play_facts(Lake(spark, new_workspace(spark, "play-facts")), facts)


PLAY_FACTS_SQL = """
with p as (select distinct * from plays),
known as (
  select track_id, loaded_at, max(popularity) as popularity from top_tracks
  where track_id is not null and loaded_at is not null and popularity is not null group by 1, 2
), f as (
  select * from audio_features where track_id is not null
  qualify row_number() over (partition by track_id order by loaded_at desc nulls last, """ + ", ".join(
    f"{c} desc nulls last" for c in FEATURE_COLUMNS
) + """) = 1
), l as (select distinct listener_id, nullif(upper(trim(country)), '') as country, product from listeners)
select p.listener_id, p.track_id, p.played_at, p.ms_played, p.client, p.received_at, l.country, l.product,
       k.popularity, k.loaded_at as popularity_at, f.energy, f.danceability, f.valence, f.tempo
from p asof left join known k on p.track_id = k.track_id and p.played_at >= k.loaded_at
left join f on p.track_id = f.track_id
left join l on p.listener_id = l.listener_id
"""


# ---------------------------------------------------------------- track catalogue

CATALOGUE_DOCUMENT = (
    "items array<struct<id: string, name: string, album: struct<name: string, release_date: string>, "
    "duration_ms: string, explicit: string>>"
)
CATALOGUE_COLUMNS = ["track_name", "album", "release_date", "duration_ms", "explicit"]


def _date(text: Column) -> Column:
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def catalogue_sightings(responses: DataFrame) -> DataFrame:
    """Per track of the successful responses: each attribute's newest non-null
    value with the response and place it comes from, and the last sighting.

    Everything is a maximum, so responses delivered twice change nothing and
    sightings merge in any order.
    """
    ok = responses.where((F.col("http_status") == 200) & is_json_object("body"))
    items = ok.select(
        "requested_at", "response_id", F.posexplode(F.from_json("body", CATALOGUE_DOCUMENT)["items"]).alias("pos", "item")
    ).where(F.col("item.id").isNotNull())
    values = {
        "track_name": F.col("item.name"),
        "album": F.col("item.album.name"),
        "release_date": _date(F.col("item.album.release_date")),
        "duration_ms": whole_number(F.col("item.duration_ms").try_cast("double")),
        "explicit": F.col("item.explicit").try_cast("boolean"),
    }
    seen = [
        F.max(F.when(v.isNotNull(), F.struct("requested_at", "response_id", (-F.col("pos")).alias("place"), v.alias("value")))).alias(c)
        for c, v in values.items()
    ]
    return items.groupBy(F.col("item.id").alias("track_id")).agg(*seen, F.max("requested_at").alias("last_listed_at"))


def merge_track_catalogue(lake: Lake, responses: DataFrame) -> DataFrame:
    """Merge new responses into the stored catalogue; returns one row per track."""
    found = catalogue_sightings(responses)
    if lake.exists("models", "track_catalogue"):
        both = lake.read("models", "track_catalogue").unionByName(found)
        found = both.groupBy("track_id").agg(*[F.max(c).alias(c) for c in [*CATALOGUE_COLUMNS, "last_listed_at"]])
    stored = lake.replace_atomically(found, "models", "track_catalogue")
    return stored.select("track_id", *[F.col(c)["value"].alias(c) for c in CATALOGUE_COLUMNS], "last_listed_at")


def track_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Name, album, release date, duration and explicit flag of every track
    that a top-tracks response listed."""
    return merge_track_catalogue(
        Lake(spark, new_workspace(spark, "track-catalogue")), read_table(spark, root, "top_track_responses")
    )


TRACK_CATALOGUE_SQL = """
with r as (
  select distinct response_id, requested_at, case when json_valid(body) then body end as body
  from top_track_responses where http_status = 200
), i as (
  select response_id, requested_at, body, unnest(range(cast(json_array_length(body, '$.items') as bigint))) as pos
  from r where json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'
), x as (select response_id, requested_at, pos, json_extract(body, '$.items[' || pos || ']') as item from i),
v as (
  select response_id, requested_at, pos, item ->> '$.id' as track_id, item ->> '$.name' as track_name,
         item ->> '$.album.name' as album,
         case when regexp_full_match(item ->> '$.album.release_date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              then try_cast(item ->> '$.album.release_date' as date) end as release_date,
         try_cast(item ->> '$.duration_ms' as bigint) as duration_ms,
         try_cast(item ->> '$.explicit' as boolean) as explicit
  from x
)
select track_id, """ + ", ".join(
    f"first({c} order by requested_at desc, response_id desc, pos) filter ({c} is not null) as {c}" for c in CATALOGUE_COLUMNS
) + """, max(requested_at) as last_listed_at
from v where track_id is not null group by track_id
"""
