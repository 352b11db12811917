"""Audio features: lookups, the CSV fallback, enrichment and the dimension.

Enrichment attaches features to the track snapshots past the high-water mark
and appends them to the raw feature table, which moves the mark forward; a
rerun with no newer snapshot therefore appends nothing.  The feature
dimension holds one current row per track and is merged so that the result
does not depend on the order in which rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.calendar import ntz_literal
from playlake.lake import Lake
from playlake.operators import features as feat
from playlake.operators import incremental
from playlake.schemas import AUDIO_FEATURES, FEATURE_COLUMNS, RATIO_FEATURES, TOP_TRACKS
from playlake.session import new_workspace
from playlake.sources.tables import read_table

TYPED_CSV_COLUMNS = ["track_id", *FEATURE_COLUMNS]


# ---------------------------------------------------------------- lookups

def parsed_feature_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Successful recorded lookups as typed feature rows, one per request."""
    return feat.parsed_lookups(read_table(spark, root, "feature_responses"))


_NUM = {
    c: ("integer" if c in ("key", "mode", "time_signature") else "bigint" if c == "duration_ms" else "double")
    for c in FEATURE_COLUMNS
}

PARSED_FEATURE_LOOKUPS_SQL = """
with r as (select distinct on (request_id) * from feature_responses order by request_id),
ok as (
  select * from r where http_status = 200 and error is null and json_valid(body)
    and json_type(body) = 'OBJECT' and len(json_keys(body)) > 0
)
select request_id, track_id, requested_at,
""" + ",\n".join(
    f"       cast(cast(json_extract(body, '$.{c}') as double) as {_NUM[c]}) as {c}" for c in FEATURE_COLUMNS
) + """
from ok
"""


def enrichment_rows(tracks: DataFrame, features: DataFrame, lookups: DataFrame) -> DataFrame:
    """Feature rows for every pending pair whose track has a successful lookup.

    Each pair takes its track's latest successful lookup; a track pending in
    two snapshots gives two rows, stamped with each pair's ``loaded_at``.
    """
    pending = incremental.pending_track_loads(tracks, features).where(F.col("track_id").isNotNull())
    latest = feat.latest_lookup_per_track(feat.parsed_lookups(lookups))
    joined = pending.join(latest, on="track_id")
    return joined.select(*AUDIO_FEATURES.fieldNames())


def enrich_audio_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows for the pending snapshots from each track's latest successful lookup."""
    return enrichment_rows(
        read_table(spark, root, "top_tracks"),
        read_table(spark, root, "audio_features"),
        read_table(spark, root, "feature_responses"),
    )


def run_enrichment(lake: Lake, tracks: DataFrame, lookups: DataFrame) -> DataFrame:
    """Append the enrichment rows to the lake's raw feature table.

    The rows are computed against the table as it stands before the append,
    checkpointed so the write does not re-read the table it changes, and
    then appended.  Returns the appended rows.
    """
    current = lake.read("raw", "audio_features")
    rows = enrichment_rows(tracks, current, lookups).checkpoint()
    lake.append(rows, "raw", "audio_features")
    return rows


ENRICH_AUDIO_FEATURES_SQL = (
    "with parsed as (" + PARSED_FEATURE_LOOKUPS_SQL + """),
latest as (
  select * from (select *, row_number() over (partition by track_id order by requested_at desc, request_id desc) rn
                 from parsed) where rn = 1
), pending as (
  select distinct track_id, loaded_at from top_tracks
  where (select max(loaded_at) from audio_features) is null or loaded_at > (select max(loaded_at) from audio_features)
)
select p.track_id, """
    + ", ".join(f"l.{c}" for c in FEATURE_COLUMNS)
    + """, p.loaded_at
from pending p join latest l on p.track_id = l.track_id
"""
)


# ---------------------------------------------------------------- CSV fallback

def typed_csv(csv_rows: DataFrame) -> DataFrame:
    return feat.typed_csv_rows(csv_rows).select(*TYPED_CSV_COLUMNS)


def parse_feature_csv(spark: SparkSession, root: str) -> DataFrame:
    """The fallback feature file as typed rows, columns bound by name."""
    return typed_csv(read_table(spark, root, "feature_csv"))


def unparsable_csv_rows(csv_rows: DataFrame) -> DataFrame:
    """Rows with numeric text that does not parse, and which fields."""
    typed = feat.typed_csv_rows(csv_rows)
    return typed.where(F.size("_bad_fields") > 0).select("track_id", F.col("_bad_fields").alias("bad_fields"))


def _csv_num_sql(c: str) -> str:
    v = f"trim({c})"
    d = f"case when lower({v}) in ('', 'nan') then null else try_cast({v} as double) end"
    if _NUM[c] == "double":
        return f"{d} as {c}"
    return f"case when {d} = floor({d}) then try_cast({d} as {_NUM[c]}) end as {c}"


TYPED_CSV_SQL = (
    "select trim(track_id) as track_id, "
    + ", ".join(_csv_num_sql(c) for c in FEATURE_COLUMNS)
    + " from feature_csv where trim(track_id) <> 'track_id'"
)

PARSE_FEATURE_CSV_SQL = TYPED_CSV_SQL


def csv_coverage(tracks: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """Per distinct track of the raw table: distinct CSV versions and snapshots."""
    versions = typed_csv(csv_rows).distinct().groupBy("track_id").agg(F.count(F.lit(1)).alias("csv_versions"))
    per_track = (
        tracks.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.countDistinct("loaded_at").alias("snapshots"))
    )
    joined = per_track.join(versions, on="track_id", how="left")
    n = F.coalesce(F.col("csv_versions"), F.lit(0)).cast("bigint")
    return joined.select("track_id", (n > 0).alias("matched"), n.alias("csv_versions"), "snapshots")


def match_csv_features(spark: SparkSession, root: str) -> DataFrame:
    """How many distinct fallback-file rows cover each track of the raw table."""
    return csv_coverage(read_table(spark, root, "top_tracks"), read_table(spark, root, "feature_csv"))


MATCH_CSV_FEATURES_SQL = (
    "with typed as (" + TYPED_CSV_SQL + """),
v as (select track_id, count(*) as n from (select distinct * from typed) group by 1),
t as (select track_id, count(distinct loaded_at) as snapshots from top_tracks where track_id is not null group by 1)
select t.track_id, coalesce(v.n, 0) > 0 as matched, coalesce(v.n, 0) as csv_versions, t.snapshots
from t left join v on t.track_id = v.track_id
"""
)


def csv_enrichment_rows(tracks: DataFrame, features: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """Pending pairs matched to every distinct typed CSV row of their track."""
    pending = incremental.pending_track_loads(tracks, features).where(F.col("track_id").isNotNull())
    versions = typed_csv(csv_rows).distinct()
    return pending.join(versions, on="track_id").select(*AUDIO_FEATURES.fieldNames())


def enrich_from_feature_csv(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows for the pending snapshots from the fallback CSV file."""
    return csv_enrichment_rows(
        read_table(spark, root, "top_tracks"), read_table(spark, root, "audio_features"), read_table(spark, root, "feature_csv")
    )


def uncovered_pending_pairs(tracks: DataFrame, features: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """Pending pairs the CSV file has no row for."""
    pending = incremental.pending_track_loads(tracks, features)
    ids = typed_csv(csv_rows).select("track_id").distinct()
    return pending.join(ids, on="track_id", how="left_anti")


def run_csv_enrichment(lake: Lake, tracks: DataFrame, csv_rows: DataFrame) -> dict[str, DataFrame]:
    """Append CSV-based feature rows and report the pairs left uncovered."""
    current = lake.read("raw", "audio_features")
    rows = csv_enrichment_rows(tracks, current, csv_rows).checkpoint()
    uncovered = uncovered_pending_pairs(tracks, current, csv_rows).checkpoint()
    lake.append(rows, "raw", "audio_features")
    return {"appended": rows, "uncovered": uncovered}


ENRICH_FROM_FEATURE_CSV_SQL = (
    "with typed as (" + TYPED_CSV_SQL + """),
v as (select distinct * from typed),
pending as (
  select distinct track_id, loaded_at from top_tracks
  where (select max(loaded_at) from audio_features) is null or loaded_at > (select max(loaded_at) from audio_features)
)
select p.track_id, """
    + ", ".join(f"v.{c}" for c in FEATURE_COLUMNS)
    + """, p.loaded_at
from pending p join v on p.track_id = v.track_id
"""
)


# ---------------------------------------------------------------- dimension

def latest_audio_features(spark: SparkSession, root: str) -> DataFrame:
    """One current feature row per track: its newest row, ties decided by value."""
    return feat.latest_feature_row(read_table(spark, root, "audio_features"))


_LATEST_ORDER = ", ".join(f"{c} desc nulls last" for c in FEATURE_COLUMNS)

LATEST_AUDIO_FEATURES_SQL = f"""
select track_id, {", ".join(FEATURE_COLUMNS)}, loaded_at from (
  select *, row_number() over (partition by track_id order by loaded_at desc nulls last, {_LATEST_ORDER}) as rn
  from audio_features where track_id is not null
) where rn = 1
"""


def merge_feature_dimension(lake: Lake, incoming: DataFrame, name: str = "audio_features_current") -> DataFrame:
    """Merge feature rows into the dimension keyed by ``track_id``.

    Tracks not yet present are inserted; a track whose incoming row is newer
    (by ``loaded_at``, then by value, as in :func:`latest_feature_row`) is
    updated; older or equal rows change nothing.  The merged table replaces
    the old one atomically.
    """
    columns = AUDIO_FEATURES.fieldNames()
    if lake.exists("dim", name):
        current = lake.read("dim", name).select(*columns)
        union = current.unionByName(incoming.select(*columns))
    else:
        union = incoming.select(*columns)
    merged = feat.latest_feature_row(union).select(*columns)
    return lake.replace_atomically(merged, "dim", name)


def csv_filled_dimension(features: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """Looked-up tracks keep their latest row (source ``api``); tracks the
    lookups never covered get their single distinct CSV row (``csv``)."""
    api = feat.latest_feature_row(features).withColumn("source", F.lit("api"))
    versions = typed_csv(csv_rows).where(F.col("track_id").isNotNull()).distinct()
    single = versions.groupBy("track_id").agg(F.count(F.lit(1)).alias("_v"), F.first(F.struct(*FEATURE_COLUMNS)).alias("_row"))
    covered = features.where(F.col("track_id").isNotNull()).select("track_id").distinct()
    fills = single.where(F.col("_v") == 1).join(covered, on="track_id", how="left_anti").select(
        "track_id",
        *[F.col(f"_row.{c}").alias(c) for c in FEATURE_COLUMNS],
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
        F.lit("csv").alias("source"),
    )
    return api.unionByName(fills)


def conflicting_csv_ids(features: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """CSV track ids left out because their rows disagree."""
    versions = typed_csv(csv_rows).where(F.col("track_id").isNotNull()).distinct()
    counts = versions.groupBy("track_id").agg(F.count(F.lit(1)).alias("csv_versions"))
    covered = features.where(F.col("track_id").isNotNull()).select("track_id").distinct()
    return counts.where(F.col("csv_versions") > 1).join(covered, on="track_id", how="left_anti")


def upsert_csv_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature dimension: latest looked-up rows plus single-version CSV rows for the rest."""
    return csv_filled_dimension(read_table(spark, root, "audio_features"), read_table(spark, root, "feature_csv"))


def run_csv_upsert(lake: Lake, features: DataFrame, csv_rows: DataFrame, name: str = "audio_features_filled") -> dict[str, DataFrame]:
    """Merge CSV fills into the dimension and report conflicting CSV ids."""
    filled = csv_filled_dimension(features, csv_rows)
    if lake.exists("dim", name):
        current = lake.read("dim", name)
        keep = current.join(filled.select("track_id"), on="track_id", how="left_anti")
        filled = keep.unionByName(filled)
    table = lake.replace_atomically(filled, "dim", name)
    return {"dimension": table, "conflicts": conflicting_csv_ids(features, csv_rows)}


UPSERT_CSV_FEATURES_SQL = (
    "with typed as (" + TYPED_CSV_SQL + """),
v as (select distinct * from typed where track_id is not null),
one as (select track_id from v group by 1 having count(*) = 1),
api as (""" + LATEST_AUDIO_FEATURES_SQL + """)
select *, 'api' as source from api
union all
select v.*, cast(null as timestamp) as loaded_at, 'csv' as source from v join one using (track_id)
where v.track_id not in (select track_id from audio_features where track_id is not null)
"""
)


# ---------------------------------------------------------------- validation

# Validation rules in the order they are checked, with the condition that
# breaks each one.  NULL values break no rule.
def _rules():
    ratio = F.lit(False)
    for c in RATIO_FEATURES:
        ratio = ratio | F.coalesce((F.col(c) < 0) | (F.col(c) > 1), F.lit(False))
    return [
        ("ratio_range", ratio),
        ("key_range", (F.col("key") < -1) | (F.col("key") > 11)),
        ("mode_value", ~F.col("mode").isin(0, 1)),
        ("tempo_range", F.col("tempo") <= 0),
        ("duration_range", F.col("duration_ms") <= 0),
        ("time_signature_range", (F.col("time_signature") < 3) | (F.col("time_signature") > 7)),
        ("loudness_range", (F.col("loudness") > 0) | (F.col("loudness") < -60)),
    ]


def rule_violations(features: DataFrame) -> DataFrame:
    rule = None
    for name, broken in _rules():
        cond = F.coalesce(broken, F.lit(False))
        rule = F.when(cond, F.lit(name)) if rule is None else rule.when(cond, F.lit(name))
    return features.select("track_id", "loaded_at", rule.alias("rule")).where(F.col("rule").isNotNull())


def invalid_audio_features(spark: SparkSession, root: str) -> DataFrame:
    """Raw feature rows outside the documented ranges, with the first rule broken."""
    return rule_violations(read_table(spark, root, "audio_features"))


INVALID_AUDIO_FEATURES_SQL = """
with r as (
  select track_id, loaded_at,
    case when danceability not between 0 and 1 or energy not between 0 and 1 or speechiness not between 0 and 1
              or acousticness not between 0 and 1 or instrumentalness not between 0 and 1
              or liveness not between 0 and 1 or valence not between 0 and 1 then 'ratio_range'
         when key < -1 or key > 11 then 'key_range'
         when mode not in (0, 1) then 'mode_value'
         when tempo <= 0 then 'tempo_range'
         when duration_ms <= 0 then 'duration_range'
         when time_signature < 3 or time_signature > 7 then 'time_signature_range'
         when loudness > 0 or loudness < -60 then 'loudness_range'
    end as rule
  from audio_features
)
select * from r where rule is not null
"""


def conflicting_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Tracks whose stored feature rows hold more than one set of values."""
    versions = feat.feature_versions(read_table(spark, root, "audio_features"))
    return versions.where(F.col("versions") > 1)


CONFLICTING_FEATURE_ROWS_SQL = f"""
with v as (
  select track_id, count(*) as n from audio_features where track_id is not null
  group by track_id, {", ".join(FEATURE_COLUMNS)}
)
select track_id, sum(n) as feature_rows, count(*) as versions from v group by 1 having count(*) > 1
"""


# ---------------------------------------------------------------- raw table upkeep

def distinct_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The raw top-tracks rows with rows loaded twice counted once."""
    return read_table(spark, root, "top_tracks").distinct()


def dedupe_raw_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Store the raw top-tracks rows as a table with repeated ones counted once."""
    lake = Lake(spark, new_workspace(spark, "dedupe"))
    return lake.replace_atomically(distinct_top_tracks(spark, root), "raw", "top_tracks").select(*TOP_TRACKS.fieldNames())


def replace_with_distinct(lake: Lake, layer: str = "raw", name: str = "top_tracks") -> DataFrame:
    """Replace a table by its distinct rows at once."""
    current = lake.read(layer, name)
    return lake.replace_atomically(current.distinct(), layer, name)


DEDUPE_RAW_TOP_TRACKS_SQL = """
select distinct track_name, track_id, artists_name, popularity, loaded_at, listener_id from top_tracks
"""


def unparsable_feature_csv_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fallback-file rows whose numeric text does not parse, with the fields."""
    return unparsable_csv_rows(read_table(spark, root, "feature_csv"))


def csv_conflicting_track_ids(spark: SparkSession, root: str) -> DataFrame:
    """CSV track ids the lookups never covered, left out for conflicting rows."""
    return conflicting_csv_ids(read_table(spark, root, "audio_features"), read_table(spark, root, "feature_csv"))


CSV_CONFLICTING_TRACK_IDS_SQL = (
    "with typed as (" + TYPED_CSV_SQL + """),
v as (select distinct * from typed where track_id is not null)
select track_id, count(*) as csv_versions from v
where track_id not in (select track_id from audio_features where track_id is not null)
group by 1 having count(*) > 1
"""
)


def csv_uncovered_pending_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pending (track, snapshot) pairs the fallback file has no row for."""
    return uncovered_pending_pairs(
        read_table(spark, root, "top_tracks"), read_table(spark, root, "audio_features"), read_table(spark, root, "feature_csv")
    )


CSV_UNCOVERED_PENDING_PAIRS_SQL = """
with pending as (
  select distinct track_id, loaded_at from top_tracks
  where (select max(loaded_at) from audio_features) is null or loaded_at > (select max(loaded_at) from audio_features)
)
select * from pending p
where p.track_id is null or p.track_id not in (
  select trim(track_id) from feature_csv where trim(track_id) <> 'track_id' and track_id is not null)
"""


def failed_feature_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Recorded lookups that gave no features, by request, with their status."""
    lookups = read_table(spark, root, "feature_responses").dropDuplicates(["request_id"])
    ok = feat.parsed_lookups(lookups).select("request_id")
    return lookups.join(ok, on="request_id", how="left_anti").select(
        "request_id", "track_id", "requested_at", "http_status", "error"
    )


FAILED_FEATURE_LOOKUPS_SQL = (
    "with parsed as (" + PARSED_FEATURE_LOOKUPS_SQL + """),
r as (select distinct on (request_id) * from feature_responses order by request_id)
select request_id, track_id, requested_at, http_status, error from r
where request_id not in (select request_id from parsed)
"""
)


# ---------------------------------------------------------------- gaps behind the mark

def feature_repairs(tracks: DataFrame, features: DataFrame, lookups: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """Feature rows for tracks that the mark has passed over, with ``source``.

    A gap is a track loaded at or before the mark without any feature row.
    It takes its latest successful lookup (``api``), else its row of the
    fallback file if all rows there agree (``csv``).  Rows carry the track's
    newest ``loaded_at`` behind the mark, so appending them never moves it.
    """
    mark = incremental.read_mark(features)
    behind = F.lit(False) if mark is None else F.col("loaded_at") <= ntz_literal(mark)
    passed = tracks.where(F.col("track_id").isNotNull() & behind).groupBy("track_id").agg(F.max("loaded_at").alias("loaded_at"))
    gaps = passed.join(features.select("track_id"), on="track_id", how="left_anti")
    values = F.struct(*FEATURE_COLUMNS)
    api = feat.latest_lookup_per_track(feat.parsed_lookups(lookups)).select("track_id", values.alias("api"))
    agreed = typed_csv(csv_rows).distinct().groupBy("track_id").agg(
        F.count(F.lit(1)).alias("versions"), F.first(values).alias("csv")
    ).where(F.col("versions") == 1)
    filled = gaps.join(api, on="track_id", how="left").join(agreed, on="track_id", how="left")
    return (
        filled.withColumn("source", F.when(F.col("api").isNotNull(), "api").when(F.col("csv").isNotNull(), "csv"))
        .where(F.col("source").isNotNull())
        .withColumn("found", F.coalesce("api", "csv"))
        .select("track_id", "found.*", "loaded_at", "source")
    )


REPAIR_MISSING_FEATURES_SQL = (
    "with parsed as (" + PARSED_FEATURE_LOOKUPS_SQL + """),
api as (
  select * from parsed qualify row_number() over (partition by track_id order by requested_at desc, request_id desc) = 1
), typed as (select distinct * from (""" + TYPED_CSV_SQL + """)),
csv as (select * from typed qualify count(*) over (partition by track_id) = 1),
gaps as (
  select track_id, max(loaded_at) as loaded_at from top_tracks
  where loaded_at <= (select max(loaded_at) from audio_features)
    and track_id not in (select track_id from audio_features where track_id is not null)
  group by 1
)
select g.track_id, """
    + ", ".join(f"case when a.track_id is not null then a.{c} else c.{c} end as {c}" for c in FEATURE_COLUMNS)
    + """, g.loaded_at, case when a.track_id is not null then 'api' else 'csv' end as source
from gaps g left join api a on a.track_id = g.track_id left join csv c on c.track_id = g.track_id
where a.track_id is not null or c.track_id is not null
"""
)
