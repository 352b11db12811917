"""The daily run: ingest, enrich, then rebuild the models.

1. Land and load the day's successful top-track responses (load-once stream).
2. Enrich every track snapshot past the feature high-water mark from the
   recorded feature lookups, appending the rows to the raw feature table.
3. Rebuild both staging tables and the snapshot audio profile.
4. Report the stage's rejected and late files alongside.

Existing raw rows (``tracks_history``, ``features_history``) are read, never
rewritten; rows added by this and earlier runs live in the run's lake.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.calendar import ntz_literal
from playlake.lake import Lake
from playlake.plans import charts, ingest, models
from playlake.plans import features as feature_plans
from playlake.plans import stage as stage_plans
from playlake.schemas import AUDIO_FEATURES, FEATURE_COLUMNS, TOP_TRACKS
from playlake.session import new_workspace
from playlake.sources.tables import read_table


def _all_features(lake: Lake, history: DataFrame) -> DataFrame:
    base = history.select(*AUDIO_FEATURES.fieldNames())
    if lake.exists("raw", "audio_features"):
        return base.unionByName(lake.read("raw", "audio_features").select(*AUDIO_FEATURES.fieldNames()))
    return base


def run_daily(
    spark: SparkSession,
    lake: Lake,
    stage_root: str,
    responses: DataFrame,
    lookups: DataFrame,
    tracks_history: DataFrame,
    features_history: DataFrame,
    staged_records: DataFrame | None = None,
) -> dict[str, DataFrame]:
    loaded = ingest.run_ingest(spark, responses, lake, stage_root)
    tracks = tracks_history.select(*TOP_TRACKS.fieldNames()).unionByName(
        loaded["top_tracks"].select(*TOP_TRACKS.fieldNames())
    )
    new_rows = feature_plans.enrichment_rows(tracks, _all_features(lake, features_history), lookups).checkpoint()
    lake.append(new_rows, "raw", "audio_features")
    features = _all_features(lake, features_history)
    out = {
        "batch_counts": loaded["batch_counts"],
        "enriched": new_rows,
        **models.build_staging(lake, tracks, features),
        "snapshot_audio_profile": models.build_snapshot_profile(lake, tracks, features),
    }
    if staged_records is not None:
        out["late_files"] = stage_plans.late_files(staged_records, features)
        out["quarantine"] = stage_plans.quarantined(staged_records)
    return out


def daily_listening_run(spark: SparkSession, root: str) -> DataFrame:
    """Run one day end to end in a fresh workspace; return the new profile."""
    workspace = new_workspace(spark, "daily")
    lake = Lake(spark, f"{workspace}/lake")
    out = run_daily(
        spark,
        lake,
        f"{workspace}/stage",
        read_table(spark, root, "top_track_responses"),
        read_table(spark, root, "feature_responses"),
        read_table(spark, root, "top_tracks"),
        read_table(spark, root, "audio_features"),
        read_table(spark, root, "staged_top_tracks"),
    )
    return out["snapshot_audio_profile"]


def run_enrichment_job(spark: SparkSession, lake: Lake, tracks: DataFrame, lookups: DataFrame, features_history: DataFrame) -> DataFrame:
    """Append feature rows for the snapshots past the mark to the lake's raw
    feature table (on top of ``features_history``); returns the new rows."""
    rows = feature_plans.enrichment_rows(tracks, _all_features(lake, features_history), lookups).checkpoint()
    lake.append(rows, "raw", "audio_features")
    return rows


def enrich_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The enrichment job in a fresh workspace; returns the appended rows."""
    lake = Lake(spark, new_workspace(spark, "enrich"))
    return run_enrichment_job(
        spark,
        lake,
        read_table(spark, root, "top_tracks"),
        read_table(spark, root, "feature_responses"),
        read_table(spark, root, "audio_features"),
    )


def run_feature_repair(
    lake: Lake, tracks: DataFrame, lookups: DataFrame, csv_rows: DataFrame, features_history: DataFrame
) -> DataFrame:
    """Append feature rows for the tracks that the mark has passed over to the
    lake's raw feature table; returns them with their source."""
    rows = feature_plans.feature_repairs(tracks, _all_features(lake, features_history), lookups, csv_rows).checkpoint()
    lake.append(rows.drop("source"), "raw", "audio_features")
    return rows


def repair_missing_features(spark: SparkSession, root: str) -> DataFrame:
    """The repair job in a fresh workspace; returns the appended rows."""
    tables = ("top_tracks", "feature_responses", "feature_csv", "audio_features")
    return run_feature_repair(_fresh_lake(spark, "repair"), *[read_table(spark, root, t) for t in tables])


def _fresh_lake(spark: SparkSession, name: str) -> Lake:
    return Lake(spark, new_workspace(spark, name))


def feature_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the raw feature rows into the feature dimension; return it."""
    lake = _fresh_lake(spark, "feature-dimension")
    return feature_plans.merge_feature_dimension(lake, read_table(spark, root, "audio_features"))


def csv_fill_job(spark: SparkSession, root: str) -> DataFrame:
    """Fill the feature dimension's gaps from the fallback file; return it."""
    lake = _fresh_lake(spark, "csv-fill")
    out = feature_plans.run_csv_upsert(lake, read_table(spark, root, "audio_features"), read_table(spark, root, "feature_csv"))
    return out["dimension"]


def attribute_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge all snapshots into the track attribute history; return it."""
    lake = _fresh_lake(spark, "attribute-history")
    tracks = read_table(spark, root, "top_tracks")
    return charts.merge_attribute_history(lake, tracks, tracks)


def csv_enrichment_job(spark: SparkSession, root: str) -> DataFrame:
    """Append CSV-based feature rows for the pending snapshots on top of the
    existing raw feature rows; return the appended rows."""
    lake = _fresh_lake(spark, "csv-enrich")
    history = read_table(spark, root, "audio_features")
    tracks = read_table(spark, root, "top_tracks")
    csv_rows = read_table(spark, root, "feature_csv")
    rows = feature_plans.csv_enrichment_rows(tracks, _all_features(lake, history), csv_rows).checkpoint()
    lake.append(rows, "raw", "audio_features")
    return rows


def quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Route staged records: quarantine those that cannot load, load the
    rest; return the quarantine table."""
    lake = _fresh_lake(spark, "quarantine")
    out = stage_plans.route_stage_rows(lake, read_table(spark, root, "staged_top_tracks"))
    return out["quarantine"].select("file_path", "listener_id", "track_id", "popularity", "reason")


# ---------------------------------------------------------------- catching up

CATCH_UP_RUNS = ("2024-11-15 00:00:00", "2024-12-01 00:00:00", "2024-12-16 00:00:00", "2025-01-01 00:00:00")


def catch_up(
    spark: SparkSession, lake: Lake, stage_root: str, responses: DataFrame, lookups: DataFrame, run_times: Sequence[str]
) -> DataFrame:
    """Replay recorded history as one run per time, oldest first.

    Each run sees what was fetched before its time: it loads new responses,
    enriches the snapshots past the mark that the last run left and replaces
    the stored profile, which is returned.  Repeating a run adds nothing.
    """
    no_history = spark.createDataFrame([], AUDIO_FEATURES)
    fetched = F.lit(True)
    for run_time in sorted(run_times):
        known = F.col("requested_at") < ntz_literal(run_time)
        tracks = ingest.run_ingest(spark, responses.where(known & fetched), lake, stage_root)["top_tracks"]
        # The run before has stored everything requested before its time.
        fetched = F.col("requested_at") >= ntz_literal(run_time)
        run_enrichment_job(spark, lake, tracks, lookups.where(known), no_history)
        profile = models.build_snapshot_profile(lake, tracks, lake.read("raw", "audio_features"))
    return profile


def catch_up_runs(spark: SparkSession, root: str, run_times: Sequence[str] = CATCH_UP_RUNS) -> DataFrame:
    """The snapshot profile after replaying the recorded fetches in successive runs."""
    workspace = new_workspace(spark, "catch-up")
    responses, lookups = read_table(spark, root, "top_track_responses"), read_table(spark, root, "feature_responses")
    return catch_up(spark, Lake(spark, f"{workspace}/lake"), f"{workspace}/stage", responses, lookups, run_times)


_FEATURES = ", ".join(FEATURE_COLUMNS)

CATCH_UP_RUNS_SQL = (
    "with items as (" + ingest.INGEST_TOP_TRACKS_SQL + "), parsed as (" + feature_plans.PARSED_FEATURE_LOOKUPS_SQL + f"""),
run_0 as (select track_id, {_FEATURES}, loaded_at from audio_features where false)"""
    + "".join(f""",
run_{k} as materialized (
  select * from run_{k - 1} union all
  select track_id, {_FEATURES}, loaded_at
  from (select distinct track_id, loaded_at from items where loaded_at < timestamp '{at}'
        and loaded_at > coalesce((select max(loaded_at) from run_{k - 1}), timestamp '0001-01-01')) pending
  join (select * from parsed where requested_at < timestamp '{at}'
        qualify row_number() over (partition by track_id order by requested_at desc, request_id desc) = 1) latest using (track_id)
)""" for k, at in enumerate(CATCH_UP_RUNS, 1))
    + models.SNAPSHOT_AUDIO_PROFILE_SQL.replace("from top_tracks t", f"from (select * from items where loaded_at < timestamp '{CATCH_UP_RUNS[-1]}') t")
    .replace("join audio_features f", f"join run_{len(CATCH_UP_RUNS)} f")
)
