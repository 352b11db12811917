"""Top-tracks API responses: classify, de-duplicate and flatten.

Bodies are parsed once, map-side, into a compact array holding only the item
fields the jobs use.  De-duplication of redelivered responses happens after
that, so the shuffle carries the compact items instead of whole bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.documents import (
    artist_names,
    is_json_object,
    parse_top_tracks_document,
    whole_number,
)

RESPONSE_KEYS = ["response_id", "listener_id", "requested_at", "time_range"]


def parsed_responses(responses: DataFrame) -> DataFrame:
    """One row per distinct ``response_id`` with its status and items.

    ``status`` is ``error`` for a non-200 (or missing) status or a body that
    is not a JSON object, ``empty`` when ``items`` is absent, null or empty,
    else ``ok``.  ``items`` holds ``(id, name, popularity, artists)`` of each
    item in rank order, and is NULL unless the status is ``ok``.
    """
    doc = parse_top_tracks_document("body")
    items = doc["items"]
    ok_object = (F.col("http_status") == 200) & is_json_object("body")
    status = (
        F.when(~F.coalesce(ok_object, F.lit(False)), F.lit("error"))
        .when(F.coalesce(F.size(items), F.lit(0)) <= 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    compact = F.transform(
        items,
        lambda it: F.struct(
            it["id"].alias("id"),
            it["name"].alias("name"),
            it["popularity"].try_cast("double").alias("popularity"),
            artist_names(it["artists"]).alias("artists_name"),
            F.transform(it["artists"], lambda a: a["name"]).alias("artist_list"),
        ),
    )
    parsed = responses.select(
        *RESPONSE_KEYS,
        "http_status",
        status.alias("status"),
        compact.alias("items"),
    ).withColumn("items", F.when(F.col("status") == "ok", F.col("items")))
    return parsed.dropDuplicates(["response_id"])


def successful_responses(responses: DataFrame) -> DataFrame:
    """Distinct responses whose status is ``ok`` (200, non-empty items)."""
    return parsed_responses(responses).where(F.col("status") == "ok")


def fetch_status(responses: DataFrame) -> DataFrame:
    """One row per response: status and item count (0 unless ``ok``)."""
    parsed = parsed_responses(responses)
    return parsed.select(
        "response_id",
        "listener_id",
        "requested_at",
        "status",
        F.when(F.col("status") == "ok", F.size("items")).otherwise(F.lit(0)).cast("int").alias("item_count"),
    )


def flatten_items(parsed_ok: DataFrame) -> DataFrame:
    """One row per item of each successful response, with its 1-based rank.

    ``popularity`` is rounded half away from zero to a whole number; text is
    kept exactly as the document holds it.
    """
    exploded = parsed_ok.select(*RESPONSE_KEYS, F.posexplode("items").alias("pos", "item"))
    return exploded.select(
        *RESPONSE_KEYS,
        (F.col("pos") + 1).cast("int").alias("item_rank"),
        F.col("item.id").alias("track_id"),
        F.col("item.name").alias("track_name"),
        F.col("item.artists_name").alias("artists_name"),
        whole_number(F.col("item.popularity")).alias("popularity"),
        F.col("item.artist_list").alias("artist_list"),
    )
