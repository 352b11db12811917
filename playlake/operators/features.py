"""Audio-feature rows: lookups, CSV typing, latest rows and versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.documents import parse_feature_document
from playlake.functions.numbers import parse_decimal_text
from playlake.schemas import FEATURE_COLUMNS, INT_FEATURES, LONG_FEATURES, feature_type


def _typed(name: str, value: Column) -> Column:
    return value.try_cast(feature_type(name)).alias(name)


def parsed_lookups(lookups: DataFrame) -> DataFrame:
    """Successful feature lookups, one row per distinct ``request_id``.

    A lookup succeeds on status 200 with no error and a body that is a JSON
    object with at least one key.  Features are read by field name.
    """
    ok = (
        (F.col("http_status") == 200)
        & F.col("error").isNull()
        & (F.size(F.json_object_keys("body")) > 0)
    )
    doc = parse_feature_document("body")
    parsed = lookups.where(ok).select(
        "request_id",
        "track_id",
        "requested_at",
        *[_typed(c, doc[c].try_cast("double")) for c in FEATURE_COLUMNS],
    )
    return parsed.dropDuplicates(["request_id"])


def latest_lookup_per_track(parsed: DataFrame) -> DataFrame:
    """Each track's latest successful lookup (then greatest request id)."""
    best = F.max(F.struct("requested_at", "request_id", *FEATURE_COLUMNS)).alias("best")
    latest = parsed.groupBy("track_id").agg(best)
    return latest.select("track_id", *[F.col(f"best.{c}").alias(c) for c in FEATURE_COLUMNS])


def typed_csv_rows(csv_rows: DataFrame) -> DataFrame:
    """Type the text rows of the fallback feature file.

    Stray header lines are dropped, ids trimmed, numbers parsed (``''`` and
    ``NaN`` give NULL).  A ``_bad_fields`` column lists the numeric fields
    whose non-empty text did not parse.
    """
    tid = F.trim(F.col("track_id"))
    body = csv_rows.where(tid != F.lit("track_id"))
    typed: list[Column] = [tid.alias("track_id")]
    bad: list[Column] = []
    for c in FEATURE_COLUMNS:
        target = "int" if c in INT_FEATURES else "bigint" if c in LONG_FEATURES else "double"
        value = parse_decimal_text(F.col(c), target)
        typed.append(value.alias(c))
        text = F.trim(F.col(c))
        blank = (text == "") | (F.lower(text) == "nan") | text.isNull()
        bad.append(F.when(~blank & value.isNull(), F.lit(c)))
    return body.select(*typed, F.filter(F.array(*bad), lambda x: x.isNotNull()).alias("_bad_fields"))


def latest_feature_row(features: DataFrame) -> DataFrame:
    """One row per non-null track id: the row with the greatest ``loaded_at``.

    NULL ``loaded_at`` is oldest; distinct rows that tie are decided by the
    13 features in table order, greatest first, NULL smallest.  This is a
    plain ``max`` over a struct, so it aggregates map-side before the shuffle
    and is indifferent to how many rows one track holds.
    """
    best = F.max(F.struct("loaded_at", *FEATURE_COLUMNS)).alias("best")
    latest = features.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(best)
    return latest.select(
        "track_id", *[F.col(f"best.{c}").alias(c) for c in FEATURE_COLUMNS], F.col("best.loaded_at").alias("loaded_at")
    )


def latest_feature_rows_with_ties(features: DataFrame) -> DataFrame:
    """Each track's distinct feature rows at its greatest ``loaded_at``.

    Unlike :func:`latest_feature_row`, distinct rows that tie are all kept.
    """
    rows = features.where(F.col("track_id").isNotNull()).select("track_id", *FEATURE_COLUMNS, "loaded_at").distinct()
    newest = rows.groupBy("track_id").agg(F.max("loaded_at").alias("_newest"))
    joined = rows.join(newest, on="track_id")
    return joined.where(F.col("loaded_at").eqNullSafe(F.col("_newest"))).drop("_newest")


def feature_versions(features: DataFrame) -> DataFrame:
    """Per track: rows and distinct versions of the 13 feature values."""
    counted = (
        features.where(F.col("track_id").isNotNull())
        .groupBy("track_id", *FEATURE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return counted.groupBy("track_id").agg(
        F.sum("_rows").alias("feature_rows"), F.count(F.lit(1)).alias("versions")
    )
