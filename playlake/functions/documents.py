"""Expressions over JSON response bodies held as text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.schemas import FEATURE_DOCUMENT, TOP_TRACKS_DOCUMENT


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(body: str | Column) -> Column:
    """True when the text parses as a JSON object (``{}`` included).

    Truncated JSON, HTML, ``null``, arrays, empty and null text are false.
    """
    return F.json_object_keys(_col(body)).isNotNull()


def parse_top_tracks_document(body: str | Column) -> Column:
    """Parse a top-tracks body; only ``items`` and the item fields are read."""
    return F.from_json(_col(body), TOP_TRACKS_DOCUMENT)


def parse_feature_document(body: str | Column) -> Column:
    """Parse a feature-lookup body into its 13 features, by field name."""
    return F.from_json(_col(body), FEATURE_DOCUMENT)


def artist_names(artists: str | Column) -> Column:
    """Join the non-null artist names of an item with ``", "`` in order.

    An item with no artists, or only unnamed ones, gives ``""``.
    """
    names = F.transform(_col(artists), lambda a: a["name"])
    return F.coalesce(F.array_join(names, ", "), F.lit(""))


def whole_number(value: str | Column) -> Column:
    """Round to a whole number, halves away from zero, as a bigint; null for
    values that no bigint can hold."""
    return F.round(_col(value), 0).try_cast("bigint")
