"""Declared schemas of the tables and documents the jobs read and write.

Every reader binds columns by name against these schemas, so a file whose
columns come in another order, or whose types drifted, still loads the same.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 audio features of a track, in table order.
FEATURE_COLUMNS = [
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "duration_ms",
    "time_signature",
]

# Features held as whole numbers; the others are doubles.
INT_FEATURES = {"key", "mode", "time_signature"}
LONG_FEATURES = {"duration_ms"}

# Features that are ratios in [0, 1].
RATIO_FEATURES = [
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
]


def feature_type(name: str) -> T.DataType:
    if name in INT_FEATURES:
        return T.IntegerType()
    if name in LONG_FEATURES:
        return T.LongType()
    return T.DoubleType()


FEATURE_FIELDS = [T.StructField(c, feature_type(c)) for c in FEATURE_COLUMNS]

# Raw table of top tracks: one row per track per snapshot.
TOP_TRACKS = T.StructType(
    [
        T.StructField("track_name", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("artists_name", T.StringType()),
        T.StructField("popularity", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("listener_id", T.LongType()),
    ]
)

# Column order of rows appended by the loaders.
LOADED_TOP_TRACKS = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("artists_name", T.StringType()),
        T.StructField("popularity", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Raw table of audio features: one row per looked-up track and snapshot.
AUDIO_FEATURES = T.StructType(
    [T.StructField("track_id", T.StringType())]
    + FEATURE_FIELDS
    + [T.StructField("loaded_at", T.TimestampNTZType())]
)

# A landed batch file: the flattened items of one response.
LANDED_FILE = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("artists_name", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("popularity", T.LongType()),
    ]
)

# The part of a top-tracks response document that the jobs read.  As in
# feature documents, popularity is read as JSON text and cast afterwards.
TOP_TRACKS_DOCUMENT = T.StructType(
    [
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("popularity", T.StringType()),
                        T.StructField(
                            "artists",
                            T.ArrayType(T.StructType([T.StructField("name", T.StringType())])),
                        ),
                    ]
                )
            ),
        )
    ]
)

# A feature lookup document: the 13 features, read by name.  Numbers are
# read as their JSON text and cast afterwards, so a value that drifted to a
# string, or one that does not parse, nulls that field instead of the whole
# document.
FEATURE_DOCUMENT = T.StructType(
    [T.StructField(c, T.StringType()) for c in FEATURE_COLUMNS]
)

# A recorded request/response pair of the top-tracks endpoint.
TOP_TRACK_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("listener_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("time_range", T.StringType()),
        T.StructField("request_limit", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# A recorded feature lookup.
FEATURE_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

PLAYS = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("played_at", T.TimestampNTZType()),
        T.StructField("ms_played", T.LongType()),
        T.StructField("client", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

LISTENERS = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("signed_up_at", T.TimestampNTZType()),
        T.StructField("top_tracks_opt_in", T.BooleanType()),
    ]
)

# Columns of the fallback feature CSV, all text, in the file's usual order.
FEATURE_CSV_COLUMNS = [
    "track_id",
    "track_name",
    "artists",
    "genre",
    "popularity",
    "tempo",
    "energy",
    "danceability",
    "loudness",
    "valence",
    "acousticness",
    "instrumentalness",
    "liveness",
    "speechiness",
    "key",
    "mode",
    "duration_ms",
    "time_signature",
]

FEATURE_CSV = T.StructType([T.StructField(c, T.StringType()) for c in FEATURE_CSV_COLUMNS])

# Staged records as a table: one row per record with its file's key.
STAGED_TOP_TRACKS = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("listener_id", T.LongType()),
        T.StructField("artists_name", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("file_modified_at", T.TimestampNTZType()),
    ]
)

# Columns of a snapshot audio profile.
PROFILE_MEASURES = [
    "avg_popularity",
    "avg_danceability",
    "avg_energy",
    "avg_loudness",
    "avg_speechiness",
    "avg_tempo",
    "avg_liveness",
    "avg_duration_seconds",
]
