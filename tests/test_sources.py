import datetime as dt
import os

from playlake.plans.features import typed_csv
from playlake.schemas import TOP_TRACK_RESPONSES
from playlake.sources.catalog import register_tables, source_table
from playlake.sources.files import read_feature_csv, read_json_records
from playlake.sources.tables import read_table


def test_feature_csv_binds_columns_by_header(spark, scratch_dir):
    path = os.path.join(scratch_dir, "features.csv")
    # Made-up fallback file: columns out of order, an extra column, a stray
    # header line, blanks around an id, NaN, exponent and unparsable text.
    with open(path, "w") as fh:
        fh.write("energy,track_id,extra,danceability,key,duration_ms,tempo\n")
        fh.write('0.5, abc ,"x, y",0.25,4,2e5,NaN\n')
        fh.write("energy,track_id,extra,danceability,key,duration_ms,tempo\n")
        fh.write("oops,def,,1e-1,4.0,,120\n")
    rows = {r["track_id"]: r for r in typed_csv(read_feature_csv(spark, path)).collect()}
    assert set(rows) == {"abc", "def"}
    assert rows["abc"]["energy"] == 0.5 and rows["abc"]["danceability"] == 0.25
    assert rows["abc"]["key"] == 4 and rows["abc"]["duration_ms"] == 200000 and rows["abc"]["tempo"] is None
    assert rows["abc"]["valence"] is None
    assert rows["def"]["energy"] is None and rows["def"]["danceability"] == 0.1 and rows["def"]["key"] == 4
    assert rows["def"]["tempo"] == 120.0


def test_json_records_keep_declared_fields(spark, scratch_dir):
    path = os.path.join(scratch_dir, "records.json")
    # Records made up for the test: one with an extra field, one missing most.
    with open(path, "w") as fh:
        fh.write('{"response_id": 1, "listener_id": 2, "requested_at": "2025-01-02T03:04:05.123456", "other": 9}\n')
        fh.write('{"response_id": 3, "body": "{}"}\n')
    rows = read_json_records(spark, path, TOP_TRACK_RESPONSES).orderBy("response_id").collect()
    assert rows[0]["requested_at"] == dt.datetime(2025, 1, 2, 3, 4, 5, 123456)
    assert rows[1]["listener_id"] is None and rows[1]["body"] == "{}"
    assert read_json_records(spark, path, TOP_TRACK_RESPONSES).columns == TOP_TRACK_RESPONSES.fieldNames()


def test_source_tables_by_logical_name(spark, sf001):
    register_tables(spark, sf001, "srcnames_raw", ["top_tracks", "audio_features"])
    scanned = source_table(spark, "srcnames_raw", "top_tracks")
    assert scanned.count() == read_table(spark, sf001, "top_tracks").count()
    assert scanned.columns == read_table(spark, sf001, "top_tracks").columns
