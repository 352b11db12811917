import json
import sys

from pyspark import cloudpickle

from playlake.plans.remote import fetch_top_tracks
from playlake.schemas import TOP_TRACK_RESPONSES

# The transport below runs in Python workers, which may not see this folder.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def made_up_service(key, params, timeout):
    """A made-up service for the test: listener 2 is refused, listener 3 breaks the connection."""
    if key == "2":
        return 429, "{}", "429 Too Many Requests"
    if key == "3":
        raise ConnectionError("reset")
    return 200, json.dumps({"items": [], "asked": [key, params["time_range"], params["limit"]]}), None


def test_top_tracks_are_fetched_once_per_opted_in_listener_and_errors_stay(spark):
    listeners = spark.createDataFrame(
        [(1, True), (1, True), (2, True), (3, True), (4, False), (5, None)], "listener_id long, top_tracks_opt_in boolean"
    )
    got = fetch_top_tracks(listeners, made_up_service, time_range="long_term", limit=50)
    assert got.columns == TOP_TRACK_RESPONSES.fieldNames()
    rows = {r["listener_id"]: r for r in got.collect()}
    assert got.count() == 3 and sorted(rows) == [1, 2, 3]
    assert json.loads(rows[1]["body"])["asked"] == ["1", "long_term", 50] and rows[1]["error"] is None
    assert (rows[2]["http_status"], rows[2]["error"]) == (429, "429 Too Many Requests")
    assert rows[3]["http_status"] is None and "reset" in rows[3]["error"]
    assert all((r["time_range"], r["request_limit"]) == ("long_term", 50) for r in rows.values())
