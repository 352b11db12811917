import pytest

from oracle import assert_same_rows
from playlake.plans import tastes


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_matches_equal_all_pairs(spark, request, which):
    root = request.getfixturevalue(which)
    assert assert_same_rows(tastes.listener_taste_matches(spark, root), tastes.LISTENER_TASTE_MATCHES_SQL, root) > 0


def test_close_matches_are_found_without_joining_on_a_hit(spark):
    """Made-up listeners in circles of friends who all know one hit."""
    rows = [(i, t) for i in range(120) for t in ["hit", f"own{i}", *[f"circle{i // 12}-{k}" for k in range(8)]]]
    found = tastes.taste_matches(spark.createDataFrame(rows, "listener_id long, track_id string")).collect()
    assert len(found) == 1200 and all(r.listener_id // 12 == r.match_id // 12 and r.shared_tracks == 9 for r in found)
    assert tastes.taste_matches(spark.createDataFrame([], "listener_id long, track_id string")).count() == 0
