"""Queries that run their write step and return what they wrote."""

import pytest

from oracle import assert_same_rows
from playlake.plans import charts, features, jobs, listening, stage

CASES = [
    (jobs.enrich_features_job, features.ENRICH_AUDIO_FEATURES_SQL),
    (jobs.csv_enrichment_job, features.ENRICH_FROM_FEATURE_CSV_SQL),
    (jobs.quarantine_job, stage.QUARANTINE_STAGE_ROWS_SQL),
    (jobs.feature_dimension_job, features.LATEST_AUDIO_FEATURES_SQL),
    (jobs.csv_fill_job, features.UPSERT_CSV_FEATURES_SQL),
    (jobs.attribute_history_job, charts.TRACK_ATTRIBUTE_VERSIONS_SQL),
    (listening.dedupe_plays, listening.DEDUPE_PLAYS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_output_matches_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(query(spark, root), sql, root)
