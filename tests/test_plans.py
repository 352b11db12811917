"""Physical-plan checks over every read-only query of the library."""

import inspect

import pytest

from playlake.plans import building_blocks, charts, features, increments, ingest, listening, models, sketches, stage, standin

MODULES = [models, increments, listening, charts, features, stage, sketches, standin, ingest, building_blocks]
# Queries that write files as part of the job are checked by their own tests.
WRITES = {
    "ingest_top_tracks",
    "ingest_top_tracks_clock_time",
    "sink_dated_batches",
    "sink_materialized_profile",
    "dedupe_raw_top_tracks",
    "dedupe_plays",
}


def read_only_queries():
    found = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in WRITES:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "root"]:
                found.append((f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn))
    return found


QUERIES = read_only_queries()


def test_every_module_contributes():
    assert len(QUERIES) > 60


@pytest.mark.parametrize("name,fn", QUERIES, ids=[q[0] for q in QUERIES])
def test_plan_has_no_cross_join_or_row_udf(spark, sf001, name, fn):
    plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan, name
    assert "BroadcastNestedLoopJoin" not in plan, name
    assert "BatchEvalPython" not in plan, name
    if not name.startswith("sketches.approx_heavy"):
        assert "MapInPandas" not in plan and "ArrowEvalPython" not in plan, name
