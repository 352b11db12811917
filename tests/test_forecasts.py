import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from oracle import assert_same_rows
from playlake.plans import forecasts
from playlake.schemas import PLAYS
from playlake.sources.tables import read_table

AS_OF = dt.datetime(2024, 12, 4)


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_forecast_counts_match_sql_and_beat_the_last_period(spark, request, which):
    root = request.getfixturevalue(which)
    got = forecasts.listener_activity_forecast(spark, root)
    assert got.columns == forecasts.FORECAST_COLUMNS
    assert assert_same_rows(got.drop("predicted_plays"), forecasts.COUNTED_ACTIVITY_SQL, root) > 0
    assert got.where("predicted_plays is null or predicted_plays < 0 or isnan(predicted_plays)").isEmpty()
    model, repeated = got.agg(*[F.avg(F.abs(F.col(c) - F.col("actual_plays"))) for c in ("predicted_plays", "previous_plays")]).first()
    assert model < repeated


def test_forecast_learns_only_from_what_was_known(spark, sf001):
    plays = read_table(spark, sf001, "plays")
    known = plays.where((F.col("played_at") < F.lit(AS_OF)) & (F.col("received_at") < F.lit(AS_OF)))
    whole, part = (
        {r.listener_id: r.predicted_plays for r in forecasts.forecast_activity(p, AS_OF)[1].collect()} for p in (plays, known)
    )
    assert whole == pytest.approx(part)


def test_stored_model_can_be_loaded(spark, sf001, scratch_dir):
    forecasts.run_activity_forecast(read_table(spark, sf001, "plays"), AS_OF, scratch_dir)
    assert len(PipelineModel.load(f"{scratch_dir}/models/listener_activity").stages) == 2


def test_history_counts_by_arrival(spark):
    """Made-up plays of one listener around two period starts."""
    day = lambda n: AS_OF - dt.timedelta(days=n)
    rows = [
        (1, "a", day(0), 1, "x", day(0)),        # after the moment of the forecast
        (1, "a", day(28), 1, "x", day(28)),      # first moment of the last period
        (1, "a", day(30), 1, "x", day(5)),       # received a period late
        (1, "a", day(40), 1, "x", day(40)),
        (1, "a", day(40), 1, "x", day(40)),      # repeated
        (None, "a", day(3), 1, "x", day(3)),
        (2, "a", day(3), 1, "x", None),          # never received
    ]
    got = forecasts.activity_history(spark.createDataFrame(rows, PLAYS), AS_OF).orderBy("start").collect()
    assert [(r.listener_id, r.start, r.last_period, r.next_plays) for r in got] == [(1, 0, 1, 1), (1, 1, 1, 1)]
    assert [r.plays_3 for r in got] == [1.5, 1.0] and [r.silent for r in got] == [28.0, 12.0]


def test_short_and_empty_logs(spark):
    rows = [(1, "a", AS_OF - dt.timedelta(days=1), 1, "x", AS_OF - dt.timedelta(days=1))]
    model, got = forecasts.forecast_activity(spark.createDataFrame(rows, PLAYS), AS_OF)
    assert model is None and [tuple(r) for r in got.collect()] == [(1, 1, 0, 1.0)]
    assert forecasts.forecast_activity(spark.createDataFrame([], PLAYS), AS_OF)[1].count() == 0
