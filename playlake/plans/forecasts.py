"""Forecasts of what listeners will do next, learned from the play log.

* ``listener_activity_forecast`` - plays of each listener in the next 28
  days, to spot those about to fall silent.

The log is cut into periods counted back from the moment of the forecast.
Each earlier period serves as a past forecast whose outcome is known by now:
the model learns from what had arrived at its start and what came after.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.calendar import micros_between, ntz_literal
from playlake.session import ensure_checkpoint_dir, new_workspace
from playlake.sources.tables import read_table

PERIOD_DAYS = 28
# Past forecasts to learn from: 13 periods are a year, so every season counts once.
PAST_FORECASTS = 13
# Periods over which a listener's habits are averaged.
HABITS = [1, 3, 13]
FORECAST_COLUMNS = ["listener_id", "previous_plays", "actual_plays", "predicted_plays"]


def _periods_back(as_of: dt.datetime, ts: str, days: int) -> Column:
    """0 for the ``days`` days before ``as_of``, 1 for those before; -1 for the days after."""
    return F.floor((micros_between(ntz_literal(as_of), ts) - 1) / F.lit(days * 86_400_000_000)).cast("int")


def activity_history(plays: DataFrame, as_of: dt.datetime, days: int = PERIOD_DAYS, past: int = PAST_FORECASTS) -> DataFrame:
    """What was known of each listener at ``as_of`` and at the start of each
    of the ``past`` periods before, and the plays that followed.

    One row per listener and ``start`` (in periods before ``as_of``) with a
    play played and received by then.  ``plays_<n>`` is the mean a period over
    the last ``n`` (fewer for newer listeners), ``silent`` the days since the
    last play, ``last_period`` the plays of the latest one and ``next_plays``
    those of the period that follows; for past starts it counts only what had
    arrived by ``as_of``.  Exact repeated rows count once; plays without a
    listener are left out.
    """
    ago = F.lit(days * 86_400_000_000)
    # Periods, not plays, are spread over the starts they count for.
    counts = (
        plays.where(F.col("listener_id").isNotNull()).distinct()
        .select("listener_id", "played_at", _periods_back(as_of, "played_at", days).alias("played"),
                F.coalesce(_periods_back(as_of, "received_at", days), F.lit(-1)).alias("received"))
        .where("played >= -1")
        .groupBy("listener_id", "played", F.greatest(F.least("played", "received"), F.lit(-1)).alias("known"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("played_at").alias("first"), F.max("played_at").alias("last"))
    )
    before = F.transform(F.sequence(F.lit(0), F.least("known", F.lit(past))), lambda s: F.struct(s.alias("start"), F.lit(False).alias("after")))
    outcome = F.array(F.struct((F.col("played") + 1).alias("start"), F.lit(True).alias("after")))
    counted = (F.col("played") == -1) | ((F.col("known") >= 0) & (F.col("played") < past))
    none = F.expr("cast(array() as array<struct<start:int,after:boolean>>)")
    spread = counts.withColumn("use", F.explode(F.concat(
        F.when(F.col("known") >= 0, before).otherwise(none), F.when(counted, outcome).otherwise(none)
    ))).select("*", "use.*")
    earlier = ~F.col("after")
    age = F.col("played") - F.col("start")
    rows = spread.groupBy("listener_id", "start").agg(
        *[F.sum(F.when(earlier & (age < n), F.col("n")).otherwise(0)).alias(f"sum_{n}") for n in HABITS],
        F.max(F.when(earlier, age)).alias("oldest"),
        F.max(F.when(earlier, F.col("last"))).alias("last"),
        F.sum(F.when(earlier & (age < 1), F.col("n")).otherwise(0)).alias("last_period"),
        F.sum(F.when(F.col("after"), F.col("n")).otherwise(0)).alias("next_plays"),
    ).where("oldest is not null")
    silent = (micros_between(ntz_literal(as_of), "last") - F.col("start") * ago) / F.lit(86_400_000_000.0)
    return rows.select(
        "listener_id", "start", "last_period", "next_plays", silent.alias("silent"),
        *[(F.col(f"sum_{n}") / F.least(F.lit(n), F.col("oldest") + 1)).alias(f"plays_{n}") for n in HABITS],
    )


def activity_pipeline() -> Pipeline:
    """A Poisson model of the next period's plays.

    Its inputs are logarithms, so that the expected count is a product of
    powers of past counts: never negative, and in proportion for listeners who
    play much and little.
    """
    inputs = ["log_silent", *[f"log_{n}" for n in HABITS]]
    return Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="_x"),
        GeneralizedLinearRegression(family="poisson", link="log", featuresCol="_x", labelCol="next_plays",
                                    predictionCol="predicted_plays", regParam=1e-3, maxIter=50),
    ])


def _with_logs(history: DataFrame) -> DataFrame:
    return history.select(
        "*", F.log1p("silent").alias("log_silent"),
        *[F.log(F.col(f"plays_{n}") + F.lit(0.25)).alias(f"log_{n}") for n in HABITS],
    )


def forecast_activity(plays: DataFrame, as_of: dt.datetime) -> tuple[PipelineModel | None, DataFrame]:
    """The fitted model, and a forecast for every listener with a play by ``as_of``.

    A log without a completed past forecast (all plays are of the last period)
    teaches nothing: there is no model then, and the forecast is that the last
    period repeats.
    """
    ensure_checkpoint_dir(plays.sparkSession)
    history = _with_logs(activity_history(plays, as_of)).checkpoint()
    past, now = history.where("start > 0"), history.where("start = 0")
    if past.where("next_plays > 0").isEmpty():
        model, scored = None, now.withColumn("predicted_plays", F.col("last_period").cast("double"))
    else:
        model = activity_pipeline().fit(past)
        scored = model.transform(now)
    return model, scored.select(
        "listener_id", F.col("last_period").alias("previous_plays"), F.col("next_plays").alias("actual_plays"), "predicted_plays"
    )


def run_activity_forecast(plays: DataFrame, as_of: dt.datetime, workspace: str) -> DataFrame:
    """Forecast, store the model and the forecast under ``workspace`` (a new
    folder) and return the stored forecast."""
    model, forecast = forecast_activity(plays, as_of)
    if model is not None:
        model.write().save(f"{workspace}/models/listener_activity")
    forecast.write.mode("errorifexists").parquet(f"{workspace}/inter/listener_activity_forecast")
    return plays.sparkSession.read.parquet(f"{workspace}/inter/listener_activity_forecast")


def listener_activity_forecast(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2024, 12, 4)) -> DataFrame:
    """Plays of each listener in the 28 days from ``as_of``: forecast, actual
    and those of the 28 days before."""
    return run_activity_forecast(read_table(spark, root, "plays"), as_of, new_workspace(spark, "activity"))


# The counted columns of the forecast; the predicted one comes from the model.
COUNTED_ACTIVITY_SQL = """
with p as (select distinct * from plays where listener_id is not null),
known as (
  select listener_id, count(*) filter (where played_at >= timestamp '2024-12-04' - interval 28 day) as previous_plays
  from p where played_at < timestamp '2024-12-04' and received_at < timestamp '2024-12-04' group by listener_id
), next as (
  select listener_id, count(*) as actual_plays from p
  where played_at >= timestamp '2024-12-04' and played_at < timestamp '2024-12-04' + interval 28 day group by listener_id
)
select listener_id, previous_plays, coalesce(actual_plays, 0) as actual_plays from known left join next using (listener_id)
"""
