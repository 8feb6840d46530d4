"""Predict a notebook run's duration and failure risk from features available at its start time."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    exp,
    expm1,
    greatest,
    hour,
    lit,
    log1p,
    posexplode,
    sin,
    struct,
    weekday,
    when,
    zeroifnull,
)

from lakescope.functions.times import moment, seconds_between
from lakescope.models.effects import AdditiveModel, Effect
from lakescope.operators.ordered import OrderedGroups, max_before, running_sum
from lakescope.operators.run_health import (
    filter_completed_runs,
    failed,
    filter_timed_successes,
)
from lakescope.session import materialize

DURATION_EFFECTS = (
    Effect(["notebook_name"], prior_rows=0),
    Effect(["hour"], prior_rows=20),
    Effect(["weekday"], prior_rows=20),
)

# Smoothing strength: after this many runs, a notebook's failure rate has the same weight as the overall rate.
PRIOR_RUNS = 10
# Exponential decay time constants for the last failure, in seconds: one for retries and one for outages.
DECAY_SECONDS = (900, 6 * 3600)


def predict_durations(log: DataFrame, train_before: datetime | str) -> DataFrame:
    """Return `predicted_sec` for successful runs from `train_before` onward, based on notebook, hour and weekday."""
    runs = filter_timed_successes(filter_completed_runs(log)).withColumns(
        {"hour": hour("start_time"), "weekday": weekday(col("start_time").cast("date"))}
    )
    is_train = col("start_time") < moment(train_before)
    model = AdditiveModel(
        runs.filter(is_train), log1p("duration_sec"), DURATION_EFFECTS
    )
    predicted_sec = greatest(expm1("prediction"), lit(0.0)).alias("predicted_sec")
    return model.predict(runs.filter(~is_train)).select(
        "log_id", "notebook_name", "duration_sec", predicted_sec
    )


def predict_failures(log: DataFrame, train_before: datetime | str) -> DataFrame:
    """Return `failure_risk` for runs from `train_before` onward, using logistic regression trained on earlier runs.

    Features are the start hour and the notebook's completed run history as of the start time: its failure rate
    and, if the last run failed, the time since that failure.
    """
    runs = materialize(_with_run_history(filter_completed_runs(log)))
    is_train = col("start_time") < moment(train_before)
    label = col("failed").cast("double").alias("label")
    overall_rate = runs.filter(is_train).agg(avg(label)).first()[0]
    risk = lit(overall_rate).cast("double")
    if overall_rate not in (None, 0, 1):
        features = _failure_features(overall_rate)
        train_df = runs.filter(is_train).select(
            label, array_to_vector(array(*features)).alias("features")
        )
        model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(train_df)
        logit = sum(
            (
                weight * x
                for weight, x in zip(model.coefficients.toArray().tolist(), features)
            ),
            model.intercept,
        )
        risk = 1 / (1 + exp(-logit))
    return runs.filter(~is_train & lit(overall_rate is not None)).select(
        "log_id", "notebook_name", "failed", risk.alias("failure_risk")
    )


def _with_run_history(runs: DataFrame) -> DataFrame:
    """Add the notebook's point-in-time history to each run, in a single pass over start and end events."""
    completed_at = when(col("end_time").isNotNull(), greatest("start_time", "end_time"))
    events = runs.select(
        "log_id",
        "notebook_name",
        failed().alias("failed"),
        posexplode(array("start_time", completed_at)).alias("ends", "at"),
    ).filter(col("at").isNotNull())
    is_end = col("ends") == 1
    events_with_history = OrderedGroups(
        events, ["notebook_name"], ["at", "ends", "log_id"]
    ).annotate(
        events,
        runs_before=running_sum("ends"),
        failures_before=running_sum((is_end & col("failed")).cast("int")),
        last=max_before(when(is_end, struct("at", "failed"))),
    )
    return events_with_history.filter(~is_end).withColumnRenamed("at", "start_time")


def _failure_features(overall_rate: float) -> list[Column]:
    smoothed_rate = (col("failures_before") + PRIOR_RUNS * overall_rate) / (
        col("runs_before") + PRIOR_RUNS
    )
    seconds_since_failure = when(
        col("last.failed"), seconds_between(col("last.at"), col("start_time"))
    )
    hour_angle = hour("start_time") * (math.tau / 24)
    return [
        F.log(smoothed_rate / (1 - smoothed_rate)),
        *[
            zeroifnull(exp(-seconds_since_failure / decay_seconds))
            for decay_seconds in DECAY_SECONDS
        ],
        sin(hour_angle),
        cos(hour_angle),
    ]
