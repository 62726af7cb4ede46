"""Interpretable complements to the boosted model: logistic and Cox regression."""

import math
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_if,
    exp,
    expm1,
    expr,
    lit,
    stddev_pop,
    struct,
)

from keepbook.operators.features import LABEL
from keepbook.session import estimate_partition_count
from keepbook.sources.workspace import cached

# L2 regularization: the weight of the squared coefficients added to the mean loss.
PENALTY = 0.005

MAX_NEWTON_STEPS = 100
STEP_TOLERANCE = 1e-7


class CoxFit(NamedTuple):
    """A fitted Cox proportional hazards model.

    ``weight`` is a column expression for an account's hazard relative to the average training
    account. ``baseline`` is the Breslow hazard of that average account on each churn event date.
    """

    ratios: Mapping[str, float]
    weight: Column
    baseline: Mapping[date, float]

    def chance_by(self, day: date) -> Column:
        """Return the churn probability over a horizon equal to the study's duration at ``day``."""
        cum_hazard = sum(
            hazard for event_day, hazard in self.baseline.items() if event_day <= day
        )
        return -expm1(-cum_hazard * self.weight) if cum_hazard else lit(0.0)


def standardized(df: DataFrame, cols: Sequence[Column]) -> list[Column]:
    """Return each column's z-score over ``df``, with 0 for nulls and constant columns."""
    cols = [col.cast("double") for col in cols]
    stats = df.agg(
        *[struct(avg(c), stddev_pop(c), F.min(c) < F.max(c)) for c in cols]
    ).first()
    return [
        coalesce((col - mean) / stddev, lit(0.0)) if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(cols, stats)
    ]


def odds_ratios(
    snapshot: DataFrame, features: Sequence[str]
) -> Mapping[str, float | None]:
    """Return each feature's churn odds ratio per standard deviation, plus the 'intercept' odds.

    All values are None unless the materialized ``snapshot`` has both churned and retained accounts.
    """
    terms = [*features, "intercept"]
    num_rows, churn_rate = snapshot.agg(count("*"), avg(LABEL)).first()
    if churn_rate in (None, 0, 1):
        return dict.fromkeys(terms)
    inputs = array(*standardized(snapshot, [F.col(name) for name in features]))
    regression = LogisticRegression(
        labelCol=LABEL,
        regParam=2 * PENALTY,
        standardization=False,
        tol=1e-13,
        maxIter=500,
    )
    train_df = snapshot.select(array_to_vector(inputs).alias("features"), LABEL)
    model = regression.fit(
        train_df.coalesce(estimate_partition_count(snapshot.sparkSession, num_rows))
    )
    return dict(
        zip(terms, map(math.exp, [*model.coefficients.toArray(), model.intercept]))
    )


def fit_hazards(survival_df: DataFrame, features: Sequence[str]) -> CoxFit:
    """Fit a Cox model on standardized features, using Breslow's method for ties.

    Rows of the materialized ``survival_df`` share a start date, and have a ``last_day`` and an
    ``exited`` event indicator. Each Newton step is one Spark aggregation of weighted moments by
    ``last_day``, so the collected result grows with the study's length, not the number of accounts.
    """
    inputs = [lit(1.0), *standardized(survival_df, [F.col(name) for name in features])]
    input_cols = [col.alias(f"x{slot}") for slot, col in enumerate(inputs)]
    with cached(survival_df.select("last_day", "exited", *input_cols)) as train_df:
        coefficients = np.zeros(len(features))
        loss, step = _cox_newton_step(train_df, coefficients)
        for _ in range(MAX_NEWTON_STEPS):
            if np.abs(step).max() < STEP_TOLERANCE:
                return _build_cox_fit(
                    train_df, dict(zip(features, inputs[1:])), coefficients + step
                )
            trial_loss, trial_step = _cox_newton_step(train_df, coefficients + step)
            if trial_loss <= loss + 1e-12:
                coefficients, loss, step = coefficients + step, trial_loss, trial_step
            else:
                step = step / 2
    raise ArithmeticError(f"The hazards did not converge in {MAX_NEWTON_STEPS} steps.")


def _build_cox_fit(
    train_df: DataFrame, inputs: Mapping[str, Column], coefficients: np.ndarray
) -> CoxFit:
    daily_stats = _daily_moments(train_df, coefficients)
    risk_set_weights = np.cumsum([day.moments[0] for day in daily_stats])
    return CoxFit(
        dict(zip(inputs, map(math.exp, coefficients))),
        exp(sum(col * float(beta) for col, beta in zip(inputs.values(), coefficients))),
        {
            day.last_day: day.exits / float(weight)
            for day, weight in zip(daily_stats, risk_set_weights)
            if day.exits
        },
    )


def _cox_newton_step(
    train_df: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the penalized loss and the Newton step at ``coefficients``."""
    num_features = len(coefficients)
    daily_stats = _daily_moments(train_df, coefficients)
    events = np.array([day.exits for day in daily_stats], dtype=float)
    if not events.any():
        return 0.0, -coefficients
    # The first input is 1, so each matrix holds the total weight and the first and second moments.
    moments = np.zeros((len(daily_stats), num_features + 1, num_features + 1))
    row, column = np.triu_indices(num_features + 1)
    moments[:, row, column] = moments[:, column, row] = [
        day.moments for day in daily_stats
    ]
    if not np.isfinite(moments).all():
        return math.inf, np.zeros(num_features)
    at_risk = np.cumsum(moments, axis=0)
    weight = at_risk[:, 0, 0]
    mean = at_risk[:, 0, 1:] / weight[:, None]
    covariance = (
        at_risk[:, 1:, 1:] / weight[:, None, None] - mean[:, :, None] * mean[:, None, :]
    )
    event_input_sums = np.sum([day.exit_inputs for day in daily_stats], axis=0)
    total = sum(day.accounts for day in daily_stats)

    loss = (events @ np.log(weight) - event_input_sums @ coefficients) / total
    gradient = (events @ mean - event_input_sums) / total + 2 * PENALTY * coefficients
    hessian = np.tensordot(events, covariance, axes=1) / total + 2 * PENALTY * np.eye(
        num_features
    )
    return loss + PENALTY * coefficients @ coefficients, -np.linalg.solve(
        hessian, gradient
    )


def _daily_moments(train_df: DataFrame, coefficients: np.ndarray) -> list[Row]:
    """Collect event counts and hazard-weighted cross-product sums by ``last_day``, latest first."""
    slots = range(1, len(coefficients) + 1)
    hazard = exp(
        sum(F.col(f"x{slot}") * float(beta) for slot, beta in zip(slots, coefficients))
    )
    event_input_sums = [expr(f"sum(if(exited, x{slot}, 0))") for slot in slots]
    pairs = zip(*np.triu_indices(len(coefficients) + 1))
    moments = [expr(f"sum(hazard * x{row} * x{column})") for row, column in pairs]
    daily_df = (
        train_df.withColumn("hazard", hazard)
        .groupBy("last_day")
        .agg(
            count("*").alias("accounts"),
            count_if("exited").alias("exits"),
            array(*event_input_sums).alias("exit_inputs"),
            array(*moments).alias("moments"),
        )
    )
    return sorted(daily_df.collect(), key=lambda day: day.last_day, reverse=True)
