"""Uplift and discount response models that estimate offer effects from past campaigns."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    lit,
    log1p,
    signum,
    transform,
    when,
)

from keepbook.drivers import DRIVER_FEATURES
from keepbook.models.linear import standardized
from keepbook.operators.features import LABEL, NUMERIC_FEATURES
from keepbook.sources.workspace import cached

# Prior scale of each coefficient type, in log-odds. The offer's main effect is effectively
# unpenalized, while its interactions with account features are regularized most strongly.
OFFER_SCALE = 10.0
FEATURE_SCALE = 0.15
INTERACTION_SCALE = 0.05

# Search bounds for the discount response parameters.
BASE_RISK_RANGE = (0.0001, 0.9999)
CEILING_RANGE = (0.0, 0.99)
CURVATURE_RANGE = (1.0, 50.0)


class ResponseFit(NamedTuple):
    """A fitted discount response curve. For empty input, all fields except the counts are None."""

    cases: int
    leavers: int
    base_risk: float | None = None
    uplift_ceiling: float | None = None
    curvature: float | None = None
    log_likelihood: float | None = None


def predict_uplift(train_df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``risk_without_offer``, ``risk_with_offer`` and their difference ``uplift``.

    ``train_df`` is a materialized set of randomized cases with features, ``is_holdout`` and the
    label. A single logistic regression is fitted on both arms, with a treatment effect that varies
    with the churn drivers. The holdout is small, so the difference between two separate models
    would be mostly noise.
    """
    num_rows, churn_rate = train_df.agg(count("*"), avg(LABEL)).first()
    arms = {"risk_without_offer": 0.0, "risk_with_offer": 1.0}
    if churn_rate in (None, 0, 1):
        scored_df = accounts.withColumns(dict.fromkeys(arms, lit(churn_rate or 0.0)))
    else:
        # Apply a signed log transform to compress the long tails of counts and monetary amounts.
        log_features = [signum(name) * log1p(F.abs(name)) for name in NUMERIC_FEATURES]
        is_annual = (col("billing_cycle") == "Annual").cast("int")
        inputs = array(*standardized(train_df, [*log_features, is_annual])).alias(
            "_inputs"
        )
        model = _fit_both_arms(
            train_df.select("is_holdout", LABEL, inputs), num_rows, churn_rate
        )
        scored_df = accounts.select("*", inputs)
        for name, treatment in arms.items():
            arm_df = model.transform(
                scored_df.withColumn("features", _design_vector(lit(treatment)))
            )
            scored_df = arm_df.withColumnRenamed("prediction", name).drop("features")
    uplift = col("risk_without_offer") - col("risk_with_offer")
    return scored_df.withColumn("uplift", uplift).drop("_inputs")


def fit_discount_response(df: DataFrame) -> ResponseFit:
    """Fit ``risk = base * (1 - ceiling * (1 - exp(-curvature * discount)))`` by maximum likelihood.

    The likelihood depends only on the total and churned counts per discount rate, which Spark
    aggregates. The rate's data type limits the collected result to 1,000 rows.
    """
    discount = when(col("is_holdout"), 0).otherwise(col("discount_rate")).cast("double")
    levels = (
        df.filter(discount >= 0)
        .groupBy(discount)
        .agg(count("*"), F.sum(LABEL))
        .collect()
    )
    if not levels:
        return ResponseFit(cases=0, leavers=0)
    discounts, counts, churned = np.array(sorted(levels), dtype=float).T
    curvatures = np.geomspace(*CURVATURE_RANGE, num=200)
    for _ in range(3):
        base, ceiling, log_lik = _profile_likelihood(
            curvatures, discounts, churned, counts - churned
        )
        best_idx = int(log_lik.argmax())
        best_fit = (
            base[best_idx],
            ceiling[best_idx],
            curvatures[best_idx],
            log_lik[best_idx],
        )
        neighbours = curvatures[max(best_idx - 1, 0) : best_idx + 2]
        curvatures = np.linspace(neighbours[0], neighbours[-1], num=41)
    return ResponseFit(int(counts.sum()), int(churned.sum()), *map(float, best_fit))


def _fit_both_arms(
    train_df: DataFrame, num_rows: int, churn_rate: float
) -> Transformer:
    """Fit a binomial GLM by Newton's method, which converges fast even on correlated features."""
    # Spark multiplies regParam by the labels' total variance; the scales assume a net penalty of 1.
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol=LABEL,
        regParam=1 / (num_rows * churn_rate * (1 - churn_rate)),
    )
    design = _design_vector((~col("is_holdout")).cast("double")).alias("features")
    with cached(train_df.select(design, LABEL)) as design_df:
        return regression.fit(design_df)


def _design_vector(treatment: Column) -> Column:
    """Build the feature vector, scaling each term to set its effective regularization strength."""
    drivers = [col("_inputs")[NUMERIC_FEATURES.index(name)] for name in DRIVER_FEATURES]
    offer_terms = array(
        treatment * OFFER_SCALE, *[treatment * INTERACTION_SCALE * x for x in drivers]
    )
    risk_terms = transform("_inputs", lambda value: value * FEATURE_SCALE)
    return array_to_vector(concat(risk_terms, offer_terms))


def _profile_likelihood(
    curvatures: np.ndarray,
    discounts: np.ndarray,
    churned: np.ndarray,
    retained: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the optimal base risk and ceiling, and their log-likelihood, for each curvature.

    For a fixed curvature the risk is linear in ``base`` and ``base * ceiling``, so the likelihood
    is unimodal and can be maximized by bisection on its derivatives.
    """
    response = 1 - np.exp(-np.outer(curvatures, discounts))
    shape = (len(curvatures), 1)

    def gradient(risk: np.ndarray, direction: np.ndarray) -> np.ndarray:
        return ((churned / risk - retained / (1 - risk)) * direction).sum(
            axis=1, keepdims=True
        )

    def fit_risk(ceiling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rel_risk = 1 - ceiling * response
        base = _bisect_maximum(
            lambda b: gradient(b * rel_risk, rel_risk), BASE_RISK_RANGE, shape
        )
        return base, base * rel_risk

    ceiling = _bisect_maximum(
        lambda c: gradient(fit_risk(c)[1], -response), CEILING_RANGE, shape
    )
    base, risk = fit_risk(ceiling)
    return (
        base[:, 0],
        ceiling[:, 0],
        np.log(risk) @ churned + np.log1p(-risk) @ retained,
    )


def _bisect_maximum(
    gradient: Callable[[np.ndarray], np.ndarray],
    bounds: tuple[float, float],
    shape: tuple[int, ...],
) -> np.ndarray:
    low, high = (np.full(shape, bound) for bound in bounds)
    for _ in range(40):
        middle = (low + high) / 2
        is_increasing = gradient(middle) > 0
        low = np.where(is_increasing, middle, low)
        high = np.where(is_increasing, high, middle)
    return (low + high) / 2
