"""Tests for campaign holdouts, sampling and offer uplift."""

import math

import numpy as np
import pandas as pd
import pytest

from keepbook.models.uplift import predict_uplift
from keepbook.operators.features import NUMERIC_FEATURES
from tests.comparing import records

ACTIVE_CUSTOMER_OFFERS_SQL = """
    SELECT offer_id, customer_id, is_holdout,
           coalesce(churn_date <= offered_on + 90, false)::INT AS churned_90d, offered_on
    FROM retention_offers JOIN subscriptions USING (customer_id)
    LEFT JOIN churn_events USING (customer_id)
    WHERE start_date <= offered_on AND coalesce(churn_date > offered_on, true)
"""


def observed_effect(samples: pd.DataFrame) -> float:
    return (
        samples.churned_90d[samples.is_holdout].mean()
        - samples.churned_90d[~samples.is_holdout].mean()
    )


def test_predicted_uplift_correlates_with_treatment_effect(spark):
    rng, num_rows = np.random.default_rng(2), 30_000
    samples = pd.DataFrame(
        rng.random((num_rows, len(NUMERIC_FEATURES))), columns=NUMERIC_FEATURES
    )
    samples = samples.assign(
        billing_cycle="Monthly", is_holdout=rng.random(num_rows) < 0.2
    )
    effect = 0.25 * samples.late_payment_rate_180d
    samples["churned_90d"] = (
        rng.random(num_rows) < 0.35 - effect * ~samples.is_holdout
    ).astype(int)
    train_df, test_df = (
        spark.createDataFrame(split) for split in (samples[:20_000], samples[20_000:])
    )
    predicted = predict_uplift(train_df, test_df).toPandas()
    is_high_uplift = predicted.uplift > predicted.uplift.median()
    assert predicted.uplift.corr(predicted.late_payment_rate_180d) > 0.8
    assert observed_effect(predicted[is_high_uplift]) > observed_effect(
        predicted[~is_high_uplift]
    )
