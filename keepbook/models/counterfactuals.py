"""Counterfactual reason codes: the drop in churn risk when one driver is set to a healthy value.

Scores, explanations and economics are all computed row by row, so no shuffle is needed.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline_outer,
    least,
    lit,
    struct,
    transform,
    when,
)

from keepbook.drivers import DRIVER_FEATURES, DRIVERS, Driver
from keepbook.models.churn import ChurnModel
from keepbook.models.encoding import encode_numeric_feature
from keepbook.models.whatif import with_scenario_probabilities
from keepbook.operators.book import with_economics, with_reasons
from keepbook.settings import GROSS_MARGIN
from keepbook.sources.schemas import SCORED_CUSTOMERS


def score_driver_counterfactuals(model: ChurnModel, snapshot: DataFrame) -> DataFrame:
    """Return one row per account and driver, rescored with only that driver at its healthy value."""
    probability = col("probability")
    scenarios = [
        struct(
            lit(driver.feature).alias("feature"),
            col(driver.feature).cast("double").alias("current_value"),
            _counterfactual_value(model, driver).alias("swapped_value"),
            probability,
            col("probabilities")[index].alias("swapped_probability"),
        )
        for index, driver in enumerate(DRIVERS, start=1)
    ]
    return (
        _with_probabilities(model, snapshot)
        .select("customer_id", inline_outer(array(*scenarios)))
        .withColumn("contribution", col("probability") - col("swapped_probability"))
    )


def score_and_explain(
    model: ChurnModel, snapshot: DataFrame, gross_margin: Decimal | float = GROSS_MARGIN
) -> DataFrame:
    """Build the scored customers table for one snapshot, with reason codes and economics."""
    probability = col("probability")
    contributions = transform(
        F.slice("probabilities", 2, len(DRIVERS)),
        lambda counterfactual, index: struct(
            (index + 1).alias("driver_order"),
            (probability - counterfactual).alias("contribution"),
        ),
    )
    scored = _with_probabilities(model, snapshot).withColumn(
        "contributions", contributions
    )
    enriched = with_economics(with_reasons(scored), "probability", gross_margin)
    return enriched.withColumnRenamed("snapshot_date", "scored_at").select(
        *SCORED_CUSTOMERS.columns
    )


def _with_probabilities(model: ChurnModel, snapshot: DataFrame) -> DataFrame:
    replacements = [lit(0.0)] * model.encoding.width
    for driver in DRIVERS:
        index = model.encoding.features.index(driver.feature)
        replacements[index] = encode_numeric_feature(
            _counterfactual_value(model, driver)
        )
    predictions = model.predict_inputs(model.encoding.encode(snapshot), "probability")
    return with_scenario_probabilities(
        predictions, model, DRIVER_FEATURES, array(*replacements)
    )


def _counterfactual_value(model: ChurnModel, driver: Driver) -> Column:
    """Return the better of the driver's current and healthy values, preserving nulls.

    This prevents an already healthy driver from being reported as a risk factor.
    """
    current = col(driver.feature).cast("double")
    healthy = lit(model.healthy_values[driver.feature]).cast("double")
    counterfactual = (least if driver.higher_is_worse else greatest)(current, healthy)
    return when(current.isNotNull(), counterfactual)
