"""Shapley values: additive per-feature contributions to each account's churn risk.

Values are exact for the trees, using the training rows in each branch as the background
distribution (Lundberg et al., "From local explanations to global understanding with explainable AI
for trees", 2020). Each fold's values are then rescaled from the trees' margin to its calibrated
probability, so that ``baseline + sum(values)`` equals the model's prediction.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    col,
    lit,
    posexplode_outer,
    sort_array,
)

from keepbook.models.churn import ChurnModel
from keepbook.models.whatif import assert_scores_match, load_forests
from keepbook.session import estimate_partition_count

# Explaining one account costs about as much as shuffling a few hundred, so use small partitions.
MIN_ACCOUNTS_PER_TASK = 1_000


def shapley_values(model: ChurnModel, snapshot: DataFrame) -> DataFrame:
    """Explain a materialized snapshot with one row per account and feature, ranked per account."""
    spark = snapshot.sparkSession
    features = list(model.encoding.features)
    forests = load_forests(spark, model)
    fold_baselines = [
        float(forest.probability(forest.mean_margin)) for forest in forests
    ]
    baseline = lit(float(np.mean(fold_baselines or model.base_rate)))
    width = model.encoding.width
    fold_slots = [model.encoding.slots(fold) for fold in range(len(forests))]

    @arrow_udf("array<double>")
    def explain(batch: pa.Array) -> pa.Array:
        inputs = batch.flatten().to_numpy().reshape(-1, width).T
        values = np.zeros((len(features), len(batch)))
        for forest, slots in zip(forests, fold_slots):
            values += forest.as_probability(forest.shapley(inputs[slots])) / len(
                forests
            )
        return pa.array(list(values.T), pa.list_(pa.float64()))

    num_partitions = estimate_partition_count(
        spark, snapshot.count(), MIN_ACCOUNTS_PER_TASK
    )
    encoded_df = model.encoding.encode(snapshot).select("customer_id", "inputs")
    entries = arrays_zip(col("values").alias("value"), lit(features).alias("feature"))
    ranked_entries = posexplode_outer(sort_array(entries, asc=False)).alias(
        "place", "entry"
    )
    reconstructed = aggregate("values", baseline, lambda acc, x: acc + x)
    probability = assert_scores_match(
        reconstructed, col("probability"), col("probability")
    )
    return (
        model.predict_inputs(
            encoded_df.repartition(num_partitions, "customer_id"), "probability"
        )
        .withColumn("values", explain("inputs"))
        .withColumn("probability", probability)
        .select("customer_id", "probability", ranked_entries)
        .select(
            "customer_id",
            col("entry.feature"),
            col("entry.value").alias("shapley_value"),
            (col("place") + 1).alias("reason_rank"),
            baseline.alias("baseline_probability"),
            "probability",
        )
    )
