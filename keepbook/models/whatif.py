"""What-if analysis: rescore accounts within their partition, changing one feature at a time."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, raise_error, transform, when

from keepbook.models.churn import ChurnModel, part_path
from keepbook.models.forest import Forest
from keepbook.session import run_concurrently
from keepbook.sources import files

TOLERANCE = 1e-6
MODEL_MISMATCH_MESSAGE = "The lookup tables of the churn model disagree with its trees."


def load_forests(spark: SparkSession, model: ChurnModel) -> list[Forest]:
    """Build lookup tables for each fold of a saved model from Spark's persisted tree nodes."""
    if model.version_dir is None:
        raise ValueError(
            "Only a written model can explain its scores; call write() first."
        )

    def load_fold(fold: int) -> Forest:
        trees, calibration = model.folds[fold]
        df = spark.read.parquet(
            files.join(part_path(model.version_dir, fold, "trees"), "data")
        )
        nodes = [{} for _ in range(trees.getNumTrees)]
        for row in df.toArrow().to_pylist():
            nodes[row["treeID"]][row["nodeData"]["id"]] = row["nodeData"]
        calibration_curve = (
            calibration.boundaries.toArray(),
            calibration.predictions.toArray(),
        )
        return Forest(nodes, trees.treeWeights, calibration_curve, trees.numFeatures)

    return run_concurrently(spark, load_fold, range(len(model.folds)))


def with_scenario_probabilities(
    df: DataFrame, model: ChurnModel, features: Sequence[str], scenario_inputs: Column
) -> DataFrame:
    """Add a ``probabilities`` array to a DataFrame with encoded ``inputs`` and ``probability``.

    The first element is the baseline probability of the unchanged row. It is followed by one for
    each of ``features``, with only that feature taken from ``scenario_inputs``. A change that keeps
    the account in the same leaves gives exactly the baseline probability.
    """
    score = make_rescorer(model, load_forests(df.sparkSession, model), features)
    width = model.encoding.width

    @arrow_udf("array<double>")
    def rescore(paired_inputs: pa.Array) -> pa.Array:
        scores = score(
            *np.split(paired_inputs.flatten().to_numpy().reshape(-1, 2 * width).T, 2)
        )
        return pa.array(list(scores.T), pa.list_(pa.float64()))

    rescored_df = df.withColumn(
        "probabilities", rescore(concat("inputs", scenario_inputs))
    )
    lookup_score = col("probabilities")[0]
    spark_score = col("probability")
    # Use Spark's value for unchanged scores; rounding error would break ties between accounts.
    aligned = transform(
        "probabilities", lambda p: when(p == lookup_score, spark_score).otherwise(p)
    )
    return rescored_df.withColumn(
        "probabilities", assert_scores_match(lookup_score, spark_score, aligned)
    )


def make_rescorer(
    model: ChurnModel, forests: Sequence[Forest], features: Sequence[str]
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build an executor-side function that scores a batch's original and scenario inputs.

    The function returns probabilities with shape (scenarios, accounts).
    """
    base_rate = model.base_rate
    encoding = model.encoding
    changed = [encoding.features.index(name) for name in features]
    fold_slots = [np.array(encoding.slots(fold)) for fold in range(len(forests))]

    def score(inputs: np.ndarray, scenario_inputs: np.ndarray) -> np.ndarray:
        scores = [
            forest.rescore(inputs[slots], changed, scenario_inputs[slots[changed]])
            for forest, slots in zip(forests, fold_slots)
        ]
        return np.mean(
            scores or [np.full((1 + len(changed), inputs.shape[1]), base_rate)], axis=0
        )

    return score


def make_input_codec(
    model: ChurnModel, forests: Sequence[Forest]
) -> tuple[Column, Callable[[pa.Array], np.ndarray]]:
    """Return ``inputs`` packed to about one byte per value, and a batch decoder for executors.

    Each value is quantized to the next split point at or above it, so predictions are unchanged.
    """
    cuts = [np.array([np.inf])] * model.encoding.width
    for fold, forest in enumerate(forests):
        for slot, feature_cuts in zip(model.encoding.slots(fold), forest.cuts):
            cuts[slot] = np.union1d(cuts[slot], feature_cuts)
    dtype = np.min_scalar_type(max(map(len, cuts)))

    @arrow_udf("binary")
    def pack(inputs: pa.Array) -> pa.Array:
        values = inputs.flatten().to_numpy().reshape(-1, len(cuts)).T
        bins = np.column_stack([*map(np.searchsorted, cuts, values)]).astype(dtype)
        return pa.array([row.tobytes() for row in bins], pa.binary())

    def unpack(packed: pa.Array) -> np.ndarray:
        buf = b"".join(packed.to_numpy(zero_copy_only=False))
        return np.array(
            [*map(np.take, cuts, np.frombuffer(buf, dtype).reshape(-1, len(cuts)).T)]
        )

    return pack("inputs"), unpack


def assert_scores_match(
    lookup_score: Column, spark_score: Column, result: Column
) -> Column:
    """Return ``result``, or fail the job if the two scores differ by more than ``TOLERANCE``.

    The lookup tables are built from Spark's saved nodes, whose format may change between releases.
    """
    mismatch_error = raise_error(MODEL_MISMATCH_MESSAGE)
    return when(F.abs(lookup_score - spark_score) <= TOLERANCE, result).otherwise(
        mismatch_error
    )
