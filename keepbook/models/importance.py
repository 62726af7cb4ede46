"""Permutation importance: the drop in ROC AUC when a feature's values are permuted."""

import math
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    explode,
    first,
    lead,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from keepbook.models.churn import ChurnModel
from keepbook.models.whatif import (
    MODEL_MISMATCH_MESSAGE,
    TOLERANCE,
    make_input_codec,
    load_forests,
    make_rescorer,
)
from keepbook.operators.evaluation import TALLY_SCHEMA, band_edges, auc_from_tallies
from keepbook.operators.features import LABEL, SNAPSHOT_KEY
from keepbook.operators.frames import create_small_df
from keepbook.session import estimate_partition_count
from keepbook.settings import SEED
from keepbook.sources.workspace import materialize

SHUFFLES = 4
ACCOUNTS_PER_RING = 500

# Aggregating more Arrow batches at once merges more duplicate scores, reducing task output.
BATCHES_PER_TALLY = 20


def predicted_cases(model: ChurnModel, snapshot: DataFrame) -> DataFrame:
    """Score a labelled snapshot and materialize each account's ``inputs`` and ``probability``."""
    encoded_df = model.encoding.encode(snapshot).select(*SNAPSHOT_KEY, LABEL, "inputs")
    return materialize(model.predict_inputs(encoded_df, "probability"))


def rank_features(
    model: ChurnModel, predicted: DataFrame, shuffles: int = SHUFFLES, seed: int = SEED
) -> DataFrame:
    """Rank features by mean drop in ROC AUC over all accounts from :func:`predicted_cases`.

    All features and permutations are scored in one job and evaluated in one grouped AUC. A feature
    that no tree splits on cannot change a prediction, so it gets 0 without being scored.
    """
    spark = predicted.sparkSession
    size = predicted.count()
    features = list(model.encoding.features)
    used_features = model.used_features()
    score_counts_df = _shuffled_scores(
        model, predicted, used_features, size, shuffles, seed
    )
    auc_df = auc_from_tallies(score_counts_df, ["scenario", "shuffle"])
    mean_auc = dict(auc_df.groupBy("scenario").avg("roc_auc").collect())

    baseline = mean_auc.get(0)
    auc_drop = dict.fromkeys(features, None if baseline is None else 0.0)
    if baseline is not None:
        auc_drop |= {
            name: baseline - mean_auc[i]
            for i, name in enumerate(used_features, start=1)
        }
    ranked = sorted(features, key=lambda name: (-(auc_drop[name] or 0), name))
    return create_small_df(
        spark,
        [
            (name, size, baseline, auc_drop[name], rank)
            for rank, name in enumerate(ranked, start=1)
        ],
        "feature string, accounts bigint, baseline_auc double, importance double, "
        "importance_rank int",
    )


def with_permuted_inputs(
    accounts: DataFrame, size: int, shuffles: int, seed: int
) -> DataFrame:
    """Repeat each account once per ``shuffle``, adding another account's inputs as ``donor``.

    Accounts are hashed into small random buckets, and inputs are cyclically shifted within each.
    Every value is used exactly once, as in a full permutation, but no global sort is needed.
    """
    num_buckets = max(math.ceil(size / ACCOUNTS_PER_RING), 1)
    num_partitions = estimate_partition_count(
        accounts.sparkSession, size * shuffles, min_rows=10 * ACCOUNTS_PER_RING
    )
    window = Window.partitionBy("shuffle", "ring").orderBy("draw", "customer_id")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    donor = coalesce(lead("inputs").over(window), first("inputs").over(running_window))
    return (
        accounts.withColumn("shuffle", explode(sequence(lit(1), lit(shuffles))))
        .withColumn("draw", xxhash64(lit(seed), "shuffle", "customer_id"))
        .withColumn("ring", pmod("draw", lit(num_buckets)))
        .repartition(num_partitions, "shuffle", "ring")
        .withColumn("donor", donor)
        .drop("draw", "ring")
    )


def _shuffled_scores(
    model: ChurnModel,
    predicted: DataFrame,
    features: Sequence[str],
    size: int,
    shuffles: int,
    seed: int,
) -> DataFrame:
    """Count scores per ``shuffle`` and ``scenario`` (0 for the baseline, then one per feature).

    Inputs are packed before repartitioning and scores are pre-aggregated within each task, which
    avoids producing a row per account and scenario.
    """
    forests = load_forests(predicted.sparkSession, model)
    score, (packed, unpack) = make_rescorer(model, forests, features), make_input_codec(
        model, forests
    )
    edges = band_edges(predicted, "probability", size)

    def rescore_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        scores = score(unpack(batch["inputs"]), unpack(batch["donor"]))
        spark_scores = np.asarray(batch["probability"])
        if not (abs(scores[0] - spark_scores) <= TOLERANCE).all():
            raise RuntimeError(MODEL_MISMATCH_MESSAGE)
        # Use Spark's value for unchanged scores; rounding error would break ties between accounts.
        aligned = np.where(scores == scores[0], spark_scores, scores)
        return aligned, np.asarray(batch["shuffle"]), np.asarray(batch[LABEL]) == 1

    def count_scores(
        scores: np.ndarray, churned: np.ndarray, **keys: int
    ) -> pa.RecordBatch:
        distinct, counts = np.unique(scores, return_counts=True)
        positives = np.bincount(
            np.searchsorted(distinct, scores[churned]), minlength=len(distinct)
        )
        bands, starts = np.unique(np.searchsorted(edges, distinct), return_index=True)
        offsets = pa.array([*starts, len(distinct)], pa.int32())
        list_cols = {"scores": distinct, "accounts": counts, "leavers": positives}
        return pa.record_batch(
            {
                **{
                    name: np.full(len(bands), value, np.int64)
                    for name, value in keys.items()
                },
                "band": bands,
                **{
                    name: pa.ListArray.from_arrays(offsets, arr)
                    for name, arr in list_cols.items()
                },
            }
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rescored = map(rescore_batch, batches)
        while chunk := list(islice(rescored, BATCHES_PER_TALLY)):
            scenario_scores, shuffle_ids, churned = map(np.hstack, zip(*chunk))
            for shuffle in np.unique(shuffle_ids):
                mask = shuffle_ids == shuffle
                for i, scores in enumerate(scenario_scores):
                    yield count_scores(
                        scores[mask], churned[mask], scenario=i, shuffle=shuffle
                    )

    packed_df = predicted.select(
        "customer_id", LABEL, "probability", packed.alias("inputs")
    )
    return with_permuted_inputs(packed_df, size, shuffles, seed).mapInArrow(
        aggregate_partition, f"scenario bigint, shuffle bigint, {TALLY_SCHEMA}"
    )
