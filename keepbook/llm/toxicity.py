"""A toxicity classifier trained on confirmed toxic examples and unlabelled text.

Moderation produces positive labels but almost no negative ones. Non-negative positive-unlabelled
(nnPU) learning (Kiryo et al., 2017) needs no negatives: given the class prior, the loss on clean
text is estimated as the loss on unlabelled text minus the contribution of toxic text. A negative
estimate indicates overfitting, which training corrects with a gradient ascent step.

Features are log-scaled counts of words and word prefixes. They are not normalised by text length,
so a toxic passage contributes as much at the end of a long text as it does alone.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    desc,
    lit,
    log,
    signum,
    when,
    xxhash64,
)

from keepbook.llm.arrays import sizes_to_offsets, run_indices
from keepbook.llm.tasks import blocks, ship_package, with_columns
from keepbook.llm.texts import ALPHANUMERIC, Texts
from keepbook.sources import files
from keepbook.sources.workspace import materialize

STEM_BYTES = (4, 5, 6)

_READ_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits, feature selection thresholds and optimiser settings.

    At most ``max_positives`` confirmed and ``max_unlabelled`` unlabelled documents are sampled by
    id hash. The model keeps up to ``max_features`` features that are most significantly enriched
    among the positives, each with a G statistic of at least ``min_evidence``.
    """

    max_positives: int = 10_000
    max_unlabelled: int = 40_000
    max_features: int = 2_000
    min_evidence: float = 13.0
    steps: int = 300
    step_size: float = 0.1
    step_back: float = 0.1
    penalty: float = 0.2
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over hashed features."""

    features: list[int]
    weights: list[float]
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a toxicity score between 0 and 1 for each text."""
        design = _DesignMatrix.of(_found(texts, self._index))
        return design.scores(np.array(self.weights), self.bias)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features, dtype=np.int64)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON document."""
        document = {
            "features": self.features,
            "weights": self.weights,
            "bias": self.bias,
        }
        files.write_json(spark, path, document)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a model written by :meth:`save`."""
        return cls(**files.read_json(spark, path))


def train_toxicity_model(
    docs: DataFrame,
    positives: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the ``docs`` whose ``doc_id`` is in ``positives``, using all docs as unlabelled.

    ``prior`` is the fraction of ``docs`` that are toxic. Text is the only model input. Rows are
    deduplicated by id, and rows with a null id are not sampled. If there are no positives, or no
    feature distinguishes them, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior must lie between 0 and 1.")
    ship_package(docs.sparkSession)
    sample = materialize(
        _sample_training_texts(docs.select("doc_id", "text"), positives, config)
    )
    features = _select_features(sample, prior, config)
    vocabulary = pd.Index(features, dtype=np.int64)

    def with_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, _READ_BATCH_BYTES):
            yield with_columns(
                batch.drop_columns("text"), found=_found(batch["text"], vocabulary)
            )

    vectors = (
        sample.mapInArrow(
            with_features, "positive long, unlabelled long, found array<long>"
        )
        .groupBy("found")
        .agg(
            F.sum("positive").alias("positive"), F.sum("unlabelled").alias("unlabelled")
        )
        .withColumn("order", xxhash64("found"))
        .toArrow()
        .sort_by("order")
    )
    positive_counts = vectors["positive"].to_numpy()
    unlabelled_counts = vectors["unlabelled"].to_numpy()
    design = _DesignMatrix.of(vectors["found"].combine_chunks())
    weights, bias = _fit_non_negative(
        design, positive_counts, unlabelled_counts, len(features), prior, config
    )
    return ToxicityModel(features, weights.tolist(), bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col`` with the toxicity score, from 0 to 1, of each row's full ``text``.

    Null and empty texts have no features and receive the model's minimum score.
    """
    return docs.withColumn(output_col, toxicity_score_column(docs.sparkSession, model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, with columns unchanged."""
    return docs.where(toxicity_score_column(docs.sparkSession, model) < threshold)


def toxicity_score_column(
    spark: SparkSession, model: ToxicityModel, text_col: str = "text"
) -> Column:
    """Return a column expression that scores ``text_col`` with the model."""
    ship_package(spark)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        batches = blocks([pa.record_batch({"text": texts})], _READ_BATCH_BYTES)
        return pa.array(
            np.concatenate([[], *(model.scores(batch["text"]) for batch in batches)])
        )

    return toxicity(text_col)


class _DesignMatrix(NamedTuple):
    """A sparse text-by-feature matrix in coordinate (COO) format."""

    texts: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, packed_counts: pa.ListArray) -> Self:
        column, count = np.divmod(packed_counts.flatten().to_numpy(), 2**32)
        return cls(
            len(packed_counts),
            pc.list_parent_indices(packed_counts).to_numpy(),
            column,
            np.log2(1 + count),
        )

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        margins = (
            np.bincount(self.row, weights[self.column] * self.value, self.texts) + bias
        )
        return np.exp(-np.logaddexp(0, -margins))


def _fit_non_negative(
    design: _DesignMatrix,
    positive_counts: np.ndarray,
    unlabelled_counts: np.ndarray,
    num_features: int,
    prior: float,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with Adam, minimising the non-negative PU risk under sigmoid loss.

    The counts give the number of positive and unlabelled texts that each row represents. Weights
    are clipped at zero, so that adding text cannot mask a toxic passage.
    """
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    theta = np.append(np.zeros(num_features), np.log(prior / (1 - prior)))
    if num_features == 0:
        return theta[:-1], float(theta[-1])
    _, row, column, value = design
    total_mass = unlabelled_counts / unlabelled_counts.sum()
    toxic_mass = prior * positive_counts / positive_counts.sum()
    clean_mass = total_mass - toxic_mass
    # Scale each weight's L1 penalty by the sampling noise in its gradient.
    noise = prior * np.sqrt(
        np.bincount(column, total_mass[row] * value**2, num_features)
        / positive_counts.sum()
    )

    first_moment = np.zeros_like(theta)
    second_moment = np.zeros_like(theta)
    for step in range(1, config.steps + 1):
        scores = design.scores(theta[:-1], theta[-1])
        if clean_mass @ scores >= 0:
            mass = clean_mass - toxic_mass
            penalty = config.penalty * noise
        else:
            mass, penalty = -config.step_back * clean_mass, 0
        margin_grads = 4 * mass * scores * (1 - scores)
        gradient = np.append(
            np.bincount(column, margin_grads[row] * value, num_features) + penalty,
            margin_grads.sum(),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        theta -= config.step_size * min(1, 2 * (1 - step / config.steps)) * direction
        np.maximum(theta[:-1], 0, out=theta[:-1])
    return theta[:-1], float(theta[-1])


def _sample_training_texts(
    docs: DataFrame, positives: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return the distinct sampled texts with their ``positive`` and ``unlabelled`` counts."""

    def sample_ids(df: DataFrame, limit: int, positive: int) -> DataFrame:
        ids = df.select("doc_id").dropna().distinct()
        return (
            ids.orderBy(xxhash64(lit(config.seed), col("doc_id").cast("long")))
            .limit(limit)
            .withColumns({"positive": lit(positive), "unlabelled": lit(1 - positive)})
        )

    positive_ids = sample_ids(positives, config.max_positives, positive=1)
    ids = positive_ids.union(sample_ids(docs, config.max_unlabelled, positive=0))
    flags = ("positive", "unlabelled")
    return (
        docs.join(broadcast(ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), *[F.max(flag).alias(flag) for flag in flags])
        .groupBy("text")
        .agg(*[F.sum(flag).alias(flag) for flag in flags])
    )


def _select_features(
    sample: DataFrame, prior: float, config: TrainingConfig
) -> list[int]:
    """Select features strongly enriched in positive texts, counting duplicate texts once.

    A neutral feature is as common among positives as elsewhere, and a purely toxic one at least
    ``1 / prior`` times as common. A selected feature must reach the midpoint on a log scale,
    because in a large sample even common words show statistically significant differences.
    """
    positive_rate = sample.agg(avg(signum("positive"))).first()[0]
    if not positive_rate or positive_rate == 1:
        return []
    counts = (
        sample.mapInArrow(_feature_counts, "feature long, texts long, positives long")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("positives").alias("positives"))
    )
    doc_freq = col("texts")
    positive_freq = col("positives")
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(observed / (doc_freq * rate))).otherwise(0)
        for observed, rate in (
            (positive_freq, positive_rate),
            (doc_freq - positive_freq, 1 - positive_rate),
        )
    )
    is_enriched = positive_freq / positive_rate * prior**0.5 > (
        doc_freq - positive_freq
    ) / (1 - positive_rate)
    candidates = counts.where(is_enriched & (g_statistic >= config.min_evidence))
    top_features = candidates.orderBy(desc(g_statistic), "feature").take(
        config.max_features
    )
    return [row.feature for row in top_features]


def _feature_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, 4 * _READ_BATCH_BYTES):
        text_idx, hashes = _extract_features(batch["text"])
        _, unique_idx = np.unique(hashes + text_idx, return_index=True)
        features, inverse, doc_freq = np.unique(
            hashes[unique_idx], return_inverse=True, return_counts=True
        )
        is_positive = batch["positive"].to_numpy()[text_idx[unique_idx]] > 0
        positive_freq = np.bincount(inverse[is_positive], minlength=len(features))
        yield pa.record_batch(
            {"feature": features, "texts": doc_freq, "positives": positive_freq}
        )


def _extract_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every lowercased word and word prefix."""
    texts = Texts.of(pc.utf8_lower(column))
    starts, ends, offsets = texts.words(ALPHANUMERIC)
    text_idx = run_indices(np.diff(offsets))
    indices = [text_idx]
    hashes = [texts.hashes(starts, ends)]
    for size in STEM_BYTES:
        longer_words = np.flatnonzero(ends - starts > size)
        indices.append(text_idx[longer_words])
        hashes.append(
            texts.hashes(starts[longer_words], starts[longer_words] + size, seed=1)
        )
    return np.concatenate(indices), np.concatenate(hashes).view(np.int64)


def _found(column: pa.Array, vocabulary: pd.Index) -> pa.ListArray:
    """Count the ``vocabulary`` features in each text, packed as ``feature_idx * 2**32 + count``."""
    text_idx, hashes = _extract_features(column)
    feature_idx = vocabulary.get_indexer(hashes)
    pairs, counts = np.unique(
        text_idx[feature_idx >= 0] << 32 | feature_idx[feature_idx >= 0],
        return_counts=True,
    )
    offsets = sizes_to_offsets(np.bincount(pairs >> 32, minlength=len(column)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pairs << 32 | counts)
