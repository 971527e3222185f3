"""Quality scoring with a factorisation machine (Rendle, 2010) over hashed words, text statistics and metadata.

Each feature has a linear weight and a latent vector, and pairwise interactions are dot products of those vectors. The
sum over all pairs is half the difference between the squared sum and the sum of squares, so scoring is linear in the
number of non-zero features. Feature extraction and scoring run in Spark; the model is trained on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    log2,
    rint,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from basketry.llm import arrays
from basketry.llm.corpus import add_text_columns, map_slices, sanitize_text
from basketry.llm.quality_features import (
    NUM_HASHED_FEATURES,
    NUM_STATISTICS,
    combine_features,
    extract_text_features,
)
from basketry.llm.sparse import SPARSE_COLUMNS, SparseRows


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training hyperparameters. At most ``sample_size`` labelled documents are sampled, by a hash of their ids."""

    sample_size: int = 10_000
    rank: int = 4
    steps: int = 500
    batch_size: int = 128
    learning_rate: float = 0.1
    l2: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """Model weights. Row 0 of ``parameters`` holds the linear weights, and each remaining row one latent factor."""

    bias: float
    parameters: np.ndarray

    def logits(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and the weighted sum of its latent vectors."""
        sums = rows.times(self.parameters)
        interactions = (sums[1:] ** 2 - rows.times(self.parameters[1:], power=2)).sum(
            axis=0
        ) / 2
        return self.bias + sums[0] + interactions, sums[1:]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias and the parameters."""
        logits, sums = self.logits(rows)
        errors = (_sigmoid(logits) - labels)[None] / len(labels)
        n_features = self.parameters.shape[1]
        gradient = rows.transposed_times(np.vstack([errors, errors * sums]), n_features)
        gradient[1:] -= self.parameters[1:] * rows.transposed_times(
            errors, n_features, power=2
        )
        return errors.sum(), gradient


@dataclass(frozen=True)
class QualityModel:
    machine: FactorisationMachine
    centres: np.ndarray
    scales: np.ndarray
    metadata: tuple[str, ...]

    def scores(self, texts: pa.Array, metadata: pa.Array) -> np.ndarray:
        hashed, statistics = extract_text_features(texts, metadata)
        return _sigmoid(
            self.machine.logits(
                combine_features(hashed, (statistics - self.centres) / self.scales)
            )[0]
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    config: QualityTrainingConfig | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train a quality model on the text and ``metadata`` columns of documents labelled 0 or 1.

    Other labels, null ids and labels with no matching document are ignored. Multiple labels for an id are averaged, and
    documents are deduplicated by id, keeping the text that sorts last. With no labels, the model scores everything 0.5.
    """
    config = config or QualityTrainingConfig()
    join_key = col(id_column).alias("id")
    valid_labels = labels.select(
        join_key, col(label_column).cast("double").alias("label")
    ).where("label IN (0, 1)")
    valid_labels = (
        valid_labels.groupBy("id")
        .agg(avg("label").alias("label"))
        .join(documents.select(join_key), "id", "semi")
    )
    labels_with_hash = valid_labels.withColumn("draw", xxhash64(lit(config.seed), "id"))
    sampled_labels = labels_with_hash.orderBy("draw").limit(config.sample_size)
    inputs = struct(
        sanitize_text(text_column).alias("text"),
        _hash_metadata(documents, metadata).alias("metadata"),
    )
    examples = documents.select(join_key, inputs.alias("inputs")).join(
        broadcast(sampled_labels), "id"
    )
    examples = examples.groupBy("draw", "label").agg(F.max("inputs").alias("inputs"))
    examples = examples.select("draw", "label", "inputs.*")

    def featurise(batch: pa.RecordBatch) -> tuple:
        hashed, statistics = extract_text_features(batch["text"], batch["metadata"])
        statistics_array = arrays.list_array(
            statistics.ravel(), NUM_STATISTICS * np.arange(len(batch) + 1)
        )
        return batch["draw"], batch["label"], statistics_array, *hashed.to_arrow()

    schema = f"draw bigint, label double, statistics array<double>, {SPARSE_COLUMNS}"
    sample = map_slices(examples, featurise, schema).toArrow().sort_by("draw")
    if not len(sample):
        untrained_fm = FactorisationMachine(
            0.0, np.zeros((1 + config.rank, NUM_HASHED_FEATURES + NUM_STATISTICS))
        )
        return QualityModel(
            untrained_fm,
            np.zeros(NUM_STATISTICS),
            np.ones(NUM_STATISTICS),
            tuple(metadata),
        )
    statistics = arrays.flatten_lists(sample["statistics"])[0].reshape(
        -1, NUM_STATISTICS
    )
    means = statistics.mean(axis=0)
    scales = np.maximum(statistics.std(axis=0), 0.02)
    features = combine_features(
        SparseRows.from_arrow(sample), (statistics - means) / scales
    )
    return QualityModel(
        _fit_factorisation_machine(features, sample["label"].to_numpy(), config),
        means,
        scales,
        tuple(metadata),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace a ``score`` column with the predicted probability of label 1.

    Each row is scored independently on its full text. Null text is treated as empty, and null metadata is treated as
    a separate category.
    """
    inputs = sanitize_text(text_column), _hash_metadata(documents, model.metadata)
    return add_text_columns(
        documents,
        lambda texts, metadata: [model.scores(texts, metadata)],
        "score double",
        *inputs,
    )


def _hash_metadata(documents: DataFrame, columns: Sequence[str]) -> Column:
    """Return an array with one hash per column. Numeric values are first bucketed by magnitude on a log2 scale."""

    def to_category(name: str) -> Column:
        is_numeric = isinstance(documents.schema[name].dataType, NumericType)
        return (
            rint(log2(1 + F.abs(col(name).cast("double")))) if is_numeric else col(name)
        )

    return array(*(xxhash64(lit(name), to_category(name)) for name in columns)).cast(
        "array<bigint>"
    )


def _fit_factorisation_machine(
    rows: SparseRows, labels: np.ndarray, config: QualityTrainingConfig
) -> FactorisationMachine:
    """Train with mini-batch AdaGrad. Each step updates only the features present in its batch."""
    rng = np.random.default_rng(config.seed)
    parameters = rng.normal(
        0, 0.01, (1 + config.rank, NUM_HASHED_FEATURES + NUM_STATISTICS)
    )
    bias = float(np.log((1 + labels.sum()) / (1 + (1 - labels).sum())))
    grad_sq_sums = np.full(parameters.shape, 1e-4)
    bias_sq_sum = 1e-4
    for batch_indices in np.resize(
        rng.permutation(len(labels)),
        (config.steps, min(config.batch_size, len(labels))),
    ):
        feature_ids, batch = rows.take(batch_indices).compacted()
        batch_params = parameters[:, feature_ids]
        bias_gradient, gradient = FactorisationMachine(bias, batch_params).gradients(
            batch, labels[batch_indices]
        )
        gradient += config.l2 * batch_params
        new_sq_sums = grad_sq_sums[:, feature_ids] + gradient**2
        bias_sq_sum = bias_sq_sum + bias_gradient**2
        parameters[:, feature_ids], grad_sq_sums[:, feature_ids] = (
            batch_params - config.learning_rate * gradient / np.sqrt(new_sq_sums),
            new_sq_sums,
        )
        bias -= config.learning_rate * bias_gradient / np.sqrt(bias_sq_sum)
    return FactorisationMachine(bias, parameters)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
