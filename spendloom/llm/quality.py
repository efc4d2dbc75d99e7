"""Document quality classifier using attention-based multiple-instance learning over passages.

Labels are at the document level. Each passage is encoded independently, the encodings are pooled
with gated attention, and the pooled representation is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm import attention
from spendloom.llm.arrays import (
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from spendloom.llm.learning import Weights, minimize_with_adam
from spendloom.llm.passages import (
    NUM_FEATURES,
    NUM_STYLE_FEATURES,
    extract_passage_features,
)
from spendloom.llm.runtime import block_udf, sanitized_text
from spendloom.llm.samples import SampleLimits, aggregate_labels, sample_texts

QUALITY_THRESHOLD = 0.3
_SCORING_BLOCK_SIZE = 2**19
# Prevents standardisation from amplifying features that are nearly constant in the sample.
_MIN_FEATURE_STD = 0.1


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training hyperparameters. `sample` limits the size of the labelled training sample."""

    sample: SampleLimits = SampleLimits(documents=5000, text_bytes=20 * 2**20)
    hidden_units: int = 32
    attention_units: int = 16
    steps: int = 800
    documents_per_step: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. If `weights` is None, every non-blank text scores `prior`."""

    prior: float
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    weights: Weights | None = None

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text scores, per-passage attention weights and per-text passage offsets."""
        features, offsets = extract_passage_features(texts)
        n_passages = np.diff(offsets)
        scores = np.where(n_passages > 0, self.prior, 0.0)
        if self.weights is None or len(features) == 0:
            return scores, 1 / np.repeat(n_passages, n_passages), offsets
        instances = (features - self.centre) / self.spread
        outputs = attention.forward(self.weights, instances, np.unique(offsets))
        # Round because floating-point error in the matmul depends on the other texts in the block.
        scores[n_passages > 0] = outputs.probability.round(9)
        return scores, outputs.attention, offsets

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.read(texts)[0])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Fit the classifier on a bounded sample of the documents labelled 1 (good) or 0.

    Rows with a null id or label, and texts without words, are ignored. If the sample lacks either
    class, the model always predicts the smoothed positive rate, which is 0.5 for an empty sample.
    """
    sample_df = sample_texts(
        docs, config.sample, key, text, aggregate_labels(labels, key, label)
    )
    features_udf = block_udf(docs.sparkSession, _flat_features, "array<float>")
    bags = (
        sample_df.select("draw", "label", features_udf("text").alias("bag"))
        .toArrow()
        .sort_by("draw")
    )
    targets = bags["label"].to_numpy()
    prior = float((targets.sum() + 1) / (len(targets) + 2))
    if len(np.unique(targets)) < 2:
        return QualityModel(prior)
    values, offsets = flatten_lists(bags["bag"].combine_chunks())
    features = values.reshape(-1, NUM_FEATURES)
    mean = features.mean(axis=0)
    # Leave bag-of-words features at unit norm, so they need many labels to outweigh style features.
    scale = np.ones(NUM_FEATURES, np.float32)
    scale[:NUM_STYLE_FEATURES] = np.maximum(
        features[:, :NUM_STYLE_FEATURES].std(axis=0), _MIN_FEATURE_STD
    )
    weights = _train_weights(
        (features - mean) / scale, offsets // NUM_FEATURES, targets, config
    )
    return QualityModel(prior, mean, scale, weights)


def _flat_features(texts: pa.Array) -> pa.Array:
    features, offsets = extract_passage_features(texts)
    return build_list_array(features.astype(np.float32).ravel(), offsets * NUM_FEATURES)


def _train_weights(
    instances: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    config: QualityTrainingConfig,
) -> Weights:
    rng = np.random.default_rng(config.seed)
    bag_sizes = np.diff(offsets)

    def compute_gradients(weights: Weights) -> Weights:
        bag_indices = rng.integers(len(targets), size=config.documents_per_step)
        batch = instances[concat_ranges(offsets[bag_indices], bag_sizes[bag_indices])]
        grads = attention.gradient(
            weights,
            batch,
            lengths_to_offsets(bag_sizes[bag_indices]),
            targets[bag_indices],
        )
        return {
            name: grads[name] + config.weight_decay * weights[name] for name in grads
        }

    initial_weights = attention.init_weights(
        NUM_FEATURES, config.hidden_units, config.attention_units, rng
    )
    return minimize_with_adam(
        initial_weights, compute_gradients, config.steps, config.learning_rate
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Add a `score` column in [0, 1] and `predicted`, which is 1 if `score >= threshold`, else 0.

    Long texts are not truncated. Null, empty and blank texts score 0, and identical texts get
    identical scores. All rows are kept, and existing columns with these names are overwritten.
    No shuffle is needed.
    """
    score = block_udf(docs.sparkSession, model.scores, "double", _SCORING_BLOCK_SIZE)(
        sanitized_text(text)
    )
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    text: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the input rows, unmodified, whose quality score is at least `threshold`."""
    wrapped_df = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (
        score_quality(wrapped_df, model, threshold=threshold)
        .filter("predicted = 1")
        .select("row.*")
    )
