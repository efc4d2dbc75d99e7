"""A gated attention network that classifies bags of instances.

Based on Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). Bags
are consecutive rows of one matrix, delimited by offsets, and must not be empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from spendloom.llm.arrays import owners
from spendloom.llm.learning import Weights, sigmoid


class Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def init_weights(
    input_dim: int, hidden_dim: int, attention_dim: int, rng: np.random.Generator
) -> Weights:
    shapes = {
        "encoder": (input_dim, hidden_dim),
        "content": (hidden_dim, attention_dim),
        "gate": (hidden_dim, attention_dim),
        "attention": (attention_dim,),
        "classifier": (hidden_dim,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return weights | {
        "encoder_bias": np.zeros(hidden_dim),
        "classifier_bias": np.zeros(1),
    }


def forward(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray
) -> Activations:
    bag_idx = owners(offsets)
    bag_starts = offsets[:-1]
    encoded = np.maximum(instances @ weights["encoder"] + weights["encoder_bias"], 0)
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    scores = (content * gate) @ weights["attention"]
    attention = np.exp(scores - np.maximum.reduceat(scores, bag_starts)[bag_idx])
    attention /= np.add.reduceat(attention, bag_starts)[bag_idx]
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    probability = sigmoid(pooled @ weights["classifier"] + weights["classifier_bias"])
    return Activations(encoded, content, gate, attention, pooled, probability)


def gradient(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss over the bags."""
    encoded, content, gate, attention, pooled, probability = forward(
        weights, instances, offsets
    )
    bag_idx = owners(offsets)
    d_logit = (probability - labels) / len(labels)
    d_pooled = np.outer(d_logit, weights["classifier"])[bag_idx]
    d_scores = attention * ((encoded - pooled[bag_idx]) * d_pooled).sum(axis=1)
    d_gated = np.outer(d_scores, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (encoded > 0) * (
        attention[:, None] * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    return {
        "encoder": instances.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": (content * gate).T @ d_scores,
        "classifier": pooled.T @ d_logit,
        "classifier_bias": d_logit.sum(keepdims=True),
    }
