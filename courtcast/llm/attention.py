"""Gated attention pooling for multiple-instance learning (Ilse, Tomczak and Welling 2018).

A document is a bag of passages with one label. Bags are represented by a `features` matrix with one row per passage
and the `offsets` of the bag boundaries. Bags must be non-empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from courtcast.llm.batches import sizes_to_offsets, get_run_positions
from courtcast.llm.descent import optimize_adam, sigmoid


class ForwardPass(NamedTuple):
    """Activations from a forward pass. The first four fields are per passage, the last two per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


class GatedAttention(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls, input_dim: int, hidden_dim: int, rng: np.random.Generator
    ) -> GatedAttention:
        """Initialize an untrained network that scores every bag 0.5."""

        def init_layer(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        weights = (
            init_layer(input_dim, hidden_dim),
            np.zeros(hidden_dim),
            init_layer(hidden_dim, hidden_dim),
            init_layer(hidden_dim, hidden_dim),
            init_layer(hidden_dim),
        )
        return cls(
            *(
                weight.astype(np.float32)
                for weight in (*weights, np.zeros(hidden_dim), np.zeros(1))
            )
        )

    def forward(self, features: np.ndarray, offsets: np.ndarray) -> ForwardPass:
        starts, sizes = offsets[:-1], np.diff(offsets)
        encoded = np.tanh(features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        attn_logits = (content * gate) @ self.attention
        attention = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, starts).repeat(sizes)
        )
        attention /= np.add.reduceat(attention, starts).repeat(sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        return ForwardPass(
            encoded,
            content,
            gate,
            attention,
            pooled,
            sigmoid(pooled @ self.output + self.output_bias),
        )

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Compute the parameter gradients of the mean log loss over the bags."""
        activations = self.forward(features, offsets)
        sizes = np.diff(offsets)
        error = (activations.score - labels) / len(labels)
        weighted_error = error.repeat(sizes) * activations.attention
        grad_attn_logits = weighted_error * (
            (activations.encoded - activations.pooled.repeat(sizes, axis=0))
            @ self.output
        )
        grad_gated_content = np.outer(grad_attn_logits, self.attention)
        grad_content = (
            grad_gated_content * activations.gate * (1 - activations.content**2)
        )
        grad_gate = (
            grad_gated_content
            * activations.content
            * activations.gate
            * (1 - activations.gate)
        )
        grad_encoded = (
            np.outer(weighted_error, self.output)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        grad_encoder = grad_encoded * (1 - activations.encoded**2)
        return GatedAttention(
            encoder=features.T @ grad_encoder,
            encoder_bias=grad_encoder.sum(axis=0),
            content=activations.encoded.T @ grad_content,
            gate=activations.encoded.T @ grad_gate,
            attention=(activations.content * activations.gate).T @ grad_attn_logits,
            output=activations.pooled.T @ error,
            output_bias=error.sum(keepdims=True),
        )

    def train(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
        steps: int,
        batch_size: int = 64,
        learning_rate: float = 0.02,
        weight_decay: float = 1e-4,
    ) -> None:
        sizes = np.diff(offsets)

        def compute_minibatch_gradients() -> list[np.ndarray]:
            bags = rng.integers(len(labels), size=batch_size)
            bag_idx, positions = get_run_positions(sizes[bags])
            grads = self.gradients(
                features[offsets[bags][bag_idx] + positions],
                sizes_to_offsets(sizes[bags]),
                labels[bags],
            )
            return [grad + weight_decay * weight for grad, weight in zip(grads, self)]

        optimize_adam(self, compute_minibatch_gradients, steps, learning_rate)
