"""The forward-backward algorithm for hidden Markov models (Rabiner 1989), vectorized over a task's sequences.

State probabilities are rescaled to sum to 1 at each step, which prevents underflow at any sequence length. The
backward pass needs the forward probabilities, which are checkpointed at span boundaries and recomputed one span at a
time. A very long sequence therefore needs little memory beyond its symbols.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_INITIAL_SELF_TRANSITION_PROB = 0.9
_SPAN_STEPS = 1 << 15


class HiddenMarkovModel(NamedTuple):
    """HMM probabilities or expected counts: `start[state]`, `transition[state, next]` and `emission[symbol, state]`.

    Sequences are concatenated in `symbols` and delimited by `offsets`. They must not be empty.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def view_of(cls, table: np.ndarray) -> HiddenMarkovModel:
        """Create a model from views into a table of vertically stacked start, transition and emission rows."""
        num_states = table.shape[1]
        return cls(table[0], table[1 : 1 + num_states], table[1 + num_states :])

    def with_lasting_states(self) -> HiddenMarkovModel:
        """Return counts biased toward self-transitions, so the states separate within a few iterations."""
        return self._replace(
            transition=np.eye(len(self.start))
            * _INITIAL_SELF_TRANSITION_PROB
            / (1 - _INITIAL_SELF_TRANSITION_PROB)
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        order = _argsort_by_length_desc(offsets)
        log_likelihoods = np.zeros(len(order))
        predicted_probs = np.tile(self.start, (len(order), 1))
        for span in _split_time_steps(offsets):
            for _, _, state_probs, scale in self._forward(
                symbols, offsets, span, predicted_probs
            ):
                log_likelihoods[: len(scale)] += np.log10(scale[:, 0])
            predicted_probs = state_probs @ self.transition
        return log_likelihoods[np.argsort(order)]

    def count_into(
        self, counts: HiddenMarkovModel, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Add the sequences' expected start, transition and emission counts to `counts` in place."""
        spans = _split_time_steps(offsets)
        checkpoints = [np.tile(self.start, (len(offsets) - 1, 1))]
        for span in spans[:-1]:
            ((_, _, state_probs, _),) = deque(
                self._forward(symbols, offsets, span, checkpoints[-1]), maxlen=1
            )
            checkpoints.append(state_probs @ self.transition)
        transition_weights = np.zeros(self.transition.shape)
        weighted_backward = self.transition[:0]
        transition_transposed = self.transition.T.copy()
        for span in reversed(spans):
            steps = list(self._forward(symbols, offsets, span, checkpoints.pop()))
            for _, emission_probs, state_probs, scale in reversed(steps):
                # Only the leading (longer) sequences continue past this step. The rest have backward probability 1.
                continuing = slice(len(weighted_backward))
                backward_probs = weighted_backward.dot(transition_transposed)
                transition_weights += state_probs[continuing].T.dot(weighted_backward)
                state_probs[continuing] *= backward_probs
                emission_probs[continuing] *= backward_probs
                weighted_backward = emission_probs / scale
            observations, posteriors = (
                np.concatenate([step[field_idx] for step in steps])
                for field_idx in (0, 2)
            )
            for emission_counts, state_posteriors in zip(
                counts.emission.T, posteriors.T
            ):
                np.add.at(
                    emission_counts,
                    observations,
                    state_posteriors.astype(emission_counts.dtype),
                )
            steps.clear()
        counts.start[:] += state_probs.sum(axis=0)
        counts.transition[:] += transition_weights * self.transition

    def normalised(
        self, counts: np.ndarray, symbols: int, dtype: np.dtype = np.float64
    ) -> HiddenMarkovModel:
        """Convert this model's counts to probabilities, computing emissions only for the rows in `counts`.

        `symbols` is the full vocabulary size. Add-one smoothing splits each symbol's pseudocount across the states
        according to their occupancy.
        """
        start = self.start + 1 / len(self.start)
        transition = self.transition + 1 / len(self.start)
        occupancy = self.emission.sum(axis=0)
        pseudocounts = (occupancy + 1) / (occupancy + 1).sum()
        transition /= transition.sum(axis=1, keepdims=True)
        emission = counts + pseudocounts.astype(dtype)
        emission /= (occupancy + symbols * pseudocounts).astype(dtype)
        return HiddenMarkovModel(
            (start / start.sum()).astype(dtype), transition.astype(dtype), emission
        )

    def _forward(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        span: range,
        predicted_probs: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (symbols, emission probabilities, scaled state probabilities, scales) for each step's active sequences.

        `predicted_probs` holds the state probabilities at the start of the span, longest sequence first.
        """
        order = _argsort_by_length_desc(offsets)
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        # Repeat each scale factor across all states, since division is fastest on arrays of the same shape.
        ones = np.ones_like(self.transition)
        for step, num_active in zip(
            span, np.searchsorted(-lengths, -np.arange(span.start, span.stop)).tolist()
        ):
            observations = symbols[step:].take(starts[:num_active]).astype(np.intp)
            emission_probs = self.emission.take(observations, axis=0)
            forward_probs = predicted_probs[:num_active] * emission_probs
            scale = forward_probs.dot(ones)
            forward_probs /= scale
            yield observations, emission_probs, forward_probs, scale
            predicted_probs = forward_probs.dot(self.transition)


def _split_time_steps(offsets: np.ndarray) -> list[range]:
    steps = range(np.diff(offsets).max())
    return [steps[start : start + _SPAN_STEPS] for start in steps[::_SPAN_STEPS]]


def _argsort_by_length_desc(offsets: np.ndarray) -> np.ndarray:
    return np.argsort(-np.diff(offsets), kind="stable")
