"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over precomputed candidate segments.

A token sequence is split into segments. Label 0 (outside) marks single non-entity tokens and scores 0;
for every other label, a candidate's score is the sum of its feature weights. Adjacent segments add a
transition weight. Candidate length is bounded, so all dynamic programs here are linear in the token count.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 17
BATCH_SEQUENCES = 32
LEARNING_RATE = 0.3
LOG_ZERO = -1e9
# Tolerance well above the float32 rounding error from summing the same weights in a different order.
ROUNDING = 0.01


class Candidates(NamedTuple):
    """Segments ``[start, end)`` sorted by end position, each with a row of hashed feature indices."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class Example(NamedTuple):
    """A training sequence's candidates and their true labels (0 unless a candidate exactly matches an entity)."""

    n_tokens: int
    candidates: Candidates
    labels: np.ndarray


@dataclass(frozen=True)
class SemiMarkovCrf:
    """A semi-Markov CRF parameterized by ``weights[feature, label - 1]`` and ``transitions[label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        n_entity_types: int,
        n_epochs: int,
        seed: int = 0,
    ) -> "SemiMarkovCrf":
        """Maximize the conditional likelihood with AdaGrad, batching sequences of similar length."""
        model = cls(
            np.zeros((1 << FEATURE_BITS, n_entity_types), np.float32),
            np.zeros((n_entity_types + 1, n_entity_types + 1)),
        )
        weight_sq_grads = np.full_like(model.weights, 0.1)
        transition_sq_grads = np.full_like(model.transitions, 0.1)
        sorted_examples = sorted(examples, key=lambda example: example.n_tokens)
        batch_starts = np.arange(0, len(sorted_examples), BATCH_SEQUENCES)
        for start in np.random.default_rng(seed).permutation(
            np.tile(batch_starts, n_epochs)
        ):
            feature_ids, weight_grads, transition_grads = model.gradient(
                sorted_examples[start : start + BATCH_SEQUENCES]
            )
            weight_sq_grads[feature_ids] += weight_grads**2
            transition_sq_grads += transition_grads**2
            model.weights[feature_ids] += (
                LEARNING_RATE * weight_grads / np.sqrt(weight_sq_grads[feature_ids])
            )
            model.transitions[:] += (
                LEARNING_RATE * transition_grads / np.sqrt(transition_sq_grads)
            )
        return model

    def scores(self, candidates: Candidates) -> np.ndarray:
        """Return each candidate's score for every non-zero label."""
        scores = np.zeros(
            (len(candidates.features), self.weights.shape[1]), self.weights.dtype
        )
        for column in candidates.features.T:
            scores += self.weights.take(column, 0)
        return scores

    def best_scores(self, features: np.ndarray) -> np.ndarray:
        """Return the maximum summed weight across labels for each row of features."""
        return np.asfortranarray(self.weights.take(features.T, 0).sum(0)).max(
            1, initial=LOG_ZERO
        )

    @cached_property
    def best_weights(self) -> np.ndarray:
        """The maximum weight across labels for each feature of a fitted model."""
        return self.weights.max(1, initial=LOG_ZERO)

    def can_win(self, upper_bounds: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a mask that is False where a segment's score bound rules it out of every optimal segmentation."""
        return (
            upper_bounds
            >= (lengths - 1) * self.transitions[0, 0]
            - self._gains.max(initial=LOG_ZERO)
            - ROUNDING
        )

    @cached_property
    def _gains(self) -> np.ndarray:
        """Each non-zero label's maximum gain over the outside label from incoming and outgoing transitions."""
        transitions = self.transitions
        return (
            (transitions - transitions[:, :1]).max(0)
            + (transitions - transitions[0]).max(1)
        )[1:]

    def best_segments(
        self, candidate_chunks: Iterable[Candidates]
    ) -> list[tuple[int, int, int]]:
        """Viterbi-decode chunks of candidates and return the best segmentation's ``(start, end, label)`` entities.

        An outside token is assumed before position 0 and after the last candidate. Candidates that fail ``can_win``
        may be pruned, provided that no candidate starts earlier than the chunk preceding its own.
        """
        # Prune entities that score below labelling their tokens as outside, even with the maximum transition
        # gain. They cannot be in an optimal segmentation, so only the remaining end positions need a Viterbi step.
        transitions = self.transitions
        max_gains = self._gains
        steps = [(0, transitions[0], [None] * len(transitions))]
        for candidates in candidate_chunks:
            scores = self.scores(candidates)
            lengths = candidates.ends - candidates.starts
            viable = np.flatnonzero(
                scores + max_gains >= ((lengths - 1) * transitions[0, 0])[:, None]
            )
            entities_by_end: dict[int, list[tuple[int, int, float]]] = defaultdict(list)
            for row, column in zip(*np.divmod(viable, len(max_gains))):
                entities_by_end[int(candidates.ends[row])].append(
                    (candidates.starts[row], column + 1, scores[row, column])
                )
            if entities_by_end:
                del steps[: _find_last_step(steps, candidates.starts.min())]
            for end, entities in entities_by_end.items():
                steps.append((end, *self._step(steps, end, entities)))
        segments, path = [], steps[-1][2][0]
        while path:
            path, segment = path
            segments.append(segment)
        return segments[::-1]

    def _entering(
        self, steps: list[tuple], position: int, label: int
    ) -> tuple[float, tuple | None]:
        """Return the best score and path into ``label`` at ``position``. Tokens since the last step get label 0."""
        step_pos, totals, paths = steps[_find_last_step(steps, position)]
        if step_pos == position:
            return totals[label], paths[label]
        return (
            totals[0]
            + (position - step_pos - 1) * self.transitions[0, 0]
            + self.transitions[0, label],
            paths[0],
        )

    def _step(
        self, steps: list, end: int, segments: Iterable[tuple[int, int, float]]
    ) -> tuple[np.ndarray, list]:
        """Return each label's best score and backpointer chain for starting a segment at ``end``."""
        totals = np.full(len(self.transitions), LOG_ZERO)
        paths = [None] * len(self.transitions)
        totals[0], paths[0] = self._entering(steps, end - 1, 0)
        for start, label, score in segments:
            prefix_score, path = self._entering(steps, start, label)
            if prefix_score + score > totals[label]:
                totals[label], paths[label] = prefix_score + score, (
                    path,
                    (int(start), end, int(label)),
                )
        next_scores = totals[:, None] + self.transitions
        return next_scores.max(0), [paths[label] for label in next_scores.argmax(0)]

    def gradient(
        self, batch: Sequence[Example]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active feature indices and the log-likelihood gradients for their weights and the transitions."""
        seq_ids = np.repeat(
            np.arange(len(batch)), [len(example.labels) for example in batch]
        )
        candidates = Candidates(
            *map(np.concatenate, zip(*(example.candidates for example in batch)))
        )
        marginals, transition_grads = self._expectations(
            np.array([e.n_tokens for e in batch]), seq_ids, candidates
        )
        transition_grads *= -1
        for example in batch:
            labels = _true_labels(example)
            np.add.at(transition_grads, (labels[:-1], labels[1:]), 1)

        errors = (
            np.eye(len(self.transitions))[
                np.concatenate([example.labels for example in batch]), 1:
            ]
            - marginals
        )
        flat_features = candidates.features.ravel()
        n_slots = candidates.features.shape[1]
        feature_ids = np.flatnonzero(np.bincount(flat_features))
        weight_grads = [
            np.bincount(flat_features, np.repeat(column, n_slots))[feature_ids]
            for column in errors.T
        ]
        return feature_ids, np.stack(weight_grads, 1), transition_grads

    def _expectations(
        self, n_tokens: np.ndarray, seq_ids: np.ndarray, candidates: Candidates
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to compute each candidate's label marginals and the expected transition counts."""
        n_sequences = len(n_tokens)
        max_tokens = n_tokens.max()
        n_labels = len(self.transitions)
        lengths = candidates.ends - candidates.starts
        max_span = lengths.max()
        scores = self.scores(candidates)
        exp_transitions = np.exp(self.transitions)
        by_start, by_end = np.full(
            (2, max_tokens + 1, max_span, n_sequences, n_labels), LOG_ZERO
        )
        by_start[:, 0, :, 0] = by_end[:, 0, :, 0] = 0
        by_start[candidates.starts, lengths - 1, seq_ids, 1:] = by_end[
            candidates.ends, lengths - 1, seq_ids, 1:
        ] = scores

        # Log-space forward (alpha) and backward (beta) sums for segments that end or start at each position.
        alpha_end, alpha_start, beta_start, beta_end = np.full(
            (4, max_tokens + max_span + 1, n_sequences, n_labels), LOG_ZERO
        )
        alpha_end[0, :, 0] = 0
        for pos in range(max_tokens + 1):
            if pos:
                alpha_end[pos] = _log_sum_exp(
                    alpha_start[pos - 1 :: -1][:max_span]
                    + by_end[pos, : min(pos, max_span)]
                )
            alpha_start[pos] = _log_matmul(alpha_end[pos], exp_transitions)
        for pos in range(max_tokens, -1, -1):
            in_bounds = (pos < n_tokens)[:, None]
            beta_start[pos] = np.where(
                in_bounds,
                _log_sum_exp(by_start[pos] + beta_end[pos + 1 : pos + 1 + max_span]),
                LOG_ZERO,
            )
            beta_start[pos, pos == n_tokens, 0] = 0
            beta_end[pos] = _log_matmul(beta_start[pos], exp_transitions.T)

        log_z = beta_end[0, :, 0]
        context_scores = (
            alpha_start[candidates.starts, seq_ids, 1:]
            + beta_end[candidates.ends, seq_ids, 1:]
        )
        pair_log_probs = (
            (alpha_end - log_z[:, None])[..., None]
            + self.transitions
            + beta_start[..., None, :]
        )
        return np.exp(context_scores + scores - log_z[seq_ids, None]), np.exp(
            pair_log_probs
        ).sum((0, 1))


def _find_last_step(steps: list[tuple], position: int) -> int:
    return bisect_right(steps, position, key=lambda step: step[0]) - 1


def _true_labels(example: Example) -> list[int]:
    """Return an example's true segment labels, padded with an outside label at each end."""
    labels, position = [0], 0
    for row in np.flatnonzero(example.labels):
        labels += [0] * (example.candidates.starts[row] - position) + [
            example.labels[row]
        ]
        position = example.candidates.ends[row]
    return labels + [0] * (example.n_tokens - position + 1)


def _log_sum_exp(log_values: np.ndarray) -> np.ndarray:
    max_log = log_values.max(0)
    return max_log + np.log(np.exp(np.maximum(log_values - max_log, -50)).sum(0))


def _log_matmul(log_values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    max_log = log_values.max(1, keepdims=True)
    return max_log + np.log(np.exp(log_values - max_log) @ matrix)
