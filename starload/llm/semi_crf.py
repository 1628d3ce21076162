"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over hashed segment-level features.

A segmentation is a set of labelled, non-overlapping segments; all other tokens are outside (O) and score zero.
Its score is the sum of its segments' feature weights, plus a transition weight for each pair of adjacent segments.
Every other transition is to or from the outside state, so it is absorbed into the label's bias feature.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 16


@dataclass(frozen=True)
class Segments:
    """Candidate segments, each with a start token index, an exclusive end index and a row of feature ids."""

    start: np.ndarray
    end: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class Batch:
    """A training batch of candidate segments, each with its ``sequence`` index and gold label (-1 if none)."""

    segments: Segments
    sequence: np.ndarray
    truth: np.ndarray


@dataclass(frozen=True)
class SemiCrf:
    """Model parameters: ``weights`` per feature and label, and label transition weights in ``touching``."""

    weights: np.ndarray
    touching: np.ndarray

    def scores(self, segments: Segments) -> np.ndarray:
        """Return each candidate's score for each label."""
        return sum(self.weights.take(column, axis=0) for column in segments.features.T)

    def decode(self, candidates: Iterable[Segments]) -> list[tuple[int, int, int]]:
        """Return the best segmentation as (start, end, label) tuples, using Viterbi decoding over segment boundaries.

        A segment that scores below the outside state even with the best transitions on both sides cannot be
        on an optimal path. These are pruned, so decoding visits only the few remaining candidates.
        """
        segments_by_start = defaultdict(list)
        boundaries = set()
        for segments in candidates:
            scores = self.scores(segments)
            for idx, label in zip(
                *np.nonzero(scores + 2 * max(self.touching.max(), 0) > 0)
            ):
                start = int(segments.start[idx])
                end = int(segments.end[idx])
                segments_by_start[start].append(
                    (end, int(label), float(scores[idx, label]))
                )
                boundaries.update((start, end))

        # Each hypothesis is a (score, path) pair, where the path is a linked list of segments.
        best_outside = (0.0, None)
        best_by_end = defaultdict(dict)
        transitions = self.touching.tolist()
        for position in sorted(boundaries):
            incoming = best_by_end.pop(position, {})
            for end, label, score in segments_by_start.get(position, ()):
                hypotheses = [
                    best_outside,
                    *(
                        (total + transitions[prev][label], path)
                        for prev, (total, path) in incoming.items()
                    ),
                ]
                total, path = max(hypotheses, key=lambda hypothesis: hypothesis[0])
                if (
                    label not in best_by_end[end]
                    or total + score > best_by_end[end][label][0]
                ):
                    best_by_end[end][label] = total + score, (
                        (position, end, label),
                        path,
                    )
            best_outside = max(
                [best_outside, *incoming.values()], key=lambda hypothesis: hypothesis[0]
            )

        decoded, path = [], best_outside[1]
        while path:
            segment, path = path
            decoded.append(segment)
        return decoded[::-1]

    def expectations(self, batch: Batch) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return each candidate's label marginals and the expected transition counts."""
        start = batch.segments.start
        end = batch.segments.end
        sequence = batch.sequence
        scores = self.scores(batch.segments)
        length = end.max()
        alpha_start, alpha_end, log_z = _forward_pass(
            start, end, sequence, scores, self.touching
        )
        beta_end, beta_start, _ = _forward_pass(
            length - end, length - start, sequence, scores, self.touching.T, length
        )
        marginals = np.exp(
            alpha_start[start, sequence]
            + scores
            + beta_end[length - end, sequence]
            - log_z[sequence]
        )
        pair_marginals = np.exp(
            (alpha_end - log_z)[..., :, None]
            + self.touching
            + beta_start[::-1][..., None, :]
        )
        return marginals, pair_marginals.sum(axis=(0, 1))


def _forward_pass(
    start, end, sequence, scores, transitions, length=None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute log-space forward scores over each prefix's segmentations, indexed by position, sequence and label.

    Returns the scores for starting a segment with that label, the scores for ending one, and each sequence's
    log partition function.
    """
    length = end.max() if length is None else length
    alpha_end = np.full((length + 1, sequence.max() + 1, len(transitions)), -np.inf)
    alpha_start = np.empty_like(alpha_end)
    alpha_outside = np.zeros((sequence.max() + 1, 1))
    for position in range(length + 1):
        scale = np.maximum(
            alpha_outside, alpha_end[position].max(axis=1, keepdims=True)
        )
        from_outside = np.exp(alpha_outside - scale)
        from_segment = np.exp(alpha_end[position] - scale)
        alpha_start[position] = scale + np.log(
            from_outside + from_segment @ np.exp(transitions)
        )
        alpha_outside = scale + np.log(
            from_outside + from_segment.sum(axis=1, keepdims=True)
        )
        indices = np.flatnonzero(start == position)
        targets = end[indices], sequence[indices]
        alpha_end[targets] = np.logaddexp(
            alpha_end[targets],
            alpha_start[position, sequence[indices]] + scores[indices],
        )
    return alpha_start, alpha_end, alpha_outside


def fit(
    batches: Sequence[Batch], n_labels: int, epochs: int = 2, learning_rate: float = 0.6
) -> SemiCrf:
    """Maximise the conditional likelihood of the gold segmentations with AdaGrad, starting from zero weights."""
    model = SemiCrf(
        np.zeros((1 << FEATURE_BITS, n_labels), np.float32),
        np.zeros((n_labels, n_labels)),
    )
    weight_accumulator = np.full(model.weights.shape, 0.1)
    transition_accumulator = np.full(model.touching.shape, 0.1)
    for batch in [batch for batch in batches if len(batch.truth)] * epochs:
        score_grad, transition_grad = model.expectations(batch)
        gold_indices = np.flatnonzero(batch.truth >= 0)
        score_grad[gold_indices, batch.truth[gold_indices]] -= 1
        label_by_end = {
            (batch.sequence[idx], batch.segments.end[idx]): batch.truth[idx]
            for idx in gold_indices
        }
        for idx in gold_indices:
            if (
                prev_label := label_by_end.get(
                    (batch.sequence[idx], batch.segments.start[idx])
                )
            ) is not None:
                transition_grad[prev_label, batch.truth[idx]] -= 1

        # Most candidates soon get confident, correct predictions; skip their negligible gradients.
        is_active = np.abs(score_grad).max(axis=1) > 1e-3
        feature_ids, inverse = np.unique(
            batch.segments.features[is_active], return_inverse=True
        )
        occurrence_grads = np.repeat(score_grad[is_active].T, inverse.shape[1], axis=1)
        weight_grad = np.column_stack(
            [
                np.bincount(inverse.ravel(), grads, len(feature_ids))
                for grads in occurrence_grads
            ]
        )
        weight_accumulator[feature_ids] += weight_grad**2
        model.weights[feature_ids] -= (
            learning_rate * weight_grad / np.sqrt(weight_accumulator[feature_ids])
        )
        transition_accumulator += transition_grad**2
        model.touching[:] -= (
            learning_rate * transition_grad / np.sqrt(transition_accumulator)
        )
    return model
