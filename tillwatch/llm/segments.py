"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A token sequence is split into segments. Each is either a single token outside any entity, which
scores zero, or a typed candidate span, scored by span-level features. Transition weights score the
types of adjacent segments. Boundaries and types are decoded jointly by dynamic programming.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np

logger = logging.getLogger(__name__)

MAX_SEGMENT_TOKENS = 8

_LOG_ZERO = -1e9


class Segment(NamedTuple):
    """A half-open span ``[start, end)`` and its entity type."""

    start: int
    end: int
    kind: str


class Candidate(NamedTuple):
    """A span of tokens that may be an entity. All candidates have the same number of features."""

    start: int
    end: int
    features: Sequence[str]


# A line's candidate spans and its gold (labelled) entity segments.
Example = tuple[Sequence[Candidate], Sequence[Segment]]


@dataclass(frozen=True)
class SegmentModel:
    """Parameters and decoder of a semi-Markov CRF.

    ``weights`` has a column per entity type and a row per feature; row 0 is for unknown features.
    ``transitions`` is indexed by [from, to] label; 0 is the outside label, followed by ``kinds``.
    ``every_span`` means the model was trained on all spans of a line and expects all at inference.
    """

    kinds: tuple[str, ...]
    features: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray
    every_span: bool = False

    def decode(self, candidates: Iterable[Candidate]) -> list[Segment]:
        """Return the entities of the highest-scoring (Viterbi) segmentation, in order.

        Candidates must be sorted by end position and are read once. Backpointers take only two
        bytes per token and label, so a long table of numbers does not exhaust memory.
        """
        n_labels = len(self.transitions)
        best_scores = np.append(0.0, np.full(n_labels - 1, _LOG_ZERO))
        entry_scores = np.full((MAX_SEGMENT_TOKENS, n_labels), _LOG_ZERO)
        backpointers = bytearray()
        lengths = bytearray()
        ends = []
        for end, scores in self._scores_by_end(candidates):
            path_scores = best_scores[:, None] + self.transitions
            entry_scores[1:], entry_scores[0] = entry_scores[:-1], path_scores.max(
                axis=0
            )
            total_scores = entry_scores + scores
            best_scores = total_scores.max(axis=0)
            backpointers.extend(path_scores.argmax(axis=0).tolist())
            lengths.extend((total_scores.argmax(axis=0) + 1).tolist())
            ends.append(end)

        entities = []
        step = len(ends)
        label = (best_scores + self.transitions[:, 0]).argmax()
        while step:
            end = ends[step - 1]
            length = lengths[(step - 1) * n_labels + label]
            if label:
                entities.append(Segment(end - length, end, self.kinds[label - 1]))
            step -= length
            label = backpointers[step * n_labels + label]
        return entities[::-1]

    def _scores_by_end(
        self, candidates: Iterable[Candidate]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the scores, by length and label, of segments ending at each token boundary.

        Long gaps without candidates are truncated because every segmentation scores them equally.
        """
        outside_scores = np.full((MAX_SEGMENT_TOKENS, len(self.transitions)), _LOG_ZERO)
        outside_scores[0, 0], prev_end = 0, 0
        for end, group in groupby(candidates, attrgetter("end")):
            for pos in range(max(prev_end + 1, end - MAX_SEGMENT_TOKENS), end):
                yield pos, outside_scores
            spans, scores, prev_end = list(group), outside_scores.copy(), end
            feature_ids = [
                [self.features.get(name, 0) for name in span.features] for span in spans
            ]
            scores[[end - span.start - 1 for span in spans], 1:] = self.weights[
                feature_ids, :
            ].sum(axis=1)
            yield end, scores


def is_learnable(example: Example) -> bool:
    """Return whether every gold segment is among the candidate spans."""
    spans, gold_segments = example
    return {span[:2] for span in spans} >= {segment[:2] for segment in gold_segments}


def fit_segment_model(
    examples: Iterable[Example],
    kinds: Sequence[str],
    *,
    epochs: int = 3,
    batch_size: int = 25,
    rate: float = 0.3,
) -> SegmentModel:
    """Train a model with AdaGrad to maximise the conditional likelihood of the gold segments.

    Examples are processed in input order. Those with a gold segment missing from their candidates
    cannot be learned, so they are skipped and their zero-based indices are logged in a warning.
    """
    feature_index = defaultdict(count(1).__next__)
    learnable = _filter_learnable(examples)
    batches = [
        _Batch(batch_examples, kinds, feature_index)
        for batch_examples in _batched(learnable, batch_size)
    ]
    model = SegmentModel(
        tuple(kinds),
        dict(feature_index),
        np.zeros((len(feature_index) + 1, len(kinds))),
        np.zeros((len(kinds) + 1, len(kinds) + 1)),
    )
    parameters = model.weights, model.transitions
    accumulators = [np.full_like(param, 0.1) for param in parameters]
    for batch in batches * epochs:
        for param, accumulator, gradient in zip(
            parameters, accumulators, batch.gradients(model)
        ):
            accumulator += gradient**2
            param += rate * gradient / np.sqrt(accumulator)
    return model


class _Batch:
    """A training batch stored as arrays indexed by (start, length - 1, example, label)."""

    def __init__(
        self,
        examples: Sequence[Example],
        kinds: Sequence[str],
        feature_index: Mapping[str, int],
    ) -> None:
        span_indices = [
            (start, end - start - 1, idx)
            for idx, (spans, _) in enumerate(examples)
            for start, end, _ in spans
        ]
        self._places = tuple(np.array(span_indices).T)
        span_features = (span.features for spans, _ in examples for span in spans)
        self._rows = np.array(
            [[feature_index[name] for name in names] for names in span_features],
            np.int32,
        )
        # Pad every line to the same length with at least one outside token.
        n_tokens = max(span.end for spans, _ in examples for span in spans) + 1
        self._shape = n_tokens, MAX_SEGMENT_TOKENS, len(examples), len(kinds) + 1
        gold_mask = np.zeros(self._shape)
        self._marked_steps = np.zeros((len(kinds) + 1, len(kinds) + 1))
        for example_idx, (_, segments) in enumerate(examples):
            entities = {
                start: (end, kinds.index(kind) + 1) for start, end, kind in segments
            }
            start = prev_label = 0
            while start < n_tokens:
                end, label = entities.get(start, (start + 1, 0))
                gold_mask[start, end - start - 1, example_idx, label] = 1
                self._marked_steps[prev_label, label] += 1
                start, prev_label = end, label
        self._marked = gold_mask[self._places][:, 1:]

    def gradients(self, model: SegmentModel) -> tuple[np.ndarray, np.ndarray]:
        """Compute observed minus expected feature and transition counts using forward-backward."""
        n_tokens, max_length, *state_shape = self._shape
        scores = np.full(self._shape, _LOG_ZERO)
        scores[:, 0, :, 0] = 0
        scores[(*self._places, slice(1, None))] = model.weights[self._rows].sum(axis=1)

        forward, backward = np.full((2, n_tokens + max_length, *state_shape), _LOG_ZERO)
        entry_scores, suffix_scores = np.zeros((2, n_tokens, *state_shape))
        forward[0, :, 0] = backward[n_tokens] = 0
        for pos in range(n_tokens):
            entry_scores[pos] = _logsumexp(
                forward[pos][:, :, None] + model.transitions, 1
            )
            offsets = np.arange(min(pos + 1, max_length))
            forward[pos + 1] = _logsumexp(
                entry_scores[pos - offsets] + scores[pos - offsets, offsets], 0
            )
        for pos in reversed(range(n_tokens)):
            suffix_scores[pos] = _logsumexp(
                scores[pos] + backward[pos + 1 : pos + 1 + max_length], 0
            )
            backward[pos] = _logsumexp(
                model.transitions + suffix_scores[pos][:, None, :], 2
            )

        log_partition = backward[0, :, :1]
        start, length_idx, example_idx = self._places
        context_scores = (entry_scores - log_partition)[start, example_idx] + backward[
            start + length_idx + 1, example_idx
        ]
        residuals = self._marked - np.exp(context_scores + scores[self._places])[:, 1:]
        feature_ids = self._rows.ravel()
        features_per_span = self._rows.shape[1]
        weight_gradients = [
            np.bincount(
                feature_ids, residual.repeat(features_per_span), len(model.weights)
            )
            for residual in residuals.T
        ]
        transition_log_probs = (
            (forward[:n_tokens] - log_partition)[..., None]
            + model.transitions
            + suffix_scores[:, :, None, :]
        )
        return np.stack(weight_gradients, axis=1), self._marked_steps - np.exp(
            transition_log_probs
        ).sum(axis=(0, 1))


def _filter_learnable(examples: Iterable[Example]) -> Iterator[Example]:
    skipped_indices = []
    for idx, (spans, gold_segments) in enumerate(examples):
        if not is_learnable((spans, gold_segments)):
            skipped_indices.append(idx)
        elif spans:
            yield spans, gold_segments
    if skipped_indices:
        logger.warning(
            "examples left out, as an entity is no candidate span: %s", skipped_indices
        )


def _batched(examples: Iterator[Example], size: int) -> Iterator[list[Example]]:
    return iter(lambda: list(islice(examples, size)), [])


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - max_values).sum(axis=axis)) + max_values.squeeze(axis)
