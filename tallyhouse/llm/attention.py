"""A small causal self-attention model over subword ids, with backpropagation, in NumPy.

The model has one single-head, attention-only layer. The query and key projections are fused into one matrix, and the
value projection is fused into the output layer. Positions are encoded by a learned relative position bias. The last
feature of every embedding is fixed at 1, which gives all layers a bias and makes attention compute its own normalizer.

A softmax over the full vocabulary would cost a thousand times as much as the rest, so the output is factorized: the
network predicts the next token's class, and the token's probability within that class comes from corpus bigram counts.
The product is a normalized distribution over the vocabulary.

Texts are split into sliding windows of ``2 * STRIDE`` tokens that overlap by half. Each window predicts only its second
half, so every token is scored exactly once, with at least ``STRIDE`` tokens of preceding context where available.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import lengths_to_offsets, segment_sums
from tallyhouse.llm.token_classes import CLASSES, GROUPS, TokenClasses

WIDTH, STRIDE = 16, 16

WINDOWS_PER_STEP = 200

# Distance from each query position (a window's second half) back to each key position; negative for future tokens.
_DISTANCE = STRIDE + np.arange(STRIDE) - np.arange(2 * STRIDE)[:, None]
_CAUSAL_MASK = _DISTANCE >= 0

# Starting row of each parameter in the weight matrix.
_SECTIONS = list(accumulate([0, WIDTH, 2 * CLASSES, 2 * STRIDE // WIDTH]))

# Clipping logits to this magnitude prevents overflow in exp without computing each row's maximum.
_LOGIT_LIMIT = np.float32(30)


class Parameters(NamedTuple):
    """Named views into one weight matrix with ``WIDTH`` columns, which allows sparse row-wise updates."""

    query: np.ndarray
    output: np.ndarray
    distance_bias: np.ndarray
    embedding: np.ndarray

    @classmethod
    def of(cls, weights: np.ndarray) -> "Parameters":
        query, output, distance_bias, embedding = (
            weights[start:end] for start, end in pairwise([*_SECTIONS, None])
        )
        return cls(
            query, output.reshape(CLASSES, 2 * WIDTH), distance_bias.ravel(), embedding
        )


class Windows(NamedTuple):
    """Consecutive sliding windows. Rows ``w`` and ``w + 1`` of ``inputs`` hold the two halves of window ``w``."""

    inputs: np.ndarray
    targets: np.ndarray
    is_token: np.ndarray
    opens_text: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, offsets: np.ndarray, end_id: int
    ) -> tuple["Windows", np.ndarray]:
        """Build windows and per-text window offsets. ``end_id`` is also used as the start and padding token."""
        n_targets = np.diff(offsets) + 1
        window_offsets = lengths_to_offsets(-(-n_targets // STRIDE))
        first_windows = window_offsets[:-1]
        targets = np.full(window_offsets[-1] * STRIDE, end_id, np.int32)
        targets[
            np.arange(len(ids))
            + np.repeat(first_windows * STRIDE - offsets[:-1], n_targets - 1)
        ] = ids
        is_token = targets != end_id
        is_text_start = np.zeros(window_offsets[-1], bool)
        is_token[first_windows * STRIDE + n_targets - 1] = is_text_start[
            first_windows
        ] = True
        inputs = np.append(np.full(STRIDE + 1, end_id, np.int32), targets[:-1])
        return (
            cls(
                *(flat.reshape(-1, STRIDE) for flat in (inputs, targets, is_token)),
                is_text_start
            ),
            window_offsets,
        )

    def steps(self) -> Iterator["Windows"]:
        """Yield mini-batches small enough to fit in the CPU cache."""
        for start in range(0, len(self.targets), WINDOWS_PER_STEP):
            end = start + WINDOWS_PER_STEP
            yield Windows(
                self.inputs[start : end + 1],
                *(values[start:end] for values in self[1:])
            )


class _Activations(NamedTuple):
    """Forward pass outputs. All but ``keys`` and ``attention`` have one column per token to keep NumPy's inner loops long."""

    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attention_scale: np.ndarray
    features: np.ndarray
    class_odds: np.ndarray


def _reshape_by_window(matrix: np.ndarray) -> np.ndarray:
    """Return a ``(windows, features, STRIDE)`` view of a ``(features, tokens)`` matrix."""
    return matrix.reshape(len(matrix), -1, STRIDE).swapaxes(0, 1)


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)


class AttentionModel(NamedTuple):
    """The network's ``weights`` and the token ``classes`` it predicts."""

    weights: np.ndarray
    classes: TokenClasses

    @classmethod
    def untrained(
        cls, token_counts: np.ndarray, spelling_order: np.ndarray
    ) -> "AttentionModel":
        """Initialize a model that approximates the unigram distribution."""
        classes = TokenClasses.of(token_counts, spelling_order)
        class_priors = np.bincount(classes.token_class, classes.probability, CLASSES)
        shape = _SECTIONS[-1] + len(token_counts), WIDTH
        weights = np.random.default_rng(0).normal(0, 0.1, shape).astype(np.float32)
        params = Parameters.of(weights)
        params.embedding[:, -1] = 1
        params.output[:, WIDTH - 1] = np.log(class_priors + 1e-9)
        params.distance_bias[:] = -np.log1p(np.arange(2 * STRIDE))
        return cls(weights, classes)

    def _forward(self, windows: Windows) -> _Activations:
        params = Parameters.of(self.weights)
        embedded = params.embedding.take(windows.inputs.ravel(), axis=0)
        keys = sliding_window_view(embedded, (2 * STRIDE, WIDTH))[::STRIDE, 0]
        features = np.empty((2 * WIDTH, windows.targets.size), embedded.dtype)
        token_features = features[:WIDTH]
        context = features[WIDTH:]
        token_features[:] = embedded[STRIDE:].T
        queries = params.query @ token_features
        attention = _clipped_exp(keys @ _reshape_by_window(queries))
        attention *= np.exp(params.distance_bias)[_DISTANCE] * _CAUSAL_MASK
        attention[windows.opens_text, :STRIDE] = 0
        np.matmul(keys.mT, attention, out=_reshape_by_window(context))
        scale = 1 / context[-1]
        context *= scale
        return _Activations(
            keys,
            queries,
            attention,
            scale,
            features,
            _clipped_exp(params.output @ features),
        )

    def _target_cells(self, windows: Windows) -> np.ndarray:
        classes = self.classes.token_class.take(windows.targets.ravel()).astype(np.intp)
        return classes * len(classes) + np.arange(len(classes))

    def token_log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the natural log probability of each target token, or zero for padding."""
        odds = self._forward(windows).class_odds
        class_log_probs = np.log(
            odds.take(self._target_cells(windows)) / odds.sum(axis=0)
        )
        within_class_log_probs = self.classes.log_share(
            windows.inputs[1:].ravel(), windows.targets.ravel()
        )
        return (class_log_probs + within_class_log_probs) * windows.is_token.ravel()

    def log_probabilities(
        self, ids: np.ndarray, offsets: np.ndarray, end_id: int
    ) -> np.ndarray:
        """Return the natural log probability of each token sequence, including its end token."""
        windows, window_offsets = Windows.of(ids, offsets, end_id)
        token_log_probs = np.concatenate(
            [self.token_log_probabilities(batch) for batch in windows.steps()]
        )
        return segment_sums(token_log_probs, window_offsets * STRIDE, np.float64)

    def gradient(self, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the negative log-likelihood: row indices into ``weights`` and their gradients."""
        params = Parameters.of(self.weights)
        activations = self._forward(windows)
        d_logits = activations.class_odds
        d_logits *= windows.is_token.ravel() / d_logits.sum(axis=0)
        d_logits.ravel()[self._target_cells(windows)] -= windows.is_token.ravel()
        d_token_features, d_context = (params.output.T @ d_logits).reshape(2, WIDTH, -1)
        # Backpropagate through the normalization, which divided the context by its last feature.
        d_context[-1] -= np.einsum("ij,ij->j", d_context, activations.features[WIDTH:])
        d_context *= activations.attention_scale
        d_scores = activations.keys @ _reshape_by_window(d_context)
        d_scores *= activations.attention
        d_queries = np.empty_like(activations.queries)
        np.matmul(activations.keys.mT, d_scores, out=_reshape_by_window(d_queries))
        d_token_features += params.query.T @ d_queries
        d_keys = activations.attention @ _reshape_by_window(d_context).mT.copy()
        d_keys += d_scores @ _reshape_by_window(activations.queries).mT.copy()
        d_embedded = np.zeros((*windows.inputs.shape, WIDTH), d_keys.dtype)
        d_embedded[1:] = _reshape_by_window(d_token_features).mT
        d_embedded[1:] += d_keys[:, STRIDE:]
        d_embedded[:-1] += d_keys[:, :STRIDE]

        is_used = np.zeros(len(params.embedding), bool)
        is_used[windows.inputs] = True
        used_ids = np.flatnonzero(is_used)
        id_to_row = np.empty(len(is_used), np.intp)
        id_to_row[used_ids] = np.arange(len(used_ids))
        input_rows = id_to_row.take(windows.inputs.ravel())
        gradient = np.zeros((_SECTIONS[-1] + len(used_ids), WIDTH), self.weights.dtype)
        d_params = Parameters.of(gradient)
        d_params.query[:] = d_queries @ activations.features[:WIDTH].T
        d_params.output[:] = d_logits @ activations.features.T
        d_params.distance_bias[:] = np.bincount(
            _DISTANCE[_CAUSAL_MASK], d_scores.sum(axis=0)[_CAUSAL_MASK]
        )
        for feature in range(WIDTH - 1):
            np.add.at(
                d_params.embedding[:, feature],
                input_rows,
                d_embedded.reshape(-1, WIDTH)[:, feature],
            )
        return np.append(np.arange(_SECTIONS[-1]), _SECTIONS[-1] + used_ids), gradient


class Trainer:
    """Trains a copy of a model with AdaGrad and accumulates the training data's bigram counts in ``pairs``."""

    def __init__(self, model: AttentionModel, learning_rate: float):
        self.model = model._replace(weights=model.weights.copy())
        self.pairs = np.zeros((GROUPS, GROUPS), np.int64)
        self._learning_rate = learning_rate
        self._squares = np.ones_like(model.weights)

    def learn(self, ids: np.ndarray, offsets: np.ndarray, end_id: int) -> None:
        """Train on the given token sequences, taking one optimizer step per mini-batch of windows."""
        for batch in Windows.of(ids, offsets, end_id)[0].steps():
            self.model.classes.count_pairs(
                self.pairs,
                batch.inputs[1:][batch.is_token],
                batch.targets[batch.is_token],
            )
            rows, gradient = self.model.gradient(batch)
            squared_grad_sum = self._squares[rows] = (
                self._squares.take(rows, axis=0) + gradient * gradient
            )
            self.model.weights[rows] -= (
                self._learning_rate * gradient / np.sqrt(squared_grad_sum)
            )
