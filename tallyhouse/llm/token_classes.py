"""Token classes and within-class token probabilities for the language model's class-based softmax.

Within-class probabilities are conditioned on the previous token. Bigrams are counted in a fixed-size table,
regardless of corpus or vocabulary size: each frequent token has its own group, and the remaining tokens in a class
share one group. Every bigram in the corpus is therefore counted, and the probabilities within a class sum to one for
any previous token.
"""

from typing import NamedTuple

import numpy as np

CLASSES, GROUPS = 32, 1024

# Smoothing strength: the weight, in bigram counts, of the within-class unigram prior.
_PRIOR_PAIRS = 8


class TokenClasses(NamedTuple):
    """Each token's unigram ``probability``, class, group and within-group probability (``in_group``).

    ``group_share[previous_group, group]`` is the probability of a group given its class and the previous group.
    """

    probability: np.ndarray
    token_class: np.ndarray
    token_group: np.ndarray
    in_group: np.ndarray
    group_share: np.ndarray

    @classmethod
    def of(cls, token_counts: np.ndarray, spelling_order: np.ndarray) -> "TokenClasses":
        """Split tokens in ``spelling_order`` into classes of equal probability mass, using only unigram counts."""
        probability = (token_counts + 0.5) / (token_counts + 0.5).sum()
        ordered_probs = probability[spelling_order]
        token_class = np.empty(len(probability), np.int8)
        token_class[spelling_order] = np.minimum(
            (np.cumsum(ordered_probs) - ordered_probs / 2) * CLASSES, CLASSES - 1
        )
        top_tokens = np.argsort(-probability, kind="stable")[: GROUPS - CLASSES]
        group = token_class.astype(np.intp)
        group[top_tokens] = CLASSES + np.arange(len(top_tokens))
        in_group = (probability / np.bincount(group, probability)[group]).astype(
            np.float32
        )
        zero_counts = np.zeros((GROUPS, GROUPS))
        return cls(probability, token_class, group, in_group, zero_counts).with_pairs(
            zero_counts
        )

    def _cells(self, prev_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return self.token_group.take(prev_tokens) * GROUPS + self.token_group.take(
            tokens
        )

    def count_pairs(
        self, bigram_counts: np.ndarray, prev_tokens: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Add each (previous token, token) pair to the ``GROUPS`` x ``GROUPS`` table ``bigram_counts``, in place."""
        np.add.at(bigram_counts.ravel(), self._cells(prev_tokens, tokens), 1)

    def with_pairs(self, bigram_counts: np.ndarray) -> "TokenClasses":
        """Return a copy with ``group_share`` estimated from the bigram counts collected by :meth:`count_pairs`."""
        mass = np.bincount(self.token_group, self.probability, GROUPS)
        group_class = np.zeros(GROUPS, np.intp)
        group_class[self.token_group] = self.token_class
        smoothed = (
            bigram_counts
            + _PRIOR_PAIRS
            * mass
            / np.bincount(group_class, mass).clip(min=1e-30)[group_class]
        )
        class_totals = (smoothed @ np.eye(CLASSES)[group_class]).clip(min=1e-30)
        return self._replace(
            group_share=(smoothed / class_totals.take(group_class, axis=1)).astype(
                np.float32
            )
        )

    def log_share(self, prev_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token, given its class and the previous token."""
        return np.log(
            self.group_share.take(self._cells(prev_tokens, tokens))
            * self.in_group.take(tokens)
        )
