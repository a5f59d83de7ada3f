"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a word is that of its class times that of the word within the class (Goodman,
"Classes for fast maximum entropy training", 2001). Classes are nested hierarchically, so a word
costs about three small softmaxes regardless of vocabulary size. A feature is a hash of some context
words and the parent class. It selects one weight per class member from a fixed-size table (Mikolov
et al., 2011).
"""

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from gleanery.llm.words import GOLDEN_GAMMA, mix64

CLASS_SIZE = 16
HASH_BITS = 17
# Backward offsets of each feature's context words: a bigram, a trigram and a skip bigram.
TEMPLATES = ((1,), (1, 2), (2,))
# Step size shared by a word's features. Values below 2 converge even if they always co-occur.
STEP_SIZE = 1.8
# Damps updates: a weight takes half its full step when its cumulative count reaches this value.
PRIOR_COUNT = 2.0
# Bound on the sum of a word's feature weights, which keeps every softmax within float32 range.
MAX_LOGIT = 24.0
# Sized so that a batch's softmaxes fit in the CPU cache.
TOKENS_PER_BATCH = 2**13


class SoftmaxBatch(NamedTuple):
    """One softmax per position in ``tokens``: its features' weight table ``rows``, the class
    members' unnormalized probabilities (``odds``), their ``totals``, and the target (``chosen``).
    """

    tokens: np.ndarray
    rows: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    chosen: np.ndarray


class MaxEntModel:
    """A language model over word ids with the given positive ``frequencies``.

    It is initialized to the unigram distribution, and the feature weights learn context effects.
    """

    def __init__(
        self,
        frequencies: np.ndarray,
        hash_bits: int = HASH_BITS,
        templates: Sequence[Sequence[int]] = TEMPLATES,
    ):
        self._n_words = len(frequencies)
        self._hash_bits = hash_bits
        self._templates = templates
        self._form_classes(frequencies)
        self.weights = np.zeros((2**hash_bits, CLASS_SIZE), np.float32)

    def _form_classes(self, frequencies: np.ndarray) -> None:
        """Build a Huffman tree of classes by merging the least frequent nodes until one remains."""
        n_classes = max(1, -(-(self._n_words - 1) // (CLASS_SIZE - 1)))
        self._class_of = np.full(self._n_words + n_classes, -1)
        self._member_no = np.zeros(self._n_words + n_classes, np.int8)
        self._bias = np.full((n_classes, CLASS_SIZE), -np.inf, np.float32)
        heap = sorted(zip(frequencies.tolist(), range(self._n_words)))
        for class_id in range(n_classes):
            size = len(heap) - (n_classes - 1 - class_id) * (CLASS_SIZE - 1)
            masses, members = map(
                np.array, zip(*(heapq.heappop(heap) for _ in range(size)))
            )
            self._class_of[members], self._member_no[members] = class_id, np.arange(
                size
            )
            self._bias[class_id, :size] = np.log(masses / masses.sum())
            heapq.heappush(heap, (masses.sum(), self._n_words + class_id))

    def _contexts(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash the context words for each template and token, without crossing text boundaries."""
        lookback = max(map(max, self._templates))
        # Left-pad each text with a sentinel id that no word uses.
        positions = np.arange(len(ids)) + lookback * np.repeat(
            np.arange(len(lengths)), lengths
        )
        padded = np.full(len(ids) + lookback * len(lengths), self._n_words, np.uint64)
        padded[lookback:][positions] = ids
        contexts = np.empty((len(self._templates), len(ids)), np.uint64)
        for template_idx, template in enumerate(self._templates):
            hashes = np.array([template_idx + 1], np.uint64)
            for distance in template:
                hashes = (
                    hashes * GOLDEN_GAMMA + padded[lookback - distance :][positions]
                )
            contexts[template_idx] = mix64(hashes)
        return contexts

    def _choices(self, ids: np.ndarray, lengths: np.ndarray) -> Iterator[SoftmaxBatch]:
        """Yield the softmaxes along each word's path through the class tree, from leaf to root."""
        contexts = self._contexts(ids, lengths)
        for start in range(0, len(ids), TOKENS_PER_BATCH):
            members = ids[start : start + TOKENS_PER_BATCH]
            positions = start + np.arange(len(members))
            while len(positions):
                classes = self._class_of[members]
                hashes = (
                    contexts.take(positions, axis=1) + classes.view(np.uint64)
                ) * GOLDEN_GAMMA
                rows = (hashes >> (64 - self._hash_bits)).view(np.int64)
                odds = self._odds(classes, rows)
                targets = self._member_no[members]
                yield SoftmaxBatch(
                    positions, rows, odds, np.einsum("ij->i", odds), targets
                )
                non_root = np.flatnonzero(classes < len(self._bias) - 1)
                positions = positions[non_root]
                members = self._n_words + classes[non_root]

    def _odds(self, classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        logits = self._bias.take(classes, axis=0)
        for feature_rows in rows:
            logits += self.weights.take(feature_rows, axis=0)
        return np.exp(logits, out=logits)

    def log10_probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each word's log10 probability, given concatenated ids and per-text lengths."""
        probs = np.ones(len(ids))
        for positions, _, odds, totals, targets in self._choices(ids, lengths):
            probs[positions] *= (
                odds.take(np.arange(0, odds.size, CLASS_SIZE) + targets) / totals
            )
        return np.log10(probs)

    def zero_counts(self) -> np.ndarray:
        """Return a zero-initialized buffer for ``add_counts``."""
        return np.zeros((2, *self.weights.shape), np.float32)

    def add_counts(
        self, ids: np.ndarray, lengths: np.ndarray, counts: np.ndarray
    ) -> None:
        """Accumulate each weight's observed and expected feature counts into ``counts``.

        Their difference is the gradient of the log-likelihood.
        """
        observed, expected = counts
        # Scatter-add costs the same for complex and real values, so pack two members per element.
        packed_sums = np.zeros((len(self.weights), CLASS_SIZE // 2), np.complex64)
        for _, rows, odds, totals, targets in self._choices(ids, lengths):
            np.add.at(
                observed.ravel(), (rows * CLASS_SIZE + targets).ravel(), np.float32(1)
            )
            scale = (1 / totals).astype(np.complex64)
            packed_probs = np.multiply(odds.view(np.complex64).T, scale, order="C")
            for feature_rows in rows:
                for sums, probs in zip(packed_sums.T, packed_probs):
                    np.add.at(sums, feature_rows, probs)
        expected += packed_sums.view(np.float32)

    def ascend(self, counts: np.ndarray, cumulative_counts: np.ndarray) -> None:
        """Take a gradient ascent step using a batch's summed counts from ``add_counts``.

        Each weight's step is divided by its entry in ``cumulative_counts``, which is updated in
        place. As in Newton's method, this lets one step size work for any batch size.
        """
        observed, expected = counts
        cumulative_counts += (observed + expected) / 2
        learning_rate = STEP_SIZE / len(self._templates)
        max_weight = MAX_LOGIT / len(self._templates)
        self.weights += (
            learning_rate * (observed - expected) / (PRIOR_COUNT + cumulative_counts)
        )
        self.weights.clip(-max_weight, max_weight, out=self.weights)
