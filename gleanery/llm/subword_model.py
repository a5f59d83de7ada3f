"""A fastText-style linear softmax classifier over mean subword embeddings (Joulin et al., 2016).

Each word is wrapped in boundary markers, and its subwords are the whole word and its character
n-grams. Subwords are hashed into buckets, so an unseen misspelling still shares most of its
embeddings with the correctly spelled word.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gleanery.llm.words import (
    SpanHasher,
    Words,
    code_points,
    counts_to_offsets,
    concat_ranges,
)

NGRAM_LENGTHS = (3, 4, 5, 6)
BUCKET_BITS = 22
N_BUCKETS = 2**BUCKET_BITS
N_CLASSES = 2
# Decay rates (beta1, beta2) for Adam's first and second moment estimates.
ADAM_DECAYS = (0.9, 0.99)


def normalize_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase words and strip surrounding punctuation."""
    words = Words.of(pc.utf8_lower(texts))
    return Words(
        pc.ascii_trim(words.values, string.punctuation), words.counts
    ).without_empty()


def hash_subwords(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, subword buckets) for whole words, then for each n-gram length."""
    chars, lengths = code_points(pc.binary_join_element_wise("<", words, ">", ""))
    hasher = SpanHasher(chars)
    offsets = counts_to_offsets(lengths)
    word_indices = np.arange(len(words))

    def hash_to_buckets(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (hasher(starts, ends) >> (64 - BUCKET_BITS)).view(np.int64)

    yield word_indices, hash_to_buckets(offsets[:-1], offsets[1:])
    for n in NGRAM_LENGTHS:
        ngram_counts = np.where(lengths > n, lengths - n + 1, 0)
        starts = concat_ranges(offsets[:-1], ngram_counts)
        yield np.repeat(word_indices, ngram_counts), hash_to_buckets(starts, starts + n)


def update_document_frequencies(
    texts: pa.Array, labels: np.ndarray, counts: np.ndarray
) -> None:
    """Increment ``counts[label, bucket]`` in place, once per text with a subword in that bucket."""
    words = normalize_words(texts)
    codes, vocabulary = words.encode()
    text_indices, codes = np.divmod(pd.unique(words.owners << 32 | codes), 2**32)
    for word_indices, buckets in hash_subwords(vocabulary.take(codes)):
        flat_indices = np.sort(text_indices[word_indices] * N_BUCKETS + buckets)
        rows, buckets = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], N_BUCKETS
        )
        np.add.at(
            counts.ravel(), labels[rows] * N_BUCKETS + buckets, counts.dtype.type(1)
        )


class SubwordBags(NamedTuple):
    """A sparse bag-of-subwords matrix in coordinate (COO) format.

    ``shares[i]`` is the fraction of subwords in text ``texts[i]`` that use embedding ``rows[i]``.
    """

    texts: np.ndarray
    rows: np.ndarray
    shares: np.ndarray


def subword_bags(texts: pa.Array, buckets: np.ndarray) -> SubwordBags:
    """Build bag-of-subwords features, in text order, over the sorted embedding ``buckets``."""
    words = normalize_words(texts)
    codes, vocabulary = words.encode()
    has_embedding = np.zeros(N_BUCKETS, bool)
    has_embedding[buckets] = True
    n_subwords = np.zeros(len(vocabulary), np.int64)
    packed_pairs = []
    width = max(len(buckets), 1)
    for word_indices, subword_buckets in hash_subwords(vocabulary):
        n_subwords += np.bincount(word_indices, minlength=len(vocabulary))
        is_known = has_embedding[subword_buckets]
        packed_pairs.append(
            word_indices[is_known] * width
            + np.searchsorted(buckets, subword_buckets[is_known])
        )
    word_indices, rows = np.divmod(np.sort(np.concatenate(packed_pairs)), width)
    n_rows = np.bincount(word_indices, minlength=len(vocabulary))
    embedding_rows = rows[
        concat_ranges(counts_to_offsets(n_rows)[codes], n_rows[codes])
    ]
    flat_indices, counts = np.unique_counts(
        np.repeat(words.owners, n_rows[codes]) * width + embedding_rows
    )
    text_indices, rows = np.divmod(flat_indices, width)
    return SubwordBags(
        text_indices, rows, counts / words.sum_per_text(n_subwords[codes])[text_indices]
    )


def _sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    return np.stack(
        [np.bincount(rows, vector[columns] * values, n_rows) for vector in dense.T],
        axis=1,
    )


class SubwordModel(NamedTuple):
    """Model parameters: one embedding per entry in ``buckets``, plus softmax weights and bias.

    All other buckets have an implicit zero embedding.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, bags: SubwordBags, n_texts: int) -> np.ndarray:
        """Return the class probabilities for each text."""
        # The model is linear, so the embeddings can be projected before they are averaged.
        logits = (
            _sparse_product(*bags, self.embeddings @ self.weights, n_texts) + self.bias
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class TrainingConfig(NamedTuple):
    """Training hyperparameters. The L2 ``penalty`` is weaker for more relevant embeddings."""

    dimensions: int = 16
    epochs: int = 200
    learning_rate: float = 0.3
    penalty: float = 1e-7
    seed: int = 42


def train(
    buckets: np.ndarray,
    relevance: np.ndarray,
    bags: SubwordBags,
    labels: np.ndarray,
    config: TrainingConfig,
) -> SubwordModel:
    """Jointly train the embeddings and softmax layer with Adam on the cross-entropy loss.

    Class weights are balanced. Each bucket's ``relevance`` (0 to 1) scales its step size and
    inversely scales its regularization, so discriminative subwords are learned from few examples.
    """
    rng = np.random.default_rng(config.seed)
    scales = (relevance[:, None], 1.0, 1.0)
    model = SubwordModel(
        buckets,
        np.zeros((len(buckets), config.dimensions)),
        rng.normal(size=(config.dimensions, N_CLASSES)),
        np.zeros(N_CLASSES),
    )
    targets = np.eye(N_CLASSES)[labels]
    sample_weights = 1 / (N_CLASSES * np.bincount(labels)[labels, None])
    moments = [np.zeros((2, *parameter.shape)) for parameter in model[1:]]
    for epoch in range(1, config.epochs + 1):
        errors = (model.probabilities(bags, len(labels)) - targets) * sample_weights
        bucket_errors = _sparse_product(
            bags.rows, bags.texts, bags.shares, errors, len(buckets)
        )
        gradients = (
            bucket_errors @ model.weights.T,
            model.embeddings.T @ bucket_errors,
            errors.sum(axis=0),
        )
        learning_rate = config.learning_rate * (1 - (epoch - 1) / config.epochs)
        for parameter, gradient, scale, state in zip(
            model[1:], gradients, scales, moments
        ):
            regularized_gradient = gradient * scale + config.penalty * parameter / scale
            parameter -= (
                learning_rate
                * scale
                * _adam_direction(state, regularized_gradient, epoch)
            )
    return model


def _adam_direction(moments: np.ndarray, gradient: np.ndarray, step: int) -> np.ndarray:
    for moment, decay, value in zip(moments, ADAM_DECAYS, (gradient, gradient**2)):
        moment += (1 - decay) * (value - moment)
    mean, mean_square = (
        moment / (1 - decay**step) for moment, decay in zip(moments, ADAM_DECAYS)
    )
    return mean / (np.sqrt(mean_square) + 1e-12)
