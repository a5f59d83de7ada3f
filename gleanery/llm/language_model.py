"""Train a maximum-entropy language model on a corpus and score documents with it.

A text is tokenized into ASCII-lowercased words followed by an end token. All training tokens are
counted in a table that grows with the corpus and stays distributed. The most frequent tokens have
their own softmax outputs. Rare tokens and the unknown token share a single output, whose
probability is split according to their counts in that table.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    log10,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from gleanery.functions.hashing import hash_bucket
from gleanery.llm.documents import map_text_batches, releasing_shuffles, sanitized_text
from gleanery.llm.maxent import HASH_BITS, MaxEntModel
from gleanery.llm.words import (
    SLICE_BYTES,
    Words,
    as_lists,
    bounded_slices,
    counts_to_offsets,
)
from gleanery.operators.joins import lookup_join
from gleanery.runtime.frames import unique_column_name
from gleanery.runtime.parallel import MIN_TASKS
from gleanery.runtime.scratch import stage

VOCABULARY_SIZE = 2**16
# Tokens below this count have too few contexts to learn from.
MIN_VOCABULARY_COUNT = 3
N_STEPS = 4
SMOOTHING = 0.5
# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""
# A gradient is as large as the model, so each task reads about this many tokens before emitting one.
TOKENS_PER_GRADIENT = 2**21
# Per-task gradients are split into at most this many shards, which are summed in parallel.
MAX_SHARDS = 256


class Vocabulary(NamedTuple):
    """The frequent ``tokens`` and their ``counts``. All other tokens map to id ``len(tokens)``."""

    tokens: pa.Array
    counts: np.ndarray

    def ids(self, tokens: Words) -> np.ndarray:
        """Return the id of each token."""
        indices = pc.index_in(tokens.values, self.tokens)
        return indices.fill_null(len(self.tokens)).to_numpy().astype(np.int64)


class LanguageModel(NamedTuple):
    """A fitted model. ``counts`` has ``token`` and ``n`` for all ``n_distinct`` training tokens."""

    network: MaxEntModel
    vocabulary: Vocabulary
    counts: DataFrame
    n_tokens: int
    n_distinct: int
    rare_mass: float


def fit_language_model(
    docs: DataFrame,
    vocabulary_size: int = VOCABULARY_SIZE,
    hash_bits: int = HASH_BITS,
    n_steps: int = N_STEPS,
) -> LanguageModel:
    """Train on the full text of every row, in one epoch of ``n_steps`` gradient updates.

    In each update, tasks compute partial gradients over their partition of the mini-batch, which
    are summed on the cluster. The weights sent to each task take ``2 ** hash_bits * 64`` bytes. Null
    text is treated as empty, duplicate rows all count, and empty input yields an empty vocabulary.
    """
    step_col = hash_bucket(n_steps, "doc_id", "text").alias("step")
    texts = docs.select(sanitized_text().alias("text"), step_col)
    with releasing_shuffles(docs.sparkSession):
        partial_counts = texts.select("text").mapInArrow(
            _count_tokens, "token string, n bigint"
        )
        counts = stage(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
        n_tokens, n_distinct = counts.agg(zeroifnull(F.sum("n")), count("*")).first()
        vocabulary = _build_vocabulary(counts, vocabulary_size)

        smoothed_counts = vocabulary.counts + SMOOTHING
        rare_mass = _total_mass(n_tokens, n_distinct) - float(smoothed_counts.sum())
        network = MaxEntModel(np.append(smoothed_counts, rare_mass), hash_bits)
        cumulative_counts = np.zeros_like(network.weights)
        n_tasks = max(MIN_TASKS, math.ceil(n_tokens / n_steps / TOKENS_PER_GRADIENT))
        for step in range(n_steps):
            batch = texts.filter(col("step") == step).select("text").coalesce(n_tasks)
            network.ascend(
                _aggregate_feature_counts(batch, network, vocabulary), cumulative_counts
            )
    return LanguageModel(network, vocabulary, counts, n_tokens, n_distinct, rare_mass)


def _build_vocabulary(counts: DataFrame, size: int) -> Vocabulary:
    """Select the top ``size`` tokens, finding the count cutoff first to keep the sort small."""
    histogram = counts.filter(col("n") >= MIN_VOCABULARY_COUNT).groupBy("n").count()
    cutoff, n_selected = MIN_VOCABULARY_COUNT, 0
    for n, n_tokens in histogram.orderBy(desc("n")).take(size):
        if n_selected < size:
            cutoff, n_selected = n, n_selected + n_tokens
    top = (
        counts.filter(col("n") >= cutoff)
        .orderBy(desc("n"), "token")
        .limit(size)
        .toArrow()
    )
    return Vocabulary(top["token"].combine_chunks(), top["n"].to_numpy())


def _total_mass(n_tokens: int, n_distinct: int) -> float:
    return n_tokens + SMOOTHING * (n_distinct + 1)


def _tokenize(texts: pa.Array) -> Words:
    words = Words.of(pc.ascii_lower(texts))
    indices = np.insert(
        np.arange(len(words.values)), words.offsets[1:], len(words.values)
    )
    return Words(
        pa.concat_arrays([words.values, pa.array([END_TOKEN])]).take(indices),
        words.counts + 1,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Counting uses little memory, and larger slices leave fewer partial counts to aggregate.
        for rows in bounded_slices(batch["text"], 8 * SLICE_BYTES):
            token_counts = _tokenize(batch["text"][rows]).values.value_counts()
            yield pa.record_batch(token_counts.flatten(), ["token", "n"])


def _aggregate_feature_counts(
    texts: DataFrame, network: MaxEntModel, vocabulary: Vocabulary
) -> np.ndarray:
    """Sum the observed and expected feature counts for each weight across all texts."""
    n_shards = min(MAX_SHARDS, len(network.weights))

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = network.zero_counts()
        for batch in batches:
            for rows in bounded_slices(batch["text"], 2 * SLICE_BYTES):
                tokens = _tokenize(batch["text"][rows])
                network.add_counts(vocabulary.ids(tokens), tokens.counts, counts)
        shards = counts.reshape(n_shards, -1)
        shard_ids = np.flatnonzero(shards.any(axis=1))
        payloads = pa.array(
            (shards[shard_id].tobytes() for shard_id in shard_ids), pa.binary()
        )
        yield pa.record_batch([shard_ids, payloads], ["stripe", "cells"])

    schema = "stripe bigint, cells binary"
    sums = (
        texts.mapInArrow(count_features, schema)
        .groupBy("stripe")
        .applyInArrow(_sum_shards, schema)
    )
    total = network.zero_counts()
    for shard_id, payload in zip(*sums.toArrow().to_pydict().values()):
        total.reshape(n_shards, -1)[shard_id] = np.frombuffer(payload, np.float32)
    return total


def _sum_shards(
    key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffers = (payload.as_buffer() for batch in batches for payload in batch["cells"])
    total = sum(np.frombuffer(buffer, np.float32).astype(float) for buffer in buffers)
    yield pa.record_batch(
        {"stripe": list(key), "cells": [total.astype(np.float32).tobytes()]}
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row's full text, adding the score columns and dropping ``text``.

    ``score`` is the model's log10 probability of the ``n_tokens`` tokens, of which ``n_known`` were
    seen in training. ``base_score`` is the log10 probability under a smoothed unigram baseline.

    Null text is treated as empty and has only the end token. All rows are preserved, including
    those with null or duplicate ids. Added columns overwrite input columns of the same name. Only
    rare words are shuffled.
    """
    id_col, stats_col, rare_col = (
        unique_column_name(name, docs) for name in ("row", "own", "rare")
    )
    local_stats = map_text_batches(
        partial(_score_texts, model.network, model.vocabulary),
        "n_tokens bigint, n_rare bigint, log_mass double, score double, rare array<string>",
    )
    indexed = docs.withColumn(stats_col, local_stats).withColumn(
        id_col, monotonically_increasing_id()
    )
    scored = stage(indexed.drop("text"))

    rare_tokens = scored.select(id_col, explode(f"{stats_col}.rare").alias("token"))
    matched = lookup_join(rare_tokens, model.counts, "token", strategy="shuffle_hash")
    log_gain = F.sum(log10(col("n") / SMOOTHING + 1)).alias("gain")
    rare_stats = matched.groupBy(id_col).agg(
        struct(count("*").alias("n"), log_gain).alias(rare_col)
    )

    n_tokens = col(f"{stats_col}.n_tokens")
    n_rare = col(f"{stats_col}.n_rare")
    rare_log_mass = n_rare * np.log10(SMOOTHING) + zeroifnull(f"{rare_col}.gain")
    log_total = np.log10(_total_mass(model.n_tokens, model.n_distinct))
    scores = {
        "n_tokens": n_tokens,
        "n_known": n_tokens - n_rare + zeroifnull(f"{rare_col}.n"),
        "base_score": col(f"{stats_col}.log_mass")
        + rare_log_mass
        - n_tokens * log_total,
        "score": col(f"{stats_col}.score")
        + rare_log_mass
        - n_rare * np.log10(model.rare_mass),
    }
    return (
        scored.join(rare_stats, id_col, "left")
        .withColumns(scores)
        .drop(id_col, stats_col, rare_col)
    )


def _score_texts(network: MaxEntModel, vocabulary: Vocabulary, texts: pa.Array) -> list:
    tokens = _tokenize(texts)
    ids = vocabulary.ids(tokens)
    is_rare = ids == len(vocabulary.tokens)
    n_rare = tokens.sum_per_text(is_rare)
    log_masses = np.append(np.log10(vocabulary.counts + SMOOTHING), 0)[ids]
    return [
        tokens.counts,
        n_rare,
        np.add.reduceat(log_masses, tokens.offsets[:-1]),
        np.add.reduceat(
            network.log10_probabilities(ids, tokens.counts), tokens.offsets[:-1]
        ),
        as_lists(tokens.values.filter(is_rare), counts_to_offsets(n_rare)),
    ]
