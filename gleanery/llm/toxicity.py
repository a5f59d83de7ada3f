"""Score documents for toxicity with a subword classifier trained on labelled examples."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    get,
    lit,
    log,
    sqrt,
    struct,
    when,
    xxhash64,
)

from gleanery.llm.documents import map_text_batches, sanitized_text, with_fields
from gleanery.llm.subword_model import (
    N_BUCKETS,
    N_CLASSES,
    SubwordBags,
    SubwordModel,
    TrainingConfig,
    update_document_frequencies,
    subword_bags,
    train,
)
from gleanery.llm.words import as_lists, bounded_slices
from gleanery.runtime.scratch import stage

EXAMPLES_PER_CLASS = 5000
SAMPLING_MARGIN = 4
N_EMBEDDINGS = 2048
THRESHOLD = 0.7
EXAMPLE_TASKS = 8


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    n_embeddings: int = N_EMBEDDINGS,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a classifier on the full text of the documents in ``labels`` (``doc_id``, ``toxic``).

    Samples at most ``examples_per_class`` examples per class by hashing the id. Embeddings are
    learned for the ``n_embeddings`` subwords whose frequency differs most between classes. Texts
    stay on the executors; only the features for those subwords are collected to the driver.

    Null ids and labels other than 0 or 1 are ignored. Examples are deduplicated, and null text is
    treated as empty. With no examples, the model scores everything 0.5. With only one class, it
    always predicts that class.
    """
    examples = _sample_examples(docs, labels, examples_per_class)
    examples = examples.repartition(EXAMPLE_TASKS, "digest")
    top_subwords = (
        _select_discriminative_subwords(examples, n_embeddings)
        .toArrow()
        .sort_by("bucket")
    )
    buckets = top_subwords["bucket"].to_numpy()
    contrast = top_subwords["contrast"].to_numpy()

    features = map_text_batches(
        partial(_bag_lists, buckets), "rows array<int>, shares array<float>"
    )
    training_data = with_fields(examples, features).drop("text").toArrow()
    training_data = training_data.sort_by(
        [("digest", "ascending"), ("label", "ascending")]
    )
    rows = training_data["rows"].combine_chunks()
    frequencies = training_data["shares"].combine_chunks()
    coo_arrays = (
        rows.value_parent_indices(),
        rows.flatten().cast(pa.int64()),
        frequencies.flatten(),
    )
    bags = SubwordBags(*(array.to_numpy() for array in coo_arrays))
    relevance = contrast / contrast.max(initial=0)
    return train(buckets, relevance, bags, training_data["label"].to_numpy(), config)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    def limit_per_class(df: DataFrame, order_by: Column | str) -> DataFrame:
        class_dfs = (df.filter(col("label") == label) for label in range(N_CLASSES))
        return reduce(
            DataFrame.union,
            (class_df.orderBy(order_by).limit(max_per_class) for class_df in class_dfs),
        )

    doc_labels = labels.select(
        "doc_id", col("toxic").try_cast("int").alias("label")
    ).dropna()
    class_counts = doc_labels.agg(
        *(count_if(col("label") == label) for label in range(N_CLASSES))
    ).first()
    # Downsample by the same hash first so the final top-N task receives few rows.
    fractions = lit(
        [SAMPLING_MARGIN * max_per_class / max(count, 1) for count in class_counts]
    )
    uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    downsampled = doc_labels.filter(
        uniform_hash <= get(fractions, col("label"))
    ).distinct()
    sample = broadcast(limit_per_class(downsampled, uniform_hash))
    texts = docs.select("doc_id", sanitized_text().alias("text")).join(sample, "doc_id")
    examples = stage(
        texts.select("text", "label", xxhash64("text").alias("digest")).distinct()
    )
    # A doc_id can map to multiple texts, so reapply the per-class limit after the join.
    sampled_keys = limit_per_class(examples.select("label", "digest"), "digest")
    return examples.join(broadcast(sampled_keys), ["label", "digest"], "left_semi")


def _select_discriminative_subwords(examples: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` buckets by ``contrast`` between the classes.

    Contrast is the absolute log ratio of the classes' relative document frequencies, minus its
    standard error. This excludes subwords that are common to both classes or differ only by chance.
    """
    class_counts = dict(examples.groupBy("label").count().collect())
    class_ratio = class_counts.get(0, 1) / class_counts.get(1, 1)
    doc_frequencies = (
        examples.mapInArrow(_count_buckets, "bucket bigint, clean int, toxic int")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    toxic_count = col("toxic") + 1
    clean_count = col("clean") + class_ratio
    contrast = F.abs(log(class_ratio * toxic_count / clean_count)) - sqrt(
        1 / toxic_count + 1 / clean_count
    )
    contrast = when(lit(len(class_counts) == N_CLASSES), contrast)
    scored = doc_frequencies.select("bucket", contrast.alias("contrast")).filter(
        "contrast > 0"
    )
    return scored.orderBy(desc("contrast"), "bucket").limit(n)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((N_CLASSES, N_BUCKETS), np.int32)
    for batch in batches:
        for row_slice in bounded_slices(batch["text"]):
            update_document_frequencies(
                batch["text"][row_slice], batch["label"][row_slice].to_numpy(), counts
            )
    nonempty_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [nonempty_buckets, *counts[:, nonempty_buckets]], ["bucket", "clean", "toxic"]
    )


def _bag_lists(buckets: np.ndarray, texts: pa.Array) -> list[pa.Array]:
    bags = subword_bags(texts, buckets)
    offsets = np.searchsorted(bags.texts, np.arange(len(texts) + 1))
    return [
        as_lists(bags.rows, offsets),
        as_lists(bags.shares.astype(np.float32), offsets),
    ]


def toxicity(model: SubwordModel) -> Column:
    """Return the predicted probability that the ``text`` column is toxic."""

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [
            model.probabilities(subword_bags(texts, model.buckets), len(texts))[:, 1]
        ]

    return map_text_batches(score_batch, "score double")["score"]


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    The score depends only on the full text. Null and empty texts score the same as a text with no
    discriminative subwords. All rows are preserved, including duplicates, and no shuffle is needed.
    Added columns overwrite existing ones of the same name.
    """
    scored = with_fields(docs, struct(toxicity(model).alias("score")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out rows that ``score_toxicity`` would classify as toxic, leaving others unchanged."""
    return docs.filter(toxicity(model) < threshold)
