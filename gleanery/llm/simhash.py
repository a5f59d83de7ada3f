"""Near-duplicate detection using SimHash fingerprints bucketed by Golay-code keys.

Texts are read once and the search runs only on distinct fingerprints, so a large group of exact
duplicates costs no more to search than a single document.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    struct,
)

from gleanery.functions.arrays import long_array
from gleanery.llm.documents import (
    document_key,
    deduplicate_by_key,
    map_text_batches,
    releasing_shuffles,
)
from gleanery.llm.golay import FINGERPRINT_BITS, MAX_DISTANCE, GolayHasher, flip_masks
from gleanery.llm.words import Words, concat_ranges
from gleanery.operators.graphs import connected_components
from gleanery.operators.joins import lookup_join
from gleanery.runtime.frames import unique_column_name
from gleanery.runtime.scratch import stage

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
# Buckets up to this size use a self-join; larger ones are searched in linear time.
MAX_SELF_JOIN_BUCKET_SIZE = 32


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the ``text`` column.

    A bit is set if it is set in the XXH64 hashes of more than half the ASCII-lowercased word
    shingles. A text shorter than ``shingle_words`` is treated as a single shingle. Null texts and
    texts with no words have fingerprint 0.
    """
    return map_text_batches(
        partial(_compute_fingerprints, shingle_words), "fingerprint bigint"
    )["fingerprint"]


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    n_shingles = np.maximum(words.window_counts(shingle_words), words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    text_indices = words.owners[starts]
    ends = np.minimum(starts + shingle_words, words.offsets[text_indices + 1])
    hash_bytes = words.phrase_hashes(starts, ends).view(np.uint8).reshape(-1, 8)
    # Deriving bit counts from per-byte histograms is faster than counting all 64 bits separately.
    byte_to_bits = (
        np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8).astype(float)
    )
    bit_counts = [
        np.bincount(
            text_indices * 256 + byte_values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        @ byte_to_bits
        for byte_values in hash_bytes.T
    ]
    return [np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None]).view(np.int64)]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance`` (at
    most 4). ``component_id`` is the smallest id in the document's connected component.

    Null texts and texts with no words all have fingerprint 0, so they share a component. Duplicate
    rows are preserved. ``component_id`` is null only if every id in the component is null. Other
    columns are ignored, and empty input produces empty output.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    groups = members.groupBy("group").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    return lookup_join(members, groups.filter("n > 1"), "group", "left").select(
        "doc_id", "fingerprint", coalesce("first", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group in ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by hash.
    """
    key_col = unique_column_name("key", docs)
    first_key = F.min(struct(isnull("doc_id"), "doc_id", "key"))["key"].alias(key_col)
    retained_keys = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("group")
        .agg(first_key)
    )
    candidates = deduplicate_by_key(docs.withColumn(key_col, document_key()), key_col)
    return candidates.join(retained_keys.select(key_col), key_col, "left_semi").drop(
        key_col
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return the ``key``, ``doc_id``, ``fingerprint`` and ``group`` label of each row."""
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Shingles need a word, and the distance must be 0 to {MAX_DISTANCE}."
        )
    fingerprint = simhash(shingle_words).alias("fingerprint")
    with releasing_shuffles(docs.sparkSession):
        fingerprints = stage(
            docs.select(document_key().alias("key"), "doc_id", fingerprint)
        )
        components = connected_components(link_fingerprints(fingerprints, max_distance))
        labels = components.selectExpr("node AS fingerprint", "component")
        labelled = lookup_join(fingerprints, labels, "fingerprint", "left")
        group = coalesce("component", "fingerprint").alias("group")
        return stage(labelled.select(*fingerprints.columns, group))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    max_self_join_size: int = MAX_SELF_JOIN_BUCKET_SIZE,
) -> DataFrame:
    """Return verified edges (``a``, ``b``) between similar fingerprints.

    Any two fingerprints within ``max_distance`` are connected, directly or transitively.
    """
    hasher = GolayHasher(max_distance)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, keys = hasher.keys(batch["fingerprint"].to_numpy())
            yield batch.take(row_indices).append_column("bucket", pa.array(keys))

    unique_fingerprints = fingerprints.select("fingerprint").distinct()
    bucketed = stage(
        unique_fingerprints.mapInArrow(
            assign_buckets, "fingerprint bigint, bucket bigint"
        )
    )
    shared_buckets = (
        bucketed.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    members = stage(lookup_join(bucketed, shared_buckets, "bucket"))
    is_hot_bucket = col("size") > max_self_join_size
    left, right = (
        members.filter(~is_hot_bucket).selectExpr("bucket", f"fingerprint AS {alias}")
        for alias in "ab"
    )
    pairs = left.join(right, "bucket").filter("a < b").select("a", "b")
    candidates = pairs.unionByName(
        _hot_bucket_candidates(members.filter(is_hot_bucket), max_distance)
    )
    return candidates.filter(expr("bit_count(a ^ b)").between(1, max_distance))


def _hot_bucket_candidates(
    hot_bucket_members: DataFrame, max_distance: int
) -> DataFrame:
    """Generate candidate pairs for hot buckets that preserve the connectivity of a self-join.

    Two similar fingerprints share a midpoint within ``ceil(max_distance / 2)`` bits of both. At
    distance 2, each fingerprint has 65 possible midpoints and each midpoint has at most 65
    fingerprints. Pairing each with the fingerprint nearest the midpoint preserves connectivity.
    """
    masks = flip_masks(FINGERPRINT_BITS, math.ceil(max_distance / 2)).view(np.int64)
    nearest = F.min(struct(bit_count("mask"), "a")).over(
        Window.partitionBy(expr("a ^ mask"))
    )
    return (
        hot_bucket_members.selectExpr("fingerprint AS a")
        .distinct()
        .withColumn("mask", explode(long_array(masks.tolist())))
        .select("a", nearest["a"].alias("b"))
    )
