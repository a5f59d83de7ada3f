"""Detect benchmark contamination using MinHash containment search over size partitions.

A short item has almost no Jaccard similarity to a long document that contains it, so their sketches
cannot be compared. Instead, an item's sketch (its smallest shingle hashes) is looked up among the
document's hashes. As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size and each
partition's upper bound sets its parameters. The sketch is larger than the number of shingles a
match may be missing, so there are no false negatives. Candidates are verified on all shingles.
"""

from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    size,
    sort_array,
    struct,
    xxhash64,
)

from gleanery.functions.once import evaluate_once
from gleanery.llm.documents import document_key, map_text_batches, with_fields
from gleanery.llm.words import Words, as_lists, counts_to_offsets, concat_ranges
from gleanery.operators.ordering import running_totals
from gleanery.runtime.frames import unique_column_name
from gleanery.runtime.scratch import stage

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# An index of this many shingles uses about 50 MB per task.
SHINGLES_PER_INDEX = 4_000_000
# Sketch hashes beyond the allowed misses, so that one common phrase does not produce a candidate.
EXTRA_HASHES = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    shingles_per_index: int = SHINGLES_PER_INDEX,
    output: str = "leaks",
) -> DataFrame:
    """Add a column listing the ``benchmark`` items (``item_id``, ``text``) found in each document.

    Each match has a ``containment`` (the fraction of the item's distinct word shingles found in the
    document) and an ``item_id``. Matches are sorted by containment, then id, both descending.
    Matching ignores case and non-alphanumeric characters within words.

    Each index is sent to every task and holds at most ``shingles_per_index`` shingles plus one
    item. A benchmark that fits in one index needs one scan and no shuffle; each additional index
    adds a scan.

    Texts and items that are null or have fewer than ``shingle_words`` words never match. Every
    document row is kept, with an empty list if it has no matches or the benchmark is empty.
    Duplicate benchmark rows count once, and null ids are reported like any other id. The output
    column replaces any input column of the same name.
    """
    if shingle_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "Shingles need a word, and the containment must be above 0 and up to 1."
        )
    items = _items_by_size(benchmark, shingle_words).withColumn(
        "index_no", expr(f"(total - size) div {shingles_per_index}")
    )
    last_index_no = items.agg(F.max("index_no")).first()[0] or 0
    match_type = (
        f"struct<containment: double, item_id: {dict(items.dtypes)['item_id']}>"
    )

    def search_index(index_no: int) -> Column:
        index_items = (
            items.where(col("index_no") == index_no)
            .select("item_id", "shingles")
            .toArrow()
        )
        index = ContainmentIndex(index_items, shingle_words, min_containment)
        return map_text_batches(index.search, f"leaks array<{match_type}>")["leaks"]

    key_col = unique_column_name("key", docs)
    prior_matches_col = unique_column_name("earlier", docs)
    matches = search_index(last_index_no)
    if last_index_no:
        keyed_df = docs.select(document_key().alias(key_col), "text")
        scans = (
            keyed_df.select(key_col, evaluate_once(search_index(n)).alias("found"))
            for n in range(last_index_no)
        )
        match_dfs = (
            stage(scan.select(key_col, explode("found").alias("leak")))
            for scan in scans
        )
        prior_matches_df = (
            reduce(DataFrame.union, match_dfs)
            .groupBy(key_col)
            .agg(collect_set("leak").alias(prior_matches_col))
        )
        docs = docs.withColumn(key_col, document_key()).join(
            stage(prior_matches_df), key_col, "left"
        )
        matches = concat(matches, coalesce(prior_matches_col, array()))
    sorted_matches = sort_array(array_distinct(matches), asc=False)
    return with_fields(docs, struct(sorted_matches.alias(output))).drop(
        key_col, prior_matches_col
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match. Other rows are unchanged."""
    matches_col = unique_column_name("leaks", docs)
    annotated_df = find_contamination(
        docs, benchmark, shingle_words, min_containment, output=matches_col
    )
    return annotated_df.where(size(matches_col) == 0).drop(matches_col)


def _items_by_size(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's sorted ``shingles``, ``size`` and running ``total``, smallest first."""
    hashes = map_text_batches(
        partial(_shingle_lists, shingle_words), "hashes array<bigint>"
    )["hashes"]
    items = (
        benchmark.select(
            "item_id",
            evaluate_once(sort_array(array_distinct(hashes))).alias("shingles"),
        )
        .distinct()
        .withColumns(
            {"size": size("shingles").cast("long"), "digest": xxhash64("shingles")}
        )
        .where("size > 0")
    )
    return running_totals(items, ["size", "digest", "item_id"], {"total": "size"})


def _shingles(shingle_words: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and each text's offset into it."""
    raw_words = Words.of(pc.utf8_lower(texts))
    has_non_alnum = pc.invert(pc.utf8_is_alnum(raw_words.values))
    stripped = pc.replace_substring_regex(
        raw_words.values.filter(has_non_alnum), r"[^\pL\pM\pN]+", ""
    )
    words = Words(
        pc.replace_with_mask(raw_words.values, has_non_alnum, stripped),
        raw_words.counts,
    ).without_empty()
    hashes = words.rolling_hashes(words.windows(shingle_words), shingle_words)
    return hashes.view(np.int64), counts_to_offsets(words.window_counts(shingle_words))


def _shingle_lists(shingle_words: int, texts: pa.Array) -> list[pa.Array]:
    return [as_lists(*_shingles(shingle_words, texts))]


def _allowed_misses(sizes: np.ndarray, min_containment: float) -> np.ndarray:
    return sizes - np.ceil(np.round(sizes * min_containment, 9)).astype(np.int64)


class SizePartition:
    """An inverted index over the MinHash sketches of similarly sized items.

    ``starts`` holds the offset of each item's sorted hashes in ``shingles``.
    """

    def __init__(
        self,
        items: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        shingles: np.ndarray,
        min_containment: float,
    ):
        allowed_misses = _allowed_misses(sizes, min_containment)
        sketch_sizes = np.minimum(allowed_misses.max() + EXTRA_HASHES, sizes)
        sketches = shingles[concat_ranges(starts, sketch_sizes)]
        order = np.argsort(sketches)
        self.minima = sketches[order]
        self._members = np.repeat(np.arange(len(items)), sketch_sizes)[order]
        self._items = items
        self._min_hits = sketch_sizes - allowed_misses

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the items with enough sketch hits in a document's sorted, distinct hashes."""
        probe_hashes = hashes[: np.searchsorted(hashes, self.minima[-1], "right")]
        low, high = (
            np.searchsorted(self.minima, probe_hashes, side)
            for side in ("left", "right")
        )
        members, hits = np.unique(
            self._members[concat_ranges(low, high - low)], return_counts=True
        )
        return self._items[members[hits >= self._min_hits[members]]]


class ContainmentIndex:
    """An index of items and their shingles. Sizes within a partition differ by less than 2x."""

    def __init__(self, items: pa.Table, shingle_words: int, min_containment: float):
        shingle_lists = items["shingles"].combine_chunks()
        self._ids = items["item_id"].combine_chunks()
        self._shingle_words = shingle_words
        self._shingles = shingle_lists.flatten().to_numpy()
        self._sizes = shingle_lists.value_lengths().to_numpy()
        self._starts = counts_to_offsets(self._sizes)[:-1]
        self._needed = self._sizes - _allowed_misses(self._sizes, min_containment)
        size_buckets = np.ceil(np.log2(self._sizes))
        members = (
            np.flatnonzero(size_buckets == bucket) for bucket in np.unique(size_buckets)
        )
        self._partitions = [
            SizePartition(
                m, self._starts[m], self._sizes[m], self._shingles, min_containment
            )
            for m in members
        ]
        min_hashes = np.concatenate(
            [self._shingles[:0], *(p.minima for p in self._partitions)]
        )
        self._all_minima = pd.Index(np.unique(min_hashes))

    def search(self, texts: pa.Array) -> list[pa.Array]:
        """Return the containment and id of every matching item for each text."""
        hashes, offsets = _shingles(self._shingle_words, texts)
        hits = np.flatnonzero(self._all_minima.get_indexer(hashes) >= 0)
        n_matches = np.zeros(len(texts), np.int64)
        items = []
        containments = []
        for row in np.unique(np.searchsorted(offsets, hits, "right") - 1):
            doc_hashes = np.unique(hashes[offsets[row] : offsets[row + 1]])
            candidates = np.concatenate(
                [p.candidates(doc_hashes) for p in self._partitions]
            )
            n_shared = self._count_shared(candidates, doc_hashes)
            is_match = n_shared >= self._needed[candidates]
            n_matches[row] = is_match.sum()
            items.extend(candidates[is_match])
            containments.extend((n_shared / self._sizes[candidates])[is_match])
        fields = [
            pa.array(containments, pa.float64()),
            self._ids.take(pa.array(items, pa.int64())),
        ]
        matches = pa.StructArray.from_arrays(fields, ["containment", "item_id"])
        return [as_lists(matches, counts_to_offsets(n_matches))]

    def _count_shared(self, items: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        sizes = self._sizes[items]
        is_shared = np.isin(
            self._shingles[concat_ranges(self._starts[items], sizes)], hashes
        )
        return np.diff(counts_to_offsets(is_shared)[counts_to_offsets(sizes)])
