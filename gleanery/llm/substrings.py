"""Remove repeated word sequences by relative Lempel-Ziv parsing of the corpus against itself.

Comparing every document with every reference block would be quadratic, so blocks are partitioned
by content. A window's anchor is its minimizer (the smallest hash among its word n-grams), so
identical windows have the same anchor. Each document is split into overlapping passages, one per
run of windows sharing an anchor position, and passages are assigned to blocks by anchor. A document
is therefore parsed against every block that could yield a long factor, using only the words that
could be part of that factor.

Passages are initially shuffled as hashes. Text is fetched only for anchors that occur more than
once, and only once per distinct passage, regardless of how many documents contain it.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    struct,
)

from gleanery.llm.documents import (
    document_key,
    deduplicate_by_key,
    map_text_batches,
    stage_with_cleanup,
    sanitized_text,
    with_fields,
)
from gleanery.llm.relative_lz import ReferenceBlock
from gleanery.llm.words import Words, as_lists, bounded_slices
from gleanery.operators.joins import lookup_join, salted_join
from gleanery.runtime.frames import unique_column_name
from gleanery.runtime.scratch import stage

WINDOW_WORDS = 35
# Anchor n-gram length as a fraction of the window: long enough to avoid chance repeats, and short
# enough to remain the minimizer across many consecutive windows.
ANCHOR_SHARE = 1 / 4
# Approximate number of word codes in each block's suffix array.
BLOCK_CODES = 4_000_000
# An anchor with more distinct passages than this is a hot key and is split across blocks.
MAX_PASSAGES_PER_ANCHOR = 256
WHITESPACE = b" \t\n\v\f\r"
PASSAGE_KEYS = ["anchor", "digest"]


def remove_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    codes_per_block: int = BLOCK_CODES,
    max_passages_per_anchor: int = MAX_PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Repeats are detected on the original input, and all occurrences are removed, including those
    within a single document. Trailing whitespace is removed with each word. Adds ``n_words``
    (before removal), ``n_removed`` and ``removed_spans``, the zero-based ``[start, end)`` ranges of
    removed words. The last two parameters only tune performance and don't affect the result.

    All rows are preserved, and texts without repeats are unchanged, including null and empty ones.
    Duplicate rows count as repeats regardless of their ids. Empty input produces empty output.
    Added columns overwrite existing ones of the same name.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    key_col = unique_column_name("key", docs)
    spans_col = unique_column_name("spans", docs)
    texts = docs.select(document_key().alias("key"), "text")

    def aggregate_spans() -> DataFrame:
        anchor_words = math.ceil(window * ANCHOR_SHARE)
        repeated_spans = _find_repeated_spans(
            texts, window, anchor_words, codes_per_block, max_passages_per_anchor
        )
        # Duplicate rows share a key, so use collect_set to store their spans only once.
        return repeated_spans.groupBy("key").agg(collect_set(struct("start", "end")))

    spans_by_key = stage_with_cleanup(docs.sparkSession, aggregate_spans)
    docs_with_spans = docs.withColumn(key_col, document_key()).join(
        spans_by_key.toDF(key_col, spans_col), key_col, "left"
    )
    return with_fields(docs_with_spans, _remove_spans(col(spans_col))).drop(
        key_col, spans_col
    )


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    anchor_words: int,
    codes_per_block: int,
    max_per_anchor: int,
) -> DataFrame:
    """Return possibly overlapping spans (``key``, ``start``, ``end``) covering repeated windows."""
    spark = texts.sparkSession
    occurrences = stage_with_cleanup(
        spark, partial(_find_candidate_passages, texts, window, anchor_words)
    )
    unique_passages = stage_with_cleanup(
        spark, partial(_deduplicate_passages, occurrences, texts, max_per_anchor)
    )

    n_passages, n_skewed = unique_passages.agg(
        count("*"), count_if("is_crowded")
    ).first()
    n_blocks = 1 + n_passages * window**2 // codes_per_block
    factors = (
        unique_passages.filter("NOT is_crowded")
        .groupBy(pmod("anchor", lit(n_blocks)))
        .applyInArrow(
            _make_block_parser(window),
            "anchor bigint, digest bigint, low int, high int",
        )
    )
    if n_skewed:
        # Recurse with full-window anchors, which distribute these passages evenly with no hot keys.
        skewed = unique_passages.filter("is_crowded").withColumn(
            "key", struct(*PASSAGE_KEYS)
        )
        skewed_texts = skewed.unionByName(skewed.filter("is_repeated")).select(
            "key", "text"
        )
        skewed_spans = _find_repeated_spans(
            skewed_texts, window, window, codes_per_block, max_per_anchor
        )
        factors = factors.unionByName(
            skewed_spans.selectExpr("key.*", "start AS low", "end AS high")
        )
    return salted_join(occurrences, stage(factors), PASSAGE_KEYS, "inner").selectExpr(
        "key", "start + low AS start", "start + high AS end"
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return the hashes and positions of passages whose anchor occurs more than once."""
    split_result = map_text_batches(
        partial(_split_passages, window, anchor_words),
        "passages array<struct<anchor: bigint, digest: bigint, start: int, end: int>>",
    )
    passages = stage(texts.select("key", inline(split_result["passages"])))
    repeated_anchors = (
        passages.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return salted_join(passages, stage(repeated_anchors), ["anchor"], "left_semi")


def _split_passages(window: int, anchor_words: int, texts: pa.Array) -> list[pa.Array]:
    words = Words.of(texts)
    ngram_hashes = words.rolling_hashes(
        np.arange(len(words.values) - anchor_words + 1), anchor_words
    )
    window_starts = words.windows(window)
    anchor_positions = _sliding_argmin(ngram_hashes, window - anchor_words + 1)[
        window_starts
    ]
    run_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    starts = window_starts[run_starts]
    ends = starts + np.diff(run_starts, append=len(window_starts)) + window - 1

    text_offsets = words.offsets[words.owners[starts]]
    hashes = (
        ngram_hashes[anchor_positions[run_starts]],
        words.phrase_hashes(starts, ends),
    )
    passages = pa.StructArray.from_arrays(
        [
            *(unsigned.view(np.int64) for unsigned in hashes),
            starts - text_offsets,
            ends - text_offsets,
        ],
        [*PASSAGE_KEYS, "start", "end"],
    )
    return [as_lists(passages, np.searchsorted(starts, words.offsets))]


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` values."""
    indices, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return indices


def _deduplicate_passages(
    occurrences: DataFrame, texts: DataFrame, max_per_anchor: int
) -> DataFrame:
    """Return one row per distinct passage, with ``text``, ``is_repeated`` and ``is_crowded``."""
    unique_passages = stage(
        occurrences.groupBy(*PASSAGE_KEYS).agg(
            (count("*") > 1).alias("is_repeated"),
            F.min(struct("key", "start", "end")).alias("source"),
        )
    )
    hot_anchors = (
        unique_passages.groupBy("anchor").count().filter(col("count") > max_per_anchor)
    )
    has_hot_anchor = isnotnull("count").alias("is_crowded")
    request = struct(
        *PASSAGE_KEYS, "is_repeated", has_hot_anchor, "source.start", "source.end"
    )
    requests = (
        lookup_join(unique_passages, hot_anchors, "anchor", "left")
        .groupBy("source.key")
        .agg(collect_list(request).alias("requests"))
    )
    return (
        deduplicate_by_key(texts, "key")
        .join(requests, "key")
        .select(sanitized_text().alias("text"), "requests")
        .mapInArrow(
            _extract_passage_texts,
            "anchor bigint, digest bigint, is_repeated boolean, is_crowded boolean, text string",
        )
    )


def _extract_passage_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in bounded_slices(batch["text"]):
            words = Words.of(batch["text"][row_slice])
            request_lists = batch["requests"][row_slice]
            requests = pa.RecordBatch.from_struct_array(request_lists.flatten())
            text_offsets = words.offsets[
                request_lists.value_parent_indices().to_numpy()
            ]
            starts, ends = (
                text_offsets + requests[field].to_numpy() for field in ("start", "end")
            )
            passages = pa.array(words.phrases(starts, ends), pa.string())
            yield requests.drop_columns(["start", "end"]).append_column(
                "text", passages
            )


def _make_block_parser(window: int) -> Callable[[pa.Table], pa.Table]:
    def parse_block(block: pa.Table) -> pa.Table:
        words = Words.of(block["text"].combine_chunks())
        reference = ReferenceBlock(words, block["is_repeated"].to_numpy(), window)
        passage_ids, starts, ends = reference.long_factors()
        factors = block.select(PASSAGE_KEYS).take(passage_ids)
        factors = factors.append_column("low", pa.array(starts, pa.int32()))
        return factors.append_column("high", pa.array(ends, pa.int32()))

    return parse_block


def _remove_spans(spans: Column) -> Column:
    span_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

    @arrow_udf(
        "text string, n_words bigint, n_removed bigint, "
        "removed_spans array<struct<start: int, end: int>>"
    )
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            for row_slice in bounded_slices(texts):
                n_words = Words.of(texts[row_slice].fill_null("")).counts.astype(
                    np.int64
                )
                encoded = texts[row_slice].cast(pa.binary()).to_pylist()
                cleaned, n_removed, merged_spans = zip(
                    *map(
                        _remove_spans_from_text,
                        encoded,
                        span_lists[row_slice].to_pylist(),
                    )
                )
                yield pa.StructArray.from_arrays(
                    [
                        pa.array(cleaned, pa.string()),
                        n_words,
                        n_removed,
                        pa.array(merged_spans, span_type),
                    ],
                    ["text", "n_words", "n_removed", "removed_spans"],
                )

    return remove_spans_udf(make_valid_utf8("text"), spans)


def _remove_spans_from_text(
    text: bytes | None, spans: list[dict] | None
) -> tuple[bytes | None, int, list[tuple]]:
    """Return the text with ``spans`` removed, the number of removed words, and the merged spans."""
    if not spans:
        return text, 0, []
    text_bytes = np.frombuffer(text, np.uint8)
    word_starts = _find_true_runs(~np.isin(text_bytes, list(WHITESPACE)))[:, 0]
    is_removed = np.zeros(len(word_starts), bool)
    for span in spans:
        is_removed[span["start"] : span["end"]] = True
    # Each word includes its trailing whitespace; the first also includes any leading whitespace.
    bytes_per_word = np.diff(word_starts[1:], prepend=0, append=len(text_bytes))
    cleaned = text_bytes[np.repeat(~is_removed, bytes_per_word)].tobytes()
    if is_removed[-1]:
        cleaned = cleaned.rstrip(WHITESPACE)
    return (
        cleaned,
        int(is_removed.sum()),
        list(map(tuple, _find_true_runs(is_removed).tolist())),
    )


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the ``[start, end)`` indices of each run of consecutive True values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
