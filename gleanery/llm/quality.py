"""Quality rules as a short-circuit cascade: each rule runs only on texts that passed earlier rules.

Each rule's cost and rejection rate are first profiled on a sample. Rules then run in descending
order of rejections per second. The order affects runtime and ``rejected_by``, but never ``kept``.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from gleanery.functions.hashing import DEFAULT_SEED
from gleanery.llm.documents import map_text_batches, sanitized_text, with_fields
from gleanery.llm.words import Words, bounded_slices

SAMPLE_SIZE = 2000
SAMPLE_TEXTS_PER_TASK = 500
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3


def _count_word_chars(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    return words.sum_per_text(pc.utf8_length(words.values).to_numpy())


def _count_words_with_letters(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    has_letter = pc.utf8_is_alpha(words.values).to_numpy(zero_copy_only=False)
    non_alpha_words = words.values.filter(~has_letter)
    has_letter[~has_letter] = pc.match_substring_regex(non_alpha_words, r"\pL")
    return words.sum_per_text(has_letter)


def _non_blank_lines(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return parallel arrays of parent text indices and non-blank lines."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    return line_lists.value_parent_indices().filter(non_blank).to_numpy(), lines.filter(
        non_blank
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    text_indices, lines = _non_blank_lines(texts)
    keys = text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    return np.bincount(text_indices[pd.Index(keys).duplicated()], minlength=len(texts))


def _count_repeated_words(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    codes, distinct_words = words.encode()
    starts = words.windows(REPEAT_WINDOW)
    ngram_ids = words.owners[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(distinct_words) + codes[starts + offset]
        )
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(codes), bool)
    is_covered[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return words.sum_per_text(is_covered)


METRICS: dict[str, Callable[[pa.Array], np.ndarray | pa.Array]] = {
    "n_words": lambda texts: Words.of(texts).counts,
    "word_chars": _count_word_chars,
    "n_letter_words": _count_words_with_letters,
    "n_symbols": lambda texts: pc.count_substring_regex(texts, SYMBOLS),
    "n_capitals": lambda texts: pc.count_substring_regex(texts, r"\p{Lu}"),
    "n_lines": lambda texts: np.bincount(
        _non_blank_lines(texts)[0], minlength=len(texts)
    ),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
}


class Measures(dict):
    """A lazily computed cache of ``METRICS`` values for a batch of ``texts``, keyed by name."""

    def __init__(self, texts: pa.Array, cached: dict[str, np.ndarray] | None = None):
        super().__init__(cached or {})
        self.texts = texts

    def __missing__(self, name: str) -> np.ndarray:
        self[name] = np.asarray(METRICS[name](self.texts), np.int64)
        return self[name]

    def narrowed(self, mask: np.ndarray) -> "Measures":
        """Return a copy filtered by ``mask``, preserving cached metric values."""
        cached = {name: values[mask] for name, values in self.items()}
        return Measures(self.texts.filter(mask), cached)


class QualityRule(NamedTuple):
    """A named quality check. ``rejects`` returns a boolean mask of the texts that fail it."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


RULES = (
    QualityRule("too_short", lambda m: m["n_words"] < 50),
    QualityRule(
        "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]
    ),
    QualityRule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 35 * m["n_lines"]),
    QualityRule("many_symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    QualityRule(
        "many_capitals", lambda m: 100 * m["n_capitals"] > 30 * m["word_chars"]
    ),
    QualityRule(
        "few_letter_words", lambda m: 100 * m["n_letter_words"] < 80 * m["n_words"]
    ),
    QualityRule("short_words", lambda m: m["word_chars"] < 3 * m["n_words"]),
    QualityRule("long_words", lambda m: m["word_chars"] > 10 * m["n_words"]),
)


class CascadeStep(NamedTuple):
    """A rule in a cascade, with its estimated cost per text (``seconds``) and rejection rate
    among the texts that reach it (``rejected_share``)."""

    rule: QualityRule
    seconds: float
    rejected_share: float


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Add a ``kept`` flag, the failed rule's name as ``rejected_by``, and the metrics listed in
    ``report``.

    Each row is evaluated independently on its full text. All rows are preserved, including
    duplicates. Null text is treated as empty and fails as too short. Empty input yields empty
    output. Added columns overwrite input columns of the same name. The corpus is not shuffled.
    """
    cascade = plan_cascade(docs, rules, report, sample_size)
    return apply_cascade(docs, [step.rule for step in cascade], report)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> list[CascadeStep]:
    """Order the rules by rejections per second, as measured on about ``sample_size`` texts.

    A rule's rejection rate counts only texts that passed earlier rules. Metrics in ``report`` are
    excluded from its cost because they are computed for all texts anyway. Ties go to the cheaper rule.
    """
    profile = _profile_rules(docs, rules, report, sample_size).collect()
    if not profile:
        return [CascadeStep(rule, 0.0, 0.0) for rule in rules]
    rejects, n_texts, seconds = (np.array(column) for column in zip(*profile))
    costs = np.maximum(seconds.sum(axis=0) / n_texts.sum(), np.finfo(float).eps)
    cascade, remaining = [], list(range(len(rules)))
    while remaining:
        reject_rates = n_texts @ rejects / max(n_texts.sum(), 1)
        best = min(remaining, key=lambda i: (-reject_rates[i] / costs[i], costs[i]))
        cascade.append(
            CascadeStep(rules[best], float(costs[best]), float(reject_rates[best]))
        )
        remaining.remove(best)
        n_texts = np.where(rejects[:, best], 0, n_texts)
    return cascade


def _profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str],
    sample_size: int,
) -> DataFrame:
    """Group a sample by rule outcomes, returning each group's text count and per-rule CPU time."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch["text"]):
                yield _profile_rules_batch(batch["text"][rows], rules, report)

    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample = docs.sample(fraction, seed=DEFAULT_SEED).select(
        sanitized_text().alias("text")
    )
    # Repartition into full batches so that per-call overhead doesn't inflate rule costs.
    results = sample.repartition(1 + sample_size // SAMPLE_TEXTS_PER_TASK).mapInArrow(
        profile_batches, "rejects array<boolean>, seconds array<double>"
    )
    seconds = array(*(F.sum(col("seconds")[i]) for i in range(len(rules))))
    return results.groupBy("rejects").agg(count("*"), seconds)


def _profile_rules_batch(
    texts: pa.Array, rules: Sequence[QualityRule], report: Sequence[str]
) -> pa.RecordBatch:
    precomputed = {name: Measures(texts)[name] for name in report}
    rejects = np.zeros((len(texts), len(rules)), bool)
    seconds = []
    for i, rule in enumerate(rules):
        start = time.thread_time()
        rejects[:, i] = rule.rejects(Measures(texts, precomputed))
        seconds.append((time.thread_time() - start) / len(texts))
    return pa.record_batch(
        {
            "rejects": pa.array(rejects.tolist(), pa.list_(pa.bool_())),
            "seconds": pa.array([seconds] * len(texts), pa.list_(pa.float64())),
        }
    )


def apply_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> DataFrame:
    """Like ``evaluate_quality``, but in the given rule order, so ``rejected_by`` is deterministic."""

    def evaluate_batch(texts: pa.Array) -> list:
        metrics = Measures(texts)
        reported = [metrics[name] for name in report]
        passing = np.arange(len(texts))
        reasons = np.full(len(texts), None, object)
        for rule in rules:
            if not len(passing):
                break
            rejected = np.asarray(rule.rejects(metrics), bool)
            reasons[passing[rejected]] = rule.name
            passing, metrics = passing[~rejected], metrics.narrowed(~rejected)
        rejected_by = pa.array(reasons, pa.string())
        return [*reported, rejected_by.is_null(), rejected_by]

    fields = [
        *(f"{name} bigint" for name in report),
        "kept boolean",
        "rejected_by string",
    ]
    return with_fields(docs, map_text_batches(evaluate_batch, ", ".join(fields)))
