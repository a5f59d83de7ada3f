"""Relative Lempel-Ziv parsing of word sequences against one indexed reference block."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gleanery.llm.words import Words

# Word codes are big-endian so that bytewise sort order matches numeric order.
CODE = np.dtype(">u4")


class ReferenceBlock:
    """A suffix array over distinct passages, indexing suffixes of at least ``min_words`` words.

    Passages flagged by ``is_repeated`` occur more than once in the corpus and are indexed twice
    so they can match themselves. Words are compared exactly, not by hash.
    """

    def __init__(self, passages: Words, is_repeated: np.ndarray, min_words: int):
        self._lengths = passages.counts
        self._min_words = min_words
        passage_ids = passages.owners
        positions = np.arange(len(passage_ids)) - passages.offsets[passage_ids]
        # Code 0 pads suffixes to a fixed width. The extra slot terminates the longest suffix.
        width = passages.counts.max() + 1
        padded_codes = np.zeros((len(passages.counts), 2 * width), CODE)
        padded_codes[passage_ids, positions] = passages.encode()[0] + 1
        self._suffixes = sliding_window_view(padded_codes, width, axis=1)

        starts = passages.windows(min_words)
        starts = np.concatenate([starts, starts[is_repeated[passage_ids[starts]]]])
        # Empty sentinel suffixes at both ends ensure every real suffix has two neighbors.
        self._sorted = np.zeros((len(starts) + 2, width), CODE)
        self._sorted[1:-1] = self._suffixes[passage_ids[starts], positions[starts]]
        _as_keys(self._sorted[1:-1]).sort()

    def longest_match(self, passage_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the length in words of the longest match elsewhere in the block for each start."""
        queries = self._suffixes[passage_ids, starts]
        ranks = 1 + np.searchsorted(_as_keys(self._sorted[1:-1]), _as_keys(queries))
        neighbors = self._sorted[np.stack([ranks - 1, ranks + 1])]
        return ((neighbors != queries) | (queries == 0)).argmax(axis=2).max(axis=0)

    def long_factors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Greedily parse all passages and return each long factor's passage index, start and end.

        A standard greedy parse resumes at the end of a factor and misses repeats that cross that
        boundary. This parser instead resumes at the first window of ``min_words`` words that
        crosses it. A word that does not start a long factor is treated as a literal.
        """
        passage_ids = np.flatnonzero(self._lengths >= self._min_words)
        cursors = np.zeros_like(passage_ids)
        factors = [np.zeros((3, 0), np.int64)]
        while len(passage_ids):
            lengths = self.longest_match(passage_ids, cursors)
            matches = np.stack([passage_ids, cursors, cursors + lengths])
            factors.append(matches[:, lengths >= self._min_words])
            cursors = cursors + np.maximum(lengths - self._min_words + 1, 1)
            is_active = cursors + self._min_words <= self._lengths[passage_ids]
            passage_ids = passage_ids[is_active]
            cursors = cursors[is_active]
        return tuple(np.hstack(factors))


def _as_keys(suffixes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(suffixes).view(f"S{suffixes.shape[1] * CODE.itemsize}")[
        :, 0
    ]
