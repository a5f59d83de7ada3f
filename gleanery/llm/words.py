"""Flat arrays of the words in a batch of texts, for vectorized processing inside tasks.

A word is a run of characters other than ASCII whitespace (space and U+0009 to U+000D).
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are about 50 times the size of the text, so tasks process slices of this size.
SLICE_BYTES = 2**20
# The seed used by Spark's xxhash64.
PHRASE_SEED = 42
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def bounded_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts that exceed ``max_bytes`` by at most one text."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices whose total size exceeds ``limit`` by at most one item."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def as_lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values, with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings, and the count for each string."""
    joined = _join_strings(strings, "").as_py()
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        pc.utf8_length(strings).to_numpy(),
    )


def _join_strings(strings: pa.Array, separator: str) -> pa.Scalar:
    single_list = as_lists(strings, np.array([0, len(strings)]))
    return pc.binary_join(single_list, pa.scalar(separator, strings.type))[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class SpanHasher:
    """Hashes any span of an unsigned integer array in constant time using prefix sums."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), GOLDEN_GAMMA, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(powers * values, out=self._sums[1:])
        inverse = pow(GOLDEN_GAMMA, -1, 2**64)
        self._inverse_powers = np.cumprod(np.full(len(values) + 1, inverse, np.uint64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        polynomial = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[
            starts
        ]
        return mix64(polynomial * GOLDEN_GAMMA + (ends - starts).astype(np.uint64))


class Words:
    """Flattened words of a batch of texts, where text ``i`` has ``counts[i]`` words."""

    def __init__(self, values: pa.Array, counts: np.ndarray):
        self.values = values
        self.counts = counts
        self.offsets = counts_to_offsets(counts)

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. Texts must not be null."""
        lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        return cls(lists.flatten(), lists.value_lengths().to_numpy()).without_empty()

    def without_empty(self) -> "Words":
        """Return the words with empty strings removed."""
        is_word = pc.binary_length(self.values).to_numpy() > 0
        if is_word.all():
            return self
        return Words(self.values.filter(is_word), self.sum_per_text(is_word))

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word boolean or integer values for each text."""
        return np.diff(counts_to_offsets(values)[self.offsets])

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the distinct words."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def window_counts(self, length: int) -> np.ndarray:
        """Count the sliding windows of ``length`` words in each text."""
        return np.maximum(self.counts - length + 1, 0)

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words within a single text."""
        return concat_ranges(self.offsets[:-1], self.window_counts(length))

    @cached_property
    def _joined(self) -> tuple[bytes, np.ndarray]:
        """All words joined by spaces, and the byte offset of each word."""
        offsets = counts_to_offsets(pc.binary_length(self.values).to_numpy() + 1)
        return _join_strings(self.values, " ").as_buffer().to_pybytes(), offsets

    def rolling_hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Compute a fast 64-bit hash of the window of ``length`` words at each start index."""
        joined, offsets = self._joined
        word_hashes = SpanHasher(np.frombuffer(joined, np.uint8))(
            offsets[:-1], offsets[1:] - 1
        )
        return SpanHasher(word_hashes)(starts, starts + length)

    def phrase_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the XXH64 hash of each range of words, joined by spaces."""
        hashes = map(
            xxhash.xxh64_intdigest, self.phrases(starts, ends), repeat(PHRASE_SEED)
        )
        return np.fromiter(hashes, np.uint64, len(starts))

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield each range of words as space-separated UTF-8 bytes. Ranges must not be empty."""
        joined, offsets = self._joined
        return (
            joined[a:b]
            for a, b in zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist())
        )
