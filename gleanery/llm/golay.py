"""Fuzzy hashing with the binary Golay code: similar fingerprints share at least one bucket key.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. If two words differ in at most two bits, the codeword nearest to an intermediate word is
within distance 4 of both. A word's keys are therefore the one or six codewords within distance 4.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
CHECK_BITS = 11
INDEX_BITS = WORD_BITS - CHECK_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
DECODING_RADIUS = 4
MAX_NEARBY_CODEWORDS = 6
FINGERPRINT_BITS = 64
# Above this distance, segments are so short that a Golay word would span three of them.
MAX_DISTANCE = 4


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial. Codewords have syndrome zero."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR << (bit - CHECK_BITS))
    return words


def flip_masks(n_bits: int, max_flips: int) -> np.ndarray:
    """Return all bitmasks of width ``n_bits`` with at most ``max_flips`` bits set."""
    bit_sets = (
        bits for n in range(max_flips + 1) for bits in combinations(range(n_bits), n)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64)


class GolayHasher:
    """Generates bucket keys so that fingerprints within ``max_distance`` bits share at least one.

    A fingerprint is treated as a ring of ``max_distance + 1`` segments. There are fewer bit errors
    than segments, so by the pigeonhole principle some segment has none and is followed by two with
    at most two in total (Qin and Xiao, "Pigeonring", 2018). Each key therefore combines a segment
    with the index of a codeword near the next 23 bits. Including the index makes buckets over a
    hundred times smaller than keying on the segment alone.
    """

    def __init__(self, max_distance: int):
        self._n_segments = max(max_distance + 1, 2)
        errors = flip_masks(WORD_BITS, DECODING_RADIUS).astype(np.int64)
        errors = errors[np.argsort(_syndromes(errors), kind="stable")]
        syndromes = _syndromes(errors)
        ranks = np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)
        self._errors = np.full((2**CHECK_BITS, MAX_NEARBY_CODEWORDS), -1)
        self._errors[syndromes, ranks] = errors

    def nearby_codewords(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word positions and 12-bit indices of codewords within 4 bits."""
        errors = self._errors[_syndromes(words)]
        positions, slots = np.nonzero(errors >= 0)
        return positions, (words[positions] ^ errors[positions, slots]) >> CHECK_BITS

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of fingerprint positions and their bucket keys."""
        ring = fingerprints.view(np.uint64)
        positions, keys = [], []
        for segment_idx in range(self._n_segments):
            width = (FINGERPRINT_BITS + segment_idx) // self._n_segments
            segments = (ring & (2**width - 1)).astype(
                np.int64
            ) * self._n_segments + segment_idx
            ring = ring >> width | ring << (FINGERPRINT_BITS - width)
            rows, indices = self.nearby_codewords(
                (ring & (2**WORD_BITS - 1)).astype(np.int64)
            )
            positions.append(rows)
            keys.append(segments[rows] << INDEX_BITS | indices)
        return np.concatenate(positions), np.concatenate(keys)
