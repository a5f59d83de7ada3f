"""Viterbi segmentation of words into subword pieces, vectorized over words of equal length.

In a unigram model the best path maximizes the sum of piece scores. In a BPE model the scores are
merge priorities, so their sum is meaningless. Instead, exactly one path has no adjacent pieces that
BPE would have merged differently, and that path is the BPE encoding (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). The same search finds it by disallowing those transitions.
"""

from itertools import pairwise

import numpy as np

from gleanery.llm.piece_model import NORMAL, USER_DEFINED, PieceModel
from gleanery.llm.words import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    concat_ranges,
    slices_by_size,
)

NO_PIECE = -1
# A path stores each piece's id at its last character and this sentinel at its other characters.
INSIDE_PIECE = -2
# Approximate number of characters per search batch; the lattice has one row for each.
LATTICE_CHARS = 2**18
# Sliding windows for very long words. Most piece lengths divide the stride, so windows stay
# aligned with piece boundaries in a run of one repeated character.
WINDOW_STRIDE = 840
WINDOW_OVERLAP = 120
MAX_WINDOWS = LATTICE_CHARS // (WINDOW_STRIDE + WINDOW_OVERLAP)
MERGE_CACHE_BITS = 20
CODE_POINT_BITS = 21
# Unigram score of a user-defined piece, per byte after the first.
USER_BONUS_PER_BYTE = 0.1


def _extend_hashes(hashes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Extend each substring hash by one code point. The empty string hashes to 0."""
    return ((hashes ^ (hashes >> 32)) + points + 1) * GOLDEN_GAMMA


class SortedKeyIndex:
    """Index of sorted, distinct, uniformly distributed 64-bit keys. A lookup table on the leading
    bits starts each probe near its target, which is several times faster than binary search.
    """

    def __init__(self, keys: np.ndarray):
        self._keys = np.append(keys, np.uint64(2**64 - 1))
        self._shift = 62 - len(keys).bit_length()
        bucket_bounds = (
            np.arange(2 ** (64 - self._shift), dtype=np.uint64) << self._shift
        )
        self._directory = np.searchsorted(keys, bucket_bounds).astype(np.int32)

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes that match a key, and the positions of those keys."""
        positions = self._directory.take((hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self._keys.take(positions) < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys[positions[pending]] < hashes[pending]]
        found = np.flatnonzero(self._keys.take(positions) == hashes)
        return found, positions[found]


class MergeRule:
    """Checks whether BPE encodes the concatenation of two pieces as those same two pieces."""

    def __init__(self, model: PieceModel):
        ids = model.ids_of_kind(NORMAL)
        self._n_ids = len(model.pieces)
        splits = (
            (p[:i], p[i:], piece_id)
            for p, piece_id in ids.items()
            for i in range(1, len(p))
        )
        merges = [
            (ids[a], ids[b], piece_id)
            for a, b, piece_id in splits
            if a in ids and b in ids
        ]
        lefts, rights, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        keys = self._pair_keys(lefts, rights)
        self._merges = SortedKeyIndex(np.sort(keys))
        self._merge_priorities = np.array(model.scores, np.float32)[
            merged_ids[np.argsort(keys)]
        ]

        histories = [_merge_history(piece, ids, model.scores) for piece in model.pieces]
        self.is_reachable = np.array(
            [history[-1][0] == i for i, history in enumerate(histories)]
        )
        self._first_state = counts_to_offsets([len(history) for history in histories])
        first_ids, last_ids, priorities = zip(
            *(state for history in histories for state in history)
        )
        self._firsts = np.array(first_ids, np.int32)
        self._lasts = np.array(last_ids, np.int32)
        self._next_priorities = np.array(priorities, np.float32)
        self._seen_keys = self._seen_verdicts = None

    def _pair_keys(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        return (lefts.astype(np.int64) * self._n_ids + rights + 1).view(
            np.uint64
        ) * GOLDEN_GAMMA

    def allows(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Return a mask of the piece id pairs that may be adjacent. Recent results are cached."""
        if self._seen_keys is None:
            self._seen_keys = np.zeros(2**MERGE_CACHE_BITS, np.uint64)
            self._seen_verdicts = np.zeros(2**MERGE_CACHE_BITS, bool)
        keys = self._pair_keys(lefts, rights)
        slots = (keys >> (64 - MERGE_CACHE_BITS)).view(np.int64)
        valid = self._seen_verdicts[slots]
        miss = np.flatnonzero(self._seen_keys[slots] != keys)
        if len(miss):
            valid[miss] = self._replay(lefts[miss], rights[miss])
            self._seen_keys[slots[miss]], self._seen_verdicts[slots[miss]] = (
                keys[miss],
                valid[miss],
            )
        return valid

    def _replay(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Replay merges by priority, left first on ties; reject pairs with a cross-piece merge."""
        valid = np.ones(len(lefts), bool)
        pairs = np.arange(len(lefts))
        left = self._first_state[lefts]
        right = self._first_state[rights]
        while len(pairs):
            cross_score = np.full(len(pairs), -np.inf, np.float32)
            found, positions = self._merges.probe(
                self._pair_keys(self._lasts[left], self._firsts[right])
            )
            cross_score[found] = self._merge_priorities[positions]
            left_score = self._next_priorities[left]
            right_score = self._next_priorities[right]
            crosses = (cross_score > left_score) & (cross_score >= right_score)
            valid[pairs[crosses]] = False
            is_active = ~crosses & (np.maximum(left_score, right_score) > -np.inf)
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            pairs = pairs[is_active]
            left = left[is_active]
            right = right[is_active]
        return valid


def _merge_history(piece: str, ids: dict[str, int], scores: list[float]) -> list[tuple]:
    """Return (first symbol id, last symbol id, next merge priority) per BPE state of a piece."""
    symbols, history = list(piece), []
    while True:
        priorities = [
            scores[ids[a + b]] if a + b in ids else -np.inf
            for a, b in pairwise(symbols)
        ]
        best = max(priorities, default=-np.inf)
        history.append(
            (ids.get(symbols[0], NO_PIECE), ids.get(symbols[-1], NO_PIECE), best)
        )
        if best == -np.inf:
            return history
        pos = priorities.index(best)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


class Segmenter:
    """Viterbi segmenter for one model. Expects the code points of already normalized text."""

    def __init__(self, model: PieceModel):
        self._rule = MergeRule(model) if model.is_bpe else None
        vocab = {
            piece: piece_id
            for piece, piece_id in model.ids_of_kind(NORMAL).items()
            if self._rule is None or self._rule.is_reachable[piece_id]
        }
        # The last score is for unknown characters and uses the same penalty as SentencePiece.
        scores = [
            *model.scores,
            min(model.scores[piece_id] for piece_id in vocab.values()) - 10,
        ]
        for piece, piece_id in model.ids_of_kind(USER_DEFINED).items():
            vocab[piece], scores[piece_id] = piece_id, USER_BONUS_PER_BYTE * (
                len(piece.encode()) - 1
            )
        self._scores = np.array(scores, np.float32) * (not model.is_bpe)
        self._longest = max(map(len, vocab))
        self._index_prefixes(vocab)
        bigrams = {(ord(a), ord(b)) for piece in vocab for a, b in pairwise(piece)}
        firsts, seconds = np.array(list(bigrams), np.uint64).reshape(-1, 2).T
        self._inner_pairs = SortedKeyIndex(
            np.sort(self._character_pairs(firsts, seconds))
        )

    def _index_prefixes(self, ids: dict[str, int]) -> None:
        """Index all piece prefixes, so a substring is extended only while it can still match."""
        prefixes = list({piece[:n] for piece in ids for n in range(1, len(piece) + 1)})
        points = (
            np.array(prefixes, f"<U{self._longest}")
            .view(np.uint32)
            .reshape(-1, self._longest)
        )
        lengths = np.array(list(map(len, prefixes)))
        keys = np.zeros(len(prefixes), np.uint64)
        for n in range(self._longest):
            keys = np.where(lengths > n, _extend_hashes(keys, points[:, n]), keys)
        self._prefixes = SortedKeyIndex(np.sort(keys))
        self._prefix_ids = np.array([ids.get(p, NO_PIECE) for p in prefixes])[
            np.argsort(keys)
        ]

    @staticmethod
    def _character_pairs(firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        return (firsts.astype(np.uint64) << CODE_POINT_BITS | seconds) * GOLDEN_GAMMA

    def word_starts(self, points: np.ndarray) -> np.ndarray:
        """Return a mask of characters that no piece joins to the previous one, such as spaces."""
        is_start = np.ones(len(points), bool)
        found, _ = self._inner_pairs.probe(
            self._character_pairs(points[:-1], points[1:])
        )
        is_start[found + 1] = False
        return is_start

    def segment(
        self, points: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment concatenated words; return each piece's last index and its id or ``NO_PIECE``."""
        path = np.empty(len(points), np.int32)
        starts = counts_to_offsets(lengths)[:-1]
        is_long = (lengths > 4 * WINDOW_STRIDE) & (self._rule is not None)
        self._search(points, starts[~is_long], lengths[~is_long], path)
        for start, end in zip(starts[is_long], (starts + lengths)[is_long]):
            self._search_by_windows(points[start:end], path[start:end])
        ends = np.flatnonzero(path != INSIDE_PIECE)
        return ends, path[ends]

    def _search(
        self,
        points: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        path: np.ndarray,
    ) -> None:
        """Write the best segmentation of each given word in ``points`` to ``path``."""
        for length in np.unique(lengths).tolist():
            group_starts = starts[lengths == length]
            for batch in slices_by_size(
                np.full(len(group_starts), length), LATTICE_CHARS
            ):
                positions = np.arange(length)[:, None] + group_starts[batch]
                ids, backpointers = self._advance(self._lattice(points[positions]))
                path[positions] = np.where(_backtrack(backpointers), ids, INSIDE_PIECE)

    def _search_by_windows(self, word: np.ndarray, path: np.ndarray) -> None:
        """Fill in the BPE ``path`` of a long word by searching overlapping windows in batches.

        Stitching two paths at a shared piece introduces no invalid transitions, so the result is
        exact. If a window shares no piece with the path, windowing restarts at a piece boundary.
        """
        start, reached, n_windows = 0, 0, 1
        while reached < len(word):
            limit = min(start + n_windows * WINDOW_STRIDE, len(word) - WINDOW_OVERLAP)
            starts = np.arange(start, limit, WINDOW_STRIDE)
            lengths = np.minimum(WINDOW_STRIDE + WINDOW_OVERLAP, len(word) - starts)
            paths = np.empty(lengths.sum(), np.int32)
            offsets = counts_to_offsets(lengths)
            self._search(
                word[concat_ranges(starts, lengths)], offsets[:-1], lengths, paths
            )
            prev_end = reached
            reached = _stitch_paths(
                path, reached, starts, np.split(paths, offsets[1:-1])
            )
            if reached <= prev_end:
                return self._search(word, np.array([0]), np.array([len(word)]), path)
            n_windows = min(
                ((reached - prev_end) // WINDOW_STRIDE + 2) ** 2, MAX_WINDOWS
            )
            start = reached - WINDOW_OVERLAP
            while start and path[start - 1] == INSIDE_PIECE:
                start -= 1

    def _lattice(self, words: np.ndarray) -> np.ndarray:
        """Build a lattice from word columns: ``[end, n - 1, word]`` is the length-``n`` piece."""
        (length, n_words), points = words.shape, words.ravel()
        lattice = np.full(
            (min(length, self._longest), length * n_words), NO_PIECE, np.int32
        )
        ends = np.arange(len(points))
        hashes = np.zeros(len(points), np.uint64)
        for n, pieces in enumerate(lattice, start=1):
            hashes = _extend_hashes(hashes, points[ends])
            found, positions = self._prefixes.probe(hashes)
            pieces[ends[found]] = self._prefix_ids[positions]
            found = found[: np.searchsorted(ends[found], len(points) - n_words)]
            ends = ends[found] + n_words
            hashes = hashes[found]
            if not len(ends):
                break
        return lattice[:n].reshape(n, length, n_words).swapaxes(0, 1)

    def _advance(self, lattice: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass; return the id and length of the best last piece per position."""
        length, max_len, n_words = lattice.shape
        best = np.zeros((length + 1, n_words))
        last_ids = np.full((length + 1, n_words), NO_PIECE, np.int32)
        backpointers = np.zeros((length, n_words), np.int32)
        all_words = np.arange(n_words)
        for end, pieces in enumerate(lattice):
            lookback, words = np.nonzero(pieces != NO_PIECE)
            piece_ids = pieces[lookback, words]
            prev_ids = last_ids[end - lookback, words]
            scores = best[end - lookback, words] + self._scores[piece_ids]
            if self._rule is not None:
                edges = np.flatnonzero(prev_ids != NO_PIECE)
                scores[edges[~self._rule.allows(prev_ids[edges], piece_ids[edges])]] = (
                    -np.inf
                )
            totals = np.full((n_words, max_len), -np.inf)
            totals[:, 0] = best[end] + self._scores[NO_PIECE]
            totals[words, lookback] = scores
            # Match SentencePiece by breaking ties in favor of the longest last piece.
            choice = max_len - 1 - totals[:, ::-1].argmax(axis=1)
            best[end + 1], last_ids[end + 1] = (
                totals[all_words, choice],
                pieces[choice, all_words],
            )
            backpointers[end] = choice + 1
        return last_ids[1:], backpointers


def _stitch_paths(
    path: np.ndarray, reached: int, starts: np.ndarray, windows: list[np.ndarray]
) -> int:
    """Extend ``path`` with window paths while they share a piece with it; return its new length."""
    for start, window_path in zip(starts.tolist(), windows):
        overlap = path[start:reached][: len(window_path)]
        is_shared = (overlap == window_path[: len(overlap)]) & (overlap > NO_PIECE)
        if start and not is_shared.any():
            break
        stitch_offset = is_shared.argmax() if start else 0
        reached = start + len(window_path)
        path[start + stitch_offset : reached] = window_path[stitch_offset:]
    return reached


def _backtrack(backpointers: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that end a piece on each word's best path."""
    length, n_words = backpointers.shape
    is_end = np.zeros((length, n_words), bool)
    ends = np.full(n_words, length - 1)
    words = np.arange(n_words)
    while len(words):
        is_end[ends, words] = True
        ends = ends - backpointers[ends, words]
        ends, words = ends[ends >= 0], words[ends >= 0]
    return is_end
