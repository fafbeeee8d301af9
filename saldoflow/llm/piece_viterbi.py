"""Vectorized Viterbi segmentation for unigram and BPE vocabularies.

Words of equal length are batched into a matrix and processed one character per step. The lattice
is built by looking up substring hashes in the sorted piece keys. For each word, every step stores
the last piece of the best path as a backpointer.

A unigram path's score is the sum of its piece scores. BPE scores are merge priorities, and summing
them would produce id sequences that the model never saw. However, a path is the BPE result if and
only if no merge would cross the boundary between any two adjacent pieces (Berglund and van der
Merwe, 2023). A BPE transition therefore scores 0 where that holds and -inf otherwise, so the only
path with a finite score is the correct one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from saldoflow.llm.batches import iter_group_slices
from saldoflow.llm.piece_model import NORMAL, PieceModel

# Arrays indexed by piece id end with an extra sentinel entry, which this id selects.
_NO_PIECE = -1
_SENTINEL_CODE_POINT = 0x110000
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_UNKNOWN_PENALTY = 10
_CHARACTERS_PER_STEP = 1 << 17
_SEGMENT_LENGTH = 96


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class PiecePrefixIndex:
    """Sorted hashes of all pieces and their prefixes, so that failed lookups can stop early."""

    def __init__(self, ids: dict[str, int]) -> None:
        hashes = {"": 1}
        for piece in ids:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in hashes:
                    prefix_hash = hashes[piece[: end - 1]] * _HASH_MULTIPLIER + ord(
                        piece[end - 1]
                    )
                    hashes[piece[:end]] = prefix_hash % 2**64
        if len(set(hashes.values())) < len(hashes):
            raise ValueError("two pieces of this model have the same hash")
        prefixes = sorted(filter(None, hashes), key=hashes.get)
        self.longest = max(map(len, prefixes))
        self._keys = np.array([hashes[prefix] for prefix in prefixes], np.uint64)
        self._ids = np.array(
            [ids.get(prefix, _NO_PIECE) for prefix in prefixes], np.int32
        )
        self._last_characters = to_code_points(
            "".join(prefix[-1] for prefix in prefixes)
        )
        bigrams = to_code_points(
            "".join({prefix[-2:] for prefix in prefixes if len(prefix) > 1})
        )
        self._pairs = np.sort(_encode_bigrams(bigrams)[::2])

    def lattice(self, words: np.ndarray) -> np.ndarray:
        """Return the matching piece id, or `_NO_PIECE`, at each (end, word, length - 1)."""
        num_words, word_length = words.shape
        piece_ids = np.full(
            (word_length + 1, num_words, min(word_length, self.longest)),
            _NO_PIECE,
            np.int32,
        )
        word_idx, cursor = np.divmod(np.arange(words.size), word_length)
        hashes = np.ones(words.size, np.uint64)
        for depth in range(piece_ids.shape[2]):
            character = words[word_idx, cursor]
            hashes = hashes * np.uint64(_HASH_MULTIPLIER) + character
            key_idx = _searchsorted_distinct(self._keys[:-1], hashes)
            # The same hash and last character imply the same prefix, so there are no false positives.
            is_match = (self._keys[key_idx] == hashes) & (
                self._last_characters[key_idx] == character
            )
            piece_ids[cursor[is_match] + 1, word_idx[is_match], depth] = self._ids[
                key_idx[is_match]
            ]
            can_extend = is_match & (cursor + 1 < word_length)
            word_idx = word_idx[can_extend]
            cursor = cursor[can_extend] + 1
            hashes = hashes[can_extend]
        return piece_ids

    def certain_cuts(self, characters: np.ndarray) -> np.ndarray:
        """Return guaranteed boundaries: positions between characters whose bigram is in no piece."""
        bigrams = _encode_bigrams(characters)
        candidates = np.append(self._pairs, -1)[
            _searchsorted_distinct(self._pairs, bigrams)
        ]
        return np.flatnonzero(candidates != bigrams) + 1


class Segmenter:
    """Splits words into the pieces of a model."""

    def __init__(self, model: PieceModel) -> None:
        is_normal = model.types == NORMAL
        self._keys = PiecePrefixIndex(
            {model.pieces[id_]: id_ for id_ in np.flatnonzero(is_normal)}
        )
        self._merges_pairs = model.merges_pairs
        self._unknown = model.unknown_id
        self._lengths = np.append(
            np.where(is_normal, list(map(len, model.pieces)), 1), 1
        )
        self._scores = np.append(model.scores, -np.inf)
        self._scores[self._unknown] = model.scores[is_normal].min() - _UNKNOWN_PENALTY
        if model.merges_pairs:
            self._derive_merges(model.pieces)

    def segment(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment concatenated words. Return each piece's last character position and id, in order."""
        is_boundary = np.zeros(len(characters) + 1, bool)
        is_boundary[offsets] = is_boundary[self._keys.certain_cuts(characters)] = True
        boundaries = np.flatnonzero(is_boundary)

        backpointers = np.empty(len(characters), np.int32)
        for positions in _batch_words_by_length(boundaries):
            if positions.shape[1] <= _SEGMENT_LENGTH:
                backpointers[positions] = self._whole_words(
                    self._lattice(characters[positions])
                )
            else:
                backpointers[positions] = [
                    self._long_word(word) for word in characters[positions]
                ]

        on_path = np.zeros(len(characters), bool)
        ends = boundaries[1:]
        while len(ends):
            on_path[ends - 1] = True
            ends = ends - self._lengths[backpointers[ends - 1]]
            ends = ends[~is_boundary[ends]]
        return np.flatnonzero(on_path), backpointers[on_path]

    def _lattice(self, words: np.ndarray) -> np.ndarray:
        lattice = self._keys.lattice(words)
        lattice[1:, :, 0][lattice[1:, :, 0] == _NO_PIECE] = self._unknown
        return lattice

    def _whole_words(self, lattice: np.ndarray) -> np.ndarray:
        """Run the forward pass over whole words and return the backpointer at each (word, character)."""
        best_scores = np.zeros(lattice.shape[:2])
        backpointers = np.full(lattice.shape[:2], _NO_PIECE)
        self._advance(lattice, best_scores, backpointers, begin=1)
        return backpointers[1:].T

    def _advance(
        self,
        lattice: np.ndarray,
        best_scores: np.ndarray,
        backpointers: np.ndarray,
        begin: int,
    ) -> None:
        """Fill `best_scores` and `backpointers` in place at each (end, word), starting at `begin`."""
        word_idx = np.arange(lattice.shape[1])
        for end in range(begin, len(lattice)):
            # Order candidates longest first so that the longest piece wins ties.
            candidates = lattice[end, :, :end][:, ::-1]
            min_start = end - candidates.shape[1]
            if self._merges_pairs:
                transition_scores = self._merge_gains(
                    lattice, candidates, backpointers, min_start
                )
            else:
                transition_scores = self._scores[candidates]
            path_scores = best_scores[min_start:end].T + transition_scores
            best_idx = path_scores.argmax(axis=1)
            best_scores[end], backpointers[end] = (
                path_scores[word_idx, best_idx],
                candidates[word_idx, best_idx],
            )

    def _merge_gains(
        self,
        lattice: np.ndarray,
        candidates: np.ndarray,
        backpointers: np.ndarray,
        min_start: int,
    ) -> np.ndarray:
        """Return BPE transition scores: 0 if a candidate can follow the preceding piece, else -inf."""
        word_idx, column = np.nonzero(self._formed[candidates] > -np.inf)
        boundary = min_start + column
        left = backpointers[boundary, word_idx]
        right = candidates[word_idx, column]
        # Deduplicate pairs, except those with an unknown piece, whose id can stand for any character.
        has_unknown = (left == self._unknown) | (right == self._unknown)
        unique, inverse = _distinct(
            np.where(has_unknown, ~np.arange(len(word_idx)), (left + 1) << 32 | right)
        )
        is_valid = self._stay_apart(
            lattice, word_idx[unique], boundary[unique], left[unique], right[unique]
        )[inverse]
        transition_scores = np.full(candidates.shape, -np.inf)
        transition_scores[word_idx[is_valid], column[is_valid]] = 0
        return transition_scores

    def _stay_apart(
        self,
        lattice: np.ndarray,
        word_idx: np.ndarray,
        boundary: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Check whether BPE would build each `left` and `right` without merging across the boundary.

        Their merges are undone in reverse order. At each stage, the two symbols at the boundary
        must not form a piece that outranks the merges just undone. Ties go to the leftmost merge.
        """
        is_valid = np.ones(len(word_idx), bool)
        active = np.flatnonzero(left != _NO_PIECE)
        left, right = left[active], right[active]
        left_priority = right_priority = np.full(len(active), -np.inf)
        while len(active):
            depth = self._lengths[left] + self._lengths[right] - 1
            in_bounds = depth < lattice.shape[2]
            merged_piece = lattice[
                boundary[active] + self._lengths[right],
                word_idx[active],
                depth * in_bounds,
            ]
            priority = self._scores[merged_piece]
            would_merge = (
                in_bounds & (priority > left_priority) & (priority >= right_priority)
            )
            is_valid[active[would_merge]] = False

            unresolved = ~would_merge & (depth > 1)
            active = active[unresolved]
            left = left[unresolved]
            right = right[unresolved]
            undo_left = self._formed[left] < self._formed[right]
            left_priority = np.where(
                undo_left, self._formed[left], left_priority[unresolved]
            )
            right_priority = np.where(
                undo_left, right_priority[unresolved], self._formed[right]
            )
            left = np.where(undo_left, self._second_parts[left], left)
            right = np.where(undo_left, right, self._first_parts[right])
        return is_valid

    def _derive_merges(self, pieces: Sequence[str]) -> None:
        """Recover the merge rule for each piece by segmenting it into two shorter pieces.

        `_formed` holds the priority of that merge: inf for a single character, which needs no
        merge, and -inf for a piece that is unreachable by merging.
        """
        self._formed = np.append(
            np.where(self._lengths[:-1] == 1, np.inf, -np.inf), -np.inf
        )
        self._first_parts, self._second_parts = np.full(
            (2, len(self._formed)), _NO_PIECE, np.int32
        )
        for length in np.unique(self._lengths)[1:]:
            ids = np.flatnonzero(self._lengths == length)
            words = to_code_points("".join(pieces[id_] for id_ in ids)).reshape(
                -1, length
            )
            lattice = self._lattice(words)
            lattice[-1, :, -1] = _NO_PIECE
            backpointers = self._whole_words(lattice)
            second = backpointers[:, -1]
            first = backpointers[
                np.arange(len(ids)), length - 1 - self._lengths[second]
            ]
            reachable_ids = ids[self._lengths[first] + self._lengths[second] == length]
            self._first_parts[ids], self._second_parts[ids] = first, second
            self._formed[reachable_ids] = self._scores[reachable_ids]
            if (
                self._formed[ids]
                > np.minimum(self._formed[first], self._formed[second])
            ).any():
                raise ValueError(
                    "this model ranks a merge before those that make its parts"
                )

    def _long_word(self, characters: np.ndarray) -> np.ndarray:
        """Compute backpointers for a long word by splitting it into segments processed as a batch.

        Each segment starts from the previous segment's exit state. Entry states are guessed at
        first, and segments are rerun until they reach a fixed point. Paths quickly become
        independent of their initial state, and repetitive text reuses cached states, so a few
        passes are enough.
        """
        # Each step looks back one piece, and its BPE boundary check looks back one more.
        max_piece_length = self._keys.longest
        context_length = 2 * self._keys.longest - 1
        pad_width = context_length, -len(characters) % _SEGMENT_LENGTH
        padded = np.pad(characters, pad_width, constant_values=_SENTINEL_CODE_POINT)
        windows = sliding_window_view(padded, context_length + _SEGMENT_LENGTH)[
            ::_SEGMENT_LENGTH
        ]
        segments = [window.tobytes() for window in windows]
        initial_state = np.array(
            [[-np.inf] * (max_piece_length - 1) + [0], [_NO_PIECE] * max_piece_length]
        ).tobytes()

        entry_states = [initial_state] * (len(segments) + 1)
        exit_states = {}
        backpointer_cache = {}
        while pending := list(set(zip(segments, entry_states)) - exit_states.keys()):
            words = np.stack([np.frombuffer(segment, "<u4") for segment, _ in pending])
            states = np.stack(
                [np.frombuffer(state).reshape(2, -1) for _, state in pending], axis=-1
            )
            best_scores, backpointers = np.pad(
                states, ((0, 0), (max_piece_length, _SEGMENT_LENGTH), (0, 0))
            )
            backpointers = backpointers.astype(np.int64)
            self._advance(
                self._lattice(words),
                best_scores,
                backpointers,
                begin=context_length + 1,
            )
            for key, scores, pieces in zip(
                pending, (best_scores - best_scores[-1]).T, backpointers.T
            ):
                exit_states[key] = np.array(
                    [scores[-max_piece_length:], pieces[-max_piece_length:]]
                ).tobytes()
                backpointer_cache[key] = pieces[-_SEGMENT_LENGTH:]
            for i, segment in enumerate(segments):
                entry_states[i + 1] = exit_states.get(
                    (segment, entry_states[i]), entry_states[i + 1]
                )
        word_backpointers = np.concatenate(
            [backpointer_cache[key] for key in zip(segments, entry_states)]
        )
        return word_backpointers[: len(characters)]


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct value, and the inverse indices that reconstruct `values`."""
    encoded = pa.array(values).dictionary_encode()
    inverse = encoded.indices.to_numpy().astype(int)
    unique_idx = np.empty(len(encoded.dictionary), int)
    unique_idx[inverse] = np.arange(len(values))
    return unique_idx, inverse


def _searchsorted_distinct(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Run `searchsorted` once per distinct value, since words share most of their substrings."""
    unique_idx, inverse = _distinct(values)
    return np.searchsorted(keys, values[unique_idx])[inverse]


def _encode_bigrams(characters: np.ndarray) -> np.ndarray:
    return characters[:-1].astype(np.int64) << 21 | characters[1:]


def _batch_words_by_length(boundaries: np.ndarray) -> Iterator[np.ndarray]:
    """Yield size-bounded matrices of character positions, one row per word, grouped by length."""
    lengths = np.diff(boundaries)
    order = np.argsort(lengths, kind="stable")
    for group in iter_group_slices(lengths[order]) if len(order) else ():
        starts = boundaries[order[group]]
        length = lengths[order[group.start]]
        batch_size = max(1, _CHARACTERS_PER_STEP // length)
        for offset in range(0, len(starts), batch_size):
            yield starts[offset : offset + batch_size, None] + np.arange(length)
