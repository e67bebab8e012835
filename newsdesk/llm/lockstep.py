"""Vectorized streaming Viterbi search over thousands of words at once.

The pieces emitted at a character depend only on that character and the window of pending text
before it. A corpus has few distinct state transitions, so each is computed once and cached. All
words in a block then advance together, one character per array operation.
"""

from array import array
from collections.abc import Callable, Iterable

import numpy as np

from newsdesk.llm.columns import slice_by_weight
from newsdesk.llm.spans import expand_ranges
from newsdesk.llm.viterbi import Viterbi

# The end-of-word sentinel is outside the Unicode range. A transition key packs a window id and a
# code point.
END_OF_WORD = 0x110000
CODE_BITS = 21

LONG_WORD_CHARS = 64
BLOCK_CHARS = 2**18

# Each cached transition takes about 70 bytes. The hash table's load factor stays below one third.
MAX_MOVES = 2**20
SLOT_BITS = 22
SLOT_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Lockstep:
    """Batch encoder that caches Viterbi transitions and clears the cache when it gets too large."""

    def __init__(self, search: Viterbi, piece_to_ids: Callable[[str], Iterable[int]]):
        self._search, self._ids_of = search, piece_to_ids
        self._forget()

    def encode(
        self, code_points: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``word_offsets``; return token ids and per-word offsets."""
        ids = [np.zeros(0, np.int32)]
        counts = [np.zeros(1, int)]
        for word_slice in slice_by_weight(np.diff(word_offsets), BLOCK_CHARS):
            if max(len(self._keys), len(self._ids) // 4) > MAX_MOVES:
                self._forget()
            offsets = word_offsets[word_slice.start : word_slice.stop + 1]
            block = np.insert(
                code_points[offsets[0] : offsets[-1]],
                offsets[1:] - offsets[0],
                END_OF_WORD,
            )
            offsets = offsets - offsets[0] + np.arange(len(offsets))
            transitions = self._walk(block, offsets)
            id_starts = _as_numpy_view(self._id_bounds)[transitions]
            n_ids = _as_numpy_view(self._id_bounds)[transitions + 1] - id_starts
            emit_positions = np.flatnonzero(n_ids)
            ids.append(
                _as_numpy_view(self._ids)[
                    expand_ranges(id_starts[emit_positions], n_ids[emit_positions])
                ]
            )
            counts.append(np.add.reduceat(n_ids, offsets[:-1]))
        return np.concatenate(ids), np.cumsum(np.concatenate(counts))

    def _forget(self) -> None:
        """Reset the cache to the empty window and transition 0, which emits nothing."""
        self._windows, self._window_numbers = [""], {"": 0}
        self._keys, self._next_windows = array("q", [-1]), array("i", [0])
        self._ids, self._id_bounds = array("i"), array("i", [0, 0])
        self._slots = array("i", [0]) * 2**SLOT_BITS

    def _walk(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the transition at each code point.

        Each long word is searched separately and recorded as a single transition.
        """
        transitions = np.zeros(len(code_points), np.intp)
        is_long = np.diff(offsets) > LONG_WORD_CHARS
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            word = code_points[start : end - 1].tobytes().decode("utf-32-le")
            transitions[start] = self._record(
                -1, self._search.read(word, is_end=True), ""
            )

        positions = offsets[:-1][~is_long]
        window_ids = np.zeros(len(positions), np.int32)
        while len(positions):
            current_codes = code_points[positions]
            transitions[positions] = step_transitions = self._look_up(
                window_ids.astype(np.int64) << CODE_BITS | current_codes
            )
            active = np.flatnonzero(current_codes != END_OF_WORD)
            positions = positions[active] + 1
            window_ids = _as_numpy_view(self._next_windows)[step_transitions[active]]
        return transitions

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        slots = (
            keys.view(np.uint64) * SLOT_MULTIPLIER >> np.uint64(64 - SLOT_BITS)
        ).view(np.int64)
        transitions = _as_numpy_view(self._slots)[slots].astype(np.intp)
        misses = np.flatnonzero(_as_numpy_view(self._keys)[transitions] != keys)
        transitions[misses] = list(
            map(self._probe, keys[misses].tolist(), slots[misses].tolist())
        )
        return transitions

    def _probe(self, key: int, slot: int) -> int:
        """Find a transition by linear probing, computing and inserting it on a cache miss."""
        while (transition := self._slots[slot]) and self._keys[transition] != key:
            slot = (slot + 1) % len(self._slots)
        if not transition:
            transition = self._slots[slot] = self._make(key)
        return transition

    def _make(self, key: int) -> int:
        window_id, code_point = divmod(key, 2**CODE_BITS)
        is_end = code_point == END_OF_WORD
        text = self._windows[window_id] + ("" if is_end else chr(code_point))
        pieces = list(self._search.read(text, is_end))
        return self._record(key, pieces, text[sum(map(len, pieces)) :])

    def _record(self, key: int, pieces: Iterable[str], next_window: str) -> int:
        if next_window not in self._window_numbers:
            self._window_numbers[next_window] = len(self._windows)
            self._windows.append(next_window)
        for piece in pieces:
            self._ids.extend(self._ids_of(piece))
        self._keys.append(key)
        self._next_windows.append(self._window_numbers[next_window])
        self._id_bounds.append(len(self._ids))
        return len(self._keys) - 1


def _as_numpy_view(values: array) -> np.ndarray:
    return np.frombuffer(values, values.typecode)
