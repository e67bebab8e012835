"""Streaming Viterbi search over a lattice of subword pieces.

Each character boundary stores one backpointer: the last piece of the best path to it. Future pieces
can only start within one piece length of the current end, so only paths to those boundaries survive.
The prefix before the point where they converge is final, so it is emitted and dropped from memory.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from operator import add

CACHED_PAIRS = 2**16

# A backpointer: the last piece of a path, and the path's score.
Step = tuple[str, float]
StepSelector = Callable[[list[Step], Sequence[str]], Step]


class Viterbi:
    """Viterbi decoder for one vocabulary. Each out-of-vocabulary character is a separate piece."""

    def __init__(self, pieces: Iterable[str], select_step: StepSelector):
        self._pieces = set(pieces)
        self._choose = select_step
        self._prefixes = {
            piece[:end] for piece in self._pieces for end in range(1, len(piece))
        }
        self.max_length = max(map(len, self._pieces))

    def read(self, text: str, is_end: bool) -> Iterator[str]:
        """Yield pieces of ``text`` as they are finalized, flushing the rest if ``is_end`` is set."""
        window: list[Step] = [("", 0.0)]
        active_prefixes: list[str] = []
        commit_threshold = self.max_length
        for character in text:
            extended = [prefix + character for prefix in active_prefixes]
            candidates = [*filter(self._pieces.__contains__, extended), character]
            window.append(self._choose(window, candidates))
            active_prefixes = list(
                filter(self._prefixes.__contains__, [*extended, character])
            )
            if len(window) > commit_threshold:
                yield from _commit_converged_prefix(window, active_prefixes)
                commit_threshold = max(self.max_length, 2 * len(window))
        yield from _commit_converged_prefix(window, [] if is_end else active_prefixes)


def make_unigram_selector(
    scores: Mapping[str, float], unknown_score: float
) -> StepSelector:
    """Return a unigram selector that maximizes the path score, preferring longer pieces on ties."""

    def select_step(window: list[Step], candidates: Sequence[str]) -> Step:
        path_scores = [
            window[-len(piece)][1] + scores.get(piece, unknown_score)
            for piece in candidates
        ]
        return candidates[path_scores.index(max(path_scores))], max(path_scores)

    return select_step


def make_bpe_selector(scores: Mapping[str, float]) -> StepSelector:
    """Return a selector that reproduces the result of greedy BPE merging.

    A segmentation is the BPE result if and only if every adjacent pair is the BPE encoding of its
    own characters. Each transition is thus valid or invalid, and one path reaches each boundary.
    """

    @lru_cache(CACHED_PAIRS)
    def is_valid_transition(left: str, right: str) -> bool:
        return _merge_pairs(left + right, scores) == (
            [left, right] if left else [right]
        )

    def select_step(window: list[Step], candidates: Sequence[str]) -> Step:
        for piece in candidates[:-1]:
            if is_valid_transition(window[-len(piece)][0], piece):
                return piece, 0.0
        return candidates[-1], 0.0

    return select_step


def _merge_pairs(text: str, scores: Mapping[str, float]) -> list[str]:
    """Merge the highest-scoring adjacent pair (leftmost on ties) until no merges remain."""
    symbols = list(text)
    while True:
        pairs = list(map(add, symbols, symbols[1:]))
        best_pair = max(
            filter(scores.__contains__, pairs), key=scores.__getitem__, default=None
        )
        if best_pair is None:
            return symbols
        index = pairs.index(best_pair)
        symbols[index : index + 2] = [best_pair]


def _commit_converged_prefix(
    window: list[Step], active_prefixes: Sequence[str]
) -> Iterable[str]:
    """Remove and return the window's pieces up to the point where all surviving paths converge."""
    frontier = {len(window) - 1 - len(prefix) for prefix in ("", *active_prefixes)}
    while len(frontier) > 1:
        frontier.remove(rightmost := max(frontier))
        frontier.add(rightmost - len(window[rightmost][0]))
    boundary = convergence_point = frontier.pop()
    pieces = []
    while boundary:
        pieces.append(piece := window[boundary][0])
        boundary -= len(piece)
    del window[:convergence_point]
    return reversed(pieces)
