"""Inverted index for matching a window against all earlier windows with the same signature.

A duplicate span starts and ends with a shared token, and most of its tokens are shared. A source
cannot add a match if it lacks the tokens for such a span, or has them only in spans already marked
for removal. The index prunes these sources, giving the same result as an all-pairs comparison.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np

from newsdesk.llm.compact_windows import (
    LOW_32_BITS_MASK,
    is_similar,
    find_first_positions,
)
from newsdesk.llm.spans import Span, expand_ranges, find_true_runs

ROUNDING_TOLERANCE = 1e-9


class UnresolvedWindow:
    """A token window. Tokens outside ``resolved_spans`` are not yet matched to a source."""

    def __init__(
        self,
        tokens: np.ndarray,
        resolved_spans: Iterable[Span],
        width: int,
        similarity: float,
    ):
        self.tokens = tokens
        self.width = width
        self.similarity = similarity
        self.is_open = np.ones(len(tokens), bool)
        for start, end in resolved_spans:
            self.is_open[max(start, 0) : max(end, 0)] = False

    def could_gain(self, is_shared: np.ndarray) -> np.ndarray:
        """Check, per mask row, if a source sharing only those tokens could resolve a new token."""
        ends = np.arange(self.width - 1, len(self.tokens))
        last_unresolved = np.maximum.accumulate(
            np.where(self.is_open, np.arange(len(self.tokens)), -1)
        )
        latest_start = np.minimum(ends - self.width + 1, last_unresolved[ends])
        deltas = is_shared - self.similarity
        prefix_sums = deltas.cumsum(axis=-1)
        running_min = np.minimum.accumulate(
            np.where(is_shared, prefix_sums - deltas, np.inf), axis=-1
        )
        meets_threshold = (
            prefix_sums[..., ends]
            >= running_min[..., latest_start] - ROUNDING_TOLERANCE
        )
        return (is_shared[..., ends] & (latest_start >= 0) & meets_threshold).any(
            axis=-1
        )

    def settle(self, source: np.ndarray) -> list[Span]:
        """Resolve and return the spans that contain an unresolved token and match ``source``."""
        positions = find_first_positions(self.tokens, source)
        matches = []
        runs = find_true_runs(positions >= 0).tolist()
        for (start, _), (_, end) in combinations_with_replacement(runs, 2):
            if (
                end - start >= self.width
                and self.is_open[start:end].any()
                and is_similar(
                    self.tokens[start:end],
                    positions[start:end],
                    source,
                    self.similarity,
                )
            ):
                self.is_open[start:end] = False
                matches.append((start, end))
        return matches


class WindowIndex:
    """Inverted index from each token to the ``sources`` (arrays of 32-bit tokens) containing it."""

    def __init__(self, sources: Sequence[np.ndarray]):
        self.sources = sources
        source_ids = np.repeat(
            np.arange(len(sources), dtype=np.uint64), [*map(len, sources)]
        )
        self.entries = np.sort(
            np.concatenate(sources).astype(np.uint64) << 32 | source_ids
        )

    def repeats(self, window: UnresolvedWindow, n_earlier: int) -> Iterator[Span]:
        """Resolve and yield the spans of ``window`` matching any of the first ``n_earlier`` sources."""
        candidates = self._partners(window, 0, n_earlier)
        while (source_id := next(candidates, None)) is not None:
            if matches := window.settle(self.sources[source_id]):
                yield from matches
                candidates = self._partners(window, source_id + 1, n_earlier)

    def _partners(
        self, window: UnresolvedWindow, start: int, end: int
    ) -> Iterator[int]:
        keys = window.tokens.astype(np.uint64) << 32
        offsets = self.entries.searchsorted(keys | start)
        counts = self.entries.searchsorted(keys | end) - offsets
        if (
            np.count_nonzero(counts)
            < window.similarity * window.width - ROUNDING_TOLERANCE
        ):
            return
        if not window.could_gain(counts > 0):
            return
        # The most frequent tokens alone cannot produce a match, so a candidate must have a rare one.
        rank = (-counts).argsort().argsort()
        is_rare = (
            rank >= window.could_gain(rank <= np.arange(len(rank))[:, None]).argmax()
        )
        source_ids = np.unique(
            self.entries[expand_ranges(offsets[is_rare], counts[is_rare])]
            & LOW_32_BITS_MASK
        )
        lookup_keys = keys | source_ids[:, None]
        is_shared = (
            self.entries.take(self.entries.searchsorted(lookup_keys), mode="clip")
            == lookup_keys
        )
        yield from source_ids[window.could_gain(is_shared)].tolist()
