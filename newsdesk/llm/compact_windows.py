"""Compute min-hashes for all passages of a text at once, and compare passages for similarity.

The Cartesian tree of a sequence of hashes has the minimum at its root, and the trees of the left
and right subsequences as children. A node is a *compact window*: every passage that lies within the
node's range and contains its position has the node's hash as its min-hash (Peng et al., 2023).
Only about ``2n / width`` nodes of a text of ``n`` tokens span a passage of ``width`` tokens.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from newsdesk.llm.spans import Span, expand_ranges, find_true_runs, word_byte_spans

# Odd multipliers: the 32-bit and 64-bit golden ratio constants, and the SplitMix64 multipliers.
GOLDEN_32 = 0x9E3779B1
GOLDEN_64 = 0x9E3779B97F4A7C15
HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
LOW_32_BITS_MASK = np.uint64(2**32 - 1)
LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

# Words are delimited by ASCII whitespace, and only ASCII letters are lowercased.
NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()


class Windows(NamedTuple):
    """Ranges of passage start positions, ``first`` to ``last``, that share a ``signature``."""

    first: np.ndarray
    last: np.ndarray
    signature: np.ndarray


def shingle_hashes(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    """Tokenize each text into one hash per shingle of ``shingle_words`` consecutive words."""
    joined = b" ".join([*texts, b" " * 8]).translate(NORMALIZATION_TABLE)
    starts, ends = word_byte_spans(joined).T
    word_hashes = _word_hashes(joined, starts, ends)
    hashes = np.zeros(max(len(word_hashes) - shingle_words + 1, 0), np.uint64)
    for start in range(shingle_words):
        hashes *= np.uint64(GOLDEN_64)
        hashes += word_hashes[start : start + len(hashes)]
    bounds = starts.searchsorted(np.cumsum([0, *(len(text) + 1 for text in texts)]))
    return [
        hashes[low : max(high - shingle_words + 1, low)]
        for low, high in pairwise(bounds)
    ]


def permute(tokens: np.ndarray, seed: int) -> np.ndarray:
    """Apply one of a family of independent, invertible hash functions, selected by ``seed``."""
    hashes = tokens.astype(np.uint64, copy=False) + np.uint64(
        GOLDEN_64 * (seed + 1) % 2**64
    )
    for multiplier in HASH_MULTIPLIERS:
        hashes ^= hashes >> np.uint64(30)
        hashes *= np.uint64(multiplier)
    return hashes


def compact_windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> Windows:
    """Group the passages of ``width`` tokens by min-hash, for the texts delimited by ``bounds``.

    Each passage is in exactly one window, and the windows are sorted by position.
    """
    nodes = np.hstack([np.empty((3, 0), int), *_tree_levels(hashes, bounds, width)])
    low, center, high = nodes[:, np.argsort(nodes[1])]
    first = np.maximum(low, center - width + 1)
    last = np.minimum(center, high - width)
    return Windows(first, last, hashes[center])


def intersect(left: Windows, right: Windows) -> Windows:
    """Interval-join two groupings of the same passages into windows keyed by both signatures."""
    starts = np.sort(np.concatenate([left.first, right.first]))
    first = starts[np.diff(starts, prepend=-1) > 0]
    left_indices = np.searchsorted(left.first, first, "right") - 1
    right_indices = np.searchsorted(right.first, first, "right") - 1
    signature = (
        left.signature[left_indices] * np.uint64(GOLDEN_64)
        + right.signature[right_indices]
    )
    return Windows(
        first, np.minimum(left.last[left_indices], right.last[right_indices]), signature
    )


def passage_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Return a rolling hash per passage of ``width`` tokens. Identical passages hash equally."""
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(permute(tokens, -1), out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:-width]).view(np.int64)


def find_similar_passages(
    tokens: np.ndarray, source: np.ndarray, width: int, threshold: float
) -> Iterator[Span]:
    """Yield spans of at least ``width`` tokens that are near-duplicates of a span of ``source``.

    Each span begins and ends with a shared token. A candidate that misses the Jaccard similarity
    ``threshold`` is split at its widest gap and retried.
    """
    positions = find_first_positions(tokens, source)
    stack = [find_true_runs(positions >= 0)]
    while stack:
        runs = stack.pop()
        if not len(runs) or runs[-1, 1] - runs[0, 0] < width:
            continue
        start, end = int(runs[0, 0]), int(runs[-1, 1])
        if is_similar(tokens[start:end], positions[start:end], source, threshold):
            yield start, end
        elif len(runs) > 1:
            gaps = runs[1:, 0] - runs[:-1, 1]
            widest = np.flatnonzero(gaps == gaps.max())
            stack += np.split(runs, [widest[len(widest) // 2] + 1])


def is_similar(
    tokens: np.ndarray, positions: np.ndarray, source: np.ndarray, threshold: float
) -> bool:
    """Check whether ``tokens`` is a near-duplicate of the ``source`` span covering ``positions``."""
    matched = positions[positions >= 0]
    source_span = source[matched.min() : matched.max() + 1]
    return (
        len(matched) >= threshold * len(tokens)
        and _jaccard(tokens, source_span) >= threshold
    )


def find_first_positions(values: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``source``, or -1 if absent."""
    if not len(source):
        return np.full(len(values), -1)
    order = source.argsort(kind="stable")
    candidates = order.take(source[order].searchsorted(values), mode="clip")
    return np.where(source[candidates] == values, candidates, -1)


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    left_set = set(left.tolist())
    right_set = set(right.tolist())
    n_shared = len(left_set & right_set)
    return n_shared / (len(left_set) + len(right_set) - n_shared)


def _word_hashes(padded: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte blocks, each mixed with its offset."""
    n_blocks = (ends - starts + 7) >> 3
    offsets = expand_ranges(np.zeros_like(starts), n_blocks) * 8
    positions = np.repeat(starts, n_blocks) + offsets
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    n_bytes = np.minimum(np.repeat(ends, n_blocks) - positions, 8)
    blocks = permute(
        uint64_view[positions] & LOW_BYTE_MASKS[n_bytes], 0
    ) + offsets.view(np.uint64)
    return np.add.reduceat(permute(blocks, 0), np.cumsum(n_blocks) - n_blocks)


def _tree_levels(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield the nodes ``(low, center, high)`` spanning at least ``width`` tokens, level by level."""
    # The low 32 bits of a priority hold a scrambled position. This gives the argmin, and breaks ties
    # between equal hashes so that a text which repeats one word still has a shallow tree.
    scrambled = np.arange(len(hashes), dtype=np.uint32) * np.uint32(GOLDEN_32)
    priorities = np.append(hashes & ~LOW_32_BITS_MASK | scrambled, np.uint64(0))
    mod_inverse = np.uint32(pow(GOLDEN_32, -1, 2**32))
    ranges = np.column_stack([bounds[:-1], bounds[1:]])
    while len(ranges := ranges[ranges[:, 1] - ranges[:, 0] >= width]):
        low, high = ranges.T
        min_priorities = np.minimum.reduceat(
            priorities[: high[-1] + 1], ranges.ravel()
        )[::2]
        center = (min_priorities.astype(np.uint32) * mod_inverse).astype(int)
        yield np.stack([low, center, high])
        ranges = np.column_stack([low, center, center + 1, high]).reshape(-1, 2)
