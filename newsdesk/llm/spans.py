"""Utilities for half-open spans of words, bytes and characters."""

from collections.abc import Iterable

import numpy as np

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent ``spans`` and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return a ``(start, end)`` row for each run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand each range into its indices and concatenate the results."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def word_byte_spans(normalized: bytes) -> np.ndarray:
    """Return each word's ``(start, end)`` byte offsets. All separators must already be spaces."""
    return find_true_runs(np.frombuffer(normalized, np.uint8) != ord(" "))


def character_spans(
    text: bytes, translation_table: bytes, word_spans: Iterable[Span]
) -> list[Span]:
    """Convert word spans to code point spans. ``translation_table`` maps separators to spaces."""
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    word_offsets = word_byte_spans(text.translate(translation_table))
    word_runs = (word_offsets[start:end] for start, end in word_spans)
    byte_spans = np.array(
        [(run[0, 0], run[-1, 1]) for run in word_runs if len(run)], int
    )
    return list(
        map(
            tuple, (byte_spans - continuation_offsets.searchsorted(byte_spans)).tolist()
        )
    )
