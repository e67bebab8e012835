"""Exact token counts, updated incrementally after edits without re-encoding whole documents.

BPE tokens never cross a pre-token boundary, and a pre-token always ends where whitespace follows a
non-whitespace character. Documents are split at such boundaries into segments, which form the leaves
of two segment trees. One sums characters and locates the segments affected by an edit; the other
sums tokens and has the total at its root. Each tree is an array in which node ``i`` has children
``2i`` and ``2i + 1``, so it can be stored with the document and reused by a later cleaning step.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from newsdesk.llm.byte_pairs import RANKS_FILE, build_encoding
from newsdesk.llm.columns import (
    add_columns,
    cache_per_worker,
    vectorize_row_function,
    sanitize_utf8,
)
from newsdesk.llm.tokenizer_files import read_tokenizer_file

SEGMENT_CHARS = 256

EDITS_TYPE = "array<struct<start: long, end: long, replacement: string>>"
TREES_SCHEMA = "n_tokens long, char_sums array<int>, token_sums array<int>"

Leaf = tuple[int, int]
SegmentCounter = Callable[[str], list[Leaf]]


def count_tokens(
    docs: DataFrame, ranks_path: str | None = None, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Add ``n_tokens`` for the full ``text``, and segment trees ``char_sums`` and ``token_sums``.

    Null and empty texts have zero tokens. Special token strings are encoded as ordinary text.
    Duplicate rows are preserved. No shuffle is required.
    """
    ranks = read_tokenizer_file(docs.sparkSession, ranks_path, RANKS_FILE)
    get_counter = cache_per_worker(
        docs.sparkSession, _make_segment_counter, ranks, segment_chars
    )
    inputs = [sanitize_utf8("text")]
    return add_columns(
        docs,
        inputs,
        TREES_SCHEMA,
        lambda: vectorize_row_function(partial(_build_token_tree, get_counter())),
    )


def apply_edits(
    docs: DataFrame,
    edits: str = "edits",
    ranks_path: str | None = None,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Edit the ``text`` of rows from :func:`count_tokens`, and update their counts and trees.

    The ``edits`` column lists ``(start, end, replacement)``, with offsets in code points. Edits are
    applied sequentially, each to the result of the previous one. Only segments containing an edit
    or a character adjacent to it are re-encoded; ``n_encoded_chars`` reports their total length.

    Null lists and null edits are no-ops, and null text is treated as empty when edited. Offsets
    are clamped to the text bounds. An edit whose end is null or precedes its start is an insertion,
    and a null replacement is treated as an empty string.
    """
    ranks = read_tokenizer_file(docs.sparkSession, ranks_path, RANKS_FILE)
    get_counter = cache_per_worker(
        docs.sparkSession, _make_segment_counter, ranks, segment_chars
    )
    inputs = [
        sanitize_utf8("text"),
        col("char_sums"),
        col("token_sums"),
        col(edits).cast(EDITS_TYPE),
    ]
    schema = f"text string, {TREES_SCHEMA}, n_encoded_chars long"
    return add_columns(
        docs,
        inputs,
        schema,
        lambda: vectorize_row_function(partial(_apply_row_edits, get_counter())),
    )


class SegmentTree:
    """Segment tree of character and token counts for one text. Leaves may be empty."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.first_leaf = len(chars) // 2

    @classmethod
    def over(cls, leaves: Sequence[Leaf]) -> "SegmentTree":
        size = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls([0] * 2 * size, [0] * 2 * size)
        tree._set_leaves(size, leaves)
        return tree

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf at ``position`` (the last leaf if past the end) and its start offset."""
        node, start = 1, 0
        while node < self.first_leaf:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(self, first: int, last: int, leaves: list[Leaf]) -> "SegmentTree":
        """Replace leaves ``first`` through ``last``, building a new tree if ``leaves`` don't fit."""
        n_padding = last - first + 1 - len(leaves)
        if n_padding >= 0:
            self._set_leaves(first, leaves + [(0, 0)] * n_padding)
            return self
        nodes = list(zip(self.chars, self.tokens))
        updated_leaves = nodes[self.first_leaf : first] + leaves + nodes[last + 1 :]
        return SegmentTree.over([leaf for leaf in updated_leaves if leaf[0]])

    def _set_leaves(self, first: int, leaves: Sequence[Leaf]) -> None:
        for sums, values in zip((self.chars, self.tokens), zip(*leaves)):
            low, high = first, first + len(values) - 1
            sums[low : high + 1] = values
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


def _make_segment_counter(ranks_file: bytes, segment_chars: int) -> SegmentCounter:
    """Return a function that segments a text and counts each segment's characters and tokens."""
    encode = build_encoding(ranks_file).encode_ordinary
    segment_pattern = re.compile(
        rf".{{{max(segment_chars - 1, 0)},}}?\S(?=[ \t\n\r])|.+", re.DOTALL
    )
    return lambda text: [
        (len(segment), len(encode(segment)))
        for segment in segment_pattern.findall(text)
    ]


def _build_token_tree(measure: SegmentCounter, text: str | None) -> tuple:
    tree = SegmentTree.over(measure(text or ""))
    return tree.tokens[1], tree.chars, tree.tokens


def _apply_row_edits(
    measure: SegmentCounter,
    text: str | None,
    chars: list,
    tokens: list,
    edits: Iterable[dict] | None,
) -> tuple:
    if not chars or not tokens or chars[1] != len(text or ""):
        raise ValueError("A text doesn't match its trees; count its tokens again.")
    tree, n_encoded = SegmentTree(chars, tokens), 0
    for edit in edits or []:
        if edit is None or edit["start"] is None:
            continue
        text = text or ""
        start = min(max(edit["start"], 0), len(text))
        end = min(max(edit["end"] or 0, start), len(text))
        first, region_start = tree.locate(max(start - 1, 0))
        last, last_start = tree.locate(end)
        region_end = last_start + tree.chars[last]
        region = (
            text[region_start:start]
            + (edit["replacement"] or "")
            + text[end:region_end]
        )
        tree = tree.replace(first, last, measure(region))
        text = text[:region_start] + region + text[region_end:]
        n_encoded += len(region)
    return text, tree.tokens[1], tree.chars, tree.tokens, n_encoded
