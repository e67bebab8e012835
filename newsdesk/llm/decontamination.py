"""Detect benchmark contamination in documents with an Aho-Corasick automaton."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from newsdesk.cluster import materialize
from newsdesk.llm.columns import (
    add_columns,
    cache_per_worker,
    vectorize_row_function,
    temp_column_name,
    utf8,
)
from newsdesk.llm.spans import character_spans, merge_spans

WINDOW_WORDS = 10

# An automaton uses up to about 50 bytes of memory per pattern byte.
MAX_PATTERN_BYTES = 4 * 2**20

# Words are runs of ASCII letters, digits and non-ASCII characters; all other bytes map to a space.
NORMALIZATION_TABLE = bytes(
    n if n > 127 or chr(n).isalnum() else ord(" ") for n in range(256)
).lower()

CONTAMINATION_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>,"
    " word_spans array<struct<start: long, end: long>>, spans array<struct<start: long, end: long>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Find benchmark passages in the ``text`` column of ``docs``, ignoring case and punctuation.

    ``benchmark`` has an ``item_id`` and the text columns ``fields``, such as question and answer.
    Each sliding window of ``window_words`` words is a pattern; a shorter field is used whole.
    A single automaton holds all patterns and scans each document once, without a shuffle. If the
    patterns exceed ``max_pattern_bytes``, the items are sharded and the corpus is scanned once
    per shard.

    Adds ``n_words``; ``n_hit``, the number of words covered by a match; the sorted matching
    ``item_ids``; and the merged matches as word ranges (``word_spans``) and as character ranges
    in the original text (``spans``).

    Null and empty texts in either input have no words and produce no matches. An empty benchmark
    also produces no matches. Duplicate documents each get a result, while duplicate items count
    once. An item with a null id still matches words but is omitted from ``item_ids``.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1.")
    items = benchmark.select(
        col("item_id").cast("string"), explode(array(*map(utf8, fields))).alias("text")
    )
    pattern_bytes = window_words * (
        items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    )
    n_shards = math.ceil(pattern_bytes / max_pattern_bytes)
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    *earlier_shards, last_shard = (items.filter(shard_id == i) for i in range(n_shards))
    if not earlier_shards:
        return _scan_documents(docs, last_shard, window_words, lit(None))

    join_key = temp_column_name()
    hits_col = temp_column_name()
    keyed_docs = docs.withColumn(
        join_key, struct(xxhash64("doc_id"), sha2(utf8("text"), 256))
    )
    shard_hits = (
        materialize(
            _scan_documents(keyed_docs, shard, window_words, lit(None))
            .filter("n_hit > 0")
            .select(join_key, struct("item_ids", "word_spans").alias(hits_col))
        )
        for shard in earlier_shards
    )
    hits = (
        reduce(DataFrame.union, shard_hits)
        .groupBy(join_key)
        .agg(collect_set(hits_col).alias(hits_col))
    )
    scanned = _scan_documents(
        keyed_docs.join(hits, join_key, "left"), last_shard, window_words, col(hits_col)
    )
    return scanned.drop(join_key, hits_col)


def _scan_documents(
    docs: DataFrame, items: DataFrame, window_words: int, earlier: Column
) -> DataFrame:
    get_automaton = cache_per_worker(
        docs.sparkSession, _build_automaton, _windows(items, window_words)
    )
    inputs = [utf8("text"), earlier]
    return add_columns(
        docs,
        inputs,
        CONTAMINATION_SCHEMA,
        lambda: vectorize_row_function(partial(_find_matches, get_automaton())),
    )


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(NORMALIZATION_TABLE).split()


def _join_with_word_boundaries(words: Sequence[bytes]) -> str:
    """Join and pad with spaces so only whole words match, decoding one character per byte."""
    return (b" %b " % b" ".join(words)).decode("latin-1")


def _windows(items: DataFrame, window_words: int) -> dict[str, set[str | None]]:
    windows = defaultdict(set)
    for item in items.toArrow().to_pylist():
        if words := _split_words(item["text"]):
            for start in range(max(len(words) - window_words, 0) + 1):
                windows[
                    _join_with_word_boundaries(words[start : start + window_words])
                ].add(item["item_id"])
    return dict(windows)


def _build_automaton(windows: dict[str, set[str | None]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for window, item_ids in windows.items():
        automaton.add_word(
            window, (window.count(" ") - 1, frozenset(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def _find_matches(
    automaton: ahocorasick.Automaton, text: bytes, earlier: list[dict] | None
) -> tuple:
    words = _split_words(text)
    matches = (
        list(automaton.iter(_join_with_word_boundaries(words)))
        if len(automaton)
        else []
    )
    if not matches and not earlier:
        return len(words), 0, [], [], []

    word_end_offsets = np.cumsum([len(word) + 1 for word in words])
    ends = np.searchsorted(
        word_end_offsets, [offset for offset, _ in matches], "right"
    ).tolist()
    word_spans = [(end - length, end) for end, (_, (length, _)) in zip(ends, matches)]
    item_ids = set().union(*{matched_ids for _, (_, matched_ids) in matches})
    for shard_result in earlier or []:
        item_ids.update(shard_result["item_ids"])
        word_spans += [
            (span["start"], span["end"]) for span in shard_result["word_spans"]
        ]

    word_spans = merge_spans(word_spans)
    spans = character_spans(text, NORMALIZATION_TABLE, word_spans)
    return (
        len(words),
        sum(end - start for start, end in word_spans),
        sorted(item_ids),
        word_spans,
        spans,
    )
