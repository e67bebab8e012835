"""Per-document text statistics and the fixed quality rules based on them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from newsdesk.llm.columns import add_columns, sanitize_utf8

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

STATISTICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_capitals long, n_digits long, n_lines long"
)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add statistics computed over the full ``text``, splitting words on ASCII whitespace.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_capitals``, ``n_digits``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (non-blank lines
    that duplicate an earlier one) and ``n_repeat_words`` (words in a repeated trigram).
    ``base_failed`` flags texts with fewer than 50 words or more than half of their words in
    repeated trigrams. Null text is treated as empty.
    """
    with_stats = add_columns(
        docs, [sanitize_utf8("text")], STATISTICS_SCHEMA, lambda: _compute_statistics
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return with_stats.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _compute_statistics(column: pa.Array) -> tuple:
    column = column.fill_null("")
    texts = column.cast(pa.binary()).to_pylist()

    def count_characters(characters: bytes) -> list[int]:
        return [len(text) - len(text.translate(None, characters)) for text in texts]

    tokens = pc.ascii_split_whitespace(column)
    is_word = pc.not_equal(tokens.flatten(), "")
    doc_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_ids = (
        tokens.flatten()
        .filter(is_word)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(int)
    )
    lines_per_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return (
        np.bincount(doc_indices, minlength=len(texts)),
        [len(text.translate(None, WHITE_SPACE + CONTINUATION_BYTES)) for text in texts],
        count_characters(SYMBOLS),
        [len(lines) - len(set(lines)) for lines in lines_per_doc],
        np.bincount(
            doc_indices[_in_repeated_window(doc_indices, word_ids)],
            minlength=len(texts),
        ),
        count_characters(CAPITALS),
        count_characters(DIGITS),
        list(map(len, lines_per_doc)),
    )


def _in_repeated_window(doc_indices: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs at least twice in its document."""
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    key_high = doc_indices[starts] << 32 | word_ids[starts]
    key_low = word_ids[starts + 1] << 32 | word_ids[starts + 2]
    order = np.lexsort((key_low, key_high))
    duplicate_indices = np.flatnonzero(
        (np.diff(key_high[order]) == 0) & (np.diff(key_low[order]) == 0)
    )
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[np.add.outer(repeated_starts, np.arange(3))] = True
    return is_repeated
