"""Apply a chat template and tokenize conversations, with a loss mask over the assistant's text.

A turn is ``<turn>ROLE<text>TEXT</turn>``. The three markers are special tokens, so content tokens
never merge with template tokens. A literal marker inside a role or text is escaped with a backslash
after its ``<``, even if it already has backslashes there. All other content is left unchanged.
"""

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from newsdesk.cluster import get_shuffle_partitions
from newsdesk.llm.byte_pairs import RANKS_FILE, build_encoding
from newsdesk.llm.columns import (
    SLICE_BYTES,
    arrow_schema,
    cache_per_worker,
    slices,
    sanitize_utf8,
)
from newsdesk.llm.tokenizer_files import read_tokenizer_file

MARKERS = TURN_START, TEXT_START, TURN_END = "<turn>", "<text>", "</turn>"

TURNS_PER_BLOCK = 4096
MAX_PART_CHARS = 2**22

FORMATTED_SCHEMA = (
    "conv_id long, block long, part int, n_turns long, formatted string,"
    " token_ids array<int>, loss_mask array<boolean>"
)

_NEEDS_ESCAPE = re.compile(r"<(?=\\*(?:turn|text|/turn)>)")
_ESCAPED = re.compile(r"<\\(?=\\*(?:turn|text|/turn)>)")
_TURN = re.compile(f"{TURN_START}(.*?){TEXT_START}(.*?){TURN_END}", re.DOTALL)

Turn = tuple[str, str]


def format_conversations(
    turns_df: DataFrame,
    loss_roles: Collection[str] = ("assistant",),
    loss_on_turn_end: bool = False,
    ranks_path: str | None = None,
    turns_per_block: int = TURNS_PER_BLOCK,
    max_part_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as conversations and tokenize each one once.

    ``loss_mask`` is true for the ``token_ids`` in the text of a turn whose role is in
    ``loss_roles``, and for that turn's end marker if ``loss_on_turn_end`` is set.

    Each conversation produces one row unless it is very large. Large conversations are partitioned
    by ``block``, a range of ``turns_per_block`` turn numbers, and a new ``part`` starts within a
    block after ``max_part_chars``. Concatenating the rows in block and part order reproduces the
    full conversation's text, ids and mask exactly.

    Null roles and texts are treated as empty strings, and rows with a null ``conv_id`` form one
    conversation. Null turn numbers sort first, and ties are broken by role and text. Duplicate rows
    are kept as separate turns. Other columns are ignored.
    """
    spark = turns_df.sparkSession
    ranks = read_tokenizer_file(spark, ranks_path, RANKS_FILE)
    get_encoding = cache_per_worker(spark, build_encoding, ranks, MARKERS)
    normalized_df = turns_df.select(
        col("conv_id").cast("long"),
        expr(f"greatest(bigint(turn) div {turns_per_block:d}, 0L)").alias("block"),
        col("turn").cast("long"),
        *(
            coalesce(sanitize_utf8(name), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )

    def format_part(part: Sequence[Turn]) -> tuple:
        return _format_and_encode(get_encoding(), part, loss_roles, loss_on_turn_end)

    partition_fn = partial(
        _format_partition, format_part, max_part_chars, arrow_schema(FORMATTED_SCHEMA)
    )
    return (
        normalized_df.repartition(get_shuffle_partitions(spark), "conv_id", "block")
        .sortWithinPartitions(normalized_df.columns)
        .mapInArrow(partition_fn, FORMATTED_SCHEMA)
    )


def escape(text: str) -> str:
    return _NEEDS_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("<", text)


def parse_turns(formatted: str) -> list[Turn]:
    """Parse a formatted conversation back into (role, text) pairs."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _format_partition(
    format_part: Callable[[Sequence[Turn]], tuple],
    max_part_chars: int,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row for batch in batches for chunk in slices(batch) for row in chunk.to_pylist()
    )
    buffer, buffered_chars = [], 0
    for key, block in groupby(rows, itemgetter("conv_id", "block")):
        for part_index, turns in enumerate(_split_into_parts(block, max_part_chars)):
            formatted, token_ids, loss_mask = format_part(turns)
            buffer.append(
                (*key, part_index, len(turns), formatted, token_ids, loss_mask)
            )
            buffered_chars += len(formatted)
            if buffered_chars >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema)
                buffer, buffered_chars = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)


def _split_into_parts(rows: Iterable[dict], max_chars: int) -> Iterator[list[Turn]]:
    turns, n_chars = [], 0
    for row in rows:
        if turns and n_chars >= max_chars:
            yield turns
            turns, n_chars = [], 0
        turns.append((row["role"], row["text"]))
        n_chars += sum(map(len, (*turns[-1], *MARKERS)))
    yield turns


def _format_and_encode(
    encoding: tiktoken.Encoding,
    turns: Sequence[Turn],
    loss_roles: Collection[str],
    loss_on_turn_end: bool,
) -> tuple[str, np.ndarray, np.ndarray]:
    """Return the formatted text, token ids and loss mask for ``turns``.

    Offsets are in bytes, since a token may hold only part of a character.
    """
    rendered, loss_spans = bytearray(), []
    for role, text in turns:
        rendered += f"{TURN_START}{escape(role)}{TEXT_START}".encode()
        start = len(rendered)
        rendered += f"{escape(text)}{TURN_END}".encode()
        if role in loss_roles:
            loss_spans.append(
                (start, len(rendered) - (0 if loss_on_turn_end else len(TURN_END)))
            )

    formatted = rendered.decode()
    token_ids = encoding.encode(formatted, allowed_special="all")
    offsets = np.cumsum([0, *map(len, encoding.decode_tokens_bytes(token_ids))])
    loss_mask = np.zeros(len(token_ids), bool)
    for start, end in loss_spans:
        loss_mask[
            offsets[1:].searchsorted(start, "right") : offsets[:-1].searchsorted(end)
        ] = True
    return formatted, np.array(token_ids, np.int32), loss_mask
