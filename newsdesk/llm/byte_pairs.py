"""Build byte-level BPE encodings from a file of base64-encoded tokens and their ranks."""

import base64
from collections.abc import Sequence

import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Standard pre-tokenizer regex for these vocabularies. The group that consumes 256 spaces at a time
# does not affect matches; it prevents a regex stack overflow on runs of a million spaces.
PRE_TOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"
)


def build_encoding(ranks_file: bytes, markers: Sequence[str] = ()) -> tiktoken.Encoding:
    """Build the encoding, adding ``markers`` as special tokens with ids after the highest rank."""
    lines = (line.split() for line in ranks_file.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    special_tokens = {
        marker: rank for rank, marker in enumerate(markers, max(ranks.values()) + 1)
    }
    return tiktoken.Encoding(
        "ranks",
        pat_str=PRE_TOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
