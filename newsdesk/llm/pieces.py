"""Encode text as SentencePiece ids using streaming Viterbi search, and decode ids to text."""

import sys
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from newsdesk.llm.columns import add_columns, cache_per_worker, sanitize_utf8
from newsdesk.llm.lockstep import Lockstep
from newsdesk.llm.tokenizer_files import read_tokenizer_file
from newsdesk.llm.viterbi import Viterbi, make_unigram_selector, make_bpe_selector

MODEL_FILE = "piece_bpe_32k.model"

# SentencePiece's whitespace marker, and the penalty subtracted from the lowest piece score to score
# an unknown character.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``, matching the SentencePiece library's output.

    Supports BPE and unigram models without user-defined symbols. Out-of-vocabulary characters use
    byte fallback if the model has byte pieces, otherwise the unknown id. No control ids are added,
    and control token strings are encoded as ordinary text. Null text returns null and empty text
    returns an empty array. Duplicate rows are encoded independently. Does not shuffle.
    """
    model = read_tokenizer_file(docs.sparkSession, model_path, MODEL_FILE)
    encoder = cache_per_worker(docs.sparkSession, PieceEncoder, model)
    return add_columns(docs, [sanitize_utf8("text")], "ids array<int>", encoder)


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column holding the model-normalized original text.

    As in the SentencePiece library, U+2581 decodes to a space. Null input returns null. Control ids
    and null elements are skipped, invalid byte sequences decode to U+FFFD, and out-of-range ids
    are treated as the unknown id.
    """
    model = read_tokenizer_file(df.sparkSession, model_path, MODEL_FILE)
    decoder = cache_per_worker(df.sparkSession, PieceDecoder, model)
    return add_columns(df, [col("ids")], "decoded string", decoder)


class PieceEncoder:
    """Encode batches of text, using SentencePiece only for model loading and normalization."""

    def __init__(self, model_proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        all_ids = list(range(len(model)))
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = np.flatnonzero(
            ~np.any([check(all_ids) for check in special_token_checks], axis=0)
        ).tolist()
        vocab = dict(zip(model.id_to_piece(normal_ids), normal_ids))
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._normalize = model.normalize
        self._unknown_id = model.unk_id()
        self._pieces_span_words = any(SPACE in piece.lstrip(SPACE) for piece in vocab)
        self._joins_next = _build_lookup_table("".join(piece[:-1] for piece in vocab))
        self._joins_previous = _build_lookup_table(
            "".join(piece[1:] for piece in vocab)
        )

        # BPE models score pieces by rank; unigram models score them by log probability.
        scores = dict(zip(vocab, model.get_score(normal_ids)))
        if all(score.is_integer() for score in scores.values()):
            selector = make_bpe_selector(scores)
        else:
            selector = make_unigram_selector(
                scores, min(scores.values()) - UNKNOWN_PENALTY
            )
        self._search = Lockstep(
            Viterbi(scores, selector), partial(_ids_of, vocab, byte_ids)
        )

    def __call__(self, column: pa.Array) -> tuple:
        texts = [self._normalize(text or "") for text in column.to_pylist()]
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        text_bounds = np.cumsum([0, *map(len, texts)])
        word_bounds = self._word_bounds(code_points, text_bounds)
        ids, id_bounds = self._search.encode(code_points, word_bounds)
        ids_per_text = np.split(
            ids, id_bounds[np.searchsorted(word_bounds, text_bounds[1:-1])]
        )
        rows = zip(ids_per_text, column.is_valid().to_pylist())
        return (
            [
                self._fuse_unknown(row_ids) if is_valid else None
                for row_ids, is_valid in rows
            ],
        )

    def _word_bounds(
        self, code_points: np.ndarray, text_bounds: np.ndarray
    ) -> np.ndarray:
        """Return word and character boundaries that no piece spans in any segmentation."""
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~(
            self._joins_next.take(code_points[:-1])
            & self._joins_previous.take(code_points[1:])
        )
        if not self._pieces_span_words:
            is_space = code_points == ord(SPACE)
            is_boundary[1:-1] |= is_space[1:] & ~is_space[:-1]
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _fuse_unknown(self, ids: np.ndarray) -> np.ndarray:
        is_unknown = ids == self._unknown_id
        return (
            np.delete(ids, np.flatnonzero(is_unknown[1:] & is_unknown[:-1]))
            if is_unknown.any()
            else ids
        )


class PieceDecoder:
    """Decode batches of token id lists by looking up and concatenating the bytes for each id."""

    def __init__(self, model_proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)

        def id_to_bytes(piece_id: int) -> bytes:
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                return bytes([int(piece.strip("<>"), 16)])
            if model.is_control(piece_id) or model.is_unknown(piece_id):
                return model.decode([piece_id]).encode()
            return piece.replace(SPACE, " ").encode()

        self._surfaces = pa.array([*map(id_to_bytes, range(len(model))), b""])
        self._unknown_id = model.unk_id()
        self._null_id = len(model)
        self._prefix = b" " if model.normalize("a").startswith(SPACE) else b""

    def __call__(self, id_lists: pa.Array) -> tuple:
        ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, self._null_id))
        ids = pc.if_else(in_vocab, ids, self._unknown_id).fill_null(self._null_id)
        offsets = np.r_[0, np.cumsum(id_lists.value_lengths().fill_null(0))]
        piece_bytes = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(ids), mask=id_lists.is_null()
        )
        utf8_texts = pc.binary_join(piece_bytes, b"").to_pylist()
        return ([None if text is None else self._text(text) for text in utf8_texts],)

    def _text(self, utf8_text: bytes) -> str:
        return utf8_text.removeprefix(self._prefix).decode(errors="replace")


def _build_lookup_table(characters: str) -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, bool)
    table[list(map(ord, set(characters)))] = True
    return table


def _ids_of(ids: dict[str, int], byte_ids: list[int], piece: str) -> list[int]:
    return [ids[piece]] if piece in ids else [byte_ids[byte] for byte in piece.encode()]
