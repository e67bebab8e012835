import os
import random
from itertools import count, islice
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from newsdesk.cluster import create_local_df
from newsdesk.llm import lockstep
from newsdesk.llm.pieces import MODEL_FILE, PieceEncoder, decode_pieces, encode_pieces
from newsdesk.llm.viterbi import Viterbi, make_unigram_selector
from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, make_documents, make_prose

# Synthetic unigram model mapping each piece to its log probability.
SCORES = {
    "a": -2.1,
    "b": -2.3,
    "ab": -3.2,
    "ba": -2.9,
    "aa": -4.5,
    "aba": -4.1,
    "bbab": -5.2,
}
UNKNOWN_SCORE = -15.0


@pytest.fixture(scope="module")
def model_file() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / MODEL_FILE).read_bytes()


def test_encoding_matches_sentencepiece_and_round_trips(spark, model_file):
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_file)
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(1, 100_000),
        "a" * 3001,
        " " * 99,
        "=-" * 99 + "漢字" * 99,
        "one",
    ]
    docs_df = make_documents(spark, texts).withColumn("ids", lit("old"))
    rows = collect_rows(decode_pieces(encode_pieces(docs_df)))
    assert len(rows) == len(texts)
    for row in rows:
        assert row["ids"] == (
            None if row["text"] is None else reference.encode(row["text"])
        )
        assert row["decoded"] == row["text"]


def test_random_texts_match_sentencepiece_despite_transition_cache_eviction(
    model_file, monkeypatch
):
    monkeypatch.setattr(lockstep, "MAX_MOVES", 5000)
    monkeypatch.setattr(lockstep, "BLOCK_CHARS", 4000)
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_file)
    rng = random.Random(0)
    pieces = [
        *reference.id_to_piece(list(range(259, len(reference)))),
        *[" ", "   "] * 1500,
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(2000)]
    (actual,) = PieceEncoder(model_file)(pa.array(texts))
    assert [ids.tolist() for ids in actual] == reference.encode(texts)


@given(st.text("abc", max_size=14))
def test_viterbi_finds_most_likely_unigram_segmentation(text):
    def get_best_score(text):
        if not text:
            return 0
        prefixes = {text[0], *filter(text.startswith, SCORES)}
        return max(
            SCORES.get(prefix, UNKNOWN_SCORE) + get_best_score(text[len(prefix) :])
            for prefix in prefixes
        )

    path = list(
        Viterbi(SCORES, make_unigram_selector(SCORES, UNKNOWN_SCORE)).read(
            text, is_end=True
        )
    )
    assert "".join(path) == text
    assert sum(SCORES.get(piece, UNKNOWN_SCORE) for piece in path) == pytest.approx(
        get_best_score(text)
    )


def test_viterbi_streams_pieces_with_bounded_lookahead():
    rng, char_counter = random.Random(0), count()
    char_stream = (rng.choice("ab") for _ in char_counter)
    viterbi = Viterbi(SCORES, make_unigram_selector(SCORES, UNKNOWN_SCORE))
    emitted_text = "".join(islice(viterbi.read(char_stream, is_end=False), 1000))
    assert next(char_counter) - len(emitted_text) < 8 * viterbi.max_length


def test_decodes_edge_case_ids(spark):
    id_lists = [None, [], [1, 272, None, 2], [-1, 10**6], [3 + 0xE2]]
    ids_df = create_local_df(spark, enumerate(id_lists), "doc_id int, ids array<int>")
    decoded = by_id(decode_pieces(ids_df))
    assert [decoded[n]["decoded"] for n in range(5)] == [None, "", "the", "⁇  ⁇ ", "�"]
    assert collect_rows(decode_pieces(encode_pieces(make_documents(spark, [])))) == []
