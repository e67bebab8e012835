import os
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from newsdesk.cluster import create_local_df
from newsdesk.llm.token_trees import EDITS_TYPE, apply_edits, count_tokens
from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, make_documents, make_prose

EDITED_DOCUMENT_SCHEMA = f"doc_id long, text string, edits {EDITS_TYPE}"


@pytest.fixture(scope="module")
def n_tokens():
    """Return a reference token counter that encodes the full text with ``tokenizers``."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_counts_match_full_text_encoding(spark, n_tokens):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(1, 30_000),
        "a" * 5000,
        " " * 700 + "x",
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents(spark, texts).withColumns(
        {"n_tokens": lit("old"), "a.b": lit(1)}
    )
    counted = by_id(count_tokens(docs))
    assert [counted[i]["n_tokens"] for i in range(len(texts))] == list(
        map(n_tokens, texts)
    )
    assert counted[0]["a.b"] == 1


def test_counts_tokens_in_long_whitespace_run(spark):
    (row,) = collect_rows(
        count_tokens(make_documents(spark, [" " * 1_100_000 + "x"])).select("n_tokens")
    )
    assert row["n_tokens"] == 1_100_000


@pytest.mark.parametrize("segment_chars", [1, 16])
def test_counts_are_exact_after_random_edits(spark, n_tokens, segment_chars):
    rng = random.Random(segment_chars)

    def random_text(size: int) -> str:
        return "".join(
            rng.choices([*"ab1.'é🙂\n\x1c ", " ", " ", "'s", "the", "ll"], k=size)
        )

    rows, expected = [], []
    for doc_id in range(300):
        original = text = random_text(rng.randint(0, 120))
        edits = []
        for _ in range(rng.randint(1, 6)):
            start = rng.randint(0, len(text))
            end = min(start + rng.choice([0, 1, 3, 60]), len(text))
            edits.append((start, end, random_text(rng.choice([0, 1, 4, 50]))))
            text = text[:start] + edits[-1][2] + text[end:]
        rows.append((doc_id, original, edits))
        expected.append((text, n_tokens(text)))
    counted = count_tokens(
        create_local_df(spark, rows, EDITED_DOCUMENT_SCHEMA),
        segment_chars=segment_chars,
    )
    edited = by_id(apply_edits(counted, segment_chars=segment_chars))
    assert [(edited[i]["text"], edited[i]["n_tokens"]) for i in range(300)] == expected


def test_persisted_trees_allow_incremental_encoding(spark, n_tokens, tmp_path):
    text = make_prose(2, 20_000)
    docs = create_local_df(
        spark, [(0, text, [(50_000, 50_010, " new words ")])], EDITED_DOCUMENT_SCHEMA
    )
    count_tokens(docs).write.parquet(str(tmp_path / "trees"))
    (row,) = collect_rows(apply_edits(spark.read.parquet(str(tmp_path / "trees"))))
    assert row["n_tokens"] == n_tokens(text[:50_000] + " new words " + text[50_010:])
    assert row["n_encoded_chars"] < 600


def test_handles_edge_case_edits(spark):
    cases = [
        ("same", None, "same"),
        ("same", [None, (None, 2, "x")], "same"),
        (None, [], None),
        (None, [(3, 9, "new")], "new"),
        ("a b c", [(-4, 1, None), (99, 200, "!")], " b c!"),
        ("a b c", [(2, 0, "x"), (0, None, "y")], "ya xb c"),
    ]
    docs = create_local_df(
        spark, [(i, *case[:2]) for i, case in enumerate(cases)], EDITED_DOCUMENT_SCHEMA
    )
    edited = by_id(apply_edits(count_tokens(docs)))
    assert [edited[i]["text"] for i in range(len(cases))] == [case[2] for case in cases]
    assert apply_edits(count_tokens(docs.limit(0))).count() == 0


def test_rejects_trees_that_do_not_match_text(spark):
    counted = count_tokens(
        create_local_df(spark, [(0, "short", [])], EDITED_DOCUMENT_SCHEMA)
    )
    with pytest.raises(Exception, match="doesn't match its trees"):
        collect_rows(apply_edits(counted.withColumn("text", lit("another text"))))
