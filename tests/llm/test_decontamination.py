import re

import pytest
from pyspark.sql.functions import lit

from newsdesk.cluster import create_local_df
from newsdesk.llm.decontamination import find_contamination
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    make_prose,
    make_words,
)

BENCHMARK_ITEMS = [
    (2, make_prose("long", 40)),
    (10, " ".join(make_words("long", 40)[25:] + make_words("tail", 9))),
    (3, "Two words"),
    (3, "Two words"),
    (4, "echo " * 12),
    (5, None),
    (6, "?!"),
    (None, "one"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "É🙂 " + ", ".join(make_words("long", 40)[3:15]).upper() + "; the rest",
    " ".join(make_words("long", 40)[:9]),
    "x" + " ".join(make_words("long", 40)[:10]),
    make_prose(1, 30_000) + " " + make_prose("long", 40) + " two words",
]


def brute_force_contamination(text: str | None) -> tuple:
    def tokenize(text):
        lowered = (text or "").encode().lower().decode()
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    doc_words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        ngram_size = min(len(item := tokenize(item)), 10)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        }
        for start in range(len(doc_words) - ngram_size + 1 if ngram_size else 0):
            if tuple(doc_words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(doc_words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.fixture(scope="module")
def items(spark):
    return create_local_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("max_pattern_bytes", [10**6, 2500])
def test_matches_brute_force_with_single_or_multiple_pattern_batches(
    spark, items, max_pattern_bytes
):
    docs_df = make_documents(spark, TEXTS).withColumn("n_hit", lit("old"))
    duplicated_df = docs_df.union(docs_df)
    actual = collect_rows(
        find_contamination(duplicated_df, items, max_pattern_bytes=max_pattern_bytes)
    )
    assert len(actual) == 2 * len(TEXTS)
    for row in actual:
        assert (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
        ) == brute_force_contamination(row["text"])


def test_span_offsets_refer_to_original_text(spark, items):
    row = by_id(find_contamination(make_documents(spark, TEXTS), items))[
        len(EDGE_CASE_TEXTS)
    ]
    assert row["spans"] == [{"start": 3, "end": row["text"].index(";")}]


def test_questions_and_answers_are_separate_patterns(spark):
    items_df = create_local_df(
        spark, [(1, "Why so?", "Just because.")], "item_id int, q string, a string"
    )
    docs_df = make_documents(spark, ["well, JUST because", "so just"])
    actual = by_id(find_contamination(docs_df, items_df, fields=["q", "a"]))
    assert [actual[0]["n_hit"], actual[1]["n_hit"]] == [2, 0]


def test_empty_tables(spark, items):
    assert collect_rows(find_contamination(make_documents(spark, []), items)) == []
    (row,) = collect_rows(
        find_contamination(make_documents(spark, ["two words"]), items.limit(0))
    )
    assert (row["n_words"], row["n_hit"], row["spans"]) == (2, 0, [])
