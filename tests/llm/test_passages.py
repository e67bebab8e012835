import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from newsdesk import files
from newsdesk.cluster import create_local_df
from newsdesk.llm import passages, shuffles
from newsdesk.llm.columns import arrow_schema
from newsdesk.llm.compact_windows import (
    compact_windows,
    intersect,
    permute,
    find_similar_passages,
)
from newsdesk.llm.passages import (
    PassageSearch,
    find_repeated_passages,
    remove_repeated_passages,
)
from newsdesk.llm.window_index import UnresolvedWindow, WindowIndex
from tests.comparing import collect_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    make_prose,
    make_words,
)


def get_repeated_word_positions(df) -> dict[int, set[int]]:
    return {
        doc_id: {
            n for span in row["word_spans"] for n in range(span["start"], span["end"])
        }
        for doc_id, row in by_id(df).items()
    }


@pytest.mark.parametrize("n_values", [1, 5, 10**6])
def test_every_passage_is_in_one_window_with_its_min_hash(n_values):
    bounds = np.array([0, 0, 5, 300, 308, 500])
    width = 8
    tokens = np.random.default_rng(0).integers(n_values, size=500).astype(np.uint64)
    starts = [
        s for low, high in zip(bounds, bounds[1:]) for s in range(low, high - width + 1)
    ]

    def expand_windows(windows):
        return [
            (s, key)
            for first, last, key in zip(*windows)
            for s in range(first, last + 1)
        ]

    windows_by_seed = [
        compact_windows(permute(tokens, seed), bounds, width) for seed in range(2)
    ]
    min_hashes = [
        [permute(tokens, seed)[s : s + width].min() for s in starts]
        for seed in range(2)
    ]
    assert expand_windows(windows_by_seed[0]) == list(zip(starts, min_hashes[0]))
    positions, keys = zip(*expand_windows(intersect(*windows_by_seed)))
    assert list(positions) == starts
    assert (
        len(set(keys)) == len(set(zip(*min_hashes))) == len(set(zip(keys, *min_hashes)))
    )


def test_verification_splits_match_at_large_gap():
    source = np.arange(100)
    tokens = np.concatenate(
        [[-1], source[:30], np.full(40, -2), source[70:85], [-3], source[86:]]
    )
    assert sorted(find_similar_passages(tokens, source, 20, 0.8)) == [
        (1, 31),
        (71, 101),
    ]


def test_finds_all_exact_duplicates_in_overlapping_quotations(spark, monkeypatch):
    monkeypatch.setattr(shuffles, "HOT_KEYS", 20)
    monkeypatch.setattr(shuffles, "ROWS_PER_SALT", 3)
    rng = random.Random(0)
    source_words = make_words("quoted", 400)
    texts = []
    for doc_id in range(150):
        words = []
        for part in range(3):
            start = rng.randrange(350)
            words += make_words((doc_id, part), rng.randint(0, 70))
            words += source_words[start : start + rng.randint(20, 70)]
        texts.append(words)
    texts += [["ha", "ho"] * 40, make_words(1, 30) + ["ho", "ha"] * 100]
    first_doc_by_passage, expected = {}, {}
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - 49):
            if (
                first_doc_by_passage.setdefault(
                    tuple(words[start : start + 50]), doc_id
                )
                < doc_id
            ):
                expected.setdefault(doc_id, set()).update(range(start, start + 50))
    docs_df = make_documents(spark, map(" ".join, texts))
    assert (
        get_repeated_word_positions(
            find_repeated_passages(docs_df, PassageSearch(similarity=1.0))
        )
        == expected
    )


def test_flags_near_duplicates_but_not_short_or_dissimilar_passages(spark):
    def add_context(seed, passage):
        return " ".join(
            [
                *make_words((seed, "a"), 39),
                "(",
                *passage,
                ")",
                *make_words((seed, "b"), 39),
            ]
        )

    def perturb(passage, interval):
        return [
            f"x{n}" if n % interval == interval // 2 else word
            for n, word in enumerate(passage)
        ]

    sources = [make_words(seed, 120) for seed in range(30)]
    texts = [" ".join(passage) for passage in sources]
    texts += [add_context(n, perturb(sources[n], 60)) for n in range(10)]
    texts += [add_context(n, perturb(sources[n], 12)) for n in range(10, 20)]
    texts += [add_context(n, sources[n][:49]) for n in range(20, 30)]
    actual = get_repeated_word_positions(
        find_repeated_passages(make_documents(spark, texts))
    )
    assert sorted(actual) == list(range(30, 40))
    assert all(positions <= set(range(40, 160)) for positions in actual.values())
    assert sum(map(len, actual.values())) >= 0.95 * 10 * 120


def brute_force_near_duplicates(texts) -> set[tuple[int, int]]:
    """Return (doc_id, position) for every word in a near-duplicate 50-word passage.

    A passage is a near-duplicate if a passage in an earlier document contains its first and
    last shingles and their Jaccard similarity is at least 0.8.
    """
    seen_passages, duplicate_positions = set(), set()
    for doc_id, words in enumerate(texts):
        shingles = [" ".join(words[n : n + 5]) for n in range(len(words) - 4)]
        doc_passages = [frozenset(shingles[n : n + 46]) for n in range(len(words) - 49)]
        for start, passage in enumerate(doc_passages):
            endpoints = {shingles[start], shingles[start + 45]}
            if any(
                endpoints <= seen and len(passage & seen) >= 0.8 * len(passage | seen)
                for seen in seen_passages
            ):
                duplicate_positions.update(
                    (doc_id, n) for n in range(start, start + 50)
                )
        seen_passages.update(doc_passages)
    return duplicate_positions


def compute_signatures(words: list[str]) -> set[int]:
    batch = pa.record_batch({"doc_id": [0], "text": [" ".join(words).encode()]})
    bands = passages._windows(
        PassageSearch(), arrow_schema(passages.WINDOWS_SCHEMA), [batch]
    )
    return {signature for band in bands for signature in band["signature"].to_pylist()}


@pytest.mark.parametrize("block_windows", [1000, 4])
def test_finds_near_duplicates_among_quotations_and_templates(
    spark, monkeypatch, block_windows
):
    monkeypatch.setattr(passages, "BLOCK_WINDOWS", block_windows)

    def fill_template(passage, slots, value):
        return [
            f"{value}-{n}" if n in slots else word for n, word in enumerate(passage)
        ]

    # The passages and their substituted words are synthetic.
    texts = []
    for seed in range(20):
        passage = make_words(("passage", seed), 60)
        if seed % 2:
            distractors = [passage[start : start + 40] for start in range(0, 21, 2)]
        else:
            distractors = [
                fill_template(passage, (10 + n, 30, 40 + n), n) for n in range(10)
            ]
        for variant in [*distractors, passage, fill_template(passage, [30], "changed")]:
            delimiter = [f"edge{len(texts)}"]
            texts.append(
                make_words(len(texts), 15)
                + delimiter
                + variant
                + delimiter
                + make_words(-len(texts), 15)
            )
    positions_by_doc = get_repeated_word_positions(
        find_repeated_passages(make_documents(spark, map(" ".join, texts)))
    )
    actual = {
        (doc_id, n) for doc_id, positions in positions_by_doc.items() for n in positions
    }
    expected = brute_force_near_duplicates(texts)
    assert len(actual & expected) >= 0.95 * len(expected) >= 0.95 * 20 * 60
    assert actual <= expected
    for missed_id in {doc_id for doc_id, _ in expected} - set(positions_by_doc):
        assert not compute_signatures(texts[missed_id]) & compute_signatures(
            texts[missed_id - 1]
        )


def test_window_index_matches_pairwise_comparison():
    rng = np.random.default_rng(0)
    perturbed = np.where(
        rng.random((120, 30)) < 0.2, rng.integers(30, 40, (120, 30)), np.arange(30)
    )
    sources = list(perturbed.astype(np.uint32))
    n_matches = 0
    index = WindowIndex(sources)
    for i, tokens in enumerate(sources):
        indexed_window, pairwise_window = (
            UnresolvedWindow(tokens, [(-3, i % 20)], 16, 0.8) for _ in range(2)
        )
        n_matches += len(list(index.repeats(indexed_window, i)))
        for source in sources[:i]:
            pairwise_window.settle(source)
        assert indexed_window.is_open.tolist() == pairwise_window.is_open.tolist()
    assert n_matches > 50


def test_long_source_is_sliced_for_comparison_with_short_quotations(spark, monkeypatch):
    original_compare = passages._compare
    quotation = make_words("line", 70)

    def compare_with_size_check(search, first, region, source):
        assert len(source or b"") < 4 * 1000
        return original_compare(search, first, region, source)

    monkeypatch.setattr(passages, "_compare", compare_with_size_check)
    texts = [quotation[:48] + make_words("long", 20_000) + quotation]
    texts += [make_words(n, 20) + quotation[:50] for n in range(5)]
    actual = get_repeated_word_positions(
        find_repeated_passages(make_documents(spark, map(" ".join, texts)))
    )
    assert actual == {doc_id: set(range(20, 70)) for doc_id in range(1, 6)}


def test_removes_later_occurrences_and_preserves_edge_case_rows(spark):
    passage = make_prose("shared", 60)
    long_text = make_prose("long", 200_000)
    text_with_quote = "É🙂 before\n" + re.sub(r"\s", "  ", passage).upper() + "\tafter"
    rows = [
        (30, text_with_quote),
        (30, text_with_quote),
        (-4, passage),
        (None, passage),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rows += [
        (40, f"{long_text} {passage}"),
        (41, make_prose("twice", 60) + " " + make_prose("twice", 60)),
    ]
    extra_cols = {"word_spans": lit("mine"), "n_removed_words": lit("old")}
    docs_df = create_local_df(spark, rows, DOCUMENT_SCHEMA).withColumns(extra_cols)
    actual = collect_rows(remove_repeated_passages(docs_df))
    expected = dict(rows) | {30: "É🙂 before\n\tafter", 40: f"{long_text} "}
    assert len(actual) == len(rows)
    for row in actual:
        assert (row["text"], row["word_spans"]) == (expected[row["doc_id"]], "mine")
        assert row["n_removed_words"] == (60 if row["doc_id"] in (30, 40) else 0)
        if row["doc_id"] == 30:
            assert row["removed_spans"] == [
                {"start": 10, "end": len(text_with_quote) - 6}
            ]


def test_no_documents(spark):
    assert collect_rows(remove_repeated_passages(make_documents(spark, []))) == []


def test_bands_are_shuffled_sequentially_and_cleaned_up_before_final_search(
    spark, monkeypatch
):
    original_first_holders = passages._first_holders
    original_promising = passages._promising
    row_counts = []
    paths = []

    def record_row_count(df, key, *args):
        if key == "signature":
            row_counts.append(df.count())
        return original_first_holders(df, key, *args)

    def record_input_files(
        regions_df, tokens_df, *args, original_verify=passages._verify
    ):
        paths.extend(tokens_df.inputFiles())
        return original_verify(regions_df, tokens_df, *args)

    def assert_files_deleted(*args):
        assert paths and not any(files.exists(spark, path) for path in paths)
        return original_promising(*args)

    monkeypatch.setattr(passages, "_first_holders", record_row_count)
    monkeypatch.setattr(passages, "_verify", record_input_files)
    monkeypatch.setattr(passages, "_promising", assert_files_deleted)
    docs_df = make_documents(spark, [" ".join(make_words("twice", 2000))] * 2)
    assert get_repeated_word_positions(find_repeated_passages(docs_df)) == {
        1: set(range(2000))
    }
    assert max(row_counts) < 0.4 * sum(row_counts)
