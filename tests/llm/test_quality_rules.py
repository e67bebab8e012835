import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from newsdesk.cluster import create_local_df
from newsdesk.llm.quality_rules import apply_quality_rules
from newsdesk.llm.robust_covariance import fit_groups
from newsdesk.llm.shuffles import intermediate_tables
from newsdesk.llm.text_statistics import with_text_statistics
from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, make_documents, make_prose

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def brute_force_counts(text: str) -> dict:
    def tokenize(text):
        return re.findall(r"[^\x20\x09-\x0D]+", text)

    words = tokenize(text)
    lines = [line for line in text.split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_text_statistics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b",
        "c",
        "x\n\n \nx\nx \n \nx",
        "a b c | a b c",
    ]
    texts.append(make_prose(1, 200_000))
    for row in collect_rows(with_text_statistics(make_documents(spark, texts))):
        expected = brute_force_counts(row["text"] or "")
        assert {name: row[name] for name in expected} == expected


def test_covariance_estimate_is_robust_to_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    clean = rng.multivariate_normal([3, -1], covariance, 4000)
    contaminated = np.vstack([clean, rng.normal([6, -4], 0.1, (900, 2))])
    rows = [(0, row) for row in clean] + [(1, row) for row in contaminated]
    vectors_df = create_local_df(spark, rows, "group long, vector array<double>")
    with intermediate_tables(vectors_df) as materialize:
        estimates = by_id(
            fit_groups(materialize(vectors_df), [0.01, 0.01], materialize), "group"
        )
    scatter_matrices = {}
    for group, estimate in estimates.items():
        whitening = np.reshape(estimate["whitening"], (2, 2))
        scatter_matrices[group] = np.linalg.inv(whitening.T @ whitening)
        assert estimate["center"] == pytest.approx([3, -1], abs=0.1)
    assert scatter_matrices[0] == pytest.approx(covariance, abs=0.12)
    assert scatter_matrices[1] / scatter_matrices[1][0, 0] == pytest.approx(
        covariance, abs=0.1
    )


def test_detects_outliers_per_language_and_source(spark):
    def make_table_text(seed):
        return make_prose(seed, 120).replace(" ", " | ")

    cases = [(make_prose(n, 60 + 9 * n), "aa", "news", True) for n in range(40)]
    cases += [(make_table_text(n), "aa", None, True) for n in range(12)]
    cases += [(make_table_text(n), "aa", "news", False) for n in range(5)]
    cases += [
        (make_prose(1, 99).upper(), "aa", "news", False),
        (make_prose(2, 9000), "aa", "news", True),
    ]
    cases += [(make_prose(3, 80), None, "alone", True)]
    cases += [(text, "aa", "x", False) for text in EDGE_CASE_TEXTS]
    rows = [(doc_id, *case[:3]) for doc_id, case in enumerate(cases)]
    docs_df = create_local_df(spark, [*rows, rows[0]], DOCUMENT_SCHEMA).withColumn(
        "group", lit("extra")
    )
    actual = collect_rows(apply_quality_rules(docs_df))
    assert len(actual) == len(cases) + 1
    for row in actual:
        assert row["kept"] is cases[row["doc_id"]][3]
        assert (row["distance"] is None) is row["base_failed"]


def test_no_documents(spark):
    assert (
        collect_rows(apply_quality_rules(create_local_df(spark, [], DOCUMENT_SCHEMA)))
        == []
    )
