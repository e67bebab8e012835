import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from newsdesk.cluster import create_local_df
from newsdesk.llm import components, simhash
from newsdesk.llm.shuffles import intermediate_tables
from newsdesk.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.comparing import collect_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    make_prose,
    make_words,
)
from tests.running import session_settings


def brute_force_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_components(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    while (
        labels != (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def make_near_duplicates(n: int) -> list[str]:
    """Generate ``n`` near-duplicates of three base texts, each with one or two words replaced."""
    rng, texts = random.Random(0), []
    for i in range(n):
        words = make_words(i % 3, 400)
        for _ in range(rng.randint(1, 2)):
            words[rng.randrange(400)] = str(i)
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("max_distance, shard_rows", [(2, 4096), (2, 3), (4, 20)])
def test_components_match_pairwise_comparison(
    spark, monkeypatch, max_distance, shard_rows
):
    monkeypatch.setattr(simhash, "PAIRS_PER_BLOCK", 500)
    texts = [
        *make_near_duplicates(300),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_prose(9, 20_000),
    ]
    fingerprints = np.array(
        [brute_force_fingerprint(text) for text in texts], np.uint64
    )
    expected = brute_force_components(
        np.bitwise_count(fingerprints ^ fingerprints[:, None]) <= max_distance
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = by_id(
            find_near_duplicates(
                make_documents(spark, texts), 3, max_distance, shard_rows
            )
        )
    assert [
        actual[i]["fingerprint"] % 2**64 for i in range(len(texts))
    ] == fingerprints.tolist()
    assert [actual[i]["component_id"] for i in range(len(texts))] == expected
    assert 10 < len(set(expected)) < len(set(fingerprints.tolist())) - 50


def test_finds_connected_components_spanning_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_CONTRACTION", 8)
    chain = random.Random(0).sample(range(-5, 35), 40)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 130)), (7, 7)]
    edges_df = create_local_df(spark, edges, components.EDGE_SCHEMA)
    with (
        session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}),
        intermediate_tables(edges_df) as materialize,
    ):
        actual = collect_rows(components.connected_components(edges_df, materialize))
    expected = [(n, -5) for n in range(-4, 35)] + [
        (n, 100) for n in [*range(101, 130), 999]
    ]
    assert sorted((row["node"], row["root"]) for row in actual) == expected


def test_keeps_one_document_per_component(spark):
    text = make_prose(1, 200)
    other_text = make_prose(2, 200)
    rows = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (8, other_text),
        (None, "no id"),
        (9, None),
    ]
    extra_cols = {"fingerprint": lit("mine"), "first": lit(1), "a.b": lit(2)}
    docs_df = (
        create_local_df(spark, rows, DOCUMENT_SCHEMA)
        .select("text", "doc_id")
        .withColumns(extra_cols)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(str(row["doc_id"]) for row in collect_rows(deduplicated_df)) == [
        "3",
        "8",
        "9",
        "None",
    ]


def test_no_documents(spark):
    assert collect_rows(find_near_duplicates(make_documents(spark, []))) == []
