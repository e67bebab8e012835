import numpy as np
import pytest
from pyspark.sql.functions import lit

from newsdesk.cluster import create_local_df
from newsdesk.llm import byte_cnn
from newsdesk.llm.quality_classifier import fit_quality_model, score_quality
from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, make_documents, make_prose

LABEL_SCHEMA = "doc_id long, quality int"


def example(number: int) -> str:
    """Return clean prose for even numbers and intentionally corrupted text for odd numbers."""
    text = make_prose(number, 40 + number % 50)
    return [text, text.replace(" ", "### "), text, text.upper()][number % 4]


@pytest.fixture(scope="module")
def weights(spark):
    labels = [(n, 1 - n % 2) for n in range(80)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 0),
    ]
    docs_df = make_documents(spark, map(example, range(80)))
    return fit_quality_model(
        docs_df, create_local_df(spark, labels, LABEL_SCHEMA), steps=150
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(scale=0.3, size=sum(byte_cnn.SIZES))
    chunks = rng.integers(256, size=(3, 2, byte_cnn.CHUNK_BYTES), dtype=np.uint8)

    def loss_and_gradient(weights):
        gradient = np.zeros_like(weights)
        params = byte_cnn.tensors(weights)
        grads = byte_cnn.tensors(gradient)
        return (
            byte_cnn.backpropagate(params, chunks, np.array([1, 0, 1]), grads),
            gradient,
        )

    for name, shape in byte_cnn.SHAPES.items():
        step = np.zeros_like(weights)
        byte_cnn.tensors(step)[name][:] = 1e-7 * rng.normal(size=shape)
        loss_delta = (
            loss_and_gradient(weights + step)[0] - loss_and_gradient(weights - step)[0]
        )
        assert loss_delta / 2 == pytest.approx(
            loss_and_gradient(weights)[1] @ step, rel=1e-4
        )


@pytest.mark.parametrize("length", [4, 127, 128, 129, 253, 254, 1000])
def test_chunks_cover_every_convolution_window(length):
    text = np.random.default_rng(length).bytes(length)
    chunks = byte_cnn.Chunks([b"", text, b"after"])
    text_chunks = chunks.take(slice(chunks.firsts[1], chunks.firsts[2]))
    for start in range(length - byte_cnn.FILTER_BYTES + 1):
        assert any(
            text[start : start + byte_cnn.FILTER_BYTES] in bytes(chunk)
            for chunk in text_chunks
        )


def test_classifies_unseen_texts(spark, weights):
    scored = by_id(
        score_quality(make_documents(spark, map(example, range(100, 160))), weights)
    )
    assert [scored[n]["predicted"] for n in range(60)] == [1, 0] * 30


def test_scores_long_texts_without_truncation(spark, weights):
    texts = [
        make_prose(1, 20_000),
        make_prose(1, 20_000) + make_prose(2, 200_000).replace(" ", "### "),
    ]
    scored = by_id(score_quality(make_documents(spark, texts), weights).drop("text"))
    assert [scored[0]["predicted"], scored[1]["predicted"]] == [1, 0]


def test_scores_edge_case_and_duplicate_texts(spark, weights):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS * 2).withColumn("score", lit("old"))
    scores = [
        row["score"]
        for _, row in sorted(by_id(score_quality(docs_df, weights)).items())
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[0] == scores[1]
        and scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    )


def test_bounded_training_sample_is_independent_of_row_order(spark):
    docs_df = make_documents(spark, map(example, range(40)))
    labels_df = create_local_df(
        spark, [(n, 1 - n % 2) for n in range(40)], LABEL_SCHEMA
    )
    fit_kwargs = {"max_rows": 20, "max_bytes": 4000, "steps": 3}
    repartitioned_weights = fit_quality_model(
        docs_df.repartition(3), labels_df.repartition(2), **fit_kwargs
    )
    assert (
        fit_quality_model(docs_df, labels_df, **fit_kwargs) == repartitioned_weights
    ).all()


def test_empty_tables(spark):
    untrained_weights = fit_quality_model(
        make_documents(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert (
        collect_rows(score_quality(make_documents(spark, []), untrained_weights)) == []
    )
    assert (
        collect_rows(score_quality(make_documents(spark, ["text"]), untrained_weights))[
            0
        ]["score"]
        == 0.5
    )
