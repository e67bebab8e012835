"""Train and apply a supervised byte-level CNN classifier for document quality."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from newsdesk.cluster import staged
from newsdesk.kernels import adam
from newsdesk.llm import byte_cnn
from newsdesk.llm.columns import add_columns, utf8

MAX_SAMPLE_ROWS = 8192
MAX_SAMPLE_BYTES = 48 * 2**20

TEXTS_PER_STEP, CHUNKS_PER_TEXT = 48, 4
LEARNING_RATE = 0.01


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
    steps: int = 800,
    seed: int = 1337,
) -> np.ndarray:
    """Train the network on the binary ``label`` column of ``labels`` and return its weights.

    Labelled documents are sampled without truncation, ordered by a seeded hash of ``doc_id``, up to
    ``max_rows`` and ``max_bytes``. Each Adam step uses random chunks from a minibatch of documents.

    Labels other than 0 or 1 and labels with no matching document are ignored. Null text is treated
    as empty, and rows are not deduplicated. With no training data, the model scores every text 0.5.
    """
    texts, targets = _collect_training_sample(
        docs, labels, label, max_rows, max_bytes, seed
    )
    rng = np.random.default_rng(seed)
    optimizer_state = adam.start(byte_cnn.initial_weights(rng))
    if not texts:
        return optimizer_state[0]

    chunks = byte_cnn.Chunks(texts)
    gradient = np.zeros_like(optimizer_state[0])
    for step in range(1, steps + 1):
        text_indices = rng.integers(len(texts), size=(TEXTS_PER_STEP, 1))
        chunk_offsets = rng.integers(
            chunks.counts[text_indices], size=(TEXTS_PER_STEP, CHUNKS_PER_TEXT)
        )
        batch = chunks.take(chunks.firsts[text_indices] + chunk_offsets)
        params = byte_cnn.tensors(optimizer_state[0])
        byte_cnn.backpropagate(
            params, batch, targets[text_indices[:, 0]], byte_cnn.tensors(gradient)
        )
        adam.update(
            optimizer_state,
            gradient,
            TEXTS_PER_STEP,
            step,
            LEARNING_RATE * (1 - (step - 1) / steps),
        )
    return optimizer_state[0]


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the probability of label 1 for the full ``text``, and ``predicted``.

    ``predicted`` is 1 when the score is at least 0.5. Null and empty texts are scored as a single
    chunk of padding. Duplicate rows are scored independently. Does not shuffle.
    """

    def score_batch(texts) -> tuple:
        return (
            byte_cnn.predict_proba(byte_cnn.tensors(weights), texts.to_pylist()).round(
                6
            ),
        )

    scored = add_columns(docs, [utf8("text")], "score double", lambda: score_batch)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _collect_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> tuple[list[bytes], np.ndarray]:
    sample_key = xxhash64(lit(seed), "doc_id").alias("draw")
    sampled_labels = (
        labels.filter(col(label).isin(0, 1))
        .select("doc_id", col(label).cast("int").alias("target"), sample_key)
        .orderBy("draw", "target")
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", utf8("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    with staged(labelled_docs.withColumn("size", length("text"))) as sample:
        sizes = (
            sample.select("draw", "size").orderBy("draw").limit(max_rows + 1).toArrow()
        )
        n_within_limits = min(
            int((np.cumsum(sizes["size"].to_numpy()) <= max_bytes).sum()), max_rows
        )
        if n_within_limits < len(sizes):
            sample = sample.filter(col("draw") < sizes["draw"][n_within_limits].as_py())
        sample_table = sample.toArrow()
    sample_table = sample_table.sort_by(
        [(name, "ascending") for name in ("draw", "target", "text")]
    )
    return sample_table["text"].to_pylist(), sample_table["target"].to_numpy()
