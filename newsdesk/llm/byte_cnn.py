"""Batched forward and backward passes for a small byte-level CNN text classifier.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a convolution,
max pooling and a hidden layer to produce a logit. A text's probability comes from the mean of its
chunk logits, so the whole text contributes and the score is normalized for length.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from newsdesk.llm.spans import expand_ranges

CHUNK_BYTES, FILTER_BYTES = 128, 4
EMBEDDING_WIDTH, N_FILTERS, N_HIDDEN = 6, 32, 32
PADDING = 0xFF  # never occurs in UTF-8

# Chunks overlap so that every filter-width byte window is fully contained in a chunk.
STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
CHUNKS_PER_BATCH = 32

SHAPES = {
    "embedding": (256, EMBEDDING_WIDTH),
    "filters": (FILTER_BYTES * EMBEDDING_WIDTH, N_FILTERS),
    "hidden": (N_FILTERS, N_HIDDEN),
    "hidden_bias": (N_HIDDEN,),
    "output": (N_HIDDEN,),
    "output_bias": (1,),
}
SIZES = [int(np.prod(shape)) for shape in SHAPES.values()]

Tensors = dict[str, np.ndarray]


class Chunks:
    """Overlapping text chunks. Each text's last chunk is right-aligned; short texts are padded."""

    def __init__(self, texts: Sequence[bytes]):
        padded = [text.ljust(CHUNK_BYTES, bytes([PADDING])) for text in texts]
        lengths = np.array([len(text) for text in padded])
        self.counts = -(-(lengths - CHUNK_BYTES) // STRIDE) + 1
        self.firsts = np.cumsum(self.counts) - self.counts
        offsets = expand_ranges(np.zeros_like(lengths), self.counts) * STRIDE
        offsets = np.minimum(offsets, np.repeat(lengths - CHUNK_BYTES, self.counts))
        self._starts = np.repeat(np.cumsum(lengths) - lengths, self.counts) + offsets
        self._windows = sliding_window_view(
            np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES
        )

    def take(self, indices: np.ndarray | slice) -> np.ndarray:
        return self._windows[self._starts[indices]]


def tensors(weights: np.ndarray) -> Tensors:
    """Return named tensor views of the flat weight vector."""
    parts = np.split(weights, np.cumsum(SIZES)[:-1])
    return {
        name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), parts)
    }


def initial_weights(rng: np.random.Generator) -> np.ndarray:
    """Return initial weights that predict a probability of 0.5 for every text."""
    weights = np.zeros(sum(SIZES), np.float32)
    params = tensors(weights)
    params["embedding"][:] = rng.normal(size=SHAPES["embedding"])
    for name in ("filters", "hidden"):
        params[name][:] = rng.normal(scale=SHAPES[name][0] ** -0.5, size=SHAPES[name])
    return weights


def predict_proba(params: Tensors, texts: Sequence[bytes]) -> np.ndarray:
    chunks = Chunks(texts)
    starts = range(0, chunks.counts.sum(), CHUNKS_PER_BATCH)
    batches = (chunks.take(slice(start, start + CHUNKS_PER_BATCH)) for start in starts)
    pooled = np.concatenate(
        [_compute_filter_responses(params, batch).max(axis=0) for batch in batches]
    )
    logits = (
        _hidden(params, pooled.astype(float)) @ params["output"] + params["output_bias"]
    )
    return _sigmoid(np.add.reduceat(logits, chunks.firsts) / chunks.counts)


def backpropagate(
    params: Tensors, chunks: np.ndarray, labels: np.ndarray, gradient: Tensors
) -> float:
    """Add the gradient of the summed log loss to ``gradient`` and return that loss.

    ``chunks`` has shape (texts, chunks per text, bytes per chunk).
    """
    n_texts, n_chunks, _ = chunks.shape
    chunks = chunks.reshape(-1, CHUNK_BYTES)
    responses = _compute_filter_responses(params, chunks)
    max_indices = responses.argmax(axis=0)
    pooled = responses.max(axis=0)
    hidden = _hidden(params, pooled)
    logits = (
        (hidden @ params["output"] + params["output_bias"])
        .reshape(n_texts, -1)
        .mean(axis=1)
    )

    d_logit = np.repeat((_sigmoid(logits) - labels) / n_chunks, n_chunks).astype(
        hidden.dtype
    )
    d_hidden = np.outer(d_logit, params["output"]) * (hidden > 0)
    d_pooled = d_hidden @ params["hidden"].T
    gradient["output"] += d_logit @ hidden
    gradient["output_bias"] += d_logit.sum()
    gradient["hidden"] += pooled.T @ d_hidden
    gradient["hidden_bias"] += d_hidden.sum(axis=0)

    # Max pooling routes each filter's gradient only to the bytes in its argmax window.
    for offset in range(FILTER_BYTES):
        rows = slice(offset * EMBEDDING_WIDTH, (offset + 1) * EMBEDDING_WIDTH)
        bins = np.take_along_axis(
            chunks, max_indices + offset, axis=1
        ) + 256 * np.arange(N_FILTERS)
        d_bytes = np.bincount(bins.ravel(), d_pooled.ravel(), 256 * N_FILTERS).reshape(
            -1, 256
        )
        gradient["filters"][rows] += (d_bytes @ params["embedding"]).T
        gradient["embedding"] += (params["filters"][rows] @ d_bytes).T
    return float((np.logaddexp(0, logits) - labels * logits).sum())


def _compute_filter_responses(params: Tensors, chunks: np.ndarray) -> np.ndarray:
    """Return the convolution output with shape (positions, chunks, filters)."""
    windows = sliding_window_view(chunks.T, FILTER_BYTES, axis=0)
    embedded = (
        params["embedding"].take(windows, axis=0).reshape(-1, len(params["filters"]))
    )
    return (embedded @ params["filters"]).reshape(STRIDE, len(chunks), N_FILTERS)


def _hidden(params: Tensors, pooled: np.ndarray) -> np.ndarray:
    return np.maximum(pooled @ params["hidden"] + params["hidden_bias"], 0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
