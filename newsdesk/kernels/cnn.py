"""Text CNN: embedding, 1D convolution, ReLU, max-over-time pooling and a linear output layer.

Batches are padded token id matrices sorted by descending sequence length. Two optimizations save
work without changing the result: each distinct token is multiplied by the filters only once, and
only the first all-padding window of each row is evaluated.
"""

import numpy as np

from newsdesk.kernels.layers import (
    Shapes,
    Tensors,
    backpropagate_output,
    distinct_tokens,
    output_layer,
    count_rows_per_step,
)

FILTER_WIDTH = 5

# Token-filter products are reused across the rows of a chunk. Rows are pooled in blocks whose
# windows fit in the CPU cache.
CHUNK_ROWS = 5_000
BLOCK_BYTES = 2**17


def shapes(n_tokens: int, embed_dim: int, hidden: int, n_classes: int) -> Shapes:
    return {
        "embedding": (n_tokens, embed_dim),
        "conv.weight": (hidden, embed_dim, FILTER_WIDTH),
        "conv.bias": (hidden,),
        "fc.weight": (n_classes, hidden),
        "fc.bias": (n_classes,),
    }


def logits(weights: Tensors, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    tokens, slots = distinct_tokens(ids)
    return output_layer(weights, _max_pool(weights, tokens, slots, lengths))


def backpropagate(
    weights: Tensors,
    ids: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    gradient: Tensors,
) -> float:
    tokens, slots = distinct_tokens(ids)
    hidden = len(weights["conv.bias"])
    max_indices = np.zeros((len(ids), hidden), np.int32)
    features = _max_pool(weights, tokens, slots, lengths, max_indices)
    loss, feature_grad = backpropagate_output(weights, features, labels, gradient)
    feature_grad *= features > 0
    gradient["conv.bias"] += feature_grad.sum(axis=0)

    embeddings = weights["embedding"][tokens].astype(feature_grad.dtype, copy=False)
    embedding_grad = np.zeros_like(embeddings)
    flat_starts = max_indices + np.arange(0, slots.size, slots.shape[1])[:, None]
    for offset, filters in enumerate(
        _filters_by_offset(weights).astype(feature_grad.dtype, copy=False)
    ):
        argmax_slots = slots.take(flat_starts + offset)
        token_grad = np.zeros((len(tokens), hidden), feature_grad.dtype)
        np.add.at(
            token_grad.ravel(),
            (argmax_slots * hidden + np.arange(hidden)).ravel(),
            feature_grad.ravel(),
        )
        gradient["conv.weight"][:, :, offset] += token_grad.T @ embeddings
        embedding_grad += token_grad @ filters.T
    gradient["embedding"][tokens] += embedding_grad
    return loss


def compute_window_contributions(
    weights: Tensors,
    ids: np.ndarray,
    lengths: np.ndarray,
    target_classes: np.ndarray,
    contrast_classes: np.ndarray,
) -> np.ndarray:
    """Compute each window's contribution to the target-minus-contrast logit margin, per row.

    Each filter's contribution is attributed to the window selected by max pooling.
    """
    max_indices = np.zeros((len(ids), len(weights["conv.bias"])), np.int32)
    features = _max_pool(weights, *distinct_tokens(ids), lengths, max_indices)
    filter_contributions = (
        weights["fc.weight"][target_classes] - weights["fc.weight"][contrast_classes]
    ) * features
    contributions = np.zeros((len(ids), ids.shape[1] - FILTER_WIDTH + 1))
    np.add.at(
        contributions, (np.arange(len(ids))[:, None], max_indices), filter_contributions
    )
    return contributions


def _filters_by_offset(weights: Tensors) -> np.ndarray:
    """Return the convolution weights as one (input, filter) matrix per kernel offset."""
    return np.ascontiguousarray(weights["conv.weight"].T)


def _max_pool(
    weights: Tensors,
    tokens: np.ndarray,
    slots: np.ndarray,
    lengths: np.ndarray,
    max_indices: np.ndarray | None = None,
) -> np.ndarray:
    """Return each filter's maximum activation per row.

    If given, ``max_indices`` is filled with the index of the first window to reach each maximum.
    """
    responses = weights["embedding"][tokens] @ _filters_by_offset(weights)
    pooled = np.full((len(slots), responses.shape[2]), -np.inf, responses.dtype)
    block_size = max(BLOCK_BYTES // pooled[0].nbytes, 1)
    for start in range(0, len(slots), block_size):
        block = slice(start, start + block_size)
        block_max_indices = None if max_indices is None else max_indices[block]
        _max_pool_block(
            responses, slots[block], lengths[block], pooled[block], block_max_indices
        )
    pooled += weights["conv.bias"]
    return np.maximum(pooled, 0, out=pooled)


def _max_pool_block(
    responses: np.ndarray,
    slots: np.ndarray,
    lengths: np.ndarray,
    pooled: np.ndarray,
    max_indices: np.ndarray | None,
) -> None:
    """Update ``pooled`` in place with the maximum sum of ``responses`` over each row's windows."""
    n_windows = min(slots.shape[1] - FILTER_WIDTH, lengths[0]) + 1
    slots_by_time = np.ascontiguousarray(slots[:, : n_windows + FILTER_WIDTH - 1].T)
    sum_buffer = np.empty_like(pooled)
    term_buffer = np.empty_like(pooled)
    argmax = np.zeros(pooled.shape, np.min_scalar_type(n_windows))
    for start, n in enumerate(count_rows_per_step(lengths + 1, n_windows).tolist()):
        # All indices are in bounds; a non-default mode lets take() skip buffering its output.
        window_sum = responses[0].take(
            slots_by_time[start, :n], 0, sum_buffer[:n], "clip"
        )
        for offset in range(1, FILTER_WIDTH):
            window_sum += responses[offset].take(
                slots_by_time[start + offset, :n], 0, term_buffer[:n], "clip"
            )
        if max_indices is not None:
            np.maximum(
                argmax[:n],
                (window_sum > pooled[:n]) * argmax.dtype.type(start),
                out=argmax[:n],
            )
        np.maximum(pooled[:n], window_sum, out=pooled[:n])
    if max_indices is not None:
        max_indices[:] = argmax
