"""Layers and utilities shared by the convolutional and recurrent networks."""

import math

import numpy as np

Shapes = dict[str, tuple[int, ...]]
Tensors = dict[str, np.ndarray]


def count_parameters(shapes: Shapes) -> int:
    return sum(math.prod(shape) for shape in shapes.values())


def as_tensors(flat_params: np.ndarray, shapes: Shapes) -> Tensors:
    """View a flat parameter vector as named tensors that share its memory."""
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes.values()])
    parts = np.split(flat_params, end_offsets[:-1])
    return {
        name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), parts)
    }


def distinct_tokens(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique token ids and the inverse indices (slots) that reconstruct ``ids``."""
    is_present = np.bincount(ids.ravel()) > 0
    return np.flatnonzero(is_present), (np.cumsum(is_present) - 1)[ids]


def count_rows_per_step(lengths: np.ndarray, n_steps: int) -> np.ndarray:
    """Count the rows still active (length > step) at each time step.

    ``lengths`` must be sorted in descending order, so that the active rows form a prefix.
    """
    return np.searchsorted(-lengths, -np.arange(n_steps))


def output_layer(weights: Tensors, features: np.ndarray) -> np.ndarray:
    return features.astype(np.float64) @ weights["fc.weight"].T + weights["fc.bias"]


def softmax_loss(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed cross-entropy of a batch and its gradient with respect to the logits."""
    label_indices = np.arange(len(labels)), labels
    shifted = logits - logits.max(axis=1, keepdims=True)
    log_probs = shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
    logit_grad = np.exp(log_probs)
    logit_grad[label_indices] -= 1
    return float(-log_probs[label_indices].sum()), logit_grad


def backpropagate_output(
    weights: Tensors, features: np.ndarray, labels: np.ndarray, gradient: Tensors
) -> tuple[float, np.ndarray]:
    """Accumulate the output layer's gradient; return the loss and the feature gradient."""
    loss, logit_grad = softmax_loss(output_layer(weights, features), labels)
    gradient["fc.weight"] += logit_grad.T @ features
    gradient["fc.bias"] += logit_grad.sum(axis=0)
    return loss, (logit_grad @ weights["fc.weight"]).astype(gradient["fc.weight"].dtype)
