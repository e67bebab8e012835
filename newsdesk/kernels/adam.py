"""The Adam optimizer (Kingma and Ba, 2015), without weight decay."""

import numpy as np

LEARNING_RATE = 0.001
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999
EPSILON = 1e-8

# The update makes about a dozen passes over the data, so use blocks that fit in the CPU cache.
BLOCK_VALUES = 2**15


def start(weights: np.ndarray) -> np.ndarray:
    """Initialize the optimizer state as three rows: weights, first moment and second moment."""
    return np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])


def update(
    state: np.ndarray,
    gradient_sum: np.ndarray,
    n_rows: int,
    step: int,
    learning_rate: float,
) -> None:
    """Apply the 1-based Adam ``step`` in place and zero ``gradient_sum`` for the next batch."""
    sqrt_bias_correction = (1 - SQUARE_DECAY**step) ** 0.5
    step_size = learning_rate * sqrt_bias_correction / (1 - MEAN_DECAY**step)
    for offset in range(0, len(gradient_sum), BLOCK_VALUES):
        block = slice(offset, offset + BLOCK_VALUES)
        (weights, first_moment, second_moment), buffer = (
            state[:, block],
            gradient_sum[block],
        )
        buffer *= (1 - MEAN_DECAY) / n_rows
        first_moment *= MEAN_DECAY
        first_moment += buffer
        buffer *= buffer
        buffer *= (1 - SQUARE_DECAY) / (1 - MEAN_DECAY) ** 2
        second_moment *= SQUARE_DECAY
        second_moment += buffer

        np.sqrt(second_moment, out=buffer)
        buffer += EPSILON * sqrt_bias_correction
        np.divide(first_moment, buffer, out=buffer)
        buffer *= step_size
        weights -= buffer
        buffer.fill(0)
