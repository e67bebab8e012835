"""Vocabulary lookups for the tokens in an Arrow batch."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenLookup(NamedTuple):
    """A vocabulary small enough to fit in each task's memory."""

    tokens: pa.Array
    ids: np.ndarray
    pad_id: int
    unknown_id: int

    def encode(self, token_lists: pa.ListArray, length: int) -> np.ndarray:
        """Encode token lists as an id matrix, with rows truncated or right-padded to ``length``."""
        sizes = list_sizes(token_lists)
        if sizes.max(initial=0) > length:
            return self.encode(pc.list_slice(token_lists, 0, length), length)
        indices = find_tokens(token_lists, self.tokens)
        matrix = np.full((len(sizes), length), self.pad_id, self.ids.dtype)
        matrix[np.arange(length) < sizes[:, None]] = np.append(
            self.ids, self.unknown_id
        )[indices]
        return matrix


def find_tokens(token_lists: pa.ListArray, vocabulary: pa.Array) -> np.ndarray:
    """Flatten the lists and return each token's index in ``vocabulary``, or -1 if not found."""
    return pc.index_in(token_lists.flatten(), vocabulary).fill_null(-1).to_numpy()


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_matrix(lists: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a NumPy matrix with one row per list."""
    if np.any(list_sizes(lists) != width):
        raise ValueError(f"Wrong shape: every list must hold {width} values.")
    return (
        pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), width)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
