"""Scratch memory reused across the batches of a task."""

import numpy as np


class Workspace:
    """A buffer reused across batches, so the OS maps and zeroes its pages only once."""

    def __init__(self):
        self._memory = np.empty(0)

    def room(self, size: int, dtype: np.dtype) -> np.ndarray:
        """Return an uninitialized flat array that is valid until the next call."""
        if self._memory.size < size or self._memory.dtype != dtype:
            self._memory = np.empty(size, dtype)
        return self._memory[:size]
