"""Network architecture, with forward and backward passes over unsorted batches of any size."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from newsdesk.defaults import MAX_LENGTH, MAX_TOKENS, N_CLASSES, PAD_ID
from newsdesk.kernels import cnn, lstm
from newsdesk.kernels.layers import Shapes, as_tensors, count_parameters
from newsdesk.kernels.workspace import Workspace

KERNELS = {"cnn": cnn, "lstm": lstm}

# Every task holds all weights, plus two optimizer moments and a gradient during training.
MAX_PARAMETERS = 50_000_000

# Logits closer than this could be reordered by single-precision error, which is about 1e-6.
NEAR_TIE_THRESHOLD = 5e-5


@dataclass(frozen=True)
class Network:
    """An architecture without weights. Weights are one flat vector, in the order of ``shapes``.

    ``hidden`` is the number of CNN filters or LSTM units. A ``masked`` LSTM uses the hidden state
    at the last non-padding token instead of the state after the padding.
    """

    kind: str
    n_tokens: int = MAX_TOKENS
    embed_dim: int = 128
    hidden: int = 128
    n_classes: int = N_CLASSES
    max_length: int = MAX_LENGTH
    masked: bool = False
    pad_id: int = PAD_ID

    def __post_init__(self):
        if self.kind not in KERNELS:
            raise ValueError(
                f"Unknown model {self.kind!r}; choose one of {sorted(KERNELS)}."
            )
        if self.kind == "cnn" and self.masked:
            raise ValueError("Only the LSTM can mask padding.")
        if self.kind == "cnn" and self.max_length < cnn.FILTER_WIDTH:
            raise ValueError(
                f"The CNN needs sequences of at least {cnn.FILTER_WIDTH} ids."
            )
        if self.n_parameters > MAX_PARAMETERS:
            raise ValueError(
                f"{self.n_parameters:,} parameters are too many to send to each task."
            )

    @property
    def shapes(self) -> Shapes:
        return KERNELS[self.kind].shapes(
            self.n_tokens, self.embed_dim, self.hidden, self.n_classes
        )

    @property
    def n_parameters(self) -> int:
        return count_parameters(self.shapes)

    def initial_weights(self, seed: int) -> np.ndarray:
        """Initialize embeddings from N(0, 1) and other tensors uniformly within 1 / sqrt(fan-in)."""
        rng = np.random.default_rng(seed)
        weights = np.empty(self.n_parameters, np.float32)
        for name, tensor in as_tensors(weights, self.shapes).items():
            fan_in = (
                self.embed_dim * cnn.FILTER_WIDTH
                if name.startswith("conv.")
                else self.hidden
            )
            if name == "embedding":
                tensor[:] = rng.standard_normal(tensor.shape)
            else:
                tensor[:] = rng.uniform(-1, 1, tensor.shape) / np.sqrt(fan_in)
        return weights

    def logits(self, weights: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return class logits, recomputing near ties in float64 so rounding does not decide them."""
        kernel = KERNELS[self.kind]
        tensors = as_tensors(weights, self.shapes)
        scores = np.empty((len(ids), self.n_classes))
        for rows, lengths in self._chunks(ids):
            scores[rows] = kernel.logits(tensors, ids[rows], lengths, **self._options)
        near_ties = (
            scores > scores.max(axis=1, keepdims=True) - NEAR_TIE_THRESHOLD
        ).sum(axis=1) > 1
        if near_ties.any() and weights.dtype != np.float64:
            scores[near_ties] = self.logits(weights.astype(np.float64), ids[near_ties])
        return scores

    def backpropagate(
        self,
        weights: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        gradient: np.ndarray,
        workspace: Workspace | None = None,
    ) -> float:
        """Add the gradient of the rows' summed loss to ``gradient`` and return that loss.

        The LSTM caches its activations in ``workspace``; reuse it across calls to avoid reallocation.
        """
        kernel = KERNELS[self.kind]
        options = self._options | (
            {"workspace": workspace} if self.kind == "lstm" else {}
        )
        tensors = as_tensors(weights, self.shapes)
        grads = as_tensors(gradient, self.shapes)
        return sum(
            kernel.backpropagate(
                tensors, ids[rows], lengths, labels[rows], grads, **options
            )
            for rows, lengths in self._chunks(ids)
        )

    def explain(
        self,
        weights: np.ndarray,
        ids: np.ndarray,
        target: np.ndarray,
        contrast: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attribute a CNN's logit margin of class ``target`` over ``contrast`` to input windows.

        Return each row's margin, its top contributing window and that window's contribution.
        """
        tensors = as_tensors(weights.astype(np.float64), self.shapes)
        contributions = np.empty((len(ids), self.max_length - cnn.FILTER_WIDTH + 1))
        for rows, lengths in self._chunks(ids):
            contributions[rows] = cnn.compute_window_contributions(
                tensors, ids[rows], lengths, target[rows], contrast[rows]
            )
        margin = (
            contributions.sum(axis=1)
            + tensors["fc.bias"][target]
            - tensors["fc.bias"][contrast]
        )
        return (
            margin,
            contributions.argmax(axis=1).astype(np.int32),
            contributions.max(axis=1),
        )

    @property
    def _options(self) -> dict:
        return {"masked": True} if self.masked else {}

    def _chunks(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and unpadded lengths, longest first, in chunks to bound memory use."""
        lengths = ((ids != self.pad_id) * np.arange(1, ids.shape[1] + 1)).max(
            axis=1, initial=0
        )
        order = np.argsort(-lengths, kind="stable")
        chunk_size = KERNELS[self.kind].CHUNK_ROWS
        for start in range(0, len(order), chunk_size):
            rows = order[start : start + chunk_size]
            yield rows, lengths[rows]
