"""Embedding, one forward LSTM layer and a linear output layer on the last hidden state.

Batches are padded id matrices sorted by descending length. By default the recurrence continues
through the padding; with ``masked`` it stops at each row's last non-padding token.

All rows receive the same input in the padding, so their states converge unless the network retains
earlier inputs. Rows that are equal within rounding error have identical remaining steps, so these
are computed for one representative row and reused for the converged rows after it. The backward
pass propagates one gradient per logit through the shared steps, and each converged row's gradient
is a weighted sum of those. Backpropagation is therefore not truncated for any row.
"""

from typing import NamedTuple

import numpy as np

from newsdesk.kernels.layers import (
    Shapes,
    Tensors,
    backpropagate_output,
    distinct_tokens,
    output_layer,
    count_rows_per_step,
    softmax_loss,
)
from newsdesk.kernels.workspace import Workspace

CHUNK_ROWS = 256
ENTER, FORGET, CANDIDATE, EMIT = range(4)

# Gradients vanish over long padding and would become subnormal numbers, which CPUs process about
# 100x more slowly. To avoid this they are rescaled by a power of two, which is exact.
STEPS_PER_RESCALING = 8

# Convergence tolerance in machine epsilons. Rounding error keeps states this far apart indefinitely.
ROUNDING_EPSILONS = 4
# Number of the shortest active rows to check for convergence before each step.
COMPARED_ROWS = 32


class _StepCache(NamedTuple):
    """Activations of one time step, cached for the backward pass.

    If any row processes padding, the state has an extra indicator column that is 1 in the padding.
    """

    gates: np.ndarray
    cell_before: np.ndarray
    state_before: np.ndarray
    squashed_cell: np.ndarray


class _ActivationBuffer:
    """Preallocated storage for all steps. Using a single array greatly reduces page faults."""

    def __init__(
        self, row_steps: int, hidden: int, dtype: np.dtype, workspace: Workspace
    ):
        self.steps: list[_StepCache] = []
        self._room = workspace.room(row_steps * (7 * hidden + 1), dtype)
        self._used = 0
        self._hidden, self._states = hidden, self._room[row_steps * 6 * hidden :]

    def add_step(self, n_rows: int, state_width: int) -> _StepCache:
        start, self._used = self._used, self._used + 6 * n_rows * self._hidden
        parts = self._room[start : self._used].reshape(6, n_rows, -1)
        state = self._states[: n_rows * state_width].reshape(n_rows, -1)
        self._states = self._states[state.size :]
        self.steps.append(_StepCache(parts[:4], parts[4], state, parts[5]))
        return self.steps[-1]

    def room_for_slopes(self, n_rows: int) -> np.ndarray:
        """Return the tail of the gate buffer for reuse as gradient storage.

        When filled back to front, it only overwrites steps that have already been consumed.
        """
        width = 4 * self._hidden
        return self._room[self._used - n_rows * width : self._used].reshape(
            n_rows, width
        )


def shapes(n_tokens: int, embed_dim: int, hidden: int, n_classes: int) -> Shapes:
    """Return the parameter shapes.

    Gate tensors hold four blocks of ``hidden`` rows: input, forget, candidate and output.
    """
    return {
        "embedding": (n_tokens, embed_dim),
        "weight_ih": (4 * hidden, embed_dim),
        "weight_hh": (4 * hidden, hidden),
        "bias_ih": (4 * hidden,),
        "bias_hh": (4 * hidden,),
        "fc.weight": (n_classes, hidden),
        "fc.bias": (n_classes,),
    }


def logits(
    weights: Tensors, ids: np.ndarray, lengths: np.ndarray, masked: bool = False
) -> np.ndarray:
    return output_layer(
        weights, _unroll(weights, *distinct_tokens(ids), lengths, masked)
    )


def backpropagate(
    weights: Tensors,
    ids: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    gradient: Tensors,
    masked: bool = False,
    workspace: Workspace | None = None,
) -> float:
    (tokens, slots), dtype = distinct_tokens(ids), gradient["weight_hh"].dtype
    hidden = weights["weight_hh"].shape[1]
    row_steps = sum(_count_active_rows(slots, lengths, masked))
    tape = _ActivationBuffer(row_steps, hidden, dtype, workspace or Workspace())
    state = _unroll(weights, tokens, slots, lengths, masked, tape)
    loss, d_state = backpropagate_output(weights, state, labels, gradient)
    d_cell = np.zeros_like(d_state)
    weight_hh = weights["weight_hh"].astype(dtype)
    # The padding indicator column lets the same matmul also sum the gradients over the padding.
    is_padded = row_steps > lengths.sum()
    product = np.empty((len(weight_hh), hidden + is_padded), dtype, order="F")
    d_padding = np.zeros(len(weight_hh))
    d_weight_hh = np.zeros(weight_hh.shape, order="F")
    scale = np.float64(1)
    d_weight_hh_scaled = np.zeros_like(d_weight_hh)
    d_gates_buffer = np.empty((len(ids), len(weight_hh)), dtype)
    valid_counts = count_rows_per_step(lengths, len(tape.steps))
    d_inputs = tape.room_for_slopes(valid_counts.sum())
    ends = np.cumsum(valid_counts)

    # Rows from ``n_computed`` onward have converged. ``jacobians`` holds the gradient of each logit
    # with respect to their shared hidden and cell states.
    n_computed = len(ids) if masked else len(tape.steps[-1].state_before)
    d_logits = softmax_loss(output_layer(weights, state), labels)[1]
    jacobians = np.zeros((2, *weights["fc.weight"].shape), dtype)
    gate_jacobian = np.empty((d_logits.shape[1], len(weight_hh)), dtype)
    if n_computed < len(ids):
        jacobians[0], d_state[n_computed:] = weights["fc.weight"], 0

    for t, step in reversed(list(enumerate(tape.steps))):
        n = len(step.state_before)
        n_valid = valid_counts[t]
        if n_computed < n:
            d_state[n_computed:n], d_cell[n_computed:n] = (
                d_logits[n_computed:n] @ jacobians
            )
            n_computed = n
            if n_computed == len(ids):
                jacobians.fill(0)
        d_gates = _gate_slopes(step, d_state[:n], d_cell[:n], d_gates_buffer[:n])
        np.matmul(d_gates, weight_hh, out=d_state[:n])
        if n_computed < len(ids):
            _gate_slopes(
                _StepCache(*(x[..., -1:, :] for x in step)), *jacobians, gate_jacobian
            )
            np.matmul(gate_jacobian, weight_hh, out=jacobians[0])
            d_gates[-1] += d_logits[n_computed:].sum(axis=0) @ gate_jacobian
        d_weight_hh_scaled += np.matmul(d_gates.T, step.state_before, out=product)[
            :, :hidden
        ]
        if n_valid < n:
            d_padding += scale * product[:, hidden]
        d_step_inputs = d_inputs[ends[t] - n_valid : ends[t]]
        np.multiply(d_gates[:n_valid], dtype.type(scale), out=d_step_inputs)
        if t % STEPS_PER_RESCALING == 0:
            d_weight_hh += np.multiply(
                scale, d_weight_hh_scaled, out=d_weight_hh_scaled
            )
            d_weight_hh_scaled.fill(0)
            scaled_grads = d_cell[:n_computed], d_state[:n_computed], jacobians
            _, exponent = np.frexp(max(np.abs(grad).max() for grad in scaled_grads))
            exponent = max(int(exponent), np.finfo(dtype).minexp)
            for grad in scaled_grads:
                grad *= 2.0**-exponent
            scale = np.ldexp(scale, exponent)

    valid_slots = slots.T[np.arange(ids.shape[1])[:, None] < lengths]
    d_tokens = _sum_by_slot(d_inputs, valid_slots, len(tokens))
    d_tokens[slots[-1, -1]] += d_padding
    gradient["weight_hh"] += d_weight_hh
    gradient["weight_ih"] += d_tokens.T @ weights["embedding"][tokens]
    gradient["embedding"][tokens] += d_tokens @ weights["weight_ih"]
    d_bias = d_tokens.sum(axis=0)
    gradient["bias_ih"] += d_bias
    gradient["bias_hh"] += d_bias
    return loss


def _count_active_rows(
    slots: np.ndarray, lengths: np.ndarray, masked: bool
) -> list[int]:
    """Return the number of active rows at each time step, including converged rows."""
    return (
        count_rows_per_step(lengths, lengths[0]).tolist()
        if masked
        else [len(slots)] * slots.shape[1]
    )


def _sum_by_slot(rows: np.ndarray, slots: np.ndarray, n_slots: int) -> np.ndarray:
    """Sum rows grouped by slot, vectorizing over slots that have the same row count."""
    totals = np.zeros((n_slots, rows.shape[1]))
    counts = np.bincount(slots)
    order = np.argsort(slots, kind="stable")
    starts = np.cumsum(counts) - counts
    for count in np.unique(counts[counts > 0]):
        matching_slots = np.flatnonzero(counts == count)
        indices = order[starts[matching_slots, None] + np.arange(count)]
        totals[matching_slots] = rows.take(indices, axis=0).sum(
            axis=1, dtype=totals.dtype
        )
    return totals


def _count_converged_rows(cell: np.ndarray, state: np.ndarray) -> int:
    """Count the trailing rows that are equal within rounding error, excluding the first of them."""
    # Fast path: before convergence, a single value is enough to distinguish the last two rows.
    previous, last = cell[-2:, 0]
    if (
        abs(previous - last)
        > ROUNDING_EPSILONS * max(abs(last), 1) * np.finfo(cell.dtype).eps
    ):
        return 0
    is_close = np.ones(len(cell), bool)
    for values in (cell, state):
        magnitude = np.abs(values[-1])
        # Near-zero values come from cancellation of larger ones and inherit their rounding error.
        error = (
            np.maximum(magnitude, min(magnitude.max(), 1)) * np.finfo(values.dtype).eps
        )
        is_close &= (np.abs(values - values[-1]) <= ROUNDING_EPSILONS * error).all(
            axis=1
        )
        if not is_close[-2]:
            return 0
    return int(np.logical_and.accumulate(is_close[-2::-1]).sum())


def _gate_slopes(
    step: _StepCache, state_slope: np.ndarray, cell_slope: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """Return the gate pre-activation gradients and backpropagate ``cell_slope`` one step in place."""
    input_gate, forget_gate, candidate, output_gate = step.gates
    d_gates = out.reshape(len(out), 4, -1)
    product, derivative = np.empty((2, *state_slope.shape), out.dtype)

    def sigmoid_grad(gate: np.ndarray) -> np.ndarray:
        return np.multiply(gate, np.subtract(1, gate, out=derivative), out=derivative)

    def tanh_grad(value: np.ndarray) -> np.ndarray:
        return np.subtract(1, np.square(value, out=derivative), out=derivative)

    def chain_rule(
        upstream: np.ndarray, factor: np.ndarray, local: np.ndarray
    ) -> np.ndarray:
        return np.multiply(
            np.multiply(upstream, factor, out=product), local, out=product
        )

    cell_slope += chain_rule(state_slope, output_gate, tanh_grad(step.squashed_cell))
    d_gates[:, EMIT] = chain_rule(
        state_slope, step.squashed_cell, sigmoid_grad(output_gate)
    )
    d_gates[:, ENTER] = chain_rule(cell_slope, candidate, sigmoid_grad(input_gate))
    d_gates[:, CANDIDATE] = chain_rule(cell_slope, input_gate, tanh_grad(candidate))
    d_gates[:, FORGET] = chain_rule(
        cell_slope, step.cell_before, sigmoid_grad(forget_gate)
    )
    cell_slope *= forget_gate
    return out


def _unroll(
    weights: Tensors,
    tokens: np.ndarray,
    slots: np.ndarray,
    lengths: np.ndarray,
    masked: bool,
    tape: _ActivationBuffer | None = None,
) -> np.ndarray:
    """Return each row's final hidden state, recording the activations in ``tape`` if given."""
    hidden = weights["weight_hh"].shape[1]
    dtype = weights["weight_hh"].dtype
    # sigmoid(x) = (1 + tanh(x / 2)) / 2, so halving the sigmoid blocks lets all four gates use tanh.
    gate_scales = np.array([0.5, 0.5, 1, 0.5], dtype).reshape(4, 1, 1)

    def split_and_scale(tensor: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(
            tensor.reshape(4, hidden, -1).transpose(0, 2, 1) * gate_scales
        )

    inputs = weights["embedding"][tokens] @ split_and_scale(weights["weight_ih"])
    inputs += split_and_scale(weights["bias_ih"] + weights["bias_hh"])
    step_slots = np.ascontiguousarray(slots.T)
    active_counts = _count_active_rows(slots, lengths, masked)
    valid_counts = count_rows_per_step(lengths, len(active_counts)).tolist()

    # Sigmoid outputs and the hidden state are stored doubled, which is exact and avoids halving each.
    weight_hh = split_and_scale(weights["weight_hh"])
    if valid_counts != active_counts:
        # The state gets a padding indicator column, so the matmul also adds the padding input.
        weight_hh = np.concatenate([weight_hh, inputs[:, slots[-1, -1:]]], axis=1)
    weight_hh /= 2
    states = np.zeros((len(slots), weight_hh.shape[1]), dtype)

    # Each gate is consumed as soon as it is computed, so a few cache-resident buffers are enough.
    buffers = np.zeros((3, len(slots), hidden), dtype)

    def compute_gate(gate_index: int, t: int, out: np.ndarray) -> np.ndarray:
        np.matmul(states[: len(out)], weight_hh[gate_index], out=out)
        if n_valid := valid_counts[t]:
            out[:n_valid] += inputs[gate_index].take(step_slots[t, :n_valid], axis=0)
        np.tanh(out, out=out)
        if gate_index != CANDIDATE:
            out += 1
        if tape:
            np.multiply(
                out, gate_scales.item(gate_index), out=tape.steps[t].gates[gate_index]
            )
        return out

    n_skipped, n_classes = 0, len(weights["fc.bias"])
    for t, n_active in enumerate(active_counts):
        n = n_active - n_skipped
        tail = slice(max(valid_counts[t], n - n_classes - COMPARED_ROWS), n)
        if n - tail.start > 1:
            n_converged = n_skipped + _count_converged_rows(
                buffers[0, tail], states[tail, :hidden]
            )
            # In the backward pass, the skipped rows together cost as much as one row per class.
            if n_converged > n_classes:
                n_skipped, n = n_converged, n_active - n_converged
        state, (cell, scratch_a, scratch_b) = states[:n, :hidden], buffers[:, :n]
        states[valid_counts[t] :, hidden:] = 2
        if tape:
            step = tape.add_step(n, states.shape[1])
            np.multiply(states[:n], 0.5, out=step.state_before)
            step.cell_before[:] = cell
        cell *= compute_gate(FORGET, t, scratch_a)
        cell_update = compute_gate(ENTER, t, scratch_a)
        cell_update *= compute_gate(CANDIDATE, t, scratch_b)
        cell += cell_update
        cell *= 0.5
        tanh_cell = np.tanh(cell, out=scratch_b)
        if tape:
            step.squashed_cell[:] = tanh_cell
        state[:] = np.multiply(
            compute_gate(EMIT, t, scratch_a), tanh_cell, out=scratch_a
        )
    if n_skipped:
        states[-n_skipped:] = states[-n_skipped - 1]
    return states[:, :hidden] / 2
