import sys
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from newsdesk.kernels import adam, cnn, lstm
from newsdesk.kernels.layers import as_tensors, distinct_tokens
from newsdesk.kernels.network import KERNELS, Network
from newsdesk.kernels.workspace import Workspace
from tests import brute_force

CNN = Network(
    "cnn", n_tokens=7, embed_dim=3, hidden=4, n_classes=3, max_length=12, pad_id=2
)
NETWORKS = {
    "cnn": CNN,
    "lstm": replace(CNN, kind="lstm"),
    "masked lstm": replace(CNN, kind="lstm", masked=True),
}


@pytest.fixture(params=NETWORKS.values(), ids=NETWORKS)
def network(request):
    return request.param


def make_examples(network):
    """Return random weights, shuffled sequences of every length with repeated tokens, and labels."""
    rng = np.random.default_rng(3)
    lengths = rng.permutation(np.repeat(np.arange(network.max_length + 1), 2))
    ids = rng.choice([0, 1, 3, 4, 5], (len(lengths), network.max_length))
    ids[np.arange(network.max_length) >= lengths[:, None]] = network.pad_id
    weights = rng.normal(0, 0.7, network.n_parameters)
    return weights, ids, rng.integers(network.n_classes, size=len(ids))


def compute_reference_logits(network, weights, ids):
    tensors = as_tensors(weights, network.shapes)
    forward = {"cnn": brute_force.cnn_logits, "lstm": brute_force.lstm_logits}[
        network.kind
    ]
    rows = (row[row != network.pad_id] if network.masked else row for row in ids)
    return np.array([forward(tensors, tensors["embedding"][row]) for row in rows])


@pytest.mark.parametrize("chunk_rows", [1, 5, 1000])
def test_logits_match_reference_implementation(network, chunk_rows, monkeypatch):
    monkeypatch.setattr(KERNELS[network.kind], "CHUNK_ROWS", chunk_rows)
    weights, ids, _ = make_examples(network)
    np.testing.assert_allclose(
        network.logits(weights, ids), compute_reference_logits(network, weights, ids)
    )


@pytest.mark.parametrize("chunk_rows", [1, 1000])
def test_gradient_matches_finite_differences(network, chunk_rows, monkeypatch):
    monkeypatch.setattr(KERNELS[network.kind], "CHUNK_ROWS", chunk_rows)
    weights, ids, labels = make_examples(network)

    def objective(params):
        return sum(
            map(
                brute_force.loss, compute_reference_logits(network, params, ids), labels
            )
        )

    gradient = np.zeros_like(weights)
    loss = network.backpropagate(weights, ids, labels, gradient)
    deltas = np.eye(len(weights)) * 1e-6
    numeric_grad = [
        (objective(weights + delta) - objective(weights - delta)) / 2e-6
        for delta in deltas
    ]
    assert loss == pytest.approx(objective(weights))
    np.testing.assert_allclose(gradient, numeric_grad, atol=1e-6)


def test_gradient_propagates_through_long_padding():
    network = replace(NETWORKS["lstm"], max_length=128)
    weights = np.random.default_rng(5).normal(0, 0.2, network.n_parameters)
    as_tensors(weights, network.shapes)["bias_ih"][:8] = [-4] * 4 + [5] * 4
    ids = np.array([[0] + [network.pad_id] * 127])
    gradient = np.zeros_like(weights)
    network.backpropagate(weights, ids, np.array([1]), gradient)
    delta = np.eye(len(weights))[0] * 1e-4
    logits_plus, logits_minus = (
        compute_reference_logits(network, weights + step, ids)[0]
        for step in (delta, -delta)
    )
    numeric_grad = (
        brute_force.loss(logits_plus, 1) - brute_force.loss(logits_minus, 1)
    ) / 2e-4
    assert abs(numeric_grad) > 1e-6
    assert gradient[0] == pytest.approx(numeric_grad, rel=1e-5)


def test_vanishing_gradient_reaches_first_of_128_steps(monkeypatch):
    network = Network("lstm", n_tokens=4, embed_dim=3, hidden=5)
    weights = network.initial_weights(0)
    ids = np.array([[2] + [0] * 127])
    steps = []
    original_fn = lstm._gate_slopes
    token_grads = []
    monkeypatch.setattr(
        lstm, "_gate_slopes", lambda *args: steps.append(1) or original_fn(*args)
    )
    for dtype in (np.float32, np.float64):
        gradient = np.zeros(len(weights), dtype)
        network.backpropagate(weights.astype(dtype), ids, np.array([1]), gradient)
        token_grads.append(as_tensors(gradient, network.shapes)["embedding"][2])
    assert len(steps) == 2 * 128
    assert 0 < np.abs(token_grads[1]).max() < 1e-14
    np.testing.assert_allclose(*token_grads, rtol=1e-2)


def test_convolution_kernel_is_not_flipped():
    network = Network(
        "cnn", n_tokens=4, embed_dim=1, hidden=1, n_classes=2, max_length=6
    )
    weights = np.array([0, 1, 2, 3] + [1, 0, 0, 0, -1] + [0] + [1, -1] + [0, 1], float)
    assert network.logits(weights, np.array([[3, 2, 1, 2, 0, 0]])).tolist() == [[3, -2]]


@pytest.mark.parametrize(("bias", "moved"), [(0, [1]), (-1, [])])
def test_max_pool_routes_gradient_to_first_tied_window_unless_max_is_zero(bias, moved):
    network = Network(
        "cnn", n_tokens=3, embed_dim=1, hidden=1, n_classes=2, max_length=8
    )
    weights = np.array([0, 1, 1] + [1, 0, 0, 0, 0] + [bias] + [1, -1] + [0, 0], float)
    gradient = np.zeros_like(weights)
    network.backpropagate(
        weights, np.array([[1, 2, 0, 0, 0, 0, 0, 0]]), np.array([0]), gradient
    )
    assert np.flatnonzero(gradient[:3]).tolist() == moved


@pytest.mark.parametrize(("masked", "state"), [(False, 0.047456), (True, 0.181700)])
def test_lstm_output_step_depends_on_masking(masked, state):
    network = Network(
        "lstm", 2, embed_dim=1, hidden=1, n_classes=1, max_length=3, masked=masked
    )
    weights = np.array([0, 1] + [0, 0, 1, 0] + [0] * 12 + [1, 0], float)
    assert network.logits(weights, np.array([[1, 0, 0]])).item() == pytest.approx(
        state, abs=1e-6
    )


def test_adam_matches_published_update_rule(monkeypatch):
    monkeypatch.setattr(adam, "BLOCK_VALUES", 16)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=50)
    exp_avg = 0
    exp_avg_sq = 0
    state = adam.start(weights)
    for step in range(1, 6):
        gradient = rng.normal(size=50) * np.logspace(-10, 1, 50)
        exp_avg = 0.9 * exp_avg + 0.1 * gradient
        exp_avg_sq = 0.999 * exp_avg_sq + 0.001 * gradient**2
        denominator = np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8
        weights = weights - 0.001 * exp_avg / (1 - 0.9**step) / denominator
        grad_sum = gradient * 7
        adam.update(state, grad_sum, 7, step, 0.001)
        assert not grad_sum.any()
    np.testing.assert_allclose(state[0], weights, rtol=1e-12)


def test_parameter_counts_and_weight_initialization():
    networks = [
        Network(kind, n_tokens=10_000, embed_dim=64) for kind in ("cnn", "lstm")
    ]
    assert [network.n_parameters for network in networks] == [681_604, 739_844]
    tensors = as_tensors(networks[0].initial_weights(1), networks[0].shapes)
    assert tensors["embedding"].std() == pytest.approx(1, abs=0.01)
    assert np.abs(tensors["conv.weight"]).max() == pytest.approx(320**-0.5, rel=0.01)
    assert np.abs(tensors["fc.weight"]).max() == pytest.approx(128**-0.5, rel=0.02)


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"kind": "gru"}, "Unknown model"),
        ({"kind": "cnn", "masked": True}, "Only the LSTM"),
        ({"kind": "cnn", "max_length": 4}, "at least 5"),
        ({"kind": "lstm", "n_tokens": 10**7}, "too many"),
    ],
)
def test_invalid_network_settings_are_rejected(settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        Network(**settings)


@pytest.mark.parametrize("masked", [False, True])
def test_lstm_step_activations_share_one_buffer(monkeypatch, masked):
    network = replace(NETWORKS["lstm"], masked=masked)
    steps = []
    original_fn = lstm._gate_slopes
    monkeypatch.setattr(
        lstm,
        "_gate_slopes",
        lambda step, *args: steps.append(step) or original_fn(step, *args),
    )
    weights, ids, labels = make_examples(network)
    network.backpropagate(weights, ids, labels, np.zeros_like(weights))
    buffer_ids = {
        id(array if array.base is None else array.base)
        for step in steps
        for array in step
    }
    assert (len(steps), len(buffer_ids)) == (network.max_length, 1)


def test_large_batch_computes_token_filter_products_once(monkeypatch):
    weights, ids, labels = make_examples(CNN)
    base_grad = np.zeros_like(weights)
    tiled_grad = np.zeros_like(weights)
    calls = []
    original_fn = distinct_tokens
    base_loss = CNN.backpropagate(weights, ids, labels, base_grad)
    monkeypatch.setattr(
        cnn, "distinct_tokens", lambda ids: calls.append(1) or original_fn(ids)
    )
    monkeypatch.setattr(cnn, "BLOCK_BYTES", 1000, raising=False)
    tiled_loss = CNN.backpropagate(
        weights, np.tile(ids, (150, 1)), np.tile(labels, 150), tiled_grad
    )
    assert len(calls) == 1
    assert tiled_loss == pytest.approx(150 * base_loss)
    np.testing.assert_allclose(tiled_grad, 150 * base_grad, atol=1e-9)


def test_max_pool_routes_gradient_to_late_window_in_long_sequence():
    network = Network(
        "cnn", n_tokens=3, embed_dim=1, hidden=1, n_classes=2, max_length=305
    )
    weights = np.array([0, 1, 2] + [1, 0, 0, 0, 0] + [0] + [1, -1] + [0, 0], float)
    gradient = np.zeros_like(weights)
    network.backpropagate(
        weights, np.array([[1] * 300 + [2] + [0] * 4]), np.array([0]), gradient
    )
    assert np.flatnonzero(gradient[:3]).tolist() == [2]


def test_recurrent_matmul_includes_padding_input(monkeypatch):
    network = NETWORKS["lstm"]
    products = []
    matmul = np.matmul
    weights = make_examples(network)[0]
    unpadded_row = [0] * network.max_length
    ids = np.array([unpadded_row, [network.pad_id] * len(unpadded_row)])

    def matmul_spy(left, right, out):
        products.append(matmul(left, right, out=out).copy())
        return out

    monkeypatch.setattr(np, "matmul", matmul_spy)
    np.testing.assert_allclose(
        network.logits(weights, ids), compute_reference_logits(network, weights, ids)
    )
    assert len(products) == 4 * network.max_length
    assert products[0].any(axis=1).tolist() == [False, True]


@pytest.mark.parametrize("masked", [False, True])
def test_recurrent_gradient_is_rescaled_once_per_scale_change(monkeypatch, masked):
    network = replace(NETWORKS["lstm"], masked=masked)
    shapes = []
    multiply = np.multiply
    weights, ids, labels = make_examples(network)
    # Use fewer than 16 rows so that no per-step array has the same shape as the recurrent weights.
    ids, labels = ids[:15], labels[:15]
    grouped_grad = np.zeros_like(weights)
    stepwise_grad = np.zeros_like(weights)

    def multiply_spy(left, right, out):
        shapes.append(out.shape)
        return multiply(left, right, out=out)

    monkeypatch.setattr(np, "multiply", multiply_spy)
    network.backpropagate(weights, ids, labels, grouped_grad)
    assert shapes.count(network.shapes["weight_hh"]) == 2
    monkeypatch.setattr(lstm, "STEPS_PER_RESCALING", 1)
    network.backpropagate(weights, ids, labels, stepwise_grad)
    np.testing.assert_allclose(grouped_grad, stepwise_grad, rtol=1e-12)


def make_padded_lstm_case(dtype, forget_bias=0):
    """Build a 128-step LSTM and a batch in which all but two rows are mostly padding."""
    network = Network("lstm", n_tokens=9, embed_dim=3, hidden=16)
    rng = np.random.default_rng(8)
    lengths = np.array([128, 120, *rng.integers(21, size=38)])
    ids = rng.integers(1, 9, (len(lengths), 128))
    # Restrict the highest token ID to short rows so that all of its gradient flows through padding.
    ids[:2] = np.minimum(ids[:2], 7)
    ids[np.arange(128) >= lengths[:, None]] = network.pad_id
    weights = network.initial_weights(0).astype(dtype)
    as_tensors(weights, network.shapes)["bias_ih"][16:32] += forget_bias
    return network, weights, ids, rng.integers(network.n_classes, size=len(ids))


def track_matmul_row_counts(monkeypatch):
    """Return a list that records the row count of each matmul on a state or its gradient."""
    row_counts, matmul = [], np.matmul

    def matmul_spy(left, right, out):
        row_counts.append(
            len(left) if left.strides[0] >= left.strides[1] else len(right)
        )
        return matmul(left, right, out=out)

    monkeypatch.setattr(np, "matmul", matmul_spy)
    return row_counts


@pytest.mark.parametrize(("dtype", "share"), [(np.float32, 0.5), (np.float64, 0.9)])
def test_rows_with_converged_states_share_steps_without_precision_loss(
    monkeypatch, dtype, share
):
    network, weights, ids, labels = make_padded_lstm_case(dtype)
    weights_f64 = weights.astype(float)
    tolerance = 100 * np.finfo(dtype).eps
    rowwise_grad = np.zeros_like(weights_f64)
    batch_grad = np.zeros_like(weights)
    for row in range(len(ids)):
        network.backpropagate(weights_f64, ids[[row]], labels[[row]], rowwise_grad)

    row_counts = track_matmul_row_counts(monkeypatch)
    network.backpropagate(weights, ids, labels, batch_grad)
    assert sum(row_counts) < share * 6 * ids.size
    actual, expected = (
        as_tensors(gradient, network.shapes) for gradient in (batch_grad, rowwise_grad)
    )
    assert 0 < np.abs(expected["embedding"][8]).max() < 1e-14
    vanishing_grads = actual["embedding"][8], expected["embedding"][8]
    for actual_grad, expected_grad in [
        *zip(actual.values(), expected.values()),
        vanishing_grads,
    ]:
        np.testing.assert_allclose(
            actual_grad,
            expected_grad,
            rtol=0,
            atol=tolerance * np.abs(expected_grad).max(),
        )

    row_counts.clear()
    logits = network.logits(weights, ids)
    assert sum(row_counts) < share * 4 * ids.size
    np.testing.assert_allclose(
        logits,
        compute_reference_logits(network, weights_f64, ids),
        rtol=0,
        atol=tolerance,
    )


def test_rows_with_unconverged_states_do_not_share_steps(monkeypatch):
    network, weights, ids, _ = make_padded_lstm_case(np.float32, forget_bias=6)
    row_counts = track_matmul_row_counts(monkeypatch)
    logits = network.logits(weights, ids)
    assert sum(row_counts) == 4 * ids.size
    np.testing.assert_allclose(
        logits, compute_reference_logits(network, weights.astype(float), ids), atol=1e-5
    )


def test_executed_python_line_count_is_independent_of_batch_size():
    network = NETWORKS["masked lstm"]
    original_tracer = sys.gettrace()
    weights, ids, labels = make_examples(network)

    def trace_backpropagation(n_copies):
        events, gradient = [], np.zeros_like(weights)

        def record_event(frame, event, _):
            events.append(event)
            return record_event if frame.f_code.co_filename == lstm.__file__ else None

        sys.settrace(record_event)
        try:
            network.backpropagate(
                weights, ids.repeat(n_copies, 0), labels.repeat(n_copies), gradient
            )
        finally:
            sys.settrace(original_tracer)
        return events.count("line"), gradient

    (base_line_count, base_grad), (repeated_line_count, repeated_grad) = map(
        trace_backpropagation, (1, 9)
    )
    assert 0 < base_line_count == repeated_line_count
    np.testing.assert_allclose(repeated_grad, 9 * base_grad, atol=1e-12)


def test_second_batch_reuses_workspace_memory():
    network, weights, ids, labels = make_padded_lstm_case(np.float32, forget_bias=6)
    workspace, peak_bytes = Workspace(), []
    for _ in range(2):
        tracemalloc.start()
        try:
            network.backpropagate(
                weights, ids, labels, np.zeros_like(weights), workspace
            )
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
    assert (
        peak_bytes[0]
        > 7 * network.hidden * ids.size * weights.itemsize
        > 3 * peak_bytes[1]
    )


@pytest.mark.parametrize("masked", [False, True])
def test_reused_workspace_gives_bitwise_identical_results(masked):
    network = replace(NETWORKS["lstm"], masked=masked)
    workspace = Workspace()
    weights, ids, labels = make_examples(network)
    for n, dtype in [
        (3, np.float32),
        (26, np.float32),
        (9, np.float32),
        (9, np.float64),
    ]:
        fresh_grad, reused_grad = np.zeros((2, len(weights)), dtype)
        loss = network.backpropagate(weights, ids[:n], labels[:n], fresh_grad)
        assert (
            network.backpropagate(weights, ids[:n], labels[:n], reused_grad, workspace)
            == loss
        )
        assert np.array_equal(fresh_grad, reused_grad)


def test_recurrent_gradient_matmul_also_sums_padding_gradient(monkeypatch):
    # Keep the sequence short enough that the gradients of all steps share one scale factor.
    network = replace(NETWORKS["lstm"], max_length=lstm.STEPS_PER_RESCALING)
    padding_grads, matmul = [], np.matmul
    weights = make_examples(network)[0]
    ids = np.full((2, network.max_length), network.pad_id)

    def matmul_spy(left, right, out):
        if matmul(left, right, out=out).shape == (
            4 * network.hidden,
            network.hidden + 1,
        ):
            padding_grads.append(out[:, -1].copy())
        return out

    monkeypatch.setattr(np, "matmul", matmul_spy)
    gradient = np.zeros_like(weights)
    network.backpropagate(weights, ids, np.array([0, 1]), gradient)
    assert len(padding_grads) == network.max_length
    np.testing.assert_allclose(
        sum(padding_grads), as_tensors(gradient, network.shapes)["bias_ih"]
    )
