"""NumPy kernels that Spark tasks apply to one batch of rows.

Each architecture module exposes the same three functions: ``shapes`` returns its tensor shapes,
``logits`` scores a batch, and ``backpropagate`` accumulates the gradient of the batch's summed
loss into a buffer. The forward pass uses the weights' dtype and the backward pass uses the
buffer's. The operators are responsible for batching rows and aggregating results.
"""
