"""Layers used to build the networks in this package.

A layer maps a batch to its output and a backward function. The backward function converts the
output gradient to the input gradient and accumulates the gradients of the layer's own tensors.
Images are passed between layers with shape (batch, height, width, channels).
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

from modelmill.networks.convolutions import (
    Size,
    conv2d,
    kernel_gradient,
    chunk_slices,
    conv2d_transpose,
    kernel_offset_slices,
)
from modelmill.sources.tensors import Weights

EPSILON = 1e-5
# Parallel workers take fewer steps than a single worker, so running statistics must adapt quickly.
BATCH_NORM_MOMENTUM = 0.3

Backward = Callable[[np.ndarray], np.ndarray]


class TensorSpec(NamedTuple):
    """A tensor initialized uniformly in `centre` +/- `spread`.

    `learned` is False for running statistics.
    """

    name: str
    shape: tuple[int, ...]
    centre: float = 0.0
    spread: float = 0.0
    learned: bool = True


@dataclass(frozen=True)
class ForwardContext:
    """The state for a forward pass. `gradients` and `rng` are set only during training."""

    weights: Weights
    gradients: Weights | None = None
    rng: np.random.Generator | None = None

    @property
    def training(self) -> bool:
        return self.gradients is not None

    @property
    def dtype(self) -> np.dtype:
        return next(iter(self.weights.values())).dtype


class Layer(NamedTuple):
    """A forward function (context, input) -> (output, backward) and the tensors it uses."""

    apply: Callable[[ForwardContext, np.ndarray], tuple[np.ndarray, Backward]]
    tensors: tuple[TensorSpec, ...] = ()


def collect_tensors(layers: Iterable[Layer]) -> tuple[TensorSpec, ...]:
    """Return the layers' tensors, deduplicating shared ones."""
    return tuple(dict.fromkeys(tensor for layer in layers for tensor in layer.tensors))


def sequential(*layers: Layer) -> Layer:
    """Apply the layers in order."""

    def forward(ctx, x):
        backward_fns = []
        for layer in layers:
            x, backward = layer.apply(ctx, x)
            if ctx.training:
                backward_fns.append(backward)
        return x, lambda grad: reduce(
            lambda acc, fn: fn(acc), reversed(backward_fns), grad
        )

    return Layer(forward, collect_tensors(layers))


def residual(branch: Layer, shortcut: Layer = sequential()) -> Layer:
    """Apply `branch` and `shortcut` to the same input and sum their outputs."""

    def forward(ctx, x):
        (y, branch_backward), (shortcut_y, shortcut_backward) = branch.apply(
            ctx, x
        ), shortcut.apply(ctx, x)
        return y + shortcut_y, lambda grad: branch_backward(grad) + shortcut_backward(
            grad
        )

    return Layer(forward, collect_tensors([branch, shortcut]))


def dense(name: str, in_features: int, out_features: int) -> Layer:
    """Apply a fully connected layer, `weight @ x + bias`, along the last axis."""
    weight = f"{name}.weight"
    bias = f"{name}.bias"
    init_bound = in_features**-0.5

    def forward(ctx, x):
        x_flat = x.reshape(-1, in_features)

        def backward(grad):
            grad = grad.reshape(-1, out_features)
            ctx.gradients[weight] += grad.T @ x_flat
            ctx.gradients[bias] += grad.sum(axis=0)
            return (grad @ ctx.weights[weight]).reshape(x.shape)

        y = x_flat @ ctx.weights[weight].T
        y += ctx.weights[bias]
        return y.reshape(*x.shape[:-1], out_features), backward

    tensors = TensorSpec(
        weight, (out_features, in_features), 0, init_bound
    ), TensorSpec(bias, (out_features,), 0, init_bound)
    return Layer(forward, tensors)


def leaky_relu(negative_slope: float) -> Layer:
    """Apply leaky ReLU: `x` if positive, otherwise `negative_slope * x`."""

    def forward(ctx, x):
        y = np.maximum(x, negative_slope * x if negative_slope else 0)
        return y, lambda grad: grad * np.maximum(y > 0, y.dtype.type(negative_slope))

    return Layer(forward)


def tanh() -> Layer:
    """Apply the hyperbolic tangent activation."""

    def forward(ctx, x):
        y = np.tanh(x)
        return y, lambda grad: grad * (1 - y * y)

    return Layer(forward)


def dropout(rate: float) -> Layer:
    """During training, zero each value with probability `rate` and rescale the rest."""

    def forward(ctx, x):
        if not ctx.training:
            return x, None
        scaled_mask = dropout_mask(ctx.rng, x.shape, rate) * x.dtype.type(
            1 / (1 - rate)
        )
        return x * scaled_mask, lambda grad: grad * scaled_mask

    return Layer(forward)


def dropout_mask(
    rng: np.random.Generator, shape: tuple[int, ...], rate: float
) -> np.ndarray:
    """Return a boolean mask in which each value is False with probability `rate`."""
    size = math.prod(shape)
    samples = rng.bit_generator.random_raw(size // 4 + 1).view(np.uint16)[:size]
    return samples.reshape(shape) >= round(rate * 2**16)


def batch_norm(name: str, channels: int) -> Layer:
    """Normalize each channel with batch statistics in training and running statistics otherwise."""
    gamma, beta, running_mean, running_var = (
        f"{name}.{suffix}" for suffix in ("gamma", "beta", "mean", "var")
    )

    def forward(ctx, x):
        w = ctx.weights
        x_flat = x.reshape(len(x), -1)
        count = x.size // channels

        def tile_channels(per_channel):
            return np.tile(per_channel, x_flat.shape[1] // channels)

        def channel_mean(*factors):
            sums = np.einsum(",".join(["ij"] * len(factors)) + "->j", *factors)
            return sums.reshape(-1, channels).sum(axis=0) / count

        mean = channel_mean(x_flat) if ctx.training else w[running_mean]
        centered = x_flat - tile_channels(mean)
        variance = channel_mean(centered, centered) if ctx.training else w[running_var]
        if ctx.training:
            w[running_mean] += BATCH_NORM_MOMENTUM * (mean - w[running_mean])
            w[running_var] += BATCH_NORM_MOMENTUM * (
                variance * count / max(count - 1, 1) - w[running_var]
            )
        inv_std = (variance + EPSILON) ** -0.5
        scale = tile_channels(w[gamma] * inv_std)
        shape = x.shape

        def backward(grad):
            grad = grad.reshape(centered.shape)
            mean_grad_beta = channel_mean(grad)
            mean_grad_gamma = channel_mean(grad, centered) * inv_std
            ctx.gradients[beta] += count * mean_grad_beta
            ctx.gradients[gamma] += count * mean_grad_gamma
            grad_input = centered * tile_channels(-mean_grad_gamma * inv_std)
            grad_input += grad
            grad_input -= tile_channels(mean_grad_beta)
            grad_input *= scale
            return grad_input.reshape(shape)

        y = np.multiply(centered, scale, out=None if ctx.training else centered)
        y += tile_channels(w[beta])
        return y.reshape(shape), backward

    tensors = (
        TensorSpec(gamma, (channels,), centre=1),
        TensorSpec(beta, (channels,)),
        TensorSpec(running_mean, (channels,), learned=False),
        TensorSpec(running_var, (channels,), centre=1, learned=False),
    )
    return Layer(forward, tensors)


def reshape_to_images(channels: int, height: int, width: int) -> Layer:
    """Reshape flat vectors in (channel, row, column) order into channels-last images."""

    def forward(ctx, x):
        images = x.reshape(-1, channels, height, width).transpose(0, 2, 3, 1)
        return images, lambda grad: grad.transpose(0, 3, 1, 2).reshape(x.shape)

    return Layer(forward)


def flatten() -> Layer:
    """Flatten images into vectors. This is the inverse of `reshape_to_images`."""

    def forward(ctx, x):
        x_nchw = x.transpose(0, 3, 1, 2)
        return x_nchw.reshape(len(x), -1), lambda grad: grad.reshape(
            x_nchw.shape
        ).transpose(0, 2, 3, 1)

    return Layer(forward)


def conv(
    name: str, in_channels: int, out_channels: int, stride: int = 1, biased: bool = True
) -> Layer:
    """Apply a 3x3 convolution with a zero padding of 1."""
    weight = f"{name}.weight"
    init_bound = (9 * in_channels) ** -0.5

    def forward(ctx, x):
        kernel = ctx.weights[weight]

        def backward(grad):
            ctx.gradients[weight] += kernel_gradient(grad, x, 3, stride, 1)
            return conv2d_transpose(grad, kernel, stride, 1, x.shape[1:3])

        return conv2d(x, kernel, stride, 1), backward

    layer = Layer(
        forward, (TensorSpec(weight, (out_channels, in_channels, 3, 3), 0, init_bound),)
    )
    return (
        sequential(layer, _channel_bias(name, out_channels, init_bound))
        if biased
        else layer
    )


def fused_conv_batch_norm(
    name: str, norm_name: str, in_channels: int, out_channels: int, stride: int = 1
) -> Layer:
    """Apply a bias-free `conv` fused with the following `batch_norm`. For inference only."""
    tensors = sequential(
        conv(name, in_channels, out_channels, biased=False),
        batch_norm(norm_name, out_channels),
    ).tensors

    def forward(ctx, x):
        kernel, gamma, beta, mean, var = (
            ctx.weights[tensor.name] for tensor in tensors
        )
        scale = gamma * (var + EPSILON) ** -0.5
        y = conv2d(x, kernel * scale[:, None, None, None], stride, 1)
        y += np.tile(beta - mean * scale, (y.shape[2], 1))
        return y, None

    return Layer(forward, tensors)


def transposed_conv(
    name: str,
    in_channels: int,
    out_channels: int,
    kernel_size: int,
    stride: int,
    padding: int,
    output_size: Size,
) -> Layer:
    """Apply a transposed convolution with a square kernel, producing images of `output_size`."""
    weight = f"{name}.weight"
    init_bound = (out_channels * kernel_size**2) ** -0.5

    def forward(ctx, x):
        kernel = ctx.weights[weight]

        def backward(grad):
            ctx.gradients[weight] += kernel_gradient(
                x, grad, kernel_size, stride, padding
            )
            return conv2d(grad, kernel, stride, padding)

        return conv2d_transpose(x, kernel, stride, padding, output_size), backward

    layer = Layer(
        forward,
        (
            TensorSpec(
                weight,
                (in_channels, out_channels, kernel_size, kernel_size),
                0,
                init_bound,
            ),
        ),
    )
    return sequential(layer, _channel_bias(name, out_channels, init_bound))


def max_pool(kernel_size: int) -> Layer:
    """Apply max pooling over square windows with stride 2."""

    def forward(ctx, x):
        output_size = [(length - kernel_size) // 2 + 1 for length in x.shape[1:3]]
        offsets = [
            kernel_offset_slices(dy, dx, 2, output_size)
            for dy, dx in np.ndindex(kernel_size, kernel_size)
        ]
        y = np.empty((len(x), *output_size, x.shape[-1]), x.dtype)
        chunks = chunk_slices(len(x), x[0].size)
        for chunk in chunks:
            y[chunk] = reduce(np.maximum, (x[chunk][offset] for offset in offsets))

        def backward(grad):
            grad_input = np.zeros_like(x)
            for chunk in chunks:
                unassigned = np.ones(y[chunk].shape, bool)
                for offset in offsets:
                    is_argmax = (x[chunk][offset].copy() == y[chunk]) & unassigned
                    unassigned ^= is_argmax
                    grad_input[chunk][offset] += grad[chunk] * is_argmax
            return grad_input

        return y, backward

    return Layer(forward)


def mean_pool(kernel_size: int | None = None) -> Layer:
    """Average over non-overlapping square windows, or globally by default. For inference only."""

    def forward(ctx, x):
        if not kernel_size:
            return x.mean(axis=(1, 2), keepdims=True), None
        summed_rows = reduce(
            np.add, (x[:, dy::kernel_size] for dy in range(kernel_size))
        )
        return (
            reduce(
                np.add,
                (summed_rows[:, :, dx::kernel_size] for dx in range(kernel_size)),
            )
            / kernel_size**2,
            None,
        )

    return Layer(forward)


def zero_padded_residual(branch: Layer, shortcut: Layer) -> Layer:
    """Apply a `residual` that adds the shortcut to the first channels only. For inference only."""

    def forward(ctx, x):
        (y, _), (shortcut_y, _) = branch.apply(ctx, x), shortcut.apply(ctx, x)
        y[..., : shortcut_y.shape[-1]] += shortcut_y
        return y, None

    return Layer(forward, collect_tensors([branch, shortcut]))


def _channel_bias(name: str, channels: int, init_bound: float) -> Layer:
    """Add a per-channel bias in place. Safe because the input is a newly allocated conv output."""
    bias = f"{name}.bias"

    def forward(ctx, x):
        def backward(grad):
            ctx.gradients[bias] += grad.sum(axis=0).sum(axis=(0, 1))
            return grad

        x += np.tile(ctx.weights[bias], (*x.shape[1:3], 1))
        return x, backward

    return Layer(forward, (TensorSpec(bias, (channels,), 0, init_bound),))
