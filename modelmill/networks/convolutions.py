"""Convolution operations, computed on chunks of images small enough to fit in the CPU cache.

Images have shape (batch, height, width, channels). Kernels have shape
(out_channels, in_channels, height, width).
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

VALUES_PER_CHUNK = 1 << 18

Size = tuple[int, int]


def chunk_slices(count: int, values_per_row: int) -> list[slice]:
    """Return slices that split `count` rows into chunks of about `VALUES_PER_CHUNK` values."""
    chunk_size = VALUES_PER_CHUNK // values_per_row + 1
    return [slice(start, start + chunk_size) for start in range(0, count, chunk_size)]


def kernel_offset_slices(
    dy: int, dx: int, stride: int, output_size: Size
) -> tuple[slice, ...]:
    """Return slices that select the pixel at offset (dy, dx) in every window."""
    height, width = (stride * (n_windows - 1) + 1 for n_windows in output_size)
    return np.s_[:, dy : dy + height : stride, dx : dx + width : stride]


def conv2d(x: np.ndarray, kernel: np.ndarray, stride: int, padding: int) -> np.ndarray:
    """Apply a 2D convolution to the zero-padded images."""
    out_channels, _, kernel_size, _ = kernel.shape
    output_size = [
        (length + 2 * padding - kernel_size) // stride + 1 for length in x.shape[1:3]
    ]
    y = np.empty((len(x), *output_size, out_channels), np.result_type(x, kernel))
    kernel_matrix = np.ascontiguousarray(kernel.transpose(2, 3, 1, 0)).reshape(
        -1, out_channels
    )
    for chunk in chunk_slices(len(x), math.prod(output_size) * len(kernel_matrix)):
        np.matmul(
            _im2col(x[chunk], kernel_size, stride, padding),
            kernel_matrix,
            out=y[chunk].reshape(-1, out_channels),
        )
    return y


def conv2d_transpose(
    x: np.ndarray, kernel: np.ndarray, stride: int, padding: int, output_size: Size
) -> np.ndarray:
    """Apply the transpose of `conv2d`: scatter-add each pixel times the kernel into its window."""
    (height, width), (in_channels, out_channels, kernel_size, _) = (
        output_size,
        kernel.shape,
    )
    if _is_same_conv(kernel_size, stride, padding):
        return conv2d(x, _flip_kernel(kernel), stride, padding)
    pixels = x.reshape(-1, in_channels)
    if (stride, padding, height, width) == (
        kernel_size,
        0,
        kernel_size * x.shape[1],
        kernel_size * x.shape[2],
    ):
        windows = pixels @ kernel.transpose(0, 2, 3, 1).reshape(in_channels, -1)
        return (
            windows.reshape(*x.shape[:3], kernel_size, -1)
            .swapaxes(2, 3)
            .reshape(len(x), *output_size, -1)
        )
    padded = np.zeros(
        (len(x), height + 2 * padding, width + 2 * padding, out_channels), x.dtype
    )
    kernel_by_offset = np.ascontiguousarray(kernel.transpose(2, 3, 0, 1))
    for dy, dx in np.ndindex(kernel_size, kernel_size):
        padded[kernel_offset_slices(dy, dx, stride, x.shape[1:3])] += (
            pixels @ kernel_by_offset[dy, dx]
        ).reshape(*x.shape[:3], -1)
    return padded[:, padding : padding + height, padding : padding + width]


def kernel_gradient(
    grad_output: np.ndarray, x: np.ndarray, kernel_size: int, stride: int, padding: int
) -> np.ndarray:
    """Return the kernel gradient of `conv2d`, given its input `x` and its output gradient."""
    out_channels = grad_output.shape[-1]
    in_channels = x.shape[-1]
    n_pixels = math.prod(grad_output.shape[1:3])
    if _is_same_conv(kernel_size, stride, padding) and out_channels < in_channels:
        return _flip_kernel(
            kernel_gradient(x, grad_output, kernel_size, stride, padding)
        )
    grad_kernel = sum(
        _im2col(x[chunk], kernel_size, stride, padding).T
        @ grad_output[chunk].reshape(-1, out_channels)
        for chunk in chunk_slices(len(x), n_pixels * in_channels * kernel_size**2)
    )
    return grad_kernel.reshape(
        kernel_size, kernel_size, in_channels, out_channels
    ).transpose(3, 2, 0, 1)


def _is_same_conv(kernel_size: int, stride: int, padding: int) -> bool:
    """Check for a 3x3 "same" convolution, whose transpose is `conv2d` with `_flip_kernel`."""
    return (kernel_size, stride, padding) == (3, 1, 1)


def _flip_kernel(kernel: np.ndarray) -> np.ndarray:
    return kernel.swapaxes(0, 1)[:, :, ::-1, ::-1]


def _im2col(x: np.ndarray, kernel_size: int, stride: int, padding: int) -> np.ndarray:
    """Flatten each sliding window into one row, in (y, x, channel) order."""
    count, height, width, channels = x.shape
    padded = np.zeros(
        (count, height + 2 * padding, width + 2 * padding, channels), x.dtype
    )
    padded[:, padding : padding + height, padding : padding + width] = x
    windows = sliding_window_view(padded, (kernel_size, kernel_size), axis=(1, 2))[
        :, ::stride, ::stride
    ]
    if channels == 1:
        # This axis order copies whole image rows instead of three values at a time.
        return windows.transpose(4, 5, 3, 0, 1, 2).reshape(kernel_size**2, -1).T
    return windows.transpose(0, 1, 2, 4, 5, 3).reshape(-1, channels * kernel_size**2)
