"""Scaling, resampling and tiling of image batches inside tasks.

Spark interprets its array functions element by element, which is over ten times slower for pixels.
"""

import math
from typing import NamedTuple

import numpy as np

BORDER = 2
BICUBIC_A = -0.5


class ImageShape(NamedTuple):
    """Image dimensions. When flattened, pixel (c, y, x) is at (c * height + y) * width + x."""

    channels: int
    height: int
    width: int

    @property
    def size(self) -> int:
        """The total number of values in one image."""
        return self.channels * self.height * self.width


def from_bytes(values: np.ndarray) -> np.ndarray:
    """Normalize values from [0, 255] to [-1, 1]."""
    return values / 127.5 - 1


def to_bytes(values: np.ndarray) -> np.ndarray:
    """Convert values from [-1, 1] to uint8, rounding down."""
    return np.floor(255 * (values + 1) / 2).astype(np.uint8)


def to_grayscale(rgba: np.ndarray) -> np.ndarray:
    """Return the unweighted mean of the RGB channels on the last axis, ignoring alpha."""
    return rgba[..., :3].mean(axis=-1)


def resize_nearest(images: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize (y, x) planes by mapping output index i to source index floor(i * in_size / out_size)."""
    row_indices = np.arange(height) * images.shape[1] // height
    col_indices = np.arange(width) * images.shape[2] // width
    return images[:, row_indices[:, None], col_indices]


def resize_bicubic(images: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize uint8 images using bicubic convolution, with pixel centers aligned."""
    y_weights = _bicubic_weights(images.shape[1], height)
    x_weights = _bicubic_weights(images.shape[2], width)
    resized = y_weights @ (images @ x_weights.T)
    return np.rint(resized, out=resized).clip(0, 255).astype(np.uint8)


def tile(images: np.ndarray, per_row: int) -> np.ndarray:
    """Arrange images in a row-major grid, with zero padding between and around them."""
    num_images, height, width = images.shape
    num_cols = min(per_row, num_images)
    num_rows = math.ceil(num_images / num_cols)
    padded = np.pad(
        images, ((0, num_rows * num_cols - num_images), (0, BORDER), (0, BORDER))
    )
    grid = padded.reshape(num_rows, num_cols, height + BORDER, width + BORDER).swapaxes(
        1, 2
    )
    return np.pad(grid.reshape(num_rows * (height + BORDER), -1), (BORDER, 0))


def _bicubic_weights(in_size: int, out_size: int) -> np.ndarray:
    """Return Keys kernel weights of shape (out_size, in_size). Rows sum to 1, even at the edges."""
    centers = (np.arange(out_size) + 0.5) * in_size / out_size
    x = np.abs(np.arange(in_size) + 0.5 - centers[:, None]) / max(in_size / out_size, 1)
    inner = (BICUBIC_A + 2) * x**3 - (BICUBIC_A + 3) * x**2 + 1
    outer = BICUBIC_A * (x - 1) * (x - 2) ** 2
    taps = np.select([x < 1, x < 2], [inner, outer])
    return (taps / taps.sum(axis=1, keepdims=True)).astype(np.float32)
