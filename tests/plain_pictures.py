"""Per-pixel reference implementations of image normalization and resampling."""

import numpy as np

from tests.support import load


def gray_images(data_dir):
    images = load(data_dir, "gray_images").sort_values("image_id")
    valid_images = images[images.pixels.str.len() == 784]
    return valid_images.assign(image=valid_images.pixels * 2 / 255 - 1).reset_index(
        drop=True
    )


def reference_model_input(canvas: bytes) -> np.ndarray:
    offsets = [
        (y * 150 // 28 * 150 + x * 150 // 28) * 4 for y in range(28) for x in range(28)
    ]
    return np.array(
        [2 * sum(canvas[offset : offset + 3]) / 3 / 255 - 1 for offset in offsets]
    )


def reference_bicubic(image: np.ndarray, size: int) -> np.ndarray:
    def kernel(x):
        if x < 1:
            return 1.5 * x**3 - 2.5 * x**2 + 1
        return -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2 if x < 2 else 0

    for _ in range(2):
        centres = [(i + 0.5) * len(image) / size - 0.5 for i in range(size)]
        taps = [
            [kernel(abs(j - centre)) for j in range(len(image))] for centre in centres
        ]
        image = np.array(
            [np.average(image, axis=0, weights=weights) for weights in taps]
        ).T
    return image.round().clip(0, 255)
