"""Numerically stable loss functions for NumPy batches of logits."""

import numpy as np


def probabilities(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities with the sigmoid function."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def binary_loss(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the per-row log loss. Its gradient is `probabilities(logits) - labels`."""
    return np.maximum(logits, 0) - logits * labels + np.log1p(np.exp(-np.abs(logits)))


def softmax_loss(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row cross-entropy and its gradient with respect to the logits."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    log_probs = shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
    label_indices = np.arange(len(labels)), labels
    grad = np.exp(log_probs)
    grad[label_indices] -= 1
    return -log_probs[label_indices], grad
