"""Broadcast a network's weights to the executors for inference."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import SparkSession

from modelmill.networks.layers import ForwardContext, TensorSpec
from modelmill.runtime import keep_freed_memory
from modelmill.sources.tensors import Weights, validate_shapes


def broadcast_weights(
    spark: SparkSession, tensors: Sequence[TensorSpec], weights: Weights
) -> Callable[[], ForwardContext]:
    """Validate and broadcast the weights. Tasks call the result for a float64 `ForwardContext`."""
    validate_shapes(weights, {tensor.name: tensor.shape for tensor in tensors})
    float64_weights = {
        tensor.name: weights[tensor.name].astype(np.float64) for tensor in tensors
    }
    weights_bc = spark.sparkContext.broadcast(float64_weights)

    def create_context():
        keep_freed_memory()
        return ForwardContext(weights_bc.value)

    return create_context
