"""Model checkpoints as tables with one row per tensor: (tensor_name, model_name, shape, vals)."""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, split_part

MAX_MODEL_VALUES = 1 << 26

Weights = dict[str, np.ndarray]


def read_tensors(tensors: DataFrame, model_name: str) -> Weights:
    """Collect a model's tensors, keyed by 'layer.parameter'. Raises if too large to broadcast."""
    model_df = tensors.filter(col("model_name") == model_name)
    num_values = model_df.agg(F.sum(size("vals"))).first()[0]
    if num_values is None:
        raise ValueError(f"no model is saved as {model_name!r}")
    if num_values > MAX_MODEL_VALUES:
        raise ValueError(
            f"model {model_name!r} has {num_values:,} values, over {MAX_MODEL_VALUES:,}"
        )
    table = model_df.toArrow()
    weights = {}
    for name, shape, values in zip(
        table["tensor_name"].to_pylist(), table["shape"].to_pylist(), table["vals"]
    ):
        if math.prod(shape) != len(values):
            raise ValueError(
                f"tensor {name} has {len(values)} values, but the shape {shape}"
            )
        values = values.values.to_numpy(zero_copy_only=False)
        weights[name.removeprefix(f"{model_name}.")] = values.reshape(shape)
    return weights


def weights_to_dataframe(
    spark: SparkSession, model_name: str, weights: Weights
) -> DataFrame:
    """Convert a model's weights to a DataFrame with the schema that `read_tensors` expects."""
    table = pa.table(
        {
            "tensor_name": [f"{model_name}.{name}" for name in weights],
            "model_name": [model_name] * len(weights),
            "shape": pa.array(
                [w.shape for w in weights.values()], pa.list_(pa.int32())
            ),
            "vals": pa.array([w.astype(np.float32).ravel() for w in weights.values()]),
        }
    )
    return spark.createDataFrame(table)


def read_embeddings(tensors: DataFrame, model_name: str) -> DataFrame:
    """Return a model's embeddings as rows of `layer`, `code` and `vector`, without collecting.

    Each layer has one row with a null code for out-of-vocabulary values.
    """

    def select_parameter(name):
        model_df = tensors.filter(col("model_name") == model_name)
        layer, param_name = (
            split_part("tensor_name", lit("."), lit(i)) for i in (-2, -1)
        )
        return model_df.filter(param_name == name).select(
            layer.alias("layer"), col("vals").alias(name)
        )

    # Slice before exploding so that no row carries a copy of its layer's entire tensor.
    dim_expr = "int(size(embedding) / (size(codes) + 1))"
    vector_expr = f"cast(slice(embedding, entry * {dim_expr} + 1, {dim_expr}) as array<double>) as vector"
    struct_expr = f"struct(bigint(get(codes, entry - 1)) as code, {vector_expr})"
    layers = select_parameter("codes").join(select_parameter("embedding"), "layer")
    array_expr = f"transform(sequence(0, size(codes)), entry -> {struct_expr})"
    return layers.selectExpr("layer", f"inline({array_expr})")


def validate_shapes(
    weights: Weights, expected_shapes: Mapping[str, tuple[int, ...]]
) -> None:
    """Raise ValueError if an expected tensor is missing or has the wrong shape."""
    for name, shape in expected_shapes.items():
        if name not in weights:
            raise ValueError(f"the checkpoint lacks the tensor {name}")
        if weights[name].shape != shape:
            raise ValueError(
                f"tensor {name} has the shape {weights[name].shape}, not {shape}"
            )
