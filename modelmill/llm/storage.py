"""Persistence for fitted text classifiers, so later crawls can be scored with the same model."""

import io
from typing import Self

import numpy as np
from pyspark.sql import SparkSession

from modelmill.sources.files import Folder


class Storable:
    """Save/load mixin for dataclasses whose fields are arrays, numbers or tuples of strings."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Atomically write the model to a single file in `folder`."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        Folder.at(spark, folder).write(f"{type(self).__name__}.npz", buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by `save`."""
        content = Folder.at(spark, folder).read(f"{cls.__name__}.npz")
        if content is None:
            raise FileNotFoundError(f"{folder} holds no {cls.__name__}")
        return cls(
            **{
                name: _deserialize_field(array)
                for name, array in np.load(io.BytesIO(content)).items()
            }
        )


def _deserialize_field(array: np.ndarray) -> object:
    if array.ndim == 0:
        return array.item()
    return tuple(array.tolist()) if array.dtype.kind == "U" else array
