"""Synthetic classification datasets of any size, following Guyon (2003)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from modelmill.functions.arrow import to_numpy
from modelmill.functions.randomness import normals, random_bits, uniform, uniform_int
from modelmill.operators.splitting import random_split_index
from modelmill.operators.vectorized import append_columns

VALUES_PER_TASK = 1 << 25


@dataclass(frozen=True)
class ClassificationSpec:
    """Parameters of a synthetic classification dataset.

    Informative features form Gaussian clusters on the vertices of a hypercube. They are followed
    by redundant features, which are linear combinations of them, and then by pure noise.
    """

    features: int = 150
    informative: int = 100
    redundant: int = 2
    classes: int = 2
    clusters_per_class: int = 2
    separation: float = 0.5
    redrawn_labels: float = 0.1


def synthetic_classification(
    spark: SparkSession,
    num_rows: int,
    seed: int,
    spec: ClassificationSpec = ClassificationSpec(),
) -> DataFrame:
    """Generate a DataFrame of `row_id`, `cluster_no`, `features` and `label`.

    For a given `spec`, each row depends only on `num_rows`, `seed` and its `row_id`.
    """
    num_clusters = spec.classes * spec.clusters_per_class
    num_informative = spec.informative
    if (
        num_informative + spec.redundant > spec.features
        or num_clusters > 2**num_informative
    ):
        raise ValueError(f"{spec} has too few features")
    rng = np.random.default_rng(seed)
    vertices = {}
    while len(vertices) < num_clusters:
        vertex = rng.choice([-spec.separation, spec.separation], num_informative)
        vertices[vertex.tobytes()] = vertex
    centroids = list(vertices.values())
    mixing_matrices = rng.uniform(
        -1, 1, (num_clusters, num_informative, num_informative)
    )
    redundant_weights = rng.uniform(-1, 1, (num_informative, spec.redundant))

    def generate_features(batch):
        draws = normals(to_numpy(batch["bits"]), spec.features - spec.redundant)
        cluster_no = to_numpy(batch["cluster_no"])
        # Multiply row by row: a whole-batch matmul could round differently depending on batching.
        signal = draws[:, None, :num_informative].copy()
        for cluster in range(num_clusters):
            mask = cluster_no == cluster
            signal[mask] = signal[mask] @ mixing_matrices[cluster] + centroids[cluster]
        return [
            np.hstack(
                [
                    signal[:, 0],
                    (signal @ redundant_weights)[:, 0],
                    draws[:, num_informative:],
                ]
            )
        ]

    def get_cluster_sizes(total):
        return [
            len(range(cluster, total, num_clusters)) for cluster in range(num_clusters)
        ]

    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        num_rows * spec.features // VALUES_PER_TASK,
    )
    ids = spark.range(0, num_rows, numPartitions=num_partitions).toDF("row_id")
    label = when(
        uniform("redraw", seed, "row_id") < spec.redrawn_labels,
        uniform_int(spec.classes, "label", seed, "row_id"),
    ).otherwise(col("cluster_no") % spec.classes)
    labelled = ids.withColumn(
        "cluster_no",
        random_split_index(ids, ["row_id"], get_cluster_sizes, "cluster", seed),
    ).withColumns(
        {"label": label.cast("int"), "bits": random_bits("features", seed, "row_id")}
    )
    generated = append_columns(
        labelled, generate_features, "features array<double>", drop=["bits"]
    )
    return generated.select("row_id", "cluster_no", "features", "label")
