"""A wide model that stores its weights in a DataFrame, so it can scale to as many weights as rows.

Identical rows are aggregated into counts and partitioned into blocks. Each pass joins the weights
by id to the blocks that use them, and each block emits one partial sum per id, so even a hot id
present in every row costs only one record per block. No process ever holds all the weights.

Training uses sequential subspace optimization (Narkiss and Zibulevsky 2005). The first pass
computes a coordinate-wise Newton direction for every weight. The second takes an exact Newton step
in a low-dimensional subspace spanned by the bias, each of the most frequent weights, one direction
per term for the remaining weights, and the previous step. The frequent weights are the strongly
coupled ones, so training converges in few iterations.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from modelmill.functions.arrow import deserialize, from_numpy, serialize, to_numpy
from modelmill.functions.columns import constant, sigmoid
from modelmill.models.losses import binary_loss, probabilities
from modelmill.operators.terms import TermTable
from modelmill.operators.vectorized import sum_partitions
from modelmill.runtime import cached, get_parallelism, materialize
from modelmill.sources.files import read_model_manifest, saving
from modelmill.sources.tables import read_table, write_table

MODEL_KIND = "wide table"
CELLS_PER_BLOCK = 1 << 20
MIN_ROWS_PER_BLOCK = 5_000
COMMON_WEIGHTS = 512
MAX_ITERATIONS = 200

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WideTable:
    """A table with one `weight` per category of each term, plus a bias."""

    categories: TermTable
    bias: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        terms: Mapping[str, Sequence[str]],
        l2: float = 1.0,
        *,
        tolerance: float = 1e-5,
        common: int = COMMON_WEIGHTS,
    ) -> "WideTable":
        """Minimize the total log loss of a binary `label` plus `l2 / 2 * sum(weight ** 2)`.

        Training stops when a step's predicted decrease, relative to the objective, falls below
        `tolerance`. Unless both classes are present there is no minimum, and the returned model
        has no weights and a bias of 0.
        """
        categories = TermTable.fit(df, key, terms)
        ids = F.transform("_ids", lambda wide_id: coalesce(wide_id, lit(0))).alias(
            "ids"
        )
        patterns = categories.fetch(df, "wide_id", "_ids").groupBy(ids)
        patterns = materialize(
            patterns.agg(F.count("*").alias("n"), F.sum("label").alias("ones"))
        )
        n_patterns, n_rows, n_positive = patterns.agg(
            F.count("*"), F.sum("n"), F.sum("ones")
        ).first()
        if not n_positive or n_positive == n_rows:
            empty_table = categories.table.limit(0).withColumn("weight", lit(0.0))
            return cls(replace(categories, table=empty_table), 0.0)

        min_blocks = min(
            get_parallelism(df), math.ceil(n_patterns / MIN_ROWS_PER_BLOCK)
        )
        n_blocks = max(math.ceil(n_patterns * len(terms) / CELLS_PER_BLOCK), min_blocks)
        with cached(_group_into_blocks(patterns, n_blocks)) as blocks:
            optimizer = _SubspaceOptimizer(
                blocks, _build_routing_table(blocks), n_blocks, common + len(terms), l2
            )
            initial_weights = _initialize_weights(categories, common)
            weights, bias = optimizer.run(
                initial_weights, math.log(n_positive / (n_rows - n_positive)), tolerance
            )
        fitted_table = categories.table.join(
            weights.select("wide_id", "weight"), "wide_id"
        )
        return cls(replace(categories, table=fitted_table), bias)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WideTable":
        """Load a model written by `save`, without collecting the weights to the driver."""
        folder, manifest = read_model_manifest(spark, path, [MODEL_KIND])
        return cls(
            TermTable(manifest["terms"], read_table(spark, folder, "weights")),
            manifest["bias"],
        )

    def save(self, path: str) -> None:
        """Write categories and weights to the `weights` table, and terms and bias to a manifest."""
        with saving(self.categories.table.sparkSession, path, MODEL_KIND) as (
            staging_path,
            manifest,
        ):
            write_table(self.categories.table, staging_path, "weights")
            manifest.update(terms=self.categories.terms, bias=self.bias)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each row's per-term `weights` (0 if missing) and the `probability` of label 1."""
        weights = F.transform("weights", lambda weight: coalesce(weight, lit(0.0)))
        with_weights = self.categories.fetch(df, "weight", "weights").withColumn(
            "weights", weights
        )
        logit = aggregate("weights", lit(self.bias), lambda acc, weight: acc + weight)
        return with_weights.withColumn("probability", sigmoid(logit))


@dataclass(frozen=True)
class _SubspaceOptimizer:
    """Runs the distributed passes of sequential subspace optimization.

    Each weight is assigned to one of the subspace `axes`. Its update is that axis's step size times
    its own `direction`, plus a shared momentum coefficient times its `last` update. The momentum
    coefficient and the bias are two additional axes.
    """

    blocks: DataFrame
    routes: DataFrame
    n_blocks: int
    axes: int
    l2: float

    def run(
        self, weights: DataFrame, bias: float, tolerance: float
    ) -> tuple[DataFrame, float]:
        """Optimize from the given point, halving any step that does not reduce the objective."""
        best_objective = math.inf
        trial_weights = weights
        trial_bias = bias
        for _ in range(MAX_ITERATIONS):
            trial_weights = materialize(
                self._with_directions(trial_weights, trial_bias)
            )
            objective, gradient, hessian = self._in_subspace(trial_weights, trial_bias)
            if objective < best_objective:
                best_objective = objective
                weights = trial_weights
                bias = trial_bias
                hessian += np.diag(1e-9 * np.diag(hessian) + 1e-12)
                step = -np.linalg.solve(hessian, gradient)
                predicted_decrease = -gradient @ step
            else:
                step = step / 2
                predicted_decrease = predicted_decrease / 2
            log.info(
                "objective %.6g, of which the next step promises %.3g",
                objective,
                predicted_decrease,
            )
            trial_weights = _apply_step(weights, step)
            trial_bias = bias + float(step[-1])
            if predicted_decrease < tolerance * best_objective:
                return trial_weights, trial_bias
        raise RuntimeError(f"no convergence within {MAX_ITERATIONS} iterations")

    def _visit(self, weights: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Cogroup each block's rows with the weights they use, sorted by id, and apply `func`."""

        def apply_to_block(block, block_weights):
            return func(
                deserialize(block["rows"][0].as_py()), block_weights.sort_by("wide_id")
            )

        blocks = self.blocks.select("block", "rows").groupBy("block")
        routed_weights = self.routes.join(weights, "wide_id").withColumnRenamed(
            "user", "block"
        )
        routed_weights = routed_weights.repartitionById(self.n_blocks, "block").groupBy(
            "block"
        )
        return blocks.cogroup(routed_weights).applyInArrow(apply_to_block, schema)

    def _with_directions(self, weights: DataFrame, bias: float) -> DataFrame:
        def sum_derivatives_by_id(rows, block_weights):
            cells = to_numpy(rows["cells"])
            columns = [block_weights["wide_id"]]
            for derivative in _row_derivatives(rows, block_weights, bias)[1:]:
                columns.append(
                    np.bincount(cells.ravel(), np.repeat(derivative, cells.shape[1]))[
                        1:
                    ]
                )
            return pa.table(columns, ["wide_id", "slope", "curvature"])

        partial_sums = self._visit(
            weights,
            sum_derivatives_by_id,
            "wide_id long, slope double, curvature double",
        )
        sums = partial_sums.groupBy("wide_id").agg(
            *(F.sum(c).alias(c) for c in ("slope", "curvature"))
        )
        newton_step = -(col("slope") + self.l2 * col("weight")) / (
            col("curvature") + self.l2
        )
        direction = when(col("common"), 1.0).otherwise(newton_step).alias("direction")
        return weights.join(sums, "wide_id").select(*weights.columns, direction)

    def _in_subspace(
        self, weights: DataFrame, bias: float
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the objective and its gradient and Hessian in the subspace."""
        dim, l2 = self.axes + 2, self.l2

        def evaluate_block(rows, block_weights):
            sums = _loss_along_axes(
                rows, block_weights, bias, dim
            ) + _penalty_along_axes(block_weights, l2, dim)
            return pa.table({"sums": [sums.tobytes()]})

        def sum_batches(batches):
            arrays = (
                np.frombuffer(value.as_buffer())
                for batch in batches
                for value in batch["sums"]
            )
            return sum(arrays, np.zeros(1 + dim + dim**2))

        partial_sums = self._visit(weights, evaluate_block, "sums binary")
        total = sum_partitions(
            partial_sums, self.n_blocks, sum_batches, (1 + dim + dim**2,)
        )
        return total[0], total[1 : 1 + dim], total[1 + dim :].reshape(dim, dim)


def _group_into_blocks(patterns: DataFrame, count: int) -> DataFrame:
    """Hash-partition the patterns into `count` blocks.

    Each `block` has sorted `ids` and serialized `rows`, whose `cells` are 1-based indices into
    `ids`.
    """

    def pack_block(block_key, table):
        ids = to_numpy(table["ids"])
        unique_ids = np.union1d(ids, [0])
        cells = from_numpy(unique_ids.searchsorted(ids).astype(np.int32))
        rows = pa.record_batch(
            {"cells": cells, **{c: to_numpy(table[c]) for c in ("n", "ones")}}
        )
        packed = {
            "block": block_key,
            "ids": from_numpy(unique_ids[None, 1:]),
            "rows": [serialize(rows)],
        }
        return pa.table(packed)

    bucketed = patterns.withColumn(
        "block", pmod(xxhash64("ids"), lit(count)).cast("int")
    )
    grouped = bucketed.repartitionById(count, "block").groupBy("block")
    packed = grouped.applyInArrow(pack_block, "block int, ids array<long>, rows binary")
    return packed.repartitionById(count, "block")


def _build_routing_table(blocks: DataFrame) -> DataFrame:
    """Map each id to the blocks that use it (`user`), each with an equal L2 penalty `share`."""
    block_ids = blocks.select(
        col("block").alias("user"), explode("ids").alias("wide_id")
    )
    penalty_shares = block_ids.groupBy("wide_id").agg((1 / F.count("*")).alias("share"))
    return materialize(block_ids.join(penalty_shares, "wide_id"))


def _initialize_weights(categories: TermTable, n_common: int) -> DataFrame:
    """Initialize weights to 0. Each `common` weight gets its own `axis`; others use their term's."""
    most_frequent = (
        categories.table.orderBy(desc("n_rows"), "wide_id")
        .select("wide_id")
        .take(n_common)
    )
    rank = array_position(
        constant([row[0] for row in most_frequent], "array<long>"), col("wide_id")
    )
    term_position = array_position(
        constant(list(categories.terms), "array<string>"), col("term")
    )
    axis = when(rank > 0, rank).otherwise(n_common + term_position) - 1
    initial_columns = {
        "common": rank > 0,
        "axis": axis,
        "weight": lit(0.0),
        "last": lit(0.0),
    }
    return categories.table.withColumns(initial_columns).select(
        "wide_id", *initial_columns
    )


def _apply_step(weights: DataFrame, step: np.ndarray) -> DataFrame:
    axis_delta = constant(step.tolist(), "array<double>")[col("axis")] * col(
        "direction"
    )
    delta = axis_delta + float(step[-2]) * col("last")
    updates = {
        "weight": col("weight") + delta,
        "last": when(col("common"), 0.0).otherwise(delta),
    }
    return weights.withColumns(updates).drop("direction")


def _gather_by_cell(
    rows: pa.RecordBatch, block_weights: pa.Table, column_name: str
) -> np.ndarray:
    """Look up a weight table column for each row and term, using 0 where the term is missing."""
    return np.append(0, to_numpy(block_weights[column_name]))[to_numpy(rows["cells"])]


def _row_derivatives(
    rows: pa.RecordBatch, block_weights: pa.Table, bias: float
) -> tuple[np.ndarray, ...]:
    """Return each row's loss and its first and second derivatives with respect to the logit."""
    logits = bias + _gather_by_cell(rows, block_weights, "weight").sum(axis=1)
    n = to_numpy(rows["n"])
    n_positive = to_numpy(rows["ones"])
    p = probabilities(logits)
    return n * binary_loss(logits, n_positive / n), n * p - n_positive, n * p * (1 - p)


def _loss_along_axes(
    rows: pa.RecordBatch, block_weights: pa.Table, bias: float, dim: int
) -> np.ndarray:
    axes = [*_gather_by_cell(rows, block_weights, "axis").T, dim - 2, dim - 1]
    coeffs = [
        *_gather_by_cell(rows, block_weights, "direction").T,
        _gather_by_cell(rows, block_weights, "last").sum(axis=1),
        1.0,
    ]
    return _project_derivatives(
        *_row_derivatives(rows, block_weights, bias), axes, coeffs, dim
    )


def _penalty_along_axes(block_weights: pa.Table, l2: float, dim: int) -> np.ndarray:
    weight = to_numpy(block_weights["weight"])
    strength = l2 * to_numpy(block_weights["share"])
    axes = [to_numpy(block_weights["axis"]), dim - 2]
    coeffs = [to_numpy(block_weights["direction"]), to_numpy(block_weights["last"])]
    return _project_derivatives(
        strength * weight**2 / 2, strength * weight, strength, axes, coeffs, dim
    )


def _project_derivatives(
    values, grads, curvatures, axes: list, coeffs: list, dim: int
) -> np.ndarray:
    """Return the sum of `values` and its subspace gradient and Hessian as one flat array.

    `coeffs` holds the derivative of each summand's argument along the corresponding `axes`.
    """
    gradient = np.zeros(dim)
    hessian = np.zeros(dim**2)
    axes = [np.broadcast_to(axis, grads.shape) for axis in axes]
    for axis, coeff in zip(axes, coeffs):
        np.add.at(gradient, axis, grads * coeff)
        for other_axis, other_coeff in zip(axes, coeffs):
            np.add.at(
                hessian, axis * dim + other_axis, curvatures * coeff * other_coeff
            )
    return np.concatenate([[values.sum()], gradient, hessian])
