"""Approximate nearest neighbours by cosine, from a random-projection forest and exact reranking.

All trees share a top-level tree, which is built on a bounded sample and broadcast. Its leaves are
called branches. It assigns each row to one cell of bounded size, and a branch skewed by duplicate
vectors is split into several cells. Executors build the rest of the trees within each cell, so
leaves stay small regardless of the row count. A query is routed to the cells of its best branches.
There it takes leaves from a priority queue shared by all trees, and each distinct row in those
leaves is scored exactly, once.

The number of candidates a query needs depends on the data, so it is calibrated: a sample of the
queries is answered by brute force, and the search budget is set to reach the target recall on it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import indexOf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    ceil,
    col,
    desc,
    row_number,
    size,
)

from modelmill.functions.arrow import rebatch, to_numpy
from modelmill.functions.columns import all_finite, column, explode_range
from modelmill.functions.randomness import uniform, uniform_int
from modelmill.llm.corpus import cache_per_worker, deduplicate_by_key
from modelmill.llm.projections import Forest, compute_tree_depth
from modelmill.llm.ragged import splitmix64_mix, lengths_to_offsets, concat_ranges
from modelmill.operators.joins import lookup_join
from modelmill.operators.vectorized import sum_partitions
from modelmill.runtime import (
    create_local_dataframe,
    materialize,
    spread,
    target_task_count,
)

SCORED_SCHEMA = "query_id long, vec_id long, score double"
RANKED_SCHEMA = "query_id long, rank int, vec_id long, score double"
SAMPLE_VALUES = 4 << 20
CELL_ROWS = 16_384
MIN_BRANCHES = 4
QUERIES_PER_LANE = 8192
SCORES_PER_BLOCK = 1 << 20
PILOT_QUERIES = 256
# Fraction of the allowed recall loss that may come from branches a query does not probe.
TRUNK_LOSS = 0.25


def filter_valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Return `id` and `vector` columns, dropping null, all-zero and non-finite vectors.

    Keys are integers. Rows with a null key are dropped, and duplicate keys keep the smallest vector.
    """
    vectors_df = rows.select(
        column(key).cast("long").alias("id"), column(vector).alias("vector")
    )
    vector_col = col("vector")
    is_nonzero = (array_min(vector_col) < 0) | (array_max(vector_col) > 0)
    return deduplicate_by_key(
        vectors_df.filter(all_finite(vector_col) & is_nonzero), "id", "vector"
    )


class SearchBudget(NamedTuple):
    """The number of `branches` a query probes and of distinct `rows` it scores per cell."""

    branches: int
    rows: int


class TopLevelTree:
    """Shared routing tree that splits branches of the given `sizes` into cells of `cell_rows`."""

    def __init__(
        self,
        normals: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        cell_rows: int,
    ):
        self.tree = Forest(normals, offsets)
        self.sizes = sizes
        self.cell_counts = -(-sizes // cell_rows)
        self.first_cells = lengths_to_offsets(self.cell_counts)

    def homes(self, rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the branch and cell assigned to each indexed row."""
        branches = self.tree.leaves(_unit_vectors(_to_scaled_matrix(rows)))[:, 0]
        hashes = (splitmix64_mix(to_numpy(rows["id"]).view(np.uint64)) >> 1).view(
            np.int64
        )
        return branches, self.first_cells[branches] + hashes % self.cell_counts[
            branches
        ].clip(1)

    def cells_for(
        self, unit_query: np.ndarray, min_branches: int, rows: int
    ) -> np.ndarray:
        """Return the cells of a query's best `min_branches`, adding branches to cover `rows` rows."""
        selected = []
        for branch in self.tree.search(unit_query):
            selected.append(branch)
            rows -= self.sizes.item(branch)
            if len(selected) >= min_branches and rows <= 0:
                break
        return concat_ranges(self.first_cells[selected], self.cell_counts[selected])


class IndexCell:
    """The rows of one cell, sorted by id, and the forest built on them."""

    def __init__(self, rows: pa.Table, trees: int, leaf_size: int, seed: int):
        rows = rows.sort_by("id")
        self.ids = to_numpy(rows["id"])
        self.vectors = _to_scaled_matrix(rows)
        unit_vectors = _unit_vectors(self.vectors)
        depth = compute_tree_depth(len(rows), leaf_size, len(rows))
        self.forest = Forest.grow(unit_vectors, trees, depth, seed)
        leaves = self.forest.leaves(unit_vectors).ravel()
        leaf_sizes = np.bincount(leaves, minlength=self.forest.leaf_count)
        self.members = np.split(
            np.argsort(leaves, kind="stable") // trees, leaf_sizes.cumsum()[:-1]
        )

    def candidates(
        self, unit_query: np.ndarray, budget: int, target_row: int | None = None
    ) -> np.ndarray:
        """Collect distinct rows from the best leaves until `budget` or `target_row` is reached."""
        unseen = np.ones(len(self.ids), bool)
        chunks = []
        budget = min(budget, len(self.ids))
        for leaf in self.forest.search(unit_query):
            chunks.append(self.members[leaf][unseen[self.members[leaf]]])
            unseen[chunks[-1]] = False
            if (budget := budget - len(chunks[-1])) <= 0 or (
                target_row is not None and not unseen[target_row]
            ):
                break
        return np.concatenate(chunks)


@dataclass(frozen=True)
class ForestIndex:
    """The indexed `rows`, a getter for their `TopLevelTree`, and an `IndexCell` factory."""

    rows: DataFrame
    trunk: Callable[[], TopLevelTree]
    grow_cell: Callable[[pa.Table], IndexCell]

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        *,
        key: str = "vec_id",
        vector: str = "embedding",
        trees: int = 8,
        leaf_size: int = 64,
        cell_rows: int = CELL_ROWS,
        seed: int = 0,
    ) -> "ForestIndex":
        """Index the vectors that pass `filter_valid_vectors`.

        Mixed dimensions raise a `ValueError`; use `search_all` for those. The top-level tree is
        built on a random sample of at most `SAMPLE_VALUES` vector elements.
        """
        valid_df = filter_valid_vectors(vectors_df, key, vector)
        (dim, count), *other_dims = valid_df.groupBy(size("vector")).count().take(
            2
        ) or [(1, 0)]
        if other_dims:
            raise ValueError(
                f"one index cannot hold vectors of lengths {dim} and {other_dims[0][0]}"
            )
        sample = _draw(valid_df, count, SAMPLE_VALUES // dim, seed)
        branch_rows = min(cell_rows, max(count / MIN_BRANCHES, leaf_size))
        unit_vectors = _unit_vectors(
            _to_scaled_matrix(sample).reshape(len(sample), dim)
        )
        top_tree = Forest.grow(
            unit_vectors, 1, compute_tree_depth(count, branch_rows, len(sample)), seed
        )

        def count_branch_rows(batches):
            sizes = np.zeros(top_tree.leaf_count, np.int64)
            for batch in filter(len, batches):
                np.add.at(
                    sizes, top_tree.leaves(_unit_vectors(_to_scaled_matrix(batch))), 1
                )
            return sizes

        num_tasks = target_task_count(valid_df)
        shape = (top_tree.leaf_count,)
        sizes = sum_partitions(
            valid_df.coalesce(num_tasks), num_tasks, count_branch_rows, shape, np.int64
        )
        tree_args = top_tree.normals, top_tree.offsets, sizes, cell_rows
        build_cell = partial(IndexCell, trees=trees, leaf_size=leaf_size, seed=seed + 1)
        return cls(
            valid_df,
            cache_per_worker(valid_df.sparkSession, TopLevelTree, *tree_args),
            build_cell,
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int = 5,
        *,
        key: str = "vec_id",
        vector: str = "embedding",
        recall: float = 0.96,
        queries_per_lane: int = QUERIES_PER_LANE,
    ) -> DataFrame:
        """Return `rank`, `vec_id` and cosine `score` of the `k` nearest rows found per `query_id`.

        A query never matches the row with its own id, and gets all other rows if there are at most
        `k`. Ties rank the smaller id first. Queries that fail `filter_valid_vectors` or differ from
        the indexed dimension get no rows, and an empty index returns none. Other columns are ignored.
        """
        get_top_tree = self.trunk
        dim = self.trunk().tree.normals.shape[2]
        valid_queries_df = filter_valid_vectors(queries_df, key, vector).filter(
            size("vector") == dim
        )
        budget = self.budget_for(valid_queries_df, k, recall)

        def route_queries(batches):
            for batch in rebatch(batches, 64):
                unit_queries = _unit_vectors(_to_scaled_matrix(batch))
                cells = [
                    get_top_tree().cells_for(query, budget.branches, k + 1)
                    for query in unit_queries
                ]
                probes = batch.take(
                    np.repeat(np.arange(len(batch)), list(map(len, cells)))
                )
                yield probes.append_column("cell", pa.array(np.concatenate(cells)))

        def rerank(cell, probes):
            top_k = _TopKAccumulator(
                to_numpy(probes["id"]), _to_scaled_matrix(probes), k
            )
            for i, unit_query in enumerate(_unit_vectors(top_k.vectors)):
                candidates = cell.candidates(unit_query, max(budget.rows, k + 1))
                top_k.offer(
                    np.array([i]), cell.ids[candidates], cell.vectors[candidates]
                )
            return pa.table(top_k.found())

        probes_df = spread(valid_queries_df, "id").mapInArrow(
            route_queries, f"{valid_queries_df.schema.toDDL()}, cell long"
        )
        return _top_k_per_query(
            self._in_cells(
                materialize(probes_df), rerank, SCORED_SCHEMA, queries_per_lane
            ),
            k,
        )

    def exact_neighbours(
        self, ids: np.ndarray, vectors: np.ndarray, k: int
    ) -> DataFrame:
        """Find the exact neighbours of a few queries in one full scan, in the format of `search`."""

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = _TopKAccumulator(ids, vectors, k)
            for batch in filter(len, batches):
                top_k.offer(
                    np.arange(len(ids)),
                    batch["id"].to_numpy(),
                    _to_scaled_matrix(batch),
                )
            yield top_k.found()

        return _top_k_per_query(self.rows.mapInArrow(scan_partition, SCORED_SCHEMA), k)

    def budget_for(self, queries_df: DataFrame, k: int, recall: float) -> SearchBudget:
        """Estimate the budget needed to reach `recall` from up to `PILOT_QUERIES` sampled queries."""
        sample = _draw(queries_df, queries_df.count(), PILOT_QUERIES, seed=1).sort_by(
            "id"
        )
        ground_truth = self.exact_neighbours(
            to_numpy(sample["id"]), _to_scaled_matrix(sample), k
        )
        ground_truth = self.rows.join(
            broadcast(ground_truth), col("id") == col("vec_id")
        ).toArrow()
        if not len(ground_truth):
            return SearchBudget(0, 0)
        sample = sample.take(
            to_numpy(sample["id"]).searchsorted(to_numpy(ground_truth["query_id"]))
        )
        branches, cells = self.trunk().homes(ground_truth)
        probe_orders = map(
            self.trunk().tree.search, _unit_vectors(_to_scaled_matrix(sample))
        )
        branch_ranks = np.array(list(map(indexOf, probe_orders, branches))) + 1
        num_branches = int(
            np.quantile(branch_ranks, 1 - TRUNK_LOSS * (1 - recall), method="higher")
        )

        probes = sample.append_column("wanted", ground_truth["id"]).append_column(
            "cell", pa.array(cells)
        )
        probes = self.rows.sparkSession.createDataFrame(
            probes.filter(branch_ranks <= num_branches)
        )
        required_rows = sorted(
            self._in_cells(
                probes, _compute_required_rows, "n long", len(ground_truth)
            ).collect()
        )
        return SearchBudget(
            num_branches, required_rows[: math.ceil(recall * len(ground_truth))][-1].n
        )

    def _in_cells(
        self, probes_df: DataFrame, func: Callable, schema: str, probes_per_lane: int
    ) -> DataFrame:
        """Apply `func` to each probed `IndexCell` and the queries routed to it.

        To limit skew, a hot cell's queries are salted into lanes and its rows replicated to each.
        """
        get_top_tree = self.trunk
        build_cell = self.grow_cell

        def assign_cells(batches):
            for batch in filter(len, batches):
                yield batch.append_column(
                    "cell", pa.array(get_top_tree().homes(batch)[1])
                )

        num_lanes = ceil(F.count("*") / probes_per_lane).alias("lanes")
        lanes_df = materialize(probes_df.groupBy("cell").agg(num_lanes))
        size_bytes = 32 * get_top_tree().first_cells[-1]

        def group_by_lane(df, lane):
            df = lookup_join(df, lanes_df, ["cell"], size_bytes).dropna(subset="lanes")
            df = df.withColumn("lane", lane).withColumn(
                "lane", col("lane").cast("long")
            )
            return df.toDF(*df.columns).groupBy("cell", "lane")

        assigned_df = self.rows.mapInArrow(
            assign_cells, f"{self.rows.schema.toDDL()}, cell long"
        )
        grouped_rows = group_by_lane(assigned_df, explode_range(col("lanes")))
        grouped_probes = group_by_lane(
            probes_df, uniform_int(col("lanes"), "lanes", 0, "id")
        )
        cogrouped = grouped_rows.cogroup(grouped_probes)
        return cogrouped.applyInArrow(
            lambda rows, probes: func(build_cell(rows), probes), schema
        )


def search_all(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 5,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Run `ForestIndex.search` with a separate index for each vector dimension in the queries.

    Cosine similarity is undefined across dimensions, so a query only matches vectors of its own.
    """
    column_kwargs = {"key": key, "vector": vector}
    dim_col = size(column(vector))
    dims = (
        filter_valid_vectors(queries_df, key, vector)
        .select(size("vector"))
        .distinct()
        .collect()
    )
    result_df = create_local_dataframe(vectors_df.sparkSession, [], RANKED_SCHEMA)
    for (dim,) in sorted(dims):
        index = ForestIndex.build(vectors_df.filter(dim_col == dim), **column_kwargs)
        result_df = result_df.union(index.search(queries_df, k, **column_kwargs))
    return result_df


class _TopKAccumulator:
    """Tracks the `k` nearest rows seen so far for each query in a batch."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.query_ids = ids
        self.vectors = vectors
        self.norms = _norms(vectors)
        self.k = k
        self.ids = np.zeros((len(ids), k), np.int64)
        self.scores = np.full((len(ids), k), -np.inf)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score rows against the queries at `query_indices` and update their top `k`."""
        norms = _norms(vectors)
        block_size = SCORES_PER_BLOCK // len(ids) + 1
        for block in (
            query_indices[i : i + block_size]
            for i in range(0, len(query_indices), block_size)
        ):
            # Unlike matmul, einsum rounds the same at every position, so duplicates tie exactly.
            scores = np.einsum("qd,nd->qn", self.vectors[block], vectors)
            scores /= self.norms[block, None] * norms
            scores[self.query_ids[block, None] == ids] = -np.inf
            can_improve = scores.max(axis=1) >= self.scores[block, -1]
            block = block[can_improve]
            scores = scores[can_improve]
            kth = -min(self.k, len(ids))
            in_top_k = (scores >= np.partition(scores, kth, axis=1)[:, [kth]]).any(
                axis=0
            )
            scores = scores[:, in_top_k]
            all_ids = np.hstack(
                [self.ids[block], np.broadcast_to(ids[in_top_k], scores.shape)]
            )
            scores = np.hstack([self.scores[block], scores])
            order = np.lexsort((all_ids, -scores))[:, : self.k]
            self.ids[block] = np.take_along_axis(all_ids, order, axis=1)
            self.scores[block] = np.take_along_axis(scores, order, axis=1)

    def found(self) -> pa.RecordBatch:
        rows, ranks = np.nonzero(self.scores > -np.inf)
        columns = [
            self.query_ids[rows],
            self.ids[rows, ranks],
            self.scores[rows, ranks],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _compute_required_rows(cell: IndexCell, errands: pa.Table) -> pa.Table:
    """Count the cell rows each query must score to reach the neighbour in its `wanted` column."""
    target_rows = cell.ids.searchsorted(to_numpy(errands["wanted"]))
    counts = []
    for unit_query, row in zip(_unit_vectors(_to_scaled_matrix(errands)), target_rows):
        counts.append(
            1 + np.argmax(cell.candidates(unit_query, len(cell.ids), row) == row)
        )
    return pa.table({"n": pa.array(counts, pa.int64())})


def _top_k_per_query(scored_df: DataFrame, k: int) -> DataFrame:
    """Return the top `k` rows per query. Each task prunes its own rows before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = scored_df.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _draw(rows: DataFrame, count: int, sample_size: int, seed: int) -> pa.Table:
    """Collect a random sample of at most `sample_size` rows, independent of partitioning."""
    sample_df = rows.withColumn("draw", uniform("vectors", seed, "id"))
    sample_df = (
        sample_df.filter(col("draw") * count < 1.1 * sample_size)
        .orderBy("draw", "id")
        .limit(sample_size)
    )
    return sample_df.toArrow().drop_columns("draw")


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the vectors as doubles, scaled by exact powers of two so squaring cannot overflow."""
    vectors = to_numpy(rows["vector"]).astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, initial=0, keepdims=True))
    return np.ldexp(vectors, -exponents, out=vectors)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("nd,nd->n", vectors, vectors))


def _unit_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / _norms(vectors)[:, None]).astype(np.float32)
