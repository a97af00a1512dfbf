"""Exact top-k maximum inner product search, implemented as a Voronoi k-nearest-neighbour join.

Vectors are augmented with an extra coordinate that gives all data vectors the same norm and is
zero for queries. A higher inner product then means a smaller Euclidean distance, so the triangle
inequality applies:

1. Assign each query and data row to the Voronoi cell of its nearest pivot.
2. For each cell, compute the distances from the pivot to its farthest query and k nearest data rows.
3. Use these statistics to derive an upper bound on the kNN distance for each query cell.
4. Replicate each data row only to the groups of query cells for which it may be within that bound.
5. Multiply one query block by one data block in each task, then merge the top-k results.

The effectiveness of step 4 depends on the data. Uniformly distributed high-dimensional vectors
allow no pruning, in which case every query block is compared with all the data.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from dimsync.llm.batches import add_fields, list_array, sizes_to_offsets, struct_array
from dimsync.plans.small import collect_metadata
from dimsync.plans.staging import materialize, create_empty_dataframe

MAX_PIVOTS = 2048

_ROWS_PER_MATMUL = 256
# Margin, relative to the maximum norm, for rounding error when distances subtract squared terms.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SearchPartitioning:
    """Partitioning settings for the search. These do not affect the result.

    Pivots are sampled from the data. Their count defaults to the square root of the row count
    and is capped at ``MAX_PIVOTS``.
    """

    pivots: int | None = None
    queries_per_task: int = 32_768
    rows_per_task: int = 8192


def top_inner_products(
    queries_df: DataFrame,
    data_df: DataFrame,
    k: int,
    exclude_own: bool = False,
    partitioning: SearchPartitioning = SearchPartitioning(),
) -> DataFrame:
    """Return up to ``k`` top-scoring data rows per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and a numeric array ``vector``; other columns are ignored. Ranks
    start at 1, and ties go to the smaller id. ``exclude_own`` excludes self-matches by id.
    Integer vectors get exact scores, clipped to the long range; all others get double scores.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. For duplicate
    ids, the lexicographically smallest vector is used. Shorter vectors are zero-padded. If either
    input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    input_types = [
        df.schema["vector"].dataType.elementType for df in (queries_df, data_df)
    ]
    element_type = (
        "LONG"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "DOUBLE"
    )
    blocks_df = replicate_to_blocks(
        _prepare_vectors(queries_df, element_type),
        _prepare_vectors(data_df, element_type),
        k + exclude_own,
        partitioning,
    )

    def search_block(block: pa.Table) -> pa.Table:
        return _top_k_in_block(block, k + exclude_own)

    candidates_df = blocks_df.groupBy(
        "group", "query_block", "data_block"
    ).applyInArrow(search_block, f"query_id LONG, vec_id LONG, score {element_type}")
    if exclude_own:
        candidates_df = candidates_df.filter(col("query_id") != col("vec_id"))
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = candidates_df.withColumn("rank", row_number().over(rank_window))
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def replicate_to_blocks(
    queries_df: DataFrame, data_df: DataFrame, k: int, partitioning: SearchPartitioning
) -> DataFrame:
    """Replicate both inputs into blocks that co-locate each query with all its top-k candidates.

    Skewed groups, such as the cell of a very common vector, are hash-partitioned on both sides
    to keep blocks within the sizes set by ``partitioning``.
    """
    spark = data_df.sparkSession
    data_count, dim, max_norm = _compute_vector_stats(data_df)
    query_count, query_dim, max_query_norm = _compute_vector_stats(queries_df)
    if not data_count or not query_count:
        vector_type = data_df.schema["vector"].dataType.simpleString()
        key_schema = "group INT, query_block INT, data_block INT"
        return create_empty_dataframe(
            spark, f"{key_schema}, is_query BOOLEAN, vec_id LONG, vector {vector_type}"
        )

    dim = max(dim, query_dim)
    num_pivots = min(partitioning.pivots or math.isqrt(data_count), MAX_PIVOTS)
    sample = (
        data_df.orderBy(xxhash64("vec_id")).limit(num_pivots).select("vector").toArrow()
    )
    pivots = _augment_vectors(
        _to_matrix(sample["vector"].combine_chunks(), dim), max_norm
    )
    data_df = materialize(_assign_cells(data_df, pivots, max_norm))
    queries_df = materialize(_assign_cells(queries_df, pivots, None))

    cell_stats_df = queries_df.groupBy("cell").agg(
        count("*").alias("size"), F.max("distance")
    )
    query_cells, cell_sizes, cell_radii = map(
        np.array, zip(*sorted(collect_metadata(cell_stats_df, "cells")))
    )
    pivot_distances = _pairwise_distances(pivots[query_cells], pivots)
    knn_bounds = _knn_distance_bounds(
        data_df, k, pivot_distances, cell_radii
    ) + _TOLERANCE * max(max_norm, max_query_norm)
    groups = _group_cells(
        pivot_distances[:, query_cells], cell_sizes, partitioning.queries_per_task
    )
    # A row closer than this to its own pivot is too far from every query in the group.
    pruning_thresholds = np.full((groups.max() + 1, len(pivots)), np.inf)
    np.minimum.at(
        pruning_thresholds, groups, pivot_distances - (cell_radii + knn_bounds)[:, None]
    )

    cell_to_group = np.zeros(len(pivots), int)
    cell_to_group[query_cells] = groups
    queries_df = queries_df.withColumn("group", _lookup_by_index(cell_to_group, "cell"))
    data_df = data_df.withColumn(
        "group", explode(_find_candidate_groups(data_df, pruning_thresholds))
    )
    rows_per_group = np.zeros(len(pruning_thresholds), int)
    for group, row_count in collect_metadata(
        data_df.groupBy("group").count(), "groups"
    ):
        rows_per_group[group] = row_count
    num_query_blocks = _lookup_by_index(
        np.ceil(np.bincount(groups, cell_sizes) / partitioning.queries_per_task),
        "group",
    )
    num_data_blocks = _lookup_by_index(
        np.ceil(np.maximum(rows_per_group, 1) / partitioning.rows_per_task), "group"
    )

    def hash_to_block(num_blocks: Column) -> Column:
        return pmod(F.hash("vec_id"), num_blocks)

    def explode_blocks(num_blocks: Column) -> Column:
        return explode(sequence(lit(0), num_blocks - 1))

    def assign_blocks(
        df: DataFrame, query_block: Column, data_block: Column, is_query: bool
    ) -> DataFrame:
        keys = "group", query_block.alias("query_block"), data_block.alias("data_block")
        return df.select(*keys, lit(is_query).alias("is_query"), "vec_id", "vector")

    query_blocks_df = assign_blocks(
        queries_df,
        hash_to_block(num_query_blocks),
        explode_blocks(num_data_blocks),
        True,
    )
    return query_blocks_df.unionByName(
        assign_blocks(
            data_df,
            explode_blocks(num_query_blocks),
            hash_to_block(num_data_blocks),
            False,
        )
    )


def _prepare_vectors(df: DataFrame, element_type: str) -> DataFrame:
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return materialize(
        df.filter(col("vec_id").isNotNull() & is_finite)
        .select(
            col("vec_id").cast("long"), col("vector").cast(f"ARRAY<{element_type}>")
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.agg(count("*"), F.max(size("vector")), sqrt(F.max(squared_norm))).first()


def _assign_cells(
    df: DataFrame, pivots: np.ndarray, target_norm: float | None
) -> DataFrame:
    """Add each row's nearest pivot as ``cell``, along with its ``distance`` to that pivot."""
    pivots_bc = df.sparkSession.sparkContext.broadcast(pivots)

    @arrow_udf("cell INT, distance DOUBLE")
    def find_nearest_pivot(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), _ROWS_PER_MATMUL):
                points = _to_matrix(
                    vectors[start : start + _ROWS_PER_MATMUL],
                    pivots_bc.value.shape[1] - 1,
                )
                distances = _pairwise_distances(
                    _augment_vectors(points, target_norm), pivots_bc.value
                )
                cells = distances.argmin(axis=1).astype(np.int32)
                yield struct_array(cell=cells, distance=distances.min(axis=1))

    return add_fields(df, find_nearest_pivot("vector"))


def _knn_distance_bounds(
    data_df: DataFrame, k: int, between: np.ndarray, cell_radii: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the ``k``-th nearest neighbour distance for each query cell."""
    distance_window = Window.partitionBy("cell").orderBy("distance")
    nearest_rows = (
        data_df.select(
            "cell", "distance", row_number().over(distance_window).alias("place")
        )
        .filter(col("place") <= k)
        .toArrow()
    )
    if nearest_rows.num_rows < k:
        return np.full(len(cell_radii), np.inf)
    cells = nearest_rows["cell"].to_numpy()
    distances = nearest_rows["distance"].to_numpy()
    return cell_radii + [
        np.partition(pivot_distances[cells] + distances, k - 1)[k - 1]
        for pivot_distances in between
    ]


def _group_cells(
    between: np.ndarray, cell_sizes: np.ndarray, capacity: int
) -> np.ndarray:
    """Assign neighbouring query cells to groups of about ``capacity`` queries each."""
    groups = np.full(len(cell_sizes), -1)
    while len(unassigned := np.flatnonzero(groups < 0)):
        nearest_cells = unassigned[
            np.argsort(between[unassigned[0], unassigned], kind="stable")
        ]
        num_cells = np.searchsorted(
            np.cumsum(cell_sizes[nearest_cells]), capacity, "right"
        )
        groups[nearest_cells[: max(num_cells, 1)]] = groups.max() + 1
    return groups


def _find_candidate_groups(
    data_df: DataFrame, pruning_thresholds: np.ndarray
) -> Column:
    # The broadcast is bounded by MAX_PIVOTS groups x MAX_PIVOTS cells.
    thresholds_bc = data_df.sparkSession.sparkContext.broadcast(
        pruning_thresholds.T.copy()
    )

    @arrow_udf("ARRAY<INT>")
    def find_groups(cells: pa.Array, distances: pa.Array) -> pa.Array:
        rows = zip(cells.to_numpy(), distances.to_numpy())
        group_ids = [
            np.flatnonzero(thresholds_bc.value[cell] <= distance)
            for cell, distance in rows
        ]
        return list_array(
            sizes_to_offsets(list(map(len, group_ids))),
            np.concatenate(group_ids).astype(np.int32),
        )

    return find_groups("cell", "distance")


def _top_k_in_block(block: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("vec_id")
    vectors = block["vector"].combine_chunks()
    points = _to_matrix(vectors, vectors.value_lengths().to_numpy().max())
    ids = block["vec_id"].to_numpy()
    is_query = block["is_query"].to_numpy()
    query_ids = ids[is_query]
    queries = points[is_query]
    data_ids, data = ids[~is_query], points[~is_query]
    k = min(k, len(data))
    results = [(ids[:0], ids[:0], np.zeros(0, points.dtype))]
    for start in range(0, len(queries) if k else 0, _ROWS_PER_MATMUL):
        scores = _inner_products(queries[start : start + _ROWS_PER_MATMUL], data)
        kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
        is_higher = scores > kth_score
        is_tied = scores == kth_score
        remaining_slots = k - is_higher.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            is_higher | is_tied & (is_tied.cumsum(axis=1) <= remaining_slots)
        )
        results.append(
            (query_ids[start + rows], data_ids[columns], scores[rows, columns])
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _inner_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integers use the fast float64 path only when it is exact."""
    left = queries.astype(np.float64)
    right = data.astype(np.float64)
    score_bound = (
        np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
    )
    if queries.dtype.kind == "f" or score_bound < 2**52:
        return (left @ right.T).astype(queries.dtype)
    exact_scores = queries.astype(object) @ data.astype(object).T
    return np.clip(exact_scores, -(2**63), 2**63 - 1).astype(np.int64)


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _augment_vectors(points: np.ndarray, target_norm: float | None) -> np.ndarray:
    """Append a coordinate that brings each norm to ``target_norm``, or zero if that is None."""
    points = points.astype(np.float64)
    squared_residual = (target_norm or 0) ** 2 - np.square(points).sum(axis=1)
    return np.column_stack([points, np.sqrt(np.maximum(squared_residual, 0))])


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norm_sums = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(
        axis=1
    )
    return np.sqrt(np.maximum(squared_norm_sums - 2 * left @ right.T, 0))


def _lookup_by_index(values: np.ndarray, index_col: str) -> Column:
    return expr(f"array({', '.join(str(int(value)) for value in values)})")[
        col(index_col)
    ]
