"""Exact top-k search by inner product, with no-random-access aggregation (Fagin, Lotem and Naor, 2001)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from pricelake.llm.arrays import is_run_start, to_matrix
from pricelake.llm.jobs import compute_num_partitions, repartition_by_keys

# Scan depths, as fractions of the list length, at which the score bounds are updated.
CHECKPOINTS = (1 / 16, 1 / 4, 1 / 2, 7 / 8, 1)
QUERY_BATCH_SIZE = 128
MAX_EXACT_DOUBLE = 2**53
MAX_COMPONENT = 2**53
WIDE_INTEGER_TYPE = pa.decimal128(38, 0)


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x). Null if the vector is null or any component is null or not finite."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 4096,
    block_queries: int = 16384,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, excluding the query's own id.

    Both inputs have ``vec_id`` and ``vector``, an integer array. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``. Ties go to the smaller id. A task searches one shard of about ``shard_rows``
    candidates for one block of about ``block_queries`` queries, and the per-shard results are merged.

    Rows with a null id, vector or component, or a component above 2**53 in magnitude, are dropped. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded. A score
    that overflows a long is ranked exactly and returned as null. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    n_shards = compute_num_partitions(
        candidates.sparkSession, candidates.count(), shard_rows
    )
    n_blocks = max(math.ceil(queries.count() / block_queries), 1)

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed = df.withColumn(
            bucket_col, pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        return repartition_by_keys(replicated, "shard", "block").groupBy(
            "shard", "block"
        )

    shard_results = (
        partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(
            partition_and_replicate(candidates, "shard", n_shards, "block", n_blocks)
        )
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k),
            "query_id long, vec_id long, score dec(38)",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = shard_results.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked.select(
        "query_id", "rank", "vec_id", col("score").try_cast("long").alias("score")
    )


def no_random_access(
    items: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each query's top ``k`` items, unordered, and the depth at which its scan stopped.

    Every dimension is a list sorted by value, scanned in descending order for a positive weight and ascending
    for a negative one. A query stops once only ``k`` items have an upper bound that reaches the k-th best
    lower bound. Scores are scaled to leave room for a tie-breaker that favours the earlier row.
    """
    weights = np.maximum(np.hstack([queries, -queries]), 0) * len(items)
    tie_breaker = np.arange(len(items))[::-1].astype(items.dtype)
    top_indices = np.zeros((len(queries), k), np.int64)
    depths = np.zeros(len(queries), np.int64)
    for depth, min_values, max_values in _scan_sorted_lists(np.hstack([items, -items])):
        active_queries = np.flatnonzero(depths == 0)
        for batch in np.array_split(
            active_queries, math.ceil(len(active_queries) / QUERY_BATCH_SIZE)
        ):
            lower = weights[batch] @ min_values.T + tie_breaker
            upper = weights[batch] @ max_values.T + tie_breaker
            can_qualify = upper >= np.partition(lower, -k, axis=1)[:, [-k]]
            is_done = np.count_nonzero(can_qualify, axis=1) == k
            top_indices[batch[is_done]] = np.nonzero(can_qualify[is_done])[1].reshape(
                -1, k
            )
            depths[batch[is_done]] = depth
        if depths.all():
            break
    return top_indices, depths


def _scan_sorted_lists(
    values: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scan each column in descending order, yielding the depth and each value's lower and upper bounds per checkpoint."""
    order = np.argsort(-values, axis=0)
    sorted_lists = np.take_along_axis(values, order, axis=0)
    columns = np.arange(values.shape[1])
    min_values = np.tile(sorted_lists[-1], (len(sorted_lists), 1))
    is_read = np.zeros(values.shape, bool)
    depth = 0
    for next_depth in sorted(
        {math.ceil(fraction * len(sorted_lists)) for fraction in CHECKPOINTS}
    ):
        entries = order[depth:next_depth], columns
        min_values[entries], is_read[entries], depth = (
            sorted_lists[depth:next_depth],
            True,
            next_depth,
        )
        yield depth, min_values, np.where(is_read, min_values, sorted_lists[depth - 1])


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    is_in_range = forall("vector", lambda x: x.between(-MAX_COMPONENT, MAX_COMPONENT))
    return vectors.filter(col("vec_id").isNotNull() & is_in_range)


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(block) or not len(shard):
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": WIDE_INTEGER_TYPE}
        ).empty_table()
    (query_ids, queries), (item_ids, items) = _deduplicate_vectors_by_id(
        block
    ), _deduplicate_vectors_by_id(shard)
    n_shared_dims = min(queries.shape[1], items.shape[1])
    # Use doubles for speed while every bound is exactly representable; otherwise fall back to Python integers.
    max_abs_score = (
        int(np.abs(queries).max(initial=0))
        * int(np.abs(items).max(initial=0))
        * n_shared_dims
    )
    dtype = (
        np.float64 if (max_abs_score + 1) * len(items) < MAX_EXACT_DOUBLE else object
    )
    queries, items = queries[:, :n_shared_dims].astype(dtype), items[
        :, :n_shared_dims
    ].astype(dtype)

    top_indices, _ = no_random_access(items, queries, min(k + 1, len(items)))
    scores = np.column_stack(
        [(items[rows] * queries).sum(axis=1) for rows in top_indices.T]
    )
    query_idx, match_idx = np.nonzero(item_ids[top_indices] != query_ids[:, None])
    decimal_scores = pa.array(
        [int(score) for score in scores[query_idx, match_idx]], WIDE_INTEGER_TYPE
    )
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": item_ids[top_indices[query_idx, match_idx]],
            "score": decimal_scores,
        }
    )


def _deduplicate_vectors_by_id(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest vector for each."""
    matrix = np.column_stack(
        [rows["vec_id"].to_numpy(), to_matrix(rows["vector"], width=1)]
    )
    matrix = matrix[np.lexsort(matrix.T[::-1])]
    matrix = matrix[is_run_start(matrix[:, 0])]
    return matrix[:, 0], matrix[:, 1:]
