import random

import numpy as np
from pyspark.sql.functions import col

from pricelake.llm import queries
from pricelake.llm.top_k import no_random_access, quantize, search
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.builders import table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def test_query_matches_reference_sql(spark, small_dir, corpus_sql):
    assert (
        assert_matches_sql(
            queries.nearest_vectors(spark, small_dir), corpus_sql, "nearest_vectors"
        )
        > 0
    )


def test_search_matches_brute_force_for_ties_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    vectors = {
        vec_id: [rng.randint(-2, 2) for _ in range(6)] for vec_id in range(-20, 200)
    }
    vectors |= {vec_id: [2, 2, 2, 0, 0, -1] for vec_id in range(200, 300)}
    vectors |= {
        300: [0] * 6,
        310: [],
        320: [5],
        330: [1] * 5000,
        340: [2**30, 1],
        350: [2**30, 2],
    }
    invalid_rows = [(360, None), (370, [1, None]), (None, [9] * 6)]
    df = with_conflicting_columns(
        table(
            spark, VECTORS_SCHEMA, [*vectors.items(), (7, vectors[7]), *invalid_rows]
        ),
        "shard",
        "score",
    )
    result_df = search(
        df.filter("vec_id % 10 = 0"), df, k=5, shard_rows=25, block_queries=12
    )
    assert_same_rows(
        result_df,
        brute_force_top_k(
            vectors, [vec_id for vec_id in vectors if vec_id % 10 == 0], 5
        ),
    )


def test_search_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    df = table(spark, VECTORS_SCHEMA, [(1, [1, 2]), (2, [-3, 1])])
    assert collect_sorted_rows(search(df, df, k=5)) == [(1, 1, 2, -1), (2, 1, 1, -1)]
    assert (
        collect_sorted_rows(search(df, df.limit(0), k=5))
        == collect_sorted_rows(search(df.limit(0), df, k=5))
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    embeddings = [[0.5, -0.001], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = table(spark, "vec_id long, embedding array<float>", enumerate(embeddings))
    assert [row[0] for row in df.select(quantize(col("embedding"), 256)).collect()] == [
        [128, -1]
    ] + [None] * 4


def test_scan_stops_early_when_remaining_items_cannot_reach_top_k():
    items = np.random.default_rng(1).integers(0, 10, (1000, 4)).astype(float)
    items[[17, 400]] = 100
    top_indices, depths = no_random_access(items, np.array([[1.0, 2, 3, 4]]), k=2)
    assert top_indices.tolist() == [[17, 400]] and depths[0] < 100
