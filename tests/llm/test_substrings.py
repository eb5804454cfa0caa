import random

import numpy as np

from pricelake.llm import queries
from pricelake.llm.count_min import CountMinSketch, pack_keys, unpack_keys
from pricelake.llm.substrings import remove_duplicate_substrings
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.builders import (
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_deduplicate_substrings(
    texts: dict[int, str | None], width: int
) -> list[tuple]:
    seen, results = set(), []
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append((doc_id, remaining_words, len(words), len(removed_positions)))
    return results


def test_query_matches_reference_sql(spark, small_dir, corpus_sql):
    assert (
        assert_matches_sql(
            queries.repeated_passages(spark, small_dir), corpus_sql, "repeated_passages"
        )
        > 0
    )


def test_removes_all_duplicates_across_blocks_and_shards(spark):
    rng = random.Random(1)
    shared_passage = random_text("common", 12)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 30))) for _ in range(100)]
    texts += [
        f"{random_text(seed, 9)}\n{shared_passage}\t{random_text(-seed, 3)}"
        for seed in range(150)
    ]
    texts += [
        None,
        "",
        " \n ",
        "x " * 500,
        "A B C D A",
        "z" * 200_000,
        random_text("long", 100_000) * 2,
    ]
    texts = dict(zip(rng.sample(range(-300, 300), len(texts)), texts))
    deduplicated_df = remove_duplicate_substrings(
        documents(spark, texts), width=5, block_bytes=50_000, shard_bytes=100_000
    )
    assert [
        (doc_id, split_words(text), *counts)
        for doc_id, text, *counts in collect_sorted_rows(deduplicated_df)
    ] == brute_force_deduplicate_substrings(texts, 5)


def test_preserves_whitespace_and_handles_edge_case_rows(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\n\na  b c y\tz"),
        (None, "x a b"),
        (3, None),
    ]
    deduplicated_df = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows), "block", "n_words"), width=3
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (1, "a b c", 3, 0),
        (2, "x\n\ny\tz", 6, 3),
        (3, "", 0, 0),
    ]


def test_empty_input_returns_empty_result(spark):
    assert collect_sorted_rows(remove_duplicate_substrings(documents(spark, {}))) == []


def test_count_min_sketch_never_underestimates_despite_collisions():
    keys = np.sort(np.random.default_rng(1).integers(0, 3000, 5000)).astype(np.uint32)
    sketch = CountMinSketch(width=500)
    for batch in np.array_split(keys, 7):
        sketch.add(unpack_keys(pack_keys(batch)))
    distinct_keys, counts = np.unique(keys, return_counts=True)
    assert (sketch.estimate(distinct_keys) >= counts).all()
