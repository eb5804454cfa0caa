import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa

from pricelake.llm import near_duplicates, queries
from pricelake.llm.components import label_components
from pricelake.llm.minhash import MinHashScheme, estimate_similarity, sketch_distances
from pricelake.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.builders import (
    documents,
    random_text,
    random_words,
    table,
    with_conflicting_columns,
    split_words,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = split_words((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_duplicate_groups(
    texts: dict[int, str | None], width: int
) -> list[tuple]:
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    group_ids = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        n_shared = len(shingle_sets[left_id] & shingle_sets[right_id])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - n_shared
        ):
            min_id, max_id = sorted((group_ids[left_id], group_ids[right_id]))
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            group_ids[doc_id],
            group_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    ]


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"edit{rng.random()}" if position in edit_positions else word
        for position, word in enumerate(words)
    ]


def test_query_matches_brute_force(spark, small_dir, corpus_texts):
    expected = brute_force_duplicate_groups(corpus_texts, 4)
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(queries.near_duplicate_groups(spark, small_dir), expected)


def test_groups_match_brute_force_for_skewed_buckets_chains_and_edge_cases(spark):
    rng = random.Random(1)
    base_words = random_words("crowd", 120)
    cluster = [
        apply_random_edits(base_words, rng.randint(1, 5), rng) for _ in range(120)
    ]
    cluster += [apply_random_edits(words, 1, rng) for words in cluster[:40]]
    chain = [random_words("chain", 150)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 3, rng))
    threshold_words = random_words("limit", 104)
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "ONE two",
        "one\x0btwo",
        "É",
        "é",
        "a\u00a0b",
        "a b",
        "x " * 50,
        "x x x x",
    ]
    long_texts = [
        random_text("long", 200_000),
        random_text("long", 199_000),
        "y" * 300_000,
    ]
    texts = (
        [
            " ".join(words)
            for words in (
                *cluster,
                *chain,
                threshold_words[:103],
                threshold_words[:83],
                threshold_words[22:],
            )
        ]
        + edge_cases
        + long_texts
    )
    texts = dict(
        zip(
            rng.sample(range(-500, 500), len(texts) + 200),
            texts + [random_text("copy", 30)] * 200,
        )
    )
    groups_df = group_near_duplicates(
        documents(spark, texts), width=4, tile_bytes=30_000
    )
    assert_same_rows(groups_df, brute_force_duplicate_groups(texts, 4))


def test_shared_passage_does_not_trigger_tiled_comparison(spark, monkeypatch):
    texts = {
        doc_id: f"{random_text('passage', 75)} {random_text(doc_id, 25)}"
        for doc_id in range(300)
    }
    original_tiles = near_duplicates._tiles
    row_counts = []

    def tiles_spy(members, *args):
        row_counts.append(members.count())
        return original_tiles(members, *args)

    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    assert group_near_duplicates(documents(spark, texts)).filter(
        "kept"
    ).count() == 300 and row_counts == [0]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(1, 40)
    rows = [
        (3, text),
        (2, text.upper()),
        (2, text.upper()),
        (None, text),
        (5, None),
        (6, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "digest", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (2, "mine"),
        (5, "mine"),
        (6, "mine"),
    ]


def test_empty_input_produces_no_groups(spark):
    assert collect_sorted_rows(group_near_duplicates(documents(spark, {}))) == []


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    rng = random.Random(2)
    base_words = random_words(2, 1000)
    texts = [
        " ".join(apply_random_edits(base_words, n_edits, rng)) for n_edits in range(25)
    ]
    sketches = np.array(
        MinHashScheme().sign(pa.array(texts)).field("sketch").to_pylist()
    )
    shingle_sets = [shingle_set(text, 5) for text in texts]
    exact_jaccard = [
        len(shingles & shingle_sets[0]) / len(shingles | shingle_sets[0])
        for shingles in shingle_sets
    ]
    assert (
        np.abs(
            estimate_similarity(sketch_distances(sketches[0], sketches)) - exact_jaccard
        ).mean()
        < 0.02
    )


def test_connected_components_span_multiple_partitions(spark):
    edges = table(
        spark,
        "one long, other long",
        [(node, node + 1) for node in range(60) if node != 39],
    )
    expected = [(node, 0 if node < 40 else 40) for node in range(61)]
    assert collect_sorted_rows(label_components(edges, links_per_task=20)) == expected
