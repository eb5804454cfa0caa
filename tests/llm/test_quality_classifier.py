import zlib
from itertools import combinations

import numpy as np

from pricelake.llm import quality, queries
from pricelake.llm.factorisation import FactorisationMachine, SparseRows
from tests.comparing import collect_sorted_rows
from tests.llm.builders import documents, random_text, table, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels_without_leakage(
    spark, small_dir, corpus_sql, tmp_path
):
    labels = dict(corpus_sql.execute("SELECT doc_id, quality FROM labels").fetchall())
    scored_rows = collect_sorted_rows(queries.quality_scores(spark, small_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, _, _ in scored_rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in scored_rows
    )
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in labels
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct) > 0

    held_out_ids = [doc_id for doc_id, held_out, _, _ in scored_rows if held_out]
    perturbation_queries = {
        "labels": f"SELECT * REPLACE (if(doc_id IN {held_out_ids}, 1 - quality, quality) AS quality) FROM labels",
        "documents": "SELECT * REPLACE ('xx' AS lang, 'elsewhere' AS source) FROM documents ORDER BY text",
    }
    for name, query in perturbation_queries.items():
        corpus_sql.execute(f"COPY ({query}) TO '{tmp_path}/{name}.parquet'")
    assert (
        collect_sorted_rows(queries.quality_scores(spark, str(tmp_path))) == scored_rows
    )


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(0.3, rng.normal(size=6), rng.normal(size=(3, 6)))
    values = rng.normal(size=6)
    weighted_factors = model.factors * values
    margin = (
        0.3
        + model.weights @ values
        + sum(
            weighted_factors[:, i] @ weighted_factors[:, j]
            for i, j in combinations(range(6), 2)
        )
    )
    probabilities = model.probabilities(
        SparseRows(np.arange(6), values, np.array([0, 6, 6]))
    )
    assert np.allclose(probabilities, 1 / (1 + np.exp([-margin, -0.3])))


def test_learns_nonlinear_interaction_between_words_and_metadata(spark):
    rows = [
        (n, f"{'recipe' if n % 2 else 'lemmas'} {random_text(n, 2)}", "ab"[n // 2 % 2])
        for n in range(600)
    ]
    docs = table(spark, "doc_id long, text string, site string", rows)
    model = quality.train(
        docs,
        table(spark, LABELS_SCHEMA, [(n, int(n % 4 in (0, 3))) for n in range(400)]),
        ["site"],
    )
    filtered_rows = collect_sorted_rows(
        quality.filter_by_score(docs.filter("doc_id >= 400"), model), "doc_id"
    )
    assert filtered_rows == [(n,) for n in range(400, 600) if n % 4 in (0, 3)]


def test_edge_case_rows_are_scored_and_identical_texts_score_equally(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, "word"),
        (4, "word"),
        (None, "word"),
        (5, random_text(5, 300_000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + [(6, "#" * 500_000)]), "score", "label", "order"
    )
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(1, 0), (4, 1), (4, 0), (5, 1), (6, None), (None, 1), (99, 1)],
    )
    model = quality.train(docs, labels, steps=5)
    scores = [
        score
        for _, score in collect_sorted_rows(
            quality.score(docs, model), "doc_id", "score"
        )
    ]
    assert len(scores) == 8 and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[3] == scores[4] == scores[7]
    assert (
        quality.filter_by_score(docs, model, threshold=0)
        .filter("score = 'mine'")
        .count()
        == 8
    )
    assert collect_sorted_rows(quality.score(docs.limit(0), model)) == []


def test_score_is_one_half_when_training_sample_is_empty(spark):
    docs = documents(spark, {1: "some text"})
    labels = table(spark, LABELS_SCHEMA, [(1, 1)])
    for model in (
        quality.train(docs, labels.limit(0)),
        quality.train(docs, labels, max_entries=3),
    ):
        assert collect_sorted_rows(quality.score(docs, model), "score") == [(0.5,)]
