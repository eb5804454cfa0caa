import pyarrow as pa

import corpus_pipeline
from pricelake.llm.jobs import materialize
from pricelake.llm.queries import load_tokenizer
from tests.comparing import collect_sorted_rows
from tests.llm.builders import table, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_TEXTS_SQL = """
SELECT text FROM documents JOIN labels USING (doc_id)
WHERE quality = 1 AND n_chars > 1500 AND NOT regexp_matches(text, '[0-9]')
    AND NOT EXISTS (FROM benchmark WHERE contains(documents.text, benchmark.text))
QUALIFY row_number() OVER (PARTITION BY lang ORDER BY doc_id) = 1 ORDER BY lang
"""


def test_each_stage_affects_only_targeted_documents(spark, small_dir, corpus_sql):
    clean, contaminated, pii_text = [
        text for (text,) in corpus_sql.execute(CLEAN_TEXTS_SQL).fetchall()
    ][:3]
    (benchmark_item,) = corpus_sql.execute("SELECT min(text) FROM benchmark").fetchone()
    # The email address and the corrupted text are synthetic.
    texts = [
        clean,
        clean.upper().replace(" ", "!! "),
        f"{clean} more",
        f"{contaminated} {benchmark_item}",
        f"{pii_text} a@mail.example",
    ]
    rows = [
        (doc_id, text, None, None, len(text))
        for doc_id, text in [*enumerate(texts), (0, clean)]
    ]
    docs = input_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows),
        "score",
        "kept",
        "spans",
        "decoded",
        "odd.name",
    )
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, small_dir))
        assert docs.dtypes == input_df.dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    assert doc_ids_by_stage == [[0, 0, 2, 3, 4], [0, 3, 4], [0, 4], [0, 4]]

    expected_texts = [clean, f"{pii_text} [EMAIL]"]
    assert collect_sorted_rows(docs, "doc_id", "text", "n_chars") == [
        (0, clean, len(clean)),
        (4, expected_texts[1], len(expected_texts[1])),
    ]
    encoded = (
        corpus_pipeline.encode_tokens(spark, docs, small_dir)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        load_tokenizer()
        .decode(pa.array([row.token_ids for row in encoded]))
        .cast(pa.string())
        .to_pylist()
        == expected_texts
    )


def test_stages_after_quality_filter_keep_null_and_empty_texts(spark, small_dir):
    docs = table(
        spark, DOCUMENTS_SCHEMA, [(1, None, None, None, None), (2, "", "en", "a", 0)]
    )
    assert corpus_pipeline.filter_by_quality(spark, docs, small_dir).count() <= 2
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = materialize(stage(spark, docs, small_dir))
    assert collect_sorted_rows(docs, "doc_id", "n_tokens", "round_trip_ok") == [
        (1, 0, True),
        (2, 0, True),
    ]


def test_empty_dataset_returns_empty_result(spark, corpus_sql, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        corpus_sql.execute(f"COPY (FROM {name} LIMIT 0) TO '{tmp_path}/{name}.parquet'")
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
