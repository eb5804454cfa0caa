"""Tests for benchmark decontamination. The benchmark questions defined here are synthetic."""

import re

from pricelake.llm import queries
from pricelake.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.builders import documents, random_text, table, with_conflicting_columns

ITEMS_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{} walks {} {} to the old mill while {} rides along the river. How much longer does {} need for {} {}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "12", "miles", "Ann", "Tom", "3.5", "miles"
)


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, small_dir, corpus_sql, corpus_texts
):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text)
        for (text,) in corpus_sql.execute("SELECT text FROM benchmark").fetchall()
    ]
    expected = [
        (doc_id, sum(item in normalize(text) for item in items))
        for doc_id, text in corpus_texts.items()
    ]
    assert any(n_items for _, n_items in expected)
    assert_same_rows(
        queries.benchmark_leaks(spark, small_dir).select("doc_id", "n_items"), expected
    )


def test_detects_consistently_substituted_numbers_names_and_units(spark):
    texts = {
        1: f"{random_text(1, 50)} {ORIGINAL_QUESTION} {random_text(2, 50)}",
        2: ORIGINAL_QUESTION.upper().replace(" ", "!!\n"),
        3: QUESTION_TEMPLATE.format(
            "Priya", "seven", "km", "Luis", "Priya", "1,200", "km"
        ),
        4: QUESTION_TEMPLATE.format("Priya", "7", "km", "Luis", "Luis", "9", "km"),
        5: QUESTION_TEMPLATE.format("Priya", "7", "km", "Luis", "Priya", "9", "hours"),
        6: QUESTION_TEMPLATE.format("Kim", "7", "km", "Kim", "Kim", "9", "km"),
        7: ORIGINAL_QUESTION.replace("along", "slowly along"),
        8: " ".join(ORIGINAL_QUESTION.split()[:12]),
        9: " ".join(ORIGINAL_QUESTION.split()[:13]),
        10: "Tom Ann 12 miles " * 10,
    }
    leaks = find_leaks(
        documents(spark, texts), table(spark, ITEMS_SCHEMA, [(7, ORIGINAL_QUESTION)])
    )
    expected = [
        (1, 1.0, False),
        (2, 1.0, False),
        (3, 1.0, True),
        (7, 1.0, False),
        (9, 13 / 23, False),
    ]
    assert_same_rows(leaks.select("doc_id", "coverage", "reparameterised"), expected)


def test_slot_values_can_differ_in_word_count(spark):
    multiword_variant = QUESTION_TEMPLATE.format(
        "Mary Ann Li",
        "twenty-five",
        "km",
        "Mr. Roy",
        "Mary Ann Li",
        "two hundred ten",
        "km",
    )
    inconsistent_variant = QUESTION_TEMPLATE.format(
        "Mary Ann Li",
        "twenty-five",
        "km",
        "Mr. Roy",
        "Mary Jo Li",
        "two hundred ten",
        "km",
    )
    docs = documents(
        spark,
        {
            1: f"{random_text(1, 50)} {multiword_variant}",
            2: ORIGINAL_QUESTION,
            3: inconsistent_variant,
        },
    )
    leaks = find_leaks(docs, table(spark, ITEMS_SCHEMA, [(7, ORIGINAL_QUESTION)]))
    assert collect_sorted_rows(leaks, "doc_id", "coverage", "reparameterised") == [
        (1, 1.0, True),
        (2, 1.0, False),
    ]
    leaks = find_leaks(
        docs.filter("doc_id = 2"), table(spark, ITEMS_SCHEMA, [(8, multiword_variant)])
    )
    assert collect_sorted_rows(leaks, "doc_id", "coverage", "reparameterised") == [
        (2, 1.0, True)
    ]


def test_detects_reparameterised_questions_consisting_mostly_of_slots(spark):
    train_template = "A train travels {} miles in {} hours. How many miles does it travel in {} hours?"
    gift_template = (
        "{0} has {1} {2}. {3} gives {4} {5} {2}. How many {2} does {6} have?"
    )
    race_template = "{} ran {} km, {} {} km, {} {} km. Who won?"
    items = [
        train_template.format(120, 2, 5),
        gift_template.format("Tom", 5, "dollars", "Ann", "him", 3, "he"),
    ]
    items += [
        race_template.format("Tom", 5, "Ann", 3, "Bob", 4),
        train_template.format(120, 2, 5).upper(),
    ]
    variants = [
        train_template.format(300, 4, 7),
        gift_template.format("Priya", 9, "euros", "Luis", "her", 4, "she"),
    ]
    variants += [
        race_template.format("Kim", 8, "Luis", 9, "Priya", 2),
        train_template.format(300, 4, 7).upper(),
    ]
    inconsistent_variant = variants[1].replace("4 euros", "4 hours")
    leaks = find_leaks(
        documents(spark, enumerate([*variants, inconsistent_variant])),
        table(spark, ITEMS_SCHEMA, enumerate(items)),
    )
    assert collect_sorted_rows(leaks) == [(i, i, 1.0, True) for i in range(4)]


def test_slot_only_overlap_is_not_a_leak(spark):
    item = "The log reads: Tom 5 km, Ann 3 km, Bob 4 km, Eve 6 km and Joe 2 km. How far did they walk in all?"
    unrelated_text = (
        "Northby 12 km, Eastwick 30 km, Southam 41 km, Weston 7 km and Midford 9 km."
    )
    assert (
        collect_sorted_rows(
            find_leaks(
                documents(spark, {1: unrelated_text}),
                table(spark, ITEMS_SCHEMA, [(1, item)]),
            )
        )
        == []
    )


def test_handles_short_items_and_edge_case_rows(spark):
    short_item = "Who painted the blue harbour?"
    benchmark = table(
        spark,
        ITEMS_SCHEMA,
        [
            (1, short_item),
            (1, short_item),
            (2, "Yes."),
            (3, None),
            (4, ""),
            (None, ORIGINAL_QUESTION),
        ],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "Yes."),
        (3, "Yes."),
        (4, f"{random_text(1, 200_000)} {short_item}"),
        (5, short_item),
    ]
    rows += [
        (6, ORIGINAL_QUESTION * 300),
        (None, ORIGINAL_QUESTION),
        (7, "Who painted the blue door?"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "words", "key", "item_id")
    flagged_df = flag_contaminated(
        docs, with_conflicting_columns(benchmark, "start", "doc_id")
    )
    leaks = collect_sorted_rows(
        flagged_df.filter("contaminated"), "doc_id", "n_items", "item_id"
    )
    assert leaks == [(4, 1, 1), (5, 1, 1), (6, 1, None)]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(1,), (2,), (3,), (3,), (7,), (None,)]


def test_long_document_is_not_copied_per_match(spark):
    # Copying the document's 92,000 words for every matching window would take about 200 GB.
    docs = documents(spark, {1: f"{ORIGINAL_QUESTION} " * 4000})
    assert collect_sorted_rows(
        find_leaks(docs, table(spark, ITEMS_SCHEMA, [(7, ORIGINAL_QUESTION)]))
    ) == [(1, 7, 1.0, False)]


def test_empty_inputs_produce_no_leaks(spark):
    docs = documents(spark, {1: ORIGINAL_QUESTION})
    benchmark = table(spark, ITEMS_SCHEMA, [(1, ORIGINAL_QUESTION)])
    assert collect_sorted_rows(find_leaks(docs.limit(0), benchmark)) == []
    assert collect_sorted_rows(
        flag_contaminated(docs, benchmark.limit(0)), "doc_id", "contaminated"
    ) == [(1, False)]
