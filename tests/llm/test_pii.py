"""Tests for PII detection and redaction. All names, addresses and numbers here are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelake.llm import pii, queries
from pricelake.llm.crf import Graph, SkipChainField
from pricelake.llm.pii_examples import generate_synthetic_examples
from pricelake.llm.pii_patterns import find_pattern_spans
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.builders import documents, random_text, table, with_conflicting_columns

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PII_FRAGMENTS = [
    *"a_@.-+ (é0",
    "1.",
    "255.",
    "256",
    "007",
    "4111",
    "1111 ",
    "x@y.z",
    "+49 30",
    "4111111111111111",
]


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = re.sub("[^0-9]", "", candidate)
        luhn_digits = "".join(
            str(int(digit) * (1 + position % 2))
            for position, digit in enumerate(digits[::-1])
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def field(spark, small_dir):
    return pii.bootstrap(queries.read_table(spark, small_dir, "documents"))


def find_pii_matches(text: str, crf: SkipChainField) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end]) for kind, start, end in pii.find_spans([text], crf)[0]
    ]


def test_query_reports_all_pattern_spans_with_few_false_positives(
    spark, small_dir, corpus_texts
):
    rows = collect_sorted_rows(queries.personal_data(spark, small_dir))
    assert len(rows) == len(corpus_texts) and any(row[-1] for row in rows)
    n_docs_with_extra_spans = 0
    for doc_id, *counts, digest, spans in rows:
        expected = find_reference_spans(corpus_texts[doc_id])
        expected_serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected
        )
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(
            expected_serialized.encode()
        ).hexdigest() and spans.startswith(expected_serialized)
        n_docs_with_extra_spans += spans != expected_serialized
    assert n_docs_with_extra_spans <= 0.01 * len(rows)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), min_size=6, max_size=30).map("".join))
def test_pattern_spans_match_reference_implementation(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


def test_distant_mention_is_labelled_only_via_skip_edge(field):
    trailing_text = f"{random_text(1, 300)}. We liked Okafor a lot."
    assert find_pii_matches(trailing_text, field) == []
    assert (
        find_pii_matches(f"Then Dr. Okafor left. {trailing_text}", field)
        == [("name", "Okafor")] * 2
    )
    assert find_pii_matches(f"Then Dr. OKAFOR left. {trailing_text}", field) == [
        ("name", "OKAFOR"),
        ("name", "Okafor"),
    ]
    assert pii.find_spans(["Then Dr. Okafor left.", trailing_text], field)[1] == []


@pytest.mark.parametrize(
    "mention", ["Zölberg", "Zolberg", "Zoelberg", "Zo\u0308lberg", "Zölbergs"]
)
def test_label_propagates_to_spelling_variants_but_not_other_names(field, mention):
    trailing_text = f"{random_text(1, 300)}. We liked {mention} a lot."
    assert find_pii_matches(f"Then Dr. Zölberg left. {trailing_text}", field) == [
        ("name", "Zölberg"),
        ("name", mention),
    ]
    assert find_pii_matches(f"Then Dr. Zalberg left. {trailing_text}", field) == [
        ("name", "Zalberg")
    ]


@pytest.mark.parametrize(
    "text, names",
    [
        ("my name is john smith", ["john smith"]),
        ("hello, my name is john and i like trains.", ["john"]),
        ("Then Dr. Okafor left. I asked okafor about it.", ["Okafor", "okafor"]),
        ("then dr. okafor left. We liked Okafor a lot.", ["okafor", "Okafor"]),
        ("My name is محمد حسن.", ["محمد حسن"]),
        ("Then Dr. 王伟 left. We liked 王伟 a lot.", ["王伟", "王伟"]),
        ("Then Ẩnmi Ứngar said no.", ["Ẩnmi Ứngar"]),
        ("We drove to Okafor. We liked okafor a lot.", []),
        ("Please contact us today. The patient was well.", []),
    ],
    ids=range(9),
)
def test_detects_names_regardless_of_case_and_script(field, text, names):
    assert find_pii_matches(text, field) == [("name", name) for name in names]


def test_detects_name_that_is_also_a_common_word(field):
    assert find_pii_matches("It will rain. " * 50 + "Then Dr. Will left.", field) == [
        ("name", "Will")
    ]


def test_name_address_and_number_spans_use_code_point_offsets(field):
    text = "😀 Grüße. My name is Émile Zolberg. She lives at 221 Baker Street. Phone: 555-010-9999"
    expected = [
        ("name", "Émile Zolberg"),
        ("address", "221 Baker Street"),
        ("number", "555-010-9999"),
    ]
    assert find_pii_matches(text, field) == expected


def test_trained_crf_is_accurate_on_held_out_examples(spark):
    examples = generate_synthetic_examples(
        [random_text(seed, 20).capitalize() + "." for seed in range(50)], 900
    )
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    crf = pii.train(table(spark, schema, examples[:700] + [(None, None), ("x", None)]))
    texts, expected_spans = zip(*examples[700:])

    def get_alnum_positions(spans_by_text: list[list[tuple]]) -> set[tuple]:
        positions = {
            (n, offset)
            for n, spans in enumerate(spans_by_text)
            for _, start, end in spans
            for offset in range(start, end)
        }
        return {(n, offset) for n, offset in positions if texts[n][offset].isalnum()}

    predicted = get_alnum_positions(pii.find_spans(list(texts), crf))
    expected = get_alnum_positions(expected_spans)
    assert len(predicted & expected) >= 0.95 * len(predicted | expected)


def test_belief_propagation_is_exact_on_a_tree():
    rng = np.random.default_rng(1)
    graph = Graph(
        np.arange(4, dtype=np.uint64)[None],
        np.array([[0, 2], [1, 3]]),
        np.array([[0], [2]]),
    )
    crf = SkipChainField(
        graph.features[0], rng.normal(size=(3, 5)), rng.normal(size=(2, 3, 3))
    )
    (chain, skip), exact = crf.potentials, np.zeros((3, 4))
    for a, b, c, d in product(range(3), repeat=4):
        indices = [a, b, c, d], range(4)
        exact[indices] += np.exp(
            crf.weights[indices].sum() + chain[a, b] + chain[c, d] + skip[a, c]
        )
    assert np.allclose(crf.marginals(graph), exact / exact.sum(axis=0), atol=1e-5)


def test_redaction_handles_overlapping_spans_and_edge_case_rows(spark, field):
    long_text = "a" * 1_000_000 + " @ " + "1" * 100_000 + " Word" * 50_000
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "to a.b@c.example!", "to [EMAIL]!"),
        (3, long_text, long_text),
    ]
    cases += [(4, "x@10.0.0.1 and 4111 1111 1111 1111", "[EMAIL] and [CARD]")] * 2
    docs = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "spans"
    )
    assert_same_rows(
        pii.redact(docs, field),
        [(doc_id, redacted, "mine") for doc_id, _, redacted in cases],
    )
    assert sorted(len(row.spans) for row in pii.find(docs, field).collect()) == [
        0,
        0,
        0,
        1,
        3,
        3,
    ]
    assert (
        collect_sorted_rows(
            pii.find(docs.limit(0), pii.bootstrap(docs.limit(0), max_rows=50))
        )
        == []
    )
