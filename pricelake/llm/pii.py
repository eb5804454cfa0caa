"""PII detection and redaction using high-confidence patterns and a skip-chain conditional random field (CRF).

The CRF labels names, street addresses and personal numbers from context. Occurrences of the same token share a
potential, so "Dr. Okafor" in one sentence helps detect a bare "Okafor" anywhere else in the document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, make_valid_utf8

from pricelake.llm.arrays import iter_batch_slices, to_strings
from pricelake.llm.crf import Graph, SkipChainField
from pricelake.llm.jobs import bounded_sample, make_batched_udf
from pricelake.llm.mentions import Mentions, Span
from pricelake.llm.pii_examples import generate_synthetic_examples
from pricelake.llm.pii_patterns import RULES, find_pattern_spans

PATTERN_KINDS = list(RULES)
MODEL_KINDS = ["name", "address", "number"]
MIN_CONFIDENCE = 0.7
TRAINING_SLICE_CHARS = 1 << 17
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def train(
    annotated_docs: DataFrame, max_rows: int = 2000, max_chars: int = 4000
) -> SkipChainField:
    """Train the CRF on ``text`` and ``spans`` columns in the format returned by ``find``.

    Training samples up to ``max_rows`` rows from the texts with at most ``max_chars`` characters.
    """
    sample = _collect_sample(
        annotated_docs.select("text", "spans"), max_rows, max_chars
    )
    return _fit(
        [
            (
                row.text,
                [tuple(span) for span in row.spans or [] if span and None not in span],
            )
            for row in sample
        ]
    )


def bootstrap(
    docs: DataFrame, max_rows: int = 1200, max_chars: int = 1200
) -> SkipChainField:
    """Train the CRF without annotations by inserting synthetic PII into ``docs``, sampled as in ``train``."""
    passages = [
        row.text
        for row in _collect_sample(docs.select("doc_id", "text"), max_rows, max_chars)
    ]
    return _fit(
        generate_synthetic_examples(passages, max_rows)
        + generate_synthetic_examples(passages, max_rows, casual=True)
    )


def find(docs: DataFrame, model: SkipChainField) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of all PII detected in the full ``text``.

    Offsets are in code points and ``end`` is exclusive. Spans are ordered by kind (``PATTERN_KINDS`` first), then
    by start; only spans from different patterns can overlap. Each input row produces one output row, including
    duplicates and long texts, so empty input produces empty output. Null or empty texts have no spans, and an
    existing ``spans`` column is replaced.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(find_spans(to_strings(texts), model), SPANS_TYPE)

    return docs.withColumn(
        "spans",
        make_batched_udf(
            detect_batch, "array<struct<kind: string, start: int, end: int>>"
        )("text"),
    )


def redact(docs: DataFrame, model: SkipChainField) -> DataFrame:
    """Replace the PII that ``find`` detects in ``text`` with placeholders such as ``[EMAIL]``.

    Everything else, including null texts, is unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        strings = to_strings(texts)
        is_null = texts.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            list(map(_mask_spans, strings, find_spans(strings, model))),
            pa.string(),
            mask=is_null,
        )

    return docs.withColumn("text", make_batched_udf(redact_batch, "string")("text"))


def find_spans(texts: list[str], model: SkipChainField) -> list[list[Span]]:
    pattern_spans = [find_pattern_spans(text) for text in texts]
    mentions = Mentions(texts, pattern_spans)
    marginals = model.marginals(mentions.graph)
    model_spans = mentions.spans(
        np.where(marginals.max(axis=0) >= MIN_CONFIDENCE, marginals.argmax(axis=0), 0),
        MODEL_KINDS,
    )
    return [
        matched + sorted(predicted, key=lambda span: MODEL_KINDS.index(span[0]))
        for matched, predicted in zip(pattern_spans, model_spans)
    ]


def _collect_sample(df: DataFrame, max_rows: int, max_chars: int) -> list:
    short_docs = df.filter(length("text").between(1, max_chars)).withColumn(
        "text", make_valid_utf8("text")
    )
    return bounded_sample(short_docs, max_rows, *df.columns).collect()


def _fit(examples: list[tuple[str, list[Span]]]) -> SkipChainField:
    return SkipChainField.fit(*_build_labelled_graph(examples), len(MODEL_KINDS) + 1)


def _build_labelled_graph(
    examples: list[tuple[str, list[Span]]],
) -> tuple[Graph, np.ndarray]:
    """Build the graph and labels in slices, since mention extraction uses dozens of bytes per byte of text."""
    batch_slices = list(
        iter_batch_slices(
            np.array([len(text) for text, _ in examples]), TRAINING_SLICE_CHARS
        )
    ) or [slice(0)]
    graphs, labels = zip(
        *(_build_slice_graph(examples[batch_slice]) for batch_slice in batch_slices)
    )
    return Graph.joined(graphs), np.concatenate(labels)


def _build_slice_graph(
    examples: list[tuple[str, list[Span]]],
) -> tuple[Graph, np.ndarray]:
    """Build the graph and labels for one slice of examples.

    Card and phone matches are labelled as personal numbers so that repeats of their digits are recognised.
    """
    pattern_spans = [find_pattern_spans(text) for text, _ in examples]
    mentions = Mentions([text for text, _ in examples], pattern_spans)
    number_spans = [
        [
            ("number", *offsets)
            for kind, *offsets in matches
            if kind in ("card", "phone")
        ]
        for matches in pattern_spans
    ]
    labels = mentions.labels(
        [
            spans + extra_spans
            for (_, spans), extra_spans in zip(examples, number_spans)
        ],
        MODEL_KINDS,
    )
    return mentions.graph, labels


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
