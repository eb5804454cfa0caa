import base64
import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelake.llm import bpe, queries
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.builders import documents, random_text, table, with_conflicting_columns

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *" \t\n\r\x0b\x1c\x85\xa0\u2028\u3000'sdt1²é\u0301ß中😀.!\x00",
        "'ll",
        "<|endoftext|>",
    ]
)


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_tokenizer()


@pytest.fixture(scope="module")
def library():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_round_trip_query_matches_tiktoken(
    spark, small_dir, corpus_texts, library
):
    encoded = {
        doc_id: library.encode_ordinary(text) for doc_id, text in corpus_texts.items()
    }
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(corpus_texts[doc_id]),
        )
        for doc_id, token_ids in encoded.items()
    ]
    assert_same_rows(queries.token_round_trip(spark, small_dir), expected)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(
            EDGE_CASE_FRAGMENTS | st.characters(exclude_categories=["Cs", "Cn"])
        ).map("".join),
        min_size=1,
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(tokenizer, library, texts):
    token_ids = tokenizer.encode(pa.array(texts))
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_at_and_beyond_bucket_boundaries(tokenizer, library):
    unspaced_text = random_text(1, 4000).replace(" ", "")
    lengths = [width + offset for width in bpe.BUCKET_WIDTHS for offset in (0, 1)] + [
        20_000
    ]
    texts = [
        text
        for length in lengths
        for text in ("a" * length, " " * length, unspaced_text[:length])
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


def test_round_trip_handles_edge_case_rows(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, random_text(4, 400_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "token_ids", "decoded")
    expected = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for decoded_df in (
        bpe.decode(bpe.encode(docs, tokenizer), tokenizer),
        bpe.encode(docs, tokenizer, round_trip=True),
    ):
        assert_same_rows(decoded_df.select("doc_id", "decoded"), expected)
    assert collect_sorted_rows(bpe.encode(documents(spark, {}), tokenizer)) == []


def test_unknown_ids_decode_to_null(spark, tokenizer):
    df = table(
        spark,
        "doc_id long, token_ids array<int>",
        enumerate([[], None, [None], [-1], [10**6]]),
    )
    assert [row.decoded for row in bpe.decode(df, tokenizer).collect()] == [
        b"",
        None,
        None,
        None,
        None,
    ]
