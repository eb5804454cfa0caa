from itertools import product

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelake.llm.pieces import SPLIT_PATTERN, split_pieces

FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0\u3000'’.!sSé漢7½😀\x00",
    "'t",
    "'re",
    "'ve",
    "'m",
    "'ll",
    "'d",
    "'r",
    "'l",
    "  ",
]


def assert_split_matches_regex(texts: list[str], pattern: str = SPLIT_PATTERN) -> None:
    pieces, offsets = split_pieces(texts, pattern)
    decoded_pieces = [piece.decode() for piece in pieces.to_pylist()]
    expected = [regex.findall(pattern, text) for text in texts]
    assert [
        decoded_pieces[start:end] for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_split_matches_regex_for_all_short_texts():
    assert_split_matches_regex(
        [
            "".join(chars)
            for length in range(6)
            for chars in product(" \n'sl1.", repeat=length)
        ]
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        max_size=4,
    )
)
def test_pieces_do_not_cross_text_boundaries(texts):
    assert_split_matches_regex(texts)


def test_split_supports_custom_pattern():
    assert_split_matches_regex(["", "12345 cafés", "it's"], r"\p{N}{1,3}|\P{N}+")
