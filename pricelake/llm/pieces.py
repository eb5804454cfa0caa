"""Pre-tokenization: split texts into the pieces that a byte-level tokenizer encodes separately."""

from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from pricelake.llm.arrays import lengths_to_offsets, to_binary

# The pre-tokenization pattern used with byte-level rank files, and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

CHARACTER_CLASS = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)")
WHITE_SPACE = 1


def split_pieces(
    texts: list[str], pattern: str = SPLIT_PATTERN
) -> tuple[pa.Array, np.ndarray]:
    """Return the UTF-8 bytes of every match of ``pattern`` and each text's offsets into those matches.

    The default pattern uses a vectorised implementation to avoid creating a Python string per word.
    """
    if pattern != SPLIT_PATTERN:
        matches = [
            [match[0] for match in regex.finditer(pattern, text)] for text in texts
        ]
        return pa.array(
            list(chain.from_iterable(matches)), pa.binary()
        ), lengths_to_offsets(list(map(len, matches)))
    joined = "".join(texts)
    text_offsets = lengths_to_offsets(list(map(len, texts)))
    piece_offsets = np.flatnonzero(
        _is_piece_start(np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_offsets)
    )
    data = np.frombuffer(joined.encode(), np.uint8)
    byte_offsets = np.flatnonzero(np.append(data >> 6 != 2, True))
    return to_binary(data, byte_offsets[piece_offsets]), np.searchsorted(
        piece_offsets, text_offsets
    )


def _is_piece_start(code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that start a piece, with a final entry marking the end of the input.

    A piece is a run of one character class. The last whitespace character before non-whitespace is split from
    its run and, if it is a space, attached to the next piece. An apostrophe that starts a piece is grouped with
    any contraction suffix that follows it.
    """
    classes = _classes(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_offsets] = True
    is_class_change = classes[1:] != classes[:-1]
    is_last_whitespace = (
        is_class_change & (classes[:-1] == WHITE_SPACE) & ~is_text_start[1:-1]
    )
    is_start = is_text_start.copy()
    is_start[1:-1] |= is_class_change & (code_points[:-1] != ord(" "))
    is_start[:-2] |= is_last_whitespace

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        ends = apostrophes + 1
        for letter in suffix:
            ends = ends[~is_text_start[ends]]
            ends = ends[code_points[ends] == ord(letter)] + 1
        is_start[ends - len(suffix)], is_start[ends] = False, True
    return is_start


def _classes(code_points: np.ndarray) -> np.ndarray:
    """Return the ``CHARACTER_CLASS`` group index of each code point, matching each distinct value only once."""
    lookup = np.zeros(code_points.max(initial=0x7F) + 1, np.uint8)
    lookup[:0x80] = lookup[code_points[code_points >= 0x80]] = 1
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = [
        CHARACTER_CLASS.match(chr(code_point)).lastindex
        for code_point in distinct_code_points
    ]
    return lookup[code_points]
