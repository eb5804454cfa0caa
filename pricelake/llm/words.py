"""Tokenize a batch of texts into flat arrays. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pricelake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    dense_ids,
    flatten_to_bytes,
    mix64,
    lengths_to_segment_ids,
    segment_sums,
    concat_ranges,
    to_binary,
)

BYTE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)
MAX_SHORT_SPAN_BYTES = 32


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Hashing of short spans is vectorized, eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = (lengths + (seed << 40)).astype(np.uint64) * GOLDEN_GAMMA
    hashes = mix64(hashes ^ (uint64_view[starts] & BYTE_MASKS[np.minimum(lengths, 8)]))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, MAX_SHORT_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                uint64_view[starts[pending] + offset]
                & BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]], seed
        )
    return hashes


class TokenizedTexts:
    """The words of a batch of texts, in order. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        self.data, self.byte_bounds = flatten_to_bytes(
            pc.ascii_lower(texts) if fold_case else texts, after=b" "
        )
        self._in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        edges = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = edges[::2].copy()
        self.lengths = edges[1::2] - edges[::2]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths, seed)

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words as dense, zero-based ids."""
        return dense_ids(
            to_binary(self.data[self._in_word], lengths_to_offsets(self.lengths))
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def without(self, is_removed: np.ndarray) -> pa.Array:
        """Return the texts with the flagged words and their trailing whitespace removed."""
        padding = self.byte_bounds[1:] - 1
        span_lengths = (
            np.minimum(
                np.append(self.starts, len(self.data))[1:],
                padding[lengths_to_segment_ids(self.counts)],
            )
            - self.starts
        )
        keep_mask = np.ones(len(self.data), bool)
        keep_mask[padding] = keep_mask[
            concat_ranges(self.starts[is_removed], span_lengths[is_removed])
        ] = False
        lengths = (
            np.diff(self.byte_bounds)
            - 1
            - segment_sums(span_lengths * is_removed, self.bounds, np.int64)
        )
        return to_binary(self.data[keep_mask], lengths_to_offsets(lengths)).view(
            pa.string()
        )
