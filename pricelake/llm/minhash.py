"""Shingle sets, MinHash LSH band keys and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from pricelake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    reduce_windows,
    hash_pairs,
    mix64,
    number_pairs,
    is_run_start,
    lengths_to_segment_ids,
    concat_ranges,
    to_lists,
)
from pricelake.llm.words import TokenizedTexts

N_PERMUTATIONS = 512
SKETCH_BITS = 1024
PREFERRED_MAX_BANDS = 64
SIGNATURE_SCHEMA = "n_shingles long, bands array<long>, sketch array<long>"


class MinHashScheme:
    """Signatures for finding sets of ``width``-word shingles with a Jaccard similarity of at least ``percent``.

    The band count and maximum sketch distance are each chosen to miss a pair at the threshold with probability
    below ``false_negative_rate``. More similar pairs are missed far less often.
    """

    def __init__(
        self, width: int = 5, percent: int = 80, false_negative_rate: float = 1e-7
    ):
        if width < 1 or not 10 <= percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be from 10 to 100 percent"
            )
        self.width, self.percent = width, percent
        self.band_size, self.n_bands = _choose_lsh_bands(
            percent / 100, false_negative_rate
        )
        self.max_distance = _max_distance(percent / 100, false_negative_rate)

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute each text's signature as a struct matching ``SIGNATURE_SCHEMA``."""
        words = TokenizedTexts(texts, fold_case=True)
        shingles, counts = _build_shingles(
            words, words.hashes(), self.width, hash_pairs
        )
        minhashes = _compute_minhashes(shingles, counts)
        bands = (
            minhashes[:, : self.n_bands * self.band_size]
            .reshape(len(texts), self.n_bands, -1)
            .sum(axis=2)
        )
        n_distinct = [
            len(shingle_set) for shingle_set in _distinct_per_text(shingles, counts)
        ]
        columns = [
            pa.array(n_distinct, pa.int64()),
            _rows_as_lists(bands),
            _rows_as_lists(_build_odd_sketches(minhashes)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "bands", "sketch"])

    def hashed_sets(self, texts: pa.Array) -> pa.Array:
        """Return the distinct shingle hashes of each text."""
        words = TokenizedTexts(texts, fold_case=True)
        sets = _distinct_per_text(
            *_build_shingles(words, words.hashes(), self.width, hash_pairs)
        )
        return to_lists(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets([len(shingle_set) for shingle_set in sets]),
        )


def sketch_distances(sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from ``sketch`` to each of ``candidates``. Shared MinHash values cancel out."""
    return np.bitwise_count((candidates ^ sketch).view(np.uint64)).sum(
        axis=-1, dtype=np.int64
    )


def estimate_similarity(distances: np.ndarray | int) -> np.ndarray:
    """Estimate Jaccard similarity from sketch distances, correcting for bit flips that cancel through collisions."""
    n_flips = (
        -SKETCH_BITS
        / 2
        * np.log(np.maximum(1 - 2 * distances / SKETCH_BITS, 1 / SKETCH_BITS))
    )
    return np.maximum(1 - n_flips / (2 * N_PERMUTATIONS), 0)


class ShingleSets:
    """Full shingle sets for a batch of texts, encoded as collision-free IDs for exact comparison."""

    def __init__(self, texts: pa.Array, scheme: MinHashScheme):
        words = TokenizedTexts(texts, fold_case=True)
        shingles, counts = _build_shingles(
            words, words.ids() + 1, scheme.width, number_pairs
        )
        members = np.sort(lengths_to_segment_ids(counts) << 32 | shingles)
        members = members[is_run_start(members)]
        self._sizes = np.bincount(members >> 32, minlength=len(texts))
        self._starts = lengths_to_offsets(self._sizes)
        self._members = members & 0xFFFFFFFF
        self._percent = scheme.percent

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair of texts, given by index, meets the scheme's Jaccard threshold."""
        keys = np.sort(np.concatenate([self._by_pair(left), self._by_pair(right)]))
        n_shared = np.bincount(keys[~is_run_start(keys)] >> 32, minlength=len(left))
        return (n_shared > 0) & (
            100 * n_shared
            >= self._percent * (self._sizes[left] + self._sizes[right] - n_shared)
        )

    def _by_pair(self, text_ids: np.ndarray) -> np.ndarray:
        return (
            lengths_to_segment_ids(self._sizes[text_ids]) << 32
            | self._members[
                concat_ranges(self._starts[text_ids], self._sizes[text_ids])
            ]
        )


def _build_shingles(
    words: TokenizedTexts, codes: np.ndarray, width: int, combine: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingles, including duplicates, and the count per text. Short texts are padded to one shingle."""
    lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    starts = lengths_to_offsets(lengths)
    counts = np.maximum(lengths - width + 1, 0)
    padded = np.zeros(starts[-1], codes.dtype)
    padded[concat_ranges(starts[:-1], words.counts)] = codes
    return (
        reduce_windows(padded, width, combine)[concat_ranges(starts[:-1], counts)],
        counts,
    )


def _distinct_per_text(shingles: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    sorted_groups = map(np.sort, np.split(shingles, np.cumsum(counts)[:-1]))
    return [group[is_run_start(group)] for group in sorted_groups]


def _compute_minhashes(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return one row per text: its minimum shingle under each permutation, hashed with the permutation ID."""
    permutation_ids = np.arange(1, N_PERMUTATIONS + 1, dtype=np.uint64)
    keys = shingles.astype(np.uint32) | 1
    starts = lengths_to_offsets(counts)[:-1][counts > 0]
    permuted = np.empty_like(keys)
    minima = np.empty((N_PERMUTATIONS, len(starts)), np.uint32)
    for multiplier, row in zip(
        mix64(permutation_ids * GOLDEN_GAMMA).astype(np.uint32) | 1, minima
    ):
        np.minimum.reduceat(
            np.multiply(keys, multiplier, out=permuted), starts, out=row
        )
    minhashes = np.zeros((len(counts), N_PERMUTATIONS), np.uint64)
    minhashes[counts > 0] = minima.T
    return mix64(minhashes | permutation_ids << 32)


def _build_odd_sketches(minhashes: np.ndarray) -> np.ndarray:
    """Build an odd sketch per row by flipping one bit for each MinHash value."""
    bit_indices = (minhashes % SKETCH_BITS).view(np.int64) + SKETCH_BITS * np.arange(
        len(minhashes)
    )[:, None]
    is_odd = (
        np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(minhashes)).astype(
            np.uint8
        )
        & 1
    )
    return np.packbits(is_odd).view(np.uint64).reshape(len(minhashes), -1)


def _rows_as_lists(matrix: np.ndarray) -> pa.Array:
    return to_lists(
        matrix.view(np.int64).ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _choose_lsh_bands(similarity: float, false_negative_rate: float) -> tuple[int, int]:
    """Return the largest (most selective) band size that stays within the band limit, and its band count."""
    for size in range(N_PERMUTATIONS // PREFERRED_MAX_BANDS, 0, -1):
        n_bands = (
            math.ceil(math.log(false_negative_rate) / math.log1p(-(similarity**size)))
            if similarity < 1
            else 1
        )
        if n_bands <= (PREFERRED_MAX_BANDS if size > 1 else N_PERMUTATIONS):
            return size, n_bands
    raise ValueError(
        f"{N_PERMUTATIONS} samples cannot reach a miss chance of {false_negative_rate}"
    )


def _max_distance(similarity: float, false_negative_rate: float) -> int:
    """Return the sketch distance that a pair at ``similarity`` exceeds with probability below ``false_negative_rate``.

    Each differing MinHash value flips two random bits of the sketches' XOR, which gives the exact distribution.
    """
    set_bit_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS
    distance_probs = (set_bit_fraction == 0).astype(float)

    def flip_bit(probs: np.ndarray) -> np.ndarray:
        return np.roll(probs * (1 - set_bit_fraction), 1) + np.roll(
            probs * set_bit_fraction, -1
        )

    for _ in range(N_PERMUTATIONS):
        distance_probs = similarity * distance_probs + (1 - similarity) * flip_bit(
            flip_bit(distance_probs)
        )
    return int(
        np.flatnonzero(np.cumsum(distance_probs[::-1])[::-1] >= false_negative_rate)[-1]
    )
