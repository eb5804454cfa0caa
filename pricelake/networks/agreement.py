"""Counting equal prices among the stations of one tile, inside a task (ScanCount; Li et al., 2008)."""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

PRICES_PER_SLOT = 10**10
PAIRS_PER_BATCH = 50_000


def batch_pairs(found: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Gather the pairs of successive stations into batches of about ``PAIRS_PER_BATCH``."""
    waiting, n_waiting = [], 0
    for pairs in found:
        waiting.append(pairs)
        n_waiting += pairs.shape[1]
        if n_waiting >= PAIRS_PER_BATCH:
            yield np.hstack(waiting)
            waiting, n_waiting = [], 0
    if n_waiting:
        yield np.hstack(waiting)


def find_matching_station_pairs(
    tile: pa.Table, min_shared: int, min_share: Fraction
) -> Iterator[np.ndarray]:
    """Station by station, a column per qualifying pair: two row numbers, their shared slots and their equal prices.

    Rows are sorted by ``band`` and hold a ``company`` and the parallel lists ``slots`` and ``prices``. The
    high band is indexed by slot and price, so each station of the low band only meets its equals. A station
    does not look up its commonest offers: a partner must agree with it in so many that the rarer ones find it.
    """
    least_equal = math.ceil(min_shared * min_share)
    n_skipped = least_equal // 3
    band = tile["band"].to_numpy()
    company = tile["company"].to_numpy()
    slot_lists = tile["slots"].combine_chunks()
    sizes = slot_lists.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    slots = slot_lists.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    offers = (
        slots * PRICES_PER_SLOT + tile["prices"].combine_chunks().flatten().to_numpy()
    )
    owners = np.repeat(np.arange(len(sizes)), sizes)

    indexed = np.flatnonzero(band[owners] == tile["high_band"][0].as_py())
    indexed = indexed[np.argsort(offers[indexed])]
    first_equal = np.searchsorted(offers[indexed], offers, side="left")
    n_equals = np.searchsorted(offers[indexed], offers, side="right") - first_equal
    index = owners[indexed]
    own_offer_in_slot = np.full(slots.max() + 1, -1)

    for station in np.flatnonzero(band == tile["low_band"][0].as_py()):
        own = np.arange(starts[station], starts[station] + sizes[station])
        rarer = own[np.argsort(-n_equals[own])[n_skipped:]]
        hits = np.bincount(index[_concat_ranges(first_equal[rarer], n_equals[rarer])])
        others = np.flatnonzero(hits >= least_equal - n_skipped)
        others = others[(others > station) & (company[others] != company[station])]
        if others.size:
            own_offer_in_slot[slots[own]] = offers[own]
            theirs = _concat_ranges(starts[others], sizes[others])
            firsts = np.cumsum(sizes[others]) - sizes[others]
            facing = own_offer_in_slot[slots[theirs]]
            own_offer_in_slot[slots[own]] = -1
            n_shared, n_equal = np.add.reduceat(
                [facing >= 0, facing == offers[theirs]], firsts, 1, np.int64
            )
            agrees = (n_shared >= min_shared) & (
                n_equal * min_share.denominator >= n_shared * min_share.numerator
            )
            yield np.array([np.full(len(others), station), others, n_shared, n_equal])[
                :, agrees
            ]


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all the given ranges, one range after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
