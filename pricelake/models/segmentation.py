"""Cutting one short series into levels, inside a task."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

NOISE_FLOOR = 0.002
SPIKE_SIGMAS = 4
# Turns the median absolute difference of successive values into the standard deviation of one value.
DIFFERENCE_TO_SIGMA = 1.4826 / 2**0.5


def segment_series(
    values: np.ndarray, support: np.ndarray, min_length: int, min_shift: float
) -> tuple[np.ndarray, np.ndarray]:
    """Each value's regime, counted from 1, and whether it is a spike. ``support`` weighs the values.

    A running median cannot follow anything shorter than ``min_length`` but keeps steps sharp, so what
    strays far from it is a spike and is replaced. The rest is cut by optimal partitioning (Jackson et
    al., 2005), where a cut must gain more than noise would, and as much as a shift of ``min_shift``.
    """
    usual_difference = np.median(np.abs(np.diff(values))) if len(values) > 1 else 0.0
    noise = max(NOISE_FLOOR, DIFFERENCE_TO_SIGMA * usual_difference)
    windows = sliding_window_view(
        np.pad(values, min_length - 1, constant_values=np.nan), 2 * min_length - 1
    )
    steady = np.nanmedian(windows, axis=1)
    is_spike = np.abs(values - steady) > max(SPIKE_SIGMAS * noise, min_shift)
    weights = np.minimum(support / np.median(support), 1.0)
    penalty = max(4 * noise**2 * np.log(len(values)), min_length * min_shift**2)
    starts = _find_optimal_segment_starts(
        np.where(is_spike, steady, values), weights, min_length, penalty
    )
    return np.searchsorted(starts, np.arange(len(values)), side="right"), is_spike


def _find_optimal_segment_starts(
    values: np.ndarray, weights: np.ndarray, min_length: int, penalty: float
) -> list[int]:
    """The starts of the segments that minimise the weighted squared error plus ``penalty`` for each."""
    centred = values - values.mean()
    mass, total = (
        np.concatenate([[0.0], np.cumsum(terms)])
        for terms in (weights, weights * centred)
    )
    best = np.full(len(values) + 1, np.inf)
    best[0] = 0.0
    last_start = np.zeros(len(values) + 1, dtype=int)
    for end in range(min_length, len(values) + 1):
        start = np.arange(end - min_length + 1)
        costs = (
            best[start]
            + penalty
            - (total[end] - total[start]) ** 2 / (mass[end] - mass[start])
        )
        last_start[end], best[end] = costs.argmin(), costs.min()
    starts = [last_start[-1]]
    while starts[-1] > 0:
        starts.append(last_start[starts[-1]])
    return starts[::-1]
