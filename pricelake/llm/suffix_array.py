"""Find long substrings shared by multiple pages, using a suffix array over their concatenated token streams."""

import numpy as np

from pricelake.llm.arrays import is_run_start, lengths_to_segment_ids
from pricelake.llm.words import TokenizedTexts


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes by their first ``depth`` tokens, using prefix doubling (Manber and Myers, 1993).

    Returns the start indices in suffix order, and whether each suffix shares ``depth`` leading tokens with the previous.
    Sorting deeper is unnecessary: any longer repeat is covered by repeats of exactly this length.
    """
    ranks, prefix_length = tokens + 1, 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks << 32
        keys[: max(len(keys) - step, 0)] |= ranks[step:]
        order = np.argsort(keys)
        is_new_prefix = is_run_start(keys[order])
        prefix_length += step
        if prefix_length == depth:
            return order, ~is_new_prefix
        ranks[order] = np.cumsum(is_new_prefix)


def shared_substrings(
    streams: TokenizedTexts, length: int, min_pages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start index and the page count for each ``length``-token substring in at least ``min_pages`` pages."""
    order, matches_previous = suffix_array(streams.ids(), length)
    fits_in_page = np.zeros(len(streams), bool)
    fits_in_page[streams.window_starts(length)] = True
    is_full_window = fits_in_page[order]
    starts = order[is_full_window]
    substring_ids = np.cumsum(~matches_previous)[is_full_window]
    n_pages = count_pages(
        substring_ids, lengths_to_segment_ids(streams.counts)[starts]
    )[substring_ids]
    is_selected = is_run_start(substring_ids) & (n_pages >= min_pages)
    return starts[is_selected], n_pages[is_selected]


def count_pages(
    substring_ids: np.ndarray, page_ids: np.ndarray, n_substrings: int = 0
) -> np.ndarray:
    """Count the distinct pages per substring, given the substring id and page id of each occurrence."""
    pairs = np.sort(substring_ids.astype(np.int64) << 32 | page_ids)
    return np.bincount(pairs[is_run_start(pairs)] >> 32, minlength=n_substrings)
