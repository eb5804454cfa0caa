"""A count-min sketch (Cormode and Muthukrishnan, 2005) and its sparse serialisation format for shuffles."""

import numpy as np
import zstandard

from pricelake.llm.arrays import mix64

MAX_COUNTER_VALUE = 255


class CountMinSketch:
    """A count-min sketch with 8-bit counters that saturate at 255. Counts below that are never underestimated."""

    def __init__(self, width: int, depth: int = 3):
        self.counters = np.zeros((depth, max(width, 1)), np.uint8)

    def add(self, keys: np.ndarray) -> None:
        for row_idx, row in enumerate(self.counters):
            buckets, counts = np.unique(self._cells(keys, row_idx), return_counts=True)
            row[buckets] = np.minimum(row[buckets] + counts, MAX_COUNTER_VALUE)

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        return np.min(
            [
                row[self._cells(keys, row_idx)]
                for row_idx, row in enumerate(self.counters)
            ],
            axis=0,
        )

    def _cells(self, keys: np.ndarray, row_idx: int) -> np.ndarray:
        hashes = mix64(keys.astype(np.uint64) | np.uint64(row_idx + 1 << 32))
        return (hashes % np.uint64(self.counters.shape[1])).view(np.int64)


def pack_keys(keys: np.ndarray) -> bytes:
    """Compress sorted 32-bit keys to about two bytes each using delta encoding, byte-plane splitting and zstd."""
    deltas = np.diff(keys, prepend=0).astype("<u4")
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack_keys(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.cumsum(byte_planes.T.copy().view("<u4"), dtype=np.uint32)
