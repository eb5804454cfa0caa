"""Byte-level byte-pair encoding (BPE) and decoding using the merge ranks of a pretrained tokenizer."""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from pricelake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    flatten_to_bytes,
    concat_ranges,
    to_lists,
    to_strings,
)
from pricelake.llm.jobs import make_batched_udf
from pricelake.llm.pieces import SPLIT_PATTERN, split_pieces

BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
NO_TOKEN = np.iinfo(np.int32).max
SLICE_BYTES = 2 << 20


def encode(
    docs: DataFrame, tokenizer: "Tokenizer", round_trip: bool = False
) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without truncation or special tokens.

    If ``round_trip`` is set, the same task also decodes the ids into a binary ``decoded`` column. Returns one
    row per input row, including duplicates and texts of any length, so empty input gives empty output. Null text
    is treated as empty, ties in rank merge leftmost first, and existing output columns are overwritten.
    """
    if not round_trip:
        return docs.withColumn(
            "token_ids",
            make_batched_udf(tokenizer.encode, "array<int>", SLICE_BYTES)("text"),
        )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], ["ids", "bytes"]
        )

    round_trip_col = make_batched_udf(
        encode_and_decode, "ids array<int>, bytes binary", SLICE_BYTES
    )("text")
    struct_col = col("decoded")
    return docs.withColumn("decoded", round_trip_col).withColumns(
        {"token_ids": struct_col["ids"], "decoded": struct_col["bytes"]}
    )


def decode(docs: DataFrame, tokenizer: "Tokenizer") -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. A null array, null id or unknown id gives null."""

    def decode_batch(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return docs.withColumn("decoded", arrow_udf(decode_batch, "binary")("token_ids"))


class Tokenizer:
    """A BPE tokenizer whose token ids are also merge ranks: the pair with the lowest merged id merges first."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._pattern = pattern
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = PairTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, encoding each distinct piece in the batch only once."""
        pieces, offsets = split_pieces(to_strings(texts), self._pattern)
        distinct = pc.dictionary_encode(pieces)
        encoded = self._encode_pieces(distinct.dictionary).take(distinct.indices)
        return to_lists(encoded.values, encoded.offsets.to_numpy()[offsets])

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        decoded = pc.binary_join(
            to_lists(
                tokens,
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy()),
            ),
            b"",
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Look up in-vocabulary pieces directly. Bucket the rest by length and merge them as padded matrices."""
        data, offsets = flatten_to_bytes(pieces)
        symbols = self._byte_ids[data]
        lengths = np.diff(offsets)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        buckets = np.where(vocab_ids < 0, np.searchsorted(BUCKET_WIDTHS, lengths), -1)

        row_order = [np.flatnonzero(vocab_ids >= 0)]
        encoded = [to_lists(vocab_ids[row_order[0]], np.arange(len(row_order[0]) + 1))]
        for bucket, width in enumerate(BUCKET_WIDTHS):
            row_order.append(rows := np.flatnonzero(buckets == bucket))
            matrix = np.full((len(rows), width), NO_TOKEN, np.int32)
            matrix[np.arange(width) < lengths[rows, None]] = symbols[
                concat_ranges(offsets[rows], lengths[rows])
            ]
            merged = merge_rows(matrix, self._pairs)
            encoded.append(
                to_lists(
                    merged[merged != NO_TOKEN],
                    lengths_to_offsets((merged != NO_TOKEN).sum(axis=1)),
                )
            )
        row_order.append(rows := np.flatnonzero(buckets == len(BUCKET_WIDTHS)))
        merges = self._pairs.as_dict() if len(rows) else {}
        long_piece_ids = [
            merge_long_row(symbols[offsets[row] : offsets[row + 1]].tolist(), merges)
            for row in rows
        ]
        encoded.append(pa.array(long_piece_ids, pa.list_(pa.int32())))
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(row_order)))


class PairTable:
    """A linear-probing hash table that maps a pair of token ids to the id of the merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self._bits = (4 * len(merged) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.full(1 << self._bits, NO_TOKEN, np.int32)
        keys, slots = self._home_slots(left, right)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            is_inserted = self._keys[slots] == keys
            self._merged[slots[is_inserted]] = merged[is_inserted]
            keys = keys[~is_inserted]
            merged = merged[~is_inserted]
            slots = (slots[~is_inserted] + 1) % len(self._keys)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or ``NO_TOKEN`` if the pair cannot be merged."""
        keys, slots = self._home_slots(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._merged[slots].reshape(left.shape)

    def as_dict(self) -> dict[int, int]:
        """Return the table as a dict for scalar lookups, keyed by ``left << 32 | right``."""
        return dict(
            zip(
                self._keys[self._keys >= 0].tolist(),
                self._merged[self._keys >= 0].tolist(),
            )
        )

    def _home_slots(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - self._bits).view(
            np.int64
        )


def merge_rows(matrix: np.ndarray, pair_table: PairTable) -> np.ndarray:
    """Apply BPE merges to a padded matrix. Each iteration merges the leftmost lowest-rank pair in every row.

    Finished rows are removed and the rest are compacted, so the matrix shrinks by one column per iteration.
    Only the two pairs adjacent to a merge are looked up again.
    """
    result, rows = np.full_like(matrix, NO_TOKEN), np.arange(len(matrix))
    tokens = np.pad(matrix, ((0, 0), (1, 1)), constant_values=NO_TOKEN)
    ranks = pair_table.lookup(tokens[:, :-1], tokens[:, 1:])
    while len(rows):
        pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(rows)), pos]
        can_merge = merged != NO_TOKEN
        result[rows[~can_merge], : tokens.shape[1] - 2] = tokens[~can_merge, 1:-1]
        rows, tokens, ranks, pos, merged = (
            array[can_merge] for array in (rows, tokens, ranks, pos, merged)
        )

        row_idx = np.arange(len(rows))
        is_before = np.arange(ranks.shape[1]) < pos[:, None]
        tokens = np.where(is_before, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
        tokens[row_idx, pos] = merged
        ranks[row_idx, pos - 1] = pair_table.lookup(tokens[row_idx, pos - 1], merged)
        ranks[row_idx, pos] = pair_table.lookup(merged, tokens[row_idx, pos + 1])
    return result


def merge_long_row(symbols: list[int], merges: Mapping[int, int]) -> list[int]:
    """Merge a piece too long for any bucket in the same order as ``merge_rows``, using a heap to avoid O(n^2) time."""
    tokens = [NO_TOKEN, *symbols, NO_TOKEN]
    prev_pos = list(range(-1, len(tokens) - 1))
    next_pos = list(range(1, len(tokens) + 1))

    def get_rank(pos: int) -> int:
        return merges.get(tokens[pos] << 32 | tokens[next_pos[pos]], NO_TOKEN)

    heap = sorted(get_rank(pos) << 32 | pos for pos in range(len(tokens) - 1))
    while heap[0] >> 32 != NO_TOKEN:
        rank, pos = divmod(heapq.heappop(heap), 1 << 32)
        if rank == get_rank(pos):
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = rank, NO_TOKEN
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_rank(neighbour)) != NO_TOKEN:
                    heapq.heappush(heap, rank << 32 | neighbour)
    return [token for token in tokens if token != NO_TOKEN]
