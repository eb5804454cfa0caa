"""Substring deduplication, using a count-min sketch to filter out most windows before the exact grouping.

The sketch grows with the corpus, so it is sharded by key and never held in one place:

1. Each block of documents emits a sparse partial sketch per shard, about two bytes per window.
2. Each shard merges its partial sketches and returns a bitmap per block, flagging keys that may be duplicates.
3. Only those candidate windows are grouped, by 128-bit fingerprint, to find the first occurrence of each.
4. Each block removes its candidate windows except the first occurrences. A false positive is its own first
   occurrence, so it is kept. Windows are never used as join keys, so frequent passages cause no join skew.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, struct, xxhash64

from pricelake.llm.arrays import (
    ROW_BYTES,
    lengths_to_offsets,
    window_coverage_mask,
    reduce_windows,
    hash_pairs,
    is_run_start,
    lengths_to_segment_ids,
    segment_sums,
)
from pricelake.llm.count_min import CountMinSketch, pack_keys, unpack_keys
from pricelake.llm.jobs import (
    group_round_robin,
    select_texts_with_id,
    compute_num_partitions,
    materialize,
)
from pricelake.llm.words import TokenizedTexts

KEYS_PER_TEXT_BYTE = 8
COUNTERS_PER_KEY = 4
KEY_BATCH_SIZE = 1 << 20


def remove_duplicate_substrings(
    docs: DataFrame,
    width: int = 20,
    block_bytes: int = 4 << 20,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the text. Returns ``doc_id``, ``text``
    (the remaining text, with its whitespace preserved), ``n_words`` and ``n_removed``.

    A task holds about ``block_bytes`` of text, or the sketch of ``shard_bytes`` of text. Neither affects
    the result; higher values produce fewer, larger shuffle records, so scale them with executor memory.

    Null texts are treated as empty, and long texts are never truncated. Rows with a null id are dropped.
    Rows are deduplicated by id, keeping the lexicographically greatest text. Other columns are ignored,
    and empty input produces an empty result.
    """
    spark = docs.sparkSession
    texts = select_texts_with_id(docs)
    total_bytes = texts.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
    n_shards = compute_num_partitions(spark, total_bytes, shard_bytes)
    processor = _BlockProcessor(
        width,
        n_shards,
        min(math.ceil(total_bytes / n_shards) * KEYS_PER_TEXT_BYTE, 1 << 32),
    )

    block_id = pmod(
        xxhash64("doc_id"), lit(compute_num_partitions(spark, total_bytes, block_bytes))
    ).cast("int")

    def group_by_block() -> GroupedData:
        return group_round_robin(texts.withColumn("block", block_id), "block")

    sketches = group_by_block().applyInArrow(
        lambda rows: processor.sketch(rows), "block int, shard int, keys binary"
    )
    merged = group_round_robin(sketches, "shard").applyInArrow(
        _merge_and_query_sketches, "block int, shard int, bits binary"
    )
    bitmaps = materialize(merged)
    candidates = (
        group_by_block()
        .cogroup(group_round_robin(bitmaps, "block"))
        .applyInArrow(
            lambda rows, block_bitmaps: processor.fingerprint(rows, block_bitmaps),
            "high long, low long, doc_id long, start int",
        )
    )
    first_occurrences = (
        candidates.groupBy("high", "low")
        .agg(F.min(struct("doc_id", "start")).alias("first"))
        .select("first.*")
    )
    dedup_metadata = bitmaps.unionByName(
        first_occurrences.withColumn("block", block_id), allowMissingColumns=True
    )
    return (
        group_by_block()
        .cogroup(group_round_robin(dedup_metadata, "block"))
        .applyInArrow(
            lambda rows, metadata: processor.cut(rows, metadata),
            "doc_id long, text string, n_words long, n_removed long",
        )
    )


def _merge_and_query_sketches(sketches: pa.Table) -> pa.Table:
    """Merge one shard's partial sketches and return a bitmap of possible duplicate keys for each block."""
    block_keys = [unpack_keys(packed.as_py()) for packed in sketches["keys"]]
    offsets = lengths_to_offsets([len(part) for part in block_keys])
    batches = np.array_split(
        np.concatenate(block_keys), math.ceil(offsets[-1] / KEY_BATCH_SIZE)
    )
    merged = CountMinSketch(COUNTERS_PER_KEY * offsets[-1])
    for keys in batches:
        merged.add(keys)
    may_repeat = np.concatenate([merged.estimate(keys) > 1 for keys in batches])
    bitmaps = [
        np.packbits(part).tobytes() for part in np.split(may_repeat, offsets[1:-1])
    ]
    return sketches.select(["block", "shard"]).append_column(
        "bits", pa.array(bitmaps, pa.binary())
    )


@dataclass(frozen=True)
class _BlockProcessor:
    """Per-block logic for each of the three passes over the texts."""

    width: int
    n_shards: int
    shard_keys: int

    def sketch(self, rows: pa.Table) -> pa.Table:
        shards, keys = np.divmod(_Block(rows, self).counted_keys, self.shard_keys)
        starts = np.flatnonzero(is_run_start(shards))
        packed = pa.array(map(pack_keys, np.split(keys, starts)[1:]), pa.binary())
        block_ids = pa.repeat(rows["block"][0], len(starts))
        return pa.table(
            {
                "block": block_ids,
                "shard": shards[starts].astype(np.int32),
                "keys": packed,
            }
        )

    def fingerprint(self, rows: pa.Table, bitmaps: pa.Table) -> pa.Table:
        block = _Block(rows, self)
        words = block.words
        starts = block.suspects(bitmaps)
        low_hashes = reduce_windows(words.hashes(seed=1), self.width, hash_pairs)
        doc_indices = lengths_to_segment_ids(words.counts)[starts]
        return pa.table(
            {
                "high": block.hashes[starts].view(np.int64),
                "low": low_hashes[starts].view(np.int64),
                "doc_id": block.ids[doc_indices],
                "start": (starts - words.bounds[doc_indices]).astype(np.int32),
            }
        )

    def cut(self, rows: pa.Table, dedup_metadata: pa.Table) -> pa.Table:
        block = _Block(rows, self)
        words = block.words
        first_occurrences = dedup_metadata.select(["doc_id", "start"]).drop_null()
        is_duplicate = np.zeros(len(words), bool)
        is_duplicate[
            block.suspects(dedup_metadata.select(["shard", "bits"]).drop_null())
        ] = True
        doc_indices = np.searchsorted(block.ids, first_occurrences["doc_id"].to_numpy())
        is_duplicate[
            words.bounds[doc_indices] + first_occurrences["start"].to_numpy()
        ] = False
        is_removed = window_coverage_mask(
            np.flatnonzero(is_duplicate), self.width, len(words)
        )
        return pa.table(
            {
                "doc_id": block.ids,
                "text": words.without(is_removed),
                "n_words": words.counts,
                "n_removed": segment_sums(is_removed, words.bounds, np.int64),
            }
        )


class _Block:
    """Word windows for a block of documents. Independent of row order, so every pass sees the same windows."""

    def __init__(self, rows: pa.Table, processor: _BlockProcessor):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "descending")])
        rows = rows.filter(is_run_start(rows["doc_id"].to_numpy()))
        self.ids = rows["doc_id"].to_numpy()
        self.words = TokenizedTexts(rows["text"].combine_chunks())
        self.hashes = reduce_windows(self.words.hashes(), processor.width, hash_pairs)
        self._starts = self.words.window_starts(processor.width)
        self._keys = (
            self.hashes[self._starts]
            % np.uint64(processor.n_shards * processor.shard_keys)
        ).view(np.int64)
        # Only whether a count exceeds one matters, so cap each key at two occurrences.
        sorted_keys = np.sort(self._keys)
        self.counted_keys = np.concatenate(
            [sorted_keys[:2], sorted_keys[2:][sorted_keys[2:] != sorted_keys[:-2]]]
        )
        self._shard_keys = processor.shard_keys

    def suspects(self, bitmaps: pa.Table) -> np.ndarray:
        """Return the starting word index of each window that the shard bitmaps flag as a possible duplicate."""
        _, keys_per_shard = np.unique(
            self.counted_keys // self._shard_keys, return_counts=True
        )
        shard_bitmaps = zip(
            bitmaps.sort_by("shard")["bits"].to_pylist(), keys_per_shard, strict=True
        )
        flags = [
            np.unpackbits(np.frombuffer(packed, np.uint8), count=count).view(bool)
            for packed, count in shard_bitmaps
        ]
        candidate_keys = self.counted_keys[np.concatenate([np.zeros(0, bool), *flags])]
        return self._starts[
            pc.is_in(self._keys, pa.array(candidate_keys)).to_numpy(
                zero_copy_only=False
            )
        ]
