"""Document quality classifier: a factorisation machine over hashed words, text statistics and metadata."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    floor,
    lit,
    log2,
    octet_length,
    row_number,
    xxhash64,
)
from pyspark.sql.types import NumericType

from pricelake.llm.arrays import (
    lengths_to_offsets,
    hash_pairs,
    is_run_start,
    lengths_to_segment_ids,
    segment_sums,
    to_binary,
    to_matrix,
)
from pricelake.llm.factorisation import FactorisationMachine, SparseRows
from pricelake.llm.jobs import (
    bounded_sample,
    compute_num_partitions,
    materialize,
    make_batched_udf,
)
from pricelake.llm.words import TokenizedTexts
from pricelake.storage.scratch import Scratch

QUALITY_THRESHOLD = 0.7

# Layout of one non-zero feature in a training row, and the approximate number fetched per partition.
SPARSE_ENTRY_DTYPE = np.dtype([("feature", "<i4"), ("value", "<f4")])
ENTRIES_PER_FETCH = 200_000

# Feature layout: hashed words, then hashed metadata, then the interpolation knots for each statistic.
N_WORD_FEATURES = 1 << 16
N_METADATA_FEATURES = 1 << 10
N_STATISTICS = 16
N_KNOTS = 10
N_FEATURES = N_WORD_FEATURES + N_METADATA_FEATURES + N_STATISTICS * N_KNOTS

# Byte classes: whitespace, lowercase, uppercase, digits, punctuation, other ASCII and non-ASCII.
CLASS_TESTS = (
    bytes.isspace,
    bytes.islower,
    bytes.isupper,
    bytes.isdigit,
    b".,;:'\"()-?".__contains__,
    bytes.isascii,
)
BYTE_CLASSES = np.array(
    [
        [predicate(bytes([byte])) for predicate in CLASS_TESTS] + [True]
        for byte in range(256)
    ]
).argmax(axis=1)
N_CLASSES = len(CLASS_TESTS) + 1


@dataclass(frozen=True)
class QualityModel:
    machine: FactorisationMachine
    metadata: Sequence[str]


def train(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = 16_000,
    max_entries: int = 6_000_000,
    rank: int = 8,
    steps: int = 400,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from the full ``text`` and ``metadata`` columns of ``docs``.

    Training uses a sample ordered by a hash of ``doc_id``: at most ``max_rows`` labelled rows with at most
    ``max_entries`` non-zero features in total. Other label values are ignored, and conflicting labels for a
    document resolve to the minimum. With no labels, the model scores every text 0.5.
    """
    sort_key = xxhash64("doc_id").alias("order")
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    inputs = docs.select(
        "doc_id", "text", _hash_metadata(docs, metadata).alias("metadata")
    )
    entries = make_batched_udf(_encode_sparse_entries, "binary")("text", "metadata")
    with Scratch(docs.sparkSession) as scratch:
        sampled_labels = materialize(
            bounded_sample(valid_labels, max_rows, "doc_id"), scratch
        )
        examples = inputs.join(broadcast(sampled_labels), "doc_id").select(
            sort_key, "label", entries.alias("entries")
        )
        features, targets = _collect_training_sample(
            materialize(examples, scratch), max_rows, max_entries
        )
    return QualityModel(
        FactorisationMachine.fit(features, targets, N_FEATURES, rank, steps), metadata
    )


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the full ``text`` is high quality, without a shuffle.

    Each input row produces one output row regardless of length, and identical rows get identical scores. Empty
    input produces empty output. Null text is treated as empty, null metadata is a distinct value, and an
    existing ``score`` column is replaced.
    """
    return docs.withColumn("score", _score(docs, model))


def filter_by_score(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows with a quality score of at least ``threshold``, leaving their columns unchanged."""
    return docs.filter(_score(docs, model) >= threshold)


def _collect_training_sample(
    examples: DataFrame, max_rows: int, max_entries: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels for the first materialized examples, by ``order``, that fit both limits.

    Small partitions are streamed into preallocated arrays, so the driver holds only one copy of the sample and
    never fetches it as a single result.
    """
    with_sizes = examples.withColumn("size", octet_length("entries"))
    sort_keys = ("order", "size")
    sizes = with_sizes.select(*sort_keys).orderBy(*sort_keys).limit(max_rows)
    id_hashes, n_bytes = (column.to_numpy() for column in sizes.toArrow().columns)
    lengths = n_bytes // SPARSE_ENTRY_DTYPE.itemsize
    within_limit = np.cumsum(lengths) <= max_entries
    sampled_hashes = id_hashes[within_limit].tolist()
    offsets = lengths_to_offsets(lengths[within_limit])
    sample = (
        with_sizes.filter(col("order") <= max(sampled_hashes, default=0))
        .orderBy(*sort_keys)
        .limit(len(sampled_hashes))
        .select(row_number().over(Window.orderBy(*sort_keys)) - 1, "label", "entries")
        .repartition(
            compute_num_partitions(
                examples.sparkSession, offsets[-1], ENTRIES_PER_FETCH
            )
        )
    )
    entries = np.empty(offsets[-1], SPARSE_ENTRY_DTYPE)
    labels = np.empty(len(sampled_hashes), np.int64)
    for i, label, packed in sample.toLocalIterator():
        labels[i], entries[offsets[i] : offsets[i + 1]] = label, np.frombuffer(
            packed, SPARSE_ENTRY_DTYPE
        )
    return SparseRows(entries["feature"], entries["value"], offsets), labels


def _score(docs: DataFrame, model: QualityModel) -> Column:
    def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.array(model.machine.probabilities(featurise(texts, metadata)))

    return make_batched_udf(score_batch, "double")(
        "text", _hash_metadata(docs, model.metadata)
    )


def _hash_metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Return an array with one hash per column. Numeric values are first bucketed by log2 magnitude."""
    is_numeric = {
        name: isinstance(docs.schema[name].dataType, NumericType) for name in columns
    }
    log_buckets = {
        name: floor(log2(F.abs(docs[name].cast("double")) + 1))
        for name in columns
        if is_numeric[name]
    }
    return array(
        *(xxhash64(lit(name), log_buckets.get(name, docs[name])) for name in columns)
    ).cast("array<long>")


def _encode_sparse_entries(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    rows = featurise(texts, metadata)
    entries = np.empty(len(rows.features), SPARSE_ENTRY_DTYPE)
    entries["feature"], entries["value"] = rows.features, rows.values
    return to_binary(entries.view(np.uint8), rows.bounds * SPARSE_ENTRY_DTYPE.itemsize)


def featurise(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build sparse features: a unit-norm word vector, one-hot metadata and statistics interpolated between two knots."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    text_ids, term_hashes, counts = _count_hashes_per_text(
        lengths_to_segment_ids(words.counts), hashes
    )
    frequencies = counts / words.counts[text_ids]

    knot_positions = np.clip(
        _compute_text_statistics(words, hashes, text_ids, frequencies), 0, 1 - 1e-9
    ) * (N_KNOTS - 1)
    knot_features = (
        N_WORD_FEATURES
        + N_METADATA_FEATURES
        + N_KNOTS * np.arange(N_STATISTICS)
        + knot_positions.astype(np.int64)
    )
    metadata_features = N_WORD_FEATURES + to_matrix(metadata) % N_METADATA_FEATURES
    dense_features = np.hstack([knot_features, knot_features + 1, metadata_features])
    dense_values = np.hstack(
        [1 - knot_positions % 1, knot_positions % 1, np.ones(metadata_features.shape)]
    )

    n_distinct = np.bincount(text_ids, minlength=len(texts))
    insert_positions = np.repeat(np.cumsum(n_distinct), dense_features.shape[1])
    features = np.insert(
        term_hashes % N_WORD_FEATURES, insert_positions, dense_features.ravel()
    ).astype(np.int32)
    values = np.insert(
        np.sqrt(frequencies), insert_positions, dense_values.ravel()
    ).astype(np.float32)
    return SparseRows(
        features, values, lengths_to_offsets(n_distinct + dense_features.shape[1])
    )


def _compute_text_statistics(
    words: TokenizedTexts,
    hashes: np.ndarray,
    term_text_ids: np.ndarray,
    frequencies: np.ndarray,
) -> np.ndarray:
    """Compute ``N_STATISTICS`` character, repetition and line statistics per text, mostly in the range [0, 1]."""
    n_texts = len(words.counts)
    n_words = np.maximum(words.counts, 1)
    word_text_ids = lengths_to_segment_ids(words.counts)

    def sum_per_text(
        text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, weights, n_texts)

    bin_indices = (
        np.repeat(np.arange(n_texts) * N_CLASSES, np.diff(words.byte_bounds))
        + BYTE_CLASSES[words.data]
    )
    class_counts = np.bincount(bin_indices, minlength=n_texts * N_CLASSES).reshape(
        n_texts, N_CLASSES
    )[:, 1:]
    n_bytes = np.maximum(class_counts.sum(axis=1), 1)

    is_line_start = np.zeros(len(words) + 1, bool)
    is_line_start[words.bounds] = is_line_start[
        np.searchsorted(words.starts, np.flatnonzero(words.data == 0x0A))
    ] = True
    line_offsets = np.flatnonzero(is_line_start)
    line_text_ids = word_text_ids[line_offsets[:-1]]
    last_words = line_offsets[1:] - 1
    n_lines = np.maximum(sum_per_text(line_text_ids), 1)
    ends_sentence = np.isin(
        words.data[words.starts[last_words] + words.lengths[last_words] - 1],
        list(b'.?"'),
    )

    bigram_starts = words.window_starts(2)
    bigram_text_ids, _, bigram_counts = _count_hashes_per_text(
        word_text_ids[bigram_starts],
        hash_pairs(hashes[bigram_starts], hashes[bigram_starts + 1]),
    )
    distinct_line_text_ids, _, line_counts = _count_hashes_per_text(
        line_text_ids, segment_sums(hashes, line_offsets, np.uint64)
    )
    return np.column_stack(
        [
            np.sqrt(class_counts / n_bytes[:, None]),
            np.log2(1 + words.counts) / 16,
            np.log2(n_bytes / n_words) / 4,
            np.log2(n_words / n_lines) / 10,
            segment_sums(words.lengths <= 3, words.bounds) / n_words,
            segment_sums(words.lengths == 1, words.bounds) / n_words,
            sum_per_text(term_text_ids) / n_words,
            np.sqrt(
                sum_per_text(
                    term_text_ids,
                    frequencies * (frequencies - 1 / n_words[term_text_ids]),
                )
            ),
            sum_per_text(bigram_text_ids, bigram_counts - 1) / n_words,
            sum_per_text(distinct_line_text_ids, line_counts - 1) / n_lines,
            sum_per_text(line_text_ids, ends_sentence) / n_lines,
        ]
    )


def _count_hashes_per_text(
    text_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, value and count of each distinct hash per text, with hashes truncated to 32 bits."""
    keys = np.sort(text_ids << 32 | (hashes >> 32).view(np.int64))
    run_starts = np.flatnonzero(is_run_start(keys))
    return (
        keys[run_starts] >> 32,
        keys[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(keys)),
    )
