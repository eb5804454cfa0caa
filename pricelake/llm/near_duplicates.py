"""Near-duplicate clustering: MinHash LSH candidates, odd sketch filtering and exact Jaccard verification.

Only the connected components are needed, so the pairs in a bucket are never fully enumerated:

1. Deduplicate identical texts before any comparison.
2. Compare each bucket member with the bucket's anchor (its smallest id). This links most duplicates.
3. The only links left to find are between different components. Prune members that share too few
   shingles with all other components combined, which eliminates buckets whose members collide only
   because of a common passage.
4. Compare the remaining members outside a bucket's largest component with the bucket's members in
   size-bounded tiles. Each tile returns a spanning forest.

The corpus is joined once to select the texts that share a bucket. After that, texts are shuffled only for
the pairs and tiles that pass the sketch filter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    first,
    inline,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from pricelake.llm.arrays import byte_lengths, iter_batch_slices, to_matrix
from pricelake.llm.components import label_components
from pricelake.llm.jobs import (
    select_texts_with_id,
    materialize,
    repartition_by_keys,
    make_batched_udf,
)
from pricelake.llm.minhash import (
    SIGNATURE_SCHEMA,
    MinHashScheme,
    ShingleSets,
    estimate_similarity,
    sketch_distances,
)
from pricelake.operators.joins import join_group_aggregates, filter_to_scope
from pricelake.storage.scratch import Scratch

LINK_SCHEMA = "doc_id long, other_id long"
MEMBER_OVERHEAD_BYTES = 1024
VERIFY_BATCH_SIZE = 32


def group_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, tile_bytes: int = 1 << 20
) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity of at least ``percent``.

    Each document is represented by its distinct shingles of ``width`` words, with ASCII letters lowercased; a
    shorter text is a single shingle. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the component) and ``kept`` (whether the two ids are equal). Every link is verified on the full shingle sets,
    and ``MinHashScheme`` bounds the false negative probability. ``tile_bytes`` limits each side of a tile and
    does not affect the result.

    Null or blank texts have no shingles or links, and long texts are never truncated. Rows with a null id are
    dropped. Rows with the same id are treated as one document, which can be linked through any of its texts and
    reports the largest shingle count. Other columns are ignored, and empty input produces empty output.
    """
    scheme = MinHashScheme(width, percent)
    texts = select_texts_with_id(docs).withColumn("digest", unhex(sha2("text", 256)))
    with_signatures = texts.withColumn(
        "signature", make_batched_udf(scheme.sign, SIGNATURE_SCHEMA)("text")
    )
    with Scratch(docs.sparkSession) as scratch:
        signatures = materialize(
            with_signatures.select("doc_id", "digest", "signature.*"), scratch
        )
        non_empty = signatures.filter("n_shingles > 0")
        unique_docs = non_empty.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            first("bands").alias("bands"),
            first("sketch").alias("sketch"),
        )
        collisions = materialize(_find_bucket_collisions(unique_docs), scratch)
        candidates = materialize(
            _with_texts(unique_docs.join(collisions, "doc_id"), texts), scratch
        )

        anchor_components = label_components(_find_anchor_links(candidates, scheme))
        unresolved = _filter_by_shingle_overlap(
            _filter_mixed_buckets(candidates, anchor_components, scratch),
            scheme,
            scratch,
        )
        cross_links = _find_cross_group_links(
            _tiles(unresolved, tile_bytes), candidates, scheme
        )
        canonical_ids = unique_docs.select("digest", col("doc_id").alias("other_id"))
        exact_duplicates = join_group_aggregates(
            non_empty.select("doc_id", "digest"), canonical_ids, ["digest"]
        ).filter("doc_id != other_id")
        components = label_components(
            cross_links.union(anchor_components).union(exact_duplicates.drop("digest"))
        )

        shingle_counts = signatures.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        return materialize(
            _with_component_ids(shingle_counts, components).withColumn(
                "kept", col("doc_id") == col("component_id")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate ``docs``, keeping one full row for the smallest id in each ``group_near_duplicates`` component."""
    canonical_ids = (
        group_near_duplicates(docs, width, percent).filter("kept").select("doc_id")
    )
    return docs.join(
        canonical_ids, docs["doc_id"] == canonical_ids["doc_id"], "left_semi"
    ).dropDuplicates(["doc_id"])


def _find_bucket_collisions(unique_docs: DataFrame) -> DataFrame:
    """Return the documents that share an LSH bucket with another document.

    For the buckets in which a document is not the anchor, ``anchors`` lists their anchor ids and ``buckets``
    lists those with more than two members.
    """
    members = unique_docs.select("doc_id", posexplode("bands").alias("band", "bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"), F.count("*").alias("size")
    )
    is_non_anchor = col("doc_id") != col("anchor")
    return (
        join_group_aggregates(members, buckets.filter("size > 1"), ["bucket"])
        .groupBy("doc_id")
        .agg(
            collect_set(when(is_non_anchor, col("anchor"))).alias("anchors"),
            collect_set(
                when(is_non_anchor & (col("size") > 2), struct("bucket", "band"))
            ).alias("buckets"),
        )
    )


def _with_texts(unique_docs: DataFrame, texts: DataFrame) -> DataFrame:
    joined = unique_docs.join(texts, ["doc_id", "digest"]).dropDuplicates(
        ["doc_id", "digest"]
    )
    return joined.drop("digest").withColumn(
        "weight", octet_length("text") + MEMBER_OVERHEAD_BYTES
    )


def _with_component_ids(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def _find_anchor_links(candidates: DataFrame, scheme: MinHashScheme) -> DataFrame:
    def with_other_column(pairs: DataFrame, name: str) -> DataFrame:
        return pairs.join(
            candidates.select("doc_id", name).toDF("other_id", f"other_{name}"),
            "other_id",
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                byte_lengths(batch["text"]) + byte_lengths(batch["other_text"])
            ):
                pairs = batch[batch_slice]
                shingle_sets = ShingleSets(
                    pa.concat_arrays([pairs["text"], pairs["other_text"]]), scheme
                )
                indices = np.arange(len(pairs))
                yield pairs.select(["doc_id", "other_id"]).filter(
                    shingle_sets.are_similar(indices, indices + len(pairs))
                )

    pairs = candidates.select("doc_id", "sketch", explode("anchors").alias("other_id"))
    differing_bits = zip_with(
        "sketch", "other_sketch", lambda left, right: bit_count(left.bitwiseXOR(right))
    )
    is_close = (
        aggregate(differing_bits, lit(0), lambda acc, bits: acc + bits)
        <= scheme.max_distance
    )
    close_pairs = (
        with_other_column(pairs, "sketch").filter(is_close).select("doc_id", "other_id")
    )
    return with_other_column(
        close_pairs.join(candidates.select("doc_id", "text"), "doc_id"), "text"
    ).mapInArrow(verify_pairs, LINK_SCHEMA)


def _filter_mixed_buckets(
    candidates: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Keep candidates in buckets whose non-anchor members span multiple components.

    Adds ``component_id`` and restricts each candidate's ``buckets`` to those buckets.
    """
    labelled = materialize(
        _with_component_ids(candidates.select("doc_id", "buckets"), components), scratch
    )
    members = labelled.select("doc_id", "component_id", inline("buckets"))
    grouped = filter_to_scope(
        members, _find_cross_group_keys(members, "bucket")
    ).groupBy("doc_id", "component_id")
    buckets = collect_set(struct("bucket", "band")).alias("buckets")
    return grouped.agg(buckets).join(candidates.drop("buckets"), "doc_id")


def _filter_by_shingle_overlap(
    candidates: DataFrame, scheme: MinHashScheme, scratch: Scratch
) -> DataFrame:
    """Drop candidates that share too few shingles with other components to reach the similarity threshold."""
    shingle_sets = make_batched_udf(scheme.hashed_sets, "array<long>")("text")
    candidates = materialize(
        candidates.withColumn("set", shingle_sets).drop("text", "anchors"), scratch
    )
    with_sizes = candidates.withColumn("size", size("set").cast("long"))
    shingles = with_sizes.select(
        "doc_id", "component_id", "size", explode("set").alias("shingle")
    )
    shared_shingles = materialize(_find_cross_group_keys(shingles, "shingle"), scratch)
    unshared_counts = (
        shingles.join(shared_shingles, "shingle", "left_anti")
        .groupBy("doc_id", "size")
        .count()
    )
    low_overlap = unshared_counts.filter(
        100 * col("count") > (100 - scheme.percent) * col("size")
    )
    return materialize(
        with_sizes.drop("set").join(low_overlap, ["doc_id", "size"], "left_anti"),
        scratch,
    )


def _find_cross_group_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one component."""
    spans_components = F.min("component_id") < F.max("component_id")
    return (
        df.groupBy(key)
        .agg(spans_components.alias("is_mixed"))
        .filter("is_mixed")
        .select(key)
    )


def _tiles(candidates: DataFrame, tile_bytes: int) -> DataFrame:
    """Partition each bucket that spans multiple components into a grid of tiles.

    Grid rows partition the probes (members outside the bucket's largest component), and grid
    columns partition the targets (all members).
    """
    members = candidates.select("*", inline("buckets")).withColumn(
        "earlier_bands", F.slice("bands", 1, col("band"))
    )
    largest_component = F.max(struct("weight", "component_id"))
    grids = (
        members.groupBy("bucket", "component_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            largest_component["component_id"].alias("largest_group"),
            ceil((F.sum("weight") - F.max("weight")) / tile_bytes).alias("n_rows"),
            ceil(F.sum("weight") / tile_bytes).alias("n_columns"),
        )
    )
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    tile = col("tile")
    row = pmod(xxhash64("doc_id"), n_rows)
    column = pmod(xxhash64("doc_id"), n_columns)
    is_outside = col("component_id") != col("largest_group")

    def build_tile_ids(start: Column, count: Column, step: Column) -> Column:
        return sequence(start, start + (count - 1) * step, step)

    column_tiles = build_tile_ids(column, n_rows, n_columns)
    row_tiles = build_tile_ids(row * n_columns, n_columns, lit(1).cast("long"))
    return (
        join_group_aggregates(members, grids.filter("n_rows > 0"), ["bucket"])
        .withColumn(
            "tile",
            explode(
                when(is_outside, array_union(column_tiles, row_tiles)).otherwise(
                    column_tiles
                )
            ),
        )
        .select(
            *("bucket", "tile", "doc_id", "component_id", "sketch", "earlier_bands"),
            is_outside.alias("is_outside"),
            (is_outside & (expr("tile div n_columns") == row)).alias("is_probe"),
            (tile % n_columns == column).alias("is_target"),
        )
    )


def _find_cross_group_links(
    tiles: DataFrame, candidates: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    def filter_by_sketch(tile: pa.Table) -> pa.Table:
        has_candidate = np.zeros(len(tile), bool)
        for probe, targets in _iter_candidates(tile, scheme):
            has_candidate[probe] = has_candidate[targets] = True
        return tile.filter(has_candidate)

    def verify_tile(tile: pa.Table) -> pa.Table:
        links = tile["doc_id"].to_numpy()[
            np.array(list(_iter_spanning_links(tile, scheme)), np.int64).reshape(-1, 2)
        ]
        return pa.table({"doc_id": links[:, 0], "other_id": links[:, 1]})

    filtered_tiles = (
        repartition_by_keys(tiles, "bucket", "tile")
        .groupBy("bucket", "tile")
        .applyInArrow(filter_by_sketch, tiles.schema)
    )
    with_texts = filtered_tiles.join(candidates.select("doc_id", "text"), "doc_id")
    return (
        repartition_by_keys(with_texts, "bucket", "tile")
        .groupBy("bucket", "tile")
        .applyInArrow(verify_tile, LINK_SCHEMA)
    )


def _iter_candidates(
    tile: pa.Table, scheme: MinHashScheme
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with the targets in other components that pass the sketch filter, most similar first.

    A pair that shares multiple buckets is only considered in the first one.
    """
    ids, component_ids, is_outside = (
        tile[name].to_numpy() for name in ("doc_id", "component_id", "is_outside")
    )
    sketches = to_matrix(tile["sketch"])
    all_targets = np.flatnonzero(tile["is_target"])
    earlier_bands = to_matrix(tile["earlier_bands"])
    target_sketches = sketches[all_targets]
    for probe in np.flatnonzero(tile["is_probe"]):
        distances = sketch_distances(sketches[probe], target_sketches)
        close_indices = np.flatnonzero(
            (distances <= scheme.max_distance)
            & (component_ids[all_targets] != component_ids[probe])
        )
        if not len(close_indices):
            continue
        targets = all_targets[
            close_indices[np.argsort(-estimate_similarity(distances[close_indices]))]
        ]
        is_reverse_pair = is_outside[targets] & (ids[targets] < ids[probe])
        targets = targets[
            ~is_reverse_pair
            & (earlier_bands[targets] != earlier_bands[probe]).all(axis=1)
        ]
        if len(targets):
            yield probe, targets


def _iter_spanning_links(
    tile: pa.Table, scheme: MinHashScheme
) -> Iterator[tuple[int, int]]:
    """Yield links verified on the full shingle sets, skipping pairs that are already connected."""
    shingle_sets = ShingleSets(tile["text"].combine_chunks(), scheme)
    component_ids = tile["component_id"].to_numpy().copy()
    for probe, targets in _iter_candidates(tile, scheme):
        while len(targets := targets[component_ids[targets] != component_ids[probe]]):
            batch, targets = np.split(targets, [VERIFY_BATCH_SIZE])
            for target in batch[
                shingle_sets.are_similar(np.full(len(batch), probe), batch)
            ]:
                if component_ids[target] != component_ids[probe]:
                    component_ids[component_ids == component_ids[target]] = (
                        component_ids[probe]
                    )
                    yield probe, target
