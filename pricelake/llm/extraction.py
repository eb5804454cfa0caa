"""Extract the main text of web pages by removing boilerplate, the substrings repeated across a host's pages.

One host can make up a third of a crawl, so its pages are sharded to handle the skew. Substrings found on a given
fraction of a host's pages locate the article. A uniform threshold algorithm (Cao and Wang, 2004) finds them all:

1. Each shard uses a suffix array to emit candidates: long substrings that reach half that fraction locally.
2. Shards that do not emit a candidate contribute less than half of the required page count, so the emitted counts
   must sum to the other half. This limits candidates to 200 / percent average pages of text, for any host size.
3. Each shard of the host counts the pages that contain each remaining candidate.

An advert or section template can appear on far fewer pages, so these are counted without a threshold:

4. Each shard emits the substrings in blocks outside the body text. If an article contains such a block,
   its body text is emitted too, to distinguish inserted boilerplate from part of a republished article.
5. Counts are summed by host and fingerprint, and each total is sent only to the shards that emitted it.
6. Each shard removes the text covered by both kinds of repeated substring and keeps the unique spans.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from pricelake.llm.arrays import (
    lengths_to_offsets,
    reduce_windows,
    hash_pairs,
    lengths_to_segment_ids,
    segment_sums,
    to_strings,
)
from pricelake.llm.article import (
    COVERAGE_THRESHOLD,
    MIN_PAGES,
    select_article_blocks,
    find_body_text,
)
from pricelake.llm.jobs import materialize, repartition_by_keys, make_batched_udf
from pricelake.llm.markup import Block, Element, extract_host, parse_page
from pricelake.llm.suffix_array import count_pages, shared_substrings
from pricelake.llm.words import TokenizedTexts

PAGE_BYTES = 4096
# Carry the host's size on every substring row to avoid a skewed join on host.
HOST_SUBSTRING_KEYS = ["host", "host_pages", "n_shards", "substring"]
SUBSTRING_COUNT_SCHEMA = (
    "host string, host_pages long, n_shards long, substring long, n_pages long"
)


def extract_main_text(
    pages: DataFrame, min_tokens: int = 6, percent: int = 10, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its length ``n_chars`` for each row of ``pages``.

    A repeated substring is a sequence of at least ``min_tokens`` words and block tags found on two or more pages of
    a host. Blocks outside the body text are removed if they appear on two pages, regardless of host size. Only
    substrings on at least ``percent`` percent of the host's pages are used to locate the article, and body text is
    removed only if it is site-wide. Menus, adverts and comments that differ on every page cannot be detected this
    way, so they are also dropped when the markup identifies them. Blocks are joined with a single space, with
    character references decoded and whitespace collapsed. ``shard_bytes`` limits task size without affecting results.

    Returns one row per input row, including duplicates and null ids. Null or empty ``html`` gives empty text, and
    long pages are never truncated. Pages without a host are not compared with other pages. If regions tie, the
    first is chosen as the article. Other columns are ignored, and empty input gives empty output.
    """
    pages_with_host = pages.select(
        col("page_id").cast("long"), "url", "html", extract_host("url").alias("host")
    )
    host_bytes = F.sum(coalesce(octet_length("html"), lit(0)) + PAGE_BYTES)
    host_aggs = F.count("*").alias("host_pages"), least(
        ceil(host_bytes / shard_bytes), F.count("*")
    ).alias("n_shards")
    host_stats = materialize(pages_with_host.groupBy("host").agg(*host_aggs))
    parsed = pages_with_host.withColumn(
        "html", make_batched_udf(_pack_pages, "stream binary, layout binary")("html")
    )
    sharded = (
        parsed.select("page_id", "url", "host", "html.*")
        .join(host_stats.filter("n_shards > 1"), "host", "left")
        .fillna({"n_shards": 1})
        .withColumn("shard", pmod(xxhash64("page_id", "url"), col("n_shards")))
    )
    processor = _ShardProcessor(min_tokens, percent)

    def group_by_shard(df: DataFrame) -> GroupedData:
        return df.toDF(*df.columns).groupBy("host", "shard")

    def group_pages() -> GroupedData:
        return group_by_shard(repartition_by_keys(sharded, "host", "shard"))

    def replicate_to_shards(substrings: DataFrame) -> DataFrame:
        shard = explode(sequence(lit(0), col("n_shards") - 1))
        return repartition_by_keys(substrings, "host", "substring").withColumn(
            "shard", shard
        )

    local_candidates = group_pages().applyInArrow(
        lambda shard: processor.propose(shard), SUBSTRING_COUNT_SCHEMA
    )
    candidates = replicate_to_shards(_on_share_of_host(local_candidates, percent / 2))
    candidate_counts = (
        group_pages()
        .cogroup(group_by_shard(candidates))
        .applyInArrow(
            lambda shard, substrings: processor.count(shard, substrings),
            SUBSTRING_COUNT_SCHEMA,
        )
    )
    frequent_substrings = replicate_to_shards(
        _on_share_of_host(candidate_counts, percent).filter(col("n_pages") >= MIN_PAGES)
    )
    insert_counts = (
        group_pages()
        .cogroup(group_by_shard(frequent_substrings))
        .applyInArrow(
            lambda shard, substrings: processor.list_inserts(shard, substrings),
            "host string, shard long, substring long, n_copies long",
        )
    )
    insert_totals = insert_counts.withColumn(
        "n_copies", F.sum("n_copies").over(Window.partitionBy("host", "substring"))
    )
    repeats = frequent_substrings.unionByName(
        insert_totals.filter(col("n_copies") >= MIN_PAGES), allowMissingColumns=True
    )
    texts = (
        group_pages()
        .cogroup(group_by_shard(repeats))
        .applyInArrow(
            lambda shard, substrings: processor.remove(shard, substrings),
            "page_id long, url string, text string",
        )
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _on_share_of_host(shard_counts: DataFrame, percent: float) -> DataFrame:
    """Sum ``n_pages`` across shards and keep substrings found on at least ``percent`` percent of their host's pages."""
    totals = shard_counts.groupBy(*HOST_SUBSTRING_KEYS).agg(
        F.sum("n_pages").alias("n_pages")
    )
    return totals.filter(100 * col("n_pages") >= percent * col("host_pages"))


def _pack_pages(pages: pa.Array) -> pa.Array:
    """Parse each page into a token stream (one line per block) and a layout, and compress both for the shuffle."""
    compress = zstandard.ZstdCompressor(1).compress
    streams = []
    layouts = []
    for page in to_strings(pages):
        elements, blocks = parse_page(page)
        stream = "".join(
            f"<{elements[block.element].signature}> {block.text}\n" for block in blocks
        )
        tree = [
            (element.parent, element.tag, element.signature, element.names_content)
            for element in elements
        ]
        streams.append(compress(stream.encode()))
        layouts.append(
            compress(
                json.dumps(
                    [tree, [(block.element, block.link_chars) for block in blocks]]
                ).encode()
            )
        )
    return pa.StructArray.from_arrays(
        [pa.array(values, pa.binary()) for values in (streams, layouts)],
        ["stream", "layout"],
    )


def _unpack_page(stream: bytes, layout: bytes) -> tuple[list[Element], list[Block]]:
    tree, block_fields = json.loads(layout)
    texts = (line.partition(" ")[2] for line in stream.decode().split("\n"))
    return [Element(*fields) for fields in tree], [
        Block(*fields, text) for fields, text in zip(block_fields, texts)
    ]


def _decompress(column: pa.ChunkedArray) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, column.to_pylist()))


def _iter_pages(
    shard: pa.Table, streams: list[bytes], tokens: TokenizedTexts
) -> Iterator[tuple[list, list, slice, np.ndarray]]:
    """Yield each page's elements, blocks, slice of the shard's tokens, and block offsets within that slice."""
    for stream, layout, start, end in zip(
        streams, _decompress(shard["layout"]), tokens.bounds, tokens.bounds[1:]
    ):
        elements, blocks = _unpack_page(stream, layout)
        yield elements, blocks, slice(start, end), lengths_to_offsets(
            [block.text.count(" ") + 2 for block in blocks]
        )


def _block_means(values: np.ndarray, offsets: np.ndarray) -> list[float]:
    return (segment_sums(values, offsets) / np.diff(offsets)).tolist()


def _block_copy_counts(n_copies: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Return, per block, the highest copy count reached by at least a ``COVERAGE_THRESHOLD`` fraction of its tokens."""
    n_tokens = np.diff(offsets)
    sorted_counts = n_copies[np.lexsort((n_copies, lengths_to_segment_ids(n_tokens)))]
    return sorted_counts[
        offsets[1:] - np.ceil(COVERAGE_THRESHOLD * n_tokens).astype(np.int64)
    ].tolist()


@dataclass(frozen=True)
class _ShardProcessor:
    """Per-shard logic for each of the four extraction passes."""

    length: int
    percent: int

    def propose(self, shard: pa.Table) -> pa.Table:
        host_stats = shard.select(["host", "host_pages", "n_shards"])[:1].to_pylist()[0]
        min_pages = math.ceil(len(shard) * self.percent / 200)
        if host_stats["n_shards"] == 1:
            host_stats["host_pages"], min_pages = len(shard), max(
                math.ceil(len(shard) * self.percent / 100), MIN_PAGES
            )
        tokens = TokenizedTexts(
            pa.array(
                _decompress(shard["stream"]) if host_stats["host"] else [], pa.binary()
            )
        )
        starts, n_pages = shared_substrings(tokens, self.length, min_pages)
        columns = {
            name: pa.repeat(value, len(starts)) for name, value in host_stats.items()
        }
        return pa.table(
            {
                **columns,
                "substring": self._fingerprints(tokens)[starts],
                "n_pages": n_pages,
            }
        )

    def count(self, shard: pa.Table, candidates: pa.Table) -> pa.Table:
        n_pages = np.zeros(len(candidates), np.int64)
        if len(candidates):
            tokens = TokenizedTexts(pa.array(_decompress(shard["stream"]), pa.binary()))
            starts, row_indices = self._occurrences(tokens, candidates)
            n_pages = count_pages(
                row_indices,
                lengths_to_segment_ids(tokens.counts)[starts],
                len(candidates),
            )
        return (
            candidates.select(HOST_SUBSTRING_KEYS)
            .append_column("n_pages", pa.array(n_pages))
            .filter(n_pages > 0)
        )

    def list_inserts(self, shard: pa.Table, frequent_substrings: pa.Table) -> pa.Table:
        streams = (
            _decompress(shard["stream"])
            if len(shard) and shard["host"][0].as_py()
            else []
        )
        tokens = TokenizedTexts(pa.array(streams, pa.binary()))
        starts, keys = self._insert_keys(
            shard, streams, tokens, self._shares(tokens, frequent_substrings)
        )
        keys, key_indices = np.unique(keys, return_inverse=True)
        n_copies = count_pages(
            key_indices, lengths_to_segment_ids(tokens.counts)[starts]
        )
        shard_keys = shard.select(["host", "shard"]).take(np.zeros(len(keys), np.int64))
        return shard_keys.append_column("substring", pa.array(keys)).append_column(
            "n_copies", pa.array(n_copies)
        )

    def remove(self, shard: pa.Table, repeats: pa.Table) -> pa.Table:
        streams = _decompress(shard["stream"])
        tokens = TokenizedTexts(pa.array(streams, pa.binary()))
        frequent_substrings, insert_totals = (
            repeats.filter(repeats[count_col].is_valid())
            for count_col in ("n_pages", "n_copies")
        )
        page_fractions = self._shares(tokens, frequent_substrings)
        n_copies = np.zeros(len(tokens))
        if len(insert_totals):
            starts, keys = self._insert_keys(shard, streams, tokens, page_fractions)
            key_totals = (
                insert_totals["n_copies"]
                .take(pc.index_in(keys, insert_totals["substring"]))
                .fill_null(1)
            )
            n_copies = self._highest_over(tokens, starts, key_totals.to_numpy())

        texts = []
        for elements, blocks, page_slice, offsets in _iter_pages(
            shard, streams, tokens
        ):
            means = (
                _block_means(values, offsets)
                for values in (
                    page_fractions[page_slice] > 0,
                    page_fractions[page_slice],
                )
            )
            copy_counts = (
                _block_copy_counts(n_copies[page_slice], offsets)
                if n_copies[page_slice].any()
                else 1
            )
            texts.append(
                " ".join(
                    block.text
                    for block in select_article_blocks(
                        elements, blocks, *means, copy_counts
                    )
                )
            )
        return shard.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )

    def _shares(
        self, tokens: TokenizedTexts, frequent_substrings: pa.Table
    ) -> np.ndarray:
        """Return, per token, the fraction of host pages containing the most frequent substring that covers it."""
        starts, row_indices = self._occurrences(tokens, frequent_substrings)
        page_fractions = (
            frequent_substrings["n_pages"].to_numpy()
            / frequent_substrings["host_pages"].to_numpy()
        )
        return self._highest_over(tokens, starts, page_fractions[row_indices])

    def _highest_over(
        self, tokens: TokenizedTexts, starts: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Return, per token, the maximum value among the substrings that cover it, or 0 if there are none."""
        padded = np.zeros(len(tokens) + self.length - 1)
        padded[starts + self.length - 1] = values
        return reduce_windows(padded, self.length, np.maximum)

    def _insert_keys(
        self,
        shard: pa.Table,
        streams: list[bytes],
        tokens: TokenizedTexts,
        page_fractions: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return start offsets and keys for non-body substrings, and all substrings on pages with a possible insert.

        Body text is keyed separately, so a quotation is not counted as a duplicate of the passage it quotes.
        """
        is_non_body, page_has_insert = np.zeros((2, len(tokens)), bool)
        for elements, blocks, page_slice, offsets in _iter_pages(
            shard, streams, tokens
        ):
            body_indices, page_has_insert[page_slice] = find_body_text(
                elements, blocks, _block_means(page_fractions[page_slice], offsets)
            )
            is_non_body[page_slice] = np.repeat(
                [i not in body_indices for i in range(len(blocks))], np.diff(offsets)
            )
        starts = tokens.window_starts(self.length)
        overlaps_non_body = reduce_windows(is_non_body, self.length, np.logical_or)
        starts = starts[overlaps_non_body[starts] | page_has_insert[starts]]
        return starts, self._fingerprints(tokens)[starts] ^ overlaps_non_body[starts]

    def _fingerprints(self, tokens: TokenizedTexts) -> np.ndarray:
        return reduce_windows(tokens.hashes(), self.length, hash_pairs).view(np.int64)

    def _occurrences(
        self, tokens: TokenizedTexts, substrings: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset of each match and its row index in ``substrings``."""
        starts = tokens.window_starts(self.length)
        row_indices = (
            pc.index_in(self._fingerprints(tokens)[starts], substrings["substring"])
            .fill_null(-1)
            .to_numpy()
        )
        return starts[row_indices >= 0], row_indices[row_indices >= 0]
