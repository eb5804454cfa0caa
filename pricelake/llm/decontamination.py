"""Detect benchmark contamination in a corpus, either verbatim or with numbers, names and units substituted.

Uses only built-in DataFrame functions, so no Python runs on the executors.

1. Normalise each text into lowercase words without punctuation, and a template with typed placeholders.
   Consecutive words of one type collapse into one slot, so "Mary Ann" matches "Tom" and "twenty-five" matches "12".
2. Hash sliding windows of both forms and join them to the benchmark index. A bounded-size Bloom filter is
   applied first, so only likely matches are shuffled, regardless of benchmark size.
3. Group template matches with the same document-to-item offset into an alignment. An alignment is valid only
   if its slots are consistent: the item's names and units must map one-to-one to those of the document.
   Slots alone can match by chance, so the alignment as a whole must also contain enough fixed words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    broadcast,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pricelake.llm.jobs import materialize
from pricelake.storage.scratch import Scratch

TOKEN_PATTERN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++)*+|[\p{Sc}%°]"
NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"

# Vocabulary for each slot type. Digits (numbers) and words containing capitals (names) are detected separately.
SLOT_WORDS = {
    NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
        seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million""",
    UNIT: """$ € £ ¥ % ° percent dollar dollars euro euros cent cents pound pounds mm cm km meter meters metre metres
        centimeter centimeters kilometer kilometers kilometre kilometres inch inches foot feet yard yards mile miles mph
        mg kg gram grams kilogram kilograms ounce ounces oz lb lbs ton tons ml liter liters litre litres gallon gallons
        cup cups second seconds minute minutes hour hours day days week weeks month months year years degree degrees""",
    PRONOUN: "he she him her his hers",
}

BLOOM_FILTER_WORDS = 1 << 20
MIN_ITEM_WORDS = 4


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 8,
    min_words: int = 13,
    percent: int = 80,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs where a benchmark item appears anywhere in a document's ``text``.

    An item has leaked if matching windows of ``width`` words cover at least ``min_words`` or ``percent`` percent
    of its words. Also returns ``coverage`` as a fraction, and ``reparameterised``, which is true if the leak is only
    detected with template matching. Items shorter than a window must match verbatim and in full. Items with fewer
    than four words or no text are skipped, as they are too common to indicate a leak.

    Null and empty documents never match, and rows with a null ``doc_id`` are skipped. Rows with the same id are
    treated as one document, and benchmark items are deduplicated. Other columns are ignored. The result is empty
    if either input is empty.
    """
    items = _canonicalize_text(
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("item", xxhash64("item_id", "text"))
    )
    items = items.withColumn("n_words", size("words")).filter(
        col("n_words") >= min(MIN_ITEM_WORDS, width)
    )
    with Scratch(docs.sparkSession) as scratch:
        index = materialize(_build_benchmark_index(items, width), scratch)
        short_widths = [
            row[0]
            for row in index.filter(col("n_words") < width)
            .select("n_words")
            .distinct()
            .collect()
        ]
        texts = _canonicalize_text(
            docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
        )
        coverage = _compute_item_coverage(
            _match_windows(texts, index, width, short_widths),
            least_fixed=width - width // 2,
        )

        def meets_threshold(count_col: str) -> Column:
            return (col(count_col) >= min_words) | (
                100 * col(count_col) >= percent * col("n_words")
            )

        fraction = col("n_covered") / col("n_words")
        is_reparameterised = ~meets_threshold("n_verbatim")
        leaks = coverage.filter(meets_threshold("n_covered"))
        return materialize(
            leaks.select(
                "doc_id",
                "item_id",
                fraction.alias("coverage"),
                is_reparameterised.alias("reparameterised"),
            )
        )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, leak count ``n_items`` and highest-coverage leak."""
    best_match = F.max(struct("coverage", "item_id", "reparameterised")).alias("best")
    leaks = (
        find_leaks(docs, benchmark)
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), best_match)
    )
    flagged = docs.select("doc_id").join(leaks, "doc_id", "left").fillna({"n_items": 0})
    return flagged.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "best.*"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, leaving all other rows unchanged."""
    leaks = find_leaks(docs, benchmark)
    return docs.join(leaks, docs["doc_id"] == leaks["doc_id"], "left_anti")


def _canonicalize_text(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``words``, their ``types`` and ``bounds``, the offsets of its template segments.

    ``fillers`` holds a hash of the words in each name or unit segment.
    """

    def classify_token(token: Column, word: Column) -> Column:
        token_type = when((word >= "0") & (word < ":"), NUMBER)
        for slot, words in SLOT_WORDS.items():
            token_type = token_type.when(word.isin(words.split()), slot)
        return token_type.when(token != word, NAME).otherwise(word)

    def is_boundary(pos: Column) -> Column:
        token_type = get("types", pos)
        return ~(
            token_type.startswith("<") & token_type.eqNullSafe(get("types", pos - 1))
        )

    def hash_filler(start: Column, segment_idx: Column) -> Column:
        words = F.slice("words", start + 1, get("bounds", segment_idx + 1) - start)
        return when(get("types", start).isin(NAME, UNIT), xxhash64(words))

    return (
        df.withColumn("tokens", regexp_extract_all("text", lit(TOKEN_PATTERN), 0))
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("types", zip_with("tokens", "words", classify_token))
        .withColumn("bounds", F.filter(sequence(lit(0), size("words")), is_boundary))
        .withColumn("fillers", transform("bounds", hash_filler))
        .drop("text", "tokens")
    )


def _hash_word_window(width: int) -> Column:
    """Hash ``width`` words from ``start``. Out-of-range positions are ignored, so a short text is a single window."""
    return xxhash64(
        lit("words"), *(get("words", col("start") + offset) for offset in range(width))
    )


def _template_window(width: int) -> list[Column]:
    """Return the fixed words and placeholders of the template window that begins at segment ``start``."""
    return [
        get("types", get("bounds", col("start") + offset)) for offset in range(width)
    ]


def _window_fillers(width: int) -> Column:
    """Return the slot fillers of the template window that begins at segment ``start``."""
    return F.slice("fillers", col("start") + 1, width)


def _explode_window_starts(df: DataFrame, width: int) -> DataFrame:
    return df.withColumn(
        "start", explode(sequence(lit(0), greatest(size("words") - width, lit(0))))
    )


def _build_text_windows(
    texts: DataFrame, width: int, short_widths: list[int]
) -> DataFrame:
    widths = [width, *short_widths]
    keys = array(xxhash64(*_template_window(width)), *map(_hash_word_window, widths))
    return _explode_window_starts(texts, min(widths)).withColumn("key", explode(keys))


def _build_benchmark_index(items: DataFrame, width: int) -> DataFrame:
    """Build an index of benchmark windows, with the word positions that each covers in ``places``.

    Includes every template window that has a slot. Only template windows have ``item_start`` and ``fixed``,
    the positions of their fixed words.
    """
    windows = _explode_window_starts(items, width)
    start = col("start")
    item_cols = ["item", "item_id", "n_words"]
    verbatim = windows.select(
        *item_cols,
        _hash_word_window(width).alias("key"),
        sequence(start, least(start + width, "n_words") - 1).alias("places"),
    )
    segment_starts = F.slice("bounds", start + 1, width)
    templates = windows.filter(start + width < size("bounds")).select(
        *item_cols,
        xxhash64(*_template_window(width)).alias("key"),
        sequence(get("bounds", start), get("bounds", start + width) - 1).alias(
            "places"
        ),
        start.alias("item_start"),
        array(*_template_window(width)).alias("pattern"),
        _window_fillers(width).alias("expected"),
        F.filter(segment_starts, lambda pos: ~get("types", pos).startswith("<")).alias(
            "fixed"
        ),
    )
    return verbatim.unionByName(
        templates.filter(size("fixed") < width), allowMissingColumns=True
    )


def _match_windows(
    texts: DataFrame, index: DataFrame, width: int, short_widths: list[int]
) -> DataFrame:
    """Join document windows to the benchmark index, with each window's slot fillers in ``found``.

    Do not use higher-order functions here. A lambda would break whole-stage codegen before the text arrays are
    pruned, and Spark would then hold a copy of the full text for every matching window at once.
    """
    candidates = _apply_bloom_filter(
        _build_text_windows(texts, width, short_widths), index
    )
    return candidates.select(
        "doc_id", "key", "start", _window_fillers(width).alias("found")
    ).join(index, "key")


def _apply_bloom_filter(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Prefilter windows with a broadcast Bloom filter of the index keys, at most ``BLOOM_FILTER_WORDS`` rows."""
    word_idx = pmod("key", lit(BLOOM_FILTER_WORDS))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = index.groupBy(word_idx.alias("filter_word")).agg(
        bit_or(bitmask).alias("filter_bits")
    )
    probed = windows.join(broadcast(bloom_filter), word_idx == col("filter_word"))
    return probed.filter(col("filter_bits").bitwiseAND(bitmask) == bitmask)


def _compute_item_coverage(matches: DataFrame, least_fixed: int) -> DataFrame:
    """Count the words of each item that each document covers. Collected sets are bounded by the size of one item.

    An alignment needs at least ``least_fixed`` fixed words across its windows. Some items have fewer, so an
    alignment that spans the whole item needs only one fixed word or unchanged name.
    """
    pair_keys = ["doc_id", "item", "item_id", "n_words"]
    offset = (col("start") - col("item_start")).alias("offset")
    # Exclude numbers from the consistency check, because equal numbers in a question are usually coincidental.
    slots = F.filter(
        arrays_zip("pattern", "expected", "found"),
        lambda slot: slot["pattern"].isin(NAME, UNIT),
    )

    def collect_union(array_col: Column | str) -> Column:
        return array_distinct(flatten(collect_set(array_col)))

    def is_unique(field: str) -> Column:
        return size(array_distinct(col("slots")[field])) == size("slots")

    alignments = matches.groupBy(*pair_keys, offset).agg(
        collect_union("places").alias("places"),
        collect_union(slots).alias("slots"),
        size(collect_union("fixed")).alias("n_fixed"),
    )
    consistent_alignments = alignments.filter(
        is_unique("expected") & is_unique("found")
    )
    is_verbatim = col("offset").isNull()
    n_fixed = col("n_fixed")
    has_unchanged_name = exists(
        "slots",
        lambda slot: (slot["pattern"] == NAME) & (slot["expected"] == slot["found"]),
    )
    is_full_match = (size("places") == col("n_words")) & (
        (n_fixed > 0) | has_unchanged_name
    )
    valid_alignments = consistent_alignments.filter(
        is_verbatim | (n_fixed >= least_fixed) | is_full_match
    )
    verbatim_positions = when(is_verbatim, col("places"))
    return valid_alignments.groupBy(*pair_keys).agg(
        size(collect_union("places")).alias("n_covered"),
        size(collect_union(verbatim_positions)).alias("n_verbatim"),
    )
