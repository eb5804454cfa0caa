"""Bayesian language identification from a page's text, declared language and URL.

    P(language | page) is proportional to P(text | language) * P(declared | language) * P(language | host)

The last two terms are estimated from the crawl itself, using the text-only predictions of all other pages as votes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    col,
    element_at,
    greatest,
    lit,
    make_valid_utf8,
    map_from_arrays,
    nullif,
    regexp_extract,
    substring_index,
    transform,
    when,
    zip_with,
)

from pricelake.llm.arrays import (
    byte_lengths,
    flatten_to_bytes,
    segment_sums,
    iter_batch_slices,
    to_lists,
    to_strings,
)
from pricelake.llm.jobs import materialize, make_batched_udf
from pricelake.llm.markup import declared_language, extract_host, parse_page
from pricelake.operators.joins import join_group_aggregates

UNDETERMINED = "und"
MAX_LANGUAGES = 256
NGRAM_LENGTHS = (1, 2, 3, 4)
BUCKET_BITS = 16
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
LETTER_BYTE_TABLE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint8,
)
BACKGROUND_SHARE = 0.1
# Down-weight the scores because each byte appears in ten overlapping, highly correlated n-grams.
NGRAM_WEIGHT = 1 / sum(NGRAM_LENGTHS)

# Prior accuracy of the declared language and the country-code TLD, before any votes are counted.
TRUST_IN_MARKUP, TRUST_IN_SUFFIX = 0.9, 0.7
# Country-code TLDs by dominant language.
COUNTRY_SUFFIXES = {
    "de": "at ch de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}
# Registrable domain: the last two labels of a host, or three under a suffix such as co.uk.
DOMAIN_PATTERN = r"(?<![^.])[^.]++(?:\.(?:ac|com?|edu|gov|net|org)(?=\...$))?\.?[^.]*$"


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model with per-language log probabilities for each hashed byte n-gram bucket."""

    languages: list[str]
    log_chances: np.ndarray

    def likelihoods(self, texts: pa.Array) -> pa.Array:
        """Return each text's per-language likelihoods, normalised to sum to 1 and uniform if it has no letters."""
        buckets, offsets = _hash_ngrams(texts)
        scores = np.column_stack(
            [
                segment_sums(row[buckets].sum(axis=0), offsets)
                for row in self.log_chances
            ]
        )
        probs = np.exp(NGRAM_WEIGHT * (scores - scores.max(axis=1, keepdims=True)))
        probs /= probs.sum(axis=1, keepdims=True)
        return to_lists(probs.ravel(), np.arange(len(texts) + 1) * len(self.languages))


def train_text_model(docs: DataFrame) -> TextModel:
    """Train a model on the n-gram counts of the full ``text`` per ``lang``, skipping rows where either is null.

    Only the fixed-size count table is collected. Empty input gives a model whose only language is ``und``.
    """
    labelled_df = docs.select("lang", make_valid_utf8("text").alias("text")).dropna()
    languages_df = docs.select("lang").dropna().distinct().limit(MAX_LANGUAGES + 1)
    languages = sorted(row.lang for row in languages_df.collect()) or [UNDETERMINED]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A text model holds at most {MAX_LANGUAGES} languages")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                row = languages.index(language.as_py())
                for batch_slice in iter_batch_slices(byte_lengths(texts)):
                    counts[row] += np.bincount(
                        _hash_ngrams(texts[batch_slice])[0].ravel(),
                        minlength=1 << BUCKET_BITS,
                    )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        labelled_df.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    counts[:, _hash_ngrams(pa.array([""]))[0].ravel()] = 0
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (
        (1 - BACKGROUND_SHARE) * frequencies
        + BACKGROUND_SHARE * frequencies.mean(axis=0)
        + 1e-9
    )
    return TextModel(languages, np.log(smoothed).astype(np.float32))


def identify_pages(
    pages: DataFrame, model: TextModel, prior_strength: float = 4.0
) -> DataFrame:
    """Predict each page's ``language`` from its full visible text, its ``html`` declaration and its ``url``.

    Returns ``page_id``, ``url``, ``language``, its posterior ``confidence``, and the per-signal predictions
    ``text_language``, ``declared_language`` and ``host_language``. Priors are smoothed hierarchically, from host
    to domain to TLD to the whole crawl, with a pseudocount of ``prior_strength`` pages at each level.

    Emits one row per input row, including duplicates and null IDs. If ``html`` is null or has no letters, the
    prediction relies on the URL; a null ``url`` falls back to the crawl prior. Ties are broken alphabetically.
    Other columns are ignored, and empty input gives empty output.
    """

    def score_html(html: pa.Array) -> pa.Array:
        texts = [
            " ".join(block.text for block in parse_page(page)[1])
            for page in to_strings(html)
        ]
        return model.likelihoods(pa.array(texts, pa.string()))

    likelihood = make_batched_udf(score_html, "array<double>")("html").alias(
        "likelihood"
    )
    evidence = materialize(
        pages.select(
            "page_id", "url", declared_language("html").alias("declared"), likelihood
        )
    )
    return _combine_evidence(evidence, model.languages, prior_strength)


def _combine_evidence(
    evidence: DataFrame, languages: list[str], prior_strength: float
) -> DataFrame:
    language_codes = lit(languages)

    def smooth_votes(group: str, excluded: str, prior: Column) -> Column:
        """Smooth a group's vote distribution towards ``prior``, leaving out ``excluded`` to avoid double counting."""
        votes = zip_with(
            f"{group}_votes",
            f"{excluded}_votes",
            lambda total, x: greatest(total - x, lit(0.0)),
        )
        return _normalise_weights(
            zip_with(votes, prior, lambda n, prob: n + prior_strength * prob)
        )

    def prior_from_hint(language: Column, accuracy: float) -> Column:
        def interpolate(code: Column, base_prob: Column) -> Column:
            return (
                when(code == language, accuracy).otherwise(0)
                + (1 - accuracy) * base_prob
            )

        return _normalise_weights(zip_with(language_codes, "crawl_prior", interpolate))

    def argmax_language(probs_col: str) -> Column:
        return element_at(
            language_codes, array_position(probs_col, array_max(probs_col)).cast("int")
        )

    by_suffix = {
        suffix: code
        for code, suffixes in COUNTRY_SUFFIXES.items()
        for suffix in suffixes.split()
    }
    suffix_language = map_from_arrays(
        lit(list(by_suffix)), lit(list(by_suffix.values()))
    )[col("suffix")]
    crawl_prior = col("crawl_prior")
    declared = col("declared")
    derived_columns = {
        "crawl_prior": smooth_votes(
            "crawl", "page", lit([1 / len(languages)] * len(languages))
        ),
        "suffix_prior": smooth_votes(
            "suffix", "domain", prior_from_hint(suffix_language, TRUST_IN_SUFFIX)
        ),
        "domain_prior": smooth_votes("domain", "host", col("suffix_prior")),
        "prior": when(col("host") == "", crawl_prior).otherwise(
            smooth_votes("host", "page", col("domain_prior"))
        ),
        "given_markup": when(declared == "", crawl_prior).otherwise(
            smooth_votes("declared", "page", prior_from_hint(declared, TRUST_IN_MARKUP))
        ),
        "markup_likelihood": zip_with(
            "given_markup", crawl_prior, lambda conditional, prior: conditional / prior
        ),
        "posterior": _normalise_weights(
            _multiply_elementwise(
                _multiply_elementwise("likelihood", "markup_likelihood"), "prior"
            )
        ),
    }
    pages = _with_votes(evidence, len(languages))
    for name, expr in derived_columns.items():
        pages = pages.withColumn(name, expr)
    return pages.select(
        "page_id",
        "url",
        argmax_language("posterior").alias("language"),
        array_max("posterior").alias("confidence"),
        when(array_max("page_votes") > 0, argmax_language("likelihood")).alias(
            "text_language"
        ),
        nullif(declared, lit("")).alias("declared_language"),
        argmax_language("prior").alias("host_language"),
    )


def _with_votes(evidence: DataFrame, n_languages: int) -> DataFrame:
    """Add each page's votes and the vote totals for its host, domain, TLD, declared language and the whole crawl."""
    pages = evidence.withColumn("host", extract_host("url")).withColumns(
        {
            "domain": regexp_extract("host", DOMAIN_PATTERN, 0),
            "suffix": substring_index("host", ".", -1),
            "page_votes": transform(
                "likelihood", lambda prob: prob - array_min("likelihood")
            ),
        }
    )

    def sum_votes(level: str, source: str = "page") -> Column:
        return array(
            *(F.sum(col(f"{source}_votes")[i]) for i in range(n_languages))
        ).alias(f"{level}_votes")

    levels = ("host", "domain", "suffix", "declared")
    sites = site_totals = materialize(pages.groupBy(*levels).agg(sum_votes("site")))
    for level in levels:
        sites = join_group_aggregates(
            sites, site_totals.groupBy(level).agg(sum_votes(level, "site")), [level]
        )
    crawl_votes = [
        total or 0.0 for total in site_totals.agg(sum_votes("crawl", "site")).first()[0]
    ]
    sites = materialize(sites.drop("domain", "suffix", "site_votes"))
    return pages.join(sites, ["host", "declared"]).withColumn(
        "crawl_votes", lit(crawl_votes)
    )


def _multiply_elementwise(left: Column | str, right: Column | str) -> Column:
    return zip_with(left, right, lambda x, y: x * y)


def _normalise_weights(weights: Column) -> Column:
    def divide_by_sum(arr: Column) -> Column:
        return aggregate(
            arr,
            lit(0.0),
            lambda a, b: a + b,
            lambda total: transform(arr, lambda x: x / total),
        )

    return transform(array(weights), divide_by_sum)[0]


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets by n-gram length and byte position, plus text offsets. Space padding separates texts."""
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts), before=b"   ", after=b"   ")
    windows = np.ndarray(
        len(data),
        "<u4",
        LETTER_BYTE_TABLE[np.append(data, np.zeros(3, np.uint8))],
        strides=(1,),
    ).copy()
    hashes = np.stack(
        [(windows << 8 * (4 - length)) + length for length in NGRAM_LENGTHS]
    )
    hashes ^= hashes >> 15
    hashes *= HASH_MULTIPLIER
    return hashes >> 32 - BUCKET_BITS, offsets
