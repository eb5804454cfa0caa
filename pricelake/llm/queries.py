"""Predefined corpus queries. Each applies one operator to a full table in a dataset directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from pricelake.llm import (
    bpe,
    decontamination,
    extraction,
    language,
    near_duplicates,
    pii,
    quality,
    substrings,
    top_k,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Tokenizer.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train a quality model on the dataset's labelled documents, excluding the 25% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return quality.train(
        read_table(spark, data_dir, "documents"), labels, metadata=["n_chars"]
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language from its markup, its URL and a text model trained on all documents."""
    model = language.train_text_model(read_table(spark, data_dir, "documents"))
    return language.identify_pages(read_table(spark, data_dir, "pages"), model)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.8."""
    return near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents"), width=4, percent=80
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by inner product after quantisation."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(col("embedding"), 256).alias("vector")
    )
    return top_k.search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest of the pattern matches, plus a list of all spans."""
    docs = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return pii.find(docs, pii.bootstrap(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PATTERN_KINDS
        ),
        _sha256(format_spans(filter_spans(*pii.PATTERN_KINDS))).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), load_tokenizer(), round_trip=True
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word passages and return each document's word counts and a digest of the remaining text."""
    deduplicated = substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), width=20
    )
    normalised_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalised_text).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it is in the holdout set."""
    scored = quality.score(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _sha256(value: Column) -> Column:
    return sha2(value, 256)
