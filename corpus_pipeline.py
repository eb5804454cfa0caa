"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes the previous stage's output and the dataset directory containing the labels and benchmark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from pricelake.llm import bpe, decontamination, near_duplicates, pii, quality
from pricelake.llm.jobs import materialize
from pricelake.llm.queries import load_tokenizer, read_table, train_quality_model


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. Null text is scored as empty; duplicate rows score the same."""
    return quality.filter_by_score(docs, train_quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id.

    Documents with no words are all kept. Rows with a null id are dropped.
    """
    return near_duplicates.drop_near_duplicates(docs, width=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Null or empty texts and duplicates of clean rows are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return pii.redact(docs, pii.bootstrap(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` and flag whether decoding restores its text. Null text has no tokens."""
    is_lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    return bpe.encode(docs, load_tokenizer(), round_trip=True).select(
        *("doc_id", "lang", "source", "token_ids"),
        size("token_ids").cast("long").alias("n_tokens"),
        is_lossless.alias("round_trip_ok"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    Empty input produces an empty result. Extra columns pass through unchanged until the last stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
