"""Reports on staged rows excluded by validation, with their exclusion reasons and source files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from pricelake.marts.validation import (
    has_valid_key,
    has_valid_price,
    has_valid_tax_id,
    get_version_order,
)
from pricelake.operators.joins import join_group_aggregates
from pricelake.quality.checks import warn_above
from pricelake.schemas import OBSERVATION_KEY

VERSION_COLUMNS = get_version_order(["purchase_price"])
QUARANTINE_COLUMNS = (
    "reason",
    "source_file",
    "ingested_at",
    *OBSERVATION_KEY,
    "sale_price",
    "purchase_price",
)
VALIDATION_STATUSES = ("valid", "superseded", "bad_tax_id", "bad_date", "bad_price")
COPIES_PER_ROW = 100_000


def classify_versions(staged: DataFrame) -> DataFrame:
    """Return each distinct observation version with its validation status (``verdict``) and row count (``n_copies``).

    One copy of the latest version is marked ``valid`` or ``bad_price``; its exact duplicates are ``superseded``.
    Latest versions are found with an aggregate and a join, because a ranking window would sort a hot key in one task.
    """
    version = struct(*VERSION_COLUMNS)
    versions = staged.groupBy(*OBSERVATION_KEY, *VERSION_COLUMNS).agg(
        count("*").alias("n_rows")
    )
    multi_version_keys = (
        versions.groupBy(*OBSERVATION_KEY)
        .agg(
            F.max(version).alias("winner"),
            (F.sum("n_rows") > F.max("n_rows")).alias("has_rivals"),
        )
        .filter("has_rivals")
    )
    n_selected = (has_valid_key() & (version == coalesce("winner", version))).cast(
        "bigint"
    )
    exclusion_reason = (
        when(~has_valid_tax_id(), "bad_tax_id")
        .when(isnull("observed_on"), "bad_date")
        .otherwise("superseded")
    )
    status_counts = array(
        _verdict_struct(
            when(has_valid_price(), "valid").otherwise("bad_price"), n_selected
        ),
        _verdict_struct(exclusion_reason, col("n_rows") - n_selected),
    )
    return (
        join_group_aggregates(versions, multi_version_keys, OBSERVATION_KEY, "left")
        .select(*OBSERVATION_KEY, *VERSION_COLUMNS, inline(status_counts))
        .filter("n_copies > 0")
    )


def find_excluded_rows(staged: DataFrame) -> DataFrame:
    """Return every staged row excluded by validation, including duplicates, with its ``reason``."""
    excluded = (
        classify_versions(staged)
        .filter("verdict != 'valid'")
        .withColumnRenamed("verdict", "reason")
    )
    # Explode in two steps with a shuffle in between, so that a heavily duplicated row is spread across tasks.
    chunk_starts = sequence(lit(1), col("n_copies"), lit(COPIES_PER_ROW))
    chunk_end = least("n_copies", col("first_copy") + COPIES_PER_ROW - 1)
    return (
        excluded.withColumn("first_copy", explode(chunk_starts))
        .repartition(staged.sparkSession.sparkContext.defaultParallelism)
        .withColumn("copy", explode(sequence("first_copy", chunk_end)))
        .select(*QUARANTINE_COLUMNS)
    )


def build_file_quality_scorecard(staged: DataFrame) -> DataFrame:
    """Return row counts by validation status, the exclusion rate and the date range for each source file."""
    n_copies = col("n_copies")
    status_counts = [
        F.sum(when(col("verdict") == status, n_copies).otherwise(0)).alias(
            f"n_{status}"
        )
        for status in VALIDATION_STATUSES
    ]
    exclusion_rate = (col("n_rows") - col("n_valid")) / col("n_rows")
    return (
        classify_versions(staged)
        .groupBy("source_file")
        .agg(
            F.sum(n_copies).alias("n_rows"),
            *status_counts,
            F.min("observed_on").alias("first_observed_on"),
            F.max("observed_on").alias("last_observed_on"),
        )
        .select(
            "source_file",
            "n_rows",
            *(f"n_{status}" for status in VALIDATION_STATUSES),
            exclusion_rate.alias("exclusion_rate"),
            warn_above(exclusion_rate).alias("status"),
            "first_observed_on",
            "last_observed_on",
        )
    )


def _verdict_struct(status: Column, n_copies: Column) -> Column:
    return struct(status.alias("verdict"), n_copies.alias("n_copies"))
