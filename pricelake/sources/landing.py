"""Landing: fetch the manifest's sources and update the download folder."""

import logging
from dataclasses import dataclass
from urllib.error import HTTPError

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, concat, last, lit, max_by, when

from pricelake.errors import NoInputError
from pricelake.operators.aggregates import conditional_counts
from pricelake.sources import fileio
from pricelake.sources.files import (
    map_files,
    repartition_across_cores,
    is_safe_relative_path,
    write_files,
)
from pricelake.storage.folders import Folder
from pricelake.storage.scratch import Scratch, keep

log = logging.getLogger(__name__)

MIN_HTTP_ERROR_STATUS = 400
FETCH_RESULT_SCHEMA = (
    "status string, n_csv_members bigint, member_name string, n_bytes bigint, sha256 string, "
    "path string, problem string"
)


@dataclass(frozen=True)
class LandingReport:
    """Counts by status, plus one row per manifest entry with any error details in ``reason`` and ``problem``."""

    entries: DataFrame
    n_landed: int
    n_unchanged: int
    n_errors: int

    def raise_if_fruitless(self) -> None:
        """Raise ``NoInputError`` if the manifest is empty or every entry failed."""
        if not self.n_landed + self.n_unchanged:
            raise NoInputError(
                "Every source failed"
                if self.n_errors
                else "The manifest lists no source"
            )


def fetch_sources(
    manifest: DataFrame, folder: str, portal: DataFrame | None = None
) -> DataFrame:
    """Fetch the CSV for each distinct ``uri`` into ``folder``, named by its hash, unzipping where needed.

    URLs are downloaded and file paths are copied. If a ``portal`` table (``uri``, ``status_code``,
    ``file_bytes``) is given, URIs are looked up there instead, and unmatched URIs produce no row.
    Fetch errors are reported in ``status`` and never fail the job.
    """
    spark = manifest.sparkSession
    target_uri = Folder(spark, folder).uri
    sources = manifest.select("uri", _is_zip()).distinct()
    if portal is None:
        inputs = sources.withColumn("answer", _qualified_uri(spark)).repartition(
            spark.sparkContext.defaultParallelism
        )
    else:
        inputs = portal.select(
            "uri", "status_code", col("file_bytes").alias("answer")
        ).join(sources, "uri")

    def fetch(source: str | bytes, is_zip: bool, status_code: int = 0) -> dict:
        if status_code >= MIN_HTTP_ERROR_STATUS:
            return {
                "status": f"http_{status_code}",
                "problem": f"the address answered {status_code}",
            }
        try:
            if not is_zip:
                return {
                    "status": "ok",
                    **fileio.store(fileio.read_chunks(source), target_uri),
                }
            if isinstance(source, str):
                source = fileio.store(
                    fileio.read_chunks(source), f"{target_uri}/archives"
                )["path"]
        except fileio.SourceError as error:
            is_http_error = isinstance(error.__cause__, HTTPError)
            return {
                "status": (
                    f"http_{error.__cause__.code}" if is_http_error else "unreachable"
                ),
                "problem": str(error),
            }
        return fileio.extract_first_csv(source, target_uri)

    input_cols = [
        name for name in ("answer", "is_zip", "status_code") if name in inputs.columns
    ]
    return map_files(
        inputs, fetch, input_cols, FETCH_RESULT_SCHEMA, drop=["answer", "status_code"]
    )


def extract_csv(
    manifest: DataFrame, folder: str, portal: DataFrame | None = None
) -> DataFrame:
    """Extract each ZIP source's first CSV into ``folder``; report corrupt archives and those with no or multiple CSVs."""
    archives = fetch_sources(
        manifest.filter(col("kind") == "zip"), folder, portal
    ).filter("status NOT LIKE 'http%'")
    return keep(
        archives.select(
            "uri", "status", "n_csv_members", "member_name", "n_bytes", "sha256"
        )
    )


def land_sources(
    manifest: DataFrame,
    folder: str,
    portal: DataFrame | None = None,
    force: bool = False,
) -> LandingReport:
    """Land each source as ``<source_name>.csv``, writing only changed content unless ``force`` is set.

    Entries are applied in ``entry_no`` order, and a failed entry leaves its file unchanged. The call
    fails only if the manifest is empty or every entry failed.
    """
    report = try_land_sources(manifest, folder, portal, force)
    report.raise_if_fruitless()
    return report


def try_land_sources(
    manifest: DataFrame, folder: str, portal: DataFrame | None, force: bool
) -> LandingReport:
    """Like ``land_sources``, but return the report instead of raising when no source succeeds."""
    with Scratch(manifest.sparkSession) as scratch:
        fetched = scratch.keep(
            fetch_sources(manifest, scratch.child("fetched"), portal)
        )
        entries = keep(_resolve_entry_status(manifest, fetched, folder, force))
        counts = _count_by_status(entries)
        landed = entries.filter("status = 'landed'")
        latest = (
            repartition_across_cores(landed)
            .groupBy("file_name")
            .agg(max_by("path", "entry_no").alias("path"))
        )
        write_files(latest, folder)
    return LandingReport(entries.drop("path"), **counts)


def _is_zip() -> Column:
    return col("kind").eqNullSafe("zip").alias("is_zip")


def _qualified_uri(spark: SparkSession) -> Column:
    """Resolve URIs without a scheme against Spark's default file system rather than an executor's local disk."""
    uri = col("uri")
    base = when(uri.startswith("/"), Folder(spark, "/").uri.rstrip("/")).otherwise(
        Folder(spark, ".").child("")
    )
    return when(uri.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), uri).otherwise(
        concat(base, uri)
    )


def _resolve_entry_status(
    manifest: DataFrame, fetched: DataFrame, folder: str, force: bool
) -> DataFrame:
    """Derive each entry's status by comparing its hash with the target file's after earlier entries are applied."""
    entries = manifest.select(
        "entry_no",
        concat("source_name", lit(".csv")).alias("file_name"),
        "uri",
        _is_zip(),
    )
    target_uri = Folder(manifest.sparkSession, folder).uri
    existing_hashes = map_files(
        repartition_across_cores(
            entries.filter(is_safe_relative_path()).select("file_name")
        ).distinct(),
        lambda name: {"held_sha256": fileio.content_hash(f"{target_uri}/{name}")},
        ["file_name"],
        "held_sha256 string",
    )
    prior_window = (
        Window.partitionBy("file_name")
        .orderBy("entry_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    current_sha256 = coalesce(
        last("sha256", ignorenulls=True).over(prior_window), "held_sha256"
    )
    failed = col("sha256").isNull()
    status = when(failed, "error").when(
        (col("sha256") == current_sha256) & lit(not force), "unchanged"
    )
    default_error = when(
        is_safe_relative_path(), "the address gave no answer"
    ).otherwise("the name leads out of the folder")
    return (
        entries.withColumn("uri", when(is_safe_relative_path(), col("uri")))
        .join(fetched.withColumnRenamed("status", "outcome"), ["uri", "is_zip"], "left")
        .join(existing_hashes, "file_name", "left")
        .select(
            "entry_no",
            "file_name",
            status.otherwise("landed").alias("status"),
            "sha256",
            "n_bytes",
            "n_csv_members",
            when(failed, coalesce("outcome", lit("unreachable"))).alias("reason"),
            when(failed, coalesce("problem", default_error)).alias("problem"),
            "path",
        )
    )


def _count_by_status(entries: DataFrame) -> dict[str, int]:
    conditions = {
        "n_landed": col("status") == "landed",
        "n_unchanged": col("status") == "unchanged",
        "n_errors": col("status") == "error",
        "n_ambiguous": col("n_csv_members") > 1,
    }
    counts = conditional_counts(entries, conditions).first().asDict()
    if n_ambiguous := counts.pop("n_ambiguous"):
        log.warning(
            "%d archives hold several CSV files; the first of each was used",
            n_ambiguous,
        )
    log.info(
        "Sources: %(n_landed)d landed, %(n_unchanged)d unchanged, %(n_errors)d in error",
        counts,
    )
    return counts
