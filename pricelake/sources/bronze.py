"""Bronze layer: all records from the loaded files, stored as raw strings with lineage columns.

Each commit also lists the non-empty source files with their row counts and headers. This list distinguishes a
missing column from an empty one and allows a load to be planned without scanning the data.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_set,
    count,
    explode,
    flatten,
    lit,
)
from pyspark.sql.types import StructType

from pricelake.errors import MissingColumnsError, PricelakeError
from pricelake.schemas import BRONZE_SCHEMA, HEADER_TO_COLUMN, LINEAGE_COLUMNS
from pricelake.sources.csv_reader import read_records
from pricelake.storage.table import Snapshot, Table, empty_table

FILE_LIST_SCHEMA = "source_file string, n_rows bigint, header array<string>"

# Portuguese aliases for the lineage columns, accepted in externally written Parquet files.
LINEAGE_ALIASES = {"_arquivo_origem": "source_file", "_ingerido_em": "ingested_at"}


def bronze_table(spark: SparkSession, location: str) -> Table:
    """Return the bronze table, whose rows are replaced per source file."""
    return Table(spark, location, keys=["source_file"])


def scan_bronze(
    spark: SparkSession, location: str, version: str | None = None
) -> DataFrame:
    """Read all bronze rows, aligning columns by name. Columns missing from a file are null in its rows.

    ``location`` is a bronze table, read at its latest commit or at ``version``. It may also be a path or glob
    of externally written Parquet files that use the standard column names or the published headers.
    """
    table = bronze_table(spark, location)
    if table.exists():
        return table.snapshot(version).rows()
    parquet_df = spark.read.option("mergeSchema", True).parquet(location)
    if "_version" in parquet_df.columns:
        raise PricelakeError(
            f"{location} reaches into a table and would bring back purged rows; name its folder"
        )
    return parquet_df.withColumnsRenamed(HEADER_TO_COLUMN | LINEAGE_ALIASES)


def list_bronze_files(spark: SparkSession, location: str) -> DataFrame:
    """Return ``source_file``, ``n_rows`` and ``header`` for each file that has rows in a bronze table."""
    table = bronze_table(spark, location)
    if not table.exists():
        return empty_table(spark, FILE_LIST_SCHEMA)
    snapshot = table.snapshot()
    if snapshot.note:
        return spark.read.schema(FILE_LIST_SCHEMA).parquet(
            f"{location}/{snapshot.note}"
        )
    # A table created from existing Parquet has no file list yet, so treat every file as having all its columns.
    headers = [
        header
        for header, name in HEADER_TO_COLUMN.items()
        if name in snapshot.schema.names
    ]
    return summarize_stored_files(snapshot.rows()).select(
        "source_file", "n_rows", lit(headers).alias("header")
    )


def require_columns(spark: SparkSession, location: str, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` if bronze has rows and any of ``columns`` is missing from every file header."""
    if not bronze_table(spark, location).exists():
        return
    present_headers = (
        list_bronze_files(spark, location)
        .select(explode("header"))
        .agg(collect_set("col"))
        .first()[0]
    )
    missing = [
        f"{name} ({header})"
        for header, name in HEADER_TO_COLUMN.items()
        if name in columns and header not in present_headers
    ]
    if present_headers and missing:
        raise MissingColumnsError(
            f"No bronze file has these columns: {', '.join(missing)}"
        )


def bronze_version(spark: SparkSession, location: str) -> str | None:
    """Return the bronze table's latest version, or ``None`` for plain Parquet files."""
    table = bronze_table(spark, location)
    return table.snapshot().version if table.exists() else None


def summarize_stored_files(bronze_df: DataFrame) -> DataFrame:
    """Return the row count and latest ``ingested_at`` of each file that has rows in bronze."""
    return bronze_df.groupBy("source_file").agg(
        count("*").alias("n_rows"), F.max("ingested_at").alias("ingested_at")
    )


def build_header_mapping(
    schema: StructType, new_headers: Iterable[str] = ()
) -> dict[str, str]:
    """Map the standard headers, the headers in ``schema`` and ``new_headers`` to bronze column names.

    An unknown header gets a sanitized, unique column name; the original header is kept in the column metadata.
    """
    stored_mapping = {
        field.metadata["header"]: field.name
        for field in schema
        if "header" in field.metadata
    }
    header_mapping = {**HEADER_TO_COLUMN, **stored_mapping}
    for header in sorted(set(new_headers) - set(header_mapping)):
        name = re.sub("[^a-z0-9]+", "_", header.lower()).strip("_") or "unnamed"
        while name in header_mapping.values() or name in LINEAGE_COLUMNS:
            name += "_"
        header_mapping[header] = name
    return header_mapping


def write_bronze(location: str, files_df: DataFrame, outdated: DataFrame) -> DataFrame:
    """In one commit, delete the rows of the ``outdated`` source files and load the files in ``files_df``.

    ``files_df`` must have fingerprint and lineage columns. All source columns are kept, including unknown
    ones, and data from other files is left untouched. Returns the added rows.
    """
    spark = files_df.sparkSession
    table = bronze_table(spark, location)
    retained_files_df = list_bronze_files(spark, location).join(
        outdated, "source_file", "anti"
    )
    schema = table.snapshot().schema if table.exists() else BRONZE_SCHEMA
    n_bytes, headers = files_df.agg(
        F.sum("n_bytes"), array_distinct(flatten(collect_set("header")))
    ).first()
    records_df = read_records(
        files_df, n_bytes or 0, build_header_mapping(schema, headers)
    )

    def write_file_list(snapshot: Snapshot) -> str:
        added_files_df = (
            summarize_stored_files(snapshot.added())
            .join(files_df, "source_file")
            .select(*retained_files_df.columns)
        )
        retained_files_df.union(added_files_df).write.parquet(
            f"{location}/_files/{snapshot.version}"
        )
        return f"_files/{snapshot.version}"

    return table.replace(outdated, records_df, note=write_file_list).added()
