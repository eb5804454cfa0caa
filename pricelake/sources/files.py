"""Raw files as DataFrames: list a folder, fingerprint its files and restore a folder from a table.

Each file is a row with a ``file_name`` and either its ``path`` or its content in ``file_bytes``.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    decode,
    format_string,
    length,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelake.errors import NoInputError
from pricelake.operators.joins import join_group_aggregates
from pricelake.sources import fileio
from pricelake.storage.folders import Folder
from pricelake.storage.scratch import keep

# Pickle the task helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(fileio)

BLOCK_BYTES = 16 * 2**20
TASK_BYTES = 256 * 2**20
NAMES_PER_BATCH = 10_000


def is_loadable(name_col: str = "file_name") -> Column:
    """Check that the file name ends in lowercase ``.csv`` and is not in a subfolder."""
    return col(name_col).endswith(".csv") & ~col(name_col).contains("/")


def is_safe_relative_path(name_col: str = "file_name") -> Column:
    """Check that the file name is a relative path with no directory traversal."""
    return ~col(name_col).rlike(r"(\A|/)(\.\.)?(/|\z)")


def estimate_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the task count for ``n_bytes`` of raw text: one per core, or more for large inputs."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_bytes / TASK_BYTES))


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` and ``path`` of each loadable file, listing the folder on an executor.

    Spark's built-in file sources would skip empty files and names that start with ``_`` or a dot.
    """
    uri = Folder(spark, folder).uri

    def list_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = fileio.list_folder(uri)
        while batch := list(islice(names, NAMES_PER_BATCH)):
            yield pa.record_batch({"file_name": batch})

    names_df = (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_names, "file_name string")
        .where(is_loadable())
    )
    return names_df.withColumn("path", concat(lit(f"{uri}/"), "file_name"))


def inspect_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint the loadable files in a folder. Raise ``NoInputError`` if there are none."""
    files = keep(
        fingerprint_files(repartition_across_cores(list_csv_files(spark, folder)))
    )
    if files.isEmpty():
        raise NoInputError(f"There is no CSV file in {folder}")
    return files


def repartition_across_cores(files: DataFrame) -> DataFrame:
    """Repartition to the default parallelism so Spark does not coalesce partitions of small but expensive rows."""
    return files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "file_name"
    )


def map_files(
    files: DataFrame,
    func: Callable[..., dict],
    input_cols: Sequence[str],
    result_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` once per file on the executors and append its output as the columns in ``result_ddl``."""
    retained_cols = [name for name in files.columns if name not in drop]
    result_type = StructType.fromDDL(result_ddl)
    result_schema = to_arrow_schema(result_type)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                func(*(value.as_py() for value in row))
                for row in zip(*batch.select(input_cols).columns)
            ]
            output = pa.RecordBatch.from_pylist(results, result_schema)
            yield pa.record_batch(
                batch.select(retained_cols).columns + output.columns,
                retained_cols + result_schema.names,
            )

    return files.mapInArrow(
        process_batches,
        StructType([files.schema[name] for name in retained_cols] + result_type.fields),
    )


def fingerprint_files(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add each file's size, SHA-256, encoding, header and split offsets (``cuts``).

    The whole file must be valid UTF-8 to count as ``utf-8``, since a Latin-1 file's first accent may be at its end.
    Files whose hash matches ``known_sha256`` are not inspected further.
    """

    def fingerprint_file(
        source: str | bytes | None, known_sha256: str | None = None
    ) -> dict:
        if source is None:
            return {}
        is_unchanged = known_sha256 and fileio.content_hash(source) == known_sha256
        return (
            {"sha256": known_sha256}
            if is_unchanged
            else fileio.fingerprint(source, block_bytes)
        )

    return map_files(
        files,
        fingerprint_file,
        [
            "path" if "path" in files.columns else "file_bytes",
            *({"known_sha256"} & set(files.columns)),
        ],
        "n_bytes bigint, sha256 string, encoding string, has_bom boolean, header array<string>, cuts array<bigint>",
    )


def extract_inline_headers(files: DataFrame) -> DataFrame:
    """Return ``file_name`` and the ``header`` parsed from ``file_bytes``, without sending the content to Python."""
    as_utf8 = regexp_replace(
        try_validate_utf8(col("file_bytes").cast("string")), r"\A\ufeff", ""
    )
    text = coalesce(as_utf8, decode("file_bytes", "ISO-8859-1"))
    record = regexp_extract(
        text, r'\A(?:\r?\n)*+((?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))*+)', 1
    )
    fields = regexp_extract_all(
        concat("record", lit(";")), lit(r'("(?:[^"]++|"")*+"|[^;]*+);')
    )

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.like('"%"'), unescaped).otherwise(field)

    header = when(col("record") != "", transform(fields, unquote)).otherwise(array())
    return files.withColumn("record", record).select(
        "file_name", header.alias("header")
    )


def build_file_inventory(fingerprints: DataFrame) -> DataFrame:
    """Return each file's size, hash and encoding, and the file it duplicates, if any."""
    files = fingerprints.select("file_name", "n_bytes", "sha256", "encoding", "has_bom")
    originals = files.groupBy("sha256").agg(F.min("file_name").alias("copy_of"))
    return join_group_aggregates(files, originals, ["sha256"]).withColumn(
        "copy_of", nullif("copy_of", "file_name")
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each file into ``folder`` under its ``file_name``, from the executors."""
    target_uri = Folder(files.sparkSession, folder).uri
    source_col = "path" if "path" in files.columns else "file_bytes"
    path_error = raise_error(
        format_string("The file name '%s' leads out of its folder", "file_name")
    )
    validated = files.select(
        when(is_safe_relative_path(), col("file_name"))
        .otherwise(path_error)
        .alias("file_name"),
        source_col,
    )
    written = map_files(
        validated,
        lambda name, content: fileio.store(
            fileio.read_chunks(content), target_uri, name
        ),
        ["file_name", source_col],
        "n_bytes bigint",
        drop=[source_col],
    )
    written.write.format("noop").mode("append").save()
