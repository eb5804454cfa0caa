"""Reader for semicolon-delimited CSV files with per-file encodings and headers.

``spark.read.csv`` is unsuitable for these files. It uses one encoding per read and maps all files by position
to one header, which silently swaps reordered columns, and it cannot split a file whose quoted fields
contain line breaks. This reader splits files at the record boundaries found during fingerprinting,
repartitions the blocks across the cluster, and parses each block with Arrow using its own file's header.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, posexplode, struct, substring
from pyspark.sql.types import StringType, StructField, StructType

from pricelake.functions.dates import utc_literal
from pricelake.schemas import HEADER_TO_COLUMN, LINEAGE_COLUMNS
from pricelake.sources import fileio
from pricelake.sources.files import inspect_folder, estimate_task_count

MAX_ARROW_BLOCK_BYTES = 2**31 - 1


def with_lineage(files_df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the lineage columns that are copied to each file's records: the file name and the run timestamp."""
    return files_df.withColumns(
        {"source_file": col("file_name"), "ingested_at": utc_literal(run_time)}
    )


def read_raw_csv(spark: SparkSession, folder: str, run_time: datetime) -> DataFrame:
    """Read all CSV files in a folder into the standard columns as strings, with lineage columns added."""
    files_df = inspect_folder(spark, folder)
    n_bytes = files_df.agg(F.sum("n_bytes")).first()[0]
    return read_records(with_lineage(files_df, run_time), n_bytes)


def read_records(
    files_df: DataFrame,
    n_bytes: int,
    header_mapping: Mapping[str, str] = HEADER_TO_COLUMN,
    carry: Sequence[str] = LINEAGE_COLUMNS,
) -> DataFrame:
    """Parse fingerprinted files, about ``n_bytes`` in total, into one row of strings per record.

    ``header_mapping`` maps the headers to read to output column names. Missing columns and empty fields become
    null. The file-level ``carry`` columns are copied to each record. A record with the wrong number of fields
    fails the job.
    """
    fields = [
        StructField(name, StringType(), metadata={"header": header})
        for header, name in header_mapping.items()
    ]
    schema = StructType(fields + [files_df.schema[name] for name in carry])
    selected_headers = list(header_mapping)
    output_names = schema.names
    # Arrow treats a bare carriage return as a record terminator, so swap in a random placeholder while parsing.
    cr_placeholder = uuid.uuid4().hex

    def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                block = batch["block"][index].as_py()
                if "path" in block:
                    with fileio.open_file(block["path"]) as stream:
                        block["text"] = stream.read_at(block["length"], block["start"])
                text, n_replacements = re.subn(
                    rb"\r(?!\n)", cr_placeholder.encode(), block["text"]
                )
                header = block["header"]
                # Select fields by position, so that a duplicate header name resolves to its first occurrence.
                selected_columns = [
                    str(header.index(name)) if name in header else f"no {name}"
                    for name in selected_headers
                ]
                records = csv.read_csv(
                    pa.BufferReader(text),
                    csv.ReadOptions(
                        column_names=[str(position) for position in range(len(header))],
                        encoding=block["encoding"],
                        block_size=min(2 * len(text), MAX_ARROW_BLOCK_BYTES),
                        use_threads=False,
                    ),
                    csv.ParseOptions(delimiter=";", newlines_in_values=True),
                    csv.ConvertOptions(
                        include_columns=selected_columns,
                        include_missing_columns=True,
                        column_types=dict.fromkeys(selected_columns, pa.string()),
                        null_values=[""],
                        strings_can_be_null=True,
                    ),
                )
                data_columns = [
                    (
                        pc.replace_substring(column, cr_placeholder, "\r")
                        if n_replacements
                        else column
                    )
                    for column in records.columns
                ]
                passthrough_columns = [
                    pa.repeat(batch[name][index], records.num_rows) for name in carry
                ]
                yield from pa.table(
                    data_columns + passthrough_columns, output_names
                ).to_batches()

    blocks_df = _blocks(files_df, carry).repartition(
        estimate_task_count(files_df.sparkSession, n_bytes)
    )
    return blocks_df.mapInArrow(parse_blocks, schema)


def _blocks(files_df: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Return one row per file split, with its path and byte range or, for files stored inline, its content."""
    splits_df = files_df.select(
        "*", posexplode("cuts").alias("position", "end")
    ).filter("position > 0")
    # Start at the preceding line break so that the parser cannot mistake data for a byte-order mark.
    start = element_at("cuts", col("position")) - 1
    length = col("end") - start
    if "path" in files_df.columns:
        content_columns = [col("path"), start.alias("start"), length.alias("length")]
    else:
        content_columns = [
            substring("file_bytes", (start + 1).cast("int"), length.cast("int")).alias(
                "text"
            )
        ]
    return splits_df.select(
        *carry, struct("encoding", "header", *content_columns).alias("block")
    )
