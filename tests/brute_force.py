"""Naive, sequential reference implementations of the file jobs, used to verify the Spark jobs."""

import csv
import hashlib
import io
import zipfile
from collections.abc import Iterable, Mapping
from datetime import datetime

import duckdb
import pyarrow.parquet as pq

from pricelake.schemas import BRONZE_SCHEMA, HEADER_TO_COLUMN
from tests.builders import make_arrow_table
from tests.comparing import connect

Files = Mapping[str, bytes]


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_table_as_dict(data_dir: str, name: str) -> dict:
    """Read a two-column table, such as file names and contents or the ingest ledger, as a dictionary."""
    return dict(tuple(row.values()) for row in read_table(data_dir, name))


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def is_loadable(name: str) -> bool:
    return name.endswith(".csv") and "/" not in name


def filter_loadable_files(files: Files) -> dict[str, bytes]:
    return {name: content for name, content in files.items() if is_loadable(name)}


def is_utf8(content: bytes) -> bool:
    return content.decode("utf-8", "ignore").encode() == content


def parse(content: bytes) -> tuple[list[str], list[dict]]:
    """Parse CSV bytes into a header and a list of records keyed by header name."""
    text = content.decode("utf-8-sig" if is_utf8(content) else "latin-1")
    header, *lines = [
        line
        for line in csv.reader(io.StringIO(text, newline=""), delimiter=";")
        if line
    ] or [[]]
    return header, [
        {name: value or None for name, value in zip(header, line, strict=True)}
        for line in lines
    ]


def parse_bronze_rows(name: str, content: bytes, ingested_at: datetime) -> list[dict]:
    lineage = {"source_file": name, "ingested_at": ingested_at}
    return [
        {column: record.get(header) for header, column in HEADER_TO_COLUMN.items()}
        | lineage
        for record in parse(content)[1]
    ]


def read_csv_members(zip_bytes: bytes) -> list[tuple[str, bytes]] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        return [
            (name, archive.read(name))
            for name in archive.namelist()
            if name[-4:].upper() == ".CSV"
        ]
    except zipfile.BadZipFile:
        return None


def land(data_dir: str) -> tuple[list[tuple], dict[str, bytes]]:
    """Simulate landing and return a status row per manifest entry, plus the resulting download folder contents."""
    landed_files = read_table_as_dict(data_dir, "landed_files")
    content_by_uri = {
        row["uri"]: row["file_bytes"]
        for row in read_table(data_dir, "portal_files")
        if row["status_code"] < 400
    }
    statuses = []
    for entry in sorted(
        read_table(data_dir, "source_manifest"), key=lambda row: row["entry_no"]
    ):
        name, content = entry["source_name"] + ".csv", content_by_uri.get(entry["uri"])
        if content is not None and entry["kind"] == "zip":
            content = next(
                (member for _, member in read_csv_members(content) or []), None
            )
        if content is None:
            statuses.append((entry["entry_no"], name, "error", None, None))
            continue
        status = "unchanged" if landed_files.get(name) == content else "landed"
        statuses.append(
            (entry["entry_no"], name, status, sha256(content), len(content))
        )
        landed_files[name] = content
    return statuses, landed_files


class Installation:
    """An in-memory model of the bronze table and the ingest ledger."""

    def __init__(self, data_dir: str | None = None):
        self.ledger = read_table_as_dict(data_dir, "ingest_ledger") if data_dir else {}
        self.bronze: dict[str, list[dict]] = {}
        for row in read_table(data_dir, "bronze_prices") if data_dir else []:
            self.bronze.setdefault(row["source_file"], []).append(row)

    def load(
        self, files: Files, mode: str, ingested_at: datetime, force: bool = False
    ) -> dict[str, str]:
        """Ingest ``files`` into bronze and return the action taken for each file."""
        actions = dict.fromkeys(self.bronze, "kept")
        for key in [key for key in self.ledger if not key.startswith(mode)]:
            name = key.partition(":")[2]
            self.bronze[name], actions[name] = [], "purged"
            del self.ledger[key]
        for name, content in filter_loadable_files(files).items():
            if (
                not force
                and self.bronze.get(name)
                and self.ledger.get(f"{mode}:{name}") == sha256(content)
            ):
                actions[name] = "skipped"
            else:
                self.bronze[name], actions[name] = (
                    parse_bronze_rows(name, content, ingested_at),
                    "loaded",
                )
                self.ledger[f"{mode}:{name}"] = sha256(content)
        return actions

    def receive(self, arrivals: Iterable[Mapping]) -> "Installation":
        for arrival in sorted(
            arrivals, key=lambda row: (row["arrived_at"], row["arrival_id"])
        ):
            name = arrival["file_name"]
            content = arrival["file_bytes"]
            if is_loadable(name) and self.ledger.get(name) != content:
                self.bronze[name], self.ledger[name] = (
                    parse_bronze_rows(name, content, arrival["arrived_at"]),
                    content,
                )
        return self

    def rows(self) -> list[dict]:
        return [row for rows in self.bronze.values() for row in rows]

    def stamp(self, name: str) -> datetime | None:
        return max((row["ingested_at"] for row in self.bronze[name]), default=None)


def connect_with_bronze_rows(
    data_dir: str, rows: Iterable[Mapping]
) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection to the dataset with ``bronze_prices`` replaced by ``rows``."""
    connection = connect(data_dir)
    connection.register("given_rows", make_arrow_table(rows, BRONZE_SCHEMA))
    connection.execute("CREATE TABLE copied_rows AS SELECT * FROM given_rows")
    connection.execute(
        "CREATE OR REPLACE VIEW bronze_prices AS SELECT * FROM copied_rows"
    )
    return connection
